"""Parse a SentencePiece model file into the arrays used by the encoder and decoder."""

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm.ragged import from_bytes
from tillwatch.llm.tokens import GOLDEN_RATIO_64

WORD_BOUNDARY_MARKER = "▁"
NO_MERGE_RANK = np.iinfo(np.int32).max

# Protobuf field numbers and enum values of the SentencePiece model format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK = 3, 24, 35
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_SURFACE = " ⁇ "


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary with word boundary markers replaced by spaces.

    Arrays are indexed by piece id unless noted otherwise.
    """

    is_bpe: bool
    dummy_prefix: bool
    squeeze_spaces: bool
    scores: np.ndarray
    # Dense rank of each score, in descending order.
    ranks: np.ndarray
    # Polynomial hash of each piece, and the multiplier that shifts a prefix hash by its length.
    hashes: np.ndarray
    shifts: np.ndarray
    # Hashes of the normal pieces in ascending order, and the corresponding piece ids.
    keys: np.ndarray
    key_ids: np.ndarray
    longest: int
    # Indexed by byte pair: true if the pair can occur within a piece and so must not be split.
    glued: np.ndarray
    # Indexed by byte value: the id of its byte-fallback piece.
    byte_ids: np.ndarray
    # Whether the piece starts with a word boundary marker.
    opens_word: np.ndarray
    # Decoded surface form of each piece, as a byte buffer and offsets.
    surfaces: np.ndarray
    surface_offsets: np.ndarray
    # BPE only, per piece and merge step: the rank, and the first and last symbol ids before it.
    merges: np.ndarray


def parse_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model with byte fallback and no character normalization.

    Unsupported models raise `ValueError` to avoid producing ids that differ from SentencePiece's.
    """
    pieces = []
    specs = {_TRAINER: {}, _NORMALIZER: {}}
    for field_number, value in _fields(content):
        if field_number == _PIECE:
            pieces.append(dict(_fields(value)))
        elif field_number in specs:
            specs[field_number].update(_fields(value))
    trainer = specs[_TRAINER]
    normalizer = specs[_NORMALIZER]
    kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
    _require_supported(trainer, normalizer, set(kinds))

    texts = [
        piece[_TEXT].decode().replace(WORD_BOUNDARY_MARKER, " ") for piece in pieces
    ]
    scores = np.array(
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    )
    vocab = {text: i for i, text in enumerate(texts) if kinds[i] == _NORMAL}
    byte_ids = {
        int(text[3:5], 16): i for i, text in enumerate(texts) if kinds[i] == _BYTE
    }
    surfaces = from_bytes(pa.array(map(_surface, texts, kinds), pa.binary()))
    hashes = np.array([_hash(text) for text in texts], np.uint64)
    key_ids = np.array(sorted(vocab.values(), key=hashes.item), np.int32)
    ranks = np.unique(-scores, return_inverse=True)[1]
    is_bpe = trainer.get(_MODEL_TYPE) == _BPE
    return PieceModel(
        is_bpe=is_bpe,
        dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
        scores=scores,
        ranks=ranks,
        hashes=hashes,
        shifts=GOLDEN_RATIO_64 ** np.array([len(text) for text in texts], np.uint64),
        keys=hashes[key_ids],
        key_ids=key_ids,
        longest=max(map(len, vocab)),
        glued=_unsplittable_byte_pairs(list(vocab)),
        byte_ids=np.array([byte_ids[code] for code in range(256)], np.int32),
        opens_word=np.array([text in vocab and text.startswith(" ") for text in texts]),
        surfaces=surfaces.values,
        surface_offsets=surfaces.offsets,
        merges=(
            _merge_histories(vocab, ranks) if is_bpe else np.empty((0, 0, 3), np.int32)
        ),
    )


def _require_supported(trainer: dict, normalizer: dict, kinds: set[int]) -> None:
    errors = {
        "is neither unigram nor BPE": trainer.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "marks the ends of words": trainer.get(_SPACE_AS_SUFFIX),
        "rewrites characters": normalizer.get(_CHARACTER_MAP),
        "has user-defined or unused pieces": kinds
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if any(errors.values()):
        raise ValueError(
            "The model " + " and ".join(reason for reason in errors if errors[reason])
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            position += size
            yield field_number, message[position - size : position]


def _surface(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes.fromhex(text[3:5])
    return {_NORMAL: text, _UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}[kind].encode()


def _hash(text: str) -> int:
    value, factor = 0, int(GOLDEN_RATIO_64)
    for character in text:
        value = (value + ord(character) + 1) * factor % 2**64
    return value


def _unsplittable_byte_pairs(pieces: list[str]) -> np.ndarray:
    unsplittable = np.zeros((256, 256), bool)
    unsplittable[:, 0x80:0xC0] = True
    piece_bytes = from_bytes(pa.array(pieces))
    row_ids = piece_bytes.owners()
    pair_starts = np.flatnonzero(row_ids[1:] == row_ids[:-1])
    unsplittable[
        piece_bytes.values[pair_starts], piece_bytes.values[pair_starts + 1]
    ] = True
    return unsplittable.ravel()


def _merge_histories(vocab: dict[str, int], ranks: np.ndarray) -> np.ndarray:
    """Record each piece's BPE merge steps. Unreachable pieces get rank -1 and are never used."""
    piece_ranks = {text: ranks.item(piece_id) for text, piece_id in vocab.items()}
    merges = np.full((len(ranks), max(map(len, vocab)), 3), -1, np.int32)
    for text, piece_id in vocab.items():
        if not all(character in vocab for character in text):
            raise ValueError(
                f"The piece {text!r} holds a character that is no piece itself"
            )
        symbols, steps = list(text), []
        while len(symbols) > 1:
            pair_ranks = [
                piece_ranks.get(left + right, NO_MERGE_RANK)
                for left, right in pairwise(symbols)
            ]
            if (rank := min(pair_ranks)) == NO_MERGE_RANK:
                break
            steps.append((rank, vocab[symbols[0]], vocab[symbols[-1]]))
            idx = pair_ranks.index(rank)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        else:
            merges[piece_id, : len(text)] = [
                *steps,
                (NO_MERGE_RANK, piece_id, piece_id),
            ]
    return merges
