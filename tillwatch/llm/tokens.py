"""Split batches of UTF-8 texts into words, characters and shingles, and hash them to 64 bits."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillwatch.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SPACE = 0x20

# The constants of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Byte translation tables that lowercase A-Z and map word separators to spaces.
WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


class Words(NamedTuple):
    """Tokenized texts. Word `n` is `data[starts[n]:stops[n]]`; `offsets` group words by text."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        """Return the hash of each word."""
        return Ragged(hash_slices(self.data, self.starts, self.stops), self.offsets)

    def spellings(self) -> pa.Array:
        """Return the words of all texts as one binary column."""
        word_bytes = self.data[self.data != SPACE]
        return Ragged(
            word_bytes, lengths_to_offsets(self.stops - self.starts)
        ).to_binary()


def split_words(texts: Ragged, translation_table: bytes) -> Words:
    """Normalize each text with one of the translation tables above and split it into words."""
    data = np.frombuffer(texts.values.tobytes().translate(translation_table), np.uint8)
    in_word = data != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    stops = np.flatnonzero(in_word > continues_word[1:]) + 1
    return Words(data, starts, stops, np.searchsorted(starts, texts.offsets))


def to_code_points(texts: Ragged) -> Ragged:
    """Return the Unicode code points of each text."""
    decoded = texts.to_strings()
    values = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
    return Ragged(
        values,
        lengths_to_offsets(np.fromiter(map(len, decoded), np.int64, len(decoded))),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash_slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash each byte slice in 8-byte blocks."""
    blocks = sliding_uint64(data)
    lengths = stops - starts
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_slices = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_slices] - 1) // 8
    slice_idx = np.repeat(long_slices, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_blocks = blocks[starts[slice_idx] + offsets] & _LOW_BYTE_MASKS.take(
        lengths[slice_idx] - offsets, mode="clip"
    )
    np.add.at(
        hashes,
        slice_idx,
        mix64(tail_blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return hashes


def shingles(tokens: Ragged, size: int) -> Ragged:
    """Hash every window of `size` consecutive tokens, in order. Tokens must be non-zero.

    A row with fewer than `size` tokens produces a single shingle, and an empty row produces none.
    """
    starts = tokens.offsets[:-1]
    lengths = tokens.lengths
    n_tokens = len(tokens.values)
    padded = np.concatenate([tokens.values, np.zeros(size, np.uint64)])
    short_rows = np.flatnonzero((lengths > 0) & (lengths < size))
    rolling_hashes = padded[:n_tokens].copy()
    short_hashes = padded[starts[short_rows]]
    is_shingle = np.ones(n_tokens, bool)
    for step in range(1, size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + n_tokens]
        short_hashes = short_hashes * GOLDEN_RATIO_64 + padded[
            starts[short_rows] + step
        ] * (lengths[short_rows] > step)
        is_shingle[tokens.offsets[1:][lengths > step] - step] = False
    rolling_hashes[starts[short_rows]] = short_hashes
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return Ragged(mix64(rolling_hashes[is_shingle]), lengths_to_offsets(counts))


def word_shingles(texts: Ragged, size: int) -> Ragged:
    """Return shingle hashes of whitespace-separated words, with A-Z lowercased."""
    return shingles(split_words(texts, WHITESPACE_TRANSLATION).hashes(), size)


def character_shingles(texts: Ragged, size: int) -> Ragged:
    """Return shingle hashes of characters, without normalization."""
    code_points = to_code_points(texts)
    return shingles(Ragged(code_points.values + 1, code_points.offsets), size)
