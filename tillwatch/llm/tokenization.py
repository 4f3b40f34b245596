"""SentencePiece encoding and decoding of text columns, without a shuffle.

The model is broadcast. Each task splits its texts into words at boundaries that no piece can span,
segments each distinct word of a batch once (`viterbi`), and copies the ids to its occurrences.
"""

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from tillwatch.llm.batches import (
    BATCH_BYTES,
    Columns,
    batch_to_columns,
    map_batches,
    map_texts,
)
from tillwatch.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel, parse_model
from tillwatch.llm.ragged import Ragged, from_bytes, lengths_to_offsets
from tillwatch.llm.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"


def load_model(path: str | None = None) -> PieceModel:
    """Load a local model file, defaulting to `DEFAULT_MODEL` in the TOKENIZER_DIR directory."""
    model_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    return parse_model(model_path.read_bytes())


def encode_texts(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Replace the `text` column with `token_ids` that match SentencePiece's own output.

    With `verify`, the ids are decoded and `round_trip` records whether the result equals the text.
    It does unless the model collapses spaces or the text contains U+2581, the space marker.

    Texts are never truncated, and strings such as `</s>` are treated as ordinary text. Null and
    empty texts have no ids. Rows are encoded independently and are not deduplicated. Other columns
    pass through unless their name collides with an output column. Empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    docs = docs.drop("token_ids", *["round_trip"] * verify)
    schema = StructType(docs.drop("text").schema.fields[:])
    schema.add("token_ids", ArrayType(IntegerType()))
    if verify:
        schema.add("round_trip", "boolean")
    segmenter_cache = []

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        if not segmenter_cache:
            segmenter_cache.append(Segmenter(PieceModel(*broadcast_model.value)))
        segmenter = segmenter_cache[0]
        texts = from_bytes(batch["text"]).to_strings()
        columns = batch_to_columns(batch.drop_columns("text"))
        columns["token_ids"] = _encode(texts, segmenter)
        if verify:
            decoded = _decode(columns["token_ids"], segmenter.model)
            columns["round_trip"] = [
                a == b for a, b in zip(texts, decoded, strict=True)
            ]
        return columns

    return map_texts(docs, encode_batch, schema, 2 * BATCH_BYTES)


def decode_ids(df: DataFrame, model: PieceModel) -> DataFrame:
    """Replace the `token_ids` column with the decoded `text`.

    Control ids produce no output, and invalid UTF-8 decodes to replacement characters. A null
    list decodes to an empty string and null ids are skipped. Out-of-vocabulary ids raise an error.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(tuple(model))
    df = df.drop("text")
    schema = StructType(df.drop("token_ids").schema.fields[:]).add("text", "string")

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        texts = _decode(batch["token_ids"], PieceModel(*broadcast_model.value))
        return batch_to_columns(batch.drop_columns("token_ids")) | {"text": texts}

    return map_batches(df, decode_batch, schema)


def _encode(texts: list[str], segmenter: Segmenter) -> pa.Array:
    model = segmenter.model
    data, offsets = from_bytes(pa.array([_normalize(text, model) for text in texts]))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~model.glued[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = Ragged(data, boundaries).to_binary().dictionary_encode()
    ids_per_word = (
        segmenter.encode(from_bytes(words.dictionary)).to_lists().take(words.indices)
    )
    text_offsets = ids_per_word.offsets.take(np.searchsorted(boundaries, offsets))
    return pa.ListArray.from_arrays(text_offsets, ids_per_word.values)


def _normalize(text: str, model: PieceModel) -> str:
    if model.squeeze_spaces:
        text = re.sub(" +", " ", text).strip(" ")
    return (" " if text and model.dummy_prefix else "") + text.replace(
        WORD_BOUNDARY_MARKER, " "
    )


def _decode(ids: pa.Array, model: PieceModel) -> list[str]:
    flat_ids = ids.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
    surfaces = from_bytes(
        Ragged(model.surfaces, model.surface_offsets).to_binary().take(flat_ids)
    )
    texts = Ragged(surfaces.values, surfaces.offsets[offsets]).to_strings()
    if not model.dummy_prefix:
        return texts
    # The dummy prefix is a word boundary marker on the first piece with a non-empty surface form.
    first_piece_indices = (
        np.searchsorted(surfaces.offsets, surfaces.offsets[offsets[:-1]], "right") - 1
    )
    return [
        (
            text.removeprefix(" ")
            if text and model.opens_word[flat_ids[idx].as_py()]
            else text
        )
        for text, idx in zip(texts, first_piece_indices.tolist(), strict=True)
    ]
