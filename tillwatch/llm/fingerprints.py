"""MinHash fingerprinting and near-duplicate detection for documents.

Shingles are n-grams of whitespace-separated words, with A-Z lowercased. A text with fewer than n
words is a single shingle.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tillwatch.llm import frames
from tillwatch.llm.batches import Columns, iter_chunks, batch_to_columns, map_batches
from tillwatch.llm.minhash import PERMUTATIONS, find_duplicates, compute_signatures
from tillwatch.llm.ragged import from_bytes, from_matrix
from tillwatch.llm.tokens import word_shingles
from tillwatch.llm.verification import Similarity

SHINGLE_WORDS = 5
THRESHOLD = 0.8


def fingerprint_texts(
    df: DataFrame, column_map: Mapping[str, str], shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Replace text columns with MinHash fingerprints; `column_map` maps input to output names.

    A fingerprint is `PERMUTATIONS` 32-bit MinHash values over the full text. Identical texts share
    a fingerprint, as do all texts without words, including null. Rows are not deduplicated. Other
    columns pass through unless their name collides with an output column. No shuffle is needed.
    """
    df = df.drop(*set(column_map.values()) - set(column_map))
    fingerprint_fields = [
        StructField(name, BinaryType()) for name in column_map.values()
    ]

    def fingerprint_batch(batch: pa.RecordBatch) -> Columns:
        columns = batch_to_columns(batch)
        for input_col, output_col in column_map.items():
            text_chunks = (
                from_bytes(chunk[input_col])
                for chunk in iter_chunks(batch, column=input_col)
            )
            signatures = (
                compute_signatures(word_shingles(texts, shingle_words))
                for texts in text_chunks
            )
            columns[output_col] = pa.concat_arrays(
                [from_matrix(matrix).to_binary() for matrix in signatures]
            )
        return columns

    return map_batches(
        df,
        fingerprint_batch,
        StructType([*df.drop(*column_map).schema.fields, *fingerprint_fields]),
    )


def estimate_jaccard(left: str, right: str) -> Column:
    """Estimate Jaccard similarity as the fraction of matching values in two fingerprint columns."""
    matches = F.filter(
        F.lit(list(range(1, 4 * PERMUTATIONS, 4))),
        lambda start: F.substring(left, start, 4) == F.substring(right, start, 4),
    )
    return F.array_size(matches) / PERMUTATIONS


def find_duplicate_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each `doc_id` that duplicates an earlier document, with its `class_id`.

    Documents match if their texts are identical, or if their fingerprints share an LSH band and
    their exact Jaccard similarity is at least `threshold`. `class_id` is the smallest `doc_id` in
    a connected component of matches. Texts are compared in full, and null is treated as empty.
    Rows with a null `doc_id` are dropped, the rest are deduplicated by `doc_id`, and other columns
    are ignored. Empty input returns no rows. The result is materialized.
    """
    texts = (
        frames.dedup_texts_by_doc_id(docs)
        .fillna({"text": ""})
        .withColumn("part", F.lit(0))
    )
    duplicates = find_duplicates(
        texts, Similarity(word_shingles, shingle_words, threshold)
    )
    return frames.materialize(
        duplicates.select("doc_id", F.col("first.doc_id").alias("class_id")), "copies"
    )


def with_class_ids(df: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add `class_id` from `find_duplicate_documents`, defaulting to the row's own `doc_id`."""
    joined = df.drop("class_id").join(
        frames.broadcast_if_small(duplicates), "doc_id", "left"
    )
    return joined.withColumn("class_id", F.coalesce("class_id", "doc_id"))
