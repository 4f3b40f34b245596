"""Corpus-wide removal of exact and near-duplicate lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm import frames
from tillwatch.llm.minhash import find_duplicates
from tillwatch.llm.tokens import character_shingles
from tillwatch.llm.verification import Similarity

SHINGLE_CHARACTERS = 5
THRESHOLD = 0.8


def dedup_lines(
    docs: DataFrame,
    shingle_characters: int = SHINGLE_CHARACTERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Deduplicate the lines in `text`, keeping the first line of each near-duplicate cluster.

    Texts are split on line feeds. Two lines match if the Jaccard similarity of their character
    shingles is at least `threshold`; a line shorter than the shingle size is a single shingle.
    MinHash LSH generates the candidate pairs, missing 0.2% at the threshold and fewer above it.
    Each connected component keeps its first line, ordered by `doc_id` and then line number.
    Blank lines are always kept.

    Adds or overwrites `n_lines` and `n_removed`; other columns pass through. Lines are never
    truncated. A null text stays null and has no lines; a text with every line removed becomes
    empty. Rows are deduplicated by `doc_id`, and rows with a null `doc_id` are dropped. Empty
    input returns no rows.
    """
    docs = frames.dedup_by_doc_id(docs.drop("n_lines", "n_removed"))
    lines = docs.select(
        F.col("doc_id").cast("long"),
        F.posexplode(F.split("text", "\n")).alias("part", "text"),
    )
    similarity = Similarity(character_shingles, shingle_characters, threshold)
    duplicates = find_duplicates(lines.filter(has_content("text")), similarity)
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        F.collect_list("part").alias("removed")
    )
    removed = frames.materialize(duplicates_by_doc, "removed-lines")

    rows = docs.select("doc_id", F.struct("*").alias("row"))
    joined = frames.bloom_filtered_join(rows, removed, ["doc_id"], "left")
    with_lines = joined.withColumn("lines", F.split("row.text", "\n"))
    keep_indices = F.array_except(F.transform("lines", lambda _, idx: idx), "removed")
    deduped_text = F.array_join(
        F.transform(keep_indices, lambda idx: F.col("lines")[idx]), "\n"
    )
    updated_row = F.col("row").withField("text", F.coalesce(deduped_text, "row.text"))
    return with_lines.withColumn("row", updated_row).select(
        "row.*",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def has_content(column: str) -> Column:
    """Return whether the column contains a non-whitespace character."""
    return F.col(column).rlike(r"\S")
