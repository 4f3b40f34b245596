"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

`<tables>` contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage consumes
the full output of the previous one, and all but the last preserve the input schema.

Every stage drops rows with a null `doc_id` and deduplicates on `doc_id`. Texts are never truncated,
extra columns and nulls in other columns pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    decontamination,
    frames,
    jaccard_join,
    line_dedup,
    quality,
    tokenization,
)
from tillwatch.llm.tables import read_corpus_table
from tillwatch.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold or contain no words.

    The classifier is trained on the labelled rows of `docs`. If none are labelled, every document
    that contains words is kept.
    """
    packed = _pack_extra_columns(docs)
    model = quality.fit_quality_model(
        packed, read_corpus_table(spark, sf_dir, "labels")
    )
    scored = quality.score_quality(packed, model)
    return _unpack_extra_columns(
        scored.filter(F.col("score") >= quality.QUALITY_THRESHOLD), docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first line of each near-duplicate cluster and recompute `n_chars`.

    Documents left blank by deduplication are dropped. Null and already blank texts are unchanged.
    """
    deduped = line_dedup.dedup_lines(_pack_extra_columns(docs))
    should_keep = (F.col("n_removed") == 0) | line_dedup.has_content("text")
    filtered = _unpack_extra_columns(deduped.filter(should_keep), docs)
    if "n_chars" not in docs.columns:
        return filtered
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return filtered.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest `doc_id` in each connected component.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 0.8.
    Documents with no words are never linked and are always kept.
    """
    packed = _pack_extra_columns(docs)
    components = jaccard_join.jaccard_components(packed)
    return _unpack_extra_columns(
        _exclude_documents(packed, components.filter("doc_id != component_id")), docs
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Shorter items must match in full. Documents with no words are treated as uncontaminated.
    """
    packed = _pack_extra_columns(docs)
    report = decontamination.contamination_report(
        packed, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(
        _exclude_documents(packed, report.filter("n_hit > 0")), docs
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize `text`, replacing it with `token_ids`, `round_trip` and `n_tokens`.

    Null text produces no token ids.
    """
    model = tokenization.load_model()
    encoded = tokenization.encode_texts(
        frames.dedup_by_doc_id(docs), model, verify=True
    )
    return encoded.withColumn("n_tokens", F.array_size("token_ids").cast("long"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the checkpoint directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = frames.materialize(stage(spark, docs, sf_dir), stage.__name__)
    return docs


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Pack the non-text columns into a `rest` struct and deduplicate on `doc_id`.

    Packing prevents name collisions with columns added by the operators.
    """
    extra_struct = F.struct(
        *(docs[f"`{name}`"] for name in docs.columns if name != "text")
    ).alias("rest")
    return frames.dedup_by_doc_id(docs.select("doc_id", "text", extra_struct))


def _unpack_extra_columns(packed: DataFrame, original_docs: DataFrame) -> DataFrame:
    return packed.select("text", "rest.*").select(
        *(f"`{name}`" for name in original_docs.columns)
    )


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = frames.materialize(excluded_docs.select("doc_id"), "dropped")
    return frames.bloom_filtered_join(docs, excluded_ids, ["doc_id"], "anti")


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
