"""Queries that run each corpus operator on a full table from a directory of Parquet exports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    licenses,
    line_dedup,
    quality,
    suffix_dedup,
    tokenization,
)
from tillwatch.llm.license_templates import BASE_PHRASES
from tillwatch.llm.tables import read_corpus_table

N_FOLDS = 5


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on four of five labelled folds."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    scored = quality.score_quality(docs, quality.fit_quality_model(docs, labels))
    predicted = (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and report whether the text round-trips."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = tokenization.encode_texts(docs, tokenization.load_model(), verify=True)
    n_tokens = F.array_size("token_ids").cast("long")
    return encoded.select(
        "doc_id", n_tokens.alias("n_tokens"), "token_ids", "round_trip"
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and hash each document's remaining content."""
    deduped = suffix_dedup.remove_repeats(read_corpus_table(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate such as menus, ads and comments."""
    pages = read_corpus_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.default_extractor(spark)
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return jaccard_join.jaccard_components(docs, shingle_words=4, threshold=0.85)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    report = decontamination.contamination_report(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label every document with the license phrases, names and notices it contains."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, sf_dir, "documents"))
    matches = F.col("matches")
    base_matches = F.filter(matches, lambda match: match.template < len(BASE_PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        F.array_size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.start).alias("first_word"),
        F.array_max(base_matches.start).alias("last_word"),
        _join_sorted_distinct(base_matches.label).alias("base_labels"),
        _join_sorted_distinct(matches.label).alias("labels"),
        F.coalesce(F.array_max(matches.score), F.lit(0.0)).alias("score"),
    )


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
