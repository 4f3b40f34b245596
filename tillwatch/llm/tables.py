"""Read the corpus tables from a directory of `<name>.parquet` exports."""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read all columns of `documents`, `labels`, `benchmark`, `pages` or `conversations`."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")
