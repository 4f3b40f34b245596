"""Shared DataFrame helpers for corpus operators: deduplication, materialization and joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import new_scratch_path

MAX_BROADCAST_VALUES = 2_000_000
MAX_HOT_KEYS = 10_000
# Bloom filter size in 64-bit words. Above `MAX_FILTER_KEYS`, most rows would pass the filter.
FILTER_WORDS = 1_000_000
MAX_FILTER_KEYS = 32 * FILTER_WORDS

# Offsets in a key's hash from which its three Bloom filter bit positions are read.
_BLOOM_BIT_SHIFTS = (46, 52, 58)


def dedup_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping all columns. Only ids are shuffled if all are unique.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts last
    is kept.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = F.struct("*")
    canonical_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("chosen")
    return docs.groupBy("doc_id").agg(canonical_row).select("chosen.*")


def dedup_texts_by_doc_id(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, deduplicated with `dedup_by_doc_id`."""
    return dedup_by_doc_id(docs.select(F.col("doc_id").cast("long"), "text"))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so it survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a materialized table's numeric and array values; hint broadcast if few, else merge."""
    _, n_values = _count_rows_and_values(df)
    return F.broadcast(df) if n_values <= MAX_BROADCAST_VALUES else df.hint("merge")


def bloom_filtered_join(
    corpus: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a corpus to a materialized lookup table on integer `keys`, minimizing shuffled text.

    A small lookup table is broadcast. For a larger one, a fixed-size Bloom filter is broadcast and
    only rows that pass it are shuffled. Above `MAX_FILTER_KEYS`, all rows are shuffled. Every
    strategy gives the same result. `how` is inner, semi, left or anti; left and anti joins may
    scan the corpus twice.
    """
    keys = list(keys)
    n_rows, n_values = _count_rows_and_values(lookup)
    if n_values <= MAX_BROADCAST_VALUES:
        return corpus.join(F.broadcast(lookup), keys, how)
    if n_rows > MAX_FILTER_KEYS:
        return corpus.join(lookup.hint("merge"), keys, how)
    candidates, unmatched = _split_by_bloom_filter(corpus, lookup, keys)
    joined = candidates.join(lookup.hint("merge"), keys, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def skew_aware_join(
    df: DataFrame, summary: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join `df` to a narrow `summary` that has one row per `key` and its weight in column `n`.

    The top `MAX_HOT_KEYS` keys by weight use a broadcast join. Their rows are salted by `salt_by`
    in the shuffle join for the remaining keys, so that no single key overloads a task.
    """
    summary = materialize(summary, "summary")
    payload = F.struct(*(name for name in summary.columns if name != key))
    hot_summary = (
        summary.orderBy(F.desc("n"), key)
        .limit(MAX_HOT_KEYS)
        .select(key, payload.alias("hot"))
    )
    salted_summary = summary.select(
        key, F.hash(key).alias("salt"), payload.alias("other")
    )
    return (
        df.join(F.broadcast(hot_summary), key, "left")
        .withColumn(
            "salt", F.when(F.isnull("hot"), F.hash(key)).otherwise(F.hash(salt_by))
        )
        .join(salted_summary, [key, "salt"], "left")
        .withColumn("facts", F.coalesce("hot", "other"))
        .filter("facts IS NOT NULL")
        .select(*df.columns, "facts.*")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _count_rows_and_values(df: DataFrame) -> tuple[int, int]:
    """Return the row count and total value count of a table of numeric and array columns."""
    values_per_row = F.lit(len(df.columns))
    for name, dtype in df.dtypes:
        if dtype.startswith("array"):
            values_per_row += F.coalesce(F.array_size(name), F.lit(0))
    n_rows, n_values = df.agg(F.count("*"), F.sum(values_per_row)).first()
    return n_rows, n_values or 0


def _split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose keys may be in `lookup` and rows whose keys definitely are not."""
    key_hash = F.xxhash64(*(F.col(key).cast("long") for key in keys))
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_BIT_SHIFTS
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom = F.broadcast(
        lookup.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))
    )
    might_contain = (bloom["word"] == word_index) & (
        mask.bitwiseAND(F.bitwise_not(bloom["bits"])) == 0
    )
    return df.join(bloom, might_contain, "semi"), df.join(bloom, might_contain, "anti")
