"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.session import materialize

HOT_KEY_SHARE = 0.01
MAX_BROADCAST_KEYS = 1_000_000
_MAX_RANGES = 4
_BITS_PER_LEVEL = 6


def skewed_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which is unique on `key`, salting hot keys across all partitions.

    A frequent-items pass finds at most 100 keys, including every key with at least 1% of `df`.
    Only those rows are salted, using a hash of the `salt_by` column, and only their matching
    lookup rows are replicated. `how` must be inner or one of the left join types.
    """
    hot_keys = df.select(key).freqItems([key], HOT_KEY_SHARE).first()[0]
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_count = F.when(F.col(key).isin(hot_keys), n_salts).otherwise(1)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), salt_count))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left-join a narrow, usually small lookup table by broadcast, or `skewed_join` if large."""
    lookup_df = materialize(lookup_df)
    if lookup_df.count() <= MAX_BROADCAST_KEYS:
        return df.join(F.broadcast(lookup_df), key, "left")
    return skewed_join(df, lookup_df, key, salt_by, "left")


def semi_join_history(
    history_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large `history_df`, unique on `keys`, whose keys appear in `df`.

    `df` is read more than once, so it should be stored or checkpointed.
    """
    pruned_df, is_exact = _prune_history(history_df, df, keys)
    return pruned_df if is_exact else pruned_df.join(df, list(keys), "semi")


def anti_join_history(
    df: DataFrame, history_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose `keys` are absent from a large, possibly skewed history."""
    existing_df, _ = _prune_history(history_df.select(*keys), df, keys)
    return df.join(existing_df.distinct(), list(keys), "left_anti").select(*df.columns)


def interval_lookup(
    points_df: DataFrame,
    intervals_df: DataFrame,
    key: str,
    point: str,
    first: str,
    last: str,
) -> DataFrame:
    """Range-join each point to the interval with the same `key` and `first` <= `point` <= `last`.

    Positions must be non-negative longs and a key's intervals must be disjoint. Each interval is
    binned at the smallest of eleven bin sizes that is at least its length. It then overlaps at
    most two bins and a bin holds at most 66 intervals, so the lookup is an equi-join with bounded
    fan-out even if one interval covers most positions.
    """
    length = F.col(last) - F.col(first) + 1
    level = F.greatest(F.ceil(F.log2(length) / _BITS_PER_LEVEL), F.lit(1))
    binned_df = intervals_df.withColumn(
        "_bits", F.least(level * _BITS_PER_LEVEL, F.lit(63)).cast("int")
    )
    bins = F.expr(f"sequence(shiftright({first}, _bits), shiftright({last}, _bits))")
    bit_shifts = [*range(_BITS_PER_LEVEL, 63, _BITS_PER_LEVEL), 63]
    probes_df = points_df.withColumn("_bits", F.explode(F.lit(bit_shifts)))
    return (
        probes_df.withColumn("_cell", F.expr(f"shiftright({point}, _bits)"))
        .join(binned_df.withColumn("_cell", F.explode(bins)), [key, "_bits", "_cell"])
        .filter(F.col(point).between(F.col(first), F.col(last)))
        .drop("_bits", "_cell")
    )


def _prune_history(
    history_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Prune the history without a shuffle, and report whether only keys in `df` remain.

    Filtering on the key ranges of `df` enables file skipping through Parquet statistics. If `df`
    is small enough, a broadcast semi-join on its keys is applied as well.
    """
    n_rows, in_range = _build_key_range_filter(df, keys)
    if n_rows > MAX_BROADCAST_KEYS:
        return history_df.filter(in_range), False
    return (
        history_df.filter(in_range).join(
            F.broadcast(df.select(*keys)), list(keys), "semi"
        ),
        True,
    )


def _build_key_range_filter(df: DataFrame, keys: Sequence[str]) -> tuple[int, Column]:
    """Return the row count of `df` and a predicate that covers all its keys with a few ranges.

    The ranges exclude the widest gaps in the last key, which must be numeric. This stops one old
    ID in a batch of new ones, such as a probe's, from forcing a scan of all history in between.
    """
    log_bucket = F.expr(f"int(4 * signum({keys[-1]}) * log1p(abs(double({keys[-1]}))))")
    bounds = F.struct(*map(F.min, keys)).alias("low"), F.struct(
        *map(F.max, keys)
    ).alias("high")
    buckets = df.groupBy(log_bucket).agg(F.count("*").alias("n"), *bounds).collect()
    buckets.sort(key=lambda bucket: bucket.low[-1])
    gaps = {
        i: buckets[i].low[-1] - buckets[i - 1].high[-1] for i in range(1, len(buckets))
    }
    split_points = sorted(
        {0, *nlargest(_MAX_RANGES - 1, gaps, key=gaps.get), len(buckets)}
    )

    in_range = F.lit(False)
    for start, stop in pairwise(split_points):
        in_range |= F.col(keys[-1]).between(
            buckets[start].low[-1], buckets[stop - 1].high[-1]
        )
    for i, key in enumerate(keys[:-1] if buckets else ()):
        in_range &= F.col(key).between(
            min(b.low[i] for b in buckets), max(b.high[i] for b in buckets)
        )
    return sum(bucket.n for bucket in buckets), in_range
