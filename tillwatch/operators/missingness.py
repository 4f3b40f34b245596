"""Missing-value counts, missingness patterns and Little's MCAR test."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.control import run_in_parallel
from tillwatch.functions.tails import SIGNIFICANCE_LEVEL, chi_square_tail
from tillwatch.functions.values import number, sum_or_zero
from tillwatch.operators.correlation import aggregate_column_pairs, covariance_matrix
from tillwatch.operators.reshape import (
    cast_to_double,
    create_local_df,
    position_in,
    with_rank,
    explode_records,
    summarize_columns,
)
from tillwatch.operators.selection import RankedValues, select_ranks, with_bucket_index
from tillwatch.schema import FEATURES, NON_FLAG_FEATURES

N_BANDS = 100


def missing_values(df: DataFrame) -> DataFrame:
    """Return the columns that have missing values, ranked by missing count."""
    counts = summarize_columns(
        df,
        df.columns,
        lambda name: {
            "column_name": F.lit(name),
            "n_missing": F.count_if(number(name).isNull()),
            "n_rows": F.count("*"),
        },
    )
    incomplete = counts.where("n_missing > 0").selectExpr(
        "column_name", "n_missing", "100 * n_missing / n_rows AS missing_pct"
    )
    return with_rank(
        incomplete, F.desc("n_missing"), position_in(df.columns, "column_name")
    )


def summarize_by_missing_pattern(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by feature missingness pattern into at most 2^12 rows, shared by several reports.

    Each row has the row `count` and any `extra_aggs`. For each column of `df`, a struct holds the
    non-null count `n`, the `sum`, and whether all values are integers (`whole`).
    """
    column_stats = (
        F.struct(
            F.count(name).alias("n"),
            F.sum(name).alias("sum"),
            F.every(F.col(name) == F.rint(name)).alias("whole"),
        ).alias(name)
        for name in df.columns
    )
    null_bitmask = sum(
        F.isnull(name).cast("int") * 2**bit for bit, name in enumerate(FEATURES)
    )
    grouped = cast_to_double(df, df.columns).groupBy(null_bitmask.alias("gaps"))
    return grouped.agg(F.count("*").alias("count"), *column_stats, *extra_aggs)


def gap_correlations(
    summary: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Correlate missingness for every ordered feature pair, from `summarize_by_missing_pattern`."""
    missing_flags = ((F.col(name)["n"] == 0).alias(name) for name in features)
    counts = aggregate_column_pairs(
        summary.select(*missing_flags, "count"),
        features,
        "feature",
        sum_or_zero(F.expr("if(a AND b, count, 0)")).alias("n_both_missing"),
        F.expr("double(sum(if(a AND NOT b, count, 0))) AS only_a"),
        F.expr("double(sum(if(b AND NOT a, count, 0))) AS only_b"),
        F.expr("double(sum(if(a OR b, 0, count))) AS neither"),
    )
    both, only_a, only_b, neither = map(F.col, counts.columns[2:])
    marginal_product = ((both + only_a) * (neither + only_b)) * (
        (both + only_b) * (neither + only_a)
    )
    phi = F.try_divide(both * neither - only_a * only_b, F.sqrt(marginal_product))
    return counts.select("feature_a", "feature_b", both, phi.alias("correlation"))


def describe_missing_patterns(
    summary: DataFrame, features: Sequence[str] = NON_FLAG_FEATURES
) -> DataFrame:
    """Return row count and means per pattern (1 = missing), from `summarize_by_missing_pattern`."""
    pattern = F.concat(*(F.expr(f"if({name}.n = 0, '1', '0')") for name in features))
    means = (
        F.expr(f"try_divide(sum({name}.sum), sum({name}.n)) AS mean_{name}")
        for name in features
    )
    return summary.groupBy(pattern.alias("pattern")).agg(
        F.sum("count").alias("n_rows"), *means
    )


def count_missing_by_band(df: DataFrame, n_bands: int = N_BANDS) -> DataFrame:
    """Count missing values per feature in equal-sized bands of rows ordered by id."""

    def band_start_ranks(n_rows: int, _: int = 0) -> list[int]:
        return [-(-band * n_rows // n_bands) for band in range(1, n_bands)]

    ids = select_ranks(df.select(F.lit(0), "id"), band_start_ranks).get(
        0, RankedValues(0, 0, {})
    )
    first_ids = [
        ids.at[rank] for rank in band_start_ranks(ids.n_present) if rank in ids.at
    ]
    missing_counts = explode_records(
        {"feature": F.lit(name), "n_missing": F.count_if(number(name).isNull())}
        for name in FEATURES
    )
    return (
        with_bucket_index(df, "id", first_ids, "band")
        .groupBy("band")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("n_rows"),
            missing_counts,
        )
        .select("band", "feature", "first_id", "last_id", "n_rows", "n_missing")
    )


def little_mcar_test(
    df: DataFrame, summary: DataFrame, features: Sequence[str] = NON_FLAG_FEATURES
) -> DataFrame:
    """Run Little's (1988) test of whether values are missing completely at random.

    Spark reduces `df` to a covariance matrix, and its `summarize_by_missing_pattern` output to at
    most 2^10 pattern means. Only these are collected to the driver, which computes each pattern's
    distance from the overall means.
    """
    summaries = describe_missing_patterns(summary, features), covariance_matrix(
        df, features
    )
    patterns, pairs = run_in_parallel(
        df.sparkSession, lambda table: table.toPandas(), summaries
    )
    patterns = patterns[patterns["pattern"] != "1" * len(features)].sort_values(
        "pattern"
    )
    means = patterns[[f"mean_{name}" for name in features]].to_numpy(float)
    covariance = pairs.pivot(
        index="feature_a", columns="feature_b", values="covariance"
    )
    covariance = covariance.loc[list(features), list(features)].to_numpy(float)

    statistic = _pattern_distance(patterns["n_rows"].to_numpy(float), means, covariance)
    dof = max(1, int(np.isfinite(means).sum()) - len(features))
    p_value = None if statistic is None else chi_square_tail(statistic, dof)
    reject_mcar = None if p_value is None else p_value < SIGNIFICANCE_LEVEL
    return create_local_df(
        df.sparkSession,
        [(len(patterns), statistic, dof, p_value, reject_mcar)],
        "n_patterns int, chi_square double, degrees_of_freedom int, p_value double, "
        "reject_mcar boolean",
    )


def _pattern_distance(
    counts: np.ndarray, means: np.ndarray, covariance: np.ndarray
) -> float | None:
    """Sum count-weighted squared Mahalanobis distances; return None if a covariance is undefined."""
    observed_masks = np.isfinite(means)
    overall_means = (counts @ np.nan_to_num(means)) / np.maximum(
        counts @ observed_masks, 1
    )
    statistic = 0.0
    for count, mean_diff, observed in zip(
        counts, means - overall_means, observed_masks, strict=True
    ):
        observed_cov = covariance[observed][:, observed]
        if not np.isfinite(observed_cov).all():
            return None
        statistic += (
            count
            * mean_diff[observed]
            @ np.linalg.pinv(observed_cov)
            @ mean_diff[observed]
        )
    return float(statistic)
