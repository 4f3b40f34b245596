"""Distribution distances between one baseline and many periods of current data.

Joining every period to the full baseline would replicate the baseline once per period. Instead,
the baseline is aggregated once and each period is evaluated only at its own values, so the cost
grows only with the current data. Both inputs have `feature`, `value` and `count` columns.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.values import sum_or_zero
from tillwatch.operators.drift import MIN_DEVIATION, distance_from, jensen_shannon_term
from tillwatch.operators.joins import interval_lookup
from tillwatch.operators.ordering import (
    RANGE_COLUMN,
    with_running_totals,
    split_into_ranges,
)
from tillwatch.session import materialize


def jensen_shannon_by_period(
    current: DataFrame, baseline: DataFrame, period_col: str
) -> DataFrame:
    """Compute `n_current` and the Jensen-Shannon distance (`score`) per period and feature.

    Nulls are excluded from both distributions, but their period and feature stay in the result.
    Only the totals are broadcast: one row per feature and calendar day.
    """
    baseline_counts = baseline.filter("value IS NOT NULL").withColumnRenamed(
        "count", "n"
    )
    current = current.withColumn("count", F.expr("if(value IS NULL, 0, count)"))
    totals = (
        current.groupBy(period_col, "feature")
        .agg(F.sum("count").alias("n_current"))
        .join(
            baseline_counts.groupBy("feature").agg(F.sum("n").alias("n_baseline")),
            "feature",
            "left",
        )
    )
    term = jensen_shannon_term(
        F.expr("coalesce(n, 0) / n_baseline"), F.expr("try_divide(count, n_current)")
    )
    # Baseline categories absent from a period are combined into a single term.
    absent_fraction = 1 - sum_or_zero("n") / F.max("n_baseline")
    divergence = F.sum(term) + absent_fraction * math.log(2) / 2
    return (
        current.join(baseline_counts, ["feature", "value"], "left")
        .join(F.broadcast(totals), [period_col, "feature"])
        .groupBy(period_col, "feature", "n_current")
        .agg(distance_from(divergence).alias("score"))
    )


def wasserstein_by_period(
    current: DataFrame, baseline: DataFrame, period_col: str
) -> DataFrame:
    """Compute `n_current` and the Wasserstein distance per period and feature.

    The distance is in baseline standard deviations, and every current value must occur in the
    baseline. A period's CDF is constant at `level` between consecutive values, so the area between
    the two CDFs follows from the baseline CDF's integral at both ends of that interval. If the
    baseline CDF crosses `level` within an interval, the crossing is looked up by rank and the
    interval is split there.
    """
    baseline_cdf = _integrate_baseline_cdf(baseline)
    group_cols = [period_col, "feature"]
    joined = current.join(baseline_cdf, ["feature", "value"])
    intervals = with_running_totals(
        joined, group_cols, "value", ["count"], ["x", "n_upto", "area"]
    ).withColumn("level", F.expr("(count_upto - count) / count_total"))
    start_area = _signed_cdf_area("previous_")
    end_area = _signed_cdf_area()
    has_crossing = F.expr(
        "previous_n_upto / n_total < level AND level < (n_upto - n) / n_total"
    )
    interval_area = (
        F.when(start_area.isNull(), end_area)
        .when(has_crossing, start_area + end_area)
        .otherwise(F.abs(end_area - start_area))
    )
    tail_area = F.expr("if(count_upto = count_total, area_above, 0)")
    partial_areas = materialize(
        intervals.groupBy(
            *group_cols,
            "n_total",
            F.when(has_crossing, F.col("level")).alias("crossed"),
        )
        .agg(
            F.sum("count").alias("n_current"),
            F.sum(interval_area + tail_area).alias("piece"),
        )
        .withColumnRenamed("crossed", "level")
    )
    crossings = interval_lookup(
        partial_areas.filter("level IS NOT NULL").selectExpr(
            *group_cols, "level", "ceil(level * n_total) AS at"
        ),
        baseline_cdf.withColumn("first_rank", F.expr("n_upto - n + 1")),
        key="feature",
        point="at",
        first="first_rank",
        last="n_upto",
    )
    stddevs = baseline_cdf.groupBy("feature").agg(
        F.expr(
            f"greatest(sqrt(sum(n * x * x) / sum(n)), {MIN_DEVIATION}D) AS deviation"
        )
    )
    return (
        partial_areas.select(*group_cols, "n_current", "piece")
        .union(crossings.select(*group_cols, F.lit(0), -2 * _signed_cdf_area()))
        .groupBy(*group_cols)
        .agg(
            F.sum("n_current").alias("n_current"),
            F.abs(F.sum("piece")).alias("distance"),
        )
        .join(F.broadcast(stddevs), "feature")
        .selectExpr(*group_cols, "n_current", "distance / deviation AS score")
    )


def _signed_cdf_area(prefix: str = "") -> Column:
    """Return the signed area between the baseline CDF and `level`, up to `<prefix>x`."""
    return F.expr(f"{prefix}area - level * {prefix}x")


def _integrate_baseline_cdf(baseline: DataFrame) -> DataFrame:
    """Compute the `area` under the CDF up to each value and the `area_above` the CDF beyond it.

    Positions `x` are centred on the mean to avoid losing precision when values have a large offset.
    """
    counts = baseline.filter("value IS NOT NULL").withColumnRenamed("count", "n")
    bucketed = split_into_ranges(counts, "value")
    means = bucketed.groupBy("feature").agg(F.expr("sum(value * n) / sum(n) AS mean"))
    centred = bucketed.join(F.broadcast(means), "feature").selectExpr(
        "*", "value - mean AS x", "(value - mean) * n AS mass"
    )
    return materialize(
        with_running_totals(centred, ["feature"], "value", ["n", "mass"]).selectExpr(
            *("feature", "value", RANGE_COLUMN, "x", "n", "n_upto", "n_total"),
            "(x * n_upto - mass_upto) / n_total AS area",
            "(mass_total - mass_upto - x * (n_total - n_upto)) / n_total AS area_above",
        )
    )
