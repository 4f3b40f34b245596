"""Covariances and correlations over pairwise-complete observations."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.values import is_fraud
from tillwatch.operators.moments import compute_pairwise_moments
from tillwatch.operators.reshape import (
    cast_to_double,
    position_in,
    with_rank,
    summarize_features,
    with_empty_groups,
)

TOP_INPUTS = 5


def pearson(a: str, b: str) -> Column:
    """Return a Pearson correlation aggregate. Null for a constant column, where `corr` fails."""
    return _correlation_from_moments(
        F.regr_sxx(a, b), F.regr_syy(a, b), F.regr_sxy(a, b)
    )


def aggregate_column_pairs(
    df: DataFrame, columns: Sequence[str], prefix: str, *aggregates: Column
) -> DataFrame:
    """Aggregate every ordered pair of `columns` in a summary DataFrame, exposed as `a` and `b`.

    The aggregates must be symmetric: they are computed for the upper triangle and then mirrored.
    Each row is replicated for every pair, so use `compute_pairwise_moments` for full tables.
    """
    n_cols = len(columns)
    pair_ids = [
        i * n_cols + j for i, j in combinations_with_replacement(range(n_cols), 2)
    ]
    index_a = f"int(pair div {n_cols})"
    index_b = f"pair % {n_cols}"
    pairs_df = (
        df.withColumn("_values", F.array(*columns))
        .drop(*columns)
        .withColumn("pair", F.expr(f"explode(array({', '.join(map(str, pair_ids))}))"))
        .withColumns(
            {"a": F.expr(f"_values[{index_a}]"), "b": F.expr(f"_values[{index_b}]")}
        )
        .drop("_values")
    )
    triangle_df = (
        with_empty_groups(pairs_df, pair=pair_ids).groupBy("pair").agg(*aggregates)
    )
    mirrored = f"array_distinct(array(array({index_a}, {index_b}), array({index_b}, {index_a})))"
    names = F.lit(list(columns))
    return triangle_df.withColumn("_cell", F.expr(f"explode({mirrored})")).select(
        names[F.col("_cell")[0]].alias(f"{prefix}_a"),
        names[F.col("_cell")[1]].alias(f"{prefix}_b"),
        *triangle_df.columns[1:],
    )


def covariance_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the sample covariance of every ordered pair of features."""
    covariance = F.when(F.col("n_pairs") > 1, F.col("ab") / (F.col("n_pairs") - 1))
    moments_df = compute_pairwise_moments(
        cast_to_double(df, features), features, "feature"
    )
    return moments_df.select(
        "feature_a", "feature_b", "n_pairs", covariance.alias("covariance")
    )


def correlation_matrix(numeric_df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of model inputs."""
    correlation = _correlation_from_moments(
        F.col("aa"), F.col("bb"), F.col("ab")
    ).alias("correlation")
    moments_df = compute_pairwise_moments(numeric_df, inputs, "input")
    return moments_df.select("input_a", "input_b", "n_pairs", correlation)


def label_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's correlation with the fraud label."""
    labelled_df = df.withColumn("fraud", is_fraud().cast("double"))
    return summarize_features(
        labelled_df, columns, ["fraud"], correlation=pearson("value", "fraud")
    )


def rank_by_label_correlation(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    """Rank inputs by signed correlation with fraud, then format and rank the top five as text."""
    correlation = F.col("correlation")
    report_df = with_rank(
        label_correlations(df, inputs).withColumnRenamed("feature", "input_name"),
        correlation.desc_nulls_last(),
        position_in(inputs, "input_name"),
    )
    is_top = (F.col("rank_no") <= TOP_INPUTS) & correlation.isNotNull()
    report_df = report_df.withColumn(
        "top_text", F.when(is_top, F.format_string("%.4f", correlation))
    )
    report_df = with_rank(
        report_df, F.desc_nulls_last("top_text"), "rank_no", name="top_text_rank"
    )
    return report_df.withColumn("top_text_rank", F.when(is_top, F.col("top_text_rank")))


def _correlation_from_moments(
    sum_sq_a: Column, sum_sq_b: Column, sum_products: Column
) -> Column:
    correlation = F.try_divide(sum_products, F.sqrt(sum_sq_a) * F.sqrt(sum_sq_b))
    return F.when(F.abs(correlation) > 1 - 1e-15, F.signum(correlation)).otherwise(
        correlation
    )
