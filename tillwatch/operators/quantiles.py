"""Exact and approximate quantiles of features.

Spark's `percentile` collects all of a column's distinct values in one task. The exact quantiles
here look up only the few ranks needed for interpolation.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.values import number
from tillwatch.operators.reshape import (
    cast_to_double,
    unpivot_features,
    explode_records,
)
from tillwatch.operators.selection import RankedValues, select_ranks

# Maximum relative rank error of an approximate quantile.
RANK_ERROR = 0.0002


class Quantiles(NamedTuple):
    """A feature's missing count and quantiles. Each quantile is None if there are no values."""

    n_missing: int
    values: list[float | None]


def exact_quantiles(
    df: DataFrame,
    features: Sequence[str],
    probabilities: Sequence[float],
    filled: bool = False,
) -> dict[str, Quantiles]:
    """Compute each feature's exact quantiles by linear interpolation over its non-missing values.

    If `filled` is set, compute them as if missing values had been imputed with the median.
    """

    def get_weights(n_present: int, n_missing: int) -> list[dict[int, float]]:
        return [
            _rank_weights(p, n_present, n_missing if filled else 0)
            for p in probabilities
        ]

    ranked = select_ranks(
        unpivot_features(df, features),
        lambda *counts: set().union(*get_weights(*counts)),
    )
    quantiles = {}
    for position, name in enumerate(features):
        n_present, n_missing, by_rank = ranked.get(position, RankedValues(0, 0, {}))
        values = [
            _interpolate(by_rank, w) if n_present else None
            for w in get_weights(n_present, n_missing)
        ]
        quantiles[name] = Quantiles(n_missing, values)
    return quantiles


def approximate_quantiles(
    df: DataFrame, features: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Estimate each feature's quantiles in a single scan, using tree-aggregated sketches."""
    estimates = cast_to_double(df, features).approxQuantile(
        list(features), list(probabilities), RANK_ERROR
    )
    return {
        name: values or [None] * len(probabilities)
        for name, values in zip(features, estimates, strict=True)
    }


def quantile_estimates(
    df: DataFrame, features: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return one `estimate` per feature and percentile, with the exact non-missing count."""
    estimates = approximate_quantiles(
        df, features, [percent / 100 for percent in percents]
    )
    return df.agg(
        explode_records(
            {
                "feature": F.lit(name),
                "percent": F.lit(percent),
                "n_values": F.count(number(name)),
                "estimate": F.lit(estimate).cast("double"),
            }
            for name in features
            for percent, estimate in zip(percents, estimates[name], strict=True)
        )
    )


def _rank_weights(
    probability: float, n_present: int, n_imputed: int
) -> dict[int, float]:
    """Return a quantile's weights by original rank, after adding `n_imputed` copies of the median.

    The imputed values sort into the middle and shift the ranks of the upper half.
    """
    position = probability * (n_present + n_imputed - 1)
    median_rank = (n_present - 1) / 2
    weights: dict[int, float] = {}
    for rank, weight in _interpolation_weights(position):
        source_position = min(rank, max(median_rank, rank - n_imputed))
        for source_rank, source_weight in _interpolation_weights(source_position):
            weights[source_rank] = weights.get(source_rank, 0) + weight * source_weight
    return weights


def _interpolation_weights(position: float) -> list[tuple[int, float]]:
    lower = math.floor(position)
    fraction = position % 1
    return (
        [(lower, 1 - fraction), (lower + 1, fraction)] if fraction else [(lower, 1.0)]
    )


def _interpolate(by_rank: dict[int, float], weights: dict[int, float]) -> float:
    low = by_rank[min(weights)]
    high = by_rank[max(weights)]
    return (
        low
        if low == high
        else sum(by_rank[rank] * weight for rank, weight in weights.items())
    )
