"""Tail probabilities for converting test statistics to p-values."""

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGNIFICANCE_LEVEL = 0.05


def chi_square_tail(statistic: float, degrees_of_freedom: int) -> float:
    """Return the probability that a chi-square variable exceeds `statistic`.

    For integer degrees of freedom the tail is a finite sum of Poisson-like terms (Abramowitz and
    Stegun, 26.4.4 and 26.4.5). Terms far from the peak at `statistic / 2` underflow and are
    skipped, so the cost grows with the square root of the statistic.
    """
    if statistic <= 0 or degrees_of_freedom <= 0:
        return 1.0
    half = statistic / 2
    n_terms, is_odd = divmod(int(degrees_of_freedom), 2)
    peak = min(int(half), n_terms)
    radius = int(40 * math.sqrt(half)) + 200
    powers = (
        k + is_odd / 2
        for k in range(max(0, peak - radius), min(n_terms, peak + radius))
    )
    series = math.fsum(
        math.exp(p * math.log(half) - half - math.lgamma(p + 1)) for p in powers
    )
    return min(1.0, series + is_odd * math.erfc(math.sqrt(half)))


def chi_square_p_value(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Apply `chi_square_tail` row by row, propagating nulls. Intended for small result sets."""

    @F.pandas_udf("double")
    def chi_square_tails(statistics: pd.Series, dofs: pd.Series) -> pd.Series:
        p_values = [
            None if pd.isna(value) or pd.isna(dof) else chi_square_tail(value, dof)
            for value, dof in zip(statistics, dofs, strict=True)
        ]
        return pd.Series(p_values, dtype="float64")

    return chi_square_tails(statistic, degrees_of_freedom)


def normal_p_value(z_score: Column) -> Column:
    """Return the two-sided p-value under the standard normal distribution."""
    return chi_square_p_value(z_score * z_score, F.lit(1))


def kolmogorov_p_value(x: Column) -> Column:
    """Return the upper tail probability of the limiting Kolmogorov distribution.

    Uses two series expansions: one converges quickly above 1 and the other below. Four terms
    of each reach double precision in its range.
    """
    x_squared = x * x
    large_x_series = sum(
        2 * (-1) ** (k - 1) * F.exp(-2 * k * k * x_squared) for k in (1, 2, 3, 4)
    )
    small_x_series = sum(
        F.exp(-((k * math.pi) ** 2) / 8 / x_squared) for k in (1, 3, 5, 7)
    )
    return (
        F.when(x >= 1, large_x_series)
        .when(x > 0.1, 1 - math.sqrt(2 * math.pi) / x * small_x_series)
        .when(x >= 0, 1.0)
    )
