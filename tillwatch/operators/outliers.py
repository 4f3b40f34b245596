"""Outliers by Tukey's rule: values more than 1.5 interquartile ranges beyond a quartile."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.quantiles import Quantiles, exact_quantiles
from tillwatch.operators.reshape import (
    unpivot_features,
    lookup_by_feature,
    summarize_features,
)
from tillwatch.schema import LABEL, QUANTITIES

QUARTILES = (0.25, 0.5, 0.75)
FENCE_WIDTH = 1.5
# Values within floating-point rounding error of a fence are not outliers.
TOLERANCE = 1e-9


class Fences:
    """Per-feature `QUARTILES` and Tukey fences, as expressions over `unpivot_features` output."""

    def __init__(self, feature_quantiles: Mapping[str, Quantiles]) -> None:
        quartiles = zip(
            *(quantiles.values for quantiles in feature_quantiles.values()), strict=True
        )
        self.q1, self.median, self.q3 = (
            lookup_by_feature(values).cast("double") for values in quartiles
        )
        self.lower = self.q1 - FENCE_WIDTH * (self.q3 - self.q1)
        self.upper = self.q3 + FENCE_WIDTH * (self.q3 - self.q1)

    def is_low(self) -> Column:
        """Return whether `value` is below the lower bound."""
        return F.col("value") < self.lower - TOLERANCE

    def is_high(self) -> Column:
        """Return whether `value` is above the upper bound."""
        return F.col("value") > self.upper + TOLERANCE


def outlier_counts(df: DataFrame, features: Sequence[str] = QUANTITIES) -> DataFrame:
    """Compute quartiles, bounds and outlier counts of the median-imputed features."""
    fences = Fences(exact_quantiles(df, features, QUARTILES, filled=True))
    return summarize_features(
        df,
        features,
        q1=fences.q1,
        q3=fences.q3,
        lower_bound=fences.lower,
        upper_bound=fences.upper,
        n_low=F.count_if(fences.is_low()),
        n_high=F.count_if(fences.is_high()),
    ).withColumn("n_outliers", F.col("n_low") + F.col("n_high"))


def outlier_rows(df: DataFrame, features: Sequence[str] = QUANTITIES) -> DataFrame:
    """Return each outlier with its transaction id. Imputed medians are never outliers."""
    fences = Fences(exact_quantiles(df, features, QUARTILES, filled=True))
    outliers = unpivot_features(df, features, ["id", LABEL]).filter(
        fences.is_low() | fences.is_high()
    )
    return outliers.select(
        "id",
        lookup_by_feature(features).alias("feature"),
        F.col("value").alias("feature_value"),
        F.when(fences.is_low(), "low").otherwise("high").alias("side"),
        F.when(fences.is_low(), fences.lower).otherwise(fences.upper).alias("bound"),
        LABEL,
    )
