"""Second moments of all column pairs, computed in a single scan without duplicating rows.

Each task multiplies every Arrow batch by its transpose and emits one partial aggregate per pair,
regardless of row count. Values are centred on an approximate median to avoid losing precision
when the mean is large.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.values import sum_or_zero
from tillwatch.operators.reshape import with_empty_groups

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sum of squared deviations below this fraction of the sum of squares is treated as rounding error.
_NOISE_TOLERANCE = 1e-12
_PARTIAL_MOMENTS_SCHEMA = "pair bigint, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"


def compute_pairwise_moments(
    df: DataFrame, columns: Sequence[str], prefix: str
) -> DataFrame:
    """Compute moments for every ordered pair of `columns`, over the `n_pairs` rows with both values.

    The column names are in `<prefix>_a` and `<prefix>_b`. `aa`, `bb` and `ab` are the sums of
    squares and cross-products of deviations from the means; they are exactly 0 for a constant column.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    partials = numeric_df.mapInArrow(_partial_moments, _PARTIAL_MOMENTS_SCHEMA)
    mean_offsets = {
        side: F.col(f"mean_{side}")
        - F.max(f"mean_{side}").over(Window.partitionBy("pair"))
        for side in "ab"
    }
    names, n_cols = F.lit(list(columns)), len(columns)
    return (
        with_empty_groups(partials, pair=range(n_cols**2))
        .withColumns(mean_offsets)
        .groupBy("pair")
        .agg(
            sum_or_zero("n").alias("n_pairs"), *map(_merge_moments, ("aa", "bb", "ab"))
        )
        .select(
            names[F.expr(f"int(pair div {n_cols})")].alias(f"{prefix}_a"),
            names[F.expr(f"int(pair % {n_cols})")].alias(f"{prefix}_b"),
            *("n_pairs", "aa", "bb", "ab"),
        )
    )


def _merge_moments(moment_col: str) -> Column:
    """Sum the per-partition moments and add the correction for differences between their means."""
    n, (first, second) = F.col("n"), map(F.col, moment_col)
    correction = F.sum(n * first * second) - F.sum(n * first) * F.sum(
        n * second
    ) / F.sum(n)
    return (F.sum(moment_col) + correction).alias(moment_col)


def _partial_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    centres, sums = None, 0
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        observed = ~np.isnan(values)
        centres = np.full(len(values), np.nan) if centres is None else centres
        for column in np.flatnonzero(np.isnan(centres) & observed.any(axis=1)):
            centres[column] = np.nanquantile(values[column], 0.5, method="lower")
        centred = np.where(observed, values - centres[:, None], 0)
        mask = observed.astype(float)
        sums += np.array(
            [mask @ mask.T, centred @ mask.T, centred**2 @ mask.T, centred @ centred.T]
        )
    if centres is None:
        return
    n, sum_values, sum_squares, sum_products = sums
    means = sum_values / np.maximum(n, 1)
    m2 = sum_squares - sum_values * means
    m2[m2 <= _NOISE_TOLERANCE * sum_squares] = 0
    comoments = np.where((m2 > 0) & (m2.T > 0), sum_products - sum_values * means.T, 0)
    means += centres[:, None]
    pair_indices = np.flatnonzero(n)
    matrices = n.astype(np.int64), means, means.T, m2, m2.T, comoments
    names = [field.split()[0] for field in _PARTIAL_MOMENTS_SCHEMA.split(", ")]
    yield pa.record_batch(
        [pair_indices, *(matrix.ravel()[pair_indices] for matrix in matrices)], names
    )
