"""Running totals and row numbering that avoid sorting a whole group in one task.

A window partitioned by feature, class or model has only a few partitions, each as large as the
table. These operators split the sort key into ranges, process the ranges in parallel and combine
the results using per-range totals.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.reshape import create_local_df
from tillwatch.operators.selection import with_bucket_index
from tillwatch.session import materialize

RANGE_COLUMN = "_range"
_SAMPLES_PER_RANGE = 50


def split_into_ranges(df: DataFrame, order: str) -> DataFrame:
    """Checkpoint `df` and bucket its rows into evenly sized ranges of the numeric column `order`.

    No shuffle is needed: the boundaries come from a small sample, which only affects load
    balancing. Aggregate to distinct values per group first, since equal values fall into the same
    range and would cause skew.
    """
    checkpointed = materialize(df)
    n_ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(checkpointed.count(), 1))
    sample = (
        checkpointed.select(order).dropna().sample(fraction, seed=0).toArrow()[order]
    )
    chunks = np.array_split(np.sort(sample), n_ranges)
    return with_bucket_index(
        checkpointed,
        order,
        [chunk[0] for chunk in chunks[1:] if len(chunk)],
        RANGE_COLUMN,
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    sum_cols: Sequence[str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum `<name>_upto` and `<name>_total` per group for `sum_cols`.

    `df` must have the range column from `split_into_ranges` and non-null group keys. For each
    column in `previous`, which must increase with `order`, `previous_<name>` holds its value in
    the group's preceding row.
    """
    range_keys = [*group_cols, RANGE_COLUMN]
    group_window = Window.partitionBy(*group_cols).orderBy(RANGE_COLUMN)
    preceding_ranges = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_window = Window.partitionBy(*range_keys).orderBy(order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    range_aggs = [F.sum(name).alias(name) for name in sum_cols]
    totals = {f"{name}_total": F.sum(name).over(all_ranges) for name in sum_cols}
    carry_cols = {
        f"_before_{name}": F.coalesce(F.sum(name).over(preceding_ranges), F.lit(0))
        for name in sum_cols
    }
    output_cols = {
        f"{name}_upto": F.col(f"_before_{name}") + F.sum(name).over(running_window)
        for name in sum_cols
    }
    for name in previous:
        range_aggs.append(F.max(name).alias(f"_last_{name}"))
        carry_cols[f"_previous_{name}"] = F.lag(f"_last_{name}").over(group_window)
        output_cols[f"previous_{name}"] = F.coalesce(
            F.lag(name).over(range_window), f"_previous_{name}"
        )

    range_offsets = (
        df.groupBy(*range_keys)
        .agg(*range_aggs)
        .select(
            *range_keys,
            *(value.alias(name) for name, value in (totals | carry_cols).items()),
        )
    )
    return df.join(range_offsets, range_keys).withColumns(output_cols).drop(*carry_cols)


def number_rows(
    df: DataFrame, output_col: str, start: int = 1, order: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Number rows consecutively from `start` and count them. Rows are shuffled only if `order` is set."""
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(
        df.withColumns(
            {
                RANGE_COLUMN: F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        indexed.groupBy(RANGE_COLUMN).agg(F.count("*"), F.min(output_col)).collect()
    )
    offsets, n_rows = [], 0
    for partition_id, size, first_id in sorted(partition_stats):
        offsets.append((partition_id, start + n_rows - first_id))
        n_rows += size
    offsets_df = create_local_df(
        df.sparkSession, offsets, f"{RANGE_COLUMN} int, _shift bigint"
    )
    joined = indexed.join(F.broadcast(offsets_df), RANGE_COLUMN)
    return (
        joined.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
            RANGE_COLUMN, "_shift"
        ),
        n_rows,
    )
