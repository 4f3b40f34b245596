"""Exact order statistics (values at given ranks), without sorting or shuffling the rows.

The first scan builds a histogram of narrow cells, and each later scan subdivides only the cells
that contain a target rank. Two scans are usually enough; a trillion distinct values take about
four. Tasks emit only per-cell counts, and the number of cells doesn't grow with the table.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.reshape import create_local_df

_CELLS_PER_DOUBLING = 128
_CELLS_PER_DIVISION = 4_096


class RankedValues(NamedTuple):
    """A group's counts, and the value `at` each target rank of its sorted non-null values."""

    n_present: int
    n_missing: int
    at: dict[int, float]


class _Cell(NamedTuple):
    group: int
    low: float
    high: float
    n: int
    first_rank: int


def select_ranks(
    values: DataFrame, ranks: Callable[[int, int], Iterable[int]]
) -> dict[int, RankedValues]:
    """Find the values at the 0-based `ranks(n_present, n_missing)` for each of a few groups.

    `values` has two columns: the group index and a finite double or a long, null if missing.
    Out-of-range ranks and empty groups are omitted.
    """
    values = values.toDF("group", "value").withColumn("cell", _log_scale_cell("value"))
    n_present = Counter()
    n_missing = Counter()
    cells = []
    counts = _count_cells(values, "group").toArrow().sort_by("low").to_pydict()
    for group, low, high, n in zip(*counts.values(), strict=True):
        if low is None:
            n_missing[group] = n
        else:
            cells.append(_Cell(group, low, high, n, n_present[group]))
            n_present[group] += n
    results = {
        g: RankedValues(n_present[g], n_missing[g], {}) for g in n_present | n_missing
    }
    target_ranks = {g: sorted(set(ranks(n_present[g], n_missing[g]))) for g in results}

    while True:
        unresolved = defaultdict(list)
        for cell in cells:
            first = cell.first_rank
            last = cell.first_rank + cell.n - 1
            for rank in _ranks_between(target_ranks[cell.group], first, last):
                if cell.low == cell.high or rank in (first, last):
                    results[cell.group].at[rank] = (
                        cell.low if rank == first else cell.high
                    )
                else:
                    unresolved[cell].append(rank)
        if not unresolved:
            return results
        cells = _subdivide_cells(values, unresolved)


def with_bucket_index(
    df: DataFrame, key: str, bounds: Sequence[float], name: str
) -> DataFrame:
    """Add a bucket index by binary search: the count of ascending `bounds` <= `key`, 0 if null."""
    # Thousands of bounds parse quickly as a single string, which Catalyst constant-folds.
    bounds_sql = f"cast(split('{','.join(map(str, bounds))}', ',') AS array<{dict(df.dtypes)[key]}>)"
    df = df.withColumn(name, F.lit(0))
    for step in (2**bit for bit in reversed(range(len(bounds).bit_length()))):
        condition = f"{key} >= get({bounds_sql}, {name} + {step - 1})"
        df = df.withColumn(name, F.expr(f"{name} + if({condition}, {step}, 0)"))
    return df


def _ranks_between(ranks: Sequence[int], first: int, last: int) -> Sequence[int]:
    return ranks[bisect_left(ranks, first) : bisect_right(ranks, last)]


def _log_scale_cell(column: str) -> Column:
    """Compute the initial cell index on a log scale, so the value range need not be known."""
    # The offset keeps the logarithm of even the smallest double above 0, preserving the sign.
    magnitude = f"floor((log2(abs(double({column}))) + 1100) * {_CELLS_PER_DOUBLING})"
    return F.expr(f"if({column} = 0, 0, int(signum({column})) * int({magnitude}))")


def _subdivide_cells(
    values: DataFrame, ranks_by_cell: Mapping[_Cell, Sequence[int]]
) -> list[_Cell]:
    """Split each cell into equal-width subcells and return those containing a target rank."""
    value_type = dict(values.dtypes)["value"]
    schema = (
        f"group int, low {value_type}, high {value_type}, n bigint, first_rank bigint"
    )
    cells_df = create_local_df(values.sparkSession, ranks_by_cell, schema)
    matched_df = (
        values.join(
            F.broadcast(cells_df.withColumn("cell", _log_scale_cell("low"))),
            ["group", "cell"],
        )
        .filter("value >= low AND value <= high")
        .withColumn(
            "cell", F.expr(f"int((value - low) / (high - low) * {_CELLS_PER_DIVISION})")
        )
    )
    ranks_sql = _long_array(
        rank for cell_ranks in ranks_by_cell.values() for rank in cell_ranks
    )
    running_count = F.sum("n").over(
        Window.partitionBy("group", "first_rank").orderBy("low")
    )
    subcells_df = (
        _count_cells(matched_df, "group", "first_rank")
        .withColumn("first_rank", F.col("first_rank") + running_count - F.col("n"))
        .filter(
            f"exists({ranks_sql}, rank -> first_rank <= rank AND rank < first_rank + n)"
        )
    )
    return [_Cell(*row) for row in subcells_df.select(*_Cell._fields).collect()]


def _count_cells(values: DataFrame, *keys: str) -> DataFrame:
    agg_exprs = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n"),
    )
    return values.groupBy(*keys, "cell").agg(*agg_exprs).drop("cell")


def _long_array(numbers: Iterable[int]) -> str:
    return f"array({', '.join(f'{number}L' for number in numbers)})"
