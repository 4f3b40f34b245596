"""Test the distributed ordering and skew join operators against naive implementations."""

import random
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import sorted_column_values, sorted_tuples
from tillwatch.operators import joins
from tillwatch.operators.ordering import (
    RANGE_COLUMN,
    number_rows,
    with_running_totals,
    split_into_ranges,
)
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.operators.reshape import create_local_df
from tillwatch.operators.selection import select_ranks, with_bucket_index

RNG = random.Random(5)
VALUES = {
    "double": [
        [RNG.gauss(0, 1) for _ in range(5_000)],
        [1e9 + RNG.random() * 1e-4 for _ in range(5_000)] + [1.001e9],
        [2.5] * 2_000 + [2.5 + RNG.uniform(-1e-3, 1e-3) for _ in range(3_000)],
        [-1.7e308, -5e-324, 0.0, -0.0, 5e-324, 1e-320, 1.7e308],
    ],
    "bigint": [
        [RNG.randrange(-(2**63), 2**63) for _ in range(5_000)] + [-(2**63), 2**63 - 1],
        [2**62 + n for n in range(5_000)],
    ],
}


@pytest.mark.parametrize("kind", VALUES)
def test_select_ranks_matches_full_sort(spark, kind):
    groups = VALUES[kind]
    rows = [(n, value) for n, values in enumerate(groups) for value in [*values, None]]

    def get_ranks(n_non_null, _):
        return [n_non_null * step // 13 for step in range(15)]

    actual = select_ranks(
        create_local_df(spark, rows, f"group int, value {kind}"), get_ranks
    )
    for n, values in enumerate(map(sorted, groups)):
        expected = {
            rank: values[rank]
            for rank in get_ranks(len(values), 1)
            if rank < len(values)
        }
        assert actual[n] == (len(values), 1, expected)


@pytest.mark.parametrize("filled", [False, True])
def test_exact_quantiles_match_numpy_for_any_null_count(spark, filled):
    probabilities = [0, 0.1, 0.25, 0.5, 0.75, 1]
    n_rows = 9
    non_null = {
        f"c{n}": [RNG.randint(0, 30) / 2 for _ in range(n)] for n in range(n_rows + 1)
    }
    padded = [values + [None] * (n_rows - len(values)) for values in non_null.values()]
    df = create_local_df(
        spark, zip(*padded), ", ".join(f"{name} double" for name in non_null)
    )

    actual = exact_quantiles(df, list(non_null), probabilities, filled)
    assert actual.pop("c0") == (n_rows, [None] * len(probabilities))
    for name, (n_missing, quantiles) in actual.items():
        values = non_null[name] + [np.median(non_null[name])] * (
            n_missing if filled else 0
        )
        assert quantiles == pytest.approx(np.quantile(values, probabilities))


@pytest.mark.parametrize(
    "bounds", [[], [3], [-2, 0, 0, 4, 9], range(-30_000, 30_000, 3)]
)
def test_bucket_index_matches_bisect_right(spark, bounds):
    bucketed_df = with_bucket_index(spark.range(-4, 12), "id", bounds, "part")
    assert sorted_tuples(bucketed_df) == [
        (key, bisect_right(bounds, key)) for key in range(-4, 12)
    ]


def test_running_totals_continue_across_ranges(spark):
    df = spark.range(600).selectExpr(
        "id % 5 = 0 AS small", "id AS value", "id % 7 AS n"
    )
    ranged_df = split_into_ranges(df, "value")
    assert ranged_df.filter("NOT small").select(RANGE_COLUMN).distinct().count() > 2

    totals_df = with_running_totals(
        ranged_df, ["small"], "value", ["n"], previous=["value"]
    )
    for is_small in (False, True):
        values = [value for value in range(600) if (value % 5 == 0) == is_small]
        sums = list(accumulate(value % 7 for value in values))
        group_df = totals_df.filter(F.col("small") == is_small)
        assert sorted_tuples(
            group_df, "value", "previous_value", "n_upto", "n_total"
        ) == [(*row, sums[-1]) for row in zip(values, [None, *values], sums)]


def test_ranges_preserve_sort_order_of_extreme_and_missing_values(spark, setting):
    setting("spark.sql.shuffle.partitions", 20)
    values = [
        None,
        -np.inf,
        -1.7e308,
        -5e-324,
        0.0,
        0.3,
        0.1 + 0.2,
        1e22,
        np.inf,
        np.nan,
    ]
    df = spark.createDataFrame(enumerate(values), "place int, value double")
    range_ids = [
        range_id
        for _, range_id in sorted_tuples(
            split_into_ranges(df, "value"), "place", RANGE_COLUMN
        )
    ]
    assert range_ids == [0, *range(8), 7]


def test_row_numbers_are_consecutive_and_follow_sort_order(spark):
    df = spark.range(500).selectExpr("id * 37 % 503 AS key")
    numbered_df, n_rows = number_rows(df, "n", start=2**40, order=["key"])
    assert n_rows == 500
    assert [n for _, n in sorted_tuples(numbered_df, "key", "n")] == list(
        range(2**40, 2**40 + 500)
    )
    assert sorted_column_values(number_rows(df, "n")[0], "n") == list(range(1, 501))


def test_skewed_join_distributes_hot_key_and_matches_regular_join(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(3_000).selectExpr("id", "if(id % 3 = 0, 7, id) AS key")
    lookup_df = spark.range(2_000).selectExpr("id AS key", "-id AS partner")
    for how in ("inner", "left", "semi"):
        joined_df = joins.skewed_join(skewed_df, lookup_df, "key", "id", how)
        assert sorted_tuples(joined_df) == sorted_tuples(
            skewed_df.join(lookup_df, "key", how)
        )
    partition_ids_df = joined_df.withColumn("task", F.spark_partition_id())
    assert (
        max(
            sorted_column_values(
                partition_ids_df.filter("key = 7").groupBy("task").count(), "count"
            )
        )
        < 800
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_history_joins_match_with_and_without_broadcast(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    history_df = spark.range(0, 100, 2)
    batch_df = spark.range(90, 110, 3)
    assert sorted_column_values(
        joins.semi_join_history(history_df, batch_df, ["id"]), "id"
    ) == [90, 96]
    unmatched_df = joins.anti_join_history(
        batch_df, history_df.union(history_df), ["id"]
    )
    assert sorted_column_values(unmatched_df, "id") == [93, 99, 102, 105, 108]
    lookup_df = batch_df.withColumn("partner", -F.col("id"))
    joined_df = joins.lookup_join(history_df, lookup_df, "id", "id")
    assert sorted_tuples(joined_df) == sorted_tuples(
        history_df.join(lookup_df, "id", "left")
    )


def test_history_joins_handle_sparse_and_extreme_keys(spark):
    keys = [-(2**63), -(10**12), -(10**9), -3, 0, 1, 50, 10**6, 10**15, 2**63 - 1]
    df = create_local_df(spark, zip("jihgfedcba", keys), "name string, key bigint")
    assert joins.anti_join_history(df, df, ["name", "key"]).isEmpty()
    assert joins.semi_join_history(df, df.limit(0), ["name", "key"]).isEmpty()


def test_interval_lookup_handles_any_interval_length(spark):
    starts = [0, 1, 2, 70, 5_000, 2**40, 2**40 + 1, 2**62]
    ends = [start - 1 for start in starts[1:]] + [2**62 + 5]
    points = sorted({*starts, *ends, 4_096, 2**50})
    matched_df = joins.interval_lookup(
        create_local_df(
            spark, [(1, point) for point in points], "key int, point bigint"
        ),
        create_local_df(
            spark,
            [(1, *bounds) for bounds in zip(starts, ends)],
            "key int, a long, b long",
        ),
        *("key", "point", "a", "b"),
    )
    assert sorted_tuples(matched_df, "point", "a") == [
        (p, starts[bisect_right(starts, p) - 1]) for p in points
    ]
