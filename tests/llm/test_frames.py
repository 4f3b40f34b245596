"""Tests for the join helpers that mitigate key skew and avoid shuffling a large corpus."""

import pytest
from pyspark.sql import functions as F

from tillwatch.llm import frames


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, setting, monkeypatch):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "MAX_HOT_KEYS", 2)
    skewed_df = spark.range(4000).withColumn(
        "key", F.expr("if(id < 3000, -1, id % 100)")
    )
    key_counts = skewed_df.groupBy("key").agg(F.count("*").alias("n"))
    joined = frames.skew_aware_join(skewed_df, key_counts, "key", "id")
    partition_stats = (
        joined.groupBy(F.spark_partition_id()).agg(F.count("*"), F.sum("n")).collect()
    )
    assert max(n_rows for _, n_rows, _ in partition_stats) < 1300
    assert sum(total for *_, total in partition_stats) == 3000 * 3000 + 1000 * 10


def test_broadcasts_only_tables_within_value_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 100)
    for array_length, expected_strategy in (
        (5, "BroadcastHashJoin"),
        (50, "SortMergeJoin"),
    ):
        arrays_df = spark.range(10).withColumn(
            "items", F.array_repeat("id", array_length)
        )
        spark.range(10).join(frames.broadcast_if_small(arrays_df), "id").explain()
        assert expected_strategy in capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "semi", "left", "anti"])
@pytest.mark.parametrize(
    "bounds",
    [
        {},
        {"MAX_BROADCAST_VALUES": 0, "FILTER_WORDS": 3},
        {"MAX_BROADCAST_VALUES": 0, "MAX_FILTER_KEYS": 0},
    ],
    ids=["broadcast", "crowded filter", "shuffle"],
)
def test_bloom_filtered_join_matches_plain_join_for_every_strategy(
    spark, monkeypatch, how, bounds
):
    for name, value in bounds.items():
        monkeypatch.setattr(frames, name, value)
    corpus = spark.range(-300, 300).selectExpr(
        "string(id) AS word", "int(nullif(id, 5)) AS key"
    )
    lookup_df = spark.range(-350, 350, 7).selectExpr("id AS key", "array(id) AS bits")
    joined = frames.bloom_filtered_join(corpus, lookup_df, ["key"], how)
    expected = corpus.join(lookup_df, "key", how)
    assert joined.dtypes == expected.dtypes
    assert sorted(joined.collect(), key=str) == sorted(expected.collect(), key=str)


def test_unmatched_rows_bypass_shuffle(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(frames, "FILTER_WORDS", 100)
    lookup_df = spark.range(0, 10_000, 25).withColumn("found", F.lit(True))
    joined = frames.bloom_filtered_join(spark.range(10_000), lookup_df, ["id"], "left")
    *shuffle_partition_sizes, _ = (
        joined.rdd.glom().map(len).take(frames.shuffle_partitions(spark) + 1)
    )
    assert 400 <= sum(shuffle_partition_sizes) < 600
