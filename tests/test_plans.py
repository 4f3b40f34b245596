"""Checks on the physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tillwatch.models.registry import Registry
from tillwatch.models.scoring import score
from tillwatch.operators.joins import anti_join_history
from tillwatch.operators.messages import decode, filter_well_formed
from tillwatch.operators.ordering import RANGE_COLUMN, split_into_ranges
from tillwatch.operators.predictions import get_unscored_transactions
from tillwatch.plans.catalog import QUERIES
from tillwatch.schema import MODEL_TABLES
from tillwatch.sources.store import Store


@pytest.fixture
def plan_of(capsys, setting):
    """Return a function that captures a DataFrame's physical plan with auto-broadcast disabled."""
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 2_000)

    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def store(spark, folders):
    tables = ("raw_transactions", "predictions", "topic_messages", *MODEL_TABLES)
    return Store.working_copy(spark, folders["small"], *tables)


@pytest.mark.parametrize(
    "name", ["stratified_folds", "iqr_outlier_rows", "score_with_supplied_function"]
)
def test_splitting_and_imputation_do_not_shuffle(spark, folders, plan_of, name):
    plan = plan_of(QUERIES[name](spark, folders["small"]))
    assert "FileScan" in plan
    assert not re.search("Exchange|Python", plan)


def test_lookback_filter_is_pushed_down(spark, folders, plan_of):
    plan = plan_of(QUERIES["recent_scored_transactions"](spark, folders["small"]))
    assert "GreaterThanOrEqual(predicted_at" in plan


def test_predictions_are_partially_aggregated_before_shuffle(spark, folders, plan_of):
    plan = plan_of(QUERIES["confusion_matrix"](spark, folders["small"]))
    assert "partial_max" in plan and "Window" not in plan
    assert "ReadSchema: struct<id:bigint,is_fraud:int>" in plan
    assert "threshold" not in plan and "model_version" not in plan


def test_balanced_ranges_are_assigned_without_shuffle(spark):
    df = spark.range(20_000).selectExpr(
        "xxhash64(id) AS value", "spark_partition_id() AS home"
    )
    ranged_df = split_into_ranges(df, "value")
    assert ranged_df.filter(F.col("home") != F.spark_partition_id()).isEmpty()
    assert (
        max(size for _, size in ranged_df.groupBy(RANGE_COLUMN).count().collect())
        < 7_500
    )


def test_small_backlog_is_read_by_id_range_without_shuffle(store, plan_of):
    plan = plan_of(
        get_unscored_transactions(
            store.read("raw_transactions"), store.read("predictions")
        )
    )
    assert "GreaterThanOrEqual(id" in plan
    assert "Exchange hashpartitioning" not in plan


def test_old_id_in_batch_does_not_widen_history_scan(spark, store, plan_of):
    batch_df = spark.range(900, 950).union(spark.range(7, 8)).toDF("transaction_id")
    plan = plan_of(
        anti_join_history(batch_df, store.read("predictions"), ["transaction_id"])
    )
    assert "LessThanOrEqual(transaction_id,7)" in plan
    assert "GreaterThanOrEqual(transaction_id,900)" in plan


def test_filters_do_not_duplicate_json_parsing_or_scoring_udf(store, plan_of):
    scored_df = score(
        filter_well_formed(decode(store.read("topic_messages"))), Registry(store).load()
    )
    plan = plan_of(scored_df.filter("predicted_fraud"))
    assert (plan.count("from_json("), plan.count("ArrowEvalPython")) == (1, 1)


def test_correlations_do_not_explode_rows_per_column_pair(spark, folders, plan_of):
    plan = plan_of(QUERIES["feature_correlation_matrix"](spark, folders["small"]))
    operators_above_scan = plan.partition("MapInArrow")[2].partition("FileScan")[0]
    assert plan.count("FileScan") == 1 and operators_above_scan
    assert not re.search("Generate|Exchange", operators_above_scan)


def test_shapley_values_are_computed_once(spark, folders, plan_of):
    plan = plan_of(QUERIES["attribution_ranking"](spark, folders["small"]))
    assert plan.count("ArrowEvalPython") == 1
