"""Compare every query that has a SQL equivalent with DuckDB, on typical and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started

from tests import samples
from tests.comparison import assert_same_rows, run_sql
from tillwatch.plans import sql
from tillwatch.plans.catalog import QUERIES

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected case. Small queries are latency-bound, so run concurrently."""
    ensure_callback_server_started(spark.sparkContext._gateway)
    selected = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]

    def run_query(name, tables):
        return QUERIES[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small", "odd", "flat", "empty"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(results, folders, name, tables):
    expected = run_sql(sql.render_sql(name), folders[tables])
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize(
    "name", ["daily_scoring_summary", "retrain_gate", "daily_drift_check"]
)
def test_results_are_independent_of_session_time_zone(spark, folders, setting, name):
    setting("spark.sql.session.timeZone", "America/Los_Angeles")
    expected = run_sql(sql.render_sql(name), folders["odd"])
    assert_same_rows(QUERIES[name](spark, folders["odd"]), expected)


@pytest.mark.parametrize(
    ("name", "models"),
    [
        ("quality_by_boosting_round", [("Production", [])]),
        ("batch_score_unscored", [("Production", [])]),
        ("evaluate_registered_models", [("Archived", [])]),
        ("evaluate_registered_models", []),
    ],
)
def test_queries_handle_registry_without_trees_or_versions(
    spark, tmp_path, name, models
):
    folder = samples.write_source_tables(
        tmp_path, samples.edge_case_tables() | samples.registry(*models)
    )
    assert_same_rows(
        QUERIES[name](spark, folder), run_sql(sql.render_sql(name), folder)
    )


def test_comparison_detects_small_numeric_difference(spark, folders):
    perturbed_sql = (
        "SELECT * REPLACE (probability_sum + 1e-6 AS probability_sum) FROM ({})"
    )
    expected = run_sql(
        perturbed_sql.format(sql.render_sql("probability_histogram")), folders["odd"]
    )
    with pytest.raises(AssertionError, match="probability_sum"):
        assert_same_rows(
            QUERIES["probability_histogram"](spark, folders["odd"]), expected
        )
