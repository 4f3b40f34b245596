"""Tests for splitting, imputing and validating transactions."""

from collections import Counter
from statistics import median
from unittest import mock

import pytest

from tests import samples
from tests.comparison import (
    assert_same_rows,
    sorted_column_values,
    run_sql,
    sorted_tuples,
)
from tests.samples import make_dataframe, make_transaction
from tillwatch.jobs import preparation
from tillwatch.jobs.profiling import write_profile
from tillwatch.operators import quantiles
from tillwatch.operators.imputation import fit_fill_values
from tillwatch.plans import sql
from tillwatch.plans.catalog import QUERIES
from tillwatch.schema import FEATURES
from tillwatch.sources.store import Store, read_transactions


def test_fill_values_use_median_or_smallest_mode(spark):
    amounts = [64.0, 9.5, None, 310.0, 41.0]
    item_counts = [None, 6, 5, 9, 7]
    rows = [
        make_transaction(n, transaction_amount=amount, num_items=item_count)
        for n, (amount, item_count) in enumerate(zip(amounts, item_counts))
    ]
    fill_values = fit_fill_values(make_dataframe(spark, "raw_transactions", rows))
    assert fill_values == samples.PAYMENT | {
        "transaction_amount": 52.5,
        "num_items": 5.0,
    }


def test_all_null_feature_is_logged(spark, caplog):
    df = make_dataframe(
        spark, "raw_transactions", [make_transaction(1, customer_age=None)]
    )
    assert fit_fill_values(df)["customer_age"] is None
    assert "customer_age has no values" in caplog.text


def test_saved_fill_values_are_reused_until_refit(spark, new_store):
    store = new_store(
        raw_transactions=[make_transaction(1), make_transaction(2, customer_age=None)]
    )
    preparation.write_features(store)
    new_rows = [make_transaction(n, customer_age=80.0) for n in (3, 4)]
    store.table("raw_transactions").append(
        make_dataframe(spark, "raw_transactions", new_rows)
    )
    assert preparation.write_features(store).filter("id = 2").first().customer_age == 47
    assert (
        preparation.write_features(store, True).filter("id = 2").first().customer_age
        == 80
    )


@pytest.mark.parametrize("tables", ["medium", "odd", "flat", "empty"])
def test_holdout_and_folds_have_exact_sizes_and_same_test_set(spark, folders, tables):
    split = QUERIES["stratified_holdout_split"](spark, folders[tables]).collect()
    folds = QUERIES["stratified_folds"](spark, folders[tables]).collect()
    ids = sorted_column_values(read_transactions(spark, folders[tables]), "id")
    assert sorted(row.id for row in split) == sorted(row.id for row in folds) == ids
    test_ids = {row.id for row in split if row["split"] == "test"}
    assert test_ids == {row.id for row in folds if row.fold is None}

    for is_fraud in (False, True):
        class_rows = [row for row in split if (row.is_fraud == 1) == is_fraud]
        n_test = round(len(class_rows) / 5)
        assert sum(row.id in test_ids for row in class_rows) == n_test
        assert all(row.n_class_test == n_test for row in class_rows)
        sizes = Counter(row.fold for row in folds if (row.is_fraud == 1) == is_fraud)
        assert max(sizes[n] for n in range(5)) - min(sizes[n] for n in range(5)) <= 1


def test_fill_values_are_fit_on_training_split_only(new_store):
    ages = {n: None if n % 4 == 0 else float(n * n) for n in range(110)}
    rows = [
        make_transaction(n, int(n < 10), customer_age=age) for n, age in ages.items()
    ]
    imputed = preparation.fill_from_training_split(
        new_store(raw_transactions=rows)
    ).collect()

    sizes = Counter((row.is_fraud, row["split"]) for row in imputed)
    assert [sizes[1, name] for name in ("train", "validation", "test")] == [6, 2, 2]
    assert [sizes[0, name] for name in ("train", "validation", "test")] == [70, 15, 15]
    train_median = median(
        ages[r.id] for r in imputed if r["split"] == "train" and ages[r.id] is not None
    )
    assert train_median != median(age for age in ages.values() if age is not None)
    for row in imputed:
        is_missing = ages[row.id] is None
        assert (row.customer_age, row.n_filled) == (
            train_median if is_missing else ages[row.id],
            is_missing,
        )


def test_written_splits_are_disjoint_and_complete(new_store):
    store = new_store(raw_transactions=samples.random_transactions(100))
    preparation.write_splits(store)
    train, validation, test, train_validation = (
        sorted_column_values(store.read(f"{name}_split"), "id")
        for name in ("train", "validation", "test", "train_validation")
    )
    assert sorted(train + validation + test) == sorted_column_values(
        store.read("raw_transactions"), "id"
    )
    assert sorted(train + validation) == train_validation


def test_valid_and_quarantined_tables_preserve_all_input_rows(new_store):
    store = new_store(raw_transactions=samples.random_transactions(100))
    preparation.quarantine_invalid(store)
    valid_df = store.read("valid_transactions")
    quarantined_df = store.read("quarantined_transactions")
    assert 0 < valid_df.count() < 100
    assert_same_rows(
        valid_df.union(quarantined_df.drop("reasons")), store.read("raw_transactions")
    )


def test_profile_writes_every_section(spark, folders, tmp_path):
    transactions_df = read_transactions(spark, folders["odd"])
    with mock.patch.object(
        quantiles, "select_ranks", wraps=quantiles.select_ranks
    ) as select_ranks_spy:
        write_profile(transactions_df, str(tmp_path))
    select_ranks_spy.assert_called_once()
    report = Store(spark, str(tmp_path))
    assert {
        path.name: report.read(path.name).count() for path in tmp_path.iterdir()
    } == {
        "preview": 5,
        "column_profile": 14,
        "gap_correlations": 144,
        "randomness_test": 1,
        "underage_count": 1,
        "input_correlations": 256,
        "feature_summary": len(FEATURES),
    }
    assert (
        sorted_column_values(report.read("preview"), "id")
        == sorted_column_values(transactions_df, "id")[:5]
    )
    for section, query in {
        "column_profile": "column_profile",
        "gap_correlations": "missingness_correlation",
        "input_correlations": "feature_correlation_matrix",
    }.items():
        assert_same_rows(
            report.read(section), run_sql(sql.render_sql(query), folders["odd"])
        )
    underage_rows = run_sql(sql.render_sql("underage_transactions"), folders["odd"])
    assert sorted_tuples(report.read("underage_count")) == [(underage_rows.num_rows,)]
