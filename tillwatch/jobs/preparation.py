"""Prepare transactions for modelling: validation, imputation, features and splits."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.inputs import FillValues
from tillwatch.operators.imputation import (
    count_missing,
    fill_missing,
    build_fill_value_table,
    with_model_inputs,
)
from tillwatch.operators.splits import describe_splits, three_way_split
from tillwatch.operators.validation import with_violations
from tillwatch.schema import CONTINUOUS, FEATURES, LABEL, MODEL_INPUTS, QUANTITIES
from tillwatch.sources.store import Store

log = logging.getLogger(__name__)

FILL_VALUES_TABLE = "fill_values"

_WRITTEN_SPLITS = {
    "train": ["train"],
    "validation": ["validation"],
    "test": ["test"],
    "train_validation": ["train", "validation"],
}


def quarantine_invalid(store: Store) -> DataFrame:
    """Write the valid and quarantined transaction tables and return each id's validation result."""
    validated_df = with_violations(store.read("raw_transactions"))
    valid_df, quarantined_df = store.save_all(
        valid_transactions=validated_df.filter("is_valid").drop("is_valid", "reasons"),
        quarantined_transactions=validated_df.filter("NOT is_valid").drop("is_valid"),
    ).values()
    return quarantined_df.selectExpr("id", "false AS is_valid", "reasons").union(
        valid_df.selectExpr("id", "true", "array()")
    )


def save_fill_values(
    store: Store, df: DataFrame, median_columns: Sequence[str] = CONTINUOUS
) -> FillValues:
    """Compute fill values from `df`, save them for downstream jobs, and return the saved values."""
    store.save(FILL_VALUES_TABLE, build_fill_value_table(df, median_columns))
    return load_fill_values(store)


def load_fill_values(store: Store) -> FillValues:
    """Load the most recently saved fill values."""
    return dict(store.read(FILL_VALUES_TABLE).select("feature", "fill_value").collect())


def write_features(store: Store, refit: bool = False) -> DataFrame:
    """Write and return the model inputs and label of every transaction.

    Reuses saved fill values if they exist, unless `refit` is set.
    """
    transactions_df = store.read("raw_transactions")
    if refit or not store.table(FILL_VALUES_TABLE).exists():
        fill_values = save_fill_values(store, transactions_df)
    else:
        fill_values = load_fill_values(store)
    features_df = with_model_inputs(transactions_df, fill_values).select(
        "id", *MODEL_INPUTS, F.array(*MODEL_INPUTS).alias("input_vector"), LABEL
    )
    return store.save("features", features_df)


def fill_from_training_split(store: Store) -> DataFrame:
    """Split into train, validation and test, then impute missing values in every split.

    The fill values are computed from the training split only, and saved.
    """
    split_df = three_way_split(store.read("raw_transactions"))
    fill_values = save_fill_values(
        store, split_df.filter("split = 'train'"), QUANTITIES
    )
    imputed_df = fill_missing(
        split_df.withColumn("n_filled", count_missing()), fill_values
    )
    split_counts_df = imputed_df.groupBy("split").agg(
        F.count("*"), F.sum(count_missing())
    )
    for split, n_rows, n_missing in split_counts_df.collect():
        log.info(
            "The %s split has %d rows and %d remaining gaps", split, n_rows, n_missing
        )
    return imputed_df.select("id", LABEL, "split", *FEATURES, "n_filled")


def write_splits(store: Store) -> DataFrame:
    """Write the train, validation, test and train_validation splits and return their summary."""
    split_df = three_way_split(store.read("raw_transactions"))
    saved_splits = store.save_all(
        **{
            f"{name}_split": split_df.filter(
                F.col("split").isin(source_splits)
            ).withColumn("split", F.lit(name))
            for name, source_splits in _WRITTEN_SPLITS.items()
        }
    )
    return describe_splits(
        reduce(DataFrame.union, saved_splits.values()), list(_WRITTEN_SPLITS)
    )
