"""Queries for imputation, feature engineering, scaling and dataset splits."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import preparation
from tillwatch.operators import imputation, splits
from tillwatch.schema import CONTINUOUS, FEATURES, LABEL
from tillwatch.sources.store import Store, read_transactions


def imputation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each feature's fill value: the median, or the mode for categorical features."""
    store = Store.working_copy(spark, data_dir)
    preparation.save_fill_values(store, read_transactions(spark, data_dir))
    return store.read(preparation.FILL_VALUES_TABLE)


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: twelve imputed features, four derived features and the label."""
    return preparation.write_features(
        Store.working_copy(spark, data_dir, "raw_transactions")
    )


def impute_from_training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split 70/15/15 and impute all rows with values fitted on the training split."""
    store = Store.working_copy(spark, data_dir, "raw_transactions")
    return preparation.fill_from_training_split(store)


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the features and standardize the continuous ones to zero mean and unit variance."""
    transactions = read_transactions(spark, data_dir)
    imputed_df = imputation.fill_missing(
        transactions, imputation.fit_fill_values(transactions)
    )
    return imputation.standardize(imputed_df).select("id", *FEATURES)


def approx_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute continuous features with medians from a quantile sketch, which avoids a shuffle."""
    transactions = read_transactions(spark, data_dir)
    with_counts_df = transactions.withColumn(
        "n_filled", imputation.count_missing(CONTINUOUS)
    )
    imputed_df = imputation.fill_missing(
        with_counts_df, imputation.estimate_medians(transactions)
    )
    return imputed_df.select("id", *CONTINUOUS, "n_filled")


def stratified_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic, stratified 80/20 split shared by tuning and training."""
    split_df = splits.holdout_split(read_transactions(spark, data_dir))
    return split_df.select("id", LABEL, "split", "n_class_test")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a cross-validation fold to each training row. Holdout rows have no fold."""
    return splits.assign_folds(read_transactions(spark, data_dir)).select(
        "id", LABEL, "fold"
    )


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 70/15/15 splits and return the size, fraud rate and class weight of each."""
    return preparation.write_splits(
        Store.working_copy(spark, data_dir, "raw_transactions")
    )
