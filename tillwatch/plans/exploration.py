"""Exploratory data analysis queries on the transaction table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.profiling import write_profile
from tillwatch.operators import correlation, missingness, outliers, profile
from tillwatch.operators.missingness import summarize_by_missing_pattern
from tillwatch.operators.quantiles import quantile_estimates
from tillwatch.schema import MODEL_INPUTS, NON_FLAG_FEATURES, QUANTITIES
from tillwatch.session import new_scratch_path
from tillwatch.sources.store import read_transactions


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full profiling report and return its per-feature summary."""
    return write_profile(
        read_transactions(spark, data_dir), new_scratch_path(spark, "profile")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's type, non-missing count and mean, and whether it is integer-valued."""
    transactions = read_transactions(spark, data_dir)
    return profile.describe_columns(
        summarize_by_missing_pattern(transactions), transactions.schema
    )


def underage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return and count transactions by customers aged 17 or under, which should never occur."""
    underage_df = profile.filter_underage(read_transactions(spark, data_dir))
    return underage_df.withColumn("n_underage", underage_df.agg(F.count("*")).scalar())


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the incomplete columns by their number of missing values."""
    return missingness.missing_values(read_transactions(spark, data_dir))


def missingness_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missingness correlations, showing which features tend to be missing together."""
    return missingness.gap_correlations(
        summarize_by_missing_pattern(read_transactions(spark, data_dir))
    )


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and means for each pattern of missing numeric features."""
    return missingness.describe_missing_patterns(
        summarize_by_missing_pattern(read_transactions(spark, data_dir))
    )


def missingness_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's missing values across 100 equal id buckets, in load order."""
    return missingness.count_missing_by_band(read_transactions(spark, data_dir))


def mcar_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether values are missing completely at random, as simple imputation assumes."""
    transactions = read_transactions(spark, data_dir)
    return missingness.little_mcar_test(
        transactions, summarize_by_missing_pattern(transactions)
    )


def pairwise_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance of each pair of numeric features over pairwise-complete rows."""
    return correlation.covariance_matrix(
        read_transactions(spark, data_dir), NON_FLAG_FEATURES
    )


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of model inputs after imputation."""
    return profile.input_correlations(read_transactions(spark, data_dir))


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank model inputs by signed correlation with fraud, also formatting the top five as text."""
    inputs = profile.build_exploration_inputs(read_transactions(spark, data_dir))
    return correlation.rank_by_label_correlation(inputs, MODEL_INPUTS)


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, outlier bounds and outlier counts per median-imputed numeric feature."""
    return outliers.outlier_counts(read_transactions(spark, data_dir))


def iqr_outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each outlier with its transaction and the bound it violated, for review."""
    return outliers.outlier_rows(read_transactions(spark, data_dir))


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the numeric features' quartiles in a single scan, with at most 0.02% rank error."""
    return quantile_estimates(
        read_transactions(spark, data_dir), QUANTITIES, [25, 50, 75]
    )
