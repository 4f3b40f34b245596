"""Build the data profiling report for a transaction table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.control import run_in_parallel
from tillwatch.functions.values import sum_or_zero
from tillwatch.operators.correlation import correlation_matrix
from tillwatch.operators.imputation import most_frequent_fillings, with_model_inputs
from tillwatch.operators.missingness import (
    gap_correlations,
    little_mcar_test,
    summarize_by_missing_pattern,
)
from tillwatch.operators.outliers import QUARTILES
from tillwatch.operators.profile import describe_columns, describe_features, is_underage
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.schema import FEATURES, MODEL_INPUTS, QUANTITIES
from tillwatch.session import materialize
from tillwatch.sources.store import Store

PREVIEW_ROWS = 5


def write_profile(df: DataFrame, report_dir: str) -> DataFrame:
    """Write each report section as a table in `report_dir` and return the feature summary.

    Four sections share one aggregation by missingness pattern. A single exact quantile computation
    provides both the summary quartiles and the medians used to impute the correlation inputs.
    """
    report_store = Store(df.sparkSession, report_dir)
    n_underage = F.count_if(is_underage()).alias("n_underage")
    precompute_steps = (
        lambda: materialize(summarize_by_missing_pattern(df, n_underage)),
        lambda: exact_quantiles(df, FEATURES, QUARTILES),
        lambda: most_frequent_fillings(
            df, [name for name in FEATURES if name not in QUANTITIES]
        ),
    )
    summary_df, quartiles, modes = run_in_parallel(
        report_store.spark, lambda step: step(), precompute_steps
    )
    fill_values = {
        name: quartiles[name].values[QUARTILES.index(0.5)] for name in QUANTITIES
    }
    fill_values |= {mode.feature: mode.fill_value for mode in modes}
    inputs_df = with_model_inputs(df, fill_values)
    sections = {
        "preview": lambda: df.orderBy("id").limit(PREVIEW_ROWS),
        "column_profile": lambda: describe_columns(summary_df, df.schema),
        "gap_correlations": lambda: gap_correlations(summary_df),
        "randomness_test": lambda: little_mcar_test(df, summary_df),
        "underage_count": lambda: summary_df.agg(
            sum_or_zero("n_underage").alias("n_underage")
        ),
        "input_correlations": lambda: correlation_matrix(inputs_df, MODEL_INPUTS),
        "feature_summary": lambda: describe_features(df, quartiles),
    }
    return run_in_parallel(
        report_store.spark,
        lambda name: report_store.save(name, sections[name]()),
        sections,
    )[-1]
