"""DataFrame reshaping helpers shared across reports."""

from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.functions.values import number


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    struct, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast `columns` to double, converting missing values to null."""
    return df.withColumns({name: number(name) for name in columns})


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and feature, with the `keep` columns, `feature` and `value`.

    `feature` is an index into `features`, since grouping by index is twice as fast as by name.
    """
    values = F.array(*map(number, features))
    return df.select(*keep, F.posexplode(values).alias("feature", "value"))


def lookup_by_feature(constants: Sequence) -> Column:
    """Look up a per-feature constant by the `feature` index from `unpivot_features`."""
    return F.lit(list(constants))[F.col("feature")]


def with_feature_names(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the `feature` indices from `unpivot_features` with feature names."""
    return df.withColumn("feature", lookup_by_feature(features))


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per `feature` name and `value` (null if missing). Supports streaming input."""
    counts = unpivot_features(df, features, by).groupBy(*by, "feature", "value").count()
    return with_feature_names(counts, features)


def summarize_features(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str] = (),
    **aggregations: Column
) -> DataFrame:
    """Unpivot and aggregate to one row per feature name, even if the input is empty."""
    long_df = with_empty_groups(
        unpivot_features(df, features, keep), feature=range(len(features))
    )
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    return with_feature_names(long_df.groupBy("feature").agg(*agg_exprs), features)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if too few partitions would leave cores idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() < n_cores else df


def with_empty_groups(df: DataFrame, **keys: Sequence) -> DataFrame:
    """Add one all-null row per combination of `keys`, so that grouping returns every group."""
    keys_df = df.sparkSession.range(0, 1, numPartitions=1).drop("id")
    for name, values in keys.items():
        keys_df = keys_df.withColumn(name, F.explode(F.lit(list(values))))
    return df.unionByName(keys_df, allowMissingColumns=True)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator column that emits one row per record of expressions."""
    structs = [
        F.struct(*(value.alias(name) for name, value in row.items())) for row in records
    ]
    return F.inline(F.array(*structs))


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute one row of aggregates per column in a single pass."""
    return df.agg(explode_records(build_aggs(name) for name in columns))


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator, so Catalyst doesn't inline them into later filters."""
    return df.select("*", explode_records([columns]))


def with_rank(
    report: DataFrame, *order_by: Column | str, name: str = "rank_no"
) -> DataFrame:
    """Add 1-based row numbers to a report of bounded size. Use `ordering.number_rows` on tables."""
    return report.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))


def position_in(names: Sequence[str], column: str) -> Column:
    """Return the 1-based position of the column's value in `names`, used to break ranking ties."""
    return F.array_position(F.lit(list(names)), F.col(column))


def build_date_spine(df: DataFrame, date_col: Column, name: str) -> DataFrame:
    """Return one row per date from the earliest to the latest `date_col` in `df`."""
    return df.agg(F.explode(F.sequence(F.min(date_col), F.max(date_col))).alias(name))
