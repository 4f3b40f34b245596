"""Read selected Parquet folders, and conform DataFrames to a declared schema before writing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from tillwatch.sources.files import Location


def read_folders(
    spark: SparkSession, folders: Sequence[Location], schema: StructType | None
) -> DataFrame:
    """Read the folders recursively. With none, return an empty DataFrame (requires `schema`)."""
    if folders:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(
            *(folder.path for folder in folders), recursiveFileLookup=True
        )
    if schema is None:
        raise FileNotFoundError(
            "A table without a declared schema has not been written yet"
        )
    nulls = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).limit(0).selectExpr(*nulls)


def conform_to_schema(
    df: DataFrame, schema: StructType, optional_fields: Sequence[StructField] = ()
) -> DataFrame:
    """Select and cast the columns of `schema`, plus any `optional_fields` present in `df`.

    A missing timestamp column defaults to write time. A null in a required column fails the write.
    """
    fields = [
        *schema.fields,
        *(field for field in optional_fields if field.name in df.columns),
    ]
    if unknown_columns := set(df.columns) - {field.name for field in fields}:
        raise ValueError(
            f"The table has no column {', '.join(sorted(unknown_columns))}"
        )
    return df.select(*(_conform_column(df, field) for field in fields))


def _conform_column(df: DataFrame, field: StructField) -> Column:
    if field.name in df.columns:
        expr = f"`{field.name}`"
    else:
        expr = (
            "current_timestamp()"
            if isinstance(field.dataType, TimestampType)
            else "NULL"
        )
    expr = f"cast({expr} AS {field.dataType.simpleString()})"
    if not field.nullable:
        expr = f"coalesce({expr}, raise_error('Required column {field.name} is null'))"
    return F.expr(f"{expr} AS `{field.name}`")
