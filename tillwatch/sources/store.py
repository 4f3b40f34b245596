"""The store: one folder with the pipeline's tables, models, settings and streaming checkpoints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillwatch.control import run_in_parallel
from tillwatch.schema import SCHEMAS
from tillwatch.session import new_scratch_path
from tillwatch.sources.files import Location
from tillwatch.sources.partitions import PartitionedTable
from tillwatch.sources.table import Table

_ID_COLUMNS = {
    "raw_transactions": "id",
    "predictions": "id",
    "drift_reports": "id",
    "model_trees": "tree_id",
}

_LINEAGE_FIELDS = {
    "raw_transactions": [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("file_id", StringType()),
    ],
    "predictions": [
        StructField("topic_partition", IntegerType()),
        StructField("topic_offset", LongType()),
    ],
    "drift_reports": [StructField("run_id", StringType())],
    "model_versions": [StructField("run_id", StringType())],
    "model_trees": [StructField("run_id", StringType())],
}

# Transaction ids are assigned in ascending order, so recent changes touch only a few partitions.
IDS_PER_PARTITION = 4_000_000

# The key columns and partition expression of each table that supports upserts.
_PARTITION_SPECS = {
    "first_scores": (["transaction_id"], f"transaction_id div {IDS_PER_PARTITION}"),
    "latest_predictions": (
        ["transaction_id"],
        f"transaction_id div {IDS_PER_PARTITION}",
    ),
    "category_counts": (["sent_day", "feature", "value"], "unix_date(sent_day)"),
    "category_drift": (["sent_day", "feature"], "year(sent_day)"),
    "drift_history": (["check_day", "feature"], "year(check_day)"),
}


class Store:
    """A catalog of tables by name. `seeds` provides initial rows, which are read in place."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._seeds = dict(seeds or {})

    @classmethod
    def working_copy(
        cls, spark: SparkSession, folder: str, *table_names: str
    ) -> "Store":
        """Create a store in the shared folder, seeded with the named tables from `folder`.

        No data is copied and `folder` is never modified: all writes go to the new store.
        """
        seeds = {
            name: read_table(spark, folder, name, with_origin=True)
            for name in table_names
        }
        return cls(spark, new_scratch_path(spark, "store"), seeds)

    def table(self, name: str) -> Table:
        """Return the named table for appends and overwrites. It need not exist yet."""
        return Table(
            self.root / name,
            declared=SCHEMAS.get(name),
            origin=_LINEAGE_FIELDS.get(name, ()),
            id_column=_ID_COLUMNS.get(name),
            seed=self._seeds.get(name),
        )

    def partitioned(self, name: str) -> PartitionedTable:
        """Return the named partitioned table, which supports upserts by key."""
        return PartitionedTable(
            self.root / name, SCHEMAS[name], *_PARTITION_SPECS[name]
        )

    def read(self, name: str) -> DataFrame:
        """Read the current rows of the named `Table` or `PartitionedTable`."""
        return (
            self.partitioned(name) if name in _PARTITION_SPECS else self.table(name)
        ).read()

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the stored rows."""
        return self.table(name).replace(df)

    def scored_ids(self) -> DataFrame:
        """Return the `transaction_id` of every row in `predictions` and `first_scores`."""
        predictions, first_scores = (
            self.read(name) for name in ("predictions", "first_scores")
        )
        return predictions.select("transaction_id").union(
            first_scores.select("transaction_id")
        )

    def save_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel and return their stored rows by table name."""
        saved_dfs = run_in_parallel(
            self.spark, lambda item: self.save(*item), tables.items()
        )
        return dict(zip(tables, saved_dfs, strict=True))


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table's path, trying a `<name>.parquet` export first and then a store table."""
    for candidate in (f"{name}.parquet", name):
        location = Location(spark, folder) / candidate
        if location.current().exists():
            return location.path
    raise FileNotFoundError(f"No table {name} in {folder}")


def read_table(
    spark: SparkSession, folder: str, name: str, with_origin: bool = False
) -> DataFrame:
    """Read a table with its declared schema from a folder of exports, a snapshot or a store."""
    path = table_path(spark, folder, name)
    if not path.endswith(".parquet"):
        return Store(spark, folder).table(name).read(with_origin=with_origin)
    lineage_fields = _LINEAGE_FIELDS.get(name, ()) if with_origin else ()
    return spark.read.schema(
        StructType([*SCHEMAS[name].fields, *lineage_fields])
    ).parquet(path)


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the transaction table from a folder."""
    return read_table(spark, folder, "raw_transactions")


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read the prediction log from a folder."""
    return read_table(spark, folder, "predictions")
