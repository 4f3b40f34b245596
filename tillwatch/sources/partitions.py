"""A table that supports upserts, stored as plain Parquet in `part=<n>` folders.

A write rewrites only the affected partitions. Each is replaced atomically, so an interrupted
write can be completed by retrying it.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.sources.files import Location
from tillwatch.sources.parquet import conform_to_schema, read_folders


@dataclass(frozen=True)
class PartitionedTable:
    """A table with one row per `key`. The SQL expression `part` maps a key to its partition."""

    location: Location
    declared: StructType
    key: Sequence[str]
    part: str

    def exists(self) -> bool:
        """Return whether the table has any rows."""
        return self.location.exists()

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._read(self.location.current_matches("part=*"))

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the existing partitions that the rows of `df` map to."""
        partitions = df.selectExpr(self.part).distinct().collect()
        folders = (
            (self.location / f"part={partition}").current()
            for (partition,) in partitions
        )
        return self._read([folder for folder in folders if folder.exists()])

    def upsert(self, df: DataFrame) -> None:
        """Insert rows, replacing existing rows with the same key. `df` is read more than once."""
        unchanged_df = self.read_near(df).join(df, list(self.key), "left_anti")
        self.overwrite_partitions(unchanged_df.unionByName(df))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df` with its rows."""
        staging_dir = self.location.draft()
        partitioned_df = conform_to_schema(df, self.declared).withColumn(
            "part", F.expr(self.part)
        )
        partitioned_df.hint("rebalance", "part").write.partitionBy("part").parquet(
            staging_dir.path
        )
        for folder in staging_dir.matches("part=*"):
            (self.location / folder.name).swap_in(folder)
        staging_dir.retire()

    def drop(self) -> None:
        """Drop the table from the store by soft-deleting its folder."""
        self.location.retire()

    def _read(self, folders: Sequence[Location]) -> DataFrame:
        return read_folders(self.location.spark, folders, self.declared)
