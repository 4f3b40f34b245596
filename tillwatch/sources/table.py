"""A table stored as plain Parquet in `block=<n>/batch=<n>` folders, readable by any Parquet reader.

A batch is staged in a hidden folder and then renamed into place. Readers never see a partial
batch, and if two writers append after the same batch, only one can commit.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillwatch.operators.joins import anti_join_history
from tillwatch.operators.ordering import number_rows
from tillwatch.sources.files import Location
from tillwatch.sources.parquet import conform_to_schema, read_folders

# An append lists only one block, regardless of how many batches the table has.
BATCHES_PER_BLOCK = 1_000

_IDENTITY_FILE = "_identity.json"


class Batch(NamedTuple):
    """A batch's 1-based sequence number, and the table's maximum id before it was appended."""

    number: int = 0
    last_id_before: int = 0

    @property
    def folder(self) -> str:
        """The batch's path relative to the table root."""
        block = self.number // BATCHES_PER_BLOCK
        return f"block={block:07d}/batch={self.number:010d}_{self.last_id_before}"

    @classmethod
    def of(cls, folder: Location) -> "Batch":
        """Parse a batch from its folder name."""
        return cls(*map(int, folder.name.removeprefix("batch=").split("_")))


@dataclass(frozen=True)
class Table:
    """A folder of appended batches, on top of an optional read-only `seed` of initial rows.

    Writes are validated against the `declared` schema if there is one. `origin` lists optional
    lineage columns, and `id_column` is auto-incremented when the input omits it.
    """

    location: Location
    declared: StructType | None = None
    origin: Sequence[StructField] = ()
    id_column: str | None = None
    seed: DataFrame | None = None

    def exists(self) -> bool:
        """Return whether the table has been created, written or seeded."""
        return (
            self.seed is not None or (self.location.current() / _IDENTITY_FILE).exists()
        )

    def identity(self) -> str:
        """Return an id that is stable across appends and changes when the table is rewritten."""
        identity_file = self.location.current() / _IDENTITY_FILE
        return identity_file.read_json() if identity_file.exists() else "seed"

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        self.location.finish_swap()
        if not (identity_file := self.location / _IDENTITY_FILE).exists():
            identity_file.write_json(uuid.uuid4().hex if self.seed is None else "seed")

    def newest(self) -> Batch:
        """Return the latest appended batch, or batch number 0 if there is none."""
        for block in reversed(self.location.current().matches("block=*", last=2)):
            if folder := block.last_match("batch=*"):
                return Batch.of(folder)
        return Batch()

    def read(self, with_origin: bool = False) -> DataFrame:
        """Read all rows, including the lineage columns if `with_origin` is set."""
        df = self._read(self.location.current().matches("block=*"))
        if self.seed is not None and self.identity() == "seed":
            df = df.unionByName(self.seed, allowMissingColumns=True)
        return df if with_origin else self._without_origin(df)

    def appended_since(self, last_seen: Batch) -> DataFrame:
        """Read the batches appended after `last_seen`. Earlier blocks are not listed."""
        first_block = last_seen.folder.partition("/")[0]
        blocks = (
            b
            for b in self.location.current().matches("block=*")
            if b.name >= first_block
        )
        folders = (folder for block in blocks for folder in block.matches("batch=*"))
        return self._without_origin(
            self._read([f for f in folders if Batch.of(f) > last_seen])
        )

    def append(
        self, df: DataFrame, after: Batch | None = None, id_order: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` and return the stored rows. Omitted ids continue from the maximum id.

        Callers that derived `df` from the table's state pass the latest batch they saw as `after`;
        the write then raises `FileExistsError` if another writer has appended since.
        """
        self.create()
        after = after or self.newest()
        batch = Batch(after.number + 1, self._last_id(after))
        if self.id_column and self.id_column not in df.columns:
            df, n_rows = number_rows(
                df, self.id_column, batch.last_id_before + 1, id_order
            )
            if n_rows == 0:
                return self._conformed(df)
        df = self._conformed(df)
        target = self.location / batch.folder
        staging_dir = target.draft()
        df.write.parquet(staging_dir.path)
        staging_dir.rename_to(target)
        return read_folders(self.location.spark, [target], df.schema)

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str], id_order: Sequence[str] = ()
    ) -> DataFrame:
        """Append only the rows whose key is not already in the table."""
        latest_batch = self.newest()
        if self.seed is not None or latest_batch.number:
            df = anti_join_history(df, self.read(with_origin=True), key_columns)
        return self.append(df, latest_batch, id_order)

    def append_once(self, df: DataFrame, run_id: str | None) -> DataFrame:
        """Append `df` idempotently per non-null `run_id`, and return that run's stored rows."""
        latest_batch = self.newest()
        if run_id is not None and (self.seed is not None or latest_batch.number):
            existing_df = self.read(with_origin=True).filter(F.col("run_id") == run_id)
            if not existing_df.isEmpty():
                return self._without_origin(existing_df)
        tagged_df = df.select(F.lit(run_id).cast("string").alias("run_id"), "*")
        return self._without_origin(self.append(tagged_df, latest_batch))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return the stored rows. Old data is readable until the swap."""
        df = self._conformed(df)
        staging_dir = self.location.draft()
        batch_folder = Batch(1).folder
        df.write.parquet((staging_dir / batch_folder).path)
        (staging_dir / _IDENTITY_FILE).write_json(uuid.uuid4().hex)
        self.location.swap_in(staging_dir)
        return read_folders(
            self.location.spark, [self.location / batch_folder], df.schema
        )

    def compact(self) -> None:
        """Rewrite the table as a single batch. Not safe with concurrent appends."""
        self.replace(self.read(with_origin=True))

    def drop(self) -> None:
        """Drop the table from the store by soft-deleting its folder."""
        self.location.finish_swap()
        self.location.retire()

    def _last_id(self, latest_batch: Batch) -> int:
        """Return the maximum id, reading only the latest batch, or the seed if there is none."""
        if self.id_column is None or (latest_batch.number == 0 and self.seed is None):
            return 0
        df = (
            self._read([self.location / latest_batch.folder])
            if latest_batch.number
            else self.seed
        )
        ids = [
            df.agg(F.max(self.id_column)).first()[0],
            latest_batch.last_id_before or None,
        ]
        return max((value for value in ids if value is not None), default=0)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return (
            conform_to_schema(df, self.declared, self.origin) if self.declared else df
        )

    def _read(self, folders: Sequence[Location]) -> DataFrame:
        schema = self.declared and StructType([*self.declared.fields, *self.origin])
        return read_folders(self.location.spark, folders, schema)

    def _without_origin(self, df: DataFrame) -> DataFrame:
        return df.drop(*(field.name for field in self.origin))
