"""Staged writes and renames on any Hadoop-compatible file system. Nothing is deleted."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

_STAGING_MARKER = ".incoming-"
_RETIRED_MARKER = ".retired"


class Location:
    """A file or folder on storage shared by the whole cluster."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._resolve()[1].toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._resolve()[1].depth()

    def matches(self, pattern: str, last: int | None = None) -> list["Location"]:
        """Return the sorted matches of a glob pattern, optionally only the `last` N."""
        fs, path = (self / pattern)._resolve()
        statuses = fs.globStatus(path) or []
        indices = range(len(statuses))[-last if last else 0 :]
        return [Location(self.spark, statuses[i].getPath().toString()) for i in indices]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last match of a glob pattern in sorted order, or None if nothing matches."""
        return next(iter(self.matches(pattern, last=1)), None)

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Create a JSON file atomically, never overwriting an existing file."""
        staging_file = self.draft()
        fs, path = staging_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        staging_file.rename_to(self)

    def draft(self) -> "Location":
        """Return a unique sibling path for staging a write, hidden from Spark's readers."""
        return self._sibling(f"_draft-{uuid.uuid4().hex}")

    def rename_to(self, target: "Location") -> None:
        """Rename this path to `target`, raising `FileExistsError` if it already exists."""
        (fs, source), destination = self._resolve(), target._resolve()[1]
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            if target.exists():
                raise FileExistsError(target.path)
            raise OSError(f"{self} could not be renamed to {target}")
        # If another writer created the target first, this folder ends up inside it, still hidden.
        if (target / self.name).exists():
            raise FileExistsError(target.path)

    def retire(self) -> None:
        """Soft-delete this folder, if it exists, by moving it into a sibling `.retired` folder."""
        if self.exists():
            self.rename_to(
                self._sibling(_RETIRED_MARKER) / f"{self.name}-{uuid.uuid4().hex}"
            )

    def swap_in(self, staging_dir: "Location") -> None:
        """Replace this folder with a complete staged one. The first rename is the commit point."""
        self.finish_swap()
        staging_dir.rename_to(self._sibling(_STAGING_MARKER + self.name))
        self.finish_swap()

    def finish_swap(self) -> None:
        """Complete a pending or interrupted `swap_in`, if there is one."""
        if (incoming := self.current()) is not self:
            self.retire()
            incoming.rename_to(self)

    def current(self) -> "Location":
        """Return the folder to read: this one, or the incoming one of an interrupted `swap_in`."""
        incoming = self._sibling(_STAGING_MARKER + self.name)
        return incoming if incoming.exists() else self

    def current_matches(self, pattern: str) -> list["Location"]:
        """Return the `current` location of each subfolder that matches a glob pattern."""
        folders = self.matches(pattern) + self.matches(_STAGING_MARKER + pattern)
        return list(
            {
                folder.name.removeprefix(_STAGING_MARKER): folder for folder in folders
            }.values()
        )

    def _sibling(self, name: str) -> "Location":
        parent, separator, _ = self.path.rpartition("/")
        return Location(self.spark, f"{parent}{separator}{name}")

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        fs = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, fs.makeQualified(path)
