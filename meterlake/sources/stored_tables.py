"""Versioned tables that support atomic read-modify-write updates.

Parquet cannot be overwritten while it is being read, and an interrupted overwrite would lose both
the old and new data. Commits therefore alternate between two copies: each writes the inactive copy,
then adds a version marker. Readers use the highest version and always see a complete snapshot.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterlake.runtime import run_concurrently, create_metadata_df
from meterlake.sources.files import StorageFolder, literal_path

_COPY_DIRS = ("copy-a", "copy-b")
_VERSION_MARKER_PREFIX = "_version-"


class VersionedTables:
    """One or more tables under a root that are committed together. Assumes a single writer."""

    def __init__(self, spark: SparkSession, root: str):
        self._folder = StorageFolder(spark, root)

    def _current(self) -> tuple[int, str] | None:
        """Return the latest committed version and the copy directory that holds it."""
        markers = self._folder.matching(f"*/*/{_VERSION_MARKER_PREFIX}*")
        versions = [
            (
                int(marker.rpartition(_VERSION_MARKER_PREFIX)[2]),
                marker.partition("/")[0],
            )
            for marker in markers
        ]
        return max(versions, default=None)

    @property
    def version(self) -> int | None:
        """The latest committed version, or None before the first commit."""
        current = self._current()
        return current[0] if current else None

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table's latest version. The DataFrame survives one more commit, but not two."""
        current = self._current()
        if current is None:
            raise FileNotFoundError(
                f"Nothing has been stored in {self._folder.path} yet."
            )
        reader = self._folder.spark.read
        path = literal_path(self._folder.path_of(f"{current[1]}/{name}"))
        return (reader if schema is None else reader.schema(schema)).parquet(path)

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame before the first commit."""
        if self.version is None:
            return create_metadata_df(self._folder.spark, [], schema)
        return self.read(name, schema)

    def commit(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Atomically replace all tables. An explicit version must be higher than the current one."""
        last_version, active_copy = self._current() or (-1, None)
        version = last_version + 1 if version is None else version
        if version <= last_version:
            raise ValueError(
                f"{self._folder.path} is already at version {last_version}."
            )
        inactive_copy = next(copy for copy in _COPY_DIRS if copy != active_copy)

        def write_table(name: str) -> None:
            tables[name].write.mode("overwrite").parquet(
                self._folder.path_of(f"{inactive_copy}/{name}")
            )

        run_concurrently(self._folder.spark, write_table, list(tables))
        # Put the marker inside a table's folder so the next overwrite of this copy removes it.
        self._folder.mark(
            f"{inactive_copy}/{min(tables)}/{_VERSION_MARKER_PREFIX}{version}"
        )
