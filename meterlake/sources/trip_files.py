"""Read trip files with Spark's native Parquet reader, using each file's own schema.

Reading a directory with a single schema has two problems: one corrupt file fails the whole job, and
a missing column reads as null, so cleansing silently drops every row of that file. Footers are
therefore validated first, in parallel, and the valid files are scanned in groups by schema.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import chain

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterlake.functions import column_names, lake_keys
from meterlake.functions.dates import timestamp_from_micros
from meterlake.functions.values import column, typed_literal
from meterlake.operators import conforming
from meterlake.operators.cleansing import complete_trips
from meterlake.runtime import checkpoint, observed
from meterlake.schemas import CORE_COLUMNS, LINEAGE_COLUMNS, TRIP_COLUMNS
from meterlake.sources import layers, probing, stored_types
from meterlake.sources.files import StorageFolder
from meterlake.sources.listing import (
    FileSet,
    split_into_file_sets,
    list_files_by_key,
    list_year_files,
)


def _to_scan_field(field: pa.Field) -> StructField:
    try:
        return StructField(field.name, stored_types.to_scan_type(field.type))
    except TypeError as error:
        message = f"The column {field.name} has the unsupported type {field.type}."
        raise ValueError(message) from error


def _build_scan_schema(
    file_schema: pa.Schema, required: Iterable[str] | None
) -> StructType:
    """Build the Spark read schema. Raise ``ValueError`` if the file schema is invalid for trips."""
    schema = StructType(list(map(_to_scan_field, file_schema)))
    lake_types = {
        field.name.lower(): stored_types.to_lake_type(field.type)
        for field in file_schema
    }
    if len(lake_types) < len(file_schema.names):
        raise ValueError("Some column names differ only in letter case.")

    def is_incompatible(name: str) -> bool:
        return not conforming.can_convert(lake_types[name], TRIP_COLUMNS[name])

    if required is not None:
        if missing := [name for name in required if name not in lake_types]:
            raise ValueError(f"Missing columns: {', '.join(missing)}")
        if incompatible := [
            name
            for name in TRIP_COLUMNS
            if name in lake_types and is_incompatible(name)
        ]:
            raise ValueError(f"Columns of the wrong type: {', '.join(incompatible)}")
    return schema


def _to_lake_columns(field: pa.Field, name: str) -> list[Column]:
    """Convert a scanned column to its lake type. Only types Spark lacks need a Python UDF."""
    arrow_type, value = field.type, column(field.name)
    if stored_types.has_nanos(arrow_type):
        nanos = F.pmod(value, 1000)
        timestamp = timestamp_from_micros(
            F.call_function("div", value - nanos, F.lit(1000))
        )
        return [
            timestamp.alias(name),
            F.nullifzero(nanos).alias(column_names.nanos_column_name(name)),
        ]

    def decode(scanned: pa.Array) -> pa.Array:
        return stored_types.decode_scanned_values(arrow_type, scanned)

    if (
        lake_type := stored_types.to_lake_type(arrow_type)
    ) != stored_types.to_scan_type(arrow_type):
        value = F.arrow_udf(decode, lake_type)(value)
    return [value.alias(name)]


@dataclass(frozen=True)
class SchemaGroup:
    """Files that share a ``stored`` Arrow schema, and the Spark ``schema`` used to scan them."""

    stored: pa.Schema
    schema: StructType
    files: FileSet

    @cached_property
    def rows(self) -> DataFrame:
        return self.files.scan(
            self.files.folder.spark.read.format("parquet").schema(self.schema)
        )

    @property
    def has_lineage(self) -> bool:
        return LINEAGE_COLUMNS.keys() <= set(self.schema.names)

    def period(self, key: Column, source_key: Column) -> Column:
        is_partitioned = self.files.keys[0].startswith("year=")
        return layers.extract_period(key if is_partitioned else source_key).alias(
            layers.PERIOD_COLUMN
        )


@dataclass(frozen=True)
class TripFiles:
    """The readable files in a listing, plus an error message for each unreadable file."""

    folder: StorageFolder
    footers: DataFrame
    layouts: Sequence[SchemaGroup]
    failures: Mapping[str, str]
    required: Iterable[str] | None = None
    year: int | None = None
    mixes_sources: bool = True

    @classmethod
    def of_year(
        cls,
        spark: SparkSession,
        root: str,
        year: int | None,
        required: Iterable[str] = CORE_COLUMNS,
    ) -> "TripFiles":
        """Load a layer's files for one year, or for all years if ``year`` is None."""
        folder = StorageFolder(spark, root)
        listing = (
            list_files_by_key(folder, [""])
            if folder.is_file()
            else list_year_files(folder, year)
        )
        return cls.of_listing(folder, listing, required, year)

    @classmethod
    def of_keys(cls, folder: StorageFolder, keys: Sequence[str]) -> "TripFiles":
        """Load a small set of files by key, without requiring any columns."""
        return cls.of_listing(folder, list_files_by_key(folder, keys))

    @classmethod
    def of_listing(
        cls,
        folder: StorageFolder,
        listing: DataFrame,
        required: Iterable[str] | None = None,
        year: int | None = None,
    ) -> "TripFiles":
        """Validate the footer of each listed file.

        If ``required`` is given, a file also fails validation when it lacks a required column or
        stores a trip column in a type that cannot be converted.
        """
        footers, mixes_sources = _checkpoint_footers(
            probing.probe_footers(folder, listing)
        )
        file_sets = split_into_file_sets(folder, footers, "layout")
        if None in file_sets:
            resolved = footers.filter(F.col("layout").isNotNull())
            footers, mixes_sources = _checkpoint_footers(
                resolved.unionByName(probing.read_footers(file_sets[None]))
            )
            file_sets = split_into_file_sets(folder, footers, "layout")
        return cls(
            folder,
            footers,
            *_validate_schemas(file_sets, required),
            required,
            year,
            mixes_sources,
        )

    def as_stored(self, with_period: bool = False) -> list[DataFrame]:
        """Return one DataFrame per schema group: lineage first, then the files' own column names.

        Files written by the lake already have lineage columns. Others use their key and row index.
        ``with_period`` adds ``layers.PERIOD_COLUMN``, taken from the file's month partition or, in
        a flat archive, from the row's ``source_key``.
        """
        dfs, key = [], self.folder.scanned_key()
        for group in self.layouts:
            df, fields = group.rows, list(group.stored)
            if group.has_lineage:
                fields = [
                    field for field in fields if field.name not in LINEAGE_COLUMNS
                ]
                metadata_cols = list(map(F.col, LINEAGE_COLUMNS))
                names = [field.name for field in fields]
                if self.year is not None:
                    df = df.filter(lake_keys.is_in_scope(self.year))
            else:
                metadata_cols = [
                    key.alias("source_key"),
                    F.col("_metadata.row_index").alias("row_pos"),
                ]
                names = column_names.resolve_column_names(group.schema.names)
            if with_period:
                metadata_cols.append(group.period(key, metadata_cols[0]))
            data_cols = chain.from_iterable(map(_to_lake_columns, fields, names))
            dfs.append(df.select(*metadata_cols, *data_cols))
        return dfs

    def source_keys(self) -> list[DataFrame]:
        """Return every period and ``source_key`` pair in ``as_stored``, possibly with duplicates.

        A published or landed file has a single source, identified by its key or footer. Trip rows
        are scanned only if some file may contain multiple sources, as in an archive.
        """
        if self.mixes_sources:
            stored_dfs = self.as_stored(with_period=True)
            return [df.select(layers.PERIOD_COLUMN, "source_key") for df in stored_dfs]
        dfs = []
        key = F.col("key")
        source_key = F.col("source_key")
        for group in self.layouts:
            footers = group.files.files.filter(F.col("row_count") > 0)
            if not group.has_lineage:
                footers = footers.withColumn("source_key", key)
            elif self.year is not None:
                footers = footers.filter(lake_keys.is_in_scope(self.year))
            dfs.append(footers.select(group.period(key, source_key), source_key))
        return dfs

    def read(self, complete_only: bool = False, with_period: bool = False) -> DataFrame:
        """Read all rows and values into one DataFrame with the ``conforming.union_trips`` schema.

        ``complete_only`` checks each row for completeness against the columns of its own file.
        """
        stored_dfs = self.as_stored(with_period)
        dfs = list(map(complete_trips, stored_dfs)) if complete_only else stored_dfs
        trips = conforming.union_trips(self.folder.spark, dfs)
        return (
            trips.withColumn(layers.PERIOD_COLUMN, F.lit(""))
            if with_period and not dfs
            else trips
        )

    def process(self, action: Callable[["TripFiles"], None]) -> Mapping[str, str]:
        """Run an idempotent action on the files and return the errors by failed file key.

        Corrupt data in a file with a valid footer is only detected on read. This is rare, so the
        action runs optimistically and, after a read failure, is retried without the corrupt files.
        """
        try:
            action(self)
            return self.failures
        except (PySparkException, Py4JJavaError) as error:
            if "FAILED_READ_FILE" not in str(error):
                raise
        valid_files = self._without_damaged()
        action(valid_files)
        return valid_files.failures

    def _without_damaged(self) -> "TripFiles":
        corrupt_files = {}
        for layout in self.layouts:
            corrupt_files |= probing.find_corrupt_files(layout.files, layout.schema)
        error = F.try_element_at(
            typed_literal(corrupt_files, "map<string,string>"), "key"
        )
        layout = F.when(error.isNull(), F.col("layout"))
        footers = self.footers.withColumns(
            {"error": F.coalesce(error, "error"), "layout": layout}
        )
        groups, failures = _validate_schemas(
            split_into_file_sets(self.folder, footers, "layout"), self.required
        )
        return replace(self, footers=footers, layouts=groups, failures=failures)


def _checkpoint_footers(footers: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint the footers and report whether any file may contain multiple sources."""
    observation = Observation()
    checkpointed = checkpoint(
        footers.observe(observation, F.bool_or("mixes_sources").alias("mixed"))
    )
    return checkpointed, bool(observed(observation).get("mixed"))


def _validate_schemas(
    file_sets: Mapping[bytes | None, FileSet], required: Iterable[str] | None
) -> tuple[list[SchemaGroup], dict[str, str]]:
    """Return the schema groups that are readable as trips, and an error for every other file."""
    groups, failures = [], {}
    for serialized_schema, files in sorted(
        file_sets.items(), key=lambda item: item[1].keys
    ):
        error = F.concat(F.lit("Not a readable Parquet file: "), "error")
        if serialized_schema is not None:
            try:
                file_schema = pa.ipc.read_schema(pa.py_buffer(serialized_schema))
                groups.append(
                    SchemaGroup(
                        file_schema, _build_scan_schema(file_schema, required), files
                    )
                )
                continue
            except ValueError as exc:
                error = F.lit(str(exc))
        failures |= dict(files.files.select("key", error).collect())
    return groups, failures
