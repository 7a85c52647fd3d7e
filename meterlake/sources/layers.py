"""Partition layout of the bronze and silver layers.

Both are Parquet, partitioned as ``year=YYYY/month=MM/`` by the month of the source file. In
bronze, each landed file has its own ``file=<name>/`` partition within its month, which is valid
only once it contains a success marker. In silver, each trip origin has an ``origin=<name>/``
partition within the month, so loading one origin never affects another. A pending marker under
``_unfinished/`` is non-empty while these partitions are being overwritten and stays so if the job
is interrupted; every reader rejects the partitions it covers.
"""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import column_names, lake_keys
from meterlake.runtime import observed, create_metadata_df
from meterlake.schemas import TRIPS_SCHEMA
from meterlake.sources.files import SUCCESS_MARKER, StorageFolder, overwrite_partitions

MONTHLY = "monthly"
FLEET = "fleet"
REPAIRED = "repaired"
FEED = "feed"

# Column holding the month partition of a row or file, formatted like ``2024.01``.
PERIOD_COLUMN = column_names.internal("period")

MONTH_PARTITIONS = ("year", "month")
ORIGIN_PARTITIONS = (*MONTH_PARTITIONS, "origin")
_FILE_PARTITION = "file"
_BATCH_PARTITION = "batch"
_PARTITION_COLUMNS = (*ORIGIN_PARTITIONS, _FILE_PARTITION, _BATCH_PARTITION)
_UNKNOWN, _ALL = "unknown", "all"
_PENDING_MARKER_DIR = "_unfinished"


class Period(NamedTuple):
    """A range of partitions: one month, one year, or an entire layer."""

    year: str = _ALL
    month: str = _ALL

    @classmethod
    def of_year(cls, year: int | None) -> "Period":
        return cls(str(year or _ALL))

    @classmethod
    def of_folder(cls, key: str) -> "Period":
        return cls(*(part.partition("=")[2] for part in key.split("/")[:2]))

    @classmethod
    def parse(cls, name: str) -> "Period":
        """Parse the period from the end of a ``PERIOD_COLUMN`` value or a marker key."""
        return cls(*name.split(".")[-2:])

    def __str__(self) -> str:
        return ".".join(self)

    def overlaps(self, *others: "Period") -> bool:
        """Return whether this period shares a month with any of the others."""
        return any(
            all(a == b or _ALL in (a, b) for a, b in zip(self, other))
            for other in others
        )

    def folders(self, layer: StorageFolder, origin: str) -> list[str]:
        """List the origin's partition folders in this period."""
        year, month = ("*" if part == _ALL else part for part in self)
        return [
            f"{key}/"
            for key in layer.matching(f"year={year}/month={month}/origin={origin}")
        ]


def extract_period(key: Column) -> Column:
    """Derive the ``PERIOD_COLUMN`` value from a key. A malformed year or month is ``unknown``."""
    year = F.substring(key, len("year=") + 1, 4)
    month = F.substring(key, len("year=YYYY/month=") + 1, 2)
    return (
        F.when(lake_keys.has_month_folder(key), F.concat(year, F.lit("."), month))
        .when(key.rlike(r"\Ayear=[0-9]{4}/"), F.concat(year, F.lit(f".{_UNKNOWN}")))
        .otherwise(f"{_UNKNOWN}.{_UNKNOWN}")
    )


def in_periods(periods: Collection[Period]) -> Column:
    return F.col(PERIOD_COLUMN).isin([str(period) for period in periods])


def with_month_partitions(trips: DataFrame) -> DataFrame:
    """Add year and month partition columns from ``PERIOD_COLUMN``, falling back to ``source_key``.

    A data column that collides with a partition column is stored under its typed column name and
    restored on read.
    """
    if PERIOD_COLUMN not in trips.columns:
        trips = trips.withColumn(PERIOD_COLUMN, extract_period(F.col("source_key")))
    conflicting_fields = (
        field for field in trips.schema if field.name.lower() in _PARTITION_COLUMNS
    )
    renames = {
        field.name: column_names.typed_column_name(field.name, field.dataType)
        for field in conflicting_fields
    }
    partition_columns = {
        "year": F.substring_index(PERIOD_COLUMN, ".", 1),
        "month": F.substring_index(PERIOD_COLUMN, ".", -1),
    }
    return (
        trips.withColumnsRenamed(renames)
        .withColumns(partition_columns)
        .drop(PERIOD_COLUMN)
    )


def _overwrite_partitions(
    rows: DataFrame, root: str, partitions: tuple[str, ...]
) -> set[str]:
    """Overwrite the partitions present in ``rows`` and return their folders.

    An observation collects the partition values during the write, avoiding a second scan.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, F.collect_set(F.concat_ws("/", *partitions)).alias("values")
    )
    overwrite_partitions(observed_df, root, partitions)
    template = "".join(f"{name}={{}}/" for name in partitions)
    return {
        template.format(*values.split("/"))
        for values in observed(observation).get("values", ())
    }


def get_marker_key(origin: str, year: int | str = _ALL, month: str = _ALL) -> str:
    """Return the pending marker key for an origin's month, year or all years."""
    return f"{_PENDING_MARKER_DIR}/{origin}.{year}.{month}"


def list_pending_markers(
    layer: StorageFolder, origin: str = "*", year: int | str = "*"
) -> list[str]:
    """List the non-empty markers that overlap the given origin and year."""
    marker_keys = {
        *layer.matching(get_marker_key(origin, year, "*")),
        *layer.matching(get_marker_key(origin)),
    }
    return sorted(filter(layer.has_content, marker_keys))


def require_complete_writes(
    layer: StorageFolder, origin: str = "*", year: int | str = "*"
) -> None:
    if pending_markers := list_pending_markers(layer, origin, year):
        marker_names = ", ".join(key.partition("/")[2] for key in pending_markers)
        raise RuntimeError(
            f"The last write of {marker_names} to {layer.path} didn't finish; run it again."
        )


@contextmanager
def marked_unfinished(
    layer: StorageFolder, markers: Collection[str], note: bytes = b"replacing"
) -> Iterator[None]:
    """Set pending markers and clear them on success.

    Partitions are replaced one at a time, so they must not be read until the whole write completes.
    """
    for key in markers:
        layer.mark(key, note)
    yield
    for key in markers:
        layer.mark(key)


def with_origin_partitions(trips: DataFrame, origin: str) -> DataFrame:
    return with_month_partitions(trips).withColumn("origin", F.lit(origin))


def replace_periods(
    trips: DataFrame, root: str, periods: Collection[Period], origin: str = MONTHLY
) -> set[str]:
    """Overwrite the origin's data in these periods and return the folders that received rows.

    Spark only replaces partitions that receive rows, so the rest are explicitly emptied. This also
    recovers any interrupted write that the periods cover.
    """
    layer = StorageFolder(trips.sparkSession, root)
    full_year_periods = {period for period in periods if period.month == _ALL}
    years = {Period(period.year) for period in periods}
    candidate_folders = (key for year in years for key in year.folders(layer, origin))
    existing_folders = {
        key for key in candidate_folders if Period.of_folder(key).overlaps(*periods)
    }
    markers = {get_marker_key(origin, *period) for period in periods}
    for period in full_year_periods:
        markers.update(
            layer.matching(get_marker_key(origin, period.year.replace(_ALL, "*"), "*"))
        )
    with marked_unfinished(layer, markers):
        df = with_origin_partitions(trips, origin)
        written_folders = _overwrite_partitions(df, layer.path, ORIGIN_PARTITIONS)
        for stale_folder in sorted(existing_folders - written_folders):
            empty_df = create_metadata_df(layer.spark, [], TRIPS_SCHEMA)
            empty_df.write.mode("overwrite").parquet(layer.path_of(stale_folder))
    return written_folders


def replace_year(
    trips: DataFrame, root: str, year: int | None, origin: str = MONTHLY
) -> set[str]:
    """Run :func:`replace_periods` for one year, or for all years if ``year`` is None."""
    return replace_periods(trips, root, [Period.of_year(year)], origin)


def replace_batch(trips: DataFrame, root: str, origin: str, batch: str) -> set[str]:
    """Write a batch to its own partitions, so replays are idempotent, and return their folders."""
    df = with_origin_partitions(trips, origin).withColumn(
        _BATCH_PARTITION, F.lit(batch)
    )
    return _overwrite_partitions(df, root, (*ORIGIN_PARTITIONS, _BATCH_PARTITION))


def in_batch(key: Column, batch: str) -> Column:
    """Check whether a silver file belongs to one of the batch's partitions."""
    return key.contains(f"/{_BATCH_PARTITION}={batch}/")


def strip_batch_partition(folder: Column) -> Column:
    """Map a batch folder to its parent origin folder, leaving other folders unchanged."""
    return F.regexp_replace(
        folder, rf"(/origin=[^/]*)/{_BATCH_PARTITION}=[^/]*\z", "$1"
    )


def is_landed_part(key: Column) -> Column:
    """Check whether a file is directly inside a landed file's partition folder."""
    return key.rlike(rf"/{_FILE_PARTITION}=[^/]*/[^/]*\z")


def get_landed_folder(landing_key: str) -> str:
    month_folder, file_name = landing_key.rsplit("/", 1)
    return f"{month_folder}/{_FILE_PARTITION}={file_name}/"


def is_landed(bronze: StorageFolder, landing_key: str) -> bool:
    """Return whether the file was fully landed, either by this library or as a plain copy."""
    return bronze.exists(
        get_landed_folder(landing_key) + SUCCESS_MARKER
    ) or bronze.is_file(landing_key)


def land_files(trips: DataFrame, bronze: StorageFolder) -> None:
    """Write each source file's rows to its own partition, then add the success markers."""
    file_name = F.substring_index("source_key", "/", -1)
    df = with_month_partitions(trips).withColumn(_FILE_PARTITION, file_name)
    for folder in _overwrite_partitions(
        df, bronze.path, (*MONTH_PARTITIONS, _FILE_PARTITION)
    ):
        bronze.mark(folder + SUCCESS_MARKER)


def get_year_folders(layer: StorageFolder, year: int | None) -> list[str]:
    """Return the folders to list for one year's files, or for all years if ``year`` is None.

    A root without year partitions is a flat archive: any file may contain rows for the year, which
    are identified by ``source_key``. Raises if the root is missing or the year is partially written.
    """
    layer.require()
    require_complete_writes(layer, year=year or "*")
    if not layer.matching("year=*"):
        return [""]
    return [
        key for key in layer.matching(f"year={year or '*'}") if not layer.is_file(key)
    ]


def list_objects(spark: SparkSession, lake_root: str) -> DataFrame:
    """List a lake's objects for ``operators.inventory``, treating each landed file as one object."""
    lake = StorageFolder(spark, lake_root)
    # There is one marker per landed month.
    markers = lake.matching(f"*/year=*/month=*/{_FILE_PARTITION}=*/{SUCCESS_MARKER}")
    folder = F.regexp_replace("key", "/[^/]*$", "")
    is_part_file = folder.isin([marker.rpartition("/")[0] for marker in markers])
    key = F.when(
        is_part_file, F.replace(folder, F.lit(f"/{_FILE_PARTITION}="), F.lit("/"))
    )
    return (
        lake.read_files()
        .groupBy(key.otherwise(F.col("key")).alias("object_key"))
        .agg(
            F.sum("size_bytes").alias("size_bytes"),
            F.max("modified_at").alias("modified_at"),
        )
    )


def scan_silver(spark: SparkSession, root: str, origin: str = "*") -> DataFrame:
    """Read silver like ``read_silver``, adding each row's ``silver_file`` and ``origin``."""
    layer = StorageFolder(spark, root)
    require_complete_writes(layer, origin)
    partition_glob = "year=*" if origin == "*" else f"year=*/month=*/origin={origin}"
    if keys := layer.matching(partition_glob):
        df = layer.load(spark.read.format("parquet").schema(TRIPS_SCHEMA), keys)
        df = df.withColumn("silver_file", layer.scanned_key())
    else:
        df = create_metadata_df(spark, [], TRIPS_SCHEMA).withColumn(
            "silver_file", F.lit("")
        )
    return df.withColumn(
        "origin", F.regexp_extract("silver_file", "/origin=([^/]*)/", 1)
    )


def read_silver(spark: SparkSession, root: str, origin: str = "*") -> DataFrame:
    """Read the lineage and standard trip columns of a silver layer across all years.

    Raises if the layer has an incomplete write for the origin.
    """
    return scan_silver(spark, root, origin).select(*TRIPS_SCHEMA.names)


def compute_file_totals(trips: DataFrame) -> DataFrame:
    """Aggregate the row count, row position range and total revenue per source file."""
    return trips.groupBy("source_key").agg(
        F.count("*").alias("silver_rows"),
        F.min("row_pos").alias("first_row_pos"),
        F.max("row_pos").alias("last_row_pos"),
        F.sum("total_amount").alias("total_revenue"),
    )
