"""Compact small silver files into fewer, larger files.

Partitions are first copied to a staging directory and are only overwritten if the staged row count
for each source file matches the original. During the rewrite, a pending marker blocks readers from
those partitions and lets a later run recover from the staged copy.
"""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import column_names, lake_keys
from meterlake.runtime import settings_unless_set, create_metadata_df
from meterlake.schemas import CORE_COLUMNS, LINEAGE_COLUMNS, TRIPS_SCHEMA, build_schema
from meterlake.sources import layers
from meterlake.sources.files import StorageFolder, literal_path, overwrite_partitions
from meterlake.sources.layers import PERIOD_COLUMN, Period
from meterlake.sources.listing import list_files
from meterlake.sources.trip_files import TripFiles
from meterlake.sources.turns import FencingToken

MAX_FILE_ROWS = 1_000_000

_COPY, _NOTE = "_compacting", "compacting"
_PARTITION_PATH_PATTERN = r"\Ayear=([^/]*)/month=([^/]*)/origin=([^/]*)/"
_FILES, _SHARE = map(column_names.internal, ("files", "share"))

# Spark's default file open cost of 4 MiB limits each task to about 30 files, however small they
# are. Fetching block locations on the driver isn't worth the overhead for such files either.
_SMALL_FILE_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.sources.ignoreDataLocality": "true",
}


def _find_partitions_to_compact(
    silver: StorageFolder, max_rows: int
) -> dict[str, list[Period]]:
    """Return, by origin, the months with an oversized file or over twice the files they need."""
    file_row_counts = (
        layers.scan_silver(silver.spark, silver.path).groupBy("silver_file").count()
    )
    partition_cols = (
        F.regexp_extract("silver_file", _PARTITION_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    has_too_many_files = F.count("*") > 2 * F.ceil(F.sum("count") / max_rows)
    by_partition = file_row_counts.filter(
        F.col("silver_file").rlike(_PARTITION_PATH_PATTERN)
    ).groupBy(*partition_cols)
    flagged_df = by_partition.agg(
        (has_too_many_files | (F.max("count") > max_rows)).alias("crowded")
    )
    months_by_origin = defaultdict(list)
    for year, month, origin, _ in flagged_df.filter("crowded").collect():
        months_by_origin[origin].append(Period(year, month))
    return months_by_origin


def _require_whole_copy(
    silver: StorageFolder, partition_dirs: list[str], staging_path: str
) -> None:
    """Reconcile staged row counts per source with a direct scan, regardless of file names."""
    reader = silver.spark.read.format("parquet").schema(build_schema(LINEAGE_COLUMNS))
    original_df = silver.load(reader, partition_dirs)
    source_key = F.coalesce("source_key", silver.scanned_key()).alias("source_key")
    staged_df = reader.parquet(literal_path(staging_path)).select(
        "source_key", F.lit(-1)
    )
    signed_df = original_df.select(source_key, F.lit(1).alias("sign")).union(staged_df)
    count_diffs = signed_df.groupBy("source_key").agg(F.sum("sign").alias("lost"))
    if mismatch := count_diffs.filter(F.col("lost") != 0).first():
        raise ValueError(
            f"Compacting would lose {mismatch.lost} rows of {mismatch.source_key}."
        )


def _copy_to_staging(silver: StorageFolder, origin: str, months: list[Period]) -> None:
    partition_dirs = [
        f"year={year}/month={month}/origin={origin}" for year, month in months
    ]
    files = TripFiles.of_listing(
        silver, list_files(silver, partition_dirs), CORE_COLUMNS
    )
    if files.failures:
        raise ValueError(
            f"Compacting would lose the files {', '.join(sorted(files.failures))}."
        )
    staging_path = silver.path_of(f"{_COPY}/{origin}")
    files.read(with_period=True).write.mode("overwrite").parquet(staging_path)
    _require_whole_copy(silver, partition_dirs, staging_path)


def _rewrite_from_staging(
    silver: StorageFolder, origin: str, months: list[Period], max_rows: int
) -> None:
    """Rewrite each month with one hash bucket per target file, then clear the staged copy."""
    spark = silver.spark
    staging_path = silver.path_of(f"{_COPY}/{origin}")
    staged_df = spark.read.parquet(literal_path(staging_path)).filter(
        layers.in_periods(months)
    )
    # One row per month, so it is small enough to broadcast.
    target_file_counts = staged_df.groupBy(PERIOD_COLUMN).agg(
        F.ceil(F.count("*") / max_rows).alias(_FILES)
    )
    bucket = F.pmod(F.xxhash64(*LINEAGE_COLUMNS), _FILES)
    bucketed_df = staged_df.join(
        F.broadcast(target_file_counts), PERIOD_COLUMN
    ).withColumn(_SHARE, bucket)
    bucketed_df = bucketed_df.repartition(PERIOD_COLUMN, _SHARE).drop(_FILES, _SHARE)
    bucketed_df = layers.with_origin_partitions(bucketed_df, origin)
    sorted_df = bucketed_df.sortWithinPartitions(
        *layers.ORIGIN_PARTITIONS, *LINEAGE_COLUMNS
    )
    markers = [layers.get_marker_key(origin, *month) for month in months]
    with layers.marked_unfinished(silver, markers, _NOTE.encode()):
        overwrite_partitions(
            sorted_df, silver.path, layers.ORIGIN_PARTITIONS, maxRecordsPerFile=max_rows
        )
    create_metadata_df(spark, [], TRIPS_SCHEMA).write.mode("overwrite").parquet(
        staging_path
    )


def compact_silver(
    spark: SparkSession, silver_root: str, max_rows: int = MAX_FILE_ROWS
) -> int:
    """Compact partitions into files of at most ``max_rows`` rows; return the partition count.

    Rows keep their partition, lineage and values. A column with conflicting types across files is
    split into one sibling column per type. Partitions that are already compact are skipped. Rerun
    to recover from an interruption. No other job may write to silver during compaction; if one
    cleanses monthly files concurrently, ``turns.ConcurrentWriteError`` is raised.
    """
    silver = StorageFolder(spark, silver_root)
    interrupted = defaultdict(list)
    fencing_token = FencingToken(silver)

    def rewrite_partitions(origin: str, months: list[Period]) -> None:
        with fencing_token.writing(months if origin == layers.MONTHLY else ()):
            _rewrite_from_staging(silver, origin, months, max_rows)

    for key in layers.list_pending_markers(silver):
        if silver.read_mark(key) == _NOTE:
            origin, year, month = key.partition("/")[2].split(".")
            interrupted[origin].append(Period(year, month))
    for origin, months in interrupted.items():
        rewrite_partitions(origin, months)

    with settings_unless_set(spark, _SMALL_FILE_SETTINGS):
        to_compact = _find_partitions_to_compact(silver, max_rows)
        for origin, months in to_compact.items():
            _copy_to_staging(silver, origin, months)
            rewrite_partitions(origin, months)
    return sum(map(len, [*interrupted.values(), *to_compact.values()]))


def build_month_report(spark: SparkSession, silver_root: str) -> DataFrame:
    """Return the row count, source file count, revenue and data file count per month partition."""
    silver_df = layers.scan_silver(spark, silver_root)
    return silver_df.groupBy(
        lake_keys.month_folder("silver_file").alias("month_folder")
    ).agg(
        F.count("*").alias("silver_rows"),
        F.count_distinct("source_key").alias("source_files"),
        F.sum("total_amount").alias("total_revenue"),
        F.count_distinct("silver_file").alias("data_files"),
    )
