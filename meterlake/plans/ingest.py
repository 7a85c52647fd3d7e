"""Ingest published monthly files into the bronze layer."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import lake_keys
from meterlake.functions.values import typed_literal
from meterlake.operators.inventory import find_missing_months, build_month_manifest
from meterlake.runtime import create_metadata_df
from meterlake.schemas import BIGINT, LINEAGE_COLUMNS, STRING, build_schema
from meterlake.sources import layers
from meterlake.sources.dead_letter_table import INGEST, DeadLetterTable
from meterlake.sources.files import StorageFolder, literal_path
from meterlake.sources.trip_files import TripFiles

SKIPPED = "skipped"
LANDED = "landed"
FAILED = "failed"

_NOT_PUBLISHED_MESSAGE = "The source has no rows for this month."
_OUTCOME_SCHEMA = build_schema(
    {"year": BIGINT, "month": BIGINT, "landing_key": STRING, "status": STRING}
)


def ingest_months(
    spark: SparkSession,
    source: str | DataFrame,
    bronze_root: str,
    year: int,
    months: Iterable[int],
    dead_letters: DeadLetterTable,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Ingest the months missing from bronze as is, and return the status of each requested month.

    ``source`` is a directory of published files, one per month, or an archive DataFrame with the
    landing key in ``source_key`` and the row position in ``row_pos``. A month is ``skipped`` if it
    is already in bronze or in ``listing``, an inventory of the lake. A missing or unreadable month
    is marked ``failed`` and dead-lettered without blocking the others. An interrupted run never
    leaves a partially written month marked as landed.
    """
    keys_by_month = {
        month: lake_keys.landing_key(year, month) for month in sorted(set(months))
    }
    if not all(1 <= month <= 12 for month in keys_by_month):
        raise ValueError("Months run from 1 to 12.")
    bronze = StorageFolder(spark, bronze_root)
    bronze.create()
    unlisted_months = (
        keys_by_month if listing is None else _find_unlisted_months(listing, year)
    )
    unlisted_keys = (
        key for month, key in keys_by_month.items() if month in unlisted_months
    )
    pending_keys = [key for key in unlisted_keys if not layers.is_landed(bronze, key)]

    errors = {}
    if pending_keys and isinstance(source, DataFrame):
        layers.land_files(source.filter(F.col("source_key").isin(pending_keys)), bronze)
    elif pending_keys:
        errors = _land_published_files(
            StorageFolder(spark, source), pending_keys, bronze
        )

    landed_keys = [key for key in pending_keys if layers.is_landed(bronze, key)]
    failed_keys = [key for key in pending_keys if key not in landed_keys]
    dead_letters.record(
        INGEST, {key: errors.get(key, _NOT_PUBLISHED_MESSAGE) for key in failed_keys}
    )

    status_by_key = dict.fromkeys(landed_keys, LANDED) | dict.fromkeys(
        failed_keys, FAILED
    )
    outcomes = [
        (year, month, key, status_by_key.get(key, SKIPPED))
        for month, key in keys_by_month.items()
    ]
    return _with_landed_row_counts(
        create_metadata_df(spark, outcomes, _OUTCOME_SCHEMA), bronze, landed_keys
    )


def _find_unlisted_months(listing: DataFrame, year: int) -> set[int]:
    manifest = build_month_manifest(listing.sparkSession, (year, 1), (year, 12))
    year_listing = listing.filter(
        lake_keys.is_in_year(year, "object_key", lake_keys.BRONZE_PREFIX)
    )
    return {row.month for row in find_missing_months(manifest, year_listing).collect()}


def _land_published_files(
    source: StorageFolder, landing_keys: list[str], bronze: StorageFolder
) -> dict[str, str]:
    """Write the readable published files to bronze and return the errors for unreadable ones.

    Each schema is written separately so that no file gains null columns from another file.
    """
    source.require()
    keys_by_filename = {key.rpartition("/")[2]: key for key in landing_keys}
    landing_key_map = typed_literal(keys_by_filename, "map<string,string>")
    mapped_key = F.coalesce(
        F.try_element_at(landing_key_map, "source_key"), "source_key"
    )

    def write_to_bronze(files: TripFiles) -> None:
        for raw_df in files.as_stored():
            keyed_df = raw_df.withColumn("source_key", mapped_key)
            layers.land_files(
                keyed_df.filter(F.col("source_key").isin(landing_keys)), bronze
            )

    published_files = [name for name in keys_by_filename if source.is_file(name)]
    failures = TripFiles.of_keys(source, published_files).process(write_to_bronze)
    return {keys_by_filename[name]: error for name, error in failures.items()}


def _with_landed_row_counts(
    outcomes: DataFrame, bronze: StorageFolder, landed_keys: list[str]
) -> DataFrame:
    if not landed_keys:
        return outcomes.withColumn("rows_landed", F.lit(0).cast("long"))
    paths = [
        literal_path(bronze.path_of(layers.get_landed_folder(key)))
        for key in landed_keys
    ]
    landed_df = bronze.spark.read.schema(build_schema(LINEAGE_COLUMNS)).parquet(*paths)
    row_counts = landed_df.groupBy(F.col("source_key").alias("landing_key")).count()
    return outcomes.join(row_counts, "landing_key", "left").select(
        *outcomes.columns, F.coalesce("count", F.lit(0)).alias("rows_landed")
    )
