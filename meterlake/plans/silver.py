"""Cleanse bronze data into silver and quarantine rejected records."""

import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.functions import lake_keys
from meterlake.operators import conforming, feed
from meterlake.operators.cleansing import complete_trips, find_incomplete_trips
from meterlake.operators.suspect_trips import deduplicate_trips
from meterlake.runtime import checkpoint, run_concurrently, create_metadata_df
from meterlake.schemas import (
    CORE_COLUMNS,
    LINEAGE_COLUMNS,
    PICKUP_TIME_COLUMN,
    TRIP_FEED_SCHEMA,
    TRIPS_SCHEMA,
    build_schema,
)
from meterlake.sources import layers
from meterlake.sources.cleansed_files import PeriodState, CleansedFileManifest
from meterlake.sources.dead_letter_table import BRONZE, FAILURES_SCHEMA, DeadLetterTable
from meterlake.sources.files import StorageFolder, literal_path, write_table
from meterlake.sources.layers import MONTHLY, PERIOD_COLUMN, Period
from meterlake.sources.listing import list_year_files
from meterlake.sources.trip_files import TripFiles
from meterlake.sources.turns import FencingToken


@dataclass(frozen=True)
class SilverUpdate:
    """A silver update's overwritten periods, append-only periods and failed files."""

    replaced: frozenset[Period]
    extended: frozenset[Period] = frozenset()
    failures: dict[str, str] = field(default_factory=dict)


def record_rejected_values(
    trips: DataFrame,
    silver_root: str,
    partition_dirs: Collection[str],
    dead_letters: DeadLetterTable,
) -> None:
    """Record values that failed type conversion in trips just written to these silver partitions.

    The values are read back from their sibling columns, so files with standard types add no cost.
    """
    if partition_dirs and (
        unconverted_fields := conforming.get_unconverted_columns(trips)
    ):
        silver = StorageFolder(trips.sparkSession, silver_root)
        reader = silver.spark.read.schema(
            StructType([*build_schema(LINEAGE_COLUMNS), *unconverted_fields])
        )
        written_df = reader.parquet(
            *(literal_path(silver.path_of(key)) for key in partition_dirs)
        )
        dead_letters.record_values(conforming.find_rejected_values(written_df))


class _CleansingJob:
    """A single bronze-to-silver run over monthly files, using one snapshot of the file listing."""

    def __init__(
        self,
        bronze: StorageFolder,
        silver: StorageFolder,
        year: int | None,
        dead_letters: DeadLetterTable,
    ):
        self._bronze = bronze
        self._silver = silver
        self._year = year
        self._letters = dead_letters
        self._scope = Period.of_year(year)
        self._record = CleansedFileManifest(silver)
        self._turn = FencingToken(silver)
        self._listing = checkpoint(list_year_files(bronze, year))
        self._known = self._record.periods(self._scope)
        self._differences = self._record.compare(self._listing, self._known)
        self._listed = {
            period for period, diff in self._differences.items() if diff.files
        }
        self._held = set(map(Period.of_folder, self._scope.folders(silver, MONTHLY)))
        self._last_files: list[tuple[Period, str]] = []

    def plan(
        self, arrivals: Collection[Period] | None, follow_changes: bool
    ) -> SilverUpdate:
        """Determine which periods to overwrite and which to append to.

        Appending is only safe when the manifest accounts for all of a period's data in silver.
        """
        diffs = self._differences
        pending_markers = layers.list_pending_markers(
            self._silver, MONTHLY, self._year or "*"
        )
        outdated = {
            *map(Period.parse, pending_markers),
            *(period for period in self._held if not period.overlaps(*self._known)),
            *(period for period in diffs if diffs[period].changed_or_gone),
        }
        to_replace = outdated | (self._listed - self._known.keys())
        to_append = {period for period in diffs if diffs[period].added}
        if arrivals is not None:
            eligible = [
                *arrivals,
                *(period for period in diffs if diffs[period].unannounced),
            ]
            eligible += outdated if follow_changes else ()
            to_replace, to_append = (
                {p for p in periods if p.overlaps(*eligible)}
                for periods in (to_replace, to_append)
            )
        elif not self._known:
            to_replace = {self._scope}
        to_replace |= {
            period for period in self._listed if period.overlaps(*to_replace)
        }
        if to_replace & {self._scope, Period()}:
            to_replace = {self._scope}
        return SilverUpdate(
            frozenset(to_replace),
            frozenset(p for p in to_append if not p.overlaps(*to_replace)),
        )

    def apply(self, update: SilverUpdate, repeat_letters: bool) -> None:
        """Execute the update and populate ``update.failures`` in place."""
        periods = update.replaced | update.extended
        periods_to_write = {
            period for period in self._listed if period.overlaps(*periods)
        }
        periods_to_clear = {
            p
            for p in self._held
            if p.overlaps(*periods) and not p.overlaps(*periods_to_write)
        }
        with self._turn.writing(periods_to_write | periods_to_clear):
            self._record.forget(periods)
            self._write(update, periods_to_write)
            self._send_letters(update.failures, repeat_letters)
            self._record.store_files(
                self._listing.filter(layers.in_periods(periods_to_write))
            )
            states = {
                p: PeriodState(self._differences[p].files, self._last_file(p))
                for p in periods_to_write
            }
            self._record.vouch(dict.fromkeys(periods_to_clear, PeriodState()) | states)

    def _write(self, update: SilverUpdate, periods_to_write: set[Period]) -> None:
        silver_root = self._silver.path
        if update.extended:
            batch_id = uuid.uuid4().hex[:12]
            self._last_files += [(p, self._known[p].last_file) for p in update.extended]
            self._cleanse(
                self._added_files(update.extended),
                lambda trips: layers.replace_batch(
                    trips, silver_root, MONTHLY, batch_id
                ),
                update,
            )
        if update.replaced:
            self._cleanse(
                self._listing.filter(
                    layers.in_periods(periods_to_write - update.extended)
                ),
                lambda trips: layers.replace_periods(
                    trips, silver_root, update.replaced
                ),
                update,
            )

    def _added_files(self, periods: Collection[Period]) -> DataFrame:
        processed_files = self._record.files(
            {period: self._known[period] for period in periods}
        )
        new_files = self._listing.filter(layers.in_periods(periods)).join(
            processed_files, "key", "left_anti"
        )
        return new_files.withColumn("folder", F.lit(None).cast("string"))

    def _cleanse(
        self,
        listing: DataFrame,
        write_fn: Callable[[DataFrame], set[str]],
        update: SilverUpdate,
    ) -> None:
        def write_trips(files: TripFiles) -> None:
            trips = files.read(complete_only=True, with_period=True)
            record_rejected_values(
                trips, self._silver.path, write_fn(trips), self._letters
            )

        def cleanse_files(files: TripFiles) -> None:
            tasks = [write_trips, _last_files]
            self._last_files += run_concurrently(
                files.folder.spark, lambda task: task(files), tasks
            )[-1]

        files = TripFiles.of_listing(self._bronze, listing, CORE_COLUMNS, self._year)
        update.failures.update(files.process(cleanse_files))

    def _last_file(self, period: Period) -> str:
        return max(
            (
                key
                for file_period, key in self._last_files
                if period.overlaps(file_period)
            ),
            default="",
        )

    def _send_letters(
        self, failures: Mapping[str, str], allow_duplicates: bool
    ) -> None:
        if allow_duplicates or not failures:
            self._letters.record(BRONZE, failures)
            return
        failures_df = create_metadata_df(
            self._silver.spark, failures.items(), FAILURES_SCHEMA
        )
        file_versions = self._listing.withColumnRenamed("key", "source_key")
        idempotency_key = F.concat_ws("/", F.lit(self._silver.path), "size", "modified")
        self._letters.record_all(
            BRONZE,
            failures_df.join(file_versions, "source_key"),
            sending=idempotency_key,
        )


def _distinct_keys(keys_df: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint file keys ahead of a min or max aggregation.

    Without the checkpoint, Spark would optimize away the ``distinct`` and sort one row per trip.
    """
    return checkpoint(keys_df.distinct())


def _last_files(files: TripFiles) -> list[tuple[Period, str]]:
    """Return the maximum ``source_key`` per period, before cleansing."""
    key_dfs = files.source_keys()
    if not key_dfs:
        return []
    distinct_keys = _distinct_keys(reduce(lambda acc, df: acc.union(df), key_dfs))
    max_keys = distinct_keys.groupBy(PERIOD_COLUMN).agg(F.max("source_key")).collect()
    return [(Period.parse(period_name), key) for period_name, key in max_keys]


def cleanse_year(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    year: int,
    dead_letters: DeadLetterTable,
) -> Mapping[str, str]:
    """Overwrite one year of silver with the complete rows from that year's bronze files.

    Rows are written without a shuffle. Files that are unreadable or missing a core column are
    dead-lettered without blocking the others, and are returned with their errors. A value that
    fails type conversion does not drop its row: it is kept in a sibling column and reported by
    ``dead_letters.read_values``. The job fails if the bronze root cannot be listed. Trips from
    other origins are preserved.

    Files are recorded in the manifest so :func:`update_silver` and the stream can resume from it.
    """
    job = _CleansingJob(
        StorageFolder(spark, bronze_root),
        StorageFolder(spark, silver_root),
        year,
        dead_letters,
    )
    update = SilverUpdate(frozenset([Period.of_year(year)]))
    job.apply(update, repeat_letters=True)
    return update.failures


def update_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    year: int | None,
    dead_letters: DeadLetterTable,
    arrivals: Collection[Period] | None = None,
    follow_changes: bool = False,
) -> SilverUpdate:
    """Incrementally update one year of silver, or all years, to match :func:`cleanse_year`.

    Changes are detected by file key, size and modification time. If a month only has new files,
    their rows are appended. A month is fully reprocessed if a file was overwritten or deleted, or
    if its last write was interrupted. No other month is read or written. An invalid file is
    dead-lettered once per file version.

    ``arrivals`` restricts the update to the periods in which a stream has detected files. Other
    periods are skipped unless they have a new file that a stream would not report or, with
    ``follow_changes``, their silver data is outdated.

    Raises ``turns.ConcurrentWriteError`` if the run overlaps with another for the same year.
    """
    job = _CleansingJob(
        StorageFolder(spark, bronze_root),
        StorageFolder(spark, silver_root),
        year,
        dead_letters,
    )
    update = job.plan(arrivals, follow_changes)
    if update.replaced or update.extended:
        job.apply(update, repeat_letters=False)
    return update


def load_feed(messages: DataFrame, silver_root: str, quarantine_path: str) -> None:
    """Overwrite the feed's trips in silver with the accepted messages and quarantine the rest.

    Messages are deduplicated by ``message_id``, which becomes ``row_pos``. Trips are partitioned by
    pickup month, and columns that the feed doesn't provide are null.
    """
    deduplicated_df = messages.select(*TRIP_FEED_SCHEMA.names).dropDuplicates(
        ["message_id"]
    )
    is_accepted = F.col("status") == feed.ACCEPTED
    parsed_df = feed.parse_messages(deduplicated_df).withColumn(
        "payload", F.when(~is_accepted, F.col("payload"))
    )
    parsed_df = checkpoint(parsed_df)
    key_format = (
        f"{lake_keys.MONTH_FOLDER_FORMAT}{layers.FEED}{lake_keys.PARQUET_SUFFIX}"
    )
    source_key = F.format_string(
        key_format, F.year(PICKUP_TIME_COLUMN), F.month(PICKUP_TIME_COLUMN)
    ).alias("source_key")
    trips = parsed_df.filter(is_accepted).select(
        source_key, F.col("message_id").alias("row_pos"), *CORE_COLUMNS
    )
    empty_trips = create_metadata_df(messages.sparkSession, [], TRIPS_SCHEMA)
    layers.replace_year(
        empty_trips.unionByName(trips, True), silver_root, None, layers.FEED
    )
    write_table(
        parsed_df.filter(~is_accepted).select(*TRIP_FEED_SCHEMA.names, "status"),
        quarantine_path,
    )


def replace_silver_months(corrected: DataFrame, silver_root: str) -> None:
    """Overwrite only the silver months covered by the corrected files, using their rows.

    A month whose files have no complete rows is left empty. Rows from files outside a month
    partition are ignored. The operation is idempotent. The next cleansing run reloads these months
    from bronze, so the corrections must be written to bronze as well.
    """
    source_keys = corrected.select("source_key").distinct()
    month_folders = (
        source_keys.select(lake_keys.month_folder("source_key")).dropna().distinct()
    )
    months = [Period.of_folder(folder) for (folder,) in month_folders.collect()]
    monthly_trips = corrected.filter(lake_keys.has_month_folder("source_key"))
    silver = StorageFolder(corrected.sparkSession, silver_root)
    with FencingToken(silver).writing(months):
        CleansedFileManifest(silver).forget(months)
        layers.replace_periods(complete_trips(monthly_trips), silver_root, months)


def find_month_file_versions(trips: DataFrame) -> DataFrame:
    """Return the first and last Parquet file key, in sort order, for each month partition.

    A correction uses the original file's name plus a suffix, so it sorts after the original.
    """
    source_key = F.col("source_key")
    return (
        _distinct_keys(trips.select(source_key))
        .filter(
            lake_keys.has_month_folder(source_key)
            & source_key.endswith(lake_keys.PARQUET_SUFFIX)
        )
        .groupBy(lake_keys.month_folder(source_key).alias("month_folder"))
        .agg(F.min(source_key).alias("original"), F.max(source_key).alias("latest"))
    )


def quarantine_incomplete(trips: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the rows rejected by cleansing, with all values and the reason, and read them back."""
    return write_table(find_incomplete_trips(trips), quarantine_path)


def store_distinct_trips(trips: DataFrame, path: str) -> DataFrame:
    """Write the deduplicated trips with their occurrence counts, and read them back."""
    return write_table(deduplicate_trips(trips), path)
