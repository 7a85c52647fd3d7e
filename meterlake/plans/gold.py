"""Build the gold layer from silver."""

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import dimensions, facts, gold_partials
from meterlake.runtime import checkpoint, run_concurrently, create_metadata_df
from meterlake.schemas import (
    CORE_COLUMNS,
    GOLD_TABLES,
    MONTHLY_FACT,
    ROUTE_DIMENSION,
    STRING,
    TIME_DIMENSION,
    ZONE_FACT,
    GoldTable,
    build_schema,
)
from meterlake.sources.cleansed_files import CleansedFileManifest
from meterlake.sources.dead_letter_table import BRONZE, SILVER, DeadLetterTable
from meterlake.sources.files import StorageFolder, write_table
from meterlake.sources.gold_exports import write_export
from meterlake.sources.layers import PERIOD_COLUMN, Period
from meterlake.sources.listing import compute_period_fingerprints, list_year_files
from meterlake.sources.stored_tables import VersionedTables
from meterlake.sources.trip_files import TripFiles

Scope = Literal["all", "per_file", "last_file"]
SCOPES = ("all", "per_file", "last_file")

_PARTIALS = "_partials"
_BUILT_FROM = "_built_from"
_INPUTS = "inputs"
_INPUT_COLUMNS = build_schema({PERIOD_COLUMN: STRING, "fingerprint": STRING})


@dataclass(frozen=True)
class GoldUpdate:
    """Result of a gold update: silver periods scanned, tables exported and files that failed."""

    scanned: frozenset[Period]
    exported: Sequence[GoldTable]
    failures: Mapping[str, str]


def _sort_for_export(
    rows: DataFrame, table: GoldTable, by: Sequence[str] = ()
) -> DataFrame:
    """Sort facts by key and dimensions by first appearance, and select the export columns."""
    sort_columns = {
        TIME_DIMENSION: dimensions.FIRST_APPEARANCE_COLUMNS,
        ROUTE_DIMENSION: ["location_id"],
    }
    return rows.orderBy(*by, *sort_columns.get(table, table.key)).select(
        *by, *table.columns
    )


def build_gold_table(
    trips: DataFrame, table: GoldTable, per_file: bool = False
) -> DataFrame:
    """Build a gold table, sorted for export."""
    group_cols = ["source_key"] if per_file else []
    if table is MONTHLY_FACT:
        table_df = facts.monthly_fact(trips, group_cols)
    elif table is ZONE_FACT:
        table_df = facts.build_zone_fact(trips, group_cols)
    elif table is TIME_DIMENSION:
        table_df = dimensions.build_time_dimension(trips, group_cols)
    else:
        table_df = dimensions.build_route_dimension(trips, per_file)
    return _sort_for_export(table_df, table, group_cols)


def export_gold(trips: DataFrame, gold_root: str, per_file: bool = False) -> None:
    """Overwrite the four CSV exports concurrently. Each scans only the columns it needs."""

    def export_table(table: GoldTable) -> None:
        write_export(build_gold_table(trips, table, per_file), gold_root, table)

    run_concurrently(trips.sparkSession, export_table, GOLD_TABLES)


def last_file(silver: TripFiles) -> str | None:
    """Return the greatest source key processed into silver, even if its file produced no rows."""
    keys = [
        facts.get_last_file_key(silver.read()),
        CleansedFileManifest(silver.folder).last_file(silver.year),
    ]
    return max(filter(None, keys), default=None)


def build_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    year: int | None,
    dead_letters: DeadLetterTable,
    scope: Scope = "all",
) -> Mapping[str, str]:
    """Export both fact tables and both dimensions from one year of silver, or from all years.

    ``scope`` is ``all`` to aggregate across all files, ``per_file`` to aggregate each file under a
    leading ``source_key`` column, or ``last_file`` to use only the file whose key sorts last.
    That file is selected before cleansing, so the exports are empty if it had no complete rows.
    Files that are unreadable or missing a core column are dead-lettered and returned.
    """
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {', '.join(SCOPES)}, not {scope!r}.")

    def export_from_files(files: TripFiles) -> None:
        trips = files.read()
        if scope == "last_file":
            trips = trips.filter(F.col("source_key") == F.lit(last_file(files)))
        export_gold(trips, gold_root, per_file=scope == "per_file")

    failures = TripFiles.of_year(spark, silver_root, year).process(export_from_files)
    dead_letters.record(SILVER, failures)
    return failures


def export_last_file(
    spark: SparkSession,
    bronze_root: str,
    gold_root: str,
    year: int,
    dead_letters: DeadLetterTable,
) -> str | None:
    """Write the ``scope="last_file"`` exports directly from bronze and return that file's key.

    Only that file is cleansed, which makes this a fast way to inspect the latest delivery.
    """
    last_keys = []

    def export_from_files(files: TripFiles) -> None:
        last_keys.append(facts.get_last_file_key(files.read()))
        is_last_file = F.col("source_key") == F.lit(last_keys[-1])
        export_gold(files.read(complete_only=True).filter(is_last_file), gold_root)

    dead_letters.record(
        BRONZE, TripFiles.of_year(spark, bronze_root, year).process(export_from_files)
    )
    return last_keys[-1]


def _hash_fingerprints(fingerprints: Mapping[str, str]) -> str:
    return hashlib.sha256(repr(sorted(fingerprints.items())).encode()).hexdigest()


def _update_partials(
    silver: StorageFolder,
    listing: DataFrame,
    fingerprints: Mapping[str, str],
    store: VersionedTables,
    dead_letters: DeadLetterTable,
) -> tuple[list[str], Mapping[str, str]]:
    """Recompute partial aggregates for changed periods; return those periods and failed files."""
    stored_fingerprints = dict(store.read_or_empty(_INPUTS, _INPUT_COLUMNS).collect())
    if stored_fingerprints == fingerprints and store.version is not None:
        return [], {}
    changed_periods = [
        period
        for period in fingerprints
        if stored_fingerprints.get(period) != fingerprints[period]
    ]
    is_unchanged = F.col(PERIOD_COLUMN).isin(
        list(fingerprints.keys() - changed_periods)
    )

    def aggregate_and_commit(files: TripFiles) -> None:
        trips = files.read(with_period=True)
        if len(changed_periods) == 1:
            # Also handles an unpartitioned archive, which is one period regardless of row values.
            trips = trips.withColumn(PERIOD_COLUMN, F.lit(changed_periods[0]))
        tables = {
            name: store.read_or_empty(name, partial_df.schema)
            .filter(is_unchanged)
            .unionByName(partial_df)
            for name, partial_df in gold_partials.build_partial_aggregates(
                trips, PERIOD_COLUMN
            ).items()
        }
        inputs_df = create_metadata_df(
            silver.spark, fingerprints.items(), _INPUT_COLUMNS
        ).coalesce(1)
        dead_letters.record(
            SILVER, files.failures, sending=_hash_fingerprints(fingerprints)
        )
        store.commit(tables | {_INPUTS: inputs_df})

    files = TripFiles.of_listing(silver, listing.filter(~is_unchanged), CORE_COLUMNS)
    return changed_periods, files.process(aggregate_and_commit)


def _export_merged_partials(
    store: VersionedTables, silver: StorageFolder, gold_root: str, table: GoldTable
) -> None:
    def export_from_trips(files: TripFiles) -> None:
        write_export(build_gold_table(files.read(), table), gold_root, table)

    if table is TIME_DIMENSION:
        merged_df = gold_partials.merge_date_partials(store.read(gold_partials.DATES))
    elif table is not ROUTE_DIMENSION:
        merged_df = gold_partials.merge_fact_partials(
            store.read(gold_partials.TOTALS), table
        )
    elif (
        offsets := gold_partials.compute_block_offsets(store.read(gold_partials.BLOCKS))
    ) is not None:
        merged_df = gold_partials.merge_route_partials(
            store.read(gold_partials.ROUTES), offsets
        )
    else:
        TripFiles.of_year(silver.spark, silver.path, None).process(export_from_trips)
        return
    write_export(_sort_for_export(merged_df, table), gold_root, table)


def update_gold(
    spark: SparkSession, silver_root: str, gold_root: str, dead_letters: DeadLetterTable
) -> GoldUpdate:
    """Incrementally update the exports to match :func:`build_gold` over all years.

    Route IDs match too. Each silver month partition is aggregated once and recomputed only when
    its file fingerprint changes. The partial aggregates are stored in gold and replaced in a single
    commit. Each export records a hash of its input fingerprints, so the next run completes an
    interrupted one and a run with no changes writes nothing. An invalid file is dead-lettered
    whenever its month is read.
    """
    silver = StorageFolder(spark, silver_root)
    gold = StorageFolder(spark, gold_root)
    listing = checkpoint(list_year_files(silver, None))
    fingerprints = compute_period_fingerprints(listing)
    store = VersionedTables(spark, gold.path_of(_PARTIALS))
    scanned_periods, failures = _update_partials(
        silver, listing, fingerprints, store, dead_letters
    )

    marker_keys = {table: f"{table.export_path}/{_BUILT_FROM}" for table in GOLD_TABLES}
    input_hashes = {
        table: gold.read_mark(key)
        for table, key in marker_keys.items()
        if gold.exists(key)
    }
    stale_tables = [
        table
        for table in GOLD_TABLES
        if input_hashes.get(table) != _hash_fingerprints(fingerprints)
    ]

    def export_table(table: GoldTable) -> None:
        _export_merged_partials(store, silver, gold_root, table)
        gold.mark(marker_keys[table], _hash_fingerprints(fingerprints).encode())

    run_concurrently(spark, export_table, stale_tables)
    return GoldUpdate(
        frozenset(map(Period.parse, scanned_periods)), stale_tables, failures
    )


def store_trip_fact(trips: DataFrame, path: str) -> DataFrame:
    """Write the trip-level fact table partitioned by pickup year, and read it back."""
    return write_table(dimensions.trip_fact(trips), path, partition_by=("year",))
