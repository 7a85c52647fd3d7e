"""Load shipments (batches of gold files) into the warehouse.

Every load parses the files once into a staging table and validates each file before writing.
An invalid file is rejected in full and does not block the other files.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.values import any_of
from meterlake.operators import gold_records, shipments
from meterlake.operators.joins import join_lookup
from meterlake.runtime import checkpoint, run_concurrently
from meterlake.schemas import GOLD_TABLES, GoldTable
from meterlake.sources import gold_exports
from meterlake.sources.files import StorageFolder, staging_folder, write_table
from meterlake.sources.stored_tables import VersionedTables
from meterlake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StagedShipment:
    records: DataFrame
    verdicts: DataFrame

    def valid_records(self, table: GoldTable) -> DataFrame:
        return gold_records.valid_records(self.records, self.verdicts, table)

    def insert_into(self, warehouse: Warehouse, replace: bool = False) -> None:
        warehouse.insert(
            {table: self.valid_records(table) for table in GOLD_TABLES}, replace
        )

    def report(self) -> DataFrame:
        """Return one row per file with its target table, status and loaded row count.

        The result is checkpointed, so it stays readable after the staging tables are deleted.
        """
        return checkpoint(self.verdicts.drop("is_utf8"))


@contextmanager
def staged(
    files: DataFrame, allow_non_finite: bool = False
) -> Iterator[StagedShipment]:
    """Write the parsed records and per-file validation results to temporary staging tables.

    Materialising them gives Spark size statistics, so it broadcasts the list of rejected files
    only if it is small and otherwise uses a shuffle join.
    """
    with staging_folder(files.sparkSession, "shipment") as staging_dir:
        parsed = gold_records.read_records(files, allow_non_finite=allow_non_finite)
        records = write_table(parsed, f"{staging_dir}/records")
        file_statuses = write_table(
            gold_records.validate_files(records), f"{staging_dir}/verdicts"
        )
        yield StagedShipment(records, file_statuses)


def append_shipment(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the records of every valid file to its table and return a per-file load report.

    Rows are not deduplicated: reloading the same files appends the same rows again. Empty input
    raises ``ValueError``, since it means that the shipment is missing.
    """
    if files.isEmpty():
        raise ValueError("There are no gold files to load.")
    with staged(files) as shipment:
        warehouse.create_missing_tables()
        shipment.insert_into(warehouse)
        return shipment.report()


def append_shipments_once(
    files: DataFrame, warehouse: Warehouse, stop_after: int | None = None
) -> DataFrame:
    """Start or resume an idempotent load that writes each ``batch_id`` to all four tables once.

    Finished batches are skipped without being parsed. Pending batches are appended, excluding
    rows already written by an interrupted run, and are marked finished as the last step. The
    returned report covers their files. Duplicate records within or across batches are kept.
    ``stop_after`` simulates an interruption after that many tables are written, without marking
    any batch finished.
    """
    warehouse.create_missing_tables()
    finished = reduce(
        lambda a, b: a.intersect(b), map(warehouse.finished_shipments, GOLD_TABLES)
    )
    pending = checkpoint(files.select("batch_id").subtract(finished))
    min_id, max_id = pending.agg(F.min("batch_id"), F.max("batch_id")).first()
    if min_id is None:
        return gold_records.validate_files(
            gold_records.read_records(files.limit(0))
        ).drop("is_utf8")

    with staged(join_lookup(files, pending, ["batch_id"], "left_semi")) as shipment:

        def append_missing_rows(table: GoldTable) -> None:
            warehouse.insert_missing(
                table, shipment.valid_records(table), range(min_id, max_id + 1)
            )

        run_concurrently(warehouse.spark, append_missing_rows, GOLD_TABLES[:stop_after])
        if stop_after is None:
            mark_finished = partial(warehouse.note_finished, shipments=pending)
            run_concurrently(warehouse.spark, mark_finished, GOLD_TABLES)
        return shipment.report()


def rebuild_warehouse(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Create or replace the four tables, load the valid files and return a per-file report."""
    with staged(files) as shipment:
        warehouse.reset_tables()
        shipment.insert_into(warehouse)
        return shipment.report()


def load_gold_exports(gold_root: str, warehouse: Warehouse) -> None:
    """Overwrite the warehouse tables with the lake's gold exports.

    The exports form one snapshot, so an incomplete or invalid export fails the load before any
    table is modified. Non-finite values, such as sums that overflowed, are accepted.
    """
    spark = warehouse.spark
    gold_exports.require_complete_exports(StorageFolder(spark, gold_root))
    is_export_file = any_of(
        F.col("file_name").startswith(f"{t.export_path}/") for t in GOLD_TABLES
    )
    files = gold_exports.read_shipment(spark, gold_root).filter(is_export_file)
    with staged(files, allow_non_finite=True) as shipment:
        invalid = shipment.verdicts.filter(
            F.col("status") == gold_records.INVALID_ROWS
        ).first()
        if invalid:
            raise ValueError(f"The gold export {invalid.file_name} has invalid rows.")
        warehouse.create_missing_tables()
        shipment.insert_into(warehouse, replace=True)


def upsert_shipment(files: DataFrame, root: str) -> None:
    """Upsert the valid files into the four keyed tables stored under ``root``.

    The latest record for each key is kept, so the load is idempotent and independent of batch
    order. All four tables are committed atomically.
    """
    store = VersionedTables(files.sparkSession, root)
    with staged(files) as shipment:
        merged = {}
        for table in GOLD_TABLES:
            incoming = shipment.valid_records(table)
            candidates = store.read_or_empty(table.name, incoming.schema).unionByName(
                incoming
            )
            merged[table.name] = shipments.get_latest_per_key(candidates, table)
        store.commit(merged)


def read_upserted_table(spark: SparkSession, root: str, table: GoldTable) -> DataFrame:
    """Return the current rows of a keyed table, each with its source ``batch_id``."""
    return (
        VersionedTables(spark, root).read(table.name).select(*table.columns, "batch_id")
    )
