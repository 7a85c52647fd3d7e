"""Queries that validate gold file batches and load them into a new warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators import gold_records, shipments
from meterlake.operators.joins import join_lookup
from meterlake.operators.ordering import with_running_total
from meterlake.plans import audit, warehouse_load
from meterlake.runtime import checkpoint, new_scratch_path
from meterlake.schemas import GOLD_TABLES, MONTHLY_FACT, ZONE_FACT
from meterlake.sources.gold_exports import union_gold_tables
from meterlake.sources.tables import read_table
from meterlake.sources.warehouse import Warehouse


def gold_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every valid file to its warehouse table and return a per-file load report."""
    files = read_table(spark, data_dir, "gold_files")
    return warehouse_load.append_shipment(files, Warehouse.scratch(spark))


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recreate the four tables, load all valid files and return the union of the tables."""
    warehouse = Warehouse.scratch(spark)
    warehouse_load.rebuild_warehouse(
        read_table(spark, data_dir, "gold_files"), warehouse
    )
    tables = {table.name: warehouse.read(table) for table in GOLD_TABLES}
    return union_gold_tables(tables, "warehouse_table")


def warehouse_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the earlier batches, then the latest batch, and return the current zone fact."""
    files = read_table(spark, data_dir, "gold_files")
    is_latest = F.col("batch_id") == F.lit(files.agg(F.max("batch_id")).first()[0])
    root = new_scratch_path(spark, "keyed-warehouse")
    warehouse_load.upsert_shipment(files.filter(~is_latest), root)
    warehouse_load.upsert_shipment(files.filter(is_latest), root)
    return warehouse_load.read_upserted_table(spark, root, ZONE_FACT)


def warehouse_append_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an interrupted load, resume it and return control totals after each completed run.

    Run 1 appends the first half of the batches. Run 2 takes all batches but stops after two
    tables, run 3 resumes it, and run 4 repeats the load to show that it is idempotent.
    """
    files = read_table(spark, data_dir, "gold_files")
    warehouse = Warehouse.scratch(spark)
    ranked = with_running_total(
        files.select("batch_id").distinct(), F.lit(1), ["batch_id"]
    )
    first_half_ids = checkpoint(
        ranked.filter("2 * running_total <= group_total").select("batch_id")
    )

    def load_and_audit(run_no: int, input_files: DataFrame) -> DataFrame:
        warehouse_load.append_shipments_once(input_files, warehouse)
        totals = audit.compute_control_totals(warehouse)
        return checkpoint(
            totals.select(F.lit(run_no).cast("long").alias("run_no"), "*")
        )

    first_totals = load_and_audit(
        1, join_lookup(files, first_half_ids, ["batch_id"], "left_semi")
    )
    warehouse_load.append_shipments_once(files, warehouse, stop_after=2)
    return first_totals.union(load_and_audit(3, files)).union(load_and_audit(4, files))


def warehouse_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months that appending all batches would duplicate in the monthly fact."""
    files = read_table(spark, data_dir, "gold_files")
    records = checkpoint(gold_records.read_records(files, [MONTHLY_FACT]))
    valid = gold_records.valid_records(
        records, gold_records.validate_files(records), MONTHLY_FACT
    )
    return shipments.find_duplicate_months(valid)


def gold_rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid cell that causes its file to be rejected."""
    return gold_records.find_rejected_cells(read_table(spark, data_dir, "gold_files"))


def load_batch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's progress in a simulated load that stops at the first invalid file."""
    return shipments.simulate_fail_fast_load(read_table(spark, data_dir, "gold_files"))
