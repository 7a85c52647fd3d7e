"""Gold shipments across batches: fail-fast validation, duplicate keys and the latest record per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.values import all_of
from meterlake.operators.gold_records import (
    FILE_KEY_COLUMNS,
    INVALID_ROWS,
    LOADED,
    validate_files,
    read_records,
)
from meterlake.operators.joins import join_lookup
from meterlake.runtime import checkpoint
from meterlake.schemas import MONTHLY_FACT, GoldTable

# Status codes of a fail-fast loader: all files loaded, an unknown or empty file, an unparseable file.
OK, UNUSABLE_FILE, LOAD_ERROR = 200, 400, 500


def simulate_fail_fast_load(files: DataFrame) -> DataFrame:
    """Return the outcome of each batch under a loader that stops at the first bad file.

    The simulated loader processes files in name order, matches file name tokens case-sensitively,
    and doesn't roll back the files loaded before the failure.
    """
    status = F.col("status")
    failure_code = F.when(
        ~F.col("is_utf8") | (status == INVALID_ROWS), LOAD_ERROR
    ).when(status != LOADED, UNUSABLE_FILE)
    file_statuses_df = checkpoint(
        validate_files(read_records(files, ignore_case=False)).select(
            *FILE_KEY_COLUMNS, "row_count", failure_code.alias("code")
        )
    )
    first_failures_df = (
        file_statuses_df.filter(F.col("code").isNotNull())
        .groupBy("batch_id")
        .agg(F.min(F.struct("file_name", "code")).alias("stop"))
    )
    is_loaded = F.col("stop").isNull() | (F.col("file_name") < F.col("stop.file_name"))
    return (
        join_lookup(file_statuses_df, first_failures_df, ["batch_id"], "left")
        .groupBy(
            "batch_id",
            F.coalesce("stop.code", F.lit(OK)).cast("long").alias("status_code"),
            F.col("stop.file_name").alias("failed_file"),
        )
        .agg(
            F.count("*").alias("files_total"),
            F.count_if(is_loaded).alias("files_loaded"),
            F.sum(F.when(is_loaded, F.col("row_count")).otherwise(0)).alias(
                "rows_loaded"
            ),
        )
    )


def find_duplicate_months(records: DataFrame) -> DataFrame:
    """Return the months that would be duplicated by appending the records to the monthly fact table."""
    return (
        records.groupBy(*MONTHLY_FACT.key)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("batch_id").alias("batches"),
            F.max("batch_id").alias("latest_batch_id"),
            F.min("total_trips").alias("min_total_trips"),
            F.max("total_trips").alias("max_total_trips"),
        )
        .filter(F.col("stored_rows") > 1)
    )


def get_latest_per_key(records: DataFrame, table: GoldTable) -> DataFrame:
    """Return the latest record for each key, ordered by batch, then file name, then record number.

    Lineage columns are retained, so the result can be merged with further records in any order.
    Records with a null in any key column are dropped.
    """
    value_columns = [name for name in table.columns if name not in table.key]
    return (
        records.filter(all_of(F.col(name).isNotNull() for name in table.key))
        .groupBy(*table.key)
        .agg(
            F.max(F.struct(*FILE_KEY_COLUMNS, "record_no", *value_columns)).alias(
                "newest"
            )
        )
        .select(*table.key, "newest.*")
        .select(*table.columns, *FILE_KEY_COLUMNS, "record_no")
    )
