"""Streaming jobs that load trip files into silver and maintain the monthly fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions import lake_keys
from meterlake.operators import facts
from meterlake.operators.cleansing import complete_trips
from meterlake.plans.silver import update_silver
from meterlake.schemas import MONTHLY_FACT, TRIPS_SCHEMA, build_schema
from meterlake.sources.dead_letter_table import DeadLetterTable
from meterlake.sources.files import (
    UNLIMITED_DURATION,
    StorageFolder,
    literal_path,
    stream_reader,
)
from meterlake.sources.layers import Period, extract_period
from meterlake.streaming import base

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILES_PER_BATCH = 10_000


def read_trip_stream(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the Parquet files that arrive under ``root`` as a stream of trips.

    Existing lineage is preserved; rows without it get their file key and row index. All files are
    read with the standard trip schema, so use this on silver, not on files with schema drift.
    """
    folder = StorageFolder(spark, root)
    reader = stream_reader(spark, TRIPS_SCHEMA).options(
        recursiveFileLookup=True, pathGlobFilter=f"*{lake_keys.PARQUET_SUFFIX}"
    )
    return reader.parquet(literal_path(folder.path)).withColumns(
        {
            "source_key": F.coalesce("source_key", folder.scanned_key()),
            "row_pos": F.coalesce("row_pos", "_metadata.row_index"),
        }
    )


def cleanse_file_stream(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    year: int,
    checkpoint_path: str,
    dead_letters: DeadLetterTable,
    interval: str | None = None,
    follow_changes: bool = False,
) -> StreamingQuery:
    """Load the complete rows of a year's new bronze files into silver exactly once.

    The stream contains only file keys. Each micro-batch refreshes the affected months through
    ``plans.silver.update_silver``, using the cleansed-file manifest shared with the batch job.
    Files already in silver are skipped, and modified files have their rows replaced. The stream,
    batch runs and compactions can therefore run sequentially in any order, and neither a replayed
    batch nor a lost checkpoint duplicates rows. Overlapping writes raise
    ``turns.ConcurrentWriteError``.

    A file overwritten or deleted after the stream has processed it is detected when the next file
    arrives for its month, or by the next batch run. With ``follow_changes``, every trigger checks
    for such files, even if no new files have arrived. That setting requires a separate checkpoint.
    """
    bronze = StorageFolder(spark, bronze_root)
    key = F.col("key")
    is_partitioned = key.startswith("year=")
    period = F.when(is_partitioned, extract_period(key)).otherwise(
        str(Period.of_year(year))
    )

    def cleanse_batch(new_files: DataFrame, _batch_id: int) -> None:
        in_scope_files = new_files.filter(
            lake_keys.is_in_scope(year, "key") | ~is_partitioned
        )
        months = [
            Period.parse(name)
            for (name,) in in_scope_files.select(period).distinct().collect()
        ]
        update_silver(
            spark, bronze_root, silver_root, year, dead_letters, months, follow_changes
        )

    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            pathGlobFilter=f"*{lake_keys.PARQUET_SUFFIX}",
            maxFilesPerTrigger=_FILES_PER_BATCH,
            maxFileAge=UNLIMITED_DURATION,
        )
    )
    file_keys = reader.load(literal_path(bronze.path)).select(
        bronze.scanned_key().alias("key")
    )
    if follow_changes:
        # Spark skips triggers with no input, so add a heartbeat row with a null key to each one.
        heartbeat = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        file_keys = file_keys.union(heartbeat.select(F.lit(None).cast("string")))
    return base.start(
        spark,
        file_keys.writeStream.foreachBatch(cleanse_batch),
        checkpoint_path,
        interval,
    )


def maintain_monthly_fact(
    trips: DataFrame, root: str, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the monthly fact table from complete trips. The state is one row per month."""
    writer = facts.monthly_fact(complete_trips(trips)).writeStream.outputMode(
        "complete"
    )
    writer = writer.foreachBatch(base.overwrite_result(root))
    return base.start(trips.sparkSession, writer, checkpoint_path, interval)


def read_monthly_fact(spark: SparkSession, root: str) -> DataFrame:
    return base.read_result(spark, root, build_schema(MONTHLY_FACT.columns))
