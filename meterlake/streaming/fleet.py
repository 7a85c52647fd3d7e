"""Streaming triage of small files from fleet owners."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions import lake_keys
from meterlake.plans import fleet
from meterlake.schemas import STRING, build_schema
from meterlake.sources import layers
from meterlake.sources.dead_letter_table import DeadLetterTable
from meterlake.sources.files import overwrite_partitions, read_parquet_or_empty
from meterlake.streaming import base

_REPORT_SCHEMA = build_schema({"source_key": STRING, "status": STRING})


def triage_file_stream(
    files: DataFrame,
    silver_root: str,
    report_path: str,
    year: int,
    checkpoint_path: str,
    dead_letters: DeadLetterTable,
    interval: str | None = None,
) -> StreamingQuery:
    """Triage a stream of ``source_key`` and ``file_bytes``, like ``plans.fleet.triage_files``.

    Files are deduplicated by key, and those already loaded by the batch job add no rows. Each batch
    writes to its own partitions and labels its dead letters, so replaying a batch after a restart
    is idempotent, even if silver was compacted in between.
    """
    stream_name = base.stream_name(checkpoint_path)
    is_in_scope = lake_keys.is_in_scope(year)

    def triage_batch(batch: DataFrame, batch_id: int) -> None:
        in_scope_files = batch.persist().filter(is_in_scope)
        batch_label = f"{stream_name}-{batch_id}"
        try:
            triaged = fleet.store_cleansed(
                in_scope_files, silver_root, year, dead_letters, batch_label
            )
            ignored = batch.filter(~is_in_scope).select(
                "source_key", F.lit(fleet.IGNORED)
            )
            report = triaged.select(*_REPORT_SCHEMA.names).union(ignored)
            overwrite_partitions(
                report.withColumn("batch", F.lit(batch_label)), report_path, ("batch",)
            )
        finally:
            batch.unpersist()

    unique_files = base.deduplicate_stream(
        files.select("source_key", "file_bytes"), ["source_key"]
    )
    writer = unique_files.writeStream.foreachBatch(triage_batch)
    return base.start(files.sparkSession, writer, checkpoint_path, interval)


def read_triage(
    spark: SparkSession,
    silver_root: str,
    report_path: str,
    dead_letters: DeadLetterTable,
) -> DataFrame:
    """Return each received file's status, silver row count, revenue and dead-letter count."""
    silver_totals = layers.compute_file_totals(
        layers.read_silver(spark, silver_root, layers.FLEET)
    )
    dead_letter_counts = (
        dead_letters.read()
        .groupBy("source_key")
        .agg(F.count("*").alias("dead_letters"))
    )
    return (
        read_parquet_or_empty(spark, report_path, _REPORT_SCHEMA)
        .join(silver_totals, "source_key", "left")
        .join(dead_letter_counts, "source_key", "left")
        .select(
            *_REPORT_SCHEMA.names,
            F.coalesce("silver_rows", F.lit(0)).alias("silver_rows"),
            F.coalesce("total_revenue", F.lit(0.0)).alias("total_revenue"),
            F.coalesce("dead_letters", F.lit(0)).alias("dead_letters"),
        )
    )
