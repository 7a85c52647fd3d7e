"""Monitoring queries over the run log and the dead-letter queue."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import dead_letters, monitoring
from meterlake.plans.dead_letter_import import import_dead_letter_queue
from meterlake.runtime import new_scratch_path
from meterlake.sources.dead_letter_table import DeadLetterTable
from meterlake.sources.tables import read_table


def failure_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute windows with a failed run, flagging those that start a new alarm."""
    return monitoring.detect_failure_alarms(read_table(spark, data_dir, "run_log"))


def stage_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise attempts, retries, failures and run time per stage."""
    return monitoring.summarise_stage_reliability(
        read_table(spark, data_dir, "run_log")
    )


def workflow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the timing, stage progress and outcome of each workflow run."""
    return monitoring.summarise_workflow_runs(read_table(spark, data_dir, "run_log"))


def dead_letter_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw queue into the dead-letter table, export it as JSON and return it."""
    output_dir = new_scratch_path(spark, "dead-letters")
    table = DeadLetterTable(spark, f"{output_dir}/table")
    import_dead_letter_queue(
        read_table(spark, data_dir, "dlq_messages"), table, f"{output_dir}/json"
    )
    return table.read()


def dead_letter_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify dead-lettered files as retryable, missing or already cleansed."""
    dlq_records = dead_letters.decode_dead_letters(
        read_table(spark, data_dir, "dlq_messages")
    )
    return dead_letters.build_retry_list(
        dlq_records, read_table(spark, data_dir, "lake_objects")
    )


def dead_letter_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recurring dead-letter errors and the files affected by each."""
    dlq_records = dead_letters.decode_dead_letters(
        read_table(spark, data_dir, "dlq_messages")
    )
    return dead_letters.summarise_failure_causes(dlq_records)
