"""Streaming jobs that derive alarms from the run log and incidents from dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators import monitoring
from meterlake.schemas import BIGINT, TIMESTAMP, build_schema
from meterlake.streaming import base

_ALARMS_SCHEMA = build_schema(
    {"period_start": TIMESTAMP, "failed_runs": BIGINT, "first_failed_at": TIMESTAMP}
)
_INCIDENTS_SCHEMA = build_schema(
    {"started_at": TIMESTAMP, "ended_at": TIMESTAMP, "messages": BIGINT}
)


def maintain_alarms(
    run_log: DataFrame, root: str, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of five-minute windows with failed runs, including the still-open window."""
    failures = monitoring.select_failures_with_period(run_log)
    # Streaming does not support distinct aggregations. Count runs from the deduplicated rows, but
    # take the earliest failure time over all rows.
    distinct_runs = base.deduplicate_stream(
        failures.drop("ended_at"), ["period_start", "run_id"]
    )
    alarms = (
        distinct_runs.unionByName(failures.drop("run_id"), allowMissingColumns=True)
        .groupBy("period_start")
        .agg(
            F.count("run_id").alias("failed_runs"),
            F.min("ended_at").alias("first_failed_at"),
        )
    )
    writer = alarms.writeStream.outputMode("complete").foreachBatch(
        base.overwrite_result(root)
    )
    return base.start(run_log.sparkSession, writer, checkpoint_path, interval)


def read_alarms(spark: SparkSession, root: str) -> DataFrame:
    return base.read_result(spark, root, _ALARMS_SCHEMA)


def maintain_incidents(
    messages: DataFrame, root: str, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain a table of incidents: sessions of dead letters at most five minutes apart.

    The state holds time windows rather than incidents. Incidents are recomputed from the windows
    after each batch, which allows a late message to merge two of them.
    """
    unique_messages = base.deduplicate_stream(
        messages.select("message_id", "sent_at"), ["message_id"]
    )
    writer = monitoring.aggregate_message_windows(
        unique_messages
    ).writeStream.outputMode("complete")
    writer = writer.foreachBatch(base.overwrite_result(root, monitoring.incidents))
    return base.start(messages.sparkSession, writer, checkpoint_path, interval)


def read_incidents(spark: SparkSession, root: str) -> DataFrame:
    return base.read_result(spark, root, _INCIDENTS_SCHEMA)
