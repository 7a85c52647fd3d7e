"""Alarms and reliability metrics from the run log, and incidents from dead-letter messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.dates import seconds_between
from meterlake.operators.ordering import with_running_total
from meterlake.schemas import STAGES

# A single failed run within five minutes raises the alarm.
ALARM_PERIOD_SECONDS = 300
ALARM_THRESHOLD = 1

INCIDENT_GAP_SECONDS = 300

SUCCEEDED = "succeeded"
RETRIED = "retried"
FAILED = "failed"


def _seconds_interval(seconds: int) -> Column:
    return F.make_dt_interval(secs=F.lit(seconds))


def select_failures_with_period(
    run_log: DataFrame, period_seconds: int = ALARM_PERIOD_SECONDS
) -> DataFrame:
    """Return terminally failed attempts with the start of their alarm period. Supports streaming."""
    period = F.window("ended_at", f"{period_seconds} seconds").alias("period")
    return (
        run_log.filter((F.col("outcome") == FAILED) & F.col("ended_at").isNotNull())
        .select(period, "run_id", "ended_at")
        .select(F.col("period.start").alias("period_start"), "run_id", "ended_at")
    )


def detect_failure_alarms(
    run_log: DataFrame,
    period_seconds: int = ALARM_PERIOD_SECONDS,
    threshold: int = ALARM_THRESHOLD,
) -> DataFrame:
    """Return the periods with at least ``threshold`` failed runs.

    ``new_alarm`` is true if the previous period had no alarm. Each alarm emits a marker row in the
    next period, which avoids the second scan that a self-join would need.
    """
    start = F.col("period_start")
    duration = _seconds_interval(period_seconds)
    period_failures = F.max(F.when(F.col("is_note") == 0, F.col("failed_runs")))
    return (
        select_failures_with_period(run_log, period_seconds)
        .groupBy(start)
        .agg(F.count_distinct("run_id").alias("failed_runs"))
        .filter(F.col("failed_runs") >= threshold)
        .select("failed_runs", F.posexplode(F.array(start, start + duration)))
        .toDF("failed_runs", "is_note", "period_start")
        .groupBy(start)
        .agg(
            period_failures.alias("failed_runs"),
            (F.max("is_note") == 0).alias("new_alarm"),
        )
        .filter(F.col("failed_runs").isNotNull())
        .select(
            start, (start + duration).alias("period_end"), "failed_runs", "new_alarm"
        )
    )


def summarise_stage_reliability(run_log: DataFrame) -> DataFrame:
    """Summarise attempts, outcomes and duration per stage, after deduplicating the run log.

    A run counts as recovered at a stage if it was retried there and succeeded. ``avg_seconds``
    covers only successful attempts that have an end time.
    """
    outcomes = (SUCCEEDED, RETRIED, FAILED)
    seconds = F.when(
        F.col("outcome") == SUCCEEDED, seconds_between("started_at", "ended_at")
    )
    per_run_df = (
        run_log.distinct()
        .groupBy("stage_name", "run_id")
        .agg(
            F.count("*").alias("attempts"),
            *(
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in outcomes
            ),
            F.sum(seconds).alias("seconds"),
            F.count(seconds).alias("timed"),
        )
    )
    completed_attempts = F.col(SUCCEEDED) + F.col(RETRIED) + F.col(FAILED)
    return per_run_df.groupBy("stage_name").agg(
        F.count("*").alias("runs"),
        *(F.sum(name).alias(name) for name in ("attempts", *outcomes)),
        F.sum(F.col("attempts") - completed_attempts).alias("unsettled"),
        F.count_if((F.col(RETRIED) > 0) & (F.col(SUCCEEDED) > 0)).alias(
            "recovered_runs"
        ),
        F.try_divide(F.sum("seconds").cast("double"), F.sum("timed")).alias(
            "avg_seconds"
        ),
    )


def summarise_workflow_runs(run_log: DataFrame) -> DataFrame:
    """Return one row per run with its start and end times, furthest stage and status.

    The status is ``succeeded`` if the final stage succeeded, even after earlier failures. Otherwise
    it is ``failed`` if any attempt failed terminally, and ``unfinished`` if none did.
    """
    stages = F.lit(list(STAGES))
    outcome = F.col("outcome")
    max_stage_position = F.max(F.array_position(stages, F.col("stage_name"))).cast(
        "int"
    )
    status = (
        F.when(
            F.bool_or((F.col("stage_name") == STAGES[-1]) & (outcome == SUCCEEDED)),
            SUCCEEDED,
        )
        .when(F.bool_or(outcome == FAILED), FAILED)
        .otherwise("unfinished")
    )
    return (
        run_log.distinct()
        .groupBy("run_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.count("*").alias("attempts"),
            F.get(stages, max_stage_position - 1).alias("furthest_stage"),
            status.alias("status"),
        )
        .withColumn("seconds", seconds_between("started_at", "ended_at").cast("double"))
    )


def aggregate_message_windows(
    messages: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS
) -> DataFrame:
    """Aggregate already deduplicated messages into tumbling windows of ``gap_seconds``. Supports streaming.

    A window never contains more than one incident, so these aggregates are all that ``incidents``
    needs, and a burst of any size is reduced to a few rows before the shuffle.
    """
    return messages.groupBy(
        F.window("sent_at", f"{gap_seconds} seconds").alias("slot")
    ).agg(
        F.min("sent_at").alias("started_at"),
        F.max("sent_at").alias("ended_at"),
        F.count("*").alias("messages"),
    )


def incidents(slots: DataFrame, gap_seconds: int = INCIDENT_GAP_SECONDS) -> DataFrame:
    """Sessionise message windows into incidents, starting a new one after a gap over ``gap_seconds``."""
    previous_df = slots.select(
        F.col("slot.end").alias("border"), F.col("ended_at").alias("last_before")
    )
    is_same_incident = F.col("started_at") <= F.col("last_before") + _seconds_interval(
        gap_seconds
    )
    joined_df = slots.withColumn("border", F.col("slot.start")).join(
        previous_df, "border", "left"
    )
    numbered_df = with_running_total(
        joined_df, F.when(is_same_incident, 0).otherwise(1), order=["border"]
    )
    return (
        numbered_df.groupBy("running_total")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("messages").alias("messages"),
        )
        .drop("running_total")
    )
