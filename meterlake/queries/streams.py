"""Queries that run a streaming job over all available input and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.cleansing import complete_trips
from meterlake.runtime import new_scratch_path
from meterlake.schemas import ROUTE_COLUMNS
from meterlake.sources.files import write_table
from meterlake.sources.tables import read_table, stream_table
from meterlake.streaming import feed, monitoring


def _make_stream_paths(spark: SparkSession, label: str) -> tuple[str, str]:
    base_dir = new_scratch_path(spark, label)
    return f"{base_dir}/table", f"{base_dir}/progress"


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the live feed to silver or quarantine and return each message's status."""
    silver_path, checkpoint_path = _make_stream_paths(spark, "feed")
    quarantine_path = new_scratch_path(spark, "quarantine")
    messages = stream_table(spark, data_dir, "trip_feed")
    feed.ingest_feed(
        messages, silver_path, quarantine_path, checkpoint_path
    ).awaitTermination()
    return feed.read_ingested(spark, silver_path, quarantine_path)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and revenue per zone in one-hour windows that slide every 15 minutes."""
    output_path, checkpoint_path = _make_stream_paths(spark, "zone-demand")
    messages = stream_table(spark, data_dir, "trip_feed")
    feed.maintain_zone_demand(messages, output_path, checkpoint_path).awaitTermination()
    return feed.read_zone_demand(spark, output_path)


def stream_new_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes in the feed that do not appear in any complete historical trip."""
    output_path, checkpoint_path = _make_stream_paths(spark, "new-routes")
    routes = (
        complete_trips(read_table(spark, data_dir, "trips"))
        .select(*ROUTE_COLUMNS)
        .distinct()
    )
    known_routes = write_table(routes, new_scratch_path(spark, "known-routes"))
    messages = stream_table(spark, data_dir, "trip_feed")
    feed.watch_new_routes(
        messages, known_routes, output_path, checkpoint_path
    ).awaitTermination()
    return feed.read_new_routes(spark, output_path)


def stream_failure_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and return the five-minute windows with failed runs."""
    output_path, checkpoint_path = _make_stream_paths(spark, "alarms")
    run_log = stream_table(spark, data_dir, "run_log")
    monitoring.maintain_alarms(run_log, output_path, checkpoint_path).awaitTermination()
    return monitoring.read_alarms(spark, output_path)


def stream_dead_letter_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dead letters into incidents so that each outage produces a single alert."""
    output_path, checkpoint_path = _make_stream_paths(spark, "incidents")
    messages = stream_table(spark, data_dir, "dlq_messages")
    monitoring.maintain_incidents(
        messages, output_path, checkpoint_path
    ).awaitTermination()
    return monitoring.read_incidents(spark, output_path)
