"""Streaming jobs for the live trip feed. Each takes raw messages and deduplicates them by ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators import feed
from meterlake.schemas import (
    BIGINT,
    CORE_COLUMNS,
    DOUBLE,
    PICKUP_TIME_COLUMN,
    ROUTE_COLUMNS,
    STRING,
    TIMESTAMP,
    TRIP_FEED_SCHEMA,
    ZONE_COLUMN,
    build_schema,
)
from meterlake.sources.files import overwrite_partitions, read_parquet_or_empty
from meterlake.streaming import base

_MESSAGE_COLUMNS = {"message_id": BIGINT, "arrived_at": TIMESTAMP}
_ACCEPTED_SCHEMA = build_schema(_MESSAGE_COLUMNS | CORE_COLUMNS)
_QUARANTINE_SCHEMA = build_schema(
    _MESSAGE_COLUMNS | {"payload": STRING, "status": STRING}
)
_ZONE_DEMAND_SCHEMA = build_schema(
    {
        "period_start": TIMESTAMP,
        "period_end": TIMESTAMP,
        ZONE_COLUMN: BIGINT,
        "trips": BIGINT,
        "revenue": DOUBLE,
    }
)
_NEW_ROUTES_SCHEMA = build_schema(
    dict.fromkeys(ROUTE_COLUMNS, BIGINT)
    | {"first_message_id": BIGINT, "first_arrived_at": TIMESTAMP, "trips": BIGINT}
)


def _parse_and_deduplicate_trips(messages: DataFrame, *columns: str) -> DataFrame:
    """Parse trips before deduplicating, so that only the required typed columns are shuffled."""
    trips = feed.select_accepted_trips(feed.parse_messages(messages))
    return base.deduplicate_stream(trips.select("message_id", *columns), ["message_id"])


def ingest_feed(
    messages: DataFrame,
    silver_root: str,
    quarantine_root: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append accepted trips to silver by pickup month, and quarantine all other messages.

    Each batch writes to its own partitions, so a batch replayed after a restart overwrites its
    previous output instead of duplicating it.
    """
    is_accepted = F.col("status") == feed.ACCEPTED
    parsed = feed.parse_messages(messages.select(*TRIP_FEED_SCHEMA.names))
    parsed = parsed.withColumn("payload", F.when(~is_accepted, F.col("payload")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_col = F.lit(batch_id).alias("batch")
        year = F.format_string("%04d", F.year(PICKUP_TIME_COLUMN)).alias("year")
        month = F.format_string("%02d", F.month(PICKUP_TIME_COLUMN)).alias("month")
        batch.persist()
        try:
            trips = batch.filter(is_accepted).select(
                *_ACCEPTED_SCHEMA.names, year, month, batch_col
            )
            trips = trips.hint("rebalance", "year", "month")
            overwrite_partitions(trips, silver_root, ("year", "month", "batch"))
            rejected = batch.filter(~is_accepted).select(
                *_QUARANTINE_SCHEMA.names, batch_col
            )
            overwrite_partitions(rejected, quarantine_root, ("batch",))
        finally:
            batch.unpersist()

    writer = base.deduplicate_stream(parsed, ["message_id"]).writeStream.foreachBatch(
        write_batch
    )
    return base.start(messages.sparkSession, writer, checkpoint_path, interval)


def read_ingested(
    spark: SparkSession, silver_root: str, quarantine_root: str
) -> DataFrame:
    """Read all ingested messages with their status. Trip columns are null for rejected messages."""
    trips = read_parquet_or_empty(spark, silver_root, _ACCEPTED_SCHEMA)
    rejected = read_parquet_or_empty(spark, quarantine_root, _QUARANTINE_SCHEMA)
    return (
        trips.withColumn("status", F.lit(feed.ACCEPTED))
        .unionByName(rejected, allowMissingColumns=True)
        .select(*_MESSAGE_COLUMNS, "status", *CORE_COLUMNS)
    )


def maintain_zone_demand(
    messages: DataFrame, path: str, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain trip counts and revenue per zone over one-hour windows sliding every 15 minutes."""
    demand = feed.zone_demand(
        _parse_and_deduplicate_trips(
            messages, PICKUP_TIME_COLUMN, ZONE_COLUMN, "total_amount"
        )
    )
    sink = base.upsert_by_day(
        path, ["period_start", ZONE_COLUMN], F.to_date("period_start")
    )
    writer = demand.writeStream.outputMode("update").foreachBatch(sink)
    return base.start(messages.sparkSession, writer, checkpoint_path, interval)


def read_zone_demand(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet_or_empty(spark, path, _ZONE_DEMAND_SCHEMA)


def watch_new_routes(
    messages: DataFrame,
    known_routes: DataFrame,
    root: str,
    checkpoint_path: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of feed routes missing from ``known_routes``, with their first message.

    ``known_routes`` is re-read on every batch, so pass a stored table such as the route dimension.
    The anti-join runs on one aggregated row per route, not on individual messages.
    """

    def exclude_known_routes(route_stats: DataFrame) -> DataFrame:
        return route_stats.join(
            known_routes.select(*ROUTE_COLUMNS), list(ROUTE_COLUMNS), "left_anti"
        )

    route_stats = feed.summarise_feed_routes(
        _parse_and_deduplicate_trips(messages, "arrived_at", *ROUTE_COLUMNS)
    )
    sink = base.overwrite_result(root, exclude_known_routes)
    writer = route_stats.writeStream.outputMode("complete").foreachBatch(sink)
    return base.start(messages.sparkSession, writer, checkpoint_path, interval)


def read_new_routes(spark: SparkSession, root: str) -> DataFrame:
    return base.read_result(spark, root, _NEW_ROUTES_SCHEMA)
