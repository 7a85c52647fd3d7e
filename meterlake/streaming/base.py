"""Shared streaming helpers for query startup, deduplication and result sinks."""

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from meterlake.runtime import settings_unless_set
from meterlake.sources.files import overwrite_partitions, read_parquet_or_empty
from meterlake.sources.stored_tables import VersionedTables

BatchSink = Callable[[DataFrame, int], None]

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_ROCKSDB_CONFIG = {
    f"{_STATE_STORE}.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_path: str,
    interval: str | None,
) -> StreamingQuery:
    """Start or resume a query, triggered every ``interval`` or, without one, as ``availableNow``.

    Deduplication state never expires and would outgrow the heap, so the query keeps its state on
    disk in RocksDB unless the session configures its own state store.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with settings_unless_set(spark, _ROCKSDB_CONFIG):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)


def stream_name(checkpoint_path: str) -> str:
    """Return a name that is unique to the stream and stable across restarts."""
    return hashlib.sha256(checkpoint_path.encode()).hexdigest()[:12]


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    A streaming ``dropDuplicates`` shuffles all rows with the same key to one task. Deduplicating
    each Arrow batch before the shuffle reduces the skew from heavily duplicated keys.
    """
    keys = list(keys)

    def deduplicate_batches(batches):
        for batch in batches:
            row_indices = pa.array(range(batch.num_rows), pa.int64())
            indexed = pa.table(batch.select(keys)).append_column("_row", row_indices)
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def overwrite_result(
    root: str, transform: Callable[[DataFrame], DataFrame] | None = None
) -> BatchSink:
    """Return a complete-mode sink that atomically overwrites the stored result on each batch.

    Intended for results whose size depends on the number of periods or zones, not on input volume.
    """

    def write_batch(result: DataFrame, _batch_id: int) -> None:
        if transform is None:
            VersionedTables(result.sparkSession, root).commit({"result": result})
            return
        result.persist()
        try:
            VersionedTables(result.sparkSession, root).commit(
                {"result": transform(result)}
            )
        finally:
            result.unpersist()

    return write_batch


def read_result(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read the latest result written by ``overwrite_result``; empty before the first batch."""
    return VersionedTables(spark, root).read_or_empty("result", schema)


def upsert_by_day(path: str, keys: Sequence[str], day: Column) -> BatchSink:
    """Return an update-mode sink that upserts rows, rewriting only the affected day partitions.

    The merged partitions are committed to a staging table first. If the job fails while copying
    them to the target, the replayed batch copies the staged data again, so no existing row is lost.
    """

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        staging = VersionedTables(spark, f"{path}/_pending")
        updates = updates.withColumn("day", day).persist()
        try:
            days = [row.day for row in updates.select("day").distinct().collect()]
            if staging.version != batch_id:
                existing = read_parquet_or_empty(spark, path, updates.schema)
                unchanged = existing.filter(F.col("day").isin(days)).join(
                    updates, list(keys), "left_anti"
                )
                staging.commit(
                    {"days": unchanged.unionByName(updates)}, version=batch_id
                )
        finally:
            updates.unpersist()
        overwrite_partitions(staging.read("days", updates.schema), path, ("day",))

    return upsert_batch
