"""Tests for streaming ingestion and compaction in a silver layer with multiple origins."""

import io
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.plans import compaction
from meterlake.plans.silver import cleanse_year
from meterlake.schemas import BRONZE_FILES_SCHEMA, CORE_COLUMNS
from meterlake.sources import layers
from meterlake.sources.files import stream_reader
from meterlake.sources.trip_files import TripFiles
from meterlake.streaming import fleet, trips
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    at,
    make_df,
    to_parquet_bytes,
    to_source_table,
    put,
    rows,
    trip,
    with_column,
    make_corrupt_parquet,
)

TWO_TRIPS = to_source_table([trip(), trip(fare_amount=12.0)])
CORE_TRIPS = TWO_TRIPS.select(
    [name for name in TWO_TRIPS.column_names if name.lower() in CORE_COLUMNS]
)

# Synthetic files covering schema drift and corruption.
FILES = {
    "year=2024/month=01/core.parquet": to_parquet_bytes(CORE_TRIPS),
    "year=2024/month=01/cut.parquet": to_parquet_bytes(TWO_TRIPS)[:-20],
    "year=2024/month=01/full.parquet": to_parquet_bytes(TWO_TRIPS),
    "year=2024/month=02/damaged.parquet": make_corrupt_parquet(TWO_TRIPS),
    "year=2024/month=02/empty.parquet": b"",
    "year=2024/month=02/levy.parquet": to_parquet_bytes(
        with_column(TWO_TRIPS, "Levy", [0.5, None])
    ),
    "year=2024/month=02/retyped.parquet": to_parquet_bytes(
        with_column(TWO_TRIPS, "VendorID", [1.0, 2.0])
    ),
}
INVALID_KEYS = [
    key
    for key in FILES
    if key.endswith(("cut.parquet", "damaged.parquet", "empty.parquet"))
]


def to_bronze_records(files):
    return [
        {"source_key": key, "modified_at": at("2024-03-01"), "file_bytes": content}
        for key, content in files
    ]


def forget_last_commit(checkpoint_dir):
    """Delete the last commit to simulate a pre-commit crash, so a restart replays that batch."""
    last_commit = max(
        (path for path in Path(checkpoint_dir, "commits").glob("[0-9]*")),
        key=lambda p: int(p.name),
    )
    for path in (last_commit, last_commit.with_name(f".{last_commit.name}.crc")):
        path.unlink(missing_ok=True)


def test_streaming_cleanse_matches_batch_on_schema_drift_and_corrupt_files(spark, lake):
    checkpoint_dir = f"{lake.root}/progress"
    input_files = list(FILES.items())
    for batch in (input_files[:3], input_files[3:], []):
        for key, content in batch:
            put(lake.bronze, key, content)
        if not batch:
            forget_last_commit(checkpoint_dir)
        stream_args = (
            lake.bronze,
            lake.silver,
            2024,
            checkpoint_dir,
            lake.dead_letters,
        )
        trips.cleanse_file_stream(spark, *stream_args).awaitTermination()
    assert rows(lake.dead_letters.read(), "source_key") == [
        (key,) for key in INVALID_KEYS
    ]

    streamed_rows = rows(TripFiles.of_year(spark, lake.silver, 2024).read())
    assert (
        sorted(cleanse_year(spark, lake.bronze, lake.silver, 2024, lake.dead_letters))
        == INVALID_KEYS
    )
    assert len(streamed_rows) == 7
    assert_rows_equal(TripFiles.of_year(spark, lake.silver, 2024).read(), streamed_rows)


def test_streaming_triage_is_idempotent_on_redelivery_and_replay(spark, lake):
    input_dir, report_dir, checkpoint_dir = (
        f"{lake.root}/{name}" for name in ("inbox", "report", "progress")
    )
    input_files = [*FILES.items(), ("year=2023/month=01/old.parquet", b"")]
    for batch_index, batch in enumerate((input_files[:3], input_files, [])):
        if batch:
            put(
                input_dir,
                f"{batch_index}.parquet",
                make_arrow_table(to_bronze_records(batch), BRONZE_FILES_SCHEMA),
            )
        else:
            forget_last_commit(checkpoint_dir)
        files_df = stream_reader(spark, BRONZE_FILES_SCHEMA).parquet(input_dir)
        stream_args = (lake.silver, report_dir, 2024, checkpoint_dir, lake.dead_letters)
        fleet.triage_file_stream(files_df, *stream_args).awaitTermination()
    result = rows(fleet.read_triage(spark, lake.silver, report_dir, lake.dead_letters))
    assert [(Path(key).stem, *rest) for key, *rest in result] == [
        ("old", "ignored", 0, 0.0, 0),
        ("core", "cleansed", 2, 34.0, 0),
        ("cut", "unreadable", 0, 0.0, 1),
        ("full", "cleansed", 2, 34.0, 0),
        ("damaged", "unreadable", 0, 0.0, 1),
        ("empty", "unreadable", 0, 0.0, 1),
        ("levy", "cleansed", 1, 17.0, 0),
        ("retyped", "cleansed", 2, 34.0, 0),
    ]


def test_interrupted_compaction_resumes_without_changing_rows(spark, lake, monkeypatch):
    for n in range(7):
        batch_df = make_df(
            spark, [trip(f"year=2024/month={1 + n // 6:02d}/{n}.parquet", n)]
        ).coalesce(1)
        batch_df = batch_df.selectExpr("*", "0.5D AS levy") if n == 3 else batch_df
        layers.replace_batch(batch_df, lake.silver, layers.FLEET, str(n))
    rows_before = rows(TripFiles.of_year(spark, lake.silver, 2024).read())
    february_paths = sorted(Path(lake.silver, "year=2024/month=02").rglob("*"))

    def fail_after_partial_write(df, *args, **kwargs):
        original_overwrite(df.limit(2), *args, **kwargs)
        raise OSError("stopped")

    original_overwrite = compaction.overwrite_partitions
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(compaction, "overwrite_partitions", fail_after_partial_write)
        compaction.compact_silver(spark, lake.silver, max_rows=4)
    with pytest.raises(RuntimeError, match="didn't finish"):
        layers.read_silver(spark, lake.silver)

    assert [
        compaction.compact_silver(spark, lake.silver, max_rows=4) for _ in range(2)
    ] == [1, 0]
    assert_rows_equal(TripFiles.of_year(spark, lake.silver, 2024).read(), rows_before)
    assert sorted(Path(lake.silver, "year=2024/month=02").rglob("*")) == february_paths
    january_row_counts = [
        pq.read_metadata(p).num_rows
        for p in Path(lake.silver).glob("*/month=01/*/*.parquet")
    ]
    assert 2 <= len(january_row_counts) <= 4 and max(january_row_counts) <= 4
