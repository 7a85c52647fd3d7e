"""Test that jobs write trips without buffering, so task memory doesn't grow with row count."""

import json
from contextlib import contextmanager

import pytest

from meterlake.functions.lake_keys import landing_key
from meterlake.plans import gold, refresh, silver
from meterlake.runtime import settings_unless_set
from meterlake.schemas import (
    CORE_SOURCE_NAMES,
    MONTHLY_FACT,
    PICKUP_TIME_COLUMN,
    TRIP_FEED_SCHEMA,
    TRIPS_SCHEMA,
)
from meterlake.sources import layers
from meterlake.sources.cleansed_files import CleansedFileManifest
from meterlake.sources.files import StorageFolder
from meterlake.sources.gold_exports import read_export
from meterlake.sources.tables import read_table, table_path
from tests.event_log import event_log
from tests.support import (
    make_arrow_table,
    at,
    make_data_dir,
    make_df,
    put,
    trip,
    values,
)

MONTHS = range(1, 13)
FULL_YEAR_TRIPS = [
    trip(landing_key(2024, month), n) for n in range(20) for month in MONTHS
]


@pytest.fixture
def archive(tmp_path):
    """Create a data directory with a single trips file that interleaves all twelve months."""
    return make_data_dir(tmp_path / "data", trips=FULL_YEAR_TRIPS)


@pytest.fixture
def holding_no_trips(spark, tmp_path):
    @contextmanager
    def assert_no_buffering():
        with event_log(spark, tmp_path / "events") as log:
            yield
        assert log.sorts_of_trips() == []
        assert log.memory_of_writers(len(FULL_YEAR_TRIPS)) == {0}

    return assert_no_buffering


def cleanse(lake, data_dir):
    bronze_path = table_path(data_dir, "trips")
    silver.cleanse_year(lake.spark, bronze_path, lake.silver, 2024, lake.dead_letters)


def total_trips(lake):
    return values(read_export(lake.spark, lake.gold, MONTHLY_FACT), "total_trips")


def test_config_persists_until_last_overlapping_context_exits(spark):
    config_key = "spark.meterlake.trial"
    first, second = (settings_unless_set(spark, {config_key: "on"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key, None) == "on"
    assert spark.conf.get(config_key, None) is None


def test_monthly_refresh_does_not_buffer_trips(spark, lake, archive, holding_no_trips):
    with holding_no_trips():
        refresh.refresh(lake, read_table(spark, archive, "trips"), 2024, MONTHS)
    assert total_trips(lake) == [240]


def test_loading_feed_and_monthly_files_does_not_buffer_trips(
    spark, lake, archive, holding_no_trips
):
    fields = {name: trip()[name.lower()] for name in CORE_SOURCE_NAMES}
    pickup_times = [f"2024-{month:02d}-15 08:00:00" for month in MONTHS] * 20
    # Synthetic feed messages.
    payloads = (
        json.dumps(fields | {PICKUP_TIME_COLUMN: time}) for time in pickup_times
    )
    messages = [
        {"message_id": n, "arrived_at": at("2025-01-01 00:00:00"), "payload": payload}
        for n, payload in enumerate(payloads)
    ]
    with holding_no_trips():
        silver.load_feed(
            make_df(spark, messages, TRIP_FEED_SCHEMA),
            lake.silver,
            f"{lake.root}/quarantine",
        )
        cleanse(lake, archive)
    counts_df = layers.scan_silver(spark, lake.silver).groupBy("origin").count()
    assert dict(counts_df.collect()) == {layers.FEED: 240, layers.MONTHLY: 240}


def test_cleansing_records_last_file_without_buffering_trips(
    spark, lake, archive, holding_no_trips
):
    with holding_no_trips():
        cleanse(lake, archive)
    assert layers.read_silver(spark, lake.silver).count() == 240
    assert CleansedFileManifest(StorageFolder(spark, lake.silver)).last_file(
        2024
    ) == landing_key(2024, 12)


def test_cleansing_and_building_gold_do_not_buffer_trips(
    spark, lake, archive, holding_no_trips
):
    with holding_no_trips():
        cleanse(lake, archive)
        gold.build_gold(spark, lake.silver, lake.gold, 2024, lake.dead_letters)
    assert total_trips(lake) == [240]


def test_finding_and_replacing_months_does_not_buffer_trips(
    spark, lake, archive, holding_no_trips
):
    trips_df = read_table(spark, archive, "trips")
    with holding_no_trips():
        latest_keys = values(silver.find_month_file_versions(trips_df), "latest")
        silver.replace_silver_months(trips_df, lake.silver)
    assert latest_keys == [landing_key(2024, month) for month in MONTHS]
    assert layers.read_silver(spark, lake.silver).count() == 240


def test_incremental_refresh_does_not_buffer_trips(spark, lake, holding_no_trips):
    put(lake.bronze, "archive.parquet", make_arrow_table(FULL_YEAR_TRIPS, TRIPS_SCHEMA))
    with holding_no_trips():
        refresh.refresh_incrementally(
            spark, lake.bronze, lake.silver, lake.gold, lake.dead_letters
        )
    assert total_trips(lake) == [240]
