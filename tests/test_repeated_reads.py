"""Tests that the lake's jobs avoid redundant scans of trip data. All trips are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.operators import gold_partials
from meterlake.operators.cleansing import usable_trips
from meterlake.operators.ordering import find_first_appearances
from meterlake.plans import gold, ingest, silver
from meterlake.schemas import (
    PICKUP_TIME_COLUMN,
    ROUTE_COLUMNS,
    TIME_DIMENSION,
    TRIPS_SCHEMA,
)
from meterlake.sources.cleansed_files import CleansedFileManifest
from meterlake.sources.files import StorageFolder
from meterlake.sources.gold_exports import read_export
from meterlake.sources.layers import PERIOD_COLUMN
from meterlake.sources.parquet_tasks import parse_footer
from meterlake.sources.trip_files import TripFiles
from tests.event_log import event_log
from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    NAN,
    make_arrow_table,
    at,
    make_df,
    to_parquet_bytes,
    to_source_table,
    put,
    rows,
    trip,
)

JANUARY_TRIPS = [trip(JANUARY, n) for n in range(500)]


def test_time_and_route_dimensions_share_one_scan(spark, lake, tmp_path):
    put(lake.silver, JANUARY, make_arrow_table(JANUARY_TRIPS, TRIPS_SCHEMA))
    with event_log(spark, tmp_path / "events") as log:
        gold.update_gold(spark, lake.silver, lake.gold, lake.dead_letters)
    assert log.scans_of(len(JANUARY_TRIPS)) == 2
    assert read_export(spark, lake.gold, TIME_DIMENSION).count() == 1


def test_partial_aggregates_distinguish_null_dates_from_null_routes(spark):
    input_rows = [
        trip(JANUARY, 0, tpep_pickup_datetime=at("2024-01-01"), fare_amount=NAN),
        trip(JANUARY, 1, pulocationid=None, dolocationid=None),
        *[trip(JANUARY, 2, tpep_pickup_datetime=None)] * 2,
        trip(JANUARY, None, tpep_pickup_datetime=at("2024-01-02"), pulocationid=7),
        trip(FEBRUARY, 0, tpep_pickup_datetime=None),
        trip(None, 5, tpep_pickup_datetime=at("2024-01-03")),
    ]
    trips_df = make_df(spark, input_rows).withColumn("part", F.lit("all"))
    partials = gold_partials.build_partial_aggregates(trips_df, "part")
    expected_dates = rows(
        find_first_appearances(
            usable_trips(trips_df), ["part", dates.date(PICKUP_TIME_COLUMN)]
        )
    )
    assert (
        rows(partials[gold_partials.DATES]) == expected_dates
        and len(expected_dates) == 4
    )
    assert rows(
        partials[gold_partials.ROUTES], "block", "location_id", *ROUTE_COLUMNS
    ) == [
        ("year=2024/month=01/", 2, None, None),
        ("year=2024/month=01/", 3, 10, 20),
        ("year=2024/month=02/", 1, 10, 20),
    ]
    assert not any(
        map(
            rows,
            gold_partials.build_partial_aggregates(trips_df.limit(0), "part").values(),
        )
    )


def test_cleansing_scans_bronze_once_and_records_last_file(spark, lake, tmp_path):
    trips_df = make_df(spark, [*JANUARY_TRIPS, trip(FEBRUARY, extra=None)])
    ingest.ingest_months(spark, trips_df, lake.bronze, 2024, [1, 2], lake.dead_letters)
    with event_log(spark, tmp_path / "events") as log:
        silver.update_silver(spark, lake.bronze, lake.silver, 2024, lake.dead_letters)
    assert log.scans_of(len(JANUARY_TRIPS)) == 1
    assert (
        CleansedFileManifest(StorageFolder(spark, lake.silver)).last_file(2024)
        == FEBRUARY
    )


@pytest.mark.parametrize(
    "keys, options, named",
    [
        (["é", "é"], {"row_group_size": 1}, "é"),
        (["a", "b"], {"row_group_size": 1}, None),
        (["a", "b"], {}, None),
        (["a", None], {}, None),
        ([None], {}, None),
        (["a"], {"write_statistics": False}, None),
        ([1], {}, None),
        (pa.array([b"\xff"]).view(pa.string()), {}, None),
    ],
)
def test_footer_reports_source_key_only_if_all_rows_share_it(keys, options, named):
    footer = parse_footer(to_parquet_bytes(pa.table({"source_key": keys}), **options))
    assert footer.get("source_key") == named and "error" not in footer
    assert footer.get("mixes_sources", False) == (named is None)


@pytest.mark.parametrize(
    "keys", [[MARCH, MARCH], [JANUARY, None, MARCH]], ids=["single", "mixed"]
)
def test_source_keys_match_full_scan(spark, lake, keys):
    files = {
        "landed": make_arrow_table(map(trip, keys), TRIPS_SCHEMA),
        "of_another_year": make_arrow_table(
            [trip("year=2025/month=01/a.parquet")], TRIPS_SCHEMA
        ),
        "landed_empty": make_arrow_table([], TRIPS_SCHEMA),
        "plain": to_source_table([trip()]),
        "plain_empty": to_source_table([]),
        "without_fares": to_source_table([trip()]).drop_columns("fare_amount"),
    }
    for name, table in files.items():
        put(lake.bronze, f"year=2024/month=02/{name}.parquet", table)
    trip_files = TripFiles.of_year(spark, lake.bronze, 2024)
    reported_keys, scanned_keys = (
        {pair for df in dfs for pair in rows(df, PERIOD_COLUMN, "source_key")}
        for dfs in (trip_files.source_keys(), trip_files.as_stored(with_period=True))
    )
    assert trip_files.mixes_sources == (None in keys)
    assert reported_keys == scanned_keys and ("2024.02", MARCH) in reported_keys
