"""Tests for the gold job, using eight trips with hand-computed expected results."""

import datetime as dt
from pathlib import Path

import pytest

from meterlake.operators import dimensions, facts
from meterlake.plans.gold import build_gold
from meterlake.plans.silver import cleanse_year
from meterlake.schemas import MONTHLY_FACT, ROUTE_DIMENSION, TIME_DIMENSION, ZONE_FACT
from meterlake.sources.gold_exports import read_export
from tests.support import (
    FEBRUARY,
    JANUARY,
    NAN,
    assert_rows_equal,
    at,
    make_df,
    with_row_positions,
    to_source_table,
    put,
    rows,
    trip,
)

_COLUMNS = (
    "vendorid passenger_count trip_distance pulocationid dolocationid fare_amount tip_amount "
    "tolls_amount congestion_surcharge airport_fee total_amount"
).split()
_TRIPS = {
    JANUARY: {
        "2024-01-01 08:00:00": (1, 1, 2.0, 10, 20, 10.0, 2.0, 0.0, 2.5, 0.0, 14.5),
        "2024-01-01 09:00:00": (2, None, 1.0, 11, 21, 6.0, 0.0, 0.0, 0.0, 0.0, 6.0),
        "2024-01-07 23:59:59": (2, 2, 4.0, 10, 20, 20.0, 4.0, 0.0, 2.5, 0.0, 26.5),
        "2023-12-31 23:50:00": (1, 1, 10.0, 30, 10, 50.0, 10.0, 7.0, 0.0, 1.75, 68.75),
        "2024-01-02 10:00:00": (1, 1, 3.0, 10, 30, NAN, 0.0, 0.0, 0.0, 0.0, 5.0),
        "2024-01-01 12:00:00": (2, 1, 0.0, 20, 10, -6.0, 0.0, 0.0, 0.0, 0.0, -6.0),
    },
    FEBRUARY: {
        "2024-02-29 07:00:00": (1, 1, 6.0, 10, 20, 30.0, 5.0, 0.0, 2.5, 0.0, 37.5),
        "2024-01-31 23:58:00": (2, 1, 2.0, 40, 20, 12.0, 0.0, 0.0, 2.5, 0.0, 14.5),
    },
}


@pytest.fixture
def cleansed(lake):
    for key, trips in _TRIPS.items():
        trip_records = [
            trip(tpep_pickup_datetime=at(pickup_time), **dict(zip(_COLUMNS, values)))
            for pickup_time, values in trips.items()
        ]
        put(lake.bronze, key, to_source_table(trip_records))
    cleanse_year(lake.spark, lake.bronze, lake.silver, 2024, lake.dead_letters)
    return lake


def run_gold_build(lake, **options):
    return build_gold(
        lake.spark, lake.silver, lake.gold, 2024, lake.dead_letters, **options
    )


def read_export_lines(lake, table):
    parts = [
        p.read_text().splitlines()
        for p in sorted(Path(lake.gold, table.export_path).glob("part-*"))
    ]
    return parts[0][:1] + [line for part in parts for line in part[1:]]


def test_exports_contain_expected_lines_in_order(cleansed, many_partitions):
    run_gold_build(cleansed)
    assert read_export_lines(cleansed, MONTHLY_FACT) == [
        ",".join(MONTHLY_FACT.headers),
        "2023,12,1,68.75,50.0,10.0,7.0,0.0,1.75,10.0,50.0",
        "2024,1,4,49.5,36.0,6.0,0.0,7.5,0.0,2.0,9.0",
        "2024,2,1,37.5,30.0,5.0,0.0,2.5,0.0,6.0,30.0",
    ]
    assert read_export_lines(cleansed, ZONE_FACT) == [
        "PULocationID,total_trips,total_revenue,total_fare,avg_trip_distance,avg_fare_per_trip",
        "10,3,78.5,60.0,4.0,20.0",
        "20,1,-6.0,-6.0,0.0,-6.0",
        "30,1,68.75,50.0,10.0,50.0",
        "40,1,14.5,12.0,2.0,12.0",
    ]
    assert read_export_lines(cleansed, TIME_DIMENSION) == [
        "date,day_of_week,month,year,holiday_flag",
        "2024-01-01,0,1,2024,Regular",
        "2024-01-07,6,1,2024,Regular",
        "2023-12-31,6,12,2023,Holiday",
        "2024-02-29,3,2,2024,Regular",
        "2024-01-31,2,1,2024,Regular",
    ]
    assert read_export_lines(cleansed, ROUTE_DIMENSION) == [
        "location_id,PULocationID,DOLocationID",
        "1,10,20",
        "3,30,10",
        "4,20,10",
        "6,40,20",
    ]


def test_narrower_scopes_overwrite_exports(spark, cleansed):
    run_gold_build(cleansed, scope="per_file")
    assert read_export_lines(cleansed, ROUTE_DIMENSION)[1:] == [
        f"{JANUARY},1,10,20",
        f"{JANUARY},3,30,10",
        f"{JANUARY},4,20,10",
        f"{FEBRUARY},1,10,20",
        f"{FEBRUARY},2,40,20",
    ]
    run_gold_build(cleansed, scope="last_file")
    monthly_df = read_export(spark, cleansed.gold, MONTHLY_FACT)
    assert rows(monthly_df, "month", "total_trips", "total_revenue") == [
        (1, 1, 14.5),
        (2, 1, 37.5),
    ]
    assert rows(read_export(spark, cleansed.gold, ROUTE_DIMENSION)) == [
        (1, 10, 20),
        (2, 40, 20),
    ]


def test_last_file_without_complete_rows_produces_empty_exports(spark, cleansed):
    put(
        cleansed.bronze,
        "year=2024/month=03/last.parquet",
        to_source_table([trip(vendorid=None)]),
    )
    cleanse_year(spark, cleansed.bronze, cleansed.silver, 2024, cleansed.dead_letters)
    run_gold_build(cleansed, scope="last_file")
    assert rows(read_export(spark, cleansed.gold, MONTHLY_FACT)) == []


def test_silver_file_missing_core_column_is_dead_lettered(spark, cleansed):
    invalid_key = "year=2024/month=03/lacking.parquet"
    put(
        cleansed.silver,
        invalid_key,
        to_source_table([trip()]).drop_columns("tip_amount"),
    )
    assert run_gold_build(cleansed) == {invalid_key: "Missing columns: tip_amount"}
    assert rows(cleansed.dead_letters.read(), "stage", "source_key") == [
        ("silver", invalid_key)
    ]
    assert read_export(spark, cleansed.gold, ZONE_FACT).count() == 4


def test_rejects_unknown_scope(lake):
    with pytest.raises(ValueError, match="scope"):
        run_gold_build(lake, scope="latest")


def test_facts_and_dimensions_handle_nulls_and_nans_in_uncleansed_trips(spark):
    trips_df = make_df(
        spark,
        with_row_positions(
            [
                trip(fare_amount=NAN),
                trip(vendorid=None, tip_amount=NAN),
                trip(tpep_pickup_datetime=None, pulocationid=11),
                trip(pulocationid=None, tip_amount=None, fare_amount=20.0),
            ]
        ),
    )
    monthly_df = facts.monthly_fact(trips_df).select(
        "total_trips", "total_tips", "avg_fare_per_trip"
    )
    assert_rows_equal(monthly_df, [(1, 0.0, 15.0)])
    assert rows(facts.build_zone_fact(trips_df), "pulocationid", "total_trips") == [
        (10, 0),
        (11, 1),
    ]
    assert_rows_equal(
        dimensions.build_route_dimension(trips_df),
        [(2, 10, 20), (3, 11, 20), (4, None, 20)],
    )
    assert_rows_equal(
        dimensions.time_dimension(trips_df),
        [
            (dt.date(2024, 1, 15), 0, 1, 2024, "Regular", 1),
            (None, None, None, None, "Regular", 2),
        ],
    )
