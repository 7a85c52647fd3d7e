import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from meterlake.plans import incremental
from meterlake.sources.stored_tables import VersionedTables
from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    at,
    make_df,
    with_row_positions,
    rows,
    trip,
)


def test_failed_commit_preserves_previous_version(spark, tmp_path):
    store = VersionedTables(spark, str(tmp_path / "store"))
    for size in (1, 2, 3):
        store.commit({"a": spark.range(size), "b": spark.range(size)})
    failing_df = spark.range(9).select(
        F.raise_error("stopped").cast("long").alias("id")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        store.commit({"a": spark.range(9), "b": failing_df})
    assert (store.version, store.read("a").count(), store.read("b").count()) == (
        2,
        3,
        3,
    )

    store.commit({"a": spark.range(4), "b": spark.range(0)})
    assert (store.version, store.read("a").count(), store.read("b").count()) == (
        3,
        4,
        0,
    )
    with pytest.raises(ValueError, match="version"):
        store.commit({"a": spark.range(1), "b": spark.range(1)}, version=3)


def test_monthly_merge_applies_late_arriving_trips_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path / "fact")

    def merge(*trips):
        incremental.merge_monthly_fact(make_df(spark, with_row_positions(trips)), root)
        fact_df = incremental.read_merged_fact(spark, root)
        return rows(
            fact_df, "month", "total_trips", "avg_fare_per_trip", "merge_action"
        )

    january_trips = [trip(), trip(), trip(tpep_pickup_datetime=at("2023-05-01"))]
    february_trips = [
        trip(FEBRUARY, fare_amount=40.0),
        trip(FEBRUARY, tpep_pickup_datetime=at("2024-02-01")),
    ]
    assert merge(*january_trips) == [
        (1, 2, 10.0, "unchanged"),
        (5, 1, 10.0, "unchanged"),
    ]
    expected = [
        (1, 3, 20.0, "updated"),
        (2, 1, 10.0, "inserted"),
        (5, 1, 10.0, "unchanged"),
    ]
    assert merge(*february_trips) == expected
    assert merge(*february_trips) == expected
    assert merge(*january_trips, trip(MARCH, fare_amount=20.0))[0] == (
        1,
        4,
        20.0,
        "updated",
    )


def test_route_ids_are_stable_across_upserts(spark, tmp_path):
    root = str(tmp_path / "routes")

    def upsert(key, *zones):
        incremental.upsert_routes(
            make_df(
                spark, with_row_positions(trip(key, pulocationid=z) for z in zones)
            ),
            root,
        )
        return rows(
            incremental.read_routes(spark, root),
            "location_id",
            "pulocationid",
            "is_new",
        )

    assert upsert(FEBRUARY, 7, 7, None) == [(1, 7, False), (3, None, False)]
    expected = [(1, 7, False), (3, None, False), (4, 9, True), (5, 8, True)]
    assert upsert(JANUARY, 9, None, 9, 7, 8) == expected
    assert upsert(JANUARY, 9, None, 9, 7, 8) == expected
