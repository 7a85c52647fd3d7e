"""Tests for ingesting and converting column types that Spark doesn't support natively."""

import datetime as dt
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from meterlake.operators import conforming
from meterlake.plans.compaction import compact_silver
from meterlake.plans.silver import cleanse_year
from meterlake.schemas import PICKUP_TIME_COLUMN
from meterlake.sources import stored_types
from meterlake.sources.trip_files import TripFiles
from tests.support import (
    JANUARY,
    at,
    to_source_table,
    put,
    records,
    rows,
    trip,
    with_column,
)

THREE_TRIPS = to_source_table([trip()] * 3)
EIGHT_AM = at("2024-01-15 08:00:00")
EIGHT_AM_NANOS = pa.scalar(EIGHT_AM, pa.timestamp("ns")).value
WIDE_DECIMAL = "1" * 45 + ".25"
STOP_TYPE = pa.struct(
    [("at", pa.timestamp("ns", "UTC")), ("seats", pa.uint8()), ("by", pa.string())]
)
GPS_FIX_TYPE = pa.struct([("at", pa.timestamp("ms", "Asia/Tokyo"))])

# Column name -> (stored Arrow type, two input values, expected values in the lake).
CASES = {
    "shift": (pa.time32("ms"), [28_862_345, 0], ["08:01:02.345", "00:00:00.000"]),
    "tick": (
        pa.time64("ns"),
        [1, 60 * 10**9],
        ["00:00:00.000000001", "00:01:00.000000000"],
    ),
    "ledger": (
        pa.decimal256(50, 2),
        [Decimal(WIDE_DECIMAL), Decimal("-0.01")],
        [WIDE_DECIMAL, "-0.01"],
    ),
    "rate": (pa.decimal256(9, 2), [Decimal("1.25"), 0], [Decimal("1.25"), 0]),
    "grade": (pa.float16(), [np.float16(1.5), np.float16(-65504)], [1.5, -65504.0]),
    "ride": (
        pa.uuid(),
        [bytes(range(16)), b"\xff" * 16],
        [bytes(range(16)), b"\xff" * 16],
    ),
    "details": (pa.json_(), ['{"a": 1}', "[]"], ['{"a": 1}', "[]"]),
    "zones": (
        pa.large_list(pa.uint64()),
        [[2**64 - 1, None], []],
        [[2**64 - 1, None], []],
    ),
    "waits": (pa.list_(pa.duration("s")), [[5], [-1]], [[5], [-1]]),
    "tags": (pa.list_(pa.null()), [[], [None]], [[], [None]]),
    "shape": (pa.list_(pa.float16()), [[np.float16(0.5), None], []], [[0.5, None], []]),
    "opens": (
        pa.map_(pa.string(), pa.time32("ms")),
        [[("mon", 1000)], []],
        [[("mon", "00:00:01.000")], []],
    ),
    "stop": (
        STOP_TYPE,
        [(EIGHT_AM_NANOS + 7, 200, "app"), (None, None, None)],
        [
            {"at": "2024-01-15 08:00:00.000000007", "seats": 200, "by": "app"},
            {"at": None, "seats": None, "by": None},
        ],
    ),
    "fix": (
        GPS_FIX_TYPE,
        [(EIGHT_AM_NANOS // 10**6,), (None,)],
        [{"at": EIGHT_AM}, {"at": None}],
    ),
    "paid": (
        pa.timestamp("ns", "UTC"),
        [-1, EIGHT_AM_NANOS],
        [at("1969-12-31 23:59:59.999999"), EIGHT_AM],
    ),
    PICKUP_TIME_COLUMN: (
        pa.timestamp("ns"),
        [EIGHT_AM_NANOS, EIGHT_AM_NANOS + 789],
        [EIGHT_AM, EIGHT_AM],
    ),
}
EXPECTED_EXTRA_COLUMNS = {
    "paid__nanos": [999, None],
    f"{PICKUP_TIME_COLUMN}__nanos": [None, 789],
    "paid__nanos__data": [1, 2],
}


def load_via_cleanse(lake):
    cleanse_year(lake.spark, lake.bronze, lake.silver, 2024, lake.dead_letters)


def silver_rows(lake):
    return records(
        TripFiles.of_year(lake.spark, lake.silver, 2024).read().orderBy("row_pos")
    )


def test_common_types_and_nanosecond_timestamps_are_read_without_python_udfs(
    spark, lake
):
    table = with_column(
        THREE_TRIPS, PICKUP_TIME_COLUMN, [EIGHT_AM_NANOS] * 3, pa.timestamp("ns")
    )
    put(
        lake.bronze,
        JANUARY,
        with_column(table, "zones", [[1]] * 3, pa.list_(pa.uint8())),
    )
    trips_df = TripFiles.of_year(spark, lake.bronze, 2024).read(complete_only=True)
    assert "Python" not in trips_df._jdf.queryExecution().executedPlan().toString()


def test_unsupported_type_is_reported_as_file_failure(spark, lake):
    arrow_type = pa.list_(pa.decimal256(50, 2))
    put(
        lake.bronze,
        JANUARY,
        with_column(THREE_TRIPS, "ledger", [[Decimal(WIDE_DECIMAL)]] * 3, arrow_type),
    )
    failures = TripFiles.of_year(spark, lake.bronze, 2024).failures
    assert "ledger has the unsupported type" in failures[JANUARY]


def test_string_casts_preserve_nanoseconds_and_accept_integral_decimals(spark):
    timestamps = [f"{EIGHT_AM}.0000007", f"{EIGHT_AM}.000000000", "n/a.1234567"]
    counts = ["2.0", "2.5", "1.0.0"]
    table = with_column(
        with_column(THREE_TRIPS, PICKUP_TIME_COLUMN, timestamps),
        "passenger_count",
        counts,
    )
    trips_df = conforming.union_trips(spark, [spark.createDataFrame(table)])
    columns = (
        "passenger_count",
        "passenger_count__as_string",
        PICKUP_TIME_COLUMN,
        f"{PICKUP_TIME_COLUMN}__nanos",
    )
    assert set(rows(trips_df, *columns)) == {
        (2, None, EIGHT_AM, 700),
        (None, "2.5", EIGHT_AM, None),
        (None, "1.0.0", None, None),
    }


@pytest.mark.parametrize(
    "kind, items",
    [
        (pa.list_(pa.int16(), 2), [[1, 2], None]),
        (pa.dictionary(pa.int8(), pa.string()), ["a", None, "a"]),
        (pa.list_(pa.dictionary(pa.int32(), pa.string())), [["a"], None]),
        (pa.struct([pa.field("a", pa.large_string(), nullable=False)]), [{"a": "x"}]),
        (pa.string_view(), ["a", None]),
        (pa.large_binary(), [b"\xff", None]),
        (pa.binary(2), [b"ab", None]),
        (pa.null(), [None]),
    ],
    ids=str,
)
def test_values_are_preserved_across_arrow_encodings(kind, items):
    assert stored_types.to_lake_values(pa.array(items, kind)).to_pylist() == items
    assert stored_types.to_scan_type(kind) == stored_types.to_lake_type(kind)


@given(st.lists(st.integers(-(2**63) + 1000, 2**63 - 1)))
def test_timestamps_split_losslessly_into_micros_and_nanos(epoch_nanos):
    timestamps = pa.array(epoch_nanos, pa.timestamp("ns"))
    micros = stored_types.to_lake_values(timestamps).view(pa.int64()).to_pylist()
    actual = list(zip(micros, stored_types.extract_nanos(timestamps).to_pylist()))
    assert actual == [(nanos // 1000, nanos % 1000 or None) for nanos in epoch_nanos]
