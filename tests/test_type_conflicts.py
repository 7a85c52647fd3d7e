"""Test that values are preserved when source files have conflicting column types or names."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import ArrayType, DecimalType, FloatType, IntegerType, ShortType

from meterlake.functions.column_names import (
    resolve_column_names,
    base_column_name,
    internal,
    typed_column_name,
)
from meterlake.operators.conforming import find_common_type
from meterlake.plans import compaction
from meterlake.plans.silver import cleanse_year
from meterlake.schemas import (
    BIGINT,
    BRONZE_FILES_SCHEMA,
    DOUBLE,
    LINEAGE_COLUMNS,
    PICKUP_TIME_COLUMN,
    STRING,
    TRIP_COLUMNS,
)
from meterlake.sources import layers
from meterlake.sources.files import stream_reader
from meterlake.sources.trip_files import TripFiles
from meterlake.streaming.fleet import triage_file_stream
from tests.support import (
    make_arrow_table,
    at,
    make_df,
    to_parquet_bytes,
    to_source_table,
    put,
    records,
    rows,
    trip,
    with_column,
)

TWO_TRIPS = to_source_table([trip(), trip()])
FOLDER = "year=2024/month=01/"
CONFLICTING_COLUMNS = ["is_complete", "batch", "month", "origin", "_share", "a.b"]
ESCAPED_COLUMNS = ["row_pos", "ref__as_double", "period__lake"]

# Columns that each file adds to or replaces in TWO_TRIPS. All values are synthetic.
COLUMN_OVERRIDES = {
    "longs": {"ref": [2**53 + 1, -(2**63)]},
    "ints": {
        "Ref": pa.array([1, 2], pa.int32()),
        "rate": [Decimal("1.25"), Decimal("99.50")],
    },
    "doubles": {"REF": [0.5, 1e300], "passenger_count": [1.0, 1.5]},
    "texts": {"ref": ["007", ""], PICKUP_TIME_COLUMN: ["2024-01-15 08:00:00", "n/a"]},
    "lists": {"ref": [[1], []], "rate": [Decimal("0.0001"), Decimal("1.0000")]},
    "flags": {"ref": [True, False], "tolls_amount": [0, 2**53 + 1]},
    "names": {
        name: [f"{name} 0", f"{name} 1"]
        for name in CONFLICTING_COLUMNS + ESCAPED_COLUMNS
    },
}
REJECTED_VALUES = [
    (
        f"{FOLDER}doubles.parquet",
        1,
        "passenger_count",
        "1.5",
        "double",
        "bigint",
        "inexact",
    ),
    (
        f"{FOLDER}flags.parquet",
        1,
        "tolls_amount",
        str(2**53 + 1),
        "bigint",
        "double",
        "inexact",
    ),
    (
        f"{FOLDER}texts.parquet",
        1,
        PICKUP_TIME_COLUMN,
        "n/a",
        "string",
        "timestamp_ntz",
        "unreadable_text",
    ),
]


def generate_bronze_files():
    for name, overrides in COLUMN_OVERRIDES.items():
        table = TWO_TRIPS
        for column, values in overrides.items():
            table = with_column(table, column, values)
        content = to_parquet_bytes(table)
        yield dict(
            zip(
                BRONZE_FILES_SCHEMA.names,
                (f"{FOLDER}{name}.parquet", at("2024-02-01"), content),
            )
        )


def expected_values():
    expected = {}
    for name, overrides in COLUMN_OVERRIDES.items():
        for row_pos in (0, 1):
            row = {column: trip()[column] for column in TRIP_COLUMNS}
            for column, values in overrides.items():
                value = pa.array(values)[row_pos].as_py()
                if column not in TRIP_COLUMNS or row_pos == 1:
                    row[column.lower() + "__data" * (column in ESCAPED_COLUMNS)] = value
            expected[f"{FOLDER}{name}.parquet", row_pos] = row
    return expected


def assert_silver_preserves_values(spark, root):
    """Assert that each row has one value per source column, with its original type and value."""
    actual = records(TripFiles.of_year(spark, root, 2024).read())
    expected = expected_values()
    assert len(actual) == len(expected)
    for row in actual:
        expected_row = expected[row.pop("source_key"), row.pop("row_pos")]
        cells = [
            (base_column_name(name), type(v), v)
            for name, v in row.items()
            if v is not None
        ]
        assert sorted(cells) == sorted(
            (name, type(v), v) for name, v in expected_row.items()
        )


def load_via_cleanse(lake):
    for file in generate_bronze_files():
        put(lake.bronze, file["source_key"], file["file_bytes"])
    for _ in range(2):
        assert not cleanse_year(
            lake.spark, lake.bronze, lake.silver, 2024, lake.dead_letters
        )


def load_via_streaming_triage(lake):
    input_dir, report_dir, checkpoint_dir = (
        f"{lake.root}/{name}" for name in ("inbox", "report", "progress")
    )
    for batch_id in (0, 1):
        put(
            input_dir,
            f"{batch_id}.parquet",
            make_arrow_table(
                list(generate_bronze_files())[batch_id::2], BRONZE_FILES_SCHEMA
            ),
        )
        files_df = stream_reader(lake.spark, BRONZE_FILES_SCHEMA).parquet(input_dir)
        query = triage_file_stream(
            files_df, lake.silver, report_dir, 2024, checkpoint_dir, lake.dead_letters
        )
        query.awaitTermination()


def test_recleansing_silver_preserves_rows_with_values_in_typed_columns(spark, lake):
    for name, values in (("longs", [1, 2**60 + 1]), ("doubles", [0.5, 2.0])):
        table = with_column(
            with_column(TWO_TRIPS, "ref", values), "passenger_count", values
        )
        put(lake.bronze, f"{FOLDER}{name}.parquet", table)
    recleansed_path = f"{lake.root}/again"
    for source, target in ((lake.bronze, lake.silver), (lake.silver, recleansed_path)):
        cleanse_year(spark, source, target, 2024, lake.dead_letters)
    silver_df, recleansed_df = (
        TripFiles.of_year(spark, root, 2024).read()
        for root in (lake.silver, recleansed_path)
    )
    assert silver_df.columns[-3:] == [
        "passenger_count__as_double",
        "ref",
        "ref__as_double",
    ]
    assert len(rows(silver_df)) == 4 and rows(recleansed_df) == rows(silver_df)


def test_compaction_aborts_if_rows_would_be_lost(spark, lake, monkeypatch):
    for n in range(3):
        layers.replace_batch(
            make_df(spark, [trip(row_pos=n)]), lake.silver, layers.FLEET, str(n)
        )
    paths_before = sorted(Path(lake.silver, "year=2024").rglob("*"))
    original_read = TripFiles.read
    monkeypatch.setattr(
        TripFiles,
        "read",
        lambda *args, **kwargs: original_read(*args, **kwargs).filter("row_pos > 0"),
    )
    with pytest.raises(ValueError, match="would lose 1 rows"):
        compaction.compact_silver(spark, lake.silver)
    assert sorted(Path(lake.silver, "year=2024").rglob("*")) == paths_before
    assert layers.read_silver(spark, lake.silver).count() == 3


def test_types_widen_only_when_lossless():
    assert find_common_type(ShortType(), IntegerType()) == BIGINT
    assert find_common_type(FloatType(), DOUBLE) == DOUBLE
    assert find_common_type(DecimalType(10, 2), DecimalType(6, 4)) == DecimalType(12, 4)
    assert find_common_type(DecimalType(38, 0), DecimalType(2, 1)) is None
    assert find_common_type(BIGINT, DOUBLE) is find_common_type(BIGINT, STRING) is None


NAME_FRAGMENTS = [
    "a",
    "A",
    "_",
    "__as_double",
    "__data",
    "__lake",
    "row_pos",
    "source_key",
]


@given(
    st.lists(
        st.lists(st.sampled_from(NAME_FRAGMENTS), min_size=1, max_size=3).map("".join),
        max_size=8,
    )
)
def test_resolved_column_names_never_collide(names):
    resolved_names = [name.lower() for name in resolve_column_names(names)]
    assert (
        len(set(resolved_names)) == len(names)
        and not set(resolved_names) & LINEAGE_COLUMNS.keys()
    )
    for name in resolved_names:
        assert (
            base_column_name(name)
            == base_column_name(typed_column_name(name, ArrayType(DOUBLE)))
            == name
        )
        assert not name.endswith(internal(""))
