"""Helpers for building small test inputs and comparing results. All trip data is synthetic."""

import datetime as dt
import io
import itertools
import math
import os
import random
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from meterlake.functions.lake_keys import landing_key
from meterlake.schemas import (
    CORE_SOURCE_NAMES,
    TRIP_COLUMNS,
    TRIPS_SCHEMA,
    build_schema,
)
from meterlake.sources.tables import TABLES

NAN, INF = math.nan, math.inf
JANUARY, FEBRUARY, MARCH = (landing_key(2024, month) for month in (1, 2, 3))


def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


def at(text):
    return dt.datetime.fromisoformat(text)


def trip(source_key=JANUARY, row_pos=0, **changes):
    """Build a complete trip record whose charges sum to its total, then apply column overrides."""
    return {
        "source_key": source_key,
        "row_pos": row_pos,
        "vendorid": 1,
        "tpep_pickup_datetime": at("2024-01-15 08:00:00"),
        "tpep_dropoff_datetime": at("2024-01-15 08:20:00"),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 10,
        "dolocationid": 20,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 17.0,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
    } | changes


def with_row_positions(trips):
    """Return the trips with consecutive ``row_pos`` values."""
    return [row | {"row_pos": position} for position, row in enumerate(trips)]


def make_arrow_table(records, schema):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_df(spark, records, schema=TRIPS_SCHEMA):
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def to_source_table(trips):
    """Convert trips to an Arrow table with source column names and no lineage columns."""
    source_names = {name.lower(): name for name in CORE_SOURCE_NAMES}
    table = make_arrow_table(trips, build_schema(TRIP_COLUMNS))
    return table.rename_columns(
        [source_names.get(name, name) for name in table.column_names]
    )


def with_column(table, name, column_values, data_type=None):
    """Return the Arrow table with a column added or replaced."""
    base_table = table.drop_columns([name] if name in table.column_names else [])
    return base_table.append_column(name, pa.array(column_values, data_type))


def to_parquet_bytes(table, **options):
    buffer = io.BytesIO()
    pq.write_table(table, buffer, **options)
    return buffer.getvalue()


def make_corrupt_parquet(table):
    """Return synthetic Parquet bytes with a valid footer but corrupted leading pages."""
    content = to_parquet_bytes(table)
    return content[:4] + b"\xff" * 120 + content[124:]


def put(root, key, content):
    """Write bytes, or an Arrow table as Parquet, to ``key`` under ``root``."""
    path = Path(root) / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content if isinstance(content, bytes) else to_parquet_bytes(content)
    )


def simulate_uncommitted_write(output_dir, table):
    """Write the temporary output left by a job killed between task commit and job commit."""
    put(
        output_dir,
        "_temporary/0/task_202401010000_0001_m_000000/part-killed.parquet",
        table,
    )


@contextmanager
def stopping(owner, name, after=0):
    """Patch ``owner.name`` to fail after ``after`` calls and expect the block to raise the error."""
    original = getattr(owner, name)
    call_counter = itertools.count()

    def inject_failure(*args, **kwargs):
        if next(call_counter) < after:
            return original(*args, **kwargs)
        raise OSError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


@contextmanager
def unreadable(*paths):
    """Temporarily zero-fill the files, preserving size and timestamps, to detect any read."""

    def overwrite(path, content):
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        overwrite(path, bytes(len(content)))
    yield
    for path, content in contents.items():
        overwrite(path, content)


def generate_mutations(seed, texts, fragments, count):
    """Yield copies of the texts with a few random substitutions, insertions or deletions."""
    rng = random.Random(seed)
    for _ in range(count):
        text = rng.choice(texts)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randrange(2) :]
            )
        yield text


def make_data_dir(root, **tables):
    """Create a data directory with the given tables, writing all other tables as empty."""
    for name, schema in TABLES.items():
        put(root, f"{name}.parquet", make_arrow_table(tables.get(name, []), schema))
    return str(root)


def read_records(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def records(result):
    """Collect the rows as dicts, using Arrow to avoid time zone conversion."""
    return result.toArrow().to_pylist()


def rows(result, *columns):
    selected_df = result.select(*columns) if columns else result
    return sorted(
        (tuple(row.values()) for row in records(selected_df)), key=_row_sort_key
    )


def values(result, column):
    return [value for (value,) in rows(result, column)]


def _row_sort_key(row):
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(result, expected):
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual_rows = rows(result)
    expected_rows = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_matches_sql(result, sql, data_dir):
    with duckdb.connect() as conn:
        for name in TABLES:
            source = (
                f"read_parquet('{data_dir}/{name}.parquet', hive_partitioning = false)"
            )
            conn.sql(f"CREATE VIEW {name} AS SELECT * FROM {source}")
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())
