"""Test the small-file jobs against reference implementations that read one file at a time."""

import io
import math
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.operators.repair import impute_missing_amounts
from meterlake.plans.silver import cleanse_year
from meterlake.queries import fleet as queries
from meterlake.schemas import BIGINT, CORE_COLUMNS, DOUBLE
from meterlake.sources.tables import read_table
from tests.support import (
    NAN,
    assert_rows_equal,
    at,
    make_data_dir,
    make_df,
    with_row_positions,
    to_parquet_bytes,
    to_source_table,
    put,
    read_records,
    rows,
    trip,
    values,
    with_column,
    make_corrupt_parquet,
)

THREE_TRIPS = to_source_table([trip(), trip(extra=NAN), trip()])
FOLDER = "year=2024/month=01/"

# Synthetic files covering corruption and schema drift.
EDGE_CASE_FILES = {
    FOLDER + "plain.parquet": to_parquet_bytes(THREE_TRIPS),
    FOLDER + "no_rows.parquet": to_parquet_bytes(THREE_TRIPS.slice(0, 0)),
    FOLDER + "no_bytes.parquet": b"",
    FOLDER + "cut.parquet": to_parquet_bytes(THREE_TRIPS)[:900],
    FOLDER + "damaged.parquet": make_corrupt_parquet(THREE_TRIPS),
    FOLDER + "lacking.parquet": to_parquet_bytes(THREE_TRIPS.drop_columns("VendorID")),
    FOLDER
    + "groups.parquet": to_parquet_bytes(
        THREE_TRIPS.select(range(18, -1, -1)), row_group_size=1
    ),
    FOLDER
    + "ids.parquet": to_parquet_bytes(
        with_column(THREE_TRIPS, "VendorID", [2.0, 1.5, 2.0**63])
    ),
    FOLDER
    + "nan_id.parquet": to_parquet_bytes(
        with_column(THREE_TRIPS, "VendorID", [NAN, None, -(2.0**63)])
    ),
    FOLDER
    + "tolls.parquet": to_parquet_bytes(
        with_column(THREE_TRIPS, "tolls_amount", [7, 2**53 + 1, 2**60])
    ),
    FOLDER
    + "note.parquet": to_parquet_bytes(
        with_column(THREE_TRIPS, "Note", ["late", "x", None])
    ),
    FOLDER
    + "nulls.parquet": to_parquet_bytes(with_column(THREE_TRIPS, "spare", [None] * 3)),
    FOLDER
    + "tags.parquet": to_parquet_bytes(
        with_column(THREE_TRIPS, "tags", [[1], [], [2, 3]])
    ),
    FOLDER + "upper.PARQUET": to_parquet_bytes(THREE_TRIPS),
    "year=2024/month=x/odd_folder.parquet": to_parquet_bytes(THREE_TRIPS),
    "year=2023/month=01/broken.parquet": b"<html></html>",
}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    files = [
        {"source_key": key, "modified_at": at("2024-02-01"), "file_bytes": content}
        for key, content in EDGE_CASE_FILES.items()
    ]
    return make_data_dir(tmp_path_factory.mktemp("fleet"), bronze_files=files)


def read_bronze_tables(data_dir):
    for file in read_records(data_dir, "bronze_files"):
        try:
            yield file["source_key"], pq.read_table(io.BytesIO(file["file_bytes"]))
        except (pa.ArrowException, OSError):
            yield file["source_key"], None


def is_missing(value):
    return value is None or (isinstance(value, float) and math.isnan(value))


def test_triage_reports_status_of_every_file(spark, data_dir):
    expected = []
    for key, table in read_bronze_tables(data_dir):
        if not (
            key.startswith("year=2024/")
            and "month=" in key
            and key.endswith(".parquet")
        ):
            expected.append((key, "ignored", None, None))
        elif table is None:
            expected.append((key, "unreadable", None, None))
        elif CORE_COLUMNS.keys() - {name.lower() for name in table.column_names}:
            expected.append((key, "missing_columns", None, None))
        else:
            complete_row_count = sum(
                not any(map(is_missing, row.values())) for row in table.to_pylist()
            )
            expected.append((key, "cleansed", table.num_rows, complete_row_count))
    assert_rows_equal(queries.bronze_file_triage(spark, data_dir), expected)


def reference_lossless_cast(value, data_type):
    if value is None or data_type not in (BIGINT, DOUBLE):
        return value
    if data_type == DOUBLE:
        return (
            float(value) if isinstance(value, float) or float(value) == value else None
        )
    fits_bigint = (
        math.isfinite(value) and value == int(value) and -(2**63) <= value < 2**63
    )
    return int(value) if fits_bigint else None


def test_schema_report_counts_each_column_name_and_type(spark, data_dir):
    files_by_column = defaultdict(list)
    for key, table in read_bronze_tables(data_dir):
        for field in [] if table is None else table.schema:
            type_name = str(field.type).partition("[")[0]
            type_name = (
                type_name
                if type_name in ("int32", "int64", "double", "string", "timestamp")
                else "other"
            )
            files_by_column[field.name, type_name].append((key, table.num_rows))
    expected = [
        (
            name,
            type_name,
            name.lower() in CORE_COLUMNS,
            len(files),
            sum(n for _, n in files),
            min(files)[0],
        )
        for (name, type_name), files in files_by_column.items()
    ]
    assert_rows_equal(queries.bronze_schema_report(spark, data_dir), expected)


def test_imputation_rejects_residual_with_wrong_sign_or_not_in_tariff(spark):
    input_trips = [
        trip(airport_fee=None, total_amount=total) for total in (18.75, 19.99, 12.0)
    ]
    input_trips += [
        trip(tip_amount=None, total_amount=total) for total in (19.99, 12.0)
    ]
    repaired_df = impute_missing_amounts(
        make_df(spark, with_row_positions(input_trips))
    )
    assert rows(repaired_df, "row_pos", "airport_fee", "tip_amount") == [
        (0, 1.75, 2.0),
        (1, None, 2.0),
        (2, None, 2.0),
        (3, 0.0, 4.99),
        (4, 0.0, None),
    ]


def test_repair_processes_exactly_the_files_rejected_by_triage(spark, sample_dir):
    triage_df = queries.bronze_file_triage(spark, sample_dir)
    rejected_df = triage_df.filter("status NOT IN ('ignored', 'cleansed')")
    report_df = queries.failed_file_repair(spark, sample_dir)
    assert rows(report_df, "source_key", "failure") == rows(
        rejected_df, "source_key", "status"
    )
    assert report_df.filter("rows_salvaged > 0").count() > 0
