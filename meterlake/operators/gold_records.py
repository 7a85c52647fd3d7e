"""Parse shipped gold CSV files into typed records and validate each file.

A shipment is a DataFrame of ``batch_id``, ``file_name`` and ``file_bytes``. Spark's CSV reader maps
all files to one header by position and reports no per-file status, so the files are parsed with
string functions instead: each against its own header, in a single pass and without a shuffle.

A large file may arrive as several rows, each a chunk that repeats the header and carries its offset
in ``records_before`` (see ``sources.split_csv``). Chunking doesn't change the records or the status.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from meterlake.functions.lake_keys import target_table
from meterlake.functions.text_forms import split_csv_line, strict_cast
from meterlake.functions.values import any_of, typed_literal
from meterlake.schemas import GOLD_TABLES, STRING, GoldTable

FILE_KEY_COLUMNS = ("batch_id", "file_name")
LOADED = "loaded"
UNKNOWN_FILE = "unknown_file"
INVALID_ROWS = "invalid_rows"
NO_ROWS = "no_rows"


def _get_column_types(tables: Sequence[GoldTable]) -> dict[str, DataType]:
    return {
        name: data_type for table in tables for name, data_type in table.columns.items()
    }


def _with_header_indexes(files: DataFrame, tables: Sequence[GoldTable]) -> DataFrame:
    """Add ``places``, an array with the index of the source header for each table column.

    Headers are matched exactly, and only against the file's target table. If two headers map to the
    same column the last one takes precedence, so the header is searched in reverse.
    """
    mappings = {table.name: table.feeds for table in tables}
    header_map = F.try_element_at(
        typed_literal(mappings, "map<string,map<string,string>>"), "target_table"
    )
    mapped_columns = F.reverse(
        F.transform("header", lambda name: F.try_element_at(header_map, name))
    )
    indexes = F.transform(
        typed_literal(list(_get_column_types(tables)), "array<string>"),
        lambda name: F.size("fed") - F.nullif(F.array_position("fed", name), F.lit(0)),
    )
    return files.withColumn("fed", mapped_columns).withColumn(
        "places", indexes.cast("array<int>")
    )


def _split_into_records(
    files: DataFrame, tables: Sequence[GoldTable], ignore_case: bool
) -> DataFrame:
    """Return one row per record, with its file's ``header`` and ``places`` and raw values in ``texts``.

    Missing and empty cells are null. A file with no records, no target table or invalid UTF-8
    produces a single row with a null ``record_no``.
    """
    text = F.col("file_bytes").cast("string")
    lines = F.col("lines")
    is_readable = F.col("is_utf8") & F.col("target_table").isin(
        [table.name for table in tables]
    )
    record_lines = F.array_remove(F.slice(lines, 2, F.size(lines)), "")
    numbered_lines = F.posexplode_outer(record_lines).alias("index", "line")
    raw_values = F.transform(
        "places", lambda index: F.nullif(F.get("cells", index), F.lit(""))
    )
    file_columns = (*FILE_KEY_COLUMNS, "target_table", "is_utf8", "header", "places")
    if "records_before" not in files.columns:
        files = files.withColumn("records_before", F.lit(0).cast("long"))
    decoded_df = (
        files.withColumn("target_table", target_table("file_name", ignore_case))
        .withColumn("is_utf8", F.is_valid_utf8(text))
        .withColumn("lines", F.when(is_readable, F.split(text, r"\r?\n")))
        .withColumn("header", split_csv_line(F.get(lines, 0)))
    )
    return (
        _with_header_indexes(decoded_df, tables)
        .select(*file_columns, "records_before", numbered_lines)
        .select(
            *file_columns,
            (F.col("records_before") + F.col("index") + 1).alias("record_no"),
            split_csv_line(F.col("line")).alias("cells"),
        )
        .withColumn("texts", raw_values)
        .drop("cells")
    )


def read_records(
    files: DataFrame,
    tables: Sequence[GoldTable] = GOLD_TABLES,
    ignore_case: bool = True,
    allow_non_finite: bool = False,
) -> DataFrame:
    """Parse the files into typed records with the combined columns of all ``tables``.

    Missing columns and empty cells are null; unknown columns and extra cells are dropped.
    ``is_malformed`` flags records with a cell that can't be cast to its column's type. Every file
    produces at least one row, so that ``validate_files`` can report on it.
    """
    columns = _get_column_types(tables)
    raw_values = {name: F.get("texts", index) for index, name in enumerate(columns)}
    typed_values = {
        name: strict_cast(raw_values[name], columns[name], allow_non_finite)
        for name in columns
    }
    is_malformed = any_of(
        F.col(name).isNull() & raw_values[name].isNotNull() for name in columns
    )
    return (
        _split_into_records(files, tables, ignore_case)
        .withColumns(typed_values)
        .withColumn("is_malformed", is_malformed)
        .drop("header", "places", "texts")
    )


def validate_files(records: DataFrame) -> DataFrame:
    """Return one row per file, with its ``status`` and the number of records it would load."""
    status = (
        F.when(F.col("target_table").isNull(), UNKNOWN_FILE)
        .when(~F.col("is_utf8") | F.col("is_malformed"), INVALID_ROWS)
        .when(F.col("records") == 0, NO_ROWS)
        .otherwise(LOADED)
    )
    loaded_records = F.when(F.col("status") == LOADED, F.col("records")).otherwise(0)
    return (
        records.groupBy(*FILE_KEY_COLUMNS, "target_table")
        .agg(
            F.count("record_no").alias("records"),
            F.bool_or("is_malformed").alias("is_malformed"),
            F.bool_and("is_utf8").alias("is_utf8"),
        )
        .withColumn("status", status)
        .select(
            *FILE_KEY_COLUMNS,
            "target_table",
            "status",
            loaded_records.alias("row_count"),
            "is_utf8",
        )
    )


def valid_records(
    records: DataFrame, file_statuses: DataFrame, table: GoldTable
) -> DataFrame:
    """Return a table's records, with lineage columns, from the files that passed validation."""
    is_target_table = F.col("target_table") == table.name
    rejected_files_df = file_statuses.filter(
        is_target_table & (F.col("status") == INVALID_ROWS)
    )
    return (
        records.filter(is_target_table & F.col("record_no").isNotNull())
        .join(rejected_files_df, list(FILE_KEY_COLUMNS), "left_anti")
        .select(*table.columns, *FILE_KEY_COLUMNS, "record_no")
    )


def find_rejected_cells(files: DataFrame) -> DataFrame:
    """Return every cell that can't be cast to its column's type, with its location and raw text."""

    def build_cast_error(index: int, data_type: DataType) -> Column:
        text = F.get("texts", index)
        cell = F.struct(
            F.get("header", F.get("places", index)).alias("header_name"),
            F.lit(data_type.simpleString().upper()).alias("expected_type"),
            text.alias("cell_text"),
        )
        return F.when(text.isNotNull() & strict_cast(text, data_type).isNull(), cell)

    types = enumerate(_get_column_types(GOLD_TABLES).values())
    errors = F.array(
        *(
            build_cast_error(i, data_type)
            for i, data_type in types
            if data_type != STRING
        )
    )
    records = _split_into_records(files, GOLD_TABLES, ignore_case=True)
    return records.select(
        *FILE_KEY_COLUMNS, "record_no", F.inline(F.array_compact(errors))
    )
