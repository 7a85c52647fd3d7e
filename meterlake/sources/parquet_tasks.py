"""PyArrow functions that run inside Spark tasks to inspect and decode individual Parquet files.

Spark's reader can neither report which file is corrupt nor read a file stored in a binary column.
This module is pickled by value, so the library does not need to be installed on executors.
"""

import sys
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql.types import DataType

from meterlake.functions import column_names
from meterlake.sources import stored_types

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, pa.Array]

_READ_ERRORS = (pa.ArrowException, OSError, UnicodeDecodeError)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_FOOTER_FIELDS = [
    ("row_count", pa.int64()),
    ("layout", pa.binary()),
    ("source_key", pa.string()),
    ("mixes_sources", pa.bool_()),
    ("error", pa.string()),
]
FOOTER_SCHEMA = pa.schema([("key", pa.string()), *_FOOTER_FIELDS])
PROBE_SCHEMA = pa.schema(
    [
        ("key", pa.string()),
        ("folder", pa.string()),
        ("size", pa.int64()),
        *_FOOTER_FIELDS,
    ]
)

# Flags rows with no null or NaN in any column of their source file.
IS_COMPLETE = column_names.internal("is_complete")

_STORED_COLUMN_TYPE = pa.struct(
    [("column_name", pa.string()), ("stored_type", pa.string())]
)
_TYPED_COLUMN_TYPE = pa.struct([("name", pa.string()), ("json_type", pa.string())])
CONTENTS_SCHEMA = pa.schema(
    [
        ("source_key", pa.string()),
        ("error", pa.string()),
        ("row_count", pa.int64()),
        ("complete_rows", pa.int64()),
        ("columns", pa.list_(_STORED_COLUMN_TYPE)),
        ("siblings", pa.list_(_TYPED_COLUMN_TYPE)),
    ]
)


def resolve_arrow_file_system(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    scheme, location = root.split(":", 1)
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), location
    authority = urlsplit(root).netloc
    file_system, base_path = pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return file_system, base_path.rstrip("/") + location.removeprefix(f"//{authority}")


def _open_parquet(source: pa.NativeFile) -> pq.ParquetFile:
    return pq.ParquetFile(source, coerce_int96_timestamp_unit="us")


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    """Strip Arrow encoding variants that do not affect the values, such as dictionary encoding."""
    if pa.types.is_dictionary(dtype):
        return _normalize_type(dtype.value_type)
    return pa.string() if dtype in (pa.large_string(), pa.string_view()) else dtype


def _infer_source_key(file: pq.ParquetFile) -> dict[str, object]:
    """Infer a file's ``source_key`` from its row group statistics, if it has that column.

    The file is flagged as ``mixes_sources`` unless the statistics prove all rows share one key.
    """
    column_paths = [column.path for column in file.schema]
    if "source_key" not in column_paths or not file.metadata.num_rows:
        return {}
    bounds = set()
    for row_group in map(file.metadata.row_group, range(file.num_row_groups)):
        stats = row_group.column(column_paths.index("source_key")).statistics
        try:
            has_usable_stats = (
                stats is not None and stats.has_min_max and stats.null_count == 0
            )
            bounds |= {stats.min, stats.max} if has_usable_stats else {None}
        except (*_READ_ERRORS, ValueError, OverflowError):
            bounds.add(None)
    key, *other_keys = bounds
    return (
        {"source_key": key}
        if isinstance(key, str) and not other_keys
        else {"mixes_sources": True}
    )


def _read_footer(source: pa.NativeFile) -> dict[str, object]:
    try:
        file = _open_parquet(source)
        fields = sorted(file.schema_arrow, key=lambda field: field.name)
    except _READ_ERRORS as error:
        return {"error": str(error)}
    schema = pa.schema([(field.name, _normalize_type(field.type)) for field in fields])
    footer = {
        "layout": schema.serialize().to_pybytes(),
        "row_count": file.metadata.num_rows,
    }
    return footer | _infer_source_key(file)


def parse_footer(footer_bytes: bytes) -> dict[str, object]:
    """Parse a footer into a serialised schema (``layout``), ``row_count`` and source, or an ``error``."""
    return _read_footer(pa.BufferReader(footer_bytes))


def parse_tails(batches: Batches) -> Batches:
    for batch in batches:
        footers = [
            {"key": f["key"]} | parse_footer(f["tail"]) for f in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(footers, FOOTER_SCHEMA)


def peek_footers(root: str, batches: Batches) -> Batches:
    """Add footer metadata for each file that Arrow finds under ``root`` with its listed size.

    After the first storage error, the task makes no further requests.
    """
    try:
        file_system, base_path = resolve_arrow_file_system(root)
    except _READ_ERRORS:
        file_system = None
    for batch in batches:
        files = batch.to_pylist()
        try:
            for file in files if file_system else ():
                with file_system.open_input_file(
                    f"{base_path}/{file['key']}".rstrip("/")
                ) as source:
                    file |= (
                        _read_footer(source) if source.size() == file["size"] else {}
                    )
        except _READ_ERRORS:
            file_system = None
        yield pa.RecordBatch.from_pylist(files, PROBE_SCHEMA)


def _decode_files(
    batch: pa.RecordBatch, should_read: Callable[[set[str]], bool] = lambda names: True
) -> Iterator[tuple[str, pa.Table | None, str | None]]:
    """Yield each file's key with either its decoded table or its read error.

    Files whose lower-case column names fail ``should_read`` are skipped after reading the footer.
    """
    for key, content in zip(batch["source_key"].to_pylist(), batch["file_bytes"]):
        try:
            file = _open_parquet(pa.BufferReader(content.as_buffer()))
            if not should_read({name.lower() for name in file.schema_arrow.names}):
                continue
            table = file.read(use_threads=False)
        except _READ_ERRORS as error:
            yield key, None, str(error)
        else:
            yield key, table, None


def _stored_type_name(dtype: pa.DataType) -> str:
    dtype = _normalize_type(dtype)
    if pa.types.is_timestamp(dtype):
        return "timestamp"
    return (
        str(dtype)
        if dtype in (pa.int32(), pa.int64(), pa.float64(), pa.string())
        else "other"
    )


def _iter_typed_columns(table: pa.Table) -> Iterator[tuple[str, DataType, pa.Array]]:
    """Yield the typed name, Spark type and values of each lake column derived from a file."""
    names = column_names.resolve_column_names(
        [name.lower() for name in table.column_names]
    )
    for name, chunks in zip(names, table.columns):
        stored_values = chunks.combine_chunks()
        lake_columns = {name: stored_types.to_lake_values(stored_values)}
        if stored_types.has_nanos(stored_values.type):
            lake_columns[column_names.nanos_column_name(name)] = (
                stored_types.extract_nanos(stored_values)
            )
        for base_name, values in lake_columns.items():
            dtype = stored_types.to_lake_type(values.type)
            yield column_names.typed_column_name(base_name, dtype), dtype, values


def columns_by_typed_name(table: pa.Table) -> Columns:
    return {name: values for name, _, values in _iter_typed_columns(table)}


def columns_by_lower_case_name(table: pa.Table) -> Columns:
    named_columns = zip(table.column_names, table.columns)
    return {name.lower(): chunks.combine_chunks() for name, chunks in named_columns}


def describe_contents(batches: Batches) -> Batches:
    """Summarise each file in one row. Files are fully decoded, as a valid footer can hide corrupt data."""
    for batch in batches:
        summaries = []
        for key, table, error in _decode_files(batch):
            row = {"source_key": key, "error": error}
            if table is not None:
                row["row_count"] = table.num_rows
                row["complete_rows"] = _complete_row_mask(table).true_count
                row["columns"] = [
                    (field.name, _stored_type_name(field.type))
                    for field in table.schema
                ]
                row["siblings"] = [
                    (name, dtype.json())
                    for name, dtype, _ in _iter_typed_columns(table)
                ]
            summaries.append(row)
        yield pa.RecordBatch.from_pylist(summaries, CONTENTS_SCHEMA)


def _cast_lossless(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast to the target type, returning null for values it cannot represent exactly."""
    source_type = values.type
    if source_type == target_type:
        return values
    if pa.types.is_nested(target_type) or all(
        map(pa.types.is_timestamp, (source_type, target_type))
    ):
        return values.cast(target_type, safe=False)
    if _is_numeric(source_type) and _is_numeric(target_type):
        converted = values.cast(target_type, safe=False)
        if pa.types.is_floating(source_type) and pa.types.is_floating(target_type):
            return converted
        is_exact = pc.equal(converted.cast(source_type, safe=False), values)
        # 2^63 and the maximum int64 pass the round-trip check even though they differ by one.
        in_range = pc.less(values.cast(pa.float64(), safe=False), 2.0**63)
        return pc.if_else(
            pc.and_(is_exact, in_range), converted, pa.scalar(None, target_type)
        )
    try:
        return values.cast(target_type)
    except pa.ArrowException:
        return pa.array(
            [_cast_scalar(value, target_type) for value in values], target_type
        )


def _is_numeric(dtype: pa.DataType) -> bool:
    return pa.types.is_integer(dtype) or dtype in (pa.float32(), pa.float64())


def _cast_scalar(value: pa.Scalar, target_type: pa.DataType) -> object:
    try:
        return value.cast(target_type).as_py()
    except pa.ArrowException:
        return (
            str(value.as_py())
            if pa.types.is_string(target_type) and value.is_valid
            else None
        )


def _complete_row_mask(table: pa.Table) -> pa.Array:
    has_missing = pa.repeat(False, table.num_rows)
    for values in table.columns:
        if values.null_count or pa.types.is_floating(values.type):
            has_missing = pc.or_(
                has_missing, values.combine_chunks().is_null(nan_is_null=True)
            )
    return pc.invert(has_missing)


def _build_record_batch(
    key: str,
    table: pa.Table,
    file_columns: Columns,
    target_types: dict[str, pa.DataType],
) -> pa.RecordBatch:
    num_rows = table.num_rows
    arrays = {
        "source_key": pa.repeat(key, num_rows),
        "row_pos": pa.array(range(num_rows), pa.int64()),
    }
    for name, dtype in target_types.items():
        arrays[name] = (
            _cast_lossless(file_columns[name], dtype)
            if name in file_columns
            else pa.nulls(num_rows, dtype)
        )
    return pa.record_batch(arrays | {IS_COMPLETE: _complete_row_mask(table)})


def unpack_rows(
    target_types: dict[str, pa.DataType],
    get_columns: Callable[[pa.Table], Columns],
    required_columns: set[str],
    skip_if_present: set[str],
    batches: Batches,
) -> Batches:
    """Yield the rows of each readable file, matching ``get_columns`` output to ``target_types`` by name.

    A file is read only if it has all ``required_columns`` and, when ``skip_if_present`` is not empty,
    lacks at least one of those columns. ``IS_COMPLETE`` is appended as the last column.
    """

    def should_read(names: set[str]) -> bool:
        return required_columns <= names and not (
            skip_if_present and skip_if_present <= names
        )

    for batch in batches:
        for key, table, _ in _decode_files(batch, should_read):
            if table is not None and table.num_rows:
                yield _build_record_batch(key, table, get_columns(table), target_types)
