"""Map Parquet types to lake types, including types that Spark does not support.

The same rules apply to Spark's reader and the tasks that decode packed files, at any nesting depth:

* Unsigned integers are widened, half floats become floats, and durations become unit counts.
* JSON is stored as a string, and UUIDs as 16 bytes.
* Times of day and decimals with precision above 38 become strings, with no loss of precision.
* Timestamps are timezone-naive. Nanosecond columns are truncated to microseconds, with the remainder
  in a separate column. That is not possible inside a list, map or struct, so those become strings.

This module imports nothing from the library and is pickled by value with the tasks that use it.
"""

import sys
from collections.abc import Callable
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import from_arrow_type

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MICROSECONDS = pa.timestamp("us")


def has_nanos(kind: pa.DataType) -> bool:
    return pa.types.is_timestamp(kind) and kind.unit == "ns"


def _is_wide_decimal(kind: pa.DataType) -> bool:
    return pa.types.is_decimal(kind) and kind.precision > 38


def _map_leaf_types(
    kind: pa.DataType, transform: Callable[[pa.DataType], pa.DataType]
) -> pa.DataType:
    """Apply ``transform`` to each leaf type, normalising dictionary, extension and list encodings."""
    if pa.types.is_dictionary(kind):
        return _map_leaf_types(kind.value_type, transform)
    if isinstance(kind, pa.BaseExtensionType):
        return _map_leaf_types(kind.storage_type, transform)
    if pa.types.is_struct(kind):
        return pa.struct(
            [(field.name, _map_leaf_types(field.type, transform)) for field in kind]
        )
    if pa.types.is_map(kind):
        return pa.map_(
            _map_leaf_types(kind.key_type, transform),
            _map_leaf_types(kind.item_type, transform),
        )
    return (
        pa.list_(_map_leaf_types(kind.value_type, transform))
        if kind.num_fields
        else transform(kind)
    )


def _to_lake_leaf_type(kind: pa.DataType) -> pa.DataType:
    if pa.types.is_time(kind) or has_nanos(kind) or _is_wide_decimal(kind):
        return pa.string()
    if pa.types.is_timestamp(kind):
        return _MICROSECONDS
    if pa.types.is_unsigned_integer(kind) or pa.types.is_duration(kind):
        return pa.decimal128(20) if kind == pa.uint64() else pa.int64()
    if pa.types.is_decimal(kind):
        return pa.decimal128(kind.precision, kind.scale)
    if pa.types.is_fixed_size_binary(kind) or kind in (
        pa.large_binary(),
        pa.binary_view(),
    ):
        return pa.binary()
    if kind in (pa.large_string(), pa.string_view()):
        return pa.string()
    return pa.float32() if kind == pa.float16() else kind


def _physical_type(kind: pa.DataType) -> pa.DataType | None:
    """Return the physical type Spark reads for a logical type it cannot interpret, otherwise None."""
    if pa.types.is_time(kind) or has_nanos(kind):
        return pa.int32() if kind.bit_width == 32 else pa.int64()
    if kind == pa.float16():
        return pa.binary(2)
    return pa.binary() if _is_wide_decimal(kind) else None


def _to_lake_arrow_type(kind: pa.DataType) -> pa.DataType:
    return (
        _MICROSECONDS if has_nanos(kind) else _map_leaf_types(kind, _to_lake_leaf_type)
    )


def _to_scan_arrow_type(kind: pa.DataType) -> pa.DataType:
    def to_scan_leaf_type(leaf: pa.DataType) -> pa.DataType:
        if _is_wide_decimal(leaf) and leaf != kind:
            raise TypeError("A nested decimal has over 38 digits.")
        return _physical_type(leaf) or _to_lake_leaf_type(leaf)

    return _map_leaf_types(kind, to_scan_leaf_type)


def _strip_timezone(kind: pa.DataType) -> pa.DataType:
    return pa.timestamp(kind.unit) if pa.types.is_timestamp(kind) else kind


def to_lake_type(kind: pa.DataType) -> DataType:
    """Return the Spark type that a stored column has in the lake."""
    return from_arrow_type(_to_lake_arrow_type(kind), prefer_timestamp_ntz=True)


def to_scan_type(kind: pa.DataType) -> DataType:
    """Return the type Spark can read a stored column as, or raise ``TypeError`` if there is none."""
    return from_arrow_type(_to_scan_arrow_type(kind), prefer_timestamp_ntz=True)


def extract_nanos(timestamps: pa.Array) -> pa.Array:
    """Return each timestamp's sub-microsecond remainder in nanoseconds, or null where it is zero."""
    epoch_nanos = timestamps.view(pa.int64())
    remainder = pc.subtract(
        epoch_nanos, pc.multiply(pc.divide(epoch_nanos, 1000), 1000)
    )
    remainder = pc.if_else(pc.less(remainder, 0), pc.add(remainder, 1000), remainder)
    return pc.if_else(pc.equal(remainder, 0), None, remainder)


def to_lake_values(values: pa.Array) -> pa.Array:
    """Convert a stored column to its lake type (see :func:`to_lake_type`)."""
    if has_nanos(values.type):
        floored_nanos = pc.subtract(
            values.view(pa.int64()), extract_nanos(values).fill_null(0)
        )
        return pc.divide(floored_nanos, 1000).view(_MICROSECONDS)
    if (lake_type := _to_lake_arrow_type(values.type)) == values.type:
        return values
    return values.cast(_map_leaf_types(values.type, _strip_timezone)).cast(lake_type)


def decode_scanned_values(kind: pa.DataType, values: pa.Array) -> pa.Array:
    """Decode a column Spark read with :func:`to_scan_type`, then apply :func:`to_lake_values`."""

    def decode_decimal(raw_bytes: bytes | None) -> Decimal | None:
        return raw_bytes and Decimal(
            f"{int.from_bytes(raw_bytes, 'big', signed=True)}E{-kind.scale}"
        )

    def to_logical_type(leaf: pa.DataType) -> pa.DataType:
        return leaf if _physical_type(leaf) else _to_lake_leaf_type(leaf)

    if _is_wide_decimal(kind):
        return to_lake_values(pa.array(map(decode_decimal, values.to_pylist()), kind))
    return to_lake_values(
        values.cast(_to_scan_arrow_type(kind)).view(
            _map_leaf_types(kind, to_logical_type)
        )
    )
