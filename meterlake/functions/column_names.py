"""Naming rules that prevent column name collisions in the lake.

When files store a column in types with no lossless common type, its values are split across
*typed columns*, one per type: ``meter_ref``, ``meter_ref__as_double``, ``meter_ref__as_string``.
They share the *base name* ``meter_ref``, and a row has a value in at most one of them.

A nanosecond-precision timestamp keeps its last three digits in ``<name>__nanos``. Names ending in
``__lake`` are reserved for internal use. A source column whose name could be mistaken for one of
these, a typed column or a lineage column is escaped by appending ``__data``.

This module has no imports from the library and is pickled by value with the tasks that use it.
"""

import re
import sys
import zlib
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql.types import AtomicType, DataType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPE_SUFFIX = r"__as_[a-z0-9]+(?:_[a-z0-9]+)*"
_NANOS_SUFFIX = "__nanos"
_RESERVED_NAME_PATTERN = (
    rf"(?s)source_key|row_pos|.*(?:{_TYPE_SUFFIX}|{_NANOS_SUFFIX}|__lake|__data)"
)


def internal(name: str) -> str:
    """Return an internal column name that cannot collide with a source column."""
    return f"{name}__lake"


def escape_name(name: str) -> str:
    """Escape a source column name that is reserved or already in use."""
    return f"{name}__data"


def nanos_column_name(name: str) -> str:
    """Return the name of the column that holds a timestamp's sub-microsecond digits."""
    return name + _NANOS_SUFFIX


def is_nanos_column(name: str) -> bool:
    return name.endswith(_NANOS_SUFFIX)


def typed_column_name(name: str, data_type: DataType) -> str:
    """Return the name of the typed column for a base name and data type."""
    type_name = data_type.simpleString()
    if not isinstance(data_type, AtomicType):
        type_name = f"{data_type.typeName()} {zlib.crc32(type_name.encode()):08x}"
    return f"{name}__as_{'_'.join(re.findall('[a-z0-9]+', type_name))}"


def base_column_name(name: str) -> str:
    """Return the lowercase column name without its type suffix."""
    return re.sub(rf"{_TYPE_SUFFIX}\Z", "", name.lower())


def resolve_column_names(names: Sequence[str]) -> list[str]:
    """Map a source file's column names to their names in the lake.

    If names differ only in case, the last one is kept and the others are escaped.
    """
    resolved, seen = [], set()
    for name in reversed(names):
        name = (
            escape_name(name)
            if re.fullmatch(_RESERVED_NAME_PATTERN, name.lower())
            else name
        )
        while name.lower() in seen:
            name = escape_name(name)
        seen.add(name.lower())
        resolved.append(name)
    return resolved[::-1]
