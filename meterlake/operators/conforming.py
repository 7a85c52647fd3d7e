"""Lossless schema merging for trip files that store the same column in different types.

Integers widen to BIGINT, floats to DOUBLE, and decimals to a common decimal type. No other types
are merged: a double cannot represent every long, and casting to string would lose the type. Such
values go to a typed sibling column (see ``functions.column_names``), so a value's target type
depends only on its own source file.

The standard trip columns have fixed types, and values are cast only if the cast is lossless. Other
values, such as 1.5 passengers or a timestamp of ``n/a``, become null in the standard column and
are preserved in a sibling column.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    NullType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from meterlake.functions.column_names import (
    base_column_name,
    nanos_column_name,
    typed_column_name,
)
from meterlake.functions.dates import extract_nanos
from meterlake.functions.values import (
    any_of,
    column,
    exact_cast,
    is_floating,
    nan_to_null,
)
from meterlake.runtime import create_metadata_df
from meterlake.schemas import (
    BIGINT,
    BINARY,
    DOUBLE,
    LINEAGE_COLUMNS,
    REJECTED_VALUES_SCHEMA,
    STRING,
    TIMESTAMP,
    TRIP_COLUMNS,
    TRIPS_SCHEMA,
)

_MAX_DECIMAL_PRECISION = 38

# Rejection reasons for values that cannot be cast to their column's standard type.
INEXACT = "inexact"
UNREADABLE_TEXT = "unreadable_text"
WRONG_TYPE = "wrong_type"

TargetFields = Mapping[tuple[str, DataType], StructField]


def find_common_type(left: DataType, right: DataType) -> DataType | None:
    """Return a type in the same type family that both inputs widen to losslessly, or None."""
    dtypes = (left, right)
    if all(isinstance(dtype, IntegralType) for dtype in dtypes):
        return BIGINT
    if all(map(is_floating, dtypes)):
        return DOUBLE
    if all(isinstance(dtype, DecimalType) for dtype in dtypes):
        scale = max(dtype.scale for dtype in dtypes)
        precision = scale + max(dtype.precision - dtype.scale for dtype in dtypes)
        return (
            DecimalType(precision, scale)
            if precision <= _MAX_DECIMAL_PRECISION
            else None
        )
    return left if left == right else None


def can_convert(source_type: DataType, target_type: DataType) -> bool:
    """Return whether at least some values of the source type can be cast to the standard type."""
    compatible_types = (
        TimestampNTZType | DateType if target_type == TIMESTAMP else NumericType
    )
    return target_type == STRING or isinstance(
        source_type, compatible_types | StringType | NullType
    )


def _always_converts(source_type: DataType, target_type: DataType) -> bool:
    if target_type == DOUBLE and isinstance(source_type, IntegralType):
        return source_type != BIGINT
    return (
        target_type in (STRING, find_common_type(source_type, target_type))
        or source_type == NullType()
    )


def _resolve_target_fields(fields: Iterable[StructField]) -> TargetFields:
    """Map each non-standard column's base name and source type to a field in the merged schema.

    The type that sorts first alphabetically keeps the base column name.
    """
    types_by_name = defaultdict(set)
    for field in fields:
        types_by_name[base_column_name(field.name)].add(field.dataType)
    target_fields = {}
    for name in types_by_name.keys() - TRIP_COLUMNS.keys():
        type_groups, source_types = {}, types_by_name[name] - {NullType()} or {STRING}
        for dtype in sorted(source_types, key=lambda dtype: dtype.simpleString()):
            group_type = next(
                (t for t in type_groups if find_common_type(t, dtype) is not None),
                dtype,
            )
            type_groups[find_common_type(group_type, dtype)] = [
                *type_groups.pop(group_type, []),
                dtype,
            ]
        for index, (widened_type, dtypes) in enumerate(type_groups.items()):
            target = StructField(
                typed_column_name(name, widened_type) if index else name, widened_type
            )
            target_fields |= {(name, dtype): target for dtype in dtypes}
            target_fields.setdefault((name, NullType()), target)
    return target_fields


def _conform_schema(df: DataFrame, target_fields: TargetFields) -> DataFrame:
    exprs_by_name = defaultdict(list)
    for field in df.schema:
        name, source_type, value = (
            base_column_name(field.name),
            field.dataType,
            column(field.name),
        )
        if name not in TRIP_COLUMNS:
            target = target_fields[name, source_type]
            exprs_by_name[target.name].append(
                value if source_type == target.dataType else value.cast(target.dataType)
            )
            continue
        target_type = TRIP_COLUMNS[name]
        null_value = F.lit(None)
        converted = (
            exact_cast(value, source_type, target_type)
            if can_convert(source_type, target_type)
            else null_value
        )
        exprs_by_name[name].append(converted)
        if (source_type, target_type) == (STRING, TIMESTAMP):
            exprs_by_name[nanos_column_name(name)].append(
                F.when(converted.isNotNull(), extract_nanos(value))
            )
        if not _always_converts(source_type, target_type):
            widened_type = find_common_type(source_type, source_type)
            fallback = (
                nan_to_null(value.cast(widened_type))
                if widened_type == DOUBLE
                else value.cast(widened_type)
            )
            exprs_by_name[typed_column_name(name, widened_type)].append(
                F.when(converted.isNull(), fallback)
            )
    return df.select(
        *(
            (F.coalesce(*exprs) if exprs[1:] else exprs[0]).alias(name)
            for name, exprs in exprs_by_name.items()
        )
    )


def union_trips(spark: SparkSession, dfs: Sequence[DataFrame]) -> DataFrame:
    """Union trip DataFrames under a merged schema with lowercase column names.

    Lineage columns come first, then the standard trip columns, then the rest sorted by name.
    Missing columns are filled with null. Unioning the results again changes no values, so silver
    files can be written and merged in any grouping.
    """
    target_fields = _resolve_target_fields(field for df in dfs for field in df.schema)
    union_df = create_metadata_df(spark, [], TRIPS_SCHEMA)
    for df in dfs:
        union_df = union_df.unionByName(
            _conform_schema(df, target_fields), allowMissingColumns=True
        )
    extra_columns = union_df.columns[len(TRIPS_SCHEMA) :]
    if extra_columns == sorted(extra_columns):
        return union_df
    return union_df.select(*TRIPS_SCHEMA.names, *map(column, sorted(extra_columns)))


def get_typed_sibling(trips: DataFrame, name: str, dtype: DataType) -> Column:
    """Return the column with the given base name and type, or a typed null if there is none."""
    matches = [
        f.name
        for f in trips.schema
        if base_column_name(f.name) == name and f.dataType == dtype
    ]
    return column(matches[0]) if matches else F.lit(None).cast(dtype)


def get_unconverted_columns(trips: DataFrame) -> list[StructField]:
    """Return the typed siblings of standard columns, which are null where the cast succeeded."""
    extra_fields = (field for field in trips.schema if field.name not in TRIP_COLUMNS)
    return [
        field for field in extra_fields if base_column_name(field.name) in TRIP_COLUMNS
    ]


def _build_rejection_struct(field: StructField) -> Column:
    name = base_column_name(field.name)
    source_type = field.dataType
    value = column(field.name)
    if not isinstance(source_type, AtomicType):
        raw_value = F.to_json(value)
    else:
        raw_value = F.hex(value) if source_type == BINARY else value.cast(STRING)
    if not can_convert(source_type, TRIP_COLUMNS[name]):
        reason = WRONG_TYPE
    else:
        reason = UNREADABLE_TEXT if source_type == STRING else INEXACT
    details = {
        "column_name": F.lit(name),
        "raw_value": raw_value,
        "stored_type": F.lit(source_type.simpleString()),
        "wanted_type": F.lit(TRIP_COLUMNS[name].simpleString()),
        "reason": F.lit(reason),
    }
    return F.when(
        value.isNotNull(), F.struct(*(v.alias(label) for label, v in details.items()))
    )


def find_rejected_values(trips: DataFrame) -> DataFrame:
    """Return one row per failed cast in conformed trips, with its lineage, raw value and reason.

    The only data columns read are the siblings, and Parquet skips row groups where all are null.
    """
    fields = get_unconverted_columns(trips)
    if not fields:
        return create_metadata_df(trips.sparkSession, [], REJECTED_VALUES_SCHEMA)
    affected_df = trips.filter(
        any_of(column(field.name).isNotNull() for field in fields)
    )
    return affected_df.select(
        *LINEAGE_COLUMNS,
        F.inline(F.array_compact(F.array(*map(_build_rejection_struct, fields))))
    )
