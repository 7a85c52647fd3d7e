"""Helpers for missing values, casts and literals.

A value is missing if it is null or NaN. Empty strings, zeros and infinities are not missing.
"""

import json
import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col(_quote_identifier(name))


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def typed_literal(value: object, kind: str) -> Column:
    """Build a single literal of the given type from nested lists and dicts of any size."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parse result, without re-evaluating it at each use.

    Spark inlines a regular column's expression into pushed-down filters, whereas the output of a
    generator is evaluated once.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def is_floating(kind: DataType) -> bool:
    return isinstance(kind, DoubleType | FloatType)


def all_present(df: DataFrame, col_names: Iterable[str]) -> Column:
    """Check that none of the given columns is null or NaN.

    Unlike ``dropna``, this predicate is pushed down to the Parquet scan as ``IsNotNull`` filters.
    """
    schema, conditions = df.schema, []
    for name in col_names:
        conditions.append(f"{_quote_identifier(name)} IS NOT NULL")
        if is_floating(schema[name].dataType):
            conditions.append(f"NOT isnan({_quote_identifier(name)})")
    return F.expr(" AND ".join(conditions) or "true")


def is_missing(df: DataFrame, name: str) -> Column:
    return ~all_present(df, [name])


def is_finite(name: str) -> Column:
    """Check for finite values. Spark orders NaN above infinity, so ``< inf`` excludes both."""
    return (F.col(name) > -math.inf) & (F.col(name) < math.inf)


def nan_to_null(value: Column | str) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-missing values, returning 0.0 if there are none."""
    return F.coalesce(F.sum(nan_to_null(value)), F.lit(0.0))


def array_sum(array_col: Column | str) -> Column:
    """Sum an array's elements as a double, returning null if any element is null."""
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x)


def exact_cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast to the target type, returning null for values it cannot represent exactly."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, IntegralType):
        value = F.regexp_replace(value, r"(?<=[0-9])\.0*\s*\z", "")
    converted = value.try_cast(target_type)
    if not isinstance(source_type, NumericType) or not isinstance(
        target_type, NumericType
    ):
        return converted
    if isinstance(target_type, DoubleType) and not isinstance(
        source_type, LongType | DecimalType
    ):
        return converted
    is_lossless = converted.try_cast(source_type) == value
    if is_floating(source_type) or is_floating(target_type):
        # 2^63 and the maximum BIGINT pass the round-trip check even though they differ by one.
        is_lossless &= value.cast("double") < 2.0**63
    return F.when(is_lossless, converted)
