"""Strict parsing of CSV cells, numbers, dates and timestamps.

Spark's casts accept whitespace, partial dates and tokens such as ``inf``. The warehouse and the
feed do not, so values are validated against the expected format and become null on a mismatch.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    LongType(): r"[+-]?[0-9]++",
    DoubleType(): r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}",
}
_NON_FINITE = r"-?Infinity|NaN"

# Possessive quantifiers prevent recursion in Java's regex engine, regardless of cell length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf',("{_QUOTED_TEXT}"?[^,]*+|[^,]*+)'
_QUOTED_CELL = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'


def strict_cast(
    text: Column, data_type: DataType, allow_non_finite: bool = False
) -> Column:
    """Cast a string, returning null unless it matches the type's exact format and is in range."""
    if data_type == StringType():
        return text
    pattern = _TYPE_PATTERNS[data_type]
    if allow_non_finite and data_type == DoubleType():
        pattern += "|" + _NON_FINITE
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted cells. An unclosed quote runs to the end of the line."""
    raw_cells = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CELL), 1)
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    """Remove CSV quoting from a cell, keeping any text after the closing quote."""
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    trailing_text = F.regexp_extract(cell, _QUOTED_CELL, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, trailing_text)).otherwise(
        cell
    )
