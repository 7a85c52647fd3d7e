"""Completeness filters for the silver and gold layers, with rejection reasons for dropped trips."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.column_names import base_column_name, is_nanos_column
from meterlake.functions.values import all_of, all_present, any_of, is_missing
from meterlake.schemas import LINEAGE_COLUMNS, REQUIRED_COLUMNS


def get_data_columns(trips: DataFrame) -> list[str]:
    """Return all source data columns, including those that no downstream job uses."""
    return [
        name
        for name in trips.columns
        if name not in LINEAGE_COLUMNS and not is_nanos_column(name)
    ]


def is_complete(trips: DataFrame) -> Column:
    """Check that every data column has a value, either in itself or in a typed sibling column."""
    column_groups = defaultdict(list)
    for name in get_data_columns(trips):
        column_groups[base_column_name(name)].append(name)
    standalone_present = all_present(
        trips, [names[0] for names in column_groups.values() if len(names) == 1]
    )
    sibling_groups = (names for names in column_groups.values() if len(names) > 1)
    return all_of(
        [
            standalone_present,
            *(any_of(~is_missing(trips, n) for n in names) for names in sibling_groups),
        ]
    )


def is_usable(trips: DataFrame) -> Column:
    return all_present(trips, REQUIRED_COLUMNS)


def complete_trips(trips: DataFrame) -> DataFrame:
    """Apply the silver filter: keep rows with no missing value in any column.

    Duplicates, refunds, zero distances and out-of-range dates are retained.
    """
    return trips.filter(is_complete(trips))


def usable_trips(trips: DataFrame) -> DataFrame:
    """Keep rows with a fare, a total and a distance, the minimum required for gold."""
    return trips.filter(is_usable(trips))


def find_incomplete_trips(trips: DataFrame) -> DataFrame:
    """Return the rows that ``complete_trips`` drops, with diagnostic columns appended.

    ``missing_columns`` lists the columns with missing values in schema order, ``missing_count``
    counts them, and ``lacks_required`` flags rows that also fail the less strict gold filter.
    """
    name_exprs = (
        F.when(is_missing(trips, name), name) for name in get_data_columns(trips)
    )
    missing_columns = F.array_compact(F.array(*name_exprs))
    return (
        trips.filter(~is_complete(trips))
        .withColumn("_missing", missing_columns)
        .select(
            "*",
            F.array_join("_missing", ",").alias("missing_columns"),
            F.size("_missing").cast("long").alias("missing_count"),
            (~is_usable(trips)).alias("lacks_required"),
        )
        .drop("_missing")
    )
