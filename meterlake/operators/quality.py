"""Data quality reports on the trip files and on the data that cleansing drops."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import dates, lake_keys
from meterlake.functions.values import (
    all_of,
    any_of,
    column,
    is_finite,
    is_missing,
    sum_or_zero,
)
from meterlake.operators.cleansing import get_data_columns, is_complete, is_usable
from meterlake.schemas import CHARGE_COLUMNS, DROPOFF_TIME_COLUMN, PICKUP_TIME_COLUMN

AMOUNT_TOLERANCE = 0.005

_FILLED, _NULL, _NAN = range(3)


def reconcile_layers(trips: DataFrame) -> DataFrame:
    """Reconcile row counts and revenue between bronze and silver for each file."""
    is_retained = F.col("kept")
    total = F.col("total_amount")
    flagged_df = trips.select(
        "source_key",
        total,
        is_complete(trips).alias("kept"),
        is_usable(trips).alias("usable"),
    )
    return flagged_df.groupBy("source_key").agg(
        F.count("*").alias("bronze_rows"),
        F.count_if("usable").alias("usable_rows"),
        F.count_if(is_retained).alias("silver_rows"),
        sum_or_zero(total).alias("bronze_revenue"),
        sum_or_zero(F.when(is_retained, total)).alias("silver_revenue"),
        sum_or_zero(F.when(~is_retained, total)).alias("lost_revenue"),
        (F.count_if(is_retained) / F.count("*")).alias("kept_share"),
    )


def profile_missing_values(trips: DataFrame) -> DataFrame:
    """Per file and column, count nulls, NaNs and rows dropped solely because of that column.

    Rows are first aggregated by their missing-value pattern, which has low cardinality. Only the
    patterns are then exploded by column.
    """
    data_columns = get_data_columns(trips)
    missing_codes = [
        F.when(column(name).isNull(), _NULL)
        .when(is_missing(trips, name), _NAN)
        .otherwise(_FILLED)
        for name in data_columns
    ]
    patterns_df = trips.groupBy(
        "source_key", F.array(*missing_codes).alias("gaps")
    ).count()
    has_one_missing = F.size(F.array_remove("gaps", _FILLED)) == 1
    exploded_df = patterns_df.select(
        "source_key",
        "count",
        has_one_missing.alias("one_gap"),
        F.posexplode("gaps").alias("place", "gap"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return exploded_df.groupBy(
        "source_key", F.get(F.lit(data_columns), "place").alias("column_name")
    ).agg(
        F.sum("count").alias("file_rows"),
        count_rows_where(F.col("gap") == _NULL).alias("null_rows"),
        count_rows_where(F.col("gap") == _NAN).alias("nan_rows"),
        count_rows_where(F.col("one_gap") & (F.col("gap") != _FILLED)).alias(
            "sole_cause_rows"
        ),
    )


def summarise_late_trips(trips: DataFrame) -> DataFrame:
    """Summarise trips per file and pickup month, with the offset from the file's partition month.

    ``months_late`` is positive for late-arriving trips, negative for future-dated trips,
    and null if the pickup time or the file's month is unknown.
    """
    totals_df = trips.groupBy(
        "source_key",
        dates.year(PICKUP_TIME_COLUMN).alias("pickup_year"),
        dates.month(PICKUP_TIME_COLUMN).alias("pickup_month"),
    ).agg(
        F.count("*").alias("trips"), sum_or_zero("total_amount").alias("total_revenue")
    )
    file_month = dates.month_index(
        lake_keys.folder_year("source_key").cast("long"),
        lake_keys.folder_month("source_key").cast("long"),
    )
    return totals_df.select(
        "source_key",
        "pickup_year",
        "pickup_month",
        (file_month - dates.month_index("pickup_year", "pickup_month")).alias(
            "months_late"
        ),
        "trips",
        "total_revenue",
    )


def check_total_amounts(
    trips: DataFrame, tolerance: float = AMOUNT_TOLERANCE
) -> DataFrame:
    """Per vendor and month, count the trips whose total is over or under the sum of their charges."""
    charges_sum = reduce(operator.add, map(F.col, CHARGE_COLUMNS))
    difference = F.col("gap")
    return (
        trips.filter(all_of(map(is_finite, (*CHARGE_COLUMNS, "total_amount"))))
        .withColumn("gap", F.col("total_amount") - charges_sum)
        .groupBy(
            "vendorid", dates.year(PICKUP_TIME_COLUMN), dates.month(PICKUP_TIME_COLUMN)
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(difference > tolerance).alias("trips_over"),
            F.count_if(difference < -tolerance).alias("trips_under"),
            sum_or_zero(F.when(F.abs(difference) > tolerance, F.abs(difference))).alias(
                "absolute_gap"
            ),
        )
    )


def summarise_implausible_trips(
    trips: DataFrame, max_miles: float = 500.0, max_miles_per_hour: float = 100.0
) -> DataFrame:
    """Per pickup month, count the trips that fail each distance, duration and speed check.

    Cleansing doesn't filter these out, and a single extreme distance can dominate a month's average.
    ``plausible_avg_distance`` shows what gold's ``avg_trip_distance`` would be without them.
    """
    miles = F.col("trip_distance")
    hours = (
        dates.seconds_between(PICKUP_TIME_COLUMN, DROPOFF_TIME_COLUMN).cast("double")
        / 3600
    )
    violations = {
        "no_distance": miles <= 0,
        "too_far": miles > max_miles,
        "no_duration": hours <= 0,
        "too_fast": (hours > 0) & (miles > max_miles_per_hour * hours),
    }
    is_plausible = ~any_of(violations.values())
    return trips.groupBy(
        dates.year(PICKUP_TIME_COLUMN), dates.month(PICKUP_TIME_COLUMN)
    ).agg(
        F.count("*").alias("trips"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
        F.count_if(is_plausible).alias("plausible_trips"),
        F.avg(miles).alias("avg_trip_distance"),
        F.avg(F.when(is_plausible, miles)).alias("plausible_avg_distance"),
    )
