"""Daily, weekly and yearly seasonality of trip demand."""

import datetime as dt
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analytics import series
from meterlake.functions import dates
from meterlake.functions.dates import Span
from meterlake.functions.values import array_sum, typed_literal
from meterlake.runtime import checkpoint
from meterlake.schemas import PICKUP_TIME_COLUMN, ZONE_COLUMN


def weekday_hour_demand(trips: DataFrame) -> DataFrame:
    """Return the trip count, share of the zone's trips and mean fare per zone, weekday and hour."""
    hourly_stats = trips.groupBy(
        ZONE_COLUMN,
        dates.day_of_week(PICKUP_TIME_COLUMN),
        dates.hour_of_day(PICKUP_TIME_COLUMN),
    ).agg(F.count("*").alias("trips"), F.avg("fare_amount").alias("avg_fare"))
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy(ZONE_COLUMN))
    return hourly_stats.select(
        ZONE_COLUMN,
        "day_of_week",
        "hour_of_day",
        "trips",
        share.alias("zone_share"),
        "avg_fare",
    )


def holiday_demand(trips: DataFrame) -> DataFrame:
    """Compare each zone's daily demand and fares in the holiday month with the rest of the year.

    Trips per day are averaged over all dates on which any zone had a trip. Grouping sets produce
    both the zone totals and those dates in a single scan.
    """
    is_holiday = F.col("is_holiday")
    totals = checkpoint(
        trips.select(ZONE_COLUMN, "fare_amount", dates.date(PICKUP_TIME_COLUMN))
        .withColumn("is_holiday", dates.is_holiday("date"))
        .groupingSets(
            [[is_holiday, ZONE_COLUMN], [is_holiday, "date"]],
            is_holiday,
            ZONE_COLUMN,
            "date",
        )
        .agg(F.count("*").alias("trips"), F.avg("fare_amount").alias("avg_fare"))
    )
    date_totals = totals.filter("date IS NOT NULL")
    zone_totals = totals.filter("date IS NULL")

    def sum_trips_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("trips")).otherwise(0))

    def average_per_day(column_name: str, condition: Column) -> Column:
        return F.try_divide(
            column_name, date_totals.agg(F.count_if(condition)).scalar()
        )

    return (
        zone_totals.groupBy(ZONE_COLUMN)
        .agg(
            sum_trips_if(is_holiday).alias("holiday_trips"),
            sum_trips_if(~is_holiday).alias("regular_trips"),
            F.max(F.when(is_holiday, F.col("avg_fare"))).alias("holiday_avg_fare"),
            F.max(F.when(~is_holiday, F.col("avg_fare"))).alias("regular_avg_fare"),
        )
        .select(
            ZONE_COLUMN,
            "holiday_trips",
            "regular_trips",
            average_per_day("holiday_trips", is_holiday).alias("holiday_trips_per_day"),
            average_per_day("regular_trips", ~is_holiday).alias(
                "regular_trips_per_day"
            ),
            "holiday_avg_fare",
            "regular_avg_fare",
        )
        .withColumn(
            "holiday_lift",
            F.try_divide("holiday_trips_per_day", "regular_trips_per_day"),
        )
    )


def zone_seasonality(trips: DataFrame, span: Span) -> DataFrame:
    """Compute a seasonal index per zone and calendar month: trips per day over the zone's average.

    ``is_peak`` flags the zone's busiest month; ties go to the earliest month.
    """
    days_per_month = Counter(
        (span.first + dt.timedelta(days=offset)).month for offset in range(span.days)
    )
    calendar = typed_literal(
        [{"month": month, "days": count} for month, count in days_per_month.items()],
        "array<struct<month:long,days:int>>",
    )
    counts_by_month = F.map_from_entries(F.collect_list(F.struct("month", "count")))
    trips_per_day = F.col("trips_per_day")
    rank_window = Window.partitionBy(ZONE_COLUMN).orderBy(trips_per_day.desc(), "month")
    return (
        series.filter_by_pickup_span(trips, span)
        .groupBy(ZONE_COLUMN, dates.month(PICKUP_TIME_COLUMN))
        .count()
        .groupBy(ZONE_COLUMN)
        .agg(
            counts_by_month.alias("by_month"),
            (F.sum("count") / span.days).alias("average"),
        )
        .select("*", F.inline(calendar))
        .withColumn(
            "trips", F.coalesce(F.try_element_at("by_month", "month"), F.lit(0))
        )
        .withColumn("trips_per_day", F.col("trips") / F.col("days"))
        .select(
            ZONE_COLUMN,
            "month",
            "trips",
            trips_per_day,
            (trips_per_day / F.col("average")).alias("seasonal_index"),
            (F.row_number().over(rank_window) == 1).alias("is_peak"),
        )
    )


def weekly_decomposition(trips: DataFrame, span: Span) -> DataFrame:
    """Decompose daily trips into a centred seven-day trend and a multiplicative weekday index.

    ``adjusted_trips`` is the seasonally adjusted series. The index is null for all rows if any
    weekday never has a positive trend. The unpartitioned windows hold only one row per day.
    """
    date_window = Window.orderBy("date")
    week_window = date_window.rowsBetween(-3, 3)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trend = F.when(
        F.count("*").over(week_window) == 7, F.avg("trips").over(week_window)
    )
    weekday = F.weekday("date")
    detrended = F.try_divide("trips", "trend")
    factors = F.array(
        *(
            F.avg(F.when(weekday == day, detrended)).over(full_window)
            for day in range(7)
        )
    )
    weekday_index = F.try_divide(F.get("factors", weekday), array_sum("factors") / 7)
    return (
        series.build_daily_series(trips, span)
        .select("date", "trips", trend.alias("trend"))
        .withColumn("factors", factors)
        .withColumn("weekday_index", weekday_index)
        .withColumn("adjusted_trips", F.try_divide("trips", "weekday_index"))
        .drop("factors")
    )
