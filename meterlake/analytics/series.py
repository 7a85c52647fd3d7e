"""Daily time series helpers shared by the trend, seasonality and forecast reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.functions.dates import Span
from meterlake.schemas import PICKUP_TIME_COLUMN, ZONE_COLUMN


def filter_by_pickup_span(trips: DataFrame, span: Span) -> DataFrame:
    return trips.filter(span.holds_time(PICKUP_TIME_COLUMN))


def fill_missing_dates(daily_totals: DataFrame, span: Span) -> DataFrame:
    """Return one row per ``date`` in the span, filling missing dates with zeros.

    Both join sides and the result have at most ``span.days`` rows, regardless of trip volume. This
    bounds the size of the broadcast and of any window over the result.
    """
    single_row = daily_totals.sparkSession.range(1, numPartitions=1)
    calendar = single_row.select(F.explode(span.all_dates()).alias("date"))
    measures = [name for name in daily_totals.columns if name != "date"]
    return calendar.join(F.broadcast(daily_totals), "date", "left").select(
        "date", *(F.coalesce(name, F.lit(0)).alias(name) for name in measures)
    )


def build_daily_series(trips: DataFrame, span: Span) -> DataFrame:
    """Return total ``trips`` and ``revenue`` for every day in the span."""
    trips_by_date = filter_by_pickup_span(trips, span).groupBy(
        dates.date(PICKUP_TIME_COLUMN)
    )
    totals = trips_by_date.agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return fill_missing_dates(totals, span)


def count_daily_zone_trips(trips: DataFrame) -> DataFrame:
    """Count ``trips`` per pickup zone and date. Days on which a zone had no trips are omitted."""
    return trips.groupBy(ZONE_COLUMN, dates.date(PICKUP_TIME_COLUMN)).agg(
        F.count("*").alias("trips")
    )


def fill_missing_zone_days(counts: DataFrame, span: Span) -> DataFrame:
    """Fill each zone's missing dates in the span with zeros. The result is partitioned by zone.

    ``counts`` is the output of ``count_daily_zone_trips``, restricted to the span.
    """
    zero_counts = F.transform(
        span.all_dates(),
        lambda day: F.struct(day.alias("date"), F.lit(0).alias("trips")),
    )
    return (
        counts.groupBy(ZONE_COLUMN)
        .agg(F.collect_list(F.struct("date", "trips")).alias("observed"))
        .select(ZONE_COLUMN, F.inline(F.concat("observed", zero_counts)))
        .groupBy(ZONE_COLUMN, "date")
        .agg(F.sum("trips").alias("trips"))
    )


def with_same_weekday_mean(counts: DataFrame, weeks: int) -> DataFrame:
    """Add ``usual``, the mean trip count on the same weekday over the previous ``weeks`` weeks.

    ``counts`` is the output of ``count_daily_zone_trips``. Days without trips count as zero. Each
    count is exploded to the later dates whose mean it contributes to, so a date is missing only if
    both its count and its mean are zero.
    """
    weeks_ahead = F.col("weeks_ahead")
    return (
        counts.select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("weeks_ahead")
        )
        .groupBy(ZONE_COLUMN, F.date_add("date", weeks_ahead * 7).alias("date"))
        .agg(
            F.sum(F.when(weeks_ahead == 0, F.col("trips")).otherwise(0)).alias("trips"),
            (F.sum(F.when(weeks_ahead > 0, F.col("trips")).otherwise(0)) / weeks).alias(
                "usual"
            ),
        )
    )
