"""Demand and revenue trends over time."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.analytics import series
from meterlake.functions import dates
from meterlake.functions.dates import Span
from meterlake.operators.quality import AMOUNT_TOLERANCE
from meterlake.schemas import PICKUP_TIME_COLUMN, ZONE_COLUMN


def daily_trend(trips: DataFrame, span: Span) -> DataFrame:
    """Return each day in the span with a 7-day moving average of trips and year-to-date revenue.

    The windows operate on only one row per day.
    """
    rolling_7d_window = Window.orderBy("date").rowsBetween(-6, Window.currentRow)
    ytd_window = Window.partitionBy(F.year("date")).orderBy("date")
    return (
        series.build_daily_series(trips, span)
        .withColumn("trips_7d_avg", F.avg("trips").over(rolling_7d_window))
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window))
    )


def monthly_growth(trips: DataFrame) -> DataFrame:
    """Return month-over-month and year-over-year ratios of trips and revenue.

    A ratio is null if the baseline month had no trips or, for revenue, less than
    ``AMOUNT_TOLERANCE``. Each month's totals are exploded to the two later months that use them as
    a baseline, which avoids the extra scan of a self-join.
    """
    month_offsets = {"now": 0, "prev_month": 1, "prev_year": 12}
    monthly_totals = trips.groupBy(
        dates.year(PICKUP_TIME_COLUMN), dates.month(PICKUP_TIME_COLUMN)
    ).agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))

    def get_period_totals(period: str) -> Column:
        totals = F.when(
            F.col("ahead") == month_offsets[period], F.struct(*monthly_totals.columns)
        )
        return F.first(totals, ignorenulls=True).alias(period)

    def compute_ratios(period: str) -> list[Column]:
        current, baseline = F.col("now"), F.col(period)
        revenue_ratio = F.when(
            baseline["revenue"] >= AMOUNT_TOLERANCE,
            current["revenue"] / baseline["revenue"],
        )
        return [
            (current["trips"] / baseline["trips"]).alias(f"trips_vs_{period}"),
            revenue_ratio.alias(f"revenue_vs_{period}"),
        ]

    return (
        monthly_totals.withColumn(
            "ahead", F.explode(F.lit(list(month_offsets.values())))
        )
        .groupBy(dates.month_index() + F.col("ahead"))
        .agg(*map(get_period_totals, month_offsets))
        .filter(F.col("now").isNotNull())
        .select("now.*", *compute_ratios("prev_month"), *compute_ratios("prev_year"))
    )


def zone_trend_lines(trips: DataFrame, span: Span) -> DataFrame:
    """Return the least-squares ``slope`` and ``r_squared`` of monthly trip counts per zone.

    Months without trips count as zero and contribute nothing to the regression sums. The sums are
    exact integers, so a constant series has a slope of exactly zero. ``r_squared`` is null if all
    months are equal.
    """
    n = span.months
    first_month = span.first.year * 12 + span.first.month
    x = (
        dates.month_index(F.year(PICKUP_TIME_COLUMN), F.month(PICKUP_TIME_COLUMN))
        - first_month
    ).alias("x")
    y = F.col("count").cast("decimal(18, 0)")
    regression_sums = (
        series.filter_by_pickup_span(trips, span)
        .groupBy(ZONE_COLUMN, x)
        .count()
        .groupBy(ZONE_COLUMN)
        .agg(
            F.sum(y).alias("y"),
            F.sum(y * F.col("x")).alias("xy"),
            F.sum(y * y).alias("yy"),
        )
    )
    sum_x = sum(range(n))
    sum_xx = sum(month * month for month in range(n))
    scaled_var_x = float(n * sum_xx - sum_x * sum_x)
    scaled_var_y = (n * F.col("yy") - F.col("y") * F.col("y")).cast("double")
    scaled_cov = (n * F.col("xy") - sum_x * F.col("y")).cast("double")
    return regression_sums.select(
        ZONE_COLUMN,
        F.col("y").cast("long").alias("trips"),
        F.try_divide(scaled_cov, F.lit(scaled_var_x)).alias("slope"),
        F.try_divide(scaled_cov * scaled_cov, scaled_var_x * scaled_var_y).alias(
            "r_squared"
        ),
    )


def detect_demand_anomalies(trips: DataFrame, span: Span, weeks: int = 8) -> DataFrame:
    """Return the days in the span on which a zone's demand doubled or halved from its baseline.

    The baseline is the mean for the same weekday over the preceding ``weeks`` weeks. A margin of
    three trips guards against false positives in low-volume zones.
    """
    lookback_span = Span(span.first - dt.timedelta(weeks=weeks), span.last)
    daily_counts = series.count_daily_zone_trips(
        series.filter_by_pickup_span(trips, lookback_span)
    )
    actual, expected = F.col("trips"), F.col("usual")
    direction = F.when(actual >= 2 * expected + 3, "surge").when(
        actual <= 0.5 * expected - 3, "slump"
    )
    return (
        series.with_same_weekday_mean(daily_counts, weeks)
        .filter(span.holds_date() & direction.isNotNull())
        .select(
            ZONE_COLUMN,
            "date",
            actual,
            expected.alias("expected_trips"),
            direction.alias("direction"),
        )
    )
