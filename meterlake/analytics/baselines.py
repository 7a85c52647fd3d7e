"""Baseline demand forecasts per pickup zone, used to benchmark the seasonal model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.analytics import series
from meterlake.functions.dates import Span
from meterlake.functions.values import array_sum
from meterlake.schemas import ZONE_COLUMN


def backtest_same_weekday(trips: DataFrame, span: Span, weeks: int = 4) -> DataFrame:
    """Backtest a same-weekday moving average over the span and return error metrics per zone.

    ``wape`` is the sum of absolute errors divided by the sum of actual trips. Every zone with a
    trip in the input gets a row, even if it has none within the span.
    """
    daily_counts = series.with_same_weekday_mean(
        series.count_daily_zone_trips(trips), weeks
    )
    actual = F.when(span.holds_date(), F.col("trips")).otherwise(0)
    forecast = F.when(span.holds_date(), F.col("usual")).otherwise(0.0)
    abs_error = F.abs(forecast - actual)
    return daily_counts.groupBy(ZONE_COLUMN).agg(
        F.sum(actual).alias("actual_trips"),
        F.sum(forecast).alias("forecast_trips"),
        (F.sum(abs_error) / span.days).alias("mean_abs_error"),
        F.sqrt(F.sum(abs_error * abs_error) / span.days).alias("rmse"),
        F.try_divide(F.sum(abs_error), F.sum(actual)).alias("wape"),
    )


def forecast_exponential_smoothing(
    trips: DataFrame,
    span: Span,
    level_smoothing: float = 0.1,
    weekday_smoothing: float = 0.1,
) -> DataFrame:
    """Forecast the week after the span by exponential smoothing of a level and weekday effects.

    Both are initialized from the first week. The effects are stored as a queue whose head applies
    to the next day, so the final state is aligned with the forecast dates. Each zone's series is a
    single array with one element per day of the span, regardless of trip volume.
    """
    if span.days < 7:
        raise ValueError("Smoothing needs a span of at least a week.")

    def update_state(state: Column, count: Column) -> Column:
        effect = state["effects"][0]
        level = (
            level_smoothing * (count - effect) + (1 - level_smoothing) * state["level"]
        )
        updated_effect = (
            weekday_smoothing * (count - level) + (1 - weekday_smoothing) * effect
        )
        effects = F.array(
            *(state["effects"][day] for day in range(1, 7)), updated_effect
        )
        return F.struct(level.alias("level"), effects.alias("effects"))

    ordered_counts = F.sort_array(F.collect_list(F.struct("date", "trips")))["trips"]
    first_week = F.slice("counts", 1, 7)
    remaining_days = F.slice("counts", 8, span.days)
    level = array_sum(first_week) / 7
    effects = F.transform(first_week, lambda count: count - level)
    initial_state = F.struct(level.alias("level"), effects.alias("effects"))
    return (
        series.fill_missing_zone_days(
            series.count_daily_zone_trips(series.filter_by_pickup_span(trips, span)),
            span,
        )
        .groupBy(ZONE_COLUMN)
        .agg(ordered_counts.cast("array<double>").alias("counts"))
        .select(
            ZONE_COLUMN,
            F.aggregate(remaining_days, initial_state, update_state).alias("state"),
        )
        .select(
            ZONE_COLUMN,
            "state.level",
            F.posexplode("state.effects").alias("day", "effect"),
        )
        .select(
            ZONE_COLUMN,
            F.date_add(F.lit(span.last), F.col("day") + 1).alias("forecast_date"),
            F.col("level").alias("final_level"),
            (F.col("level") + F.col("effect")).alias("forecast_trips"),
        )
    )
