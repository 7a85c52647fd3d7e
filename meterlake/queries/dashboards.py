"""Trend, seasonality, ranking and forecast queries over the complete trips of all files."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterlake.analytics import (
    baselines,
    clusters,
    fares,
    forecasts,
    network,
    rankings,
    seasonality,
    sketches,
    trends,
)
from meterlake.functions.dates import Span
from meterlake.operators.cleansing import complete_trips
from meterlake.queries.periods import (
    DEMAND_HOLDOUT_START,
    FARE_HOLDOUT_START,
    HISTORY,
    YEAR,
)
from meterlake.runtime import new_scratch_path
from meterlake.sources.tables import read_table


def _read_complete_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_trips(read_table(spark, data_dir, "trips"))


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trips and revenue with a moving average and year-to-date revenue."""
    return trends.daily_trend(_read_complete_trips(spark, data_dir), HISTORY)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year growth."""
    return trends.monthly_growth(_read_complete_trips(spark, data_dir))


def zone_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each zone's monthly trip counts."""
    return trends.zone_trend_lines(_read_complete_trips(spark, data_dir), HISTORY)


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect demand spikes and drops per zone, from the first day with eight weeks of history."""
    eval_span = Span(HISTORY.first + dt.timedelta(weeks=8), HISTORY.last)
    return trends.detect_demand_anomalies(
        _read_complete_trips(spark, data_dir), eval_span, weeks=8
    )


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's demand by weekday and hour, for a heat map."""
    return seasonality.weekday_hour_demand(_read_complete_trips(spark, data_dir))


def holiday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's December demand with the rest of the year."""
    return seasonality.holiday_demand(_read_complete_trips(spark, data_dir))


def zone_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a seasonal index per zone and calendar month."""
    return seasonality.zone_seasonality(_read_complete_trips(spark, data_dir), HISTORY)


def weekly_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the daily series into trend and day-of-week seasonality."""
    return seasonality.weekly_decomposition(
        _read_complete_trips(spark, data_dir), HISTORY
    )


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest pickup zones of each month."""
    return rankings.top_zones(_read_complete_trips(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest routes from each pickup zone."""
    return rankings.top_routes(_read_complete_trips(spark, data_dir))


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow of cabs per zone and hour to show shortages and surpluses."""
    return rankings.zone_flow_balance(_read_complete_trips(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile fare per zone."""
    return sketches.fare_quantiles(_read_complete_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily route sketches and use them to estimate the distinct routes per period."""
    sketch_dir = new_scratch_path(spark, "route-sketches")
    return sketches.distinct_routes(
        sketches.store_route_sketches(_read_complete_trips(spark, data_dir), sketch_dir)
    )


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of trips."""
    return sketches.find_frequent_routes(_read_complete_trips(spark, data_dir))


def zone_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the pickup-to-dropoff graph."""
    return network.compute_zone_pagerank(_read_complete_trips(spark, data_dir))


def zone_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components formed by linking each zone to its top destination."""
    return network.find_service_areas(_read_complete_trips(spark, data_dir))


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by hourly demand profile."""
    return clusters.cluster_zones_by_demand(_read_complete_trips(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the same-weekday forecast over ``YEAR`` as a baseline for other models."""
    return baselines.backtest_same_weekday(
        _read_complete_trips(spark, data_dir), Span.of_years(YEAR, YEAR)
    )


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each zone's pickups for the week after ``HISTORY`` by exponential smoothing."""
    return baselines.forecast_exponential_smoothing(
        _read_complete_trips(spark, data_dir), HISTORY
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per zone for the holdout month."""
    train_span = Span(HISTORY.first, DEMAND_HOLDOUT_START - dt.timedelta(days=1))
    return forecasts.forecast_zone_demand(
        _read_complete_trips(spark, data_dir), train_span, HISTORY.last
    )


def monthly_demand_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of trips and revenue, per zone and overall, with 90% intervals."""
    return forecasts.forecast_monthly_totals(
        _read_complete_trips(spark, data_dir), HISTORY
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual fare of each holdout trip."""
    return fares.predict_holdout_fares(
        _read_complete_trips(spark, data_dir), FARE_HOLDOUT_START
    )
