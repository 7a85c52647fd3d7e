"""Gold fact tables: trip counts, revenue and averages by month and by pickup zone.

Each is a single aggregation with a map-side combine, so high-volume months or zones do not cause
skew. ``by`` prepends extra grouping columns, such as ``source_key`` for per-file facts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.functions.values import sum_or_zero
from meterlake.operators.cleansing import usable_trips
from meterlake.schemas import MONTHLY_FACT, PICKUP_TIME_COLUMN, ZONE_COLUMN, ZONE_FACT

# Maps each sum measure to its source column.
_SUM_MEASURES = {
    "total_revenue": "total_amount",
    "total_fare": "fare_amount",
    "total_tips": "tip_amount",
    "total_tolls": "tolls_amount",
    "total_congestion_surcharge": "congestion_surcharge",
    "total_airport_fee": "airport_fee",
    "total_distance": "trip_distance",
}

# Measures that can be summed across files, deliveries and grains. Averages are derived from them.
ADDITIVE_MEASURES = ("trip_rows", "total_trips", *_SUM_MEASURES)


def _measure_aggregates() -> list[Column]:
    """Return the aggregate expressions for the additive measures.

    Trips with a null vendor contribute to the sums and averages, but not to ``total_trips``.
    """
    return [
        F.count("*").alias("trip_rows"),
        F.count("vendorid").alias("total_trips"),
        *(
            sum_or_zero(source).alias(measure)
            for measure, source in _SUM_MEASURES.items()
        ),
    ]


def merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial totals of the additive measures."""
    return [F.sum(measure).alias(measure) for measure in ADDITIVE_MEASURES]


def with_averages(totals_df: DataFrame) -> DataFrame:
    return totals_df.withColumns(
        {
            "avg_trip_distance": F.try_divide("total_distance", "trip_rows"),
            "avg_fare_per_trip": F.try_divide("total_fare", "trip_rows"),
        }
    )


def totals(trips: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Aggregate the additive measures of usable trips by ``keys``, including null keys."""
    return usable_trips(trips).groupBy(*keys).agg(*_measure_aggregates())


def aggregate_monthly_totals(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate the additive measures by pickup month, regardless of the trip's source file."""
    dated_trips = trips.filter(F.col(PICKUP_TIME_COLUMN).isNotNull())
    return totals(
        dated_trips,
        [*by, dates.year(PICKUP_TIME_COLUMN), dates.month(PICKUP_TIME_COLUMN)],
    )


def monthly_fact(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per pickup year and month, excluding trips without a pickup time."""
    return with_averages(aggregate_monthly_totals(trips, by)).select(
        *by, *MONTHLY_FACT.columns
    )


def build_zone_fact(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row of all-time measures per pickup zone, excluding trips without a zone."""
    trips_with_zone = trips.filter(F.col(ZONE_COLUMN).isNotNull())
    return with_averages(totals(trips_with_zone, [*by, ZONE_COLUMN])).select(
        *by, *ZONE_FACT.columns
    )


def build_revenue_rollup(trips: DataFrame) -> DataFrame:
    """Roll up trips and revenue by year, month and pickup zone, with subtotals for drill-down.

    ``grain`` is ``zone``, ``month``, ``year`` or ``all``. Subtotals are computed from totals
    pre-aggregated at the finest grain, so Spark does not expand each trip once per grain.
    """
    keys = ("year", "month", ZONE_COLUMN)
    grain = (
        F.when(F.grouping("year") == 1, "all")
        .when(F.grouping("month") == 1, "year")
        .when(F.grouping(ZONE_COLUMN) == 1, "month")
        .otherwise("zone")
    )
    monthly_zone_totals = aggregate_monthly_totals(trips, by=[ZONE_COLUMN])
    rollup_df = monthly_zone_totals.rollup(*keys).agg(
        grain.alias("grain"), *merge_aggregates()
    )
    return with_averages(rollup_df).select(
        "grain",
        *keys,
        "total_trips",
        "total_revenue",
        "total_fare",
        "total_tips",
        "avg_trip_distance",
        "avg_fare_per_trip",
    )


def get_last_file_key(trips: DataFrame) -> str | None:
    """Return the maximum ``source_key``. Filtering on it as a literal enables file pruning."""
    return trips.select("source_key").distinct().agg(F.max("source_key")).first()[0]
