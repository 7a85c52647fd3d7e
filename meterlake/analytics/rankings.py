"""Top zones, top routes and zone flow balance. Window functions run on aggregates, not raw trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.schemas import (
    DROPOFF_TIME_COLUMN,
    PICKUP_TIME_COLUMN,
    ROUTE_COLUMNS,
    ZONE_COLUMN,
)


def top_zones(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's busiest pickup zones with their trip share and previous month's rank."""
    month_window = Window.partitionBy("year", "month")
    previous_month_window = (
        Window.partitionBy(ZONE_COLUMN)
        .orderBy(dates.month_index())
        .rangeBetween(-1, -1)
    )
    rank = (
        F.row_number()
        .over(month_window.orderBy(F.desc("trips"), ZONE_COLUMN))
        .cast("long")
    )
    return (
        trips.groupBy(
            dates.year(PICKUP_TIME_COLUMN), dates.month(PICKUP_TIME_COLUMN), ZONE_COLUMN
        )
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .withColumns(
            {
                "zone_rank": rank,
                "trip_share": F.col("trips") / F.sum("trips").over(month_window),
            }
        )
        .withColumn("previous_rank", F.max("zone_rank").over(previous_month_window))
        .filter(F.col("zone_rank") <= top_n)
        .select(
            "year",
            "month",
            "zone_rank",
            ZONE_COLUMN,
            "trips",
            "revenue",
            "trip_share",
            "previous_rank",
        )
    )


def top_routes(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the busiest routes from each pickup zone; ties go to the smaller destination id."""
    origin_window = Window.partitionBy(ZONE_COLUMN)
    rank = (
        F.row_number()
        .over(origin_window.orderBy(F.desc("trips"), "dolocationid"))
        .cast("long")
    )
    return (
        trips.groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("total_revenue"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.avg("fare_amount").alias("avg_fare_per_trip"),
        )
        .select(
            ZONE_COLUMN,
            rank.alias("route_rank"),
            "dolocationid",
            "trips",
            (F.col("trips") / F.sum("trips").over(origin_window)).alias("origin_share"),
            "total_revenue",
            "avg_trip_distance",
            "avg_fare_per_trip",
        )
        .filter(F.col("route_rank") <= top_n)
    )


def zone_flow_balance(trips: DataFrame) -> DataFrame:
    """Count pickups and drop-offs per zone and hour; positive ``net_inflow`` means a cab surplus."""

    def build_event(zone_column: str, time_column: str) -> Column:
        is_pickup = F.lit(time_column == PICKUP_TIME_COLUMN).alias("is_pickup")
        return F.struct(
            F.col(zone_column).alias("zone_id"),
            dates.hour_of_day(time_column),
            is_pickup,
        )

    events = F.array(
        build_event("pulocationid", PICKUP_TIME_COLUMN),
        build_event("dolocationid", DROPOFF_TIME_COLUMN),
    )
    return (
        trips.select(F.inline(events))
        .groupBy("zone_id", "hour_of_day")
        .agg(
            F.count_if("is_pickup").alias("pickups"),
            F.count_if(~F.col("is_pickup")).alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
    )
