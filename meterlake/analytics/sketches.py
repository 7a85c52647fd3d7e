"""Approximate aggregations using fixed-size, mergeable sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.runtime import settings_unless_set
from meterlake.schemas import PICKUP_TIME_COLUMN, ROUTE_COLUMNS, ZONE_COLUMN
from meterlake.sources.files import write_table

FARE_QUANTILES = {"fare_p50": 0.5, "fare_p90": 0.9, "fare_p99": 0.99}

# 2^14 registers give a standard error of 0.8% for about 8 KB per day.
_HLL_LOG_REGISTERS = 14

# By default, a task falls back to sort-based aggregation at 128 sketches. Raising the threshold
# is safe because eleven years of daily sketches take only about 32 MB.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}

# The frequent-items sketch's error bound is this factor * total count / sketch capacity.
_FREQUENT_ITEMS_ERROR = 3.5

# Merge sketches in two stages so that no single task receives one from every other task.
# Adjacent rows share a group, so each scan task builds only a few sketches.
_MERGE_GROUPS = 100
_NEIGHBOURHOOD_BITS = 22


def fare_quantiles(trips: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Return fare quantiles per zone, each an observed fare within ``rank_error`` of its rank."""
    accuracy = round(1 / rank_error)
    quantiles = F.percentile_approx(
        "fare_amount", list(FARE_QUANTILES.values()), accuracy
    )
    quantile_cols = (
        F.get("fares", index).alias(name) for index, name in enumerate(FARE_QUANTILES)
    )
    zone_stats = trips.groupBy(ZONE_COLUMN).agg(
        F.count("*").alias("trips"), quantiles.alias("fares")
    )
    return zone_stats.select(ZONE_COLUMN, "trips", *quantile_cols)


def daily_route_sketches(trips: DataFrame) -> DataFrame:
    """Return the trip count and a storable HyperLogLog sketch of routes per pickup date."""
    sketch = F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), _HLL_LOG_REGISTERS)
    trips_by_date = trips.groupBy(dates.date(PICKUP_TIME_COLUMN))
    return trips_by_date.agg(F.count("*").alias("trips"), sketch.alias("routes"))


def store_route_sketches(trips: DataFrame, path: str) -> DataFrame:
    """Write the daily sketches, avoiding sort-based aggregation, and read them back."""
    with settings_unless_set(trips.sparkSession, _HASH_AGGREGATE_CONF):
        return write_table(daily_route_sketches(trips), path)


def distinct_routes(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into trip and approximate route counts per day, month and year."""
    period_starts = F.map_from_arrays(
        F.lit(["day", "month", "year"]),
        F.array("date", F.trunc("date", "month"), F.trunc("date", "year")),
    )
    return (
        sketches.select(
            F.explode(period_starts).alias("grain", "period_start"), "trips", "routes"
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("approx_routes"),
        )
    )


def find_frequent_routes(
    trips: DataFrame, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Return every route with at least ``share`` of all trips, with its approximate count.

    Counts are accurate to within ``error`` times the total, so routes with a share as low as
    ``share - 2 * error`` may also be returned. Sketch size depends only on ``error``, not on the
    number of distinct routes.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share.")
    k = math.ceil(1 / (share - 2 * error))
    capacity = math.ceil(2 * _FREQUENT_ITEMS_ERROR / error)
    row_block_hash = F.xxhash64(
        "source_key", F.shiftright("row_pos", _NEIGHBOURHOOD_BITS)
    )
    sketch = F.call_function(
        "approx_top_k_accumulate", F.concat_ws(">", *ROUTE_COLUMNS), F.lit(capacity)
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", F.lit(capacity))
    top_k = F.call_function("approx_top_k_estimate", "sketch", F.lit(k))
    zone_ids = F.split("item", ">").cast("array<long>")
    return (
        trips.groupBy(F.pmod(row_block_hash, _MERGE_GROUPS))
        .agg(sketch.alias("sketch"), F.count("*").alias("trips"))
        # Without a grouping key, an empty partition would emit a sketch Spark cannot serialize.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("trips").alias("all_trips"))
        .withColumn("top", top_k)
        .select(F.inline("top"), "all_trips")
        .filter(F.col("count") >= (share - error) * F.col("all_trips"))
        .select(
            *(
                F.get(zone_ids, index).alias(name)
                for index, name in enumerate(ROUTE_COLUMNS)
            ),
            F.col("count").alias("approx_trips"),
            "all_trips",
        )
    )
