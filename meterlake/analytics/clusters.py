"""K-means clustering of pickup zones by hourly demand profile."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.functions.values import array_sum, typed_literal
from meterlake.runtime import checkpoint
from meterlake.schemas import PICKUP_TIME_COLUMN, ZONE_COLUMN

_HOURS_PER_DAY = 24
_MAX_ITERATIONS = 1_000

Centroids = dict[int, list[float]]


def _build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return each zone's total ``trips``, hourly pickup ``counts`` and normalized ``profile``."""
    counts_by_hour = F.map_from_entries(
        F.collect_list(F.struct("hour_of_day", "count"))
    )
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0)),
    )
    return (
        trips.groupBy(ZONE_COLUMN, dates.hour_of_day(PICKUP_TIME_COLUMN))
        .count()
        .groupBy(ZONE_COLUMN)
        .agg(F.sum("count").alias("trips"), counts_by_hour.alias("by_hour"))
        .select(ZONE_COLUMN, "trips", counts.alias("counts"))
        .withColumn(
            "profile", F.transform("counts", lambda count: count / F.col("trips"))
        )
    )


def _peak_day_part(num_parts: int) -> Column:
    """Return the index of a zone's busiest equal-length part of the day; ties go to the earliest."""
    part_hours = _HOURS_PER_DAY // num_parts
    totals = F.array(
        *(
            array_sum(F.slice("counts", n * part_hours + 1, part_hours))
            for n in range(num_parts)
        )
    )
    return F.array_position(totals, F.array_max(totals)) - 1


def _compute_centroids(profiles: DataFrame, cluster: Column) -> Centroids:
    """Compute the mean profile of each cluster.

    Decimal addition is order-independent, which keeps the result deterministic.
    """
    shares = profiles.select(cluster.alias("cluster"), "profile").select(
        "cluster", F.posexplode("profile").alias("hour", "share")
    )
    means = shares.groupBy("cluster", "hour").agg(
        F.avg(F.col("share").cast("decimal(19, 18)"))
    )
    centroids: Centroids = {}
    for cluster_id, _, share in sorted(means.collect()):
        centroids.setdefault(cluster_id, []).append(float(share))
    return centroids


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the nearest centroid's ``squared_distance`` and ``cluster_id`` (lowest id on ties)."""

    def distance_with_id(centroid: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centroid["value"], lambda a, b: (a - b) * (a - b)
        )
        return F.struct(array_sum(squared_diffs), centroid["key"].cast("long"))

    entries = F.map_entries(typed_literal(centroids, "map<string,array<double>>"))
    nearest = F.array_min(F.transform(entries, distance_with_id))
    return nearest.cast("struct<squared_distance:double,cluster_id:long>")


def cluster_zones_by_demand(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Run k-means on each zone's hourly pickup shares until cluster assignments stop changing.

    Clusters are initialized from each zone's busiest part of the day instead of randomly, so the
    result is deterministic and never worse than that grouping. ``num_clusters`` must divide 24.
    """
    if _HOURS_PER_DAY % num_clusters:
        raise ValueError(f"clusters must divide {_HOURS_PER_DAY}.")
    profiles = checkpoint(_build_hourly_profiles(trips))
    centroids = _compute_centroids(profiles, _peak_day_part(num_clusters))
    for _ in range(_MAX_ITERATIONS):
        nearest = _nearest_centroid(centroids)
        new_centroids = _compute_centroids(profiles, nearest["cluster_id"])
        if new_centroids == centroids:
            return profiles.select(
                ZONE_COLUMN, "trips", nearest.alias("nearest")
            ).select(
                ZONE_COLUMN, "trips", "nearest.cluster_id", "nearest.squared_distance"
            )
        centroids = new_centroids
    raise RuntimeError(f"K-means did not settle in {_MAX_ITERATIONS} iterations.")
