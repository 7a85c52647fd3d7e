"""Graph analytics with zones as vertices and routes as edges.

Trips are scanned once and aggregated to a count per route. The iterative algorithms then join only
edge and vertex tables, and use checkpoints to truncate lineage.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.runtime import checkpoint
from meterlake.schemas import ROUTE_COLUMNS

_STEPS_PER_CHECKPOINT = 8
_DOUBLINGS_PER_CHECKPOINT = 3
_MAX_STEPS = 2_000


def _build_edges(trips: DataFrame) -> DataFrame:
    return checkpoint(
        trips.groupBy(*ROUTE_COLUMNS).count().toDF("zone_id", "to_zone", "trips")
    )


def _build_vertices(edges: DataFrame) -> DataFrame:
    """Return every origin or destination zone with its total ``pickups`` and ``dropoffs``."""
    origins = edges.select(
        "zone_id", F.col("trips").alias("pickups"), F.lit(0).alias("dropoffs")
    )
    return (
        origins.union(edges.select("to_zone", F.lit(0), "trips"))
        .groupBy("zone_id")
        .agg(F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs"))
    )


def _pagerank_step(
    transitions: DataFrame, scores: DataFrame, teleport: float
) -> DataFrame:
    """Run one iteration, returning each zone's new ``score`` and its previous score as ``before``.

    The output is already partitioned by the next join key, so each iteration needs one shuffle.
    """
    inflow = F.sum(F.col("weight") * F.col("score"))
    previous_score = F.max(F.when(F.col("zone_id") == F.col("to_zone"), F.col("score")))
    return (
        transitions.join(scores.hint("shuffle_hash"), "zone_id")
        .groupBy("to_zone")
        .agg(teleport + inflow, previous_score)
        .toDF("zone_id", "score", "before")
    )


def compute_zone_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Compute each zone's trip-weighted PageRank to within a relative ``tolerance``.

    Dangling nodes (zones without pickups) redistribute their score uniformly, as teleportation
    does. Both add the same amount to every zone, so the scores are proportional to the solution of
    ``score = teleport + damping * inflow(score)`` for any ``teleport``, and an iteration needs no
    global aggregate. Once the residual (score minus damped inflow) is uniform across zones to
    within the tolerance, so is the ratio of the computed scores to the exact ones.
    """
    edges = _build_edges(trips)
    vertices = checkpoint(_build_vertices(edges))
    weight = damping * F.col("trips") / F.col("pickups")
    # Zero-weight self-loops keep zones with no incoming edges in every iteration.
    transitions = checkpoint(
        edges.join(vertices, "zone_id")
        .select("zone_id", "to_zone", weight.alias("weight"))
        .union(vertices.select("zone_id", "zone_id", F.lit(0.0)))
    )

    scores = vertices.select("zone_id", F.lit(1.0).alias("score"))
    teleport = 1 - damping
    for _ in range(_MAX_STEPS // _STEPS_PER_CHECKPOINT):
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _pagerank_step(transitions, scores, teleport)
        scores = checkpoint(scores)

        residual = F.col("before") - (F.col("score") - teleport)
        stats = scores.agg(
            F.min(residual), F.avg(residual), F.max(residual), F.sum("before")
        )
        min_residual, mean_residual, max_residual, total_score = stats.first()
        if total_score is None or max_residual <= min_residual * (1 + tolerance):
            normalized_score = F.col("before") / F.lit(total_score)
            return vertices.join(scores, "zone_id").select(
                *vertices.columns, normalized_score.alias("score")
            )
        # Match the teleport term to the current scores, since their scale converges slowly.
        teleport = mean_residual
    raise RuntimeError(f"PageRank did not converge in {_MAX_STEPS} steps.")


def _get_top_destinations(edges: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy("zone_id").orderBy(F.desc("trips"), "to_zone")
    return (
        edges.filter(F.col("zone_id") != F.col("to_zone"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") == 1)
        .select("zone_id", F.col("to_zone").alias("main_destination"))
    )


def _join_next_walk(walks: DataFrame) -> DataFrame:
    """Self-join each walk to the walk that starts at its end vertex."""
    return walks.join(walks.toDF("end", "next_end", "next_lowest"), "end")


def find_service_areas(trips: DataFrame) -> DataFrame:
    """Link each zone to its top destination other than itself; connected components form the areas.

    Following these edges from any zone leads to a cycle, and each component has exactly one. Each
    walk tracks its ``end`` vertex and the ``lowest`` zone id visited. Pointer jumping doubles the
    walk length with each self-join, so O(log n) joins take every walk to its cycle and around it.
    """
    edges = _build_edges(trips)
    vertices = _build_vertices(edges).select("zone_id")
    successors = checkpoint(
        vertices.join(_get_top_destinations(edges), "zone_id", "left")
    )

    initial_end = F.coalesce("main_destination", "zone_id")
    walks = successors.select(
        "zone_id", initial_end.alias("end"), F.col("zone_id").alias("lowest")
    )
    for iteration in range(math.ceil(math.log2(max(successors.count(), 1)))):
        if iteration and iteration % _DOUBLINGS_PER_CHECKPOINT == 0:
            walks = checkpoint(walks)
        joined_walks = _join_next_walk(walks)
        walks = joined_walks.select(
            "zone_id", "next_end", F.least("lowest", "next_lowest")
        )
        walks = walks.toDF("zone_id", "end", "lowest")

    cycles = _join_next_walk(checkpoint(walks)).withColumnRenamed(
        "next_lowest", "cycle"
    )
    areas = cycles.groupBy("cycle").agg(
        F.min("zone_id").alias("area_id"), F.count("*").alias("area_zones")
    )
    zone_areas = cycles.join(areas, "cycle").select("zone_id", "area_id", "area_zones")
    return successors.join(zone_areas, "zone_id")
