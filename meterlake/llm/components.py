"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
step needs only the minimum neighbour of each node, so no task has to collect the adjacency list of
a high-degree node.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.joins import join_lookup
from meterlake.runtime import checkpoint

EDGES_PER_TASK = 2_000_000


def _coalesce_and_checkpoint(df: DataFrame, num_partitions: int) -> DataFrame:
    return checkpoint(df.coalesce(num_partitions))


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    directed_edges = F.array(
        F.struct(F.col("low").alias("node"), F.col("high").alias("other")),
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
    )
    return (
        edges.select(F.inline(directed_edges))
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = F.least("node", "least").alias("smallest")
    lookup = neighbourhoods.select(F.col("node").alias("low"), min_node, "degree")
    joined = join_lookup(edges, lookup, ["low"], frequency="degree")
    return joined.select(F.col("smallest").alias("low"), "high")


def _small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    lookup = edges.groupBy("high").agg(
        F.min("low").alias("smallest"), F.count("*").alias("degree")
    )
    joined = join_lookup(
        edges,
        _coalesce_and_checkpoint(lookup, num_partitions),
        ["high"],
        frequency="degree",
    )
    other_node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(F.col("smallest").alias("low"), other_node.alias("high"))


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Reduce edges with ``low < high`` to one star per component, centred on its minimum node.

    Every other node appears as ``high`` in exactly one row, whose ``low`` is its component id.

    No step increases the edge count, so the initial count sets the partition count for all steps:
    one per ``edges_per_task``, at least two per core, and at most the session's shuffle partitions.
    """
    edges = checkpoint(edges.select("low", "high").distinct())
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2 * num_cores, math.ceil(edges.coalesce(num_cores).count() / edges_per_task)
    )
    edges = edges.coalesce(num_partitions)
    while True:
        neighbourhoods = _coalesce_and_checkpoint(
            _aggregate_neighbourhoods(edges), num_partitions
        )
        if neighbourhoods.filter(
            (F.col("least") < F.col("node")) & (F.col("degree") > 1)
        ).isEmpty():
            return edges
        large_star_edges = _coalesce_and_checkpoint(
            _large_star(edges, neighbourhoods), num_partitions
        )
        edges = _coalesce_and_checkpoint(
            _small_star(large_star_edges, num_partitions).distinct(), num_partitions
        )
