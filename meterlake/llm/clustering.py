"""K-means clustering of embeddings, using lookup tables to compute distances.

After coarse quantization each dimension has few distinct values, so the same squared differences
recur across vectors. They are precomputed once, and a distance is the sum of one table entry per
dimension. Embeddings are rows with ``vec_id`` and ``embedding`` columns.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.values import typed_literal
from meterlake.llm import vector_grid
from meterlake.llm.corpus import stored
from meterlake.llm.vector_grid import QuantizationGrid


class LookupTables:
    """Nearest-centroid search over the centroids of one k-means iteration.

    For each batch of points, one table is built per dimension, with a row per distinct value and a
    column per centroid. Table size is therefore bounded by the batch size, regardless of the value
    range of the full corpus, and the distinct values never have to be collected globally.
    """

    def __init__(self, centroids: np.ndarray):
        self._centroids = centroids

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties) and squared distance."""
        distances = np.zeros((len(points), len(self._centroids)), np.int64)
        for values, centroid_values in zip(
            np.ascontiguousarray(points.T), self._centroids.T
        ):
            unique_values, row_indexes = np.unique(values, return_inverse=True)
            table = np.square(unique_values[:, None] - centroid_values)
            distances += table.take(row_indexes, axis=0)
        return distances.argmin(axis=1), distances.min(axis=1)


@dataclass(frozen=True)
class Clustering:
    """K-means configuration.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.
    """

    clusters: int = 16
    rounds: int = 3
    dimensions: int = 64
    scale: int = 64
    seed: int = 1

    def __post_init__(self) -> None:
        if self.clusters < 1 or self.dimensions < 1:
            raise ValueError("Clustering needs at least one cluster and one dimension.")


@dataclass(frozen=True, eq=False)
class Centroids:
    """A fitted k-means model. ``points`` holds one quantized centroid per cluster."""

    grid: QuantizationGrid
    points: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Centroids":
        return cls(*vector_grid.read_model(spark, path, axes=2))

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the centroids to a new path, for assigning future vectors to the same clusters."""
        vector_grid.write_model(spark, path, self.grid, self.points)

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """Return the ``vec_id``, nearest ``cluster`` and squared ``distance`` of new vectors."""
        return _assign_clusters(self.grid.place(embeddings), self.points)


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    assigned = vector_grid.assign(points, centroids[None], LookupTables)
    return assigned.select("vec_id", F.get("nearest", 0).alias("cluster"), "distance")


def cluster_vectors(
    embeddings: DataFrame, config: Clustering = Clustering()
) -> tuple[DataFrame, Centroids]:
    """Fit k-means and return assignments (``vec_id``, ``cluster``, ``distance``) and centroids.

    Vectors are never shuffled, so clusters may be arbitrarily skewed. Distances are squared and
    measured in quantization steps.

    Vectors that are null, have a null or non-finite component, or have the wrong length are
    dropped. Null ids sort last when choosing initial centroids. Duplicate rows are each counted and
    returned. Ties go to the lowest centroid index, and an empty cluster keeps its centroid. With
    fewer vectors than clusters, fewer clusters are produced, and empty input returns no rows. Other
    columns are ignored, regardless of their names.
    """
    grid = QuantizationGrid(config.dimensions, config.scale)
    points = stored(grid.place(embeddings), "points")
    sample_key = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("vec_id").cast("string")), 256
    )
    initial_centroids = grid.first_points(points, sample_key, config.clusters)
    (centroids,) = vector_grid.refine_centroids(
        points, initial_centroids[None], LookupTables, config.rounds
    )
    return _assign_clusters(points, centroids), Centroids(grid, centroids)


def with_inertia(assignments: DataFrame) -> DataFrame:
    """Add the sum of squared distances per cluster (``cluster_inertia``) and overall (``inertia``)."""
    # Collects only one row per cluster.
    totals = dict(assignments.groupBy("cluster").sum("distance").collect())
    inertias = [totals.get(cluster, 0) for cluster in range(max(totals, default=0) + 1)]
    return assignments.withColumns(
        {
            "cluster_inertia": F.get(
                typed_literal(inertias, "array<long>"), F.col("cluster")
            ),
            "inertia": F.lit(sum(inertias)).cast("long"),
        }
    )
