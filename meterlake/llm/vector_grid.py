"""Quantize embeddings to integer points and run k-means on them.

Integer sums are order-independent, so centroids and assignments are deterministic regardless of
partitioning or task retries. Only the centroids are collected to the driver.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from meterlake.llm.corpus import stored
from meterlake.runtime import create_metadata_df
from meterlake.schemas import BIGINT, build_schema
from meterlake.sources.files import literal_path

Batches = Iterator[pa.RecordBatch]

# Takes centroids and returns a function giving each point's nearest centroid and squared distance.
NearestCentroidSearch = Callable[
    [np.ndarray], Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
]

_BIGINT_ARRAY = ArrayType(BIGINT)
_MODEL_SCHEMA = build_schema(
    {
        "dimensions": BIGINT,
        "scale": BIGINT,
        "shape": _BIGINT_ARRAY,
        "cells": _BIGINT_ARRAY,
    }
)


def is_valid_vector(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are finite numbers."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def digest(integers: np.ndarray) -> str:
    """Return the SHA-256 of the integers formatted as comma-separated decimals."""
    return hashlib.sha256(
        ",".join(map(str, integers.ravel().tolist())).encode()
    ).hexdigest()


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes vectors of length ``dimensions``, mapping component x to floor(``scale`` * x)."""

    dimensions: int
    scale: int

    @property
    def reach(self) -> int:
        """The largest coordinate for which every squared distance still fits in 62 bits."""
        return math.isqrt(2**60 // max(self.dimensions, 1))

    def place(self, embeddings: DataFrame, *extra_cols: str) -> DataFrame:
        """Quantize valid vectors of the expected length to ``vec_id``, extra columns and ``point``.

        A component beyond ``reach`` fails the job, since its distances would silently overflow.
        """
        overflow_message = (
            f"A component is too large for exact distances at a scale of {self.scale}."
        )

        def quantize(component: Column) -> Column:
            scaled = component.cast("double") * self.scale
            quantized = F.when(F.abs(scaled) < self.reach, F.floor(scaled).cast("int"))
            return quantized.otherwise(F.raise_error(overflow_message))

        vector = F.col("embedding")
        valid_df = embeddings.filter(
            (F.size(vector) == self.dimensions) & is_valid_vector(vector)
        )
        return valid_df.select(
            "vec_id", *extra_cols, F.transform(vector, quantize).alias("point")
        )

    def first_points(
        self, points: DataFrame, sort_key: Column, count: int
    ) -> np.ndarray:
        """Collect the first ``count`` points by ``sort_key``, nulls last, ties broken by point."""
        rows = points.orderBy(sort_key.asc_nulls_last(), "point").limit(count).collect()
        matrix = np.array([row.point for row in rows], np.int64)
        return matrix.reshape(len(rows), self.dimensions)


def write_model(
    spark: SparkSession, path: str, grid: QuantizationGrid, centres: np.ndarray
) -> None:
    """Write centroids and their grid. The path must be new, as results depend on a saved model."""
    row = (grid.dimensions, grid.scale, centres.shape, centres.ravel())
    create_metadata_df(spark, [row], _MODEL_SCHEMA).write.parquet(path)


def read_model(
    spark: SparkSession, path: str, axes: int
) -> tuple[QuantizationGrid, np.ndarray]:
    """Read a model saved by :func:`write_model`, checking its centroid array has ``axes`` axes."""
    (model,) = spark.read.schema(_MODEL_SCHEMA).parquet(literal_path(path)).take(2)
    if len(model.shape or ()) != axes:
        raise ValueError(f"{path} holds another kind of model.")
    return QuantizationGrid(model.dimensions, model.scale), np.array(
        model.cells, np.int64
    ).reshape(model.shape)


def cut(points: np.ndarray, n_subspaces: int) -> np.ndarray:
    """Split points into equal contiguous subvectors, indexed by (subspace, point, component)."""
    n_points, dimensions = points.shape
    return np.ascontiguousarray(
        points.reshape(n_points, n_subspaces, dimensions // n_subspaces).swapaxes(0, 1)
    )


def _search_batches(
    search: NearestCentroidSearch, centres: np.ndarray, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each batch with its subvectors and their nearest centroids and squared distances."""
    searchers = [search(codebook) for codebook in centres] if centres.shape[1] else []
    for batch in filter(len, batches):
        points = (
            batch["point"].flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
        )
        subvectors = cut(points, len(centres))
        nearest, distances = zip(
            *(searcher(queries) for searcher, queries in zip(searchers, subvectors))
        )
        yield batch, subvectors, np.stack(nearest), np.stack(distances)


def _sum_partition_by_centroid(
    search: NearestCentroidSearch, centres: np.ndarray, batches: Batches
) -> Batches:
    """Yield a partition's component sums per centroid, each followed by its point count."""
    n_subspaces, n_centroids, subspace_dim = centres.shape
    totals = np.zeros((n_subspaces, n_centroids, subspace_dim + 1), np.int64)
    for _, subvectors, nearest, _ in _search_batches(search, centres, batches):
        for subspace_totals, points, assignments in zip(totals, subvectors, nearest):
            order = np.argsort(assignments, kind="stable")
            centroid_ids, starts, counts = np.unique(
                assignments[order], return_index=True, return_counts=True
            )
            subspace_totals[centroid_ids, :subspace_dim] += np.add.reduceat(
                points[order], starts
            )
            subspace_totals[centroid_ids, subspace_dim] += counts
    flat_indices = np.flatnonzero(totals)
    yield pa.record_batch({"cell": flat_indices, "total": totals.ravel()[flat_indices]})


def refine_centroids(
    points: DataFrame, centres: np.ndarray, search: NearestCentroidSearch, max_iter: int
) -> np.ndarray:
    """Run up to ``max_iter`` k-means iterations, moving each centroid to its points' floored mean.

    ``centres`` is indexed like the result of :func:`cut`, and each subspace is clustered
    independently. Centroids of empty clusters are unchanged. An iteration is one pass that shuffles
    only per-partition sums, however skewed the clusters are. Iteration stops early on convergence,
    which does not affect the result.
    """
    n_subspaces, n_centroids, subspace_dim = centres.shape
    for _ in range(max_iter if n_centroids else 0):
        partial_sums = points.select("point").mapInArrow(
            partial(_sum_partition_by_centroid, search, centres),
            "cell long, total long",
        )
        merged_sums = partial_sums.groupBy("cell").agg(
            F.sum(F.col("total").cast("decimal(38)"))
        )
        totals = np.zeros((n_subspaces, n_centroids, subspace_dim + 1), object)
        for flat_index, total in merged_sums.collect():
            totals.flat[flat_index] = int(total)
        counts = totals[..., subspace_dim:]
        means = totals[..., :subspace_dim] // np.maximum(counts, 1)
        updated = np.where(counts > 0, means, centres).astype(np.int64)
        if np.array_equal(updated, centres):
            break
        centres = updated
    return centres


def _assign_partition_to_centroids(
    search: NearestCentroidSearch, centres: np.ndarray, batches: Batches
) -> Batches:
    for batch, _, nearest, distances in _search_batches(search, centres, batches):
        offsets = np.arange(0, nearest.size + 1, len(centres), dtype=np.int32)
        assignments = pa.ListArray.from_arrays(
            offsets, nearest.T.ravel().astype(np.int32)
        )
        result = batch.drop_columns("point").append_column("nearest", assignments)
        yield result.append_column("distance", pa.array(distances.sum(axis=0)))


def assign(
    points: DataFrame, centres: np.ndarray, search: NearestCentroidSearch
) -> DataFrame:
    """Replace ``point`` with its ``nearest`` centroid per subspace and total squared ``distance``.

    The result is materialized so that downstream aggregations don't repeat the search.
    """
    if not centres.shape[1] and not points.isEmpty():
        raise ValueError("The model was fitted on no vectors, so it cannot place any.")
    schema = StructType([field for field in points.schema if field.name != "point"])
    schema.add("nearest", ArrayType(IntegerType())).add("distance", LongType())
    assigned = points.mapInArrow(
        partial(_assign_partition_to_centroids, search, centres), schema
    )
    return stored(assigned, "assignments")
