"""Compress embeddings to a few bytes each with product quantization.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of
the nearest centroid in its codebook. The codebooks are fitted on all vectors with k-means and
searched with a :class:`~meterlake.llm.gnat.Gnat`. Input rows have ``vec_id`` and ``embedding``.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.values import typed_literal
from meterlake.llm import vector_grid
from meterlake.llm.corpus import stored
from meterlake.llm.gnat import Gnat
from meterlake.llm.vector_grid import QuantizationGrid
from meterlake.operators.joins import join_lookup


@dataclass(frozen=True)
class QuantizationConfig:
    """Product quantization settings.

    A code has one byte for each of the ``parts`` subvectors, indexing one of ``entries`` centroids.
    If ``dimensions`` is not set, it is inferred as the most common vector length divisible by
    ``parts``, with ties going to the shortest.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096
    dimensions: int | None = None

    def __post_init__(self) -> None:
        if self.parts < 1 or not 1 <= self.entries <= 256:
            raise ValueError(
                "A code needs at least one part, and 1 to 256 entries for each."
            )
        if self.dimensions is not None and (
            self.dimensions < 1 or self.dimensions % self.parts
        ):
            raise ValueError(
                f"{self.dimensions} components don't make {self.parts} equal parts."
            )


@dataclass(frozen=True, eq=False)
class Codebooks:
    """Fitted codebooks. ``entries`` holds grid coordinates as (subspace, centroid, component)."""

    grid: QuantizationGrid
    entries: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Codebooks":
        return cls(*vector_grid.read_model(spark, path, axes=3))

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the codebooks to a new path, so later jobs can decode or encode more vectors."""
        vector_grid.write_model(spark, path, self.grid, self.entries)

    @property
    def sha256(self) -> str:
        """Checksum to store with the codes, which are only valid for these codebooks."""
        return vector_grid.digest(self.entries)

    def encode(self, embeddings: DataFrame) -> DataFrame:
        """Encode new vectors with these codebooks, returning ``vec_id``, ``code`` and ``error``."""
        return _encode_points(self.grid.place(embeddings), self.entries)

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, using the midpoint of each quantization step."""
        midpoints = (self.entries + 0.5) / self.grid.scale

        def decode_subvector(subspace: int) -> Column:
            index = F.conv(F.hex(F.substring(code, subspace + 1, 1)), 16, 10).cast(
                "int"
            )
            return F.get(
                typed_literal(midpoints[subspace].tolist(), "array<array<float>>"),
                index,
            )

        return F.concat(*map(decode_subvector, range(len(midpoints))))


def _infer_dimensions(embeddings: DataFrame, n_subspaces: int) -> int:
    length = F.size("embedding")
    is_valid = (
        (length > 0)
        & (length % n_subspaces == 0)
        & vector_grid.is_valid_vector(F.col("embedding"))
    )
    return (
        embeddings.filter(is_valid).agg(F.mode(length, deterministic=True)).first()[0]
        or n_subspaces
    )


def _encode_points(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    hex_bytes = F.transform("nearest", lambda index: F.lpad(F.hex(index), 2, "0"))
    return vector_grid.assign(points, centroids, Gnat).select(
        *points.drop("point").columns,
        F.unhex(F.array_join(hex_bytes, "")).alias("code"),
        F.col("distance").alias("error"),
    )


def compress(
    embeddings: DataFrame,
    config: QuantizationConfig = QuantizationConfig(),
    with_labels: bool = False,
) -> tuple[DataFrame, Codebooks]:
    """Fit codebooks and return each vector's ``vec_id``, binary ``code`` and squared ``error``.

    Centroids are initialized from the vectors with the smallest ids. Errors are in grid units.
    ``with_labels`` adds the vector's ``label`` and ``label_error``, the total error for that label,
    which shows the classes that quantize poorly. Null labels form a single group.

    Vectors that are null, have a null or non-finite component, or have the wrong length are
    dropped. Null ids sort last. Duplicate rows are each counted and preserved. Distance ties go to
    the lowest centroid index. With fewer vectors than ``entries``, the codebooks shrink to match,
    and empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    dimensions = config.dimensions or _infer_dimensions(embeddings, config.parts)
    grid = QuantizationGrid(dimensions, config.scale)
    extra_cols = ["label"] if with_labels else []
    points = stored(grid.place(embeddings, *extra_cols), "points")
    seed_points = grid.first_points(points, F.col("vec_id"), config.entries)
    initial_centroids = vector_grid.cut(seed_points, config.parts)
    codebooks = Codebooks(
        grid,
        vector_grid.refine_centroids(points, initial_centroids, Gnat, config.rounds),
    )
    codes = _encode_points(points, codebooks.entries)
    return _with_label_errors(codes) if with_labels else codes, codebooks


def _with_label_errors(codes: DataFrame) -> DataFrame:
    """Add the total error per label. Wrapping the join key in a struct makes it null-safe."""
    keyed = codes.withColumn("group", F.struct("label"))
    aggregates = (F.sum("error").alias("label_error"), F.count("*").alias("n"))
    totals = stored(keyed.groupBy("group").agg(*aggregates), "labels")
    joined = join_lookup(keyed, totals, ["group"], frequency="n")
    return joined.select(*codes.columns, "label_error")
