"""Check vector quantization and clustering against reference integer k-means on synthetic data."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.llm import gnat, queries
from meterlake.llm.clustering import (
    Clustering,
    LookupTables,
    cluster_vectors,
    with_inertia,
)
from meterlake.llm.vector_codes import QuantizationConfig, compress
from meterlake.llm.vector_grid import QuantizationGrid
from tests.llm.corpora import assert_matches_reference_sql
from tests.support import INF, NAN, assert_rows_equal, records, rows

CONFLICTING_COLUMNS = [
    "point",
    "nearest",
    "distance",
    "code",
    "error",
    "cluster",
    "group",
    "n",
    "a.b",
]
SMALL_COMPRESSION = QuantizationConfig(parts=2, entries=5, rounds=4, scale=8)
SMALL_CLUSTERING = Clustering(clusters=5, rounds=3, dimensions=4, scale=8)


def embeddings(spark, input_rows):
    df = spark.createDataFrame(
        input_rows, "vec_id long, embedding array<double>, label int"
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def make_valid_rows():
    """Build random vector rows, a third sharing one vector, plus a duplicate row and a null ID."""
    rng = random.Random(3)
    vectors = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(120)]
    input_rows = [
        (n, vectors[n if n % 3 else 0], rng.choice([1, 2, None]))
        for n in range(len(vectors))
    ]
    return [*input_rows, input_rows[1], (None, vectors[3], 7)]


INVALID_ROWS = [
    (-1, None, 1),
    (-2, [], 1),
    (-3, [0.0, None, 0.0, 0.0], 1),
    (-4, [NAN, 0.0, 0.0, 0.0], 1),
    (-5, [0.0, 0.0, 0.0, -INF], None),
    (-6, [0.5] * 3, 1),
    (-7, [0.5] * 50_000, 1),
]


def nearest(point, centroids):
    squared_distances = [
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    ]
    return squared_distances.index(min(squared_distances)), min(squared_distances)


def reference_k_means(points, k, iterations):
    centroids = points[:k]
    for _ in range(iterations):
        assignments = [nearest(point, centroids)[0] for point in points]
        clusters = [
            [p for p, c in zip(points, assignments) if c == n]
            for n in range(len(centroids))
        ]
        centroids = [
            (
                [sum(values) // len(cluster) for values in zip(*cluster)]
                if cluster
                else centroid
            )
            for cluster, centroid in zip(clusters, centroids)
        ]
    return centroids


def quantize_vectors(input_rows, scale):
    return [[math.floor(scale * x) for x in vector] for _, vector, _ in input_rows]


@st.composite
def searches(draw):
    """Generate codebook entries and query points for a nearest-neighbour search.

    Using few distinct values produces ties and collinear points; a large step stresses rounding.
    """
    dimensions = draw(st.integers(1, 4))
    max_magnitude = QuantizationGrid(4, 1).reach
    step = draw(st.sampled_from([1, 1000, max_magnitude // 4]))
    value = st.builds(
        lambda a, b: a * step + b, st.integers(-3, 3), st.sampled_from([0, 0, 1])
    )
    points = st.lists(
        st.lists(value, min_size=dimensions, max_size=dimensions),
        min_size=1,
        max_size=60,
    )
    return draw(points), draw(points)


@pytest.mark.parametrize(
    "search", [gnat.Gnat, lambda entries: gnat.Gnat(entries, 2), LookupTables]
)
@settings(max_examples=150, deadline=None)
@given(searches())
def test_search_matches_brute_force_including_ties(search, case):
    entries, points = case
    indices, distances = search(np.array(entries))(np.array(points))
    assert list(zip(indices, distances)) == [
        nearest(point, entries) for point in points
    ]


def test_gnat_prunes_most_entries_of_clustered_codebook(monkeypatch):
    rng = np.random.default_rng(0)
    centroids = rng.integers(-4096, 4096, (16, 8))
    entries = centroids.repeat(16, axis=0) + rng.integers(-99, 99, (256, 8))
    points = centroids.repeat(100, axis=0) + rng.integers(-99, 99, (1600, 8))
    tree = gnat.Gnat(entries)
    distance_fn = gnat.squared_distances
    batch_sizes = []

    def distance_spy(batch, entry):
        batch_sizes.append(len(batch))
        return distance_fn(batch, entry)

    monkeypatch.setattr(gnat, "squared_distances", distance_spy)
    indices, _ = tree(points)
    assert (
        indices == np.square(points[:, None] - entries).sum(axis=2).argmin(axis=1)
    ).all()
    assert sum(batch_sizes) < 0.25 * len(points) * len(entries)


def assert_codes_match_reference(spark, input_rows, partitions):
    sorted_rows = sorted(input_rows, key=lambda row: (row[0] is None, row[0]))
    subspaces = [
        [point[start : start + 2] for point in quantize_vectors(sorted_rows, 8)]
        for start in (0, 2)
    ]
    expected_codebooks = [reference_k_means(subspace, 5, 4) for subspace in subspaces]
    matches = list(
        zip(
            *(
                [nearest(p, codebook) for p in subspace]
                for subspace, codebook in zip(subspaces, expected_codebooks)
            )
        )
    )
    error_by_label = Counter()
    for (_, _, label), (first, second) in zip(sorted_rows, matches):
        error_by_label[label] += first[1] + second[1]

    df = embeddings(spark, input_rows + INVALID_ROWS).repartition(partitions)
    codes, codebooks = compress(df, SMALL_COMPRESSION, with_labels=True)
    assert codebooks.entries.tolist() == expected_codebooks
    assert_rows_equal(
        codes,
        [
            (
                vec_id,
                label,
                bytes([first[0], second[0]]),
                first[1] + second[1],
                error_by_label[label],
            )
            for (vec_id, _, label), (first, second) in zip(sorted_rows, matches)
        ],
    )


@pytest.mark.parametrize("count", [2, 200])
def test_codes_match_reference_k_means_per_subspace(spark, count):
    assert_codes_match_reference(spark, make_valid_rows()[:count], partitions=1)


def test_codes_are_independent_of_partitioning_and_broadcast(spark, no_broadcast):
    assert_codes_match_reference(spark, make_valid_rows(), partitions=7)


def test_reconstruction_error_matches_error_column(spark):
    df = embeddings(spark, make_valid_rows()[:120]).select("vec_id", "embedding")
    codes, codebooks = compress(
        df, QuantizationConfig(parts=2, entries=40, rounds=1, dimensions=4)
    )
    assert rows(codebooks.encode(df)) == rows(codes)
    decoded_df = codes.join(df, "vec_id").withColumn(
        "decoded", codebooks.decode(F.col("code"))
    )
    for row in records(decoded_df):
        quantized = [
            np.floor(4096 * np.array(row[name])) for name in ("embedding", "decoded")
        ]
        assert np.square(quantized[0] - quantized[1]).sum() == row["error"]


@pytest.mark.parametrize(("count", "partitions"), [(2, 3), (200, 1), (200, 7)])
def test_clusters_match_reference_k_means(spark, count, partitions):
    def hash_sort_key(row):
        return row[0] is None, hashlib.sha256(f"1:{row[0]}".encode()).hexdigest()

    sorted_rows = sorted(make_valid_rows()[:count], key=hash_sort_key)
    points = quantize_vectors(sorted_rows, 8)
    expected_centroids = reference_k_means(points, 5, 3)
    matches = [nearest(point, expected_centroids) for point in points]
    inertia = Counter()
    for cluster, distance in matches:
        inertia[cluster] += distance

    df = embeddings(spark, INVALID_ROWS + sorted_rows).repartition(partitions)
    assignments, centroids = cluster_vectors(df, SMALL_CLUSTERING)
    assert centroids.points.tolist() == expected_centroids
    assert_rows_equal(
        with_inertia(assignments),
        [
            (row[0], *match, inertia[match[0]], inertia.total())
            for row, match in zip(sorted_rows, matches)
        ],
    )
    assert rows(centroids.assign(df)) == rows(assignments)


@pytest.mark.parametrize("given_rows", [[], INVALID_ROWS[:5]])
def test_input_without_valid_vectors_returns_no_rows(spark, given_rows):
    df = embeddings(spark, given_rows)
    codes, codebooks = compress(df, with_labels=True)
    assert rows(codes) == rows(with_inertia(cluster_vectors(df)[0])) == []
    with pytest.raises(ValueError, match="no vectors"):
        codebooks.encode(embeddings(spark, [(1, [0.0] * 8, 1)]))


def test_rejects_component_that_would_overflow_distances(spark):
    with pytest.raises(Exception, match="too large for exact distances"):
        cluster_vectors(
            embeddings(spark, [(1, [1e30, 0.0, 0.0, 0.0], 1)]), SMALL_CLUSTERING
        )


@pytest.mark.parametrize(
    "options", [{"entries": 257}, {"parts": 0}, {"dimensions": 12}]
)
def test_rejects_invalid_quantization_config(options):
    with pytest.raises(ValueError):
        QuantizationConfig(**options)


@pytest.mark.parametrize("query", [queries.embedding_codes, queries.embedding_clusters])
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_reference_sql(spark, query, sample_dir)
