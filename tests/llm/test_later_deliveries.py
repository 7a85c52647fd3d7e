"""Tests for applying models and line lists persisted by one job to later batches."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import ArrayType

from meterlake.llm.clustering import Centroids
from meterlake.llm.common_lines import (
    CommonLineThresholds,
    list_common_lines,
    strip_common_lines,
)
from meterlake.llm.corpus import stored
from meterlake.llm.vector_codes import Codebooks
from meterlake.llm.vector_grid import QuantizationGrid
from meterlake.runtime import create_metadata_df
from meterlake.schemas import BIGINT, DOUBLE, STRING, build_schema
from tests.support import rows

DOCUMENTS_SCHEMA = build_schema({"doc_id": BIGINT, "text": STRING, "key": STRING})
EMBEDDINGS_SCHEMA = build_schema({"vec_id": BIGINT, "embedding": ArrayType(DOUBLE)})
GRID = QuantizationGrid(dimensions=4, scale=8)
POINTS = np.random.default_rng(0).integers(-9, 9, (40, 4))


@pytest.fixture
def embeddings(spark):
    return create_metadata_df(
        spark, enumerate((POINTS / GRID.scale).tolist()), EMBEDDINGS_SCHEMA
    )


def nearest(point, centres):
    return int(np.square(centres - point).sum(axis=1).argmin())


def test_persisted_codebooks_match_brute_force_encoding(spark, embeddings, tmp_path):
    path = str(tmp_path / "model")
    entries = np.stack([POINTS[:7, :2], POINTS[:7, 2:]])
    Codebooks(GRID, entries).write(spark, path)
    codebooks = Codebooks.read(spark, path)
    assert codebooks.sha256 == Codebooks(GRID, entries).sha256
    expected = {
        n: bytes(map(nearest, np.split(p, 2), entries)) for n, p in enumerate(POINTS)
    }
    assert dict(rows(codebooks.encode(embeddings), "vec_id", "code")) == expected
    with pytest.raises(ValueError, match="another kind"):
        Centroids.read(spark, path)


def test_persisted_centroids_match_brute_force_and_are_not_overwritten(
    spark, embeddings, tmp_path
):
    path = str(tmp_path / "model")
    Centroids(GRID, POINTS[:5]).write(spark, path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        Centroids(GRID, POINTS[5:]).write(spark, path)
    assigned = Centroids.read(spark, path).assign(embeddings)
    expected = {n: nearest(point, POINTS[:5]) for n, point in enumerate(POINTS)}
    assert dict(rows(assigned, "vec_id", "cluster")) == expected


def test_empty_model_round_trip_preserves_shape(spark, tmp_path):
    Codebooks(GRID, np.zeros((2, 0, 2), np.int64)).write(spark, str(tmp_path / "model"))
    assert Codebooks.read(spark, str(tmp_path / "model")).entries.shape == (2, 0, 2)


def test_known_common_lines_are_removed_even_when_rare_in_a_later_batch(spark):
    def make_documents(*texts):
        return create_metadata_df(
            spark, [(n, text, "own") for n, text in enumerate(texts)], DOCUMENTS_SCHEMA
        )

    thresholds = CommonLineThresholds(min_documents=2)
    corpus = make_documents(
        "Menu\nfirst\nMENU", " menu\t\nsecond", "own\nown", "", None
    )
    known_lines = stored(list_common_lines(corpus, thresholds), "known")
    assert rows(known_lines, "key", "documents", "occurrences") == [("menu", 2, 3)]

    later_batch = make_documents("menu\nfirst\nfooter", "Footer\nnews", None)
    expected = [(0, "first", "own"), (1, "news", "own"), (2, None, "own")]
    assert rows(strip_common_lines(later_batch, thresholds, known_lines)) == expected
