"""Toxicity classifier tests. Harmless placeholder words stand in for toxic terms."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm import queries, text_cnn, toxicity
from tests.llm.corpora import documents, edge_case_rows, random_text, table
from tests.support import records, rows


def holdout_accuracy(texts, labels, **overrides):
    config = text_cnn.NetworkConfig(**overrides)
    train_size = 3 * len(texts) // 4
    hashed_texts = list(text_cnn.hash_texts(texts[:train_size], config.hash_bits))
    model = text_cnn.train(hashed_texts, np.array(labels[:train_size], float), config)
    return np.mean(
        (model.scores(pa.array(texts[train_size:])) >= 0.5) == labels[train_size:]
    )


def test_wide_filters_learn_phrase_that_unigram_filters_cannot():
    labels = [n % 2 for n in range(800)]
    templates = ("turnip {} head", "{} turnip head")
    texts = [
        f"{random_text(n, 5)} {templates[label].format(random_text(-n, 4))} {random_text(n / 2, 5)}"
        for n, label in enumerate(labels)
    ]
    assert holdout_accuracy(texts, labels) > 0.95
    assert holdout_accuracy(texts, labels, widths=(1,)) < 0.7


def test_model_beats_majority_baseline_only_after_training():
    labels = [n % 4 == 0 for n in range(800)]
    texts = [
        f"{random_text(n, 20)} {'turnip' * label} {random_text(-n, 20)}"
        for n, label in enumerate(labels)
    ]
    assert holdout_accuracy(texts, labels, steps=0) == 0.75
    assert holdout_accuracy(texts, labels) > 0.99


def make_random_model(texts):
    hashed_texts = list(text_cnn.hash_texts(texts, 24))
    rng = np.random.default_rng(1)
    buckets = np.unique(np.concatenate(hashed_texts)).astype(np.int64)
    shapes = [(len(buckets) + 1, 2), (3, 4, 2), 4, 4, 1]
    model = text_cnn.Classifier(
        24, buckets, *(rng.normal(0.1, 0.3, shape) for shape in shapes)
    )
    model.embeddings[0] = 0
    return model, [model.padded(model.rows_of(text)) for text in hashed_texts]


def reference_score(model, padded_rows, pool_fn):
    vectors = [model.embeddings[word].sum(axis=0) for word in padded_rows] + [
        np.zeros(2)
    ] * 2
    logit = model.output_bias[0]
    for filter_idx, weight in enumerate(model.output):
        activations = [
            sum(
                model.filters[offset, filter_idx] @ vectors[start + offset]
                for offset in range(3)
            )
            for start in range(len(padded_rows))
        ]
        logit += weight * max(
            pool_fn(np.array(activations)) + model.filter_bias[filter_idx], 0
        )
    return 1 / (1 + np.exp(-logit))


def test_scores_match_reference_forward_pass(monkeypatch):
    texts = ["", "one", random_text(1, 40)]
    model, padded = make_random_model(texts)
    monkeypatch.setattr(text_cnn, "_WORDS_AT_ONCE", 7)
    expected = [reference_score(model, text, max) for text in padded]
    assert model.scores(pa.array(texts)) == pytest.approx(expected)


def test_gradients_match_finite_differences_for_every_weight_and_bucket():
    model, padded = make_random_model(["", "a turnip a day", random_text(1, 5)])
    labels = np.array([0.0, 1.0, 0.0])

    def compute_loss():
        scores = [
            reference_score(model, t, lambda x: np.log(np.exp(2 * x).mean()) / 2)
            for t in padded
        ]
        return -np.log(np.abs(1 - labels - scores)).sum()

    gradients = text_cnn.compute_gradients(model, padded, labels, temperature=0.5)
    gradients = gradients._replace(
        embeddings=gradients.embeddings[np.argsort(gradients.rows)]
    )
    assert (
        gradients.embeddings.shape == model.embeddings.shape
        and gradients.embeddings.all()
    )
    for name in gradients._fields[1:]:
        weights = getattr(model, name)
        gradient = getattr(gradients, name)
        for index in np.ndindex(weights.shape):
            if name != "embeddings" or index[0] > 0:
                base_loss = compute_loss()
                weights[index] += 1e-7
                assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                    gradient[index], abs=1e-4
                )
                weights[index] -= 1e-7


def test_toxicity_query_detects_held_out_toxic_documents(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled_df = scores_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    predicted, toxic = np.array(rows(labelled_df, "predicted", "toxic"), bool).T
    assert predicted[toxic].mean() > 0.85 and predicted[~toxic].mean() < 0.03


def test_edge_case_scores_depend_only_on_full_text(spark):
    rng = random.Random(5)
    input_rows = [
        (n, random_text(n, 30) + " Turnip!" * (rng.random() < 0.3)) for n in range(300)
    ]
    label_rows = [(n, int("Turnip" in text)) for n, text in input_rows] + [
        (0, None),
        (None, 1),
        (777, 1),
    ]
    labels = table(spark, **dict(zip(("doc_id", "toxic"), map(list, zip(*label_rows)))))
    toxic_suffix_rows = [
        (500 + n, f"{random_text(1, 50_000)} turnip", lang, lang)
        for n, lang in enumerate(["de", None])
    ]
    actual = records(
        toxicity.score_documents(
            documents(spark, input_rows + toxic_suffix_rows + edge_case_rows()), labels
        )
    )
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert len(actual) == 312 and scores[500] == scores[501] > 0.7
    assert 0 < scores[9001] == scores[9002] < 0.3 and scores[9007] < 0.3


def test_calibrates_threshold_per_language(spark):
    toxic = (F.col("id") % 2).alias("toxic")
    lang = F.col("id") % 3
    input_df = spark.range(300).select(
        F.col("id").alias("doc_id"),
        toxic,
        F.struct(F.col("id").alias("doc_id"), F.lit(0).alias("content")).alias(
            "row_key"
        ),
        F.when(F.col("id") < 6, "rare").otherwise(lang.cast("string")).alias("lang"),
        (F.get(F.lit([0.055, 0.255, 0.605]), lang.cast("int")) + 0.1 * toxic).alias(
            "score"
        ),
    )
    thresholds = toxicity.calibrate_language_thresholds(
        input_df.drop("doc_id", "toxic"), input_df
    )
    assert dict(rows(thresholds)) == pytest.approx({"0": 0.15, "1": 0.3, "2": 0.61})


@pytest.mark.parametrize("count", [0, 2])
def test_empty_tables(spark, count):
    labels = table(spark, doc_id=pa.nulls(0, pa.int64()), toxic=pa.nulls(0, pa.int32()))
    result = toxicity.score_documents(documents(spark, [(1, "text")] * count), labels)
    assert rows(result, "flagged") == [(False,)] * count
