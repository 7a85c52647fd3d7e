"""Score documents for toxicity, with per-language thresholds.

The classifier is trained on a bounded sample of the labelled documents and then scores every full
text without shuffling it. One in eight labelled texts is held out from training. Thresholds are
calibrated on the whole holdout set, per language, since scores are not comparable across languages.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.corpus import hash_sample, row_key, stored, text_or_empty
from meterlake.llm.text_cnn import Classifier, NetworkConfig, hash_texts, train
from meterlake.llm.word_arrays import Batches, split_batches
from meterlake.operators.joins import join_lookup
from meterlake.runtime import create_metadata_df
from meterlake.schemas import BIGINT, build_schema

_CALIBRATION_MODULUS = 8
_SCORE_BINS = 100
_SCORES_SCHEMA = (
    "row_key struct<doc_id: long, content: long>, lang string, score double"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Per-label sample limits and the fallback threshold for languages with few labels."""

    max_texts: int = 4000
    max_bytes: int = 12 * 2**20
    default_threshold: float = 0.3
    min_calibration_texts: int = 10
    network: NetworkConfig = NetworkConfig()


def _is_calibration_row() -> Column:
    """Split by content hash, so duplicates of a training text cannot leak into calibration."""
    return F.pmod("row_key.content", _CALIBRATION_MODULUS) == 0


def _aggregate_labels(labels: DataFrame) -> DataFrame:
    """Return one label per ``doc_id``, which is toxic if any of its rows is."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    toxic = F.max(F.col("toxic") > 0).cast("int").alias("toxic")
    return stored(valid_labels.groupBy("doc_id").agg(toxic), "labels")


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> list[tuple[str, int]]:
    """Hash-sample distinct full texts for each label, up to ``max_texts`` and ``max_bytes``."""
    text = text_or_empty()
    sizes = docs.select(row_key().alias("row_key"), F.octet_length(text).alias("size"))
    labelled = join_lookup(sizes.select("*", "row_key.doc_id"), labels, ["doc_id"])
    candidates = labelled.filter(~_is_calibration_row()).groupBy(
        "row_key.content", "size"
    )
    candidates = stored(candidates.agg(F.max("toxic").alias("toxic")), "labelled")
    label_by_hash = {}
    for label in (0, 1):
        bytes_left = config.max_bytes
        label_candidates = candidates.filter(F.col("toxic") == label)
        for row in hash_sample(label_candidates, F.col("content"), config.max_texts):
            if row["size"] <= bytes_left:
                bytes_left, label_by_hash[row.content] = bytes_left - row["size"], label
    sampled_hashes = create_metadata_df(
        docs.sparkSession, zip(label_by_hash), build_schema({"content": BIGINT})
    )
    texts = docs.select(row_key()["content"].alias("content"), text.alias("text"))
    texts = texts.join(F.broadcast(sampled_hashes), "content", "semi").dropDuplicates(
        ["content"]
    )
    return [
        (text, label_by_hash[content_hash])
        for content_hash, text in sorted(texts.collect())
    ]


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier to predict ``labels.toxic`` from the text alone.

    Near-duplicates would make the model overfit their rare words, so texts are deduplicated per
    label by a MinHash signature of their bigrams. Null labels and labels without a document are
    ignored. With no labels, every text gets the same low score.
    """
    sample = _sample_training_texts(docs, _aggregate_labels(labels), config)
    deduplicated = {}
    hashed_texts = hash_texts([text for text, _ in sample], config.network.hash_bits)
    for buckets, (text, label) in zip(hashed_texts, sample):
        bigram_hashes = buckets[:-1, 0] * np.uint32(0x9E3779B1) + buckets[1:, 0]
        deduplicated.setdefault(
            (label, tuple(np.unique(bigram_hashes)[:2]) or text), buckets
        )
    train_labels = np.array([label for label, _ in deduplicated], float)
    return train(list(deduplicated.values()), train_labels, config.network)


def _score_batches(classifier: Classifier, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        scores = pa.array(classifier.scores(batch["text"]))
        yield batch.drop_columns("text").append_column("score", scores)


def calibrate_language_thresholds(
    scores: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the F1-maximizing ``threshold`` for each ``lang`` with enough texts of both labels.

    Ties go to the threshold closest to the default.
    """
    labelled = join_lookup(
        scores.select("*", "row_key.doc_id"), _aggregate_labels(labels), ["doc_id"]
    )
    score_bin = F.least(
        F.floor(F.col("score") * _SCORE_BINS), F.lit(_SCORE_BINS - 1)
    ).alias("level")
    histogram = (
        labelled.filter(_is_calibration_row() & F.col("lang").isNotNull())
        .groupBy("lang", score_bin)
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
    )
    lang_window = Window.partitionBy("lang")
    desc_window = lang_window.orderBy(F.desc("level"))
    n_toxic = F.sum("toxic").over(lang_window)
    n_texts = F.sum("texts").over(lang_window)
    f1 = (
        2
        * F.sum("toxic").over(desc_window)
        / (F.sum("texts").over(desc_window) + n_toxic)
    )
    # Every threshold down to the next non-empty bin flags the same texts.
    min_bin = F.lead("level", 1, -1).over(desc_window) + 1
    max_bin = F.col("level")
    default = config.default_threshold
    clamped_default = F.greatest(
        min_bin / _SCORE_BINS, F.least(max_bin / _SCORE_BINS, F.lit(default))
    )
    candidates = histogram.select(
        "lang",
        f1.alias("f1"),
        clamped_default.alias("threshold"),
        F.least(n_toxic, n_texts - n_toxic).alias("rarer"),
    )
    sort_key = F.struct("f1", -F.abs(F.col("threshold") - default), "threshold")
    eligible = candidates.filter(F.col("rarer") >= config.min_calibration_texts)
    return eligible.groupBy("lang").agg(
        F.max_by("threshold", sort_key).alias("threshold")
    )


def score_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return one row per input row with ``score``, its language's ``threshold`` and ``flagged``.

    The score depends only on the text, and null text is treated as empty. A null language uses the
    default threshold. Very long texts are scored in full, in chunks of a few thousand words.
    Duplicate rows are preserved. Empty input returns no rows. Other columns are ignored.
    """
    score_fn = partial(_score_batches, fit_classifier(docs, labels, config))
    input_df = docs.select(
        row_key().alias("row_key"),
        F.col("lang").cast("string"),
        text_or_empty().alias("text"),
    )
    scores = stored(input_df.mapInArrow(score_fn, _SCORES_SCHEMA), "scores")
    thresholds = stored(
        calibrate_language_thresholds(scores, labels, config), "thresholds"
    )
    threshold = F.coalesce("threshold", F.lit(config.default_threshold))
    return join_lookup(scores, thresholds, ["lang"], "left").select(
        "row_key.doc_id",
        "score",
        "lang",
        threshold.alias("threshold"),
        (F.col("score") >= threshold).alias("flagged"),
    )
