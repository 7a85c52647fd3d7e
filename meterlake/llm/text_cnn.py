"""A small convolutional text classifier in numpy.

A word's vector is the sum of the hashed embeddings of the word and of its stems. Convolutions of
several widths are followed by global max pooling and a logistic output layer, so one offending
phrase contributes the same in a long text as in a short one.

The embeddings are a fixed-size, zero-initialized hash table in which every bucket is trainable.
Only nonzero rows are kept after training, which makes the model small enough to send to executors.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.boosting import sigmoid
from meterlake.llm.word_arrays import hash_strings, split_words

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_STEM_LENGTHS = (4, 5)
_WORDS_AT_ONCE = 4096
_TEXT_BATCH_SIZE = 512
# Damps an embedding's updates until its accumulated gradient magnitude reaches about this value.
_WORD_DAMPING = 0.5


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and training hyperparameters.

    Training uses log-mean-exp pooling, with the temperature annealed from ``first_temperature`` to
    ``last_temperature``. Gradients initially reach every word of a text and finally only the
    maximum activation, matching inference. ``shrinkage`` regularizes each embedding towards zero
    on every epoch, and buckets with a document frequency not much above ``prior_texts`` are
    down-weighted. Without both, a rare word could overfit one training text and cause false
    positives on unseen texts.
    """

    hash_bits: int = 24
    dimensions: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 3
    batch_size: int = 32
    steps: int = 300
    learning_rate: float = 0.05
    word_rate: float = 0.4
    shrinkage: float = 0.03
    prior_texts: float = 2.0
    first_temperature: float = 1.0
    last_temperature: float = 0.004
    seed: int = 0


def _hash_words(texts: pa.Array, hash_bits: int):
    """Return the tokenized texts and the hash buckets of each distinct word and its stems."""
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    cleaned = [
        text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace")
        for text in raw_texts
    ]
    words = split_words(pa.array(cleaned, pa.large_string()))
    normalized = pc.utf8_trim(pc.utf8_lower(words.vocabulary), "«»“”„‘’¡¿…–—")
    stems = [pc.utf8_slice_codeunits(normalized, 0, length) for length in _STEM_LENGTHS]
    hashes = [
        hash_strings(terms) + np.uint64(i)
        for i, terms in enumerate([normalized, *stems])
    ]
    return words, (np.stack(hashes, axis=1) % np.uint64(2**hash_bits)).astype(np.int64)


def hash_texts(texts: list[str], hash_bits: int) -> Iterator[np.ndarray]:
    """Yield an array of hash buckets for each text, with one row per word."""
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = pa.array(texts[start : start + _TEXT_BATCH_SIZE], pa.large_string())
        words, buckets = _hash_words(batch, hash_bits)
        yield from words.per_text(buckets.astype(np.uint32))


@dataclass
class Classifier:
    """Text CNN weights. Row 0 of ``embeddings`` is all zeros and is used for unknown buckets."""

    hash_bits: int
    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.buckets, buckets)
        return np.where(np.append(self.buckets, -1)[indices] == buckets, indices + 1, 0)

    def padded(self, values: np.ndarray) -> np.ndarray:
        padding = np.zeros((len(self.filters), values.shape[1]), values.dtype)
        return np.concatenate([padding, values, padding])

    def responses(self, vectors: np.ndarray) -> np.ndarray:
        """Convolve each filter over the word vectors, without adding the bias."""
        n_windows = len(vectors) - len(self.filters) + 1
        return sum(
            kernel @ vectors[i : i + n_windows].T
            for i, kernel in enumerate(self.filters)
        )

    def pool(self, vectors: np.ndarray) -> np.ndarray:
        """Max-pool each filter over the padded word vectors, then apply the bias and ReLU."""
        overlap = len(self.filters) - 1
        starts = range(0, len(vectors) - overlap, _WORDS_AT_ONCE)
        span = _WORDS_AT_ONCE + overlap
        maxima = [
            self.responses(vectors[start : start + span]).max(axis=1)
            for start in starts
        ]
        return np.maximum(np.max(maxima, axis=0) + self.filter_bias, 0)

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, buckets = _hash_words(texts, self.hash_bits)
        vectors = self.embeddings[self.rows_of(buckets)].sum(axis=1)
        pooled = np.array(
            [self.pool(self.padded(text)) for text in words.per_text(vectors)]
        )
        return sigmoid(
            (pooled * self.output).sum(axis=1, dtype=float) + self.output_bias[0]
        )


class Gradients(NamedTuple):
    """Parameter gradients. ``embeddings`` is sparse and covers only the indices in ``rows``."""

    rows: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def _init_classifier(texts: list[np.ndarray], config: NetworkConfig) -> Classifier:
    """Initialize random filters and zero embeddings. Unseen buckets stay zero, so need no row."""
    rng = np.random.default_rng(config.seed)
    buckets = np.unique(np.concatenate([np.zeros(0, np.int64), *map(np.unique, texts)]))
    widths = np.repeat(config.widths, config.filters_per_width)
    filters = np.abs(rng.normal(0, 0.5, (widths.max(), len(widths), config.dimensions)))
    filters *= ((np.arange(widths.max())[:, None] < widths) / widths)[:, :, None]
    embeddings = np.zeros((len(buckets) + 1, config.dimensions))
    head = (np.full(len(widths), 0.1), np.full(len(widths), 0.3), np.full(1, -2.5))
    params = (param.astype(np.float32) for param in (embeddings, filters, *head))
    return Classifier(config.hash_bits, buckets, *params)


def compute_gradients(
    model: Classifier, texts: list[np.ndarray], labels: np.ndarray, temperature: float
) -> Gradients:
    """Compute gradients of the summed logistic loss over padded texts of embedding row indices.

    A filter's activations ``r`` are pooled as ``temperature * log(mean(exp(r / temperature)))``.
    """
    max_width = len(model.filters)
    sizes = np.array([len(text) for text in texts])
    word_rows = np.concatenate([*texts, texts[0][: max_width - 1]])
    starts = np.cumsum(sizes) - sizes
    n_windows = sizes.sum()
    vectors = sum(model.embeddings.take(rows, axis=0) for rows in word_rows.T)
    activations = model.responses(vectors)
    maxima = np.maximum.reduceat(activations, starts, axis=1)
    weights = np.exp(
        np.maximum((activations - maxima.repeat(sizes, axis=1)) / temperature, -40)
    )
    totals = np.add.reduceat(weights, starts, axis=1)
    pooled = np.maximum(
        (maxima + temperature * np.log(totals / sizes)).T + model.filter_bias, 0
    )

    errors = sigmoid(pooled @ model.output + model.output_bias) - labels
    d_pooled = errors[:, None] * model.output * (pooled > 0)
    d_activations = weights * (d_pooled.T / totals).astype(weights.dtype).repeat(
        sizes, axis=1
    )
    d_vectors = np.zeros(vectors.shape[::-1], vectors.dtype)
    for i, kernel in enumerate(model.filters):
        d_vectors[:, i : i + n_windows] += kernel.T @ d_activations
    encoded_rows = pa.array(word_rows.T.ravel()).dictionary_encode()
    indices = encoded_rows.indices.to_numpy()
    d_embeddings = [
        np.bincount(indices, np.tile(grad, word_rows.shape[1])) for grad in d_vectors
    ]
    return Gradients(
        rows=encoded_rows.dictionary.to_numpy(),
        embeddings=np.stack(d_embeddings, axis=1),
        filters=np.stack(
            [d_activations @ vectors[i : i + n_windows] for i in range(max_width)]
        ),
        filter_bias=d_pooled.sum(axis=0),
        output=errors @ pooled,
        output_bias=errors.sum(keepdims=True),
    )


def train(
    texts: list[np.ndarray], labels: np.ndarray, config: NetworkConfig = NetworkConfig()
) -> Classifier:
    """Fit a classifier to the output of :func:`hash_texts` with AdaGrad (Duchi et al., 2011).

    The embeddings use its dual-averaging form: each row is its accumulated gradient,
    soft-thresholded by the cumulative shrinkage, so uninformative words return to exactly zero.
    """
    model = _init_classifier(texts, config)
    rng = np.random.default_rng(config.seed)
    text_rows = [model.padded(model.rows_of(text).astype(np.int32)) for text in texts]
    params = [model.filters, model.filter_bias, model.output, model.output_bias]
    sq_sums = [np.zeros_like(param) for param in params]
    filter_mask = model.filters != 0
    neg_grad_sums = np.zeros_like(model.embeddings)
    word_sq_sums = np.zeros((len(model.embeddings), 1))
    doc_freq = np.bincount(np.concatenate([[0], *map(np.unique, text_rows)]))[:, None]
    freq_weight = (doc_freq / (doc_freq + config.prior_texts)) ** 2
    temperatures = np.geomspace(
        config.first_temperature, config.last_temperature, config.steps
    )
    for step, temperature in enumerate(temperatures.tolist() if texts else [], 1):
        batch = rng.integers(len(texts), size=config.batch_size)
        grads = compute_gradients(
            model, [text_rows[i] for i in batch], labels[batch], temperature
        )
        dense_grads = (
            grads.filters * filter_mask,
            grads.filter_bias,
            grads.output,
            grads.output_bias,
        )
        for param, grad, sq_sum in zip(params, dense_grads, sq_sums):
            sq_sum += grad**2
            param -= config.learning_rate * grad / (np.sqrt(sq_sum) + 1e-3)

        rows = grads.rows
        epochs = step * config.batch_size / len(texts)
        neg_grad_sums[rows] -= grads.embeddings
        word_sq_sums[rows] += np.mean(grads.embeddings**2, axis=1, keepdims=True)
        grad_rms = (
            np.sqrt(np.mean(neg_grad_sums[rows] ** 2, axis=1, keepdims=True)) + 1e-12
        )
        shrink_factor = np.maximum(1 - config.shrinkage * epochs / grad_rms, 0)
        rate = config.word_rate / (_WORD_DAMPING + np.sqrt(word_sq_sums[rows]))
        model.embeddings[rows] = (
            rate * freq_weight[rows] * shrink_factor * neg_grad_sums[rows]
        )
        model.embeddings[0] = 0

    nonzero_rows = np.flatnonzero(model.embeddings.any(axis=1))
    embeddings = model.embeddings[[0, *nonzero_rows]]
    return replace(
        model, buckets=model.buckets[nonzero_rows - 1], embeddings=embeddings
    )
