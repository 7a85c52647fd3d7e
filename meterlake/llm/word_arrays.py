"""Vectorised tokenization and hashing helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

_SLICE_BYTES = 2**21


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens. Text ``i`` has ``vocabulary[ids[bounds[i] : bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def per_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the ``values`` for each text's tokens. ``values`` is indexed by vocabulary id."""
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            yield values[self.ids[start:end]]


def split_batches(batches: Iterable[pa.RecordBatch], *text_columns: str) -> Batches:
    """Split batches at row boundaries into about 2 MB of text each to bound derived array sizes."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in text_columns
        )
        starts = np.flatnonzero(
            np.diff((np.cumsum(row_sizes) - row_sizes) // _SLICE_BYTES, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = token_lists.offsets.to_numpy()
    word_offsets = np.concatenate([[0], np.cumsum(is_word)])
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_offsets[offsets - offsets[0]],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
