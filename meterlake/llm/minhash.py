"""Executor-side shingling, MinHash signature computation and similarity checks.

Each shingle is represented by a 64-bit hash of its words. A signature stores 16 bits per minimum,
so two different minima collide with probability 1 in 65,536.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterlake.llm.word_arrays import Batches, hash_strings, split_batches, split_words

BYTES_PER_MINHASH = 2

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 256
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two sets of similarity ``s`` share no band with probability ``(1 - s ** band_rows) ** bands``.
    With the defaults that is 2 in a million at the threshold, and 5 in a billion at 0.8.
    ``block_rows`` is the approximate maximum number of texts per block; a long text counts as
    several.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_rows: int = 5
    block_rows: int = 512
    seed: int = 0

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    @property
    def min_agreement(self) -> int:
        """Number of matching minima a candidate needs: five standard errors below the threshold."""
        threshold = self.min_percent / 100
        standard_error = math.sqrt(threshold * (1 - threshold) / self.hashes)
        return math.floor((threshold - _STANDARD_ERRORS * standard_error) * self.hashes)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct shingles. Fewer than ``width`` words form one shingle."""
    words = split_words(pc.ascii_lower(texts))
    for word_hashes in words.per_text(hash_strings(words.vocabulary)):
        num_shingles = max(len(word_hashes) - width + 1, 1)
        shingles = word_hashes[:num_shingles].copy()
        for offset in range(1, min(width, len(word_hashes))):
            shingles *= _WORD_MULTIPLIER
            shingles += word_hashes[offset : offset + num_shingles]
        shingles.sort()
        is_first = np.ones(len(shingles), bool)
        is_first[1:] = shingles[1:] != shingles[:-1]
        yield shingles[is_first]


def _compute_signature(
    shingles: np.ndarray, multipliers: np.ndarray, offsets: np.ndarray
) -> bytes:
    """Compute a MinHash signature with hash functions ``(multiplier * x + offset) mod 2 ** 32``."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
        hashes = keys[start : start + _SHINGLE_BATCH_SIZE, None] * multipliers
        hashes += offsets
        np.minimum(minima, hashes.min(axis=0), out=minima)
    return (minima ^ (minima >> 16)).astype("<u2").tobytes()


def sketch(settings: MinHashConfig, kept: list[str], batches: Batches) -> Batches:
    """Yield each row's ``kept`` columns plus ``n_shingles``, ``fingerprint`` and ``signature``."""
    rng = np.random.default_rng(settings.seed)
    multipliers, offsets = rng.integers(
        2**32, size=(2, settings.hashes), dtype=np.uint32
    )
    multipliers |= 1
    for batch in split_batches(batches, "text"):
        shingle_sets = list(iter_shingle_sets(batch["text"], settings.shingle_words))
        yield pa.record_batch(
            {
                **{name: batch[name] for name in kept},
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "fingerprint": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "signature": pa.array(
                    [_compute_signature(s, multipliers, offsets) for s in shingle_sets],
                    pa.binary(),
                ),
            }
        )


def list_shingles(settings: MinHashConfig, batches: Batches) -> Batches:
    """Replace the ``text`` column with a ``shingles`` array column."""
    for batch in split_batches(batches, "text"):
        shingle_sets = [
            s.view(np.int64)
            for s in iter_shingle_sets(batch["text"], settings.shingle_words)
        ]
        shingles = pa.array(shingle_sets, pa.list_(pa.int64()))
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, settings: MinHashConfig
) -> bool:
    if not len(left) or not len(right):
        return False
    intersection_size = np.count_nonzero(
        left.take(left.searchsorted(right), mode="clip") == right
    )
    return 100 * intersection_size >= settings.min_percent * (
        len(left) + len(right) - intersection_size
    )


def _link_tile(
    members: pa.StructArray, is_single_block: bool, settings: MinHashConfig
) -> set[tuple[int, int]]:
    """Merge components whose texts pass the signature and Jaccard checks, and return the edges."""
    components, blocks = (
        members.field(name).to_numpy() for name in ("component", "block")
    )
    signatures = b"".join(members.field("signature").to_numpy(zero_copy_only=False))
    minima = np.frombuffer(signatures, "<u2").reshape(-1, settings.hashes)
    labels = components.copy()
    shingle_sets = None
    min_agreement = settings.min_agreement
    for row in range(1, len(labels)):
        is_candidate = (labels[:row] != labels[row]) & (
            is_single_block | (blocks[:row] != blocks[row])
        )
        candidates = np.flatnonzero(is_candidate)
        agreement = (minima[candidates] == minima[row]).sum(axis=1, dtype=np.int16)
        candidates = candidates[
            np.argsort(-agreement)[: np.count_nonzero(agreement >= min_agreement)]
        ]
        while len(candidates):
            shingle_sets = shingle_sets or list(
                iter_shingle_sets(members.field("text"), settings.shingle_words)
            )
            candidate = candidates[0]
            candidates = candidates[1:]
            if _meets_jaccard_threshold(
                shingle_sets[row], shingle_sets[candidate], settings
            ):
                low, high = sorted((labels[row], labels[candidate]))
                labels[labels == high] = low
                candidates = candidates[labels[candidates] != low]
    return {
        edge for edge in zip(labels.tolist(), components.tolist()) if edge[0] != edge[1]
    }


def link_tiles(settings: MinHashConfig, batches: Batches) -> Batches:
    """Yield edges between the components that contain near duplicates within each tile.

    A tile holds either one block, compared with itself, or two blocks, compared with each other.
    Pairs are filtered by signature and then verified on their full shingle sets, most similar
    first. Already connected pairs are skipped, so a tile yields fewer edges than it has members.
    """
    for batch in batches:
        tiles = zip(batch["members"], batch["alone"].to_pylist())
        edges = [
            edge
            for tile, is_single_block in tiles
            for edge in _link_tile(tile.values, is_single_block, settings)
        ]
        low, high = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"low": low, "high": high})
