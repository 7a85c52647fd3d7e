"""Count tokens per field or section of a document.

Encoding sections separately would count tokens that the model never sees, because tokens merge
across section boundaries. Each document is therefore encoded once, in full. The tokens' character
spans are then matched to sections, and an attribution rule assigns tokens that span several.
"""

import base64
import os
import re
from collections.abc import Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.corpus import text_or_empty
from meterlake.llm.word_arrays import Batches, split_batches

# A token that crosses a boundary goes to the section of its first character, to the section with
# most of its characters (the earlier one on a tie), or to each in proportion to its characters.
ATTRIBUTION_RULES = ("first", "largest", "proportional")

# Pre-tokenization pattern for byte-level BPE vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

_MAX_VOCABULARY_BYTES = 2**26
_LINE = re.compile(r"[^\n]+\n*")
_LONG_WHITESPACE = re.compile(
    r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{10000,}(?=[\S\x1c-\x1f])"
)
_SECTION_TYPE = pa.struct(
    {
        "name": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "tokens": pa.float64(),
    }
)
_COUNTS_SCHEMA = (
    "doc_id long, n_tokens long, n_crossing long, unassigned_tokens double, "
    "sections array<struct<name: string, start: long, end: long, tokens: double>>"
)


class Tokenizer:
    """Byte-level BPE tokenizer built from rank file contents. Special tokens are plain text."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        pairs = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._chars, self._continues = np.zeros((2, max(ranks.values()) + 1), np.int64)
        for token, rank in ranks.items():
            self._chars[rank] = sum(byte & 0xC0 != 0x80 for byte in token)
            self._continues[rank] = token[0] & 0xC0 == 0x80

    def encode(self, text: str) -> np.ndarray:
        encode = partial(self._encoding.encode_to_numpy, disallowed_special=())
        try:
            return encode(text)
        except ValueError:
            # The pre-tokenizer's stack overflows on very long whitespace runs. It splits before a
            # run's last character anyway, so splitting there first gives the same tokens.
            splits = [
                0,
                *(run.end() - 1 for run in _LONG_WHITESPACE.finditer(text)),
                len(text),
            ]
            return np.concatenate(
                [encode(text[a:b]) for a, b in zip(splits, splits[1:])]
            )

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return token start and end offsets, widened to cover partial characters in full."""
        token_ids = self.encode(text)
        char_counts = self._chars[token_ids]
        ends = np.cumsum(char_counts)
        return ends - char_counts - self._continues[token_ids], ends


def attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, edges: np.ndarray, rule: str
) -> tuple[np.ndarray, int]:
    """Return token counts per bin of the sorted ``edges``, and how many tokens cross an edge."""
    first_bin = np.searchsorted(edges, starts, "right") - 1
    crossing = np.flatnonzero(ends > edges[first_bin + 1])
    counts = np.bincount(first_bin, minlength=len(edges) - 1).astype(float)
    if rule == "first" or not len(crossing):
        return counts, len(crossing)
    starts = starts[crossing]
    ends = ends[crossing]
    first_bin = first_bin[crossing]
    n_bins = np.searchsorted(edges, ends, "left") - first_bin
    token_idx = np.repeat(np.arange(len(crossing)), n_bins)
    offsets = np.cumsum(n_bins) - n_bins
    bin_idx = first_bin[token_idx] + np.arange(len(token_idx)) - offsets[token_idx]
    overlap = np.minimum(ends[token_idx], edges[bin_idx + 1]) - np.maximum(
        starts[token_idx], edges[bin_idx]
    )
    np.subtract.at(counts, first_bin, 1)
    if rule == "largest":
        np.add.at(
            counts, bin_idx[np.lexsort((bin_idx, -overlap, token_idx))[offsets]], 1
        )
    else:
        np.add.at(counts, bin_idx, overlap / (ends - starts)[token_idx])
    return counts, len(crossing)


def _line_sections(text: str) -> list[tuple]:
    return [
        ("body" if i else "title", *line.span())
        for i, line in enumerate(_LINE.finditer(text))
    ]


def _parse_sections(sections: list[dict] | None) -> list[tuple]:
    bounded = (s for s in sections or () if s and None not in (s["start"], s["end"]))
    return sorted(
        ((s["name"], s["start"], s["end"]) for s in bounded), key=lambda s: s[1:]
    )


def _count_token_batches(
    rank_file: Broadcast, pattern: str, rule: str, batches: Batches
) -> Batches:
    tokenizer = None
    for batch in split_batches(batches, "text"):
        tokenizer = tokenizer or Tokenizer(rank_file.value, pattern)
        texts = [raw.decode(errors="replace") for raw in batch["text"].to_pylist()]
        if "sections" in batch.column_names:
            all_sections = map(_parse_sections, batch["sections"].to_pylist())
        else:
            all_sections = map(_line_sections, texts)
        rows = []
        for text, sections in zip(texts, all_sections):
            bounds = [
                0,
                *(pos for _, start, end in sections for pos in (start, end)),
                len(text),
            ]
            edges = np.minimum(np.maximum.accumulate(bounds), len(text))
            starts, ends = tokenizer.spans(text)
            counts, n_crossing = attribute_tokens(starts, ends, edges, rule)
            names = (name for name, _, _ in sections)
            section_rows = zip(
                names,
                edges[1:-1:2].tolist(),
                edges[2::2].tolist(),
                counts[1::2].tolist(),
            )
            rows.append((len(ends), n_crossing, counts[::2].sum(), list(section_rows)))
        column_types = (pa.int64(), pa.int64(), pa.float64(), pa.list_(_SECTION_TYPE))
        yield pa.record_batch(
            [batch["doc_id"], *map(pa.array, zip(*rows), column_types)],
            ["doc_id", "n_tokens", "n_crossing", "unassigned_tokens", "sections"],
        )


def join_fields(
    docs: DataFrame, fields: Sequence[str], separator: str = "\n\n"
) -> DataFrame:
    """Return ``doc_id``, the fields concatenated as ``text``, and their offsets as ``sections``.

    Null fields are treated as empty.
    """
    values = [text_or_empty(name) for name in fields]
    sections = []
    start = F.lit(0)
    for name, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *values).alias("text")
    return docs.select("doc_id", text, F.array(*sections).alias("sections"))


def count_tokens(
    docs: DataFrame,
    vocabulary: str | None = None,
    sections: str | None = None,
    rule: str = "largest",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return one row per input row with ``n_tokens`` and the ``tokens`` in each of ``sections``.

    ``vocabulary`` is the path of a rank file, which only the driver needs to read; the default is
    in the ``TOKENIZER_DIR`` directory. ``sections`` names an array column of ``name``, ``start``
    and ``end``, with offsets in code points. Without it, each line with its line breaks is a
    section: the first is the title and the others are body. Tokens outside all sections are
    reported as ``unassigned_tokens``, so the counts always sum to the total. No shuffle is needed.

    Null text is treated as empty. Sections with null bounds are dropped, and the others are clipped
    to the text and to the end of the previous section. Duplicate rows are preserved. Very long
    texts are not truncated. Empty input returns no rows. Other columns are ignored, regardless of
    their names.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"The rule must be one of {ATTRIBUTION_RULES}.")
    if not vocabulary and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a vocabulary, or set TOKENIZER_DIR to find {DEFAULT_VOCABULARY}."
        )
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a vocabulary.")
    rank_file = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        text_or_empty().cast("binary").alias("text"),
        *([F.col(sections).alias("sections")] if sections else []),
    )
    return input_df.mapInArrow(
        partial(_count_token_batches, rank_file, pattern, rule), _COUNTS_SCHEMA
    )
