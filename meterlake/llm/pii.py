"""PII detection and redaction.

Strict rules detect values that are identifiable by format alone. In addition, high-recall patterns
generate overlapping candidate spans, boosted trees score each one on format and context features,
and a per-kind threshold tuned on held-out examples decides which candidates are accepted.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.boosting import BoostedTrees, fit_trees
from meterlake.llm.corpus import hash_sample, text_or_empty
from meterlake.llm.pii_examples import (
    Example,
    generate_synthetic_examples,
    parse_annotated_examples,
)
from meterlake.llm.pii_spans import (
    COMBINED_PREFILTER_PATTERN,
    PII_KINDS,
    Span,
    find_candidate_spans,
    features,
    find_strict_spans,
)
from meterlake.llm.word_arrays import Batches, split_batches

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "strict": pa.bool_()}
)
_SPANS_SCHEMA = "doc_id long, spans array<struct<kind: string, start: long, end: long, strict: boolean>>"
_HOLDOUT_INTERVAL = 4
_SCORING_BATCH_SIZE = 4096
# Beta of the F-score that thresholds maximise. False negatives cost more than false positives.
_RECALL_WEIGHT = 2
# Sorted so that ties resolve to the threshold closest to 0.5.
_THRESHOLDS = np.array(
    sorted(np.arange(1, 100) / 100, key=lambda threshold: abs(threshold - 0.5))
)


@dataclass(frozen=True)
class PiiDetector:
    trees: BoostedTrees
    thresholds: dict[str, float]

    def find(self, text: str) -> list[tuple[Span, bool]]:
        """Return ``(span, is_strict)`` pairs sorted by kind and start offset.

        Candidates are accepted in descending order of probability. A candidate is skipped if it
        overlaps an accepted one or is fully covered by strict spans.
        """
        strict_spans = find_strict_spans(text)
        coverage = bytearray(len(text))
        accepted = []
        for _, start, end in strict_spans:
            coverage[start:end] = b"s" * (end - start)
        candidates = [
            span
            for span in find_candidate_spans(text)
            if 0 in coverage[span.start : span.end]
        ]
        probs = []
        for offset in range(0, len(candidates), _SCORING_BATCH_SIZE):
            rows = [
                features(text, span)
                for span in candidates[offset : offset + _SCORING_BATCH_SIZE]
            ]
            probs += self.trees.probabilities(np.array(rows, float)).tolist()
        for prob, span in sorted(zip(probs, candidates), reverse=True):
            if (
                prob >= self.thresholds[span.kind]
                and b"a" not in coverage[span.start : span.end]
            ):
                coverage[span.start : span.end] = b"a" * (span.end - span.start)
                accepted.append(span)
        detections = [(span, True) for span in strict_spans] + [
            (span, False) for span in accepted
        ]
        return sorted(
            detections,
            key=lambda pair: (
                PII_KINDS.index(pair[0].kind),
                pair[0].start,
                pair[0].end,
            ),
        )


def _f_scores(probs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the F-beta score, up to a constant factor, at each candidate threshold."""
    predicted = probs >= _THRESHOLDS[:, None]
    return (predicted & labels).sum(1) / (
        predicted.sum(1) + _RECALL_WEIGHT**2 * labels.sum() + 1e-9
    )


def _featurize_candidates(examples: Iterable[Example]) -> list[np.ndarray]:
    """Return feature, label and kind arrays for the candidate spans, or ``[]`` if there are none."""
    rows = [
        (features(text, span), span in true_spans, span.kind)
        for text, true_spans in examples
        for span in find_candidate_spans(text)
    ]
    return [np.array(values) for values in zip(*rows)]


def fit_detector(
    examples: Iterable[Example],
    max_examples: int = 8000,
    others: Iterable[Example] = (),
) -> PiiDetector:
    """Train a detector on up to ``max_examples`` labelled texts, holding out a quarter of them.

    Thresholds are tuned on the holdout set and ``others``, weighted equally. Use ``others`` for
    examples from a different source: the holdout set shares its formats with the training set, so
    it overestimates performance.
    """
    train_examples = list(islice(examples, max_examples))
    holdout = train_examples[1::_HOLDOUT_INTERVAL]
    del train_examples[1::_HOLDOUT_INTERVAL]
    if not (train_data := _featurize_candidates(train_examples)):
        raise ValueError("The examples hold no candidate to learn from.")
    trees = fit_trees(*train_data[:2])
    scores_by_kind = {kind: np.zeros(len(_THRESHOLDS)) for kind in PII_KINDS}
    for feature_matrix, labels, kinds in filter(
        None, map(_featurize_candidates, (holdout, others))
    ):
        probs = trees.probabilities(feature_matrix)
        for kind, scores in scores_by_kind.items():
            scores += _f_scores(probs[kinds == kind], labels[kinds == kind])
    return PiiDetector(
        trees,
        {
            k: float(_THRESHOLDS[scores.argmax()])
            for k, scores in scores_by_kind.items()
        },
    )


def fit_on_corpus(
    docs: DataFrame,
    max_snippets: int = 1000,
    snippet_chars: int = 160,
    examples: int = 8000,
) -> PiiDetector:
    """Train a detector on synthetic values inserted into a bounded sample of corpus snippets.

    Each snippet starts at a pseudo-random offset within its document.
    """
    text = text_or_empty()
    start = F.pmod(
        F.xxhash64("doc_id"), F.greatest(F.length(text) - snippet_chars + 1, F.lit(1))
    )
    snippet = F.substring(text, (start + 1).cast("int"), snippet_chars)
    snippets_df = docs.select("doc_id", snippet.alias("text"))
    sample = hash_sample(snippets_df, F.struct("doc_id", "text"), max_snippets)
    synthetic_examples = generate_synthetic_examples(
        [row.text for row in sample], examples
    )
    return fit_detector(synthetic_examples, examples, parse_annotated_examples())


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans are merged and take the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += (text[cursor:start], f"[{kind.upper()}]")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def _scan_batches(detector: PiiDetector, with_text: bool, batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        spans = [[] for _ in range(batch.num_rows)]
        texts = with_text and batch["text"].to_pylist()
        prefilter_mask = pc.match_substring_regex(
            batch["text"], COMBINED_PREFILTER_PATTERN
        )
        for row_idx in pc.indices_nonzero(prefilter_mask).to_pylist():
            text = (
                batch["text"][row_idx].as_buffer().to_pybytes().decode(errors="replace")
            )
            detections = detector.find(text)
            spans[row_idx] = [(*span, is_strict) for span, is_strict in detections]
            if with_text:
                texts[row_idx] = redact(text, (span for span, _ in detections))
        columns = {
            "doc_id": batch["doc_id"],
            "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
        }
        yield pa.record_batch(
            columns | ({"redacted": pa.array(texts)} if with_text else {})
        )


def detect_pii(
    docs: DataFrame, detector: PiiDetector, with_text: bool = False
) -> DataFrame:
    """Return the PII ``spans`` of each input row, plus the ``redacted`` text if ``with_text`` is set.

    Texts are scanned in full, in linear time and without a shuffle. Null text is treated as empty
    and has no spans. Duplicate rows are preserved, and empty input returns an empty result. Other
    columns are ignored, regardless of their names.
    """
    input_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    schema = _SPANS_SCHEMA + (", redacted string" if with_text else "")
    return input_df.mapInArrow(partial(_scan_batches, detector, with_text), schema)
