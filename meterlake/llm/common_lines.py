"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Only line hashes and positions are exploded, counted and joined. The positions to drop are then
joined back to each document, which is rebuilt within its own row, so the text of individual lines
is never shuffled. Everything here runs in the JVM.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.corpus import pack_with_row_key, row_key, stored, text_or_empty
from meterlake.operators.joins import join_lookup


@dataclass(frozen=True)
class CommonLineThresholds:
    """Thresholds for removing a line.

    A line is removed if its key has at least ``min_chars`` code points and appears in at least
    ``min_documents`` documents.
    """

    min_documents: int = 10
    min_chars: int = 1


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate`` but only safe on ASCII text."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def extract_line_occurrences(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return the ``row_key``, ``position``, ``key`` and ``line_hash`` of each line.

    The key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys shorter than
    ``min_chars`` are skipped. The hash has 128 bits, because 64 would collide at a trillion lines.
    """
    lines = docs.select(
        row_key().alias("row_key"), _split_lines(text_or_empty()).alias("lines")
    ).select("row_key", F.posexplode("lines").alias("position", "line"))
    trimmed = F.btrim("line", F.lit(string.whitespace))
    keys = lines.filter(F.length(trimmed) >= min_chars).withColumn(
        "key", _lower_ascii(trimmed)
    )
    hash_parts = (
        F.xxhash64(F.lit(part), "key").alias(part) for part in ("high", "low")
    )
    return keys.select(
        "row_key", "position", "key", F.struct(*hash_parts).alias("line_hash")
    )


def find_common_line_hashes(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return the ``line_hash`` and distinct ``documents`` count of each common line.

    (line, document) pairs are deduplicated first, then counted with a map-side combine. This avoids
    skew: a line that appears in every document is spread across all tasks.
    """
    pairs = occurrences.select("line_hash.*", "row_key.*").distinct()
    doc_counts = pairs.groupBy("high", "low").agg(F.count("*").alias("documents"))
    common = doc_counts.filter(F.col("documents") >= min_documents)
    return common.select(F.struct("high", "low").alias("line_hash"), "documents")


def list_common_lines(
    docs: DataFrame, thresholds: CommonLineThresholds = CommonLineThresholds()
) -> DataFrame:
    """List the lines that :func:`dedup_lines` removes.

    Returns ``line_hash``, ``key``, ``documents`` and ``occurrences``. Inspect the result to choose
    a threshold, or save it to strip the same lines from later documents. Only the keys of common
    lines are shuffled, each once per task. Edge cases are handled as in :func:`dedup_lines`.
    """
    lines = extract_line_occurrences(
        docs.select("doc_id", "text"), thresholds.min_chars
    )
    common = stored(
        find_common_line_hashes(lines, thresholds.min_documents), "common-lines"
    )
    matches = join_lookup(lines, common, ["line_hash"], frequency="documents")
    return matches.groupBy("line_hash", "key", "documents").agg(
        F.count("*").alias("occurrences")
    )


def _rebuild_documents(
    docs: DataFrame, thresholds: CommonLineThresholds, known_lines: DataFrame | None
) -> DataFrame:
    """Return each row as a ``document`` struct with ``n_lines``, ``n_dropped`` and cleaned ``text``."""
    occurrences = stored(
        extract_line_occurrences(docs, thresholds.min_chars).drop("key"), "lines"
    )
    common = find_common_line_hashes(occurrences, thresholds.min_documents)
    if known_lines is not None:
        combined = common.union(known_lines.select(*common.columns))
        common = combined.groupBy("line_hash").agg(
            F.max("documents").alias("documents")
        )
    common = stored(common, "common-lines")
    matches = join_lookup(
        occurrences, common, ["line_hash"], "left_semi", frequency="documents"
    )
    # Each collected set is bounded by the line count of a single document.
    removals = stored(
        matches.groupBy("row_key").agg(F.collect_set("position").alias("lost")),
        "losses",
    )

    text = text_or_empty("document.text")
    dropped_positions = F.col("lost")
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), dropped_positions
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
    )
    return (
        join_lookup(pack_with_row_key(docs, row_key()), removals, ["row_key"], "left")
        .withColumn("lines", _split_lines(text))
        .select(
            "document",
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.array_size(dropped_positions), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
            F.when(dropped_positions.isNull(), text)
            .otherwise(cleaned_text)
            .alias("text"),
        )
    )


def dedup_lines(
    docs: DataFrame, thresholds: CommonLineThresholds = CommonLineThresholds()
) -> DataFrame:
    """Remove common lines and return ``doc_id``, ``n_lines``, ``n_dropped`` and ``text`` per row.

    Every occurrence of a common line is removed, including repeats within a document. The remaining
    lines keep their order and content. Lines are split on line feeds only.

    A null or empty text counts as one empty line. Very long texts are processed in full, in linear
    time. Rows with the same id and text count as one document for line frequencies, but each is
    returned. A null id is treated like any other id. The ``min_documents`` threshold is inclusive.
    Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    rebuilt = _rebuild_documents(docs.select("doc_id", "text"), thresholds, None)
    return rebuilt.select("document.doc_id", "n_lines", "n_dropped", "text")


def strip_common_lines(
    docs: DataFrame,
    thresholds: CommonLineThresholds = CommonLineThresholds(),
    known_lines: DataFrame | None = None,
) -> DataFrame:
    """Remove common lines as in :func:`dedup_lines`, preserving all columns and null texts.

    ``known_lines``, the :func:`list_common_lines` output for an earlier corpus, are also removed.
    This strips boilerplate from a batch that is too small to reach the threshold on its own.
    """
    text = F.when(F.col("document.text").isNotNull(), F.col("text"))
    stripped = F.col("document").withField("text", text).alias("document")
    return (
        _rebuild_documents(docs, thresholds, known_lines)
        .select(stripped)
        .select("document.*")
    )
