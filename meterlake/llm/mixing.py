"""Sample sources according to target weights, with a cap on epochs per source.

The word budget is allocated to sources in proportion to their weights. A source that would exceed
the epoch limit is capped, and the excess is redistributed among the others (water-filling).
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.corpus import WORD_PATTERN, row_key, stored, text_or_empty
from meterlake.operators.joins import join_lookup
from meterlake.operators.ordering import with_row_number, with_running_total

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Word budget as a multiple of the corpus size, maximum epochs per source, and random seed."""

    budget_share: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weights:
    """Assign weights by source name, using ``default`` for unlisted sources."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("Weights must not be negative.")
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(w))
        for name, w in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", F.col("source").isNull())
        weight_index = (F.col("place") - 1) % len(weights)
        weight = F.get(F.lit([float(w) for w in weights]), weight_index.cast("int"))
        numbered = with_row_number(with_null_flag, "place", ["unnamed", "source"])
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def allocate_targets(sources: DataFrame, config: MixConfig = MixConfig()) -> DataFrame:
    """Add each source's ``target`` word count, based on its ``source_size`` and ``weight``.

    Each iteration runs one aggregation and caps at least one more source, until convergence. If
    every source is capped before the budget is exhausted, the remainder is left unallocated.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(config.max_epochs)
    scale = 0.0
    prev_num_capped = None
    while scale < math.inf:
        is_capped = (weight > 0) & (cap <= scale * weight)
        num_capped, total_words, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(size),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped:
            break
        prev_num_capped = num_capped
        remaining_budget = config.budget_share * (total_words or 0) - (
            capped_words or 0
        )
        scale = (
            max(scale, remaining_budget / uncapped_weight)
            if uncapped_weight
            else math.inf
        )
    target = F.when(weight > 0, F.least(cap, scale * weight)).otherwise(0.0)
    return sources.withColumn("target", target)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("source_key")


def _turn(key: Column, config: MixConfig) -> Column:
    """Return a document's pseudorandom sort key, which depends only on its row key and the seed."""
    return F.struct(
        F.xxhash64(F.lit(config.seed), key).alias("draw"), key.alias("row_key")
    )


def _sample_copy_counts(
    docs: DataFrame, weights: Weights, config: MixConfig
) -> DataFrame:
    """Return one row per distinct document, with its input ``rows`` and the ``copies`` of each.

    ``copies`` is the source's number of full ``epochs``, plus one for the documents that come first
    in the source's sampling order.
    """
    word_counts = docs.select(
        row_key("source").alias("row_key"),
        F.col("source").cast("string"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    distinct_docs = stored(
        word_counts.groupBy(*word_counts.columns).agg(F.count("*").alias("rows")),
        "sizes",
    )
    doc_words = F.col("size") * F.col("rows")
    sources = distinct_docs.groupBy("source").agg(
        F.sum(doc_words).alias("source_size"), F.count("*").alias("documents")
    )
    targets = allocate_targets(stored(weights(sources), "sources"), config)

    with_sort_key = distinct_docs.withColumn(
        "draw", _turn(F.col("row_key"), config)["draw"]
    )
    cumulative = with_running_total(
        with_sort_key, doc_words, ["draw", "row_key"], ["source"]
    )
    lookup = targets.select(_source_key(), "source_size", "target", "documents")
    with_targets = join_lookup(
        cumulative.select("*", _source_key()),
        lookup,
        ["source_key"],
        frequency="documents",
    )
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    remaining_words = F.col("target") - full_epochs * F.col("source_size")
    has_extra_copy = F.col("running_total") - doc_words / 2 < remaining_words
    copies = full_epochs + has_extra_copy.cast("long")
    return with_targets.withColumns(
        {"epochs": full_epochs.cast("int"), "copies": copies.cast("int")}
    )


def plan_mix(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return one row per input row with its ``copies`` in the mix and their words (``taken``).

    Every document in a source is included once per full epoch. For the remaining partial epoch,
    documents are sampled in a seeded order until the target is met to within half a document, where
    duplicate rows count as one document. Sampling is independent of partitioning.

    Null text has zero words. A null source is treated as a separate source. Duplicate rows are all
    counted and are sampled together. A source with no words has a target of 0. Long texts are not
    truncated. Empty input returns no rows. Other columns are ignored, regardless of their names.
    """
    copy_counts = _sample_copy_counts(docs, weights, config)
    return copy_counts.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
        "source",
        "copies",
    )


def mix_documents(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row as many times as :func:`plan_mix` specifies, preserving all columns.

    The plan is reduced to one row per source: its full epochs and the largest sort key that gets an
    extra copy. Each document computes its own sort key, which avoids shuffling the texts.
    """
    extra_copy_key = F.when(
        F.col("copies") > F.col("epochs"), _turn(F.col("row_key"), config)
    )
    quotas = (
        _sample_copy_counts(docs, weights, config)
        .groupBy("source_key")
        .agg(
            F.max("epochs").alias("epochs"),
            F.max(extra_copy_key).alias("last_turn"),
            F.sum("rows").alias("rows"),
        )
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        _source_key(),
        _turn(row_key("source"), config).alias("turn"),
    )
    with_quotas = join_lookup(
        keyed_docs, stored(quotas, "quotas"), ["source_key"], frequency="rows"
    )
    copies = F.col("epochs") + F.when(F.col("turn") <= F.col("last_turn"), 1).otherwise(
        0
    )
    repeated = with_quotas.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(True), copies))
    )
    return repeated.select("document.*")
