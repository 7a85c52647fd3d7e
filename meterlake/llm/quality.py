"""Rule-based quality filtering with host-level blocking.

A single failing page is weak evidence, but a host whose pages mostly fail is likely a spam farm,
which makes its passing pages suspect too. Each host's failure rate is shrunk towards the mean of all
hosts (empirical Bayes), more strongly for hosts with few pages, so that small hosts are not blocked
because of sampling noise.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.corpus import (
    WORD_PATTERN,
    row_key,
    stored,
    text_or_empty,
    exclude_documents,
    words,
)
from meterlake.operators.joins import join_lookup

_SYMBOL = r"[#*$%&|<>]"
_TRIGRAM_FIELDS = ("first", "second", "third")
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds.

    Failing ``min_words`` or ``max_repeat_percent`` (the base rules) rejects a document. Failing any
    document-level rule counts towards its host's failure rate.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_failure_rate: float = 0.5


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior over host failure rates. ``correlation`` is 1 / (alpha + beta + 1).

    At a correlation of 0 every host is shrunk to the mean; at 1 each keeps its observed rate.
    """

    mean: float
    correlation: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean, (failures + alpha) / (documents + alpha + beta)."""
        host_weight = self.correlation
        prior_weight = 1 - self.correlation
        return (host_weight * failures + prior_weight * self.mean) / (
            host_weight * documents + prior_weight
        )


def extract_domain(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def _sorted_trigrams(tokens: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(tokens) - 2, F.lit(0))
    slices = [
        F.slice(tokens, i + 1, n_trigrams).alias(name)
        for i, name in enumerate(_TRIGRAM_FIELDS)
    ]
    positions = F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams).alias("place")
    return F.sort_array(F.arrays_zip(*slices, positions))


def _count_words_in_repeats(trigrams: Column) -> Column:
    def is_equal(left: Column, right: Column) -> Column:
        first, second, third = (left[name] == right[name] for name in _TRIGRAM_FIELDS)
        return third & second & first

    def is_duplicate(trigram: Column, i: Column) -> Column:
        return is_equal(trigram, F.get(trigrams, i - 1)) | is_equal(
            trigram, F.get(trigrams, i + 1)
        )

    duplicates = F.filter(trigrams, is_duplicate)
    word_positions = F.transform(
        duplicates["place"], lambda pos: F.array(pos, pos + 1, pos + 2)
    )
    return F.size(F.array_distinct(F.flatten(word_positions)))


def compute_quality_metrics(
    docs: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    """Compute each row's count metrics, ``base_failed`` flag and ``failed_rules`` in one scan."""
    text = text_or_empty()
    passthrough_cols = ("row_key", "host")
    tokenized_df = docs.select(
        row_key(host_col).alias("row_key"),
        F.col(host_col).cast("string").alias("host"),
        F.regexp_count(text, F.lit(_SYMBOL)).alias("n_symbols"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    counts_df = tokenized_df.select(
        *passthrough_cols,
        "n_symbols",
        F.size("words").alias("n_words"),
        F.length(F.concat_ws("", "words")).alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _sorted_trigrams(F.col("words")).alias("windows"),
    ).withColumn("n_repeat_words", _count_words_in_repeats(F.col("windows")))
    metrics_df = counts_df.select(
        *passthrough_cols,
        "n_lines",
        *(F.col(name).cast("long") for name in _COUNT_COLUMNS),
    )

    n_words, (min_length, max_length) = F.col("n_words"), rules.mean_word_length
    violations = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines")
        > rules.max_duplicate_line_share * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    failed_rules = F.concat_ws(
        ",", *(F.when(failed, name) for name, failed in violations.items())
    )
    return metrics_df.select(
        *passthrough_cols,
        *_COUNT_COLUMNS,
        (violations["too_short"] | violations["repetitive"]).alias("base_failed"),
        failed_rules.alias("failed_rules"),
    )


def fit_prior(hosts_df: DataFrame) -> BetaPrior:
    """Fit a beta prior to ``failures`` / ``documents`` by the method of moments.

    Hosts are weighted equally. Sampling variance, which is larger for small hosts, is subtracted
    from the observed variance so that only between-host variance remains.
    """
    rate = F.col("failures") / F.col("documents")
    moments_df = hosts_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    )
    mean, variance, mean_inverse_count = moments_df.first()
    if not variance or mean_inverse_count == 1:
        return BetaPrior(mean or 0.0, 0.0)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    return BetaPrior(mean, min(max(correlation, 0.0), 1.0))


def evaluate_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``documents``, ``failures``, ``host_failure_rate`` and ``host_blocked`` per host.

    The failure rate is shrunk towards the prior mean. A host is blocked if that rate exceeds both
    ``rules.max_host_failure_rate`` and the prior mean.
    """
    by_host = metrics_df.filter(F.col("host").isNotNull()).groupBy("host")
    failures = F.count_if(F.col("failed_rules") != "").alias("failures")
    hosts_df = stored(by_host.agg(F.count("*").alias("documents"), failures), "hosts")
    prior = fit_prior(hosts_df)
    rate = prior.shrink(F.col("failures"), F.col("documents"))
    is_blocked = rate > max(rules.max_host_failure_rate, prior.mean)
    return hosts_df.withColumns({"host_failure_rate": rate, "host_blocked": is_blocked})


def evaluate_documents(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row with its quality metrics, host status and ``kept`` flag.

    A document is kept unless it fails a base rule or its host is blocked. ``host_col`` names the
    domain column; use :func:`extract_domain` to derive one from a URL.

    Null text is treated as empty and fails as too short. Rows with a null host are excluded from
    host statistics and are never blocked. Duplicate rows are preserved and counted individually.
    Long texts are not truncated. Empty input returns an empty result. Other columns are ignored,
    regardless of their names.
    """
    metrics_df = stored(compute_quality_metrics(docs, host_col, rules), "quality")
    joined_df = join_lookup(
        metrics_df, evaluate_hosts(metrics_df, rules), ["host"], "left", "documents"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return joined_df.select(
        "row_key.doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & ~is_blocked).alias("kept"),
        "failed_rules",
        "host",
        "host_failure_rate",
        is_blocked.alias("host_blocked"),
        "row_key",
    )


def filter_by_quality(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` keeps, with all input columns."""
    rejected_df = evaluate_documents(docs, host_col, rules).filter(~F.col("kept"))
    return exclude_documents(docs, row_key(host_col), rejected_df)
