import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from meterlake.llm import quality, queries
from tests.llm.corpora import documents, edge_case_rows, random_text, table, words
from tests.support import assert_rows_equal, records, rows, values

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_quality_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeats = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(tokens),
        len("".join(tokens)),
        symbols,
        len(lines) - len(set(lines)),
        repeats,
    )
    return doc_id, *counts, len(tokens) < 50 or 2 * repeats > len(tokens)


def make_host_rows(host, n_good, n_bad):
    texts = [random_text(f"{host} {n}") for n in range(n_good)] + ["too short"] * n_bad
    return [(hash((host, n)), text, "en", host) for n, text in enumerate(texts)]


def test_quality_counts_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "ab ", "\n", " \n", "#", "\t", "a b a\n", "<|>", "é"]
    input_rows = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(150)
    ] + edge_case_rows()
    result = quality.evaluate_documents(documents(spark, input_rows))
    assert_rows_equal(
        result.select(*COUNT_COLUMNS, "base_failed"),
        [expected_quality_counts(*row[:2]) for row in input_rows],
    )


def test_host_quality_query_returns_counts_for_every_document(spark, sample_dir):
    input_rows = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    result = queries.host_quality(spark, sample_dir)
    assert_rows_equal(
        result.select(*COUNT_COLUMNS, "base_failed"),
        [expected_quality_counts(*row) for row in input_rows],
    )


def test_filter_drops_low_quality_host_but_not_host_with_small_sample(
    spark, no_broadcast
):
    input_rows = (
        make_host_rows("farm", 5, 45)
        + make_host_rows("unlucky", 1, 2)
        + make_host_rows(None, 1, 30)
    )
    for n in range(30):
        input_rows += make_host_rows(f"site{n}", 18, 2)
    docs = documents(spark, input_rows)
    host_counts = Counter(values(quality.filter_by_quality(docs), "source"))
    assert (
        host_counts["farm"],
        host_counts["unlucky"],
        host_counts[None],
        host_counts["site3"],
    ) == (0, 1, 1, 18)


def test_fit_prior_recovers_parameters_from_simulated_hosts(spark):
    rng = random.Random(2)
    sizes = [rng.randint(2, 60) for _ in range(4000)]
    failures = [
        sum(rng.random() < p for p in [rng.betavariate(2, 8)] * n) for n in sizes
    ]
    prior = quality.fit_prior(table(spark, documents=sizes, failures=failures))
    assert (prior.mean, prior.correlation) == pytest.approx((0.2, 1 / 11), rel=0.1)


def test_filter_keeps_good_pages_when_only_host_is_low_quality(spark):
    assert (
        quality.filter_by_quality(
            documents(spark, make_host_rows("only", 2, 8))
        ).count()
        == 2
    )


def test_filter_preserves_columns_and_evaluates_rows_independently(spark):
    docs = documents(spark, [*edge_case_rows(), (9005, "short", "en", "site")])
    filtered_df = quality.filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(values(filtered_df, "doc_id")) == {
        None: 1,
        9004: 2,
        9005: 2,
        9007: 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert records(quality.filter_by_quality(documents(spark, []))) == []


def test_extracts_domain_from_url(spark):
    urls = table(spark, url=["https://WWW.Example.org:80/a", "not an address", None])
    assert rows(urls.select(quality.extract_domain(F.col("url")))) == [
        ("example.org",),
        (None,),
        (None,),
    ]
