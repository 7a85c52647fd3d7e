import random
import re
from collections import defaultdict

import pytest

from meterlake.llm import common_lines, queries
from meterlake.llm.common_lines import (
    CommonLineThresholds,
    dedup_lines,
    strip_common_lines,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    assert_matches_reference_sql,
    documents,
    edge_case_rows,
    random_text,
    count_shuffles_with_column,
)
from tests.support import assert_rows_equal, records, rows


def reference_remove_common_lines(input_rows, thresholds):
    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\x0b\x0c\r")
        )

    docs_by_line = defaultdict(set)
    for doc_id, text, *_ in input_rows:
        for line in (text or "").split("\n"):
            if len(normalize(line)) >= thresholds.min_chars:
                docs_by_line[normalize(line)].add((doc_id, text or ""))
    for doc_id, text, *_ in input_rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(docs_by_line[normalize(line)]) < thresholds.min_documents
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def make_mixed_corpus():
    rng = random.Random(5)
    line_pool = [
        "Home",
        " home\r",
        "\x0bHOME\x0c",
        "Été",
        "été",
        "ÉTé",
        "\xa0home",
        "",
        " \t",
    ]
    line_pool += ["😀", "İ", *(random_text(seed, 3) for seed in range(40))]
    texts = ("\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(90))
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "commonness",
    [CommonLineThresholds(), CommonLineThresholds(2, 4), CommonLineThresholds(3, 0)],
)
def test_dedup_lines_matches_reference(spark, commonness):
    input_rows = make_mixed_corpus()
    assert_rows_equal(
        dedup_lines(documents(spark, input_rows), commonness),
        reference_remove_common_lines(input_rows, commonness),
    )


def test_removes_line_shared_by_all_documents_without_broadcast(
    spark, no_broadcast, many_partitions
):
    input_rows = [
        (doc_id, f"{text}\nAll rights reserved")
        for doc_id, text, *_ in make_mixed_corpus()
    ]
    result = dedup_lines(documents(spark, input_rows))
    assert_rows_equal(
        result, reference_remove_common_lines(input_rows, CommonLineThresholds())
    )
    assert count_shuffles_with_column(result.select("text"), "document") == 1


def test_threshold_counts_distinct_documents(spark):
    nine_docs = [(n, "nine\nnine\nten") for n in range(9)]
    result = dedup_lines(documents(spark, [*nine_docs, nine_docs[0], (9, "Ten")]))
    assert sorted(set(rows(result, "n_dropped", "text"))) == [
        (1, ""),
        (1, "nine\nnine"),
    ]
    assert result.count() == 11


def test_preserves_line_order_in_large_document(spark):
    long_text = "\n".join(f"line {n}\nmenu" for n in range(150_000))
    result = dedup_lines(
        documents(spark, [(0, long_text), (1, "menu")]), CommonLineThresholds(2)
    )
    expected_text = "\n".join(f"line {n}" for n in range(150_000))
    assert rows(result) == [(0, 300_000, 150_000, expected_text), (1, 1, 1, "")]


def test_strip_common_lines_preserves_columns_and_null_texts(spark):
    internal_columns = ["lines", "lost", "n_lines", "line_hash", "position"]
    docs = documents(spark, [(1, "a\nb"), (2, "A\nc"), (3, None)])
    docs = docs.selectExpr("*", *(f"'extra' AS {name}" for name in internal_columns))
    stripped = strip_common_lines(docs, CommonLineThresholds(2))
    assert stripped.columns == docs.columns
    assert rows(stripped, "doc_id", "text") == [(1, "b"), (2, "c"), (3, None)]
    assert {
        row[name]
        for row in records(stripped)
        for name in CONFLICTING_COLUMNS + internal_columns
    } == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert rows(dedup_lines(documents(spark, []))) == []


def test_line_hashing_uses_no_python_udf_or_shuffle(spark):
    occurrences = common_lines.extract_line_occurrences(documents(spark, [(1, "a")]))
    assert not re.search(
        "Python|Arrow|Exchange", occurrences._jdf.queryExecution().simpleString()
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_reference_sql(spark, queries.deduplicated_lines, sample_dir)
