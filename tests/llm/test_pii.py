"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm import pii, pii_spans, queries
from meterlake.llm.boosting import fit_trees
from meterlake.llm.pii_examples import (
    generate_synthetic_examples,
    parse_annotated_examples,
)
from meterlake.llm.pii_spans import find_strict_spans
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import records, rows

SNIPPETS = [random_text(n, 20) for n in range(50)]


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    weighted = (d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value))))
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(w // 10 + w % 10 for w in weighted) % 10 == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector():
    return pii.fit_detector(
        generate_synthetic_examples(SNIPPETS, 8000), others=parse_annotated_examples()
    )


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from("a|@|.|_|-| |+1|0|25|300|4111|1.2|b.c|é|(".split("|")),
        max_size=30,
    )
)
def test_strict_spans_match_reference_regexes(fragments):
    assert find_strict_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.sampled_from("fe|:|@|.| |[at]|(dot)|QwErTyUi|_|555|DE|é".split("|")))
)
def test_prefilter_misses_no_spans(fragments):
    text = "".join(fragments)
    patterns = pii_spans._CANDIDATE_PATTERNS.items()
    unfiltered_spans = [
        (kind, *match.span())
        for kind, pattern in patterns
        for match in pattern.finditer(text)
    ]
    assert pii_spans.find_candidate_spans(text) == unfiltered_spans
    assert re.search(
        pii_spans.COMBINED_PREFILTER_PATTERN, text
    ) or not unfiltered_spans + find_strict_spans(text)


# Sentences that the detector is neither fitted nor calibrated on.
HELD_OUT_EXAMPLES = """
Send the signed form to {email|j.okafor@example.edu} before noon.
Reach me at {email|tom [at] example [dot] com} any time.
The attacker's address was {ip|198[.]51[.]100[.]7} according to the log.
It listens on {ip|fe80::1ff:fe23:4567:890a} by default.
Charge the card {card|5425-2334-3010-9904} for the rest.
For bookings call {phone|020 7946 0958} or drop in.
Her number is {phone|312-555-0198} now.
Enter SSN {ssn|457-55-5462} on line four.
Our account is {iban|NL91ABNA0417164300} at the local bank.
The client secret is {secret|pXw8LmQ2vRt6YbN4cKz9HdFs} until March.
db_password: {secret|HjkTrewQazXswEdcVfrT}
Lap times were 61 59 63 58 60 seconds.
The census counted 8 804 190 people in 2020.
See section 4.2.1.3 for the proof.
Invoice #2023-0045-1187 is still open.
Call getElementsByClassName on the root node.
The schema lives in src/main/resources/db2/migrations today.
Internationalization takes longer than planned.
The file's md5 is 5d41402abc4b2a76b9719d911017c592 as listed.
It was printed on 14.07.1989 in Lyon.
"""


def test_precision_and_recall_on_held_out_annotated_examples(detector):
    predicted, expected = set(), set()
    for text, true_spans in parse_annotated_examples(HELD_OUT_EXAMPLES):
        predicted |= {
            (text, span[1:])
            for span, is_strict in detector.find(text)
            if true_spans or not is_strict
        }
        expected |= {(text, span[1:]) for span in true_spans}
    assert len(predicted & expected) >= 0.9 * len(expected), expected - predicted
    assert len(predicted & expected) >= 0.9 * len(predicted), predicted - expected


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 4))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0.3)
    trees = fit_trees(features[:2000], labels[:2000], depth=3)
    assert np.mean((trees.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.96


def test_high_recall_and_few_false_positives_on_held_out_synthetic_examples(detector):
    true_positives = total_spans = texts_without_false_positives = 0
    for text, true_spans in generate_synthetic_examples(
        [random_text(-n, 20) for n in range(50)], 1000, seed=1
    ):
        spans = detector.find(text)
        model_spans = [span for span, is_strict in spans if not is_strict]
        true_positives = true_positives + sum(
            true_span in [s for s, _ in spans] for true_span in true_spans
        )
        total_spans = total_spans + len(true_spans)
        texts_without_false_positives += all(span in true_spans for span in model_spans)
    assert true_positives > 0.95 * total_spans and texts_without_false_positives > 970


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("you can call (212) 555-0147 today", "you can call [PHONE] today"),
        ("write to jane [at] example [dot] org now", "write to [EMAIL] now"),
        ("😀 from andré.12@mail.example.com here", "😀 from [EMAIL] here"),
        ("her SSN 219-09-9999 was lost", "her SSN [SSN] was lost"),
        ("pay DE89 3704 0044 0532 0130 00 soon", "pay [IBAN] soon"),
        (
            'set token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" now',
            'set token = "[SECRET]" now',
        ),
        ("paid with 4111 1111 1111 1112 twice", "paid with [CARD] twice"),
        ("password=QwErTyUiOpAsDfGhJkLzXcVb", "password=[SECRET]"),
        ("scores 12 45 78 23 56", None),
        ("use utf8ToBase64EncoderV2Factory here", None),
        ("your order 5555444433332221 has left", None),
        ("see commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b first", None),
        ("on 2021-03-04 about 1 250 000 people came", None),
        ("Licensed under the Apache License, Version 2.0.", None),
    ],
)
def test_redaction_depends_on_format_and_context(detector, text, expected):
    assert pii.redact(text, [span for span, _ in detector.find(text)]) == (
        expected or text
    )


def test_handles_edge_case_rows_and_long_character_runs(spark, detector):
    adversarial_text = "a" * 300_000 + "@ " + "1" * 300_000 + " 10.0.0.1"
    docs = documents(spark, [*edge_case_rows(), (1, adversarial_text)])
    result_rows = records(pii.detect_pii(docs, detector, with_text=True))
    assert [row["redacted"] for row in result_rows[:-1]] == [
        row[1] or "" for row in edge_case_rows()
    ]
    assert result_rows[-1]["redacted"].endswith(" [IP]")


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert rows(pii.detect_pii(docs, pii.fit_on_corpus(docs, examples=200))) == []


def test_query_includes_strict_spans_and_ignores_plain_prose(spark, sample_dir):
    texts = dict(
        rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    )
    for row in records(queries.personal_data(spark, sample_dir)):
        text = texts.pop(row["doc_id"])
        strict_spans = [":".join(map(str, span)) for span in reference_pii_spans(text)]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(strict_spans).encode()).hexdigest()
        )
        assert sum(row[f"n_{kind}"] for kind in RULES) == len(strict_spans)
        assert set(strict_spans) <= set(row["spans"].split(","))
        assert bool(row["spans"]) == bool(
            re.search(r"[0-9]{16}|@|(\.[0-9]+){3}|\+1|(?i:token)", text)
        )
    assert not texts
