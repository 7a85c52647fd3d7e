import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given
from hypothesis import strategies as st

from meterlake.llm import tokens
from tests.llm.corpora import documents, edge_case_rows, table
from tests.support import records, rows


@pytest.fixture
def vocabulary(tmp_path):
    """Write a BPE vocabulary of all single bytes plus merges that encode "abcd" as one token."""
    pieces = [bytes([byte]) for byte in range(256)] + [b"ab", b"cd", b"abcd"]
    path = tmp_path / "small.tiktoken"
    path.write_text(
        "".join(f"{base64.b64encode(p).decode()} {n}\n" for n, p in enumerate(pieces))
    )
    return str(path)


def counts(row):
    return {section["name"]: section["tokens"] for section in row["sections"]}


@given(
    st.lists(st.integers(1, 6), max_size=20),
    st.lists(st.integers(0, 60), max_size=8),
    st.sampled_from(tokens.ATTRIBUTION_RULES),
)
def test_attribution_matches_per_character_reference(lengths, split_points, rule):
    ends = np.cumsum(lengths, dtype=np.int64)
    total = sum(lengths)
    boundaries = sorted([0, total, *(min(point, total) for point in split_points)])
    segment_by_char = [
        segment
        for segment, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        for _ in range(a, b)
    ]
    expected = np.zeros(len(boundaries) - 1)
    n_crossing = 0
    for length, end in zip(lengths, ends):
        segments = segment_by_char[end - length : end]
        assigned = {
            "first": segments[:1],
            "largest": [max(segments, key=segments.count)],
        }.get(rule, segments)
        np.add.at(expected, assigned, 1 / len(assigned))
        n_crossing += len(set(segments)) > 1
    actual = tokens.attribute_tokens(
        ends - np.array(lengths, np.int64), ends, np.array(boundaries), rule
    )
    assert actual[0] == pytest.approx(expected) and actual[1] == n_crossing


@pytest.mark.parametrize(
    ("rule", "shares"),
    [("first", (1, 2)), ("largest", (0, 3)), ("proportional", (0.25, 2.75))],
)
def test_token_spanning_two_fields_follows_attribution_rule(
    spark, vocabulary, rule, shares
):
    docs = table(
        spark, doc_id=[1], head=["a"], gap=pa.nulls(1, pa.string()), tail=["bcdé"]
    )
    joined_df = tokens.join_fields(docs, ["head", "gap", "tail"], separator="")
    (row,) = records(tokens.count_tokens(joined_df, vocabulary, "sections", rule))
    assert (row["n_tokens"], row["n_crossing"]) == (3, 1)
    assert counts(row) == {"head": shares[0], "gap": 0, "tail": shares[1]}


def test_invalid_sections_are_clipped_and_gaps_are_unassigned(spark, vocabulary):
    spans = [("late", 6, 99), ("early", -5, 3), ("overlap", 2, 4), ("open", None, 5)]
    sections = [dict(zip(("name", "start", "end"), span)) for span in spans]
    docs = table(
        spark, doc_id=[1, 2], text=["xxxxxxxx"] * 2, parts=[[*sections, None], None]
    )
    first, second = records(tokens.count_tokens(docs, vocabulary, "parts"))
    assert (counts(first), first["unassigned_tokens"]) == (
        {"early": 3, "overlap": 1, "late": 2},
        2,
    )
    assert (counts(second), second["unassigned_tokens"]) == ({}, 8)


def test_totals_match_reference_tokenizer_on_edge_cases(spark):
    input_rows = [
        *edge_case_rows(),
        (1, "It's 12°\n\n  naïve <|endoftext|>\n"),
        (2, " " * 1_100_000 + "x"),
    ]
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens = True
    for row, (_, text, *_) in zip(
        records(tokens.count_tokens(documents(spark, input_rows))),
        input_rows,
        strict=True,
    ):
        assert row["n_tokens"] == len(
            reference_tokenizer.encode(text or "", add_special_tokens=False)
        )
        assert row["n_tokens"] == row["unassigned_tokens"] + sum(
            s["tokens"] for s in row["sections"]
        )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert rows(tokens.count_tokens(documents(spark, []), vocabulary)) == []
