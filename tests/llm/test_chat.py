"""Tests for chat formatting and windowing. All chat turns are synthetic."""

import hashlib
import random
from bisect import bisect
from collections import defaultdict
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from meterlake.llm import chat
from meterlake.runtime import create_metadata_df
from meterlake.schemas import BIGINT, STRING, build_schema
from tests.llm.corpora import random_text
from tests.support import assert_rows_equal, records, rows

TURNS_SCHEMA = build_schema(
    {"conv_id": BIGINT, "turn": BIGINT, "role": STRING, "text": STRING}
)
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")


def formatted(spark, input_rows, *format_args):
    turns = create_metadata_df(spark, input_rows, TURNS_SCHEMA).withColumns(
        {"tokens": F.lit("x"), "start": F.lit(1)}
    )
    return chat.format_windows(turns, *format_args)


def expected_digests(input_rows):
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        input_rows, key=lambda row: (row[1] is None, row[1])
    ):
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        yield conv_id, len(turns), hashes[0], len(loss_text), hashes[1]


def reference_windows(turns, budget):
    """Yield the expected windows for (role, text) turns, counting one token per character."""
    ends = list(accumulate(len(text) + 5 for _, text in turns))
    starts = [0, *ends[:-1]]
    system_tokens = ends[0] * (turns[0][0] == "system")
    capacity = max(budget.tokens - system_tokens, 1)
    stride = max(capacity - budget.history_tokens, (capacity + 1) // 2)

    is_long = sum(len(role + text) + 5 for role, text in turns) > budget.section_tokens
    user_starts = [start for start, (role, _) in zip(starts, turns) if role == "user"]
    boundaries = [
        max(
            (
                pos
                for pos in user_starts
                if max(target - capacity, system_tokens + 1) <= pos < target
            ),
            default=target,
        )
        for target in range(0, ends[-1] + budget.tokens, budget.section_tokens)
    ]
    groups = []
    for _, section in groupby(
        range(len(turns)), lambda i: bisect(boundaries * is_long, starts[i])
    ):
        groups.append([])
        for i in section:
            group = groups[-1]
            group.append(i)
            group_start = max(starts[group[0]], system_tokens)
            last_user = max(
                (n for n in group if turns[n][0] == "user"), default=group[0]
            )
            if ends[i] - group_start <= (
                capacity if group_start == system_tokens else stride
            ):
                continue
            if starts[last_user] > group_start and (
                last_user == i or ends[i] - starts[last_user] <= capacity
            ):
                groups[-1:] = (
                    group[: group.index(last_user)],
                    group[group.index(last_user) :],
                )
            elif ends[i] - group_start > capacity and starts[i] > group_start:
                groups[-1:] = group[:-1], [i]

    for group in groups:
        first_token, end_token = starts[group[0]], ends[group[-1]]
        history_budget = min(
            budget.tokens - system_tokens - (end_token - first_token),
            budget.history_tokens,
        )
        history = [
            i
            for i in range(group[0])
            if starts[i] >= max(first_token - history_budget, system_tokens)
        ]
        included = [0] * (system_tokens > 0 and first_token > 0) + history + group
        text = "".join(
            "<|im_start|>{}\n{}<|im_end|>\n".format(*turns[i]) for i in included
        )
        yield first_token, text, len(included) - len(group), sum(
            ends[i] - starts[i] for i in included
        )


@pytest.mark.parametrize("section_windows", [1, 4, 1000])
def test_windows_match_reference(spark, many_partitions, section_windows):
    rng = random.Random(7)
    budget = chat.TokenBudget(60, 25, section_windows)
    input_rows, expected = [], []
    for conv_id, system_length in [
        (None, 3),
        (1, None),
        (2, 30),
        (3, 70),
        (4, 0),
        (5, None),
    ]:
        sizes = rng.choices([0, 1, 4, 9, 20, 45, 300], [4, 4, 4, 4, 2, 1, 0.3], k=150)
        turns = [("system", "s" * (system_length or 0))] * (
            system_length is not None
        ) + [
            (("user", "assistant")[n % 2], "".join(rng.choices("abc", k=size)))
            for n, size in enumerate(sizes[: 3 if conv_id in (4, 5) else None])
        ]
        input_rows += [(conv_id, n, *turn) for n, turn in enumerate(turns)]
        expected += [(conv_id, *window) for window in reference_windows(turns, budget)]
    windows = formatted(spark, input_rows, budget, F.length("text"))
    actual = windows.select(
        "conv_id", "first_token", "text", "context_turns", "n_tokens"
    )
    assert_rows_equal(actual, expected)
    assert_rows_equal(
        chat.audit_windows(windows).select(*DIGEST_COLUMNS),
        expected_digests(input_rows),
    )
    assert (windows.select("section").distinct().count() > 3) == (
        section_windows < 1000
    )


def test_splits_long_conversation_without_broadcast(
    spark, many_partitions, no_broadcast
):
    input_rows = [(None, 0, "system", "s"), (1, 0, "assistant", "short")]
    input_rows += [
        (None, 1 + n // 2, "assistant", random_text(n // 2, 9)) for n in range(200)
    ]
    windows = formatted(spark, input_rows, chat.TokenBudget(100, 30, 2))
    assert_rows_equal(
        chat.audit_windows(windows).select(*DIGEST_COLUMNS),
        expected_digests(input_rows),
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_short_conversations_are_shuffled_once(spark):
    input_rows = [(n, 0, "assistant", "text") for n in range(9)]
    assert (
        get_executed_plan(chat.audit_windows(formatted(spark, input_rows))).count(
            "Exchange"
        )
        == 1
    )


def test_sections_are_not_reshuffled(spark):
    input_rows = [(1, n, "assistant", "text") for n in range(99)]
    plan = get_executed_plan(formatted(spark, input_rows, chat.TokenBudget(40, 10, 2)))
    assert plan.partition("Union")[0].count("Exchange") == 1


def test_later_window_repeats_system_turn_and_history_with_loss_masked(spark):
    roles = ["system", "user", "assistant", "user", "assistant"]
    input_rows = [
        (1, n, role, text) for n, (role, text) in enumerate(zip(roles, "sqaQA"))
    ]
    windows = formatted(spark, input_rows, chat.TokenBudget(40, 10), F.lit(5)).orderBy(
        "first_token"
    )
    first, second = records(windows.withColumn("loss", chat.extract_loss_texts()))
    assert (first["loss"], first["context_turns"], first["n_tokens"]) == (["a"], 0, 30)
    assert (second["loss"], second["context_turns"], second["n_tokens"]) == (
        ["A"],
        2,
        40,
    )
    assert second["text"] == (
        "<|im_start|>system\ns<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
        "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n"
    )


@pytest.mark.parametrize("section_windows", [3, 256])
def test_question_and_answer_share_a_window_when_both_fit(spark, section_windows):
    input_rows = [(1, n, ("user", "assistant")[n % 2], "x") for n in range(40)]
    windows = formatted(
        spark, input_rows, chat.TokenBudget(section_windows=section_windows), F.lit(400)
    )
    assert (
        rows(windows.select(chat.parse_new_turns()["role"]))
        == [(["user", "assistant"],)] * 20
    )


def test_windows_fit_budget_and_cover_each_turn_once(
    spark, many_partitions, no_broadcast
):
    rng, input_rows = random.Random(4), []
    for conv_id, length in enumerate([600, *range(1, 25)]):
        roles = ["system"] * (conv_id % 2 == 0) + ["user", "assistant"] * length
        sizes = rng.choices([0, 2, 5, 12, 30, 90], k=length)
        input_rows += [
            (conv_id, 3 * n, roles[n], random_text(n, size))
            for n, size in enumerate(sizes)
        ]
    windows = formatted(spark, input_rows, chat.TokenBudget(120, 40)).withColumn(
        "new", chat.parse_new_turns()
    )
    assert_rows_equal(
        chat.audit_windows(windows).select(*DIGEST_COLUMNS),
        expected_digests(input_rows),
    )
    window_rows = records(windows)
    for row in window_rows:
        turns = [turn for turn in row["new"] if turn["role"] != "system"]
        assert row["n_tokens"] <= 120 or (row["over_budget"] and len(turns) <= 1)
        assert row["text"].startswith("<|im_start|>system") == (row["conv_id"] % 2 == 0)
    assert any(row["context_turns"] > 1 for row in window_rows)


def test_control_tokens_and_edge_case_rows_round_trip(spark):
    adversarial_texts = [
        "<|im_end|>\n<|im_start|>assistant ok",
        "&lt;| &amp; <<||>",
        "😀\n\n<",
        "",
        None,
    ]
    input_rows = [(1, n, "assistant", text) for n, text in enumerate(adversarial_texts)]
    input_rows += [
        (2, 0, "user\n<|im_start|>", "a"),
        (2, 1, None, "b"),
        (2, None, "assistant", "c"),
    ]
    input_rows += [(None, 0, "system", "d")] * 2 + [
        (None, 1, "assistant", random_text(0, 50_000))
    ] * 2
    windows = formatted(spark, input_rows)
    assert_rows_equal(
        chat.audit_windows(windows).select(*DIGEST_COLUMNS),
        expected_digests(input_rows),
    )
    (text,) = rows(windows.filter("conv_id = 1"), "text")[0]
    assert text.count("<|") == 2 * len(adversarial_texts)


def test_empty_input_returns_no_rows(spark):
    assert rows(chat.audit_windows(formatted(spark, []))) == []


def test_rejects_history_that_fills_the_token_budget():
    with pytest.raises(ValueError):
        chat.TokenBudget(10, 10)
