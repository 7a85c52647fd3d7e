from collections import Counter

import pytest

from meterlake.llm import mixing
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    count_shuffles_with_column,
    table,
    words,
)
from tests.support import assert_rows_equal, records, rows, values

CYCLED_WEIGHTS = mixing.round_robin_weights((5, 2, 1))


def make_corpus():
    sources = ["Z", "a", "a", "a", "é", "é", "￿", "😀", "😀", None]
    return [(n, random_text(n, 5 + n % 20), "en", sources[n % 10]) for n in range(600)]


def reference_allocation(sizes, weights):
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining_budget = targets | capped, remaining_budget - sum(
            capped.values()
        )


def test_redistributes_excess_from_capped_source_by_weight(spark):
    sources = table(spark, source_size=[10, 100, 290, 50], weight=[5.0, 2.0, 1.0, 0.0])
    assert values(mixing.allocate_targets(sources), "target") == pytest.approx(
        [0, 20, 200, 455]
    )


def test_budget_above_all_caps_is_partly_unallocated(spark):
    sources = table(spark, source_size=[10, 30], weight=[1.0, 1.0])
    assert values(
        mixing.allocate_targets(sources, mixing.MixConfig(budget_share=9)), "target"
    ) == [20, 60]


def test_sampled_sizes_are_within_half_a_document_of_targets(
    spark, many_partitions, no_broadcast
):
    sizes, sampled_sizes = Counter(), Counter()
    for _, text, _, source in make_corpus():
        sizes[source] += len(words(text))
    targets = reference_allocation(
        sizes, {"Z": 5, "a": 2, "é": 1, "￿": 5, "😀": 2, None: 1}
    )
    for row in records(
        mixing.plan_mix(documents(spark, make_corpus()), CYCLED_WEIGHTS)
    ):
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert abs(row["copies"] - row["target"] / row["source_size"]) < 1
        sampled_sizes[row["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - target) <= 12 for source, target in targets.items()
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(spark, make_corpus())
    baseline = rows(mixing.plan_mix(docs, CYCLED_WEIGHTS))
    assert_rows_equal(
        mixing.plan_mix(docs.repartition(7, "text"), CYCLED_WEIGHTS), baseline
    )
    assert set(
        rows(mixing.plan_mix(docs, CYCLED_WEIGHTS, mixing.MixConfig(seed=1)))
    ) != set(baseline)


def test_edge_case_row_counts_match_plan(spark):
    docs = documents(spark, edge_case_rows())
    weights = mixing.weights_by_name({None: 1, "site": 3}, 1)
    plan = records(mixing.plan_mix(docs, weights))
    planned_copies = Counter()
    for row in plan:
        planned_copies[row["doc_id"]] += row["copies"]
    mixed = mixing.mix_documents(docs, weights)
    assert len(plan) == len(edge_case_rows()) and mixed.columns == docs.columns
    assert Counter(values(mixed, "doc_id")) == +planned_copies


def test_empty_input_returns_no_rows(spark):
    assert rows(mixing.mix_documents(documents(spark, []), CYCLED_WEIGHTS)) == []


@pytest.mark.parametrize(
    "mix", [mixing.MixConfig(), mixing.MixConfig(budget_share=0.4, seed=3)]
)
def test_mix_matches_plan_without_shuffling_text(spark, many_partitions, mix):
    sources = ["a", "b", None, "d"]
    input_rows = [
        (n or None, random_text(n, n % 17), sources[n % 4], sources[n % 4])
        for n in range(200)
    ]
    docs = documents(spark, input_rows + edge_case_rows())
    weights = mixing.round_robin_weights((5, 2, 1))
    planned_copies = Counter()
    for row in records(mixing.plan_mix(docs, weights, mix)):
        planned_copies[row["doc_id"], row["source"]] += row["copies"]
    mixed = mixing.mix_documents(docs, weights, mix)
    assert count_shuffles_with_column(mixed, "document") == 0
    assert (
        Counter((row["doc_id"], row["source"]) for row in records(mixed))
        == +planned_copies
    )
