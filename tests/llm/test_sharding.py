import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.llm import sharding
from meterlake.llm.bin_packing import best_fit_decreasing, pack_into_bins
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    count_shuffles_with_column,
)
from tests.support import records, rows

SIZES = st.lists(st.integers(1, 60), max_size=80)


def reference_bin_packing(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [(free, i) for i, free in enumerate(free_space) if free >= size]
        if not candidates:
            free_space.append(capacity)
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] -= size
    return assignments


def compute_loads(plan):
    loads, slots = Counter(), defaultdict(list)
    for row in plan:
        loads[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return loads


@given(SIZES, st.integers(1, 100))
def test_packing_by_runs_matches_per_item_reference(sizes, capacity):
    runs = best_fit_decreasing(Counter(sizes), capacity).runs
    assignments = [run.bin for run in runs for _ in range(run.first, run.last + 1)]
    assert assignments == reference_bin_packing(sizes, capacity)


@given(SIZES, st.integers(1, 9))
def test_packing_never_exceeds_bin_limit(sizes, max_bins):
    assert pack_into_bins(Counter(sizes), max_bins).bins <= max_bins


def test_shards_are_balanced_and_colocate_duplicates(
    spark, many_partitions, no_broadcast
):
    texts = [random_text(n % 500, 1 + n % 500 % 90) for n in range(700)]
    plan = records(
        sharding.plan_shards(documents(spark, list(enumerate(texts))), shards=16)
    )
    loads = compute_loads(plan)
    assert sorted(loads) == list(range(16)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    assert len({(texts[row["doc_id"]], row["shard"]) for row in plan}) == len(
        set(texts)
    )
    contents = [text.encode() for text in texts]
    assert sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in plan) == [
        (n, len(content) + 1, zlib.crc32(content)) for n, content in enumerate(contents)
    ]


def test_capacity_is_respected_except_for_oversized_duplicate_group(spark):
    texts = ["x" * 9] * 30 + ["a" * 59, "b" * 49, "c" * 49, "d" * 39]
    plan = records(
        sharding.plan_shards(documents(spark, list(enumerate(texts))), capacity=100)
    )
    assert compute_loads(plan) == {0: 300, 1: 100, 2: 100}


def test_edge_case_rows_preserve_columns_and_are_written_in_order(spark, tmp_path):
    docs = documents(spark, edge_case_rows())
    sharded_df = sharding.shard_documents(docs, shards=3)
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    written = records(spark.read.parquet(str(tmp_path / "shards")))
    assert len(compute_loads({**row, "size": 1} for row in written)) == 3
    assert Counter(row["text"] for row in written) == Counter(
        row[1] for row in edge_case_rows()
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(sharding.shard_documents(documents(spark, []), shards=4)) == []


@pytest.mark.parametrize("limits", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_exactly_one_valid_limit(spark, limits):
    with pytest.raises(ValueError):
        sharding.plan_shards(documents(spark, []), **limits)


def test_skewed_key_is_numbered_across_multiple_partitions(spark, many_partitions):
    input_rows = (
        [(1, "flood")] * 1200
        + [(2, "flood")] * 3
        + [(n, random_text(n, 9)) for n in range(3, 40)]
    )
    docs = documents(spark, input_rows)
    for result in (
        sharding.plan_shards(docs, shards=3),
        sharding.shard_documents(docs, shards=3),
    ):
        actual = records(result.withColumn("task", F.spark_partition_id()))
        assert Counter(row["doc_id"] for row in actual) == Counter(
            row[0] for row in input_rows
        )
        assert len(compute_loads({**row, "size": 1} for row in actual)) == 3
        assert (
            max(Counter(row["task"] for row in actual if row["doc_id"] == 1).values())
            < 600
        )


def test_document_text_is_shuffled_once_without_broadcast(spark, no_broadcast):
    sharded_df = sharding.shard_documents(documents(spark, edge_case_rows()), shards=3)
    assert count_shuffles_with_column(sharded_df, "document") == 1


def test_shard_plan_with_exact_sizes_matches_reference_packing(spark):
    sizes = [50_002, 50_001, *random.Random(2).sample(range(16_500, 49_000), 30)]
    docs = documents(spark, [(size, "x" * (size - 1)) for size in sizes])
    plan = dict(
        rows(
            sharding.plan_shards(docs, capacity=100_003, size_bits=None),
            "size",
            "shard",
        )
    )
    assert plan[50_002] == plan[50_001]
    assert [plan[size] for size in sorted(sizes)[::-1]] == reference_bin_packing(
        sizes, 100_003
    )


def test_repeated_documents_are_spread_across_slots_within_shard(spark):
    docs = documents(spark, [(n, random_text(n, 5)) for n in range(200)] * 2)
    sharded_df = sharding.shard_documents(
        docs.selectExpr("*", "'x' shard", "'y' slot"), shards=2
    )
    actual = records(
        sharded_df.groupBy("doc_id", "shard").agg(F.collect_set("slot").alias("slots"))
    )
    gaps = sorted(abs(row["slots"][0] - row["slots"][1]) for row in actual)
    assert len(gaps) == 200 and gaps[10] > 1 and gaps[100] > 30
