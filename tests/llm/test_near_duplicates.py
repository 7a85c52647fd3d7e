import random
import string
from collections import Counter, defaultdict
from itertools import combinations

from meterlake.llm import near_duplicates, queries
from meterlake.llm.components import find_connected_components
from meterlake.llm.minhash import MinHashConfig
from tests.llm.corpora import documents, edge_case_rows, random_text, table, words
from tests.support import assert_rows_equal, rows, values

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text):
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_near_duplicates(input_rows):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in input_rows}
    docs_by_shingle = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            docs_by_shingle[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in docs_by_shingle.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 4 * n >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]
    labels = reference_connected_components(shingle_sets, edges)
    return [(n, len(shingle_sets[n]), labels[n], labels[n] == n) for n in shingle_sets]


def mutate_text(text, num_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"edit{seed}x{i}"
    return " ".join(tokens)


def assert_matches_reference(spark, texts, config=MinHashConfig()):
    ids = random.Random(0).sample(range(-len(texts), len(texts)), len(texts))
    input_rows = list(zip(ids, texts))
    result = near_duplicates.find_duplicate_groups(documents(spark, input_rows), config)
    assert_rows_equal(
        result.select(*RESULT_COLUMNS), reference_near_duplicates(input_rows)
    )


def test_query_matches_brute_force(spark, sample_dir):
    input_rows = rows(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    assert_rows_equal(
        queries.near_duplicate_groups(spark, sample_dir),
        reference_near_duplicates(input_rows),
    )


def test_transitive_chains_short_texts_and_threshold_boundary(spark):
    chain_tokens = random_text("chain", 400).split()
    at_threshold = random_text("edge", 104).split()
    below_threshold = random_text("below", 104).split()
    texts = [" ".join(chain_tokens[i : i + 100]) for i in range(0, 300, 10)]
    texts += [
        " ".join(tokens)
        for tokens in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ]
    texts += [
        "One two",
        "one\tTWO\n",
        "two one",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
        None,
        "",
        " ",
    ]
    assert_matches_reference(spark, texts)


def test_skewed_buckets_miss_no_duplicates(spark, no_broadcast):
    base = random_text("base", 120)
    passage = random_text("passage", 100)
    texts = [base] * 20 + [mutate_text(base, 1 + n % 4, n) for n in range(150)]
    texts += [f"{passage} {random_text(n, 12 + n % 50)}" for n in range(150)]
    assert_matches_reference(spark, texts, MinHashConfig(block_rows=16))


def test_tile_rows_scale_linearly_with_templated_pages(spark, monkeypatch):
    original_link = near_duplicates._link
    tile_row_counts = []

    def link_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_link(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_link", link_spy)
    for count in (1000, 2000):
        texts = [
            f"{random_text('template', 164)} {random_text(n, 40)}" for n in range(count)
        ]
        texts += [mutate_text(text, 2, n) for n, text in enumerate(texts[:5])]
        docs = documents(spark, list(enumerate(texts)))
        duplicates_df = near_duplicates.find_duplicate_groups(
            docs, MinHashConfig(block_rows=8)
        ).filter("NOT kept")
        assert rows(duplicates_df, "doc_id", "component_id") == [
            (count + n, n) for n in range(5)
        ]
    assert sum(tile_row_counts[2:]) < 2.4 * sum(tile_row_counts[:2]), tile_row_counts


def test_handles_edge_case_rows(spark):
    docs = documents(
        spark, [*edge_case_rows(), (9100, random_text("twice").upper()), (9101, None)]
    )
    row_counts = Counter(
        rows(near_duplicates.find_duplicate_groups(docs), *RESULT_COLUMNS)
    )
    assert row_counts[None, 76, None, True] == row_counts[9100, 76, 9004, False] == 1
    assert row_counts[9004, 76, 9004, True] == row_counts[9005, 76, 9005, True] == 2
    assert all(
        row_counts[doc_id, 0, doc_id, True] == 1 for doc_id in (9001, 9002, 9003, 9101)
    )
    deduplicated_df = near_duplicates.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, 9001, 9002, 9003, 9004, 9005, 9005, 9006, 9007, 9101]
    assert Counter(values(deduplicated_df, "doc_id")) == Counter(expected_ids)


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicates.drop_near_duplicates(documents(spark, []))) == []


def test_components_are_labeled_by_min_node_in_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((n, 399) for n in range(200, 399))]
    edges += [rng.sample(range(500, 800), 2) for _ in range(200)]
    edges_df = table(spark, low=list(map(min, edges)), high=list(map(max, edges)))
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        find_connected_components(edges_df),
        [(label, n) for n, label in labels.items() if label != n],
    )
