import random
from collections import Counter

import pyarrow as pa

from meterlake.llm import decontamination, queries
from tests.llm.corpora import documents, edge_case_rows, random_text, table
from tests.support import assert_rows_equal, records, rows, values

# A synthetic word problem.
TEMPLATE = (
    "{} walks {} {} to the old market and sells {} baskets to {}. Later {} walks the same {} {} "
    "home again. How far has {} walked when {} counts the {} baskets?"
)
BENCHMARK_ITEM = TEMPLATE.format(
    "Ada", 3, "km", 12, "Ben", "Ada", 3, "km", "Ada", "Ben", 12
)
SHORT_BENCHMARK_ITEM = "which river runs past the mill"


def benchmark(spark, items):
    ids, texts = zip(*items) if items else ((), ())
    return table(
        spark, item_id=pa.array(ids, pa.int64()), text=pa.array(texts, pa.string())
    )


def flags(spark, texts, items=((7, BENCHMARK_ITEM),)):
    docs = documents(
        spark,
        [
            (n, f"{random_text(n)} {text} {random_text(-n)}")
            for n, text in enumerate(texts)
        ],
    )
    flagged_rows = records(
        decontamination.flag_documents(docs, benchmark(spark, items))
    )
    return [
        (row["item_id"], row["reworded"])
        for row in sorted(flagged_rows, key=lambda r: r["doc_id"])
    ]


def test_flags_copies_and_consistent_variants_but_not_shared_phrasing(spark):
    variant = TEMPLATE.format(
        "Zoë", 7.5, "miles", "five", "Li", "Zoë", 7.5, "miles", "Zoë", "Li", "five"
    )
    inconsistent_variant = TEMPLATE.format(
        "Al", 1, "m", 2, "Bo", "Cy", 4, "kg", "Di", "Ed", 6
    )
    texts = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper().replace(" ", "!! "),
        BENCHMARK_ITEM.replace("Later", "Later on"),
        " ".join(BENCHMARK_ITEM.split()[:15]),
        variant,
        inconsistent_variant,
        " ".join(BENCHMARK_ITEM.split()[:9]),
        "nothing of the kind",
    ]
    assert flags(spark, texts) == [(7, False)] * 4 + [(7, True)] + [(None, False)] * 3


def test_handles_short_duplicate_null_and_empty_items(spark, no_broadcast):
    items = [
        (3, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (4, SHORT_BENCHMARK_ITEM),
        (5, None),
        (6, ""),
        (None, "the old"),
    ]
    texts = [
        BENCHMARK_ITEM,
        SHORT_BENCHMARK_ITEM.capitalize() + "?",
        "which river runs past the old",
    ]
    assert flags(spark, texts, items) == [(2, False), (4, False), (None, False)]


def test_matches_items_of_different_lengths_in_one_scan(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (2, SHORT_BENCHMARK_ITEM),
        (3, "name the longest bridge"),
    ]
    texts = [text for _, text in items]
    assert flags(spark, texts, items) == [(1, False), (2, False), (3, False)]
    docs = documents(spark, list(enumerate(texts)))
    index = decontamination.index_benchmark(benchmark(spark, items))
    windows = decontamination._find_candidate_windows(
        docs, index, decontamination.MatchConfig()
    )
    assert "Union" not in windows._jdf.queryExecution().optimizedPlan().toString()


def test_flags_case_changes_multiword_values_and_short_or_unspaced_items(spark):
    def make_variant(seller, buyer, distance, count):
        return TEMPLATE.format(
            seller,
            distance,
            "km",
            count,
            buyer,
            seller,
            distance,
            "km",
            seller,
            buyer,
            count,
        )

    question = "which of the rivers in the north of the country is the longest"
    unspaced_item = "一个农场里有三十五只鸡和兔子请问它们一共有多少只脚呢"
    bridge_item = "name the longest bridge in the world"
    short_item = "Define photosynthesis"
    items = [
        (1, BENCHMARK_ITEM),
        (2, question),
        (3, bridge_item),
        (4, unspaced_item),
        (5, short_item),
        (6, "Why?"),
    ]
    expected = {
        make_variant("Cy", "Di", "sixteen", "thirteen"): (1, True),
        make_variant("Cy", "Di", "twenty-five", "one hundred and two"): (1, True),
        make_variant("Bob Smith", "Mary-Ann", 4, 15): (1, True),
        question.title(): (2, False),
        f"Quiz: {bridge_item.capitalize()}.": (3, False),
        f"问题{unspaced_item}答案": (4, False),
        f"please {short_item.lower()} for me": (5, False),
        "WHY": (6, False),
        "why not": (None, False),
    }
    docs = documents(spark, list(enumerate(expected)))
    flagged = decontamination.flag_documents(
        docs, benchmark(spark, [*items, (7, "?!")])
    )
    assert [row[1:] for row in rows(flagged, "doc_id", "item_id", "reworded")] == [
        *expected.values()
    ]
    unindexed = decontamination.find_unindexed_items(
        benchmark(spark, [*items, (7, "?!"), (8, None)])
    )
    assert values(unindexed, "item_id") == [7, 8]


def test_numeric_tables_and_shared_prompts_do_not_cause_join_fanout(spark):
    prompt = "read the question below with care and then give only the letter of the right answer"
    items = [(n, f"{prompt} {random_text(n, 14)}") for n in range(100)]
    items += [(100 + n, " ".join(map(str, range(n, 9000, 701)))) for n in range(100)]
    numbers = " ".join(map(str, range(2000)))
    docs = documents(
        spark, list(enumerate([prompt, numbers, random_text(42, 14), *[prompt] * 50]))
    )
    index = decontamination.index_benchmark(benchmark(spark, items))
    windows = decontamination._find_candidate_windows(
        docs, index, decontamination.MatchConfig()
    )
    assert windows.join(index, "window").count() == 2 * 7
    leaks = decontamination.find_leaks(docs, benchmark(spark, items))
    assert rows(leaks, "doc_id", "item_id") == [(2, 42)]


PLACEHOLDER_VALUES = {
    "name": ["Ada", "Ben", "Zoë", "Mary Ann", "Jean-Luc Roy"],
    "number": ["3", "4.5", "nine", "forty-two", "2 million"],
}


def reference_matched_positions(item, text, reworded):
    """Count the item's matched positions over all alignments of two (kind, value) lists.

    Return 0 if the count is below the match threshold.
    """

    def tokenize(parts):
        if reworded:
            return [kind or value for kind, value in parts]
        return " ".join(value for _, value in parts).replace("-", " ").lower().split()

    item_tokens = tokenize(item)
    text_tokens = tokenize(text)
    covered = set()
    for shift in range(-len(item_tokens), len(text_tokens)):
        positions = set()
        for i in range(max(0, -shift), len(item_tokens) - 7):
            is_informative = (
                not reworded or sum(kind is None for kind, _ in item[i : i + 8]) >= 4
            )
            if (
                is_informative
                and item_tokens[i : i + 8] == text_tokens[i + shift : i + shift + 8]
            ):
                positions.update(range(i, i + 8))
        slots = [
            (*item[i], text[i + shift][1]) for i in positions if reworded and item[i][0]
        ]
        name_slots = {slot for slot in slots if slot[0] == "name"}
        conflicts = len(set(slots)) - len({slot[:2] for slot in slots})
        if conflicts + len(name_slots) - len(
            {slot[2] for slot in name_slots}
        ) <= 0.2 * len(slots):
            covered |= positions
    return len(covered) if len(covered) >= min(13, 0.75 * len(item_tokens)) else 0


def test_random_variants_match_sliding_window_reference(spark):
    rng, items, texts = random.Random(11), [], []
    for item_id in range(12):
        items.append([])
        for word in random_text(item_id, rng.randint(9, 22)).split():
            kind = rng.choice([None, None, *PLACEHOLDER_VALUES])
            items[-1] += [
                (None, word),
                *([(kind, rng.choice(PLACEHOLDER_VALUES[kind][:3]))] if kind else []),
            ]
    for item in items * 15:
        substitutions = {
            kind: dict(zip(options, rng.sample(options, 5)))
            for kind, options in PLACEHOLDER_VALUES.items()
        }
        noise_rate, is_substituted, text = (
            rng.choice([0, 0, 0.05, 0.5]),
            rng.random() < 0.7,
            [],
        )
        for kind, value in item[rng.choice([0, 0, 3, 8]) :]:
            if rng.random() < (noise_rate if kind else noise_rate / 10):
                value = rng.choice(PLACEHOLDER_VALUES.get(kind, ["other"]))
            text.append(
                (kind, substitutions[kind][value] if kind and is_substituted else value)
            )
        texts.append(text)

    expected = []
    for doc_id, text in enumerate(texts):
        verbatim_count, reworded_count = (
            reference_matched_positions(items[doc_id % 12], text, r)
            for r in (False, True)
        )
        if verbatim_count or reworded_count:
            expected.append(
                (
                    doc_id,
                    doc_id % 12,
                    not verbatim_count,
                    verbatim_count or reworded_count,
                )
            )
    assert 30 < sum(row[2] for row in expected) < len(expected) < len(texts) - 20

    def to_text_rows(part_lists):
        return [
            (n, " ".join(value for _, value in parts))
            for n, parts in enumerate(part_lists)
        ]

    docs = documents(spark, to_text_rows(texts))
    leaks = decontamination.find_leaks(docs, benchmark(spark, to_text_rows(items)))
    assert_rows_equal(
        leaks.select("doc_id", "item_id", "reworded", "matched_tokens"), expected
    )


def test_query_flags_exactly_the_documents_containing_an_item(spark, sample_dir):
    def read_normalized_texts(table_name, id_column):
        texts = rows(
            spark.read.parquet(f"{sample_dir}/{table_name}.parquet"), id_column, "text"
        )
        return [(n, "".join(filter(str.isalpha, text.lower()))) for n, text in texts]

    items = read_normalized_texts("benchmark", "item_id")
    expected_ids = {
        n
        for n, text in read_normalized_texts("documents", "doc_id")
        if any(item in text for _, item in items)
    }
    flagged = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    assert expected_ids and set(values(flagged, "doc_id")) == expected_ids


def test_drop_contaminated_preserves_edge_case_rows_and_columns(spark):
    leaks = [
        (9005, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1, f"{BENCHMARK_ITEM} " * 300),
        (2, "1." * 50_000 + BENCHMARK_ITEM),
    ]
    docs = documents(spark, edge_case_rows() + leaks)
    clean_df = decontamination.drop_contaminated(
        docs, benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert clean_df.columns == docs.columns
    assert Counter(values(clean_df, "text")) == Counter(
        row[1] for row in edge_case_rows()
    )


def test_empty_tables(spark):
    assert flags(spark, [BENCHMARK_ITEM], items=[]) == [(None, False)]
    assert flags(spark, []) == []
