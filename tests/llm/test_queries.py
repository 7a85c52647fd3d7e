"""Check queries not covered by operator tests against reference implementations on sample data."""

import base64
import hashlib
import os
import zlib
from collections import Counter, defaultdict
from itertools import cycle

import pytest
import tokenizers

from meterlake.llm import queries
from tests.llm.corpora import words
from tests.llm.test_chat import DIGEST_COLUMNS, expected_digests
from tests.support import assert_rows_equal, read_records, records, rows


def test_shards_are_balanced_with_contiguous_slots_and_colocated_duplicates(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_records(sample_dir, "documents")
    }
    loads = Counter()
    slots = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in records(queries.best_fit_shards(spark, sample_dir)):
        text = texts.pop(row["doc_id"])
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        loads[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        shards_by_text[text].add(row["shard"])
    assert not texts and max(map(len, shards_by_text.values())) == 1
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert (
        sorted(loads) == list(range(16))
        and max(loads.values()) < 1.25 * loads.total() / 16
    )


def test_source_mix_meets_iterative_water_filling_targets(spark, sample_dir):
    docs = read_records(sample_dir, "documents")
    sizes = Counter()
    max_doc_size = Counter()
    for row in docs:
        sizes[row["source"]] += len(words(row["text"]))
        max_doc_size[row["source"]] = max(
            max_doc_size[row["source"]], len(words(row["text"]))
        )
    weights = dict(zip(sorted(sizes), cycle((5, 2, 1))))
    capped_targets = {}
    while True:
        level = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            weights.values()
        )
        if not (
            over_cap := [
                name for name in weights if level * weights[name] > 2 * sizes[name]
            ]
        ):
            break
        capped_targets |= {
            name: 2 * sizes[name] for name in over_cap if weights.pop(name)
        }

    grouped = queries.source_mix(spark, sample_dir).groupBy(
        "source", "source_size", "target"
    )
    actual = rows(grouped.sum("taken"))
    assert len(actual) == len(sizes)
    for source, size, target, sampled_size in actual:
        assert (
            size == sizes[source]
            and abs(sampled_size - target) <= max_doc_size[source] / 2
        )
        assert target == pytest.approx(
            capped_targets.get(source) or level * weights[source]
        )


def test_duplicate_payloads_become_revisits_of_first_page(spark, sample_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_records(sample_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        type_and_ref = (
            ("response", None) if first_id == page["page_id"] else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *type_and_ref))
    result = queries.warc_round_trip(spark, sample_dir)
    assert_rows_equal(result.select(result.columns[:5]), expected)


def test_chat_windows_cover_every_turn_and_train_on_each_response_once(
    spark, sample_dir
):
    turns = [tuple(row.values()) for row in read_records(sample_dir, "conversations")]
    assert_rows_equal(
        queries.chat_window_digests(spark, sample_dir).select(*DIGEST_COLUMNS),
        expected_digests(turns),
    )


def test_token_counts_match_reference_tokenizer(spark, sample_dir):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    docs = read_records(sample_dir, "documents")
    encodings = reference_tokenizer.encode_batch(
        [row["text"] for row in docs], add_special_tokens=False
    )
    counts_df = queries.section_token_counts(spark, sample_dir).select(
        "doc_id", "n_tokens"
    )
    assert_rows_equal(
        counts_df,
        [(row["doc_id"], len(encoding.ids)) for row, encoding in zip(docs, encodings)],
    )
