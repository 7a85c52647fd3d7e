from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterlake.llm.corpus import stored
from tests.llm.corpora import documents, edge_case_rows, random_text
from tests.support import rows, values

BENCHMARK_ITEM = random_text("benchmark item", 20)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_transforms_previous_stage_output(spark, data_dir):
    clean_rows = [(n, random_text(n), "en", f"site{n % 3}") for n in range(60)]
    bad_rows = [
        (100, "again and " * 40),
        (101, random_text(7) + " more"),
        (102, f"{random_text(-1)} {BENCHMARK_ITEM}"),
    ]
    docs = documents(spark, clean_rows + bad_rows + edge_case_rows())
    columns = docs.columns
    id_counts = [Counter(values(docs, "doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, data_dir), name)
        id_counts.append(Counter(values(docs, "doc_id")))
    dropped_ids = [
        sorted(before - after) for before, after in zip(id_counts[:3], id_counts[1:])
    ]
    assert dropped_ids == [[100, 9001, 9002, 9003, 9006], [101, 9004], [102]]
    assert (
        id_counts[4] == id_counts[5] != id_counts[3]
        and id_counts[4].keys() <= id_counts[3].keys()
    )
    assert len(set(rows(docs, "shard", "slot"))) == id_counts[5].total()


def test_empty_input_produces_no_shards(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, data_dir)) == []


def test_output_is_partitioned_by_shard(spark, data_dir, monkeypatch):
    docs = documents(spark, [(n, random_text(n)) for n in range(40)])
    docs.write.parquet(f"{data_dir}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    assert corpus_pipeline.run(spark, data_dir, f"{data_dir}/shards").count() == 40
    slots = pq.read_table(f"{data_dir}/shards/shard=0")["slot"].to_pylist()
    assert slots == list(range(len(slots)))
