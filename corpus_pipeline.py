"""Pipeline that turns raw documents into training shards.

The stages are quality filtering, near-duplicate removal, benchmark decontamination, source mixing
and sharding. Each stage's output is written as Parquet under ``spark.checkpoint.dir`` and read by
the next stage, so losing an executor does not force a completed stage to be recomputed.

Every stage processes long texts without truncation and returns empty output for empty input. Extra
columns are preserved regardless of name, except that sharding overwrites ``shard`` and ``slot``.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm import decontamination, mixing, near_duplicates, quality, sharding
from meterlake.llm.corpus import read_corpus_table, stored
from meterlake.llm.queries import SHARDS, SOURCE_WEIGHTS
from meterlake.runtime import new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or from a blocked source.

    A null source is never blocked, and duplicate rows are kept or dropped together. Texts are not
    truncated, all columns are preserved, and empty input returns empty output.
    """
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per near-duplicate group.

    Rows with no words or no id are never treated as duplicates. Texts are not truncated, all
    columns are preserved, and empty input returns empty output.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts never match.

    Duplicate rows are kept or dropped together. Texts are not truncated, all columns are preserved,
    and empty input returns empty output.
    """
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to its source's weight. Null counts as a source.

    A null text has zero words, and duplicate rows are sampled together. Texts are not truncated,
    all columns are preserved, and empty input returns empty output.
    """
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and ``slot``. Copies of a text are spread out within one shard.

    A null text is treated as empty, and texts are never split or truncated. Existing ``shard`` and
    ``slot`` columns are overwritten, all others are preserved, and empty input returns empty output.
    """
    return sharding.shard_documents(docs, shards=SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns empty output.

    The result is written with one directory per shard and then read back. It goes under ``output``,
    which must be a new path, or under the shared scratch directory by default.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return sharding.write_shards(docs, output or new_scratch_path(spark, "shards"))
