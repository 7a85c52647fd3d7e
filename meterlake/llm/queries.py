"""Queries that run the corpus operators on the tables in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.values import typed_literal
from meterlake.llm import (
    chat,
    clustering,
    common_lines,
    decontamination,
    mixing,
    near_duplicates,
    pii,
    quality,
    sharding,
    tokens,
    toxicity,
    vector_codes,
    vector_grid,
    warc,
)
from meterlake.llm.corpus import read_corpus_table
from meterlake.runtime import new_scratch_path
from meterlake.sources.files import literal_path
from meterlake.sources.tables import table_path

SHARDS = 16
SOURCE_WEIGHTS = mixing.round_robin_weights((5, 2, 1))
TOXICITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the filter."""
    return quality.evaluate_documents(_read_documents(spark, data_dir)).drop("row_key")


def best_fit_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards balanced by byte size."""
    return sharding.plan_shards(_read_documents(spark, data_dir), shards=SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    return mixing.plan_mix(_read_documents(spark, data_dir), SOURCE_WEIGHTS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.find_duplicate_groups(_read_documents(spark, data_dir)).drop(
        "row_key"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, whether it holds a benchmark item or a variant of one."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_documents(
        _read_documents(spark, data_dir), benchmark_df
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read the records back without payloads."""
    archive_path = new_scratch_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_path)
    return warc.read_archive(spark, archive_path, with_payloads=False)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the strict spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_strict_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = _read_documents(spark, data_dir)
    strict_spans = F.filter("spans", lambda span: span["strict"])
    return pii.detect_pii(docs, pii.fit_on_corpus(docs)).select(
        "doc_id",
        *(
            count_strict_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def chat_window_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each conversation's turns and loss mask as reconstructed from its training windows."""
    turns_df = spark.read.parquet(literal_path(table_path(data_dir, "conversations")))
    return chat.audit_windows(chat.format_windows(turns_df))


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, broken down by title and body line."""
    return tokens.count_tokens(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    train_labels_df = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out)
    return toxicity.score_documents(
        _read_documents(spark, data_dir), train_labels_df
    ).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "flagged",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines shared with nine or more others, and hash the remaining text."""
    return common_lines.dedup_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to eight codebook indexes, reporting per-vector and per-label error."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    codes_df, codebooks = vector_codes.compress(embeddings_df, with_labels=True)
    return codes_df.select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, reporting centroid distance and inertia."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    assignments_df, centroids = clustering.cluster_vectors(embeddings_df)
    digests = typed_literal(
        [vector_grid.digest(point) for point in centroids.points], "array<string>"
    )
    digest = F.get(digests, F.col("cluster"))
    return clustering.with_inertia(assignments_df).withColumn("centroid_sha256", digest)
