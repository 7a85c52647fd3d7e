"""Shared helpers for text operators: table I/O, word splitting and joining results to documents."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.bloom import filter_maybe_present, filter_definitely_absent
from meterlake.operators.joins import fits_broadcast, join_lookup
from meterlake.runtime import new_scratch_path
from meterlake.sources.files import StorageFolder, literal_path, write_table
from meterlake.sources.tables import table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_SMALL_FILE_BYTES = 64 * 2**20
_SAMPLE_HASH_RANGE = 2**62


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, repartitioning a single small file so all tasks share it."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(literal_path(path))
    location = StorageFolder(spark, path)
    if location.is_file() and location.file_size() < _SMALL_FILE_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame as a new Parquet table in shared scratch storage and read it back."""
    return write_table(df, new_scratch_path(df.sparkSession, label))


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, _WHITESPACE_PATTERN), "")


def row_key(*extra_cols: str) -> Column:
    """Build a join key from the document id and a hash of the text and any extra columns.

    Per-document results are joined back on this key, so they match the right row even when ids are
    null or duplicated.
    """
    content_hash = F.xxhash64(
        text_or_empty(), *(F.col(name).cast("string") for name in extra_cols)
    )
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def pack_with_row_key(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``document`` struct to avoid name collisions, and add its ``row_key``."""
    return docs.select(F.struct("*").alias("document"), key.alias("row_key"))


def anti_join_on_row_key(
    rows: DataFrame, excluded_keys: DataFrame, frequency: str | None = None
) -> DataFrame:
    """Return the :func:`pack_with_row_key` rows whose ``row_key`` is not in a materialized table.

    If the table is too large to broadcast, a Bloom filter lets most retained rows bypass the join,
    and only possible matches are shuffled.
    """
    if fits_broadcast(excluded_keys):
        return rows.join(F.broadcast(excluded_keys), "row_key", "left_anti")
    rows, hashed_keys = (
        df.withColumn("hash", F.xxhash64("row_key")) for df in (rows, excluded_keys)
    )
    candidates = filter_maybe_present(rows, hashed_keys, "hash")
    false_positives = join_lookup(
        candidates, excluded_keys, ["row_key"], "left_anti", frequency
    )
    return (
        filter_definitely_absent(rows, hashed_keys, "hash")
        .unionByName(false_positives)
        .drop("hash")
    )


def exclude_documents(
    docs: DataFrame, key: Column, excluded_keys: DataFrame
) -> DataFrame:
    """Drop documents whose key matches a ``row_key`` in ``excluded_keys``, keeping all columns."""
    excluded_keys = stored(excluded_keys.select("row_key").distinct(), "unwanted")
    return anti_join_on_row_key(pack_with_row_key(docs, key), excluded_keys).select(
        "document.*"
    )


def hash_sample(df: DataFrame, key: Column, limit: int) -> list[Row]:
    """Collect a deterministic sample of at most ``limit`` rows, independent of partitioning."""
    sample_hash = F.pmod(F.xxhash64(key), _SAMPLE_HASH_RANGE)
    candidates = df.filter(
        sample_hash < _SAMPLE_HASH_RANGE * (2 * limit / max(df.count(), 1))
    )
    return candidates.orderBy(sample_hash, key).limit(limit).collect()
