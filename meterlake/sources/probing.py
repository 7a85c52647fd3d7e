"""Determine the schema of each listed Parquet file and detect corrupt files.

Spark's file systems are authoritative: a file is reported as corrupt only based on bytes they
returned, and storage errors fail the job. Arrow is only a fast path. When it can reach the same
storage, it fetches the footers of valid files without reading their data.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from meterlake.functions.values import column
from meterlake.runtime import run_concurrently, create_metadata_df
from meterlake.sources import parquet_tasks
from meterlake.sources.files import StorageFolder
from meterlake.sources.listing import FileSet

# Maximum size of a file that a task reads in full just to extract its footer.
WHOLE_FILE_BYTES = 128 * 2**20

_FOOTER_SCHEMA = from_arrow_schema(parquet_tasks.FOOTER_SCHEMA)
_PROBE_SCHEMA = from_arrow_schema(parquet_tasks.PROBE_SCHEMA)

# A Parquet file ends with its footer, the footer's length in four bytes, and four magic bytes.
_TRAILER_BYTES = 8


def probe_footers(folder: StorageFolder, listing: DataFrame) -> DataFrame:
    """Read each file's ``layout`` and ``row_count`` via the Arrow fast path; null where it fails."""
    files_df = listing.select("key", "folder", "size")
    return files_df.mapInArrow(
        partial(parquet_tasks.peek_footers, folder.path), _PROBE_SCHEMA
    )


def _extract_footer_bytes(content: str) -> Column:
    """Extract the footer and trailer bytes, so that the rest of the file stays in the JVM."""
    length_hex = F.concat(
        *(F.hex(F.substring(content, -5 - offset, 1)) for offset in range(4))
    )
    tail_length = (
        F.coalesce(F.conv(length_hex, 16, 10).try_cast("long"), F.lit(0))
        + _TRAILER_BYTES
    )
    return F.substr(content, -F.least(tail_length, F.octet_length(content)).cast("int"))


def _read_large_footer(folder: StorageFolder, file: Row) -> list:
    trailer = folder.read_range(
        file.key, max(file.size - _TRAILER_BYTES, 0), _TRAILER_BYTES
    )
    footer_length = (
        int.from_bytes(trailer[:4], "little") if trailer.endswith(b"PAR1") else 0
    )
    tail_length = min(footer_length + _TRAILER_BYTES, file.size)
    tail = folder.read_range(file.key, file.size - tail_length, tail_length)
    footer = {"key": file.key} | parquet_tasks.parse_footer(tail)
    return [footer.get(name) for name in _FOOTER_SCHEMA.names]


def read_footers(file_set: FileSet) -> DataFrame:
    """Like :func:`probe_footers`, but read through Spark and set ``error`` for each corrupt file.

    Spark has no data source for reading just the end of a file, so tasks read these files in full.
    For the few files above ``WHOLE_FILE_BYTES``, the driver fetches only the footer.
    """
    folder = file_set.folder
    spark = file_set.folder.spark
    small_files_df = file_set.scan(spark.read.format("binaryFile")).where(
        F.col("length") <= WHOLE_FILE_BYTES
    )
    tails_df = small_files_df.select(
        folder.scanned_key().alias("key"),
        _extract_footer_bytes("content").alias("tail"),
    )
    large_files = (
        file_set.files.where(F.col("size") > WHOLE_FILE_BYTES)
        .select("key", "size")
        .collect()
    )
    footers_df = tails_df.mapInArrow(parquet_tasks.parse_tails, _FOOTER_SCHEMA).union(
        create_metadata_df(
            spark,
            run_concurrently(spark, partial(_read_large_footer, folder), large_files),
            _FOOTER_SCHEMA,
        )
    )
    error = F.when(
        F.col("layout").isNull(), F.coalesce("error", F.lit("It has no bytes."))
    )
    listing_df = file_set.files.select("key", "folder", "size")
    return listing_df.join(footers_df, "key", "left").withColumn("error", error)


def _find_files_with_missing_rows(files: FileSet, schema: StructType) -> dict[str, str]:
    """Return an error message for each file whose decoded row count differs from its footer's.

    Counting each column's values forces the reader to decode every column.
    """
    reader = files.folder.spark.read.format("parquet").schema(schema)
    column_counts = F.array(*(F.count(column(name)) for name in schema.names)).alias(
        "cells"
    )
    decoded_counts_df = (
        files.scan(reader.option("ignoreCorruptFiles", True))
        .groupBy(files.folder.scanned_key().alias("key"))
        .agg(F.count("*").alias("decoded"), column_counts)
    )
    counts_df = files.files.select("key", "row_count").join(
        decoded_counts_df, "key", "left"
    )
    mismatched_df = counts_df.fillna({"decoded": 0}).where(
        F.col("decoded") != F.col("row_count")
    )
    return {
        f.key: f"Only {f.decoded} of {f.row_count} rows can be read."
        for f in mismatched_df.collect()
    }


def find_corrupt_files(files: FileSet, schema: StructType) -> dict[str, str]:
    """Return an error message for each file that has a valid footer but cannot be fully decoded.

    ``ignoreCorruptFiles`` also skips files that hit storage errors, so a file is reported only if
    all its bytes are readable and it then fails the row count check a second time.
    """
    if not (errors := _find_files_with_missing_rows(files, schema)):
        return {}
    candidates = files.only(sorted(errors))
    text_reader = files.folder.spark.read.format("text").option(
        "ignoreCorruptFiles", False
    )
    candidates.scan(text_reader).count()
    return _find_files_with_missing_rows(candidates, schema)
