"""Split large CSV files into chunks so that many tasks can read and parse one file in parallel.

Each chunk is a standalone CSV file: the header line followed by a few thousand lines, copied byte
for byte. Records never span lines, so a chunk parses exactly as it would within the full file.
"""

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.joins import join_lookup
from meterlake.runtime import checkpoint
from meterlake.sources.files import StorageFolder, literal_path

_LINES_PER_CHUNK = 8192


def _pieces(folder: StorageFolder, keys: Sequence[str]) -> DataFrame:
    """Group lines into chunks in file order. Checkpointed because a rescan may split differently."""
    paths = [literal_path(folder.path_of(key)) for key in keys]
    lines_df = folder.spark.read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        folder.scanned_key().alias("key"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"),
        F.struct(F.monotonically_increasing_id().alias("id"), "value").alias("line"),
    )
    chunk_id = F.struct(
        "split", F.expr(f"line.id DIV {_LINES_PER_CHUNK}").alias("run")
    ).alias("place")
    sorted_lines = F.sort_array(F.collect_list("line"))["value"].alias("lines")
    return checkpoint(lines_df.groupBy("key", "size", chunk_id).agg(sorted_lines))


def _is_non_empty(line: Column) -> Column:
    return ~line.isin("", "\r")


def _compute_chunk_metadata(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's header, line ending and record offset from one narrow row per chunk.

    Spark's line reader drops the byte order mark and does not report a missing final newline.
    Both are inferred from the file size minus the total line size, including line feeds. Any
    other difference means Spark decompressed the file, which the loader does not treat as text.
    """
    line_sizes = F.transform(
        "lines", lambda line: F.octet_length(line).cast("long") + 1
    )
    chunk_stats_df = chunks_df.select(
        "key",
        "size",
        "place",
        F.get("lines", 0).alias("line"),
        F.size(F.filter("lines", _is_non_empty)).alias("records"),
        F.aggregate(
            line_sizes, F.lit(0).cast("long"), lambda total, size: total + size
        ).alias("bytes"),
    )
    file_window = Window.partitionBy("key")
    running_window = file_window.orderBy("place")
    header = F.first("line").over(running_window)
    size_diff = F.col("size") - F.sum("bytes").over(file_window)
    bom = F.when(size_diff.isin(0, -1), b"").when(size_diff.isin(3, 2), codecs.BOM_UTF8)
    is_first, is_last = (
        F.col("place") == agg_fn("place").over(file_window) for agg_fn in (F.min, F.max)
    )
    records_before = (
        F.sum("records").over(running_window)
        - F.col("records")
        - _is_non_empty(header).cast("int")
    )
    return chunk_stats_df.select(
        "key",
        "place",
        is_first.alias("is_first"),
        F.concat(bom.otherwise(b"\xff"), header.cast("binary")).alias("header"),
        F.when(is_last & size_diff.isin(-1, 2), b"").otherwise(b"\n").alias("ending"),
        F.when(is_first, 0).otherwise(records_before).alias("records_before"),
    )


def read_csv_chunks(folder: StorageFolder, keys: Sequence[str]) -> DataFrame:
    """Read CSV files as one row per chunk, with ``key``, ``file_bytes`` and ``records_before``."""
    chunks_df = _pieces(folder, keys)
    enriched_df = join_lookup(
        chunks_df, checkpoint(_compute_chunk_metadata(chunks_df)), ["key", "place"]
    )
    body_lines = F.slice("lines", F.col("is_first").cast("int") + 1, F.size("lines"))
    body_bytes = F.array_join(F.array_prepend(body_lines, ""), "\n").cast("binary")
    content = F.concat("header", body_bytes, "ending").alias("file_bytes")
    return enriched_df.select("key", content, "records_before")
