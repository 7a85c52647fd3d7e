"""Archive web pages as dictionary-compressed WARC files with deduplicated payloads.

An archive is a directory of ``.warc.zst`` files with a manifest, which Spark commits after all
tasks finish. Only files in the manifest are read, so orphan files from lost executors are ignored.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.llm import warc_format
from meterlake.llm.corpus import stored, text_or_empty
from meterlake.llm.warc_format import ArchiveConfig
from meterlake.operators.joins import join_lookup
from meterlake.sources.files import SUCCESS_MARKER, StorageFolder, literal_path

_MANIFEST_DIR = "manifest"


def _with_revisit_targets(pages: DataFrame, config: ArchiveConfig) -> DataFrame:
    """Add the ``original`` that each page revisits, or null. Groups by digest, not by payload."""
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    page_id = F.col("page_id")
    eligible = hashed_pages.where(
        page_id.isNotNull() & (F.length("payload") >= config.min_revisit_bytes)
    )
    first_per_digest = eligible.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies")
    )
    revisit_targets = stored(first_per_digest.where(F.col("copies") > 1), "originals")
    original = F.when(page_id != F.col("first.page_id"), F.col("first")).alias(
        "original"
    )
    joined = join_lookup(hashed_pages, revisit_targets, ["digest"], "left", "copies")
    return joined.select("page_id", "url", "payload", original)


def write_archive(
    pages: DataFrame, path: str, config: ArchiveConfig = ArchiveConfig()
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive.

    Among pages with identical payloads, the one with the smallest id becomes a response record and
    the others become revisit records. Null html is an empty payload, and a null or empty URL
    becomes ``about:blank``. Line breaks and similar characters in URLs are percent-encoded. A page
    with a null id is always a response record. Duplicate rows produce identical records. Very long
    pages are not split across records. Empty input produces an archive with no WARC files. Other
    columns are ignored, regardless of their names.
    """
    folder = StorageFolder(pages.sparkSession, path)
    if folder.exists(f"{_MANIFEST_DIR}/{SUCCESS_MARKER}"):
        raise FileExistsError(f"{folder.path} already holds an archive.")
    folder.create()
    write_fn = partial(warc_format.write_files, folder.path, config)
    manifest = _with_revisit_targets(pages, config).mapInArrow(
        write_fn, from_arrow_schema(warc_format.MANIFEST_SCHEMA)
    )
    manifest.write.mode("overwrite").parquet(folder.path_of(_MANIFEST_DIR))


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``records`` and ``file_bytes`` of each file in a committed archive."""
    folder = StorageFolder(spark, path)
    if not folder.exists(f"{_MANIFEST_DIR}/{SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{folder.path} holds no finished archive.")
    manifest = spark.read.parquet(literal_path(folder.path_of(_MANIFEST_DIR)))
    file_name = F.substring_index("path", "/", -1)
    return manifest.withColumn("path", F.concat(F.lit(f"{folder.path}/"), file_name))


def read_archive(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Return one row per record. Revisit records have a length and digest but no ``payload``.

    Every stored payload is verified against its digest. A corrupt or truncated file fails the read.
    """
    manifest = read_manifest(spark, path)
    read_fn = partial(warc_format.read_files, with_payloads)
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    records = repartitioned.mapInArrow(
        read_fn, from_arrow_schema(warc_format.RECORD_SCHEMA)
    )
    return records if with_payloads else records.drop("payload")
