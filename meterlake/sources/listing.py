"""List a layer's Parquet files and scan exact subsets of them using Spark's built-in data sources.

Works with any file system Spark is configured for, using Spark's credentials. Listings are
DataFrames; only folder names and the keys of files that need individual handling reach Python.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F

from meterlake.functions.lake_keys import PARQUET_SUFFIX
from meterlake.runtime import settings_unless_set, create_metadata_df
from meterlake.schemas import BIGINT, STRING, build_schema
from meterlake.sources import layers
from meterlake.sources.files import (
    PARTITION_DISCOVERY_CONF,
    SUCCESS_MARKER,
    StorageFolder,
    count_input_files,
)
from meterlake.sources.layers import PERIOD_COLUMN, Period

# The folder column is null unless the listing contains every file in that folder.
LISTING_SCHEMA = build_schema(
    {"key": STRING, "folder": STRING, "size": BIGINT, "modified": BIGINT}
)


def _load(
    folder: StorageFolder, reader: DataFrameReader, keys: Sequence[str]
) -> DataFrame:
    if list(keys) != [""] or not folder.is_file():
        reader = reader.option("pathGlobFilter", f"*{PARQUET_SUFFIX}")
    return folder.load(reader, keys)


def list_files_by_key(folder: StorageFolder, keys: Sequence[str]) -> DataFrame:
    """Build a listing for a small number of files with known keys."""
    return create_metadata_df(
        folder.spark,
        ((k, None, folder.file_size(k), None) for k in keys),
        LISTING_SCHEMA,
    )


def list_files(folder: StorageFolder, prefixes: Sequence[str]) -> DataFrame:
    """List the Parquet files under the given key prefixes, including empty files.

    Files from incomplete landings (no success marker) are excluded. Multiple prefixes, or the
    subfolders of a single prefix, are listed in parallel by Spark tasks.
    """
    spark, key = folder.spark, F.col("key")
    with settings_unless_set(spark, {f"{PARTITION_DISCOVERY_CONF}.threshold": "1"}):
        scan_df = _load(folder, spark.read.format("binaryFile"), prefixes)
    keys_df = folder.input_keys(scan_df)
    parent = F.regexp_extract(key, "(?s)(.*)/", 1)
    # Safe to collect: there is only one such folder per landed month.
    landed_dirs = (
        keys_df.select(parent).filter(layers.is_landed_part(key)).distinct().collect()
    )
    incomplete_dirs = [
        path for (path,) in landed_dirs if not folder.exists(f"{path}/{SUCCESS_MARKER}")
    ]

    num_partitions = spark.sparkContext.defaultParallelism
    non_empty_df = scan_df.select(
        folder.scanned_key().alias("key"),
        F.col("_metadata.file_size").alias("size"),
        F.unix_millis("_metadata.file_modification_time").alias("modified"),
    )
    return (
        non_empty_df.coalesce(num_partitions)
        .unionByName(keys_df.withColumn("size", F.lit(0)), allowMissingColumns=True)
        .filter(~parent.isin(incomplete_dirs))
        .repartition(num_partitions, key)
        .groupBy(key, parent.alias("folder"))
        .agg(F.max("size").alias("size"), F.max("modified").alias("modified"))
    )


def list_year_files(layer: StorageFolder, year: int | None) -> DataFrame:
    """List the files for one year, or all years, with each file's period in ``PERIOD_COLUMN``.

    The period is the file's month partition or, for a flat archive or a single file, the entire
    requested range.
    """
    prefixes = layers.get_year_folders(layer, year)
    if prefixes == [""]:
        return list_files(layer, prefixes).withColumn(
            PERIOD_COLUMN, F.lit(str(Period.of_year(year)))
        )
    year_dfs = [list_files(layer, [key]) for key in prefixes] or [
        list_files_by_key(layer, [])
    ]
    files_df = reduce(lambda acc, df: acc.union(df), year_dfs)
    # A file stored alongside the month partitions must not trigger a scan of the whole year.
    month_folder = F.when(F.col("folder").contains("month="), F.col("folder"))
    monthly_df = files_df.filter(F.col("key").contains("month="))
    return monthly_df.withColumns(
        {"folder": month_folder, PERIOD_COLUMN: layers.extract_period(F.col("key"))}
    )


def compute_period_fingerprints(listing: DataFrame) -> dict[str, str]:
    """Return a fingerprint per period that changes when a file is added, removed or overwritten."""
    digest = F.bit_xor(F.xxhash64("key", "size", "modified"))
    return dict(
        listing.groupBy(PERIOD_COLUMN)
        .agg(F.concat_ws(" ", F.count("*"), digest))
        .collect()
    )


@dataclass(frozen=True)
class FileSet:
    """A subset of a listing: its rows (``files``), their ``count`` and the ``keys`` covering them."""

    folder: StorageFolder
    files: DataFrame
    count: int
    keys: Sequence[str]

    def scan(self, reader: DataFrameReader) -> DataFrame:
        """Read exactly these files, ignoring any that were added after the listing was taken.

        Other files in the same folders are filtered by name, so Spark prunes them without opening them.
        """
        df = _load(self.folder, reader, self.keys)
        if (input_count := count_input_files(df)) == self.count:
            return df
        extra_files = (
            self.folder.input_keys(df).join(self.files, "key", "left_anti").collect()
        )
        if input_count - len(extra_files) < self.count:
            raise FileNotFoundError(
                f"Files have left {self.folder.path} since it was listed."
            )
        return df.filter(
            ~self.folder.scanned_key().isin([file.key for file in extra_files])
        )

    def only(self, keys: Sequence[str]) -> "FileSet":
        return FileSet(
            self.folder, self.files.filter(F.col("key").isin(keys)), len(keys), keys
        )


def split_into_file_sets(
    folder: StorageFolder, listing: DataFrame, group_col: str
) -> dict[object, FileSet]:
    """Split a listing by a low-cardinality column. The listing should be cheap to re-evaluate.

    The set holding most of a folder's files references the whole folder; other sets reference their
    files individually. Batch partitions collapse to their parent if all its files are in one set.
    """

    def count_files_by(*columns: str) -> Column:
        return F.count("*").over(Window.partitionBy(*columns))

    location = F.coalesce("folder", "key")
    scan_key = (
        F.when(
            count_files_by("above", group_col) == count_files_by("above"),
            F.col("above"),
        )
        .when(
            2 * count_files_by("place", group_col) > count_files_by("place"),
            F.col("place"),
        )
        .otherwise(F.col("key"))
    )
    location_cols = {"place": location, "above": layers.strip_batch_partition(location)}
    scan_keys_df = listing.withColumns(location_cols).select(
        group_col, scan_key.alias("named")
    )
    return {
        value: FileSet(
            folder,
            listing.filter(F.col(group_col).eqNullSafe(value)),
            count,
            sorted(keys),
        )
        for value, count, keys in (
            scan_keys_df.groupBy(group_col)
            .agg(F.count("*"), F.collect_set("named"))
            .collect()
        )
    }
