"""Path, listing and marker file utilities for any file system configured in Spark."""

import re
import secrets
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from meterlake.functions.dates import timestamp_from_micros
from meterlake.functions.values import column
from meterlake.runtime import (
    load_java_class,
    new_scratch_path,
    settings_unless_set,
    create_metadata_df,
)

SUCCESS_MARKER = "_SUCCESS"
UNLIMITED_DURATION = "36500d"
PARTITION_DISCOVERY_CONF = "spark.sql.sources.parallelPartitionDiscovery"

# By default, a task sorts all its rows by partition before writing. Concurrent writers avoid that
# sort; a task only sorts its remaining rows if it writes to more partitions than this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def literal_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a pattern."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def count_input_files(scan_df: DataFrame) -> int:
    """Return the number of input files in a scan, including empty files."""
    return len(scan_df._jdf.inputFiles())


class StorageFolder:
    """A directory in storage. Keys are paths relative to it, separated by forward slashes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path_type = load_java_class(spark, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def path_of(self, key: str = "") -> str:
        return f"{self.path.rstrip('/')}/{key}" if key else self.path

    def _located(self, key: str):
        return self._path_type(self.path_of(key))

    def exists(self, key: str = "") -> bool:
        return self._fs.exists(self._located(key))

    def is_file(self, key: str = "") -> bool:
        return self._fs.isFile(self._located(key))

    def require(self) -> None:
        """Raise if the folder does not exist, so a wrong path is not mistaken for an empty one."""
        if not self.exists():
            raise FileNotFoundError(self.path)

    def create(self) -> None:
        self._fs.mkdirs(self._located(""))

    def mark(self, key: str, content: bytes = b"") -> None:
        """Create or overwrite a small marker file."""
        stream = self._fs.create(self._located(key), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def file_size(self, key: str = "") -> int:
        return self._fs.getFileStatus(self._located(key)).getLen()

    def has_content(self, key: str) -> bool:
        return self.exists(key) and self.file_size(key) > 0

    def read_mark(self, key: str) -> str:
        """Read a marker file as UTF-8 text."""
        stream = self._fs.open(self._located(key))
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def read_range(self, key: str, start: int, length: int) -> bytes:
        stream = self._fs.open(self._located(key))
        try:
            stream.seek(start)
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def matching(self, pattern: str) -> list[str]:
        """Return the keys that match a glob pattern, including hidden ones."""
        statuses = (
            self._fs.globStatus(self._path_type(f"{literal_path(self.path)}/{pattern}"))
            or []
        )
        return [
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        ]

    def load(self, reader: DataFrameReader, keys: Iterable[str]) -> DataFrame:
        """Load the files at or below the given keys, using one listing task per core.

        By default, Spark lists each of many folders in a separate task, and each task result sent
        to the driver is several times the size of a file entry.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        paths = [literal_path(self.path_of(key)) for key in keys]
        with settings_unless_set(
            self.spark, {f"{PARTITION_DISCOVERY_CONF}.parallelism": str(parallelism)}
        ):
            return reader.option("recursiveFileLookup", True).load(paths)

    def input_keys(self, scan_df: DataFrame) -> DataFrame:
        """Return the ``key`` of each input file of a scan in this folder, even those with no rows.

        The paths come from the scan's file index and never leave the JVM.
        """
        array_seq = load_java_class(self.spark, "scala.collection.immutable.ArraySeq")
        uris = array_seq.unsafeWrapArray(scan_df._jdf.inputFiles())
        encoder = load_java_class(self.spark, "org.apache.spark.sql.Encoders").STRING()
        uris_df = DataFrame(
            self.spark._jsparkSession.createDataset(uris, encoder).toDF(), self.spark
        )
        return uris_df.select(self._key_of("value").alias("key"))

    def scanned_key(self) -> Column:
        """Return the key of each row's input file, for a scan of files in this folder."""
        return self._key_of("_metadata.file_path")

    def _key_of(self, uri_column: str) -> Column:
        root = self._located("").toUri().toString().rstrip("/")
        # A URI without a host can have either one or three slashes after the scheme.
        normalized_root = root.replace(":///", ":/", 1)
        extra_slashes = F.when(
            F.col(uri_column).startswith(normalized_root.partition(":")[0] + ":///"), 2
        ).otherwise(0)
        encoded_key = F.substr(uri_column, extra_slashes + len(normalized_root) + 2)
        decoded_key = F.url_decode(F.replace(encoded_key, F.lit("+"), F.lit("%2B")))
        return F.when(encoded_key.contains("%"), decoded_key).otherwise(encoded_key)

    def read_files(self) -> DataFrame:
        """Read all non-hidden files as ``key``, ``size_bytes``, ``modified_at`` and ``file_bytes``.

        Contents are only read if ``file_bytes`` is used. Spark's ``binaryFile`` source skips empty
        files, so they are added back from the listing with a null ``modified_at``.
        """
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        scan_df = reader.load(literal_path(self.path))
        non_empty_files_df = scan_df.select(
            self.scanned_key().alias("key"),
            F.col("length").alias("size_bytes"),
            timestamp_from_micros(F.unix_micros("modificationTime")).alias(
                "modified_at"
            ),
            F.col("content").alias("file_bytes"),
        )
        listing_df = self.input_keys(scan_df)
        empty_files_df = listing_df.join(
            non_empty_files_df, "key", "left_anti"
        ).withColumns({"size_bytes": F.lit(0).cast("long"), "file_bytes": F.lit(b"")})
        return non_empty_files_df.unionByName(empty_files_df, allowMissingColumns=True)


def write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Overwrite the Parquet table at the path and return a DataFrame that reads it back."""
    with settings_unless_set(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    reader = df.sparkSession.read.schema(df.schema)
    return reader.parquet(literal_path(path)).select(*map(column, df.columns))


def unique_attempt_options() -> dict[str, str]:
    """Return write options that stop an append from committing a killed job's leftover files.

    By default, all writes to a folder stage task output under the same attempt ID, and a commit
    publishes everything it finds there. A unique ID gives each write its own staging directory.
    """
    return {
        "mapreduce.job.application.attempt.id": str(1 + secrets.randbelow(2**31 - 1))
    }


def append_table(
    rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> None:
    with settings_unless_set(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        rows.write.mode("append").options(**unique_attempt_options()).partitionBy(
            *partition_by
        ).parquet(path)


def overwrite_partitions(
    rows: DataFrame, root: str, partition_by: tuple[str, ...], **options: int
) -> None:
    """Dynamically overwrite only the partitions present in ``rows``, once all tasks finish."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with settings_unless_set(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        writer.options(**options).partitionBy(*partition_by).parquet(root)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table with the given schema, or return an empty DataFrame if it is missing."""
    if not StorageFolder(spark, path).exists():
        return create_metadata_df(spark, [], schema)
    return spark.read.schema(schema).parquet(literal_path(path)).select(*schema.names)


def stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Create a streaming file reader.

    Micro-batches are capped at one terabyte to limit the work lost if a backlog run is interrupted.
    Files never age out, since a copied file may arrive with an old modification time.
    """
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=2**40, maxFileAge=UNLIMITED_DURATION
    )


@contextmanager
def staging_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary folder under the shared scratch path and delete it recursively on exit."""
    folder = StorageFolder(spark, new_scratch_path(spark, label))
    try:
        yield folder.path
    finally:
        folder._fs.delete(folder._located(""), True)
