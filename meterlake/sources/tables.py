"""Read the raw tables in a data folder, each stored as ``<name>.parquet`` (a file or a folder)."""

from pyspark.sql import DataFrame, SparkSession

from meterlake import schemas
from meterlake.sources.files import literal_path, stream_reader

TABLES = {
    "trips": schemas.TRIPS_SCHEMA,
    "bronze_files": schemas.BRONZE_FILES_SCHEMA,
    "lake_objects": schemas.LAKE_OBJECTS_SCHEMA,
    "gold_files": schemas.GOLD_FILES_SCHEMA,
    "dlq_messages": schemas.DLQ_MESSAGES_SCHEMA,
    "run_log": schemas.RUN_LOG_SCHEMA,
    "trip_feed": schemas.TRIP_FEED_SCHEMA,
}

# Key columns of the tables that store one whole file per row.
_FILE_KEYS = {"bronze_files": ("source_key",), "gold_files": ("batch_id", "file_name")}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def _repartition_if_needed(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Repartition by ``keys`` only if there are fewer partitions than cores.

    Embedded files compress well and are slow to decode, so a few input splits may hold a lot of work.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *keys)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    df = spark.read.schema(TABLES[name]).parquet(
        literal_path(table_path(data_dir, name))
    )
    return _repartition_if_needed(df, _FILE_KEYS[name]) if name in _FILE_KEYS else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream. Using a glob pattern allows the source to be a single file."""
    pattern = f"{literal_path(data_dir)}/{{{name}.parquet}}"
    return stream_reader(spark, TABLES[name]).parquet(pattern)
