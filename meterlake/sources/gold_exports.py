"""Gold layer storage: four CSV exports, each a folder of part files with headers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.schemas import GOLD_TABLES, GoldTable, build_schema
from meterlake.sources import split_csv
from meterlake.sources.files import SUCCESS_MARKER, StorageFolder, literal_path

# The loader reads files up to this size without splitting. The lake's part files are usually smaller.
WHOLE_FILE_BYTES = 32 * 2**20
_RECORDS_PER_FILE = 500_000


def write_export(df: DataFrame, gold_root: str, table: GoldTable) -> None:
    """Overwrite a table's export, preserving row order."""
    headers = {header.lower(): header for header in table.headers}
    writer = df.withColumnsRenamed(headers).write.mode("overwrite")
    writer.option("maxRecordsPerFile", _RECORDS_PER_FILE).csv(
        f"{gold_root}/{table.export_path}", header=True, escape='"'
    )


def require_complete_exports(
    gold: StorageFolder, tables: Iterable[GoldTable] = GOLD_TABLES
) -> None:
    for table in tables:
        if not gold.exists(f"{table.export_path}/{SUCCESS_MARKER}"):
            raise FileNotFoundError(
                f"{gold.path_of(table.export_path)} is not a finished export."
            )


def read_export(spark: SparkSession, gold_root: str, table: GoldTable) -> DataFrame:
    """Read a table exported by this library, whether computed over all files or only the last."""
    gold = StorageFolder(spark, gold_root)
    require_complete_exports(gold, [table])
    df = spark.read.csv(
        literal_path(gold.path_of(table.export_path)),
        schema=build_schema(table.headers),
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    return df.toDF(*table.columns)


def read_shipment(
    spark: SparkSession,
    gold_root: str,
    batch_id: int = 0,
    split_threshold_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read all files under a gold folder, from any producer, as one warehouse loader batch.

    Files larger than ``split_threshold_bytes`` are read by several tasks and returned in chunks.
    """
    gold = StorageFolder(spark, gold_root)
    is_small = F.col("size_bytes") <= split_threshold_bytes
    listing_df = gold.read_files()
    files_df = listing_df.filter(is_small).select(
        "key", "file_bytes", F.lit(0).alias("records_before")
    )
    if large_keys := [
        row.key for row in listing_df.filter(~is_small).select("key").collect()
    ]:
        files_df = files_df.unionByName(split_csv.read_csv_chunks(gold, large_keys))
    return files_df.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.col("key").alias("file_name"),
        "file_bytes",
        F.col("records_before").cast("long"),
    )


def union_gold_tables(tables: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union gold tables, with each table's name in ``label_column`` and missing columns as null."""
    labelled_dfs = [
        df.withColumn(label_column, F.lit(name)) for name, df in tables.items()
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    dimensions = ("year", "month", "date", "day_of_week", "holiday_flag", "location_id")
    leading_columns = (label_column, *dimensions, "pulocationid", "dolocationid")
    return union_df.select(
        *leading_columns,
        *(name for name in union_df.columns if name not in leading_columns),
    )
