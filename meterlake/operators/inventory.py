"""Reports built from a listing of the lake's objects, without reading their contents.

A listing has ``object_key``, ``size_bytes`` and ``modified_at``. It can be a bucket's inventory
report or come from ``sources.layers.list_objects``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import lake_keys
from meterlake.functions.lake_keys import BRONZE_PREFIX, GOLD_PREFIX, PARQUET_SUFFIX

YearMonth = tuple[int, int]


def build_month_manifest(
    spark: SparkSession, start_month: YearMonth, end_month: YearMonth
) -> DataFrame:
    """Return the published file name and bronze key for each month in the inclusive range."""
    start, end = (year * 12 + month - 1 for year, month in (start_month, end_month))
    months_df = spark.range(start, end + 1, numPartitions=1).select(
        F.floor(F.col("id") / 12).alias("year"), (F.col("id") % 12 + 1).alias("month")
    )
    file_name = F.format_string(lake_keys.FILE_NAME_FORMAT, "year", "month")
    folder = F.format_string(
        BRONZE_PREFIX + lake_keys.MONTH_FOLDER_FORMAT, "year", "month"
    )
    return months_df.withColumns(
        {"file_name": file_name, "bronze_key": F.concat(folder, file_name)}
    )


def find_missing_months(manifest: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the manifest months whose exact bronze key is not listed. Empty objects count as present.

    Both broadcast DataFrames have at most one row per month, so the listing is never shuffled.
    """
    listed_df = objects.select(F.col("object_key").alias("bronze_key"))
    landed_df = listed_df.join(
        F.broadcast(manifest), "bronze_key", "left_semi"
    ).distinct()
    return manifest.join(F.broadcast(landed_df), "bronze_key", "left_anti").select(
        *manifest.columns
    )


def build_lake_inventory(objects: DataFrame) -> DataFrame:
    """Count objects and bytes per layer and month partition. Unpartitioned keys form one group per layer."""
    layer = F.substring_index("object_key", "/", 1)
    relative_key = F.substr("object_key", F.length(layer) + 2)
    return objects.groupBy(
        layer.alias("layer"),
        lake_keys.folder_year(relative_key).cast("long").alias("year"),
        lake_keys.folder_month(relative_key).cast("long").alias("month"),
    ).agg(
        F.count("*").alias("objects"),
        F.count_if(F.col("object_key").endswith(PARQUET_SUFFIX)).alias("parquet_files"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified_at"),
    )


def select_silver_objects(objects: DataFrame) -> DataFrame:
    """Return the silver layer's objects as ``silver_key`` and ``cleansed_at``."""
    return objects.filter(
        F.col("object_key").startswith(lake_keys.SILVER_PREFIX)
    ).select(
        F.col("object_key").alias("silver_key"),
        F.col("modified_at").alias("cleansed_at"),
    )


def build_silver_backlog(objects: DataFrame, year: int) -> DataFrame:
    """List a year's bronze files and whether each one's silver copy is missing, stale or current.

    Assumes the lake stores one silver object per bronze object, under the corresponding key.
    """
    bronze_df = objects.filter(
        lake_keys.is_in_scope(year, "object_key", BRONZE_PREFIX)
    ).withColumn("silver_key", lake_keys.silver_key("object_key"))
    silver_df = select_silver_objects(objects).filter(
        lake_keys.is_in_year(year, "silver_key", lake_keys.SILVER_PREFIX)
    )
    state = (
        F.when(F.col("cleansed_at").isNull(), "missing")
        .when(F.col("cleansed_at") < F.col("modified_at"), "stale")
        .otherwise("current")
    )
    return bronze_df.join(silver_df, "silver_key", "left").select(
        F.col("object_key").alias("bronze_key"),
        "silver_key",
        "size_bytes",
        state.alias("state"),
    )


def route_gold_files(objects: DataFrame) -> DataFrame:
    """Map each object under the gold prefix to its target warehouse table, if it has one."""
    file_name = F.substr("object_key", F.lit(len(GOLD_PREFIX) + 1)).alias("file_name")
    return (
        objects.filter(F.col("object_key").startswith(GOLD_PREFIX))
        .select(file_name, "size_bytes")
        .withColumn("target_table", lake_keys.target_table("file_name"))
    )
