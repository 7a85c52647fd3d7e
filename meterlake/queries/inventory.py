"""Queries over the lake's object listing."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import inventory
from meterlake.queries.periods import HISTORY, YEAR
from meterlake.sources.tables import read_table


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in ``HISTORY`` that still need to be backfilled."""
    first_month, last_month = (
        (day.year, day.month) for day in (HISTORY.first, HISTORY.last)
    )
    manifest = inventory.build_month_manifest(spark, first_month, last_month)
    return inventory.find_missing_months(
        manifest, read_table(spark, data_dir, "lake_objects")
    )


def lake_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object count and total bytes per layer and month partition."""
    return inventory.build_lake_inventory(read_table(spark, data_dir, "lake_objects"))


def silver_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the year's bronze files and whether each still needs cleansing."""
    return inventory.build_silver_backlog(
        read_table(spark, data_dir, "lake_objects"), YEAR
    )


def gold_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each object in the gold layer to its target warehouse table."""
    return inventory.route_gold_files(read_table(spark, data_dir, "lake_objects"))
