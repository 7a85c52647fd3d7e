"""Queries over the small bronze files submitted by fleet owners."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.plans import fleet
from meterlake.plans.refresh import LakePaths
from meterlake.queries.periods import YEAR
from meterlake.runtime import new_scratch_path
from meterlake.sources import packed_files
from meterlake.sources.tables import read_table


def bronze_file_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the year's valid files into silver, dead-letter the rest and report on each file."""
    lake = LakePaths(spark, new_scratch_path(spark, "lake"))
    files = read_table(spark, data_dir, "bronze_files")
    return fleet.triage_files(files, lake.silver, YEAR, lake.dead_letters)


def failed_file_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover trips from files rejected by triage and report the fix and outcome per file."""
    lake = LakePaths(spark, new_scratch_path(spark, "lake"))
    files = read_table(spark, data_dir, "bronze_files")
    return fleet.repair_files(files, lake.silver, YEAR, lake.dead_letters)


def drifted_files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rows of all readable files into a common schema, without cleansing."""
    return packed_files.union_files(read_table(spark, data_dir, "bronze_files"))


def bronze_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column name variants and data types across files to detect schema drift early."""
    return packed_files.schema_report(read_table(spark, data_dir, "bronze_files"))
