"""Queries that build the gold fact and dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions import lake_keys
from meterlake.operators import dimensions, facts
from meterlake.operators.cleansing import complete_trips
from meterlake.plans import gold, incremental
from meterlake.plans.refresh import LakePaths
from meterlake.queries.periods import YEAR
from meterlake.runtime import new_scratch_path
from meterlake.schemas import ZONE_FACT
from meterlake.sources.gold_exports import read_export
from meterlake.sources.tables import read_table, table_path


def monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trips into trip counts, revenue, fees and averages per pickup month."""
    return facts.monthly_fact(read_table(spark, data_dir, "trips"))


def zone_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw trips into trip counts, revenue and averages per pickup zone."""
    return facts.build_zone_fact(read_table(spark, data_dir, "trips"))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pickup dates with weekday, holiday flag and first-seen order."""
    return dimensions.time_dimension(read_table(spark, data_dir, "trips"))


def route_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct routes, each identified by the row number of its first trip."""
    return dimensions.build_route_dimension(read_table(spark, data_dir, "trips"))


def gold_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly fact grouped by source file."""
    return facts.monthly_fact(read_table(spark, data_dir, "trips"), by=["source_key"])


def routes_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a route dimension per source file, with ids that restart in each file."""
    return dimensions.build_route_dimension(
        read_table(spark, data_dir, "trips"), per_file=True
    )


def gold_last_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export gold from only the year's last file and return its zone fact.

    This is what gold would contain if each file's output overwrote that of the previous file.
    """
    lake = LakePaths(spark, new_scratch_path(spark, "lake"))
    bronze_path = table_path(data_dir, "trips")
    source_key = gold.export_last_file(
        spark, bronze_path, lake.gold, YEAR, lake.dead_letters
    )
    zone_fact_df = read_export(spark, lake.gold, ZONE_FACT)
    return zone_fact_df.select(
        F.lit(source_key).cast("string").alias("source_key"), "*"
    )


def trip_fact_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every complete trip with its calendar columns and route id."""
    trips = complete_trips(read_table(spark, data_dir, "trips"))
    return gold.store_trip_fact(trips, new_scratch_path(spark, "trip-fact"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips and revenue by year, month and zone, including all subtotals."""
    return facts.build_revenue_rollup(
        complete_trips(read_table(spark, data_dir, "trips"))
    )


def monthly_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly fact from the previous year's files, then merge in all other files."""
    trips = complete_trips(read_table(spark, data_dir, "trips"))
    is_previous_year = lake_keys.is_in_year(YEAR - 1)
    root = new_scratch_path(spark, "monthly-fact")
    incremental.merge_monthly_fact(trips.filter(is_previous_year), root)
    incremental.merge_monthly_fact(trips.filter(~is_previous_year), root)
    return incremental.read_merged_fact(spark, root)


def route_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route dimension from the current year's files, then backfill all other files."""
    trips = complete_trips(read_table(spark, data_dir, "trips"))
    is_current_year = lake_keys.is_in_year(YEAR)
    root = new_scratch_path(spark, "routes")
    incremental.upsert_routes(trips.filter(is_current_year), root)
    incremental.upsert_routes(trips.filter(~is_current_year), root)
    return incremental.read_routes(spark, root)
