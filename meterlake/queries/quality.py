"""Data quality checks on the trips table."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators import quality, suspect_trips
from meterlake.operators.cleansing import complete_trips
from meterlake.plans import silver
from meterlake.runtime import new_scratch_path
from meterlake.schemas import LINEAGE_COLUMNS
from meterlake.sources.tables import read_table


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and revenue that cleansing removes from each file."""
    return quality.reconcile_layers(read_table(spark, data_dir, "trips"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per file and column."""
    return quality.profile_missing_values(read_table(spark, data_dir, "trips"))


def incomplete_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that cleansing drops and return the reason for each."""
    trips = read_table(spark, data_dir, "trips")
    quarantined = silver.quarantine_incomplete(
        trips, new_scratch_path(spark, "quarantine")
    )
    return quarantined.select(
        *LINEAGE_COLUMNS, "missing_columns", "missing_count", "lacks_required"
    )


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated trips and return those that had duplicates."""
    trips = read_table(spark, data_dir, "trips")
    deduplicated = silver.store_distinct_trips(
        trips, new_scratch_path(spark, "distinct-trips")
    )
    return suspect_trips.build_duplicate_report(deduplicated)


def late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the pickup months in each file to identify late-arriving trips."""
    return quality.summarise_late_trips(read_table(spark, data_dir, "trips"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the charge that it reverses."""
    return suspect_trips.match_refunds(read_table(spark, data_dir, "trips"))


def total_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report totals that differ from the sum of their charges, per vendor and month."""
    return quality.check_total_amounts(
        complete_trips(read_table(spark, data_dir, "trips"))
    )


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that cost more than three times their route's median fare."""
    return suspect_trips.find_fare_outliers(read_table(spark, data_dir, "trips"))


def implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise implausible distances and durations per month and their effect on mean distance."""
    return quality.summarise_implausible_trips(
        complete_trips(read_table(spark, data_dir, "trips"))
    )
