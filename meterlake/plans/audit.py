"""Post-load reconciliation of the warehouse against the silver layer."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.functions.values import is_finite
from meterlake.operators.cleansing import usable_trips
from meterlake.runtime import checkpoint
from meterlake.schemas import (
    GOLD_TABLES,
    MONTHLY_FACT,
    PICKUP_TIME_COLUMN,
    ROUTE_COLUMNS,
    ZONE_FACT,
    GoldTable,
)
from meterlake.sources.warehouse import Warehouse

_FACT_TABLES = (MONTHLY_FACT, ZONE_FACT)
_FACT_MEASURES = ("total_trips", "total_revenue")
_CONTROL_COLUMNS = ("total_trips", "location_id", "day_of_week")


def _compute_audit_measures(
    df: DataFrame, table: GoldTable, value_column: str
) -> DataFrame:
    """Return a table's row count and, for a fact table, its grand totals, one row per ``measure``."""
    totals = [
        F.sum(name).alias(name) for name in _FACT_MEASURES if table in _FACT_TABLES
    ]
    measures_df = df.agg(F.count("*").alias("rows"), *totals).unpivot(
        [], None, "measure", value_column
    )
    return measures_df.select(
        F.lit(table.name).alias("warehouse_table"),
        "measure",
        F.coalesce(value_column, F.lit(0.0)).alias(value_column),
    )


def audit_warehouse(
    silver: DataFrame, warehouse: Warehouse, tolerance: float = 1e-9
) -> DataFrame:
    """Compare each warehouse table's row count, and each fact table's totals, with the silver trips.

    Expected values are recomputed from the trips, independently of the gold job.
    A missed, partial or duplicated load shows up as a row where ``agrees`` is false.
    """
    summary_df = checkpoint(
        usable_trips(silver)
        .groupBy(dates.date(PICKUP_TIME_COLUMN), *ROUTE_COLUMNS)
        .agg(
            F.count("vendorid").alias("total_trips"),
            F.sum("total_amount").alias("total_revenue"),
        )
    ).select("*", dates.year("date"), dates.month("date"))

    def compute_expected_measures(table: GoldTable) -> DataFrame:
        df = (
            summary_df.dropna(subset=table.key) if table in _FACT_TABLES else summary_df
        )
        sums = (F.sum(name).alias(name) for name in _FACT_MEASURES)
        return _compute_audit_measures(
            df.groupBy(*table.key).agg(*sums), table, "in_silver"
        )

    expected_df = reduce(DataFrame.union, map(compute_expected_measures, GOLD_TABLES))
    actual_df = reduce(
        DataFrame.union,
        (
            _compute_audit_measures(warehouse.read(t), t, "in_warehouse")
            for t in GOLD_TABLES
        ),
    )
    expected = F.col("in_silver")
    actual = F.col("in_warehouse")
    is_close = F.abs(expected - actual) < tolerance * F.greatest(
        F.abs(expected), F.lit(1.0)
    )
    return expected_df.join(actual_df, ["warehouse_table", "measure"]).withColumn(
        "agrees", (expected == actual) | (is_finite("in_silver") & is_close)
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, distinct row count and sum of one integer column (0 if empty).

    Comparing them before and after a load reveals a lost or duplicated shipment without reading silver.
    """

    def compute_table_totals(table: GoldTable) -> DataFrame:
        control_column = next(
            name for name in _CONTROL_COLUMNS if name in table.columns
        )
        row_counts_df = warehouse.read(table).groupBy(*table.columns).count()
        weighted_value = F.col(control_column).cast("decimal(19)") * F.col("count")
        return row_counts_df.agg(
            F.lit(table.name).alias("warehouse_table"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.coalesce(F.sum(weighted_value).cast("double"), F.lit(0.0)).alias(
                "control_sum"
            ),
        )

    return reduce(DataFrame.union, map(compute_table_totals, GOLD_TABLES))
