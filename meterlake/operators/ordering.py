"""Skew-resistant running totals and row numbers.

A window function processes each group in a single task, which fails when one file, route or set of
duplicates holds a large share of the data. Here the rows are range-partitioned instead, and each
partition needs only an offset: the total of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from meterlake.runtime import checkpoint, observed


def _compute_partition_offsets(
    partitioned_df: DataFrame, within: Sequence[str]
) -> DataFrame:
    """For each partition of a group that spans several, sum the preceding and all other partitions.

    Only the first and last group of a range partition can extend into another, so the result has at
    most two rows per partition, regardless of data size.
    """
    group_window = Window.partitionBy("_all", *within)
    subtotal = F.col("_share")
    return (
        partitioned_df.groupBy("_range", "_all", *within)
        .agg(F.sum("_amount").alias("_share"))
        .select(
            F.struct("_range", *within).alias("_piece"),
            (F.sum(subtotal).over(group_window.orderBy("_range")) - subtotal).alias(
                "_before"
            ),
            (F.sum(subtotal).over(group_window) - subtotal).alias("_elsewhere"),
            F.count("*").over(group_window).alias("_pieces"),
        )
        .filter(F.col("_pieces") > 1)
    )


def with_running_total(
    df: DataFrame, amount: Column, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``running_total``, which includes the current row, and ``group_total``.

    Totals accumulate in ascending ``order`` for each ``within`` group, or over the whole DataFrame.
    The input is materialised eagerly, because range bounds are sampled and differ between runs.
    """
    helper_columns = {
        "_range": F.spark_partition_id(),
        "_all": F.lit(True),
        "_amount": amount,
    }
    tagged_df = df.repartitionByRange(*within, *order).withColumns(helper_columns)
    observation = Observation()
    partitioned_df = checkpoint(
        tagged_df.observe(observation, F.max("_range").alias("last"))
    )
    num_partitions = (observed(observation).get("last") or 0) + 1
    offsets_df = _compute_partition_offsets(partitioned_df, within).filter(
        F.lit(num_partitions > 1)
    )

    window = Window.partitionBy("_range", *within).orderBy(*order)
    local_cumsum = F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_total = F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    # Repartition by ID, or the window's hash partitioning would put several ranges in some tasks.
    return (
        partitioned_df.repartitionById(num_partitions, "_range")
        .withColumn("_piece", F.struct("_range", *within))
        .join(F.broadcast(offsets_df), "_piece", "left")
        .select(
            *df.columns,
            (local_cumsum + F.coalesce("_before", F.lit(0))).alias("running_total"),
            (local_total + F.coalesce("_elsewhere", F.lit(0))).alias("group_total"),
        )
    )


def with_row_number(
    df: DataFrame, column_name: str, order: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending ``order``."""
    numbered_df = with_running_total(df, F.lit(1), order, within)
    return numbered_df.withColumnRenamed("running_total", column_name).drop(
        "group_total"
    )


def find_first_appearances(
    trips: DataFrame, keys: Sequence[Column | str], once_per_file: bool = False
) -> DataFrame:
    """Return each distinct key, including null, with the lineage of its first trip.

    Files are ordered by source key and trips by row position. Pre-aggregating the position per file
    keeps the full scan a hash aggregation; a minimum over strings would force a sort. Set
    ``once_per_file`` to skip that step and its shuffle if the input has one row per key and file.
    """
    source_key = F.col("source_key").alias("first_key")
    if once_per_file:
        per_file_df = trips.select(
            *keys, source_key, F.col("row_pos").alias("first_pos")
        )
    else:
        per_file_df = trips.groupBy(*keys, source_key).agg(
            F.min("row_pos").alias("first_pos")
        )
    key_columns = per_file_df.columns[: len(keys)]
    first_lineage = F.min(F.struct("first_key", "first_pos")).alias("first")
    return (
        per_file_df.groupBy(*key_columns)
        .agg(first_lineage)
        .select(*key_columns, "first.*")
    )
