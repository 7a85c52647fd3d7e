"""Detect trips that pass cleansing but distort gold: duplicates, refunds and fare outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.values import (
    all_present,
    column,
    is_finite,
    is_floating,
    nan_to_null,
)
from meterlake.operators.cleansing import get_data_columns
from meterlake.operators.joins import join_lookup
from meterlake.operators.ordering import with_row_number, with_running_total
from meterlake.operators.quality import AMOUNT_TOLERANCE
from meterlake.runtime import checkpoint
from meterlake.schemas import (
    DROPOFF_TIME_COLUMN,
    LINEAGE_COLUMNS,
    PICKUP_TIME_COLUMN,
    ROUTE_COLUMNS,
)


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, keeping the first occurrence with its counts of ``copies`` and ``files``.

    Trips are duplicates if all their data columns match, with null equal to null and NaN to NaN.
    The input is scanned once, and map-side aggregation collapses duplicates before the shuffle, so
    even a heavily duplicated trip causes no skew.
    """
    data_columns = [column(name) for name in get_data_columns(trips)]
    return (
        trips.groupBy(*data_columns, "source_key")
        .agg(F.min("row_pos").alias("row_pos"), F.count("*").alias("copies"))
        .groupBy(*data_columns)
        .agg(
            F.min(F.struct(*LINEAGE_COLUMNS)).alias("_first"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("files"),
        )
        .select("_first.*", *data_columns, "copies", "files")
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Return the same result as ``distinct_trips``, holding only candidate duplicates in task memory.

    A first scan counts trips by a hash of a few columns. A trip with a unique hash has no duplicate
    and streams through the join without a sort. The rest are compared on all data columns, so hash
    collisions never merge different trips. The input must be identical in both scans.
    """
    trip_hash = F.xxhash64(
        PICKUP_TIME_COLUMN, DROPOFF_TIME_COLUMN, *ROUTE_COLUMNS, "total_amount"
    )
    hash_counts_df = trips.groupBy(trip_hash.alias("_hash")).count()
    dup_hashes_df = checkpoint(
        hash_counts_df.filter(F.col("count") > 1).select("_hash")
    )
    # A shuffle hash join avoids sorting the trips; each task holds only its partition of the duplicate
    # hashes. Since those are checkpointed, Spark can split a partition skewed by a heavily duplicated trip.
    unique_df, candidates_df = (
        trips.join(
            dup_hashes_df.hint("shuffle_hash"), trip_hash == dup_hashes_df["_hash"], how
        )
        for how in ("left_anti", "left_semi")
    )
    deduped_df = distinct_trips(candidates_df)

    # Adding zero normalises -0.0 to 0.0, as groupBy does.
    float_fields = (field for field in trips.schema if is_floating(field.dataType))
    normalised = {
        field.name: column(field.name) + F.lit(0).cast(field.dataType)
        for field in float_fields
    }
    counts = dict.fromkeys(["copies", "files"], F.lit(1).cast("long"))
    return deduped_df.union(
        unique_df.withColumns(normalised | counts).select(
            *map(column, deduped_df.columns)
        )
    )


def build_duplicate_report(deduped_df: DataFrame) -> DataFrame:
    """Report the duplicated trips in the output of ``distinct_trips`` and the revenue they overstate."""
    surplus_revenue = F.coalesce(
        nan_to_null("total_amount") * (F.col("copies") - 1), F.lit(0.0)
    )
    return deduped_df.filter(F.col("copies") > 1).select(
        *LINEAGE_COLUMNS, "copies", "files", surplus_revenue.alias("surplus_revenue")
    )


def match_refunds(trips: DataFrame) -> DataFrame:
    """Match each trip with a negative total to the charge it reverses, or to nulls if none remains.

    A refund matches a charge with the same vendor, timestamps, zones and absolute total.
    Multiple matches are paired one-to-one in file order, so no charge is used twice.
    """
    trip_keys = ["vendorid", PICKUP_TIME_COLUMN, DROPOFF_TIME_COLUMN, *ROUTE_COLUMNS]
    total = F.col("total_amount")
    is_payment = (
        all_present(trips, trip_keys) & is_finite("total_amount") & (total != 0)
    )
    payments_df = trips.filter(is_payment).select(
        *LINEAGE_COLUMNS,
        *trip_keys,
        F.abs(total).alias("amount"),
        (total < 0).alias("is_refund"),
    )
    join_keys = [*trip_keys, "amount"]
    refund_keys_df = checkpoint(
        payments_df.filter("is_refund").select(*join_keys).distinct()
    )

    # Checkpoint so that sampling the range bounds doesn't rescan the trips.
    candidates_df = checkpoint(
        join_lookup(payments_df, refund_keys_df, join_keys, "left_semi")
    )
    ranked_df = with_row_number(
        candidates_df,
        "turn",
        order=list(LINEAGE_COLUMNS),
        within=[*join_keys, "is_refund"],
    )
    refunds_df = ranked_df.filter("is_refund").withColumn(
        "total_amount", -F.col("amount")
    )
    charges_df = ranked_df.filter(~F.col("is_refund")).select(
        *join_keys,
        "turn",
        *(F.col(name).alias(f"charge_{name}") for name in LINEAGE_COLUMNS),
    )
    matched_df = refunds_df.join(charges_df, [*join_keys, "turn"], "left")
    return matched_df.select(
        *LINEAGE_COLUMNS, "total_amount", "charge_source_key", "charge_row_pos"
    )


def find_fare_outliers(
    trips: DataFrame, factor: float = 3.0, min_trips: int = 5
) -> DataFrame:
    """Return the trips whose fare exceeds ``factor`` times their route's exact lower median fare.

    Only finite, positive fares are considered, and only routes with at least ``min_trips`` of them.
    Medians are computed from a cumulative count over each route's distinct fares, not its trips.
    """
    fare = F.col("fare_amount")
    fares_df = trips.filter(
        all_present(trips, ROUTE_COLUMNS) & is_finite("fare_amount") & (fare > 0)
    ).select(*LINEAGE_COLUMNS, *ROUTE_COLUMNS, fare)
    fare_counts_df = with_running_total(
        fares_df.groupBy(*ROUTE_COLUMNS, fare).count(),
        F.col("count"),
        order=["fare_amount"],
        within=ROUTE_COLUMNS,
    )
    running_count = F.col("running_total")
    route_trips = F.col("group_total")
    is_median = (2 * running_count >= route_trips) & (
        2 * (running_count - F.col("count")) < route_trips
    )
    medians_df = fare_counts_df.filter(is_median & (route_trips >= min_trips)).select(
        *ROUTE_COLUMNS, fare.alias("median_fare"), route_trips.alias("route_trips")
    )
    return (
        join_lookup(
            fares_df, checkpoint(medians_df), ROUTE_COLUMNS, frequency="route_trips"
        )
        .filter(fare > factor * F.col("median_fare") + AMOUNT_TOLERANCE)
        .select(*LINEAGE_COLUMNS, *ROUTE_COLUMNS, fare, "median_fare", "route_trips")
    )
