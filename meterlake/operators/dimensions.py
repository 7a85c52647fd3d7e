"""Gold dimension tables and the trip-level fact table that references them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.operators.cleansing import is_usable, usable_trips
from meterlake.operators.joins import join_lookup
from meterlake.operators.ordering import (
    find_first_appearances,
    with_row_number,
    with_running_total,
)
from meterlake.runtime import checkpoint
from meterlake.schemas import (
    LINEAGE_COLUMNS,
    PICKUP_TIME_COLUMN,
    ROUTE_COLUMNS,
    ROUTE_DIMENSION,
    TIME_DIMENSION,
)

FIRST_APPEARANCE_COLUMNS = ("first_key", "first_pos")


def build_time_dimension(trips: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the time dimension, with the file key and position of each date's first appearance.

    Dates without trips are not filled in. Trips without a pickup time produce one null-date row.
    """
    first_appearances = find_first_appearances(
        usable_trips(trips), [*by, dates.date(PICKUP_TIME_COLUMN)]
    )
    return first_appearances.select(
        *by, *dates.calendar_columns("date"), *FIRST_APPEARANCE_COLUMNS
    )


def time_dimension(trips: DataFrame) -> DataFrame:
    """Return the distinct pickup dates, numbered by first appearance in ``export_order``."""
    numbered_df = with_row_number(
        build_time_dimension(trips), "export_order", FIRST_APPEARANCE_COLUMNS
    )
    return numbered_df.select(*TIME_DIMENSION.columns, "export_order")


def _summarise_positions(
    trips: DataFrame, by: Sequence[str], *key_sets: Sequence[str]
) -> list[DataFrame]:
    """Aggregate row positions for id assignment in a single scan, without shuffling trip rows.

    The first DataFrame is a bitmap of each file's row positions, with 64 ``bits`` per ``word``.
    It is followed by one DataFrame per key set, containing each key's first usable position in
    each file, or null if it has none.
    """
    file_columns = list(dict.fromkeys([*by, "source_key"]))
    key_columns = [name for names in key_sets for name in names]
    positions = trips.select(
        *file_columns,
        *key_columns,
        F.shiftright("row_pos", 6).alias("word"),
        F.expr("shiftleft(1L, int(row_pos & 63))").alias("bit"),
        F.when(is_usable(trips), F.col("row_pos")).alias("usable_pos"),
    )
    grouping_sets = [[*file_columns, *names] for names in (["word"], *key_sets)]
    # Keys are nullable, so a null check cannot identify a row's grouping set.
    key_set_ids = (
        F.when(F.grouping(names[0]) == 0, n) for n, names in enumerate(key_sets)
    )
    summary = checkpoint(
        positions.groupingSets(grouping_sets, *file_columns, "word", *key_columns).agg(
            F.coalesce(*key_set_ids).alias("key_set"),
            F.bit_or("bit").alias("bits"),
            F.min("usable_pos").alias("row_pos"),
        )
    )
    bitmap = summary.filter("word IS NOT NULL").select(*file_columns, "word", "bits")
    first_positions = (
        summary.filter(F.col("key_set") == n).select(*file_columns, *names, "row_pos")
        for n, names in enumerate(key_sets)
    )
    return [bitmap, *first_positions]


def _assign_route_ids(
    bitmap: DataFrame, routes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Assign each route the row number of its first usable trip, without numbering other trips.

    The row number is the count of set bits in the group's bitmap, up to and including the trip's.
    """
    order_columns = [name for name in ("source_key", "word") if name not in by]
    running_counts = with_running_total(
        bitmap, F.bit_count("bits"), order_columns, within=by
    )
    join_keys = ["first_key", "word", *(name for name in by if name != "source_key")]

    higher_bit_count = F.expr(
        "bit_count(shiftrightunsigned(bits, int(first_pos & 63))) - 1"
    )
    return (
        find_first_appearances(
            routes.filter("row_pos IS NOT NULL"),
            [*by, *ROUTE_COLUMNS],
            once_per_file=True,
        )
        .withColumn("word", F.shiftright("first_pos", 6))
        .join(running_counts.withColumnRenamed("source_key", "first_key"), join_keys)
        .withColumn("location_id", F.col("running_total") - higher_bit_count)
        .select(*by, *ROUTE_DIMENSION.columns)
    )


def build_route_dimension(trips: DataFrame, per_file: bool = False) -> DataFrame:
    """Build one row per directed zone pair, keyed by the row number of its first usable trip.

    All trips, including unusable ones, are numbered from 1 by file key and position, so ids are
    unique but not contiguous. With ``per_file``, routes and ids are computed separately per file.
    """
    by = ["source_key"] if per_file else []
    return _assign_route_ids(*_summarise_positions(trips, by, ROUTE_COLUMNS), by)


def build_block_route_dimensions(
    trips: DataFrame, by: Sequence[str], block: Column
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-block route dimensions, per-block trip counts and first positions by date.

    ``block`` partitions each group's files by ``source_key``, and route ids are local to a block.
    The third DataFrame comes from the same scan and contains the first usable position of each
    pickup ``date`` in each file.
    """
    dated_trips = trips.withColumns(
        {"date": dates.date(PICKUP_TIME_COLUMN), "usable": is_usable(trips)}
    )
    bitmap, routes, date_positions = _summarise_positions(
        dated_trips, by, ROUTE_COLUMNS, ["date", "usable"]
    )
    bitmap = bitmap.withColumn("block", block)
    routes = routes.withColumn("block", block)
    block_sizes = bitmap.groupBy(*by, "block").agg(
        F.sum(F.bit_count("bits")).alias("trips")
    )
    return (
        _assign_route_ids(bitmap, routes, [*by, "block"]),
        block_sizes,
        date_positions.filter("usable"),
    )


def build_new_routes(dimension: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the routes in ``trips`` that are missing from ``dimension``, with new surrogate keys.

    New ids continue from the current maximum without gaps, in order of first appearance.
    """
    observed_routes = find_first_appearances(usable_trips(trips), ROUTE_COLUMNS)
    existing_routes = dimension.select(F.struct(*ROUTE_COLUMNS).alias("route"))
    new_routes = observed_routes.withColumn("route", F.struct(*ROUTE_COLUMNS)).join(
        existing_routes, "route", "left_anti"
    )
    max_id = dimension.agg(F.coalesce(F.max("location_id"), F.lit(0))).scalar()
    numbered_df = with_row_number(new_routes, "arrival", FIRST_APPEARANCE_COLUMNS)
    return numbered_df.select(
        (F.col("arrival") + max_id).alias("location_id"), *ROUTE_COLUMNS
    )


def trip_fact(trips: DataFrame) -> DataFrame:
    """Return each usable trip with its calendar columns and route id.

    The aggregated facts have a coarser grain than the dimensions, so joining them fans out and
    inflates measures. Each row of this fact matches exactly one row in each dimension.
    """
    route = F.struct(*ROUTE_COLUMNS).alias("route")
    routes = checkpoint(build_route_dimension(trips).select(route, "location_id"))
    measures = ("trip_distance", "fare_amount", "total_amount")
    projected_df = usable_trips(trips).select(
        *LINEAGE_COLUMNS, PICKUP_TIME_COLUMN, route, *measures
    )
    return join_lookup(projected_df, routes, ["route"]).select(
        *LINEAGE_COLUMNS,
        *dates.calendar_columns(PICKUP_TIME_COLUMN),
        "location_id",
        *measures,
    )
