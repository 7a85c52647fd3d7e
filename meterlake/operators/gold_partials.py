"""Partial aggregates for each silver month folder, which are merged into the gold tables.

Totals are merged by sum and first appearances by minimum. Route ids need more work because they
are global row numbers in file key order. Keys with a common prefix are contiguous in that order,
so trips are numbered within *blocks* of keys that share a prefix, usually the month folder name.
A route's global id is its block-local id plus the total size of all preceding blocks.
"""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions import dates
from meterlake.functions.lake_keys import MONTH_FOLDER_FORMAT
from meterlake.functions.values import typed_literal
from meterlake.operators import dimensions, facts
from meterlake.operators.dimensions import FIRST_APPEARANCE_COLUMNS
from meterlake.operators.ordering import find_first_appearances
from meterlake.schemas import (
    PICKUP_TIME_COLUMN,
    ROUTE_COLUMNS,
    TRIPS_SCHEMA,
    ZONE_COLUMN,
    GoldTable,
)

TOTALS = "totals"
DATES = "dates"
ROUTES = "routes"
BLOCKS = "blocks"

_BLOCK_PREFIX_LENGTH = len(MONTH_FOLDER_FORMAT % (0, 0))


def build_partial_aggregates(trips: DataFrame, by: str) -> dict[str, DataFrame]:
    """Build the four partial aggregates for each value of ``by``.

    Their size scales with the number of zones and dates rather than the number of trips.
    """
    block = F.substring("source_key", 1, _BLOCK_PREFIX_LENGTH)
    trips = trips.select(by, *TRIPS_SCHEMA.names)
    routes, block_sizes, date_positions = dimensions.build_block_route_dimensions(
        trips, [by], block
    )
    return {
        TOTALS: facts.totals(
            trips,
            [
                by,
                dates.year(PICKUP_TIME_COLUMN),
                dates.month(PICKUP_TIME_COLUMN),
                ZONE_COLUMN,
            ],
        ),
        DATES: find_first_appearances(date_positions, [by, "date"], once_per_file=True),
        ROUTES: routes,
        BLOCKS: block_sizes,
    }


def merge_fact_partials(totals_df: DataFrame, table: GoldTable) -> DataFrame:
    merged_df = (
        totals_df.dropna(subset=table.key)
        .groupBy(*table.key)
        .agg(*facts.merge_aggregates())
    )
    return facts.with_averages(merged_df)


def merge_date_partials(first_appearances: DataFrame) -> DataFrame:
    earliest_df = first_appearances.groupBy("date").agg(
        F.min(F.struct(*FIRST_APPEARANCE_COLUMNS)).alias("first")
    )
    return earliest_df.select(*dates.calendar_columns("date"), "first.*")


def compute_block_offsets(block_sizes: DataFrame) -> dict[str, int] | None:
    """Return the number of trips preceding each block, or None if a block spans several partials.

    Offsets cannot turn a split block's local ids into global ones. A split only occurs when a file
    is stored in a different month folder from the one in its rows' ``source_key``.
    """
    rows = sorted(block_sizes.select("block", "trips").collect())
    offsets = dict(
        zip(
            (row.block for row in rows),
            accumulate((row.trips for row in rows), initial=0),
        )
    )
    return offsets if len(offsets) == len(rows) else None


def merge_route_partials(routes: DataFrame, offsets: Mapping[str, int]) -> DataFrame:
    block_offset = F.try_element_at(typed_literal(offsets, "map<string,long>"), "block")
    return routes.groupBy(*ROUTE_COLUMNS).agg(
        F.min(block_offset + F.col("location_id")).alias("location_id")
    )
