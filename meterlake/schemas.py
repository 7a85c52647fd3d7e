"""Schemas and column definitions for the lake's tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A trip's source file and its row position in that file. Together they uniquely identify a row.
LINEAGE_COLUMNS = {"source_key": STRING, "row_pos": BIGINT}

TRIP_COLUMNS = {
    "vendorid": BIGINT,
    "tpep_pickup_datetime": TIMESTAMP,
    "tpep_dropoff_datetime": TIMESTAMP,
    "passenger_count": BIGINT,
    "trip_distance": DOUBLE,
    "ratecodeid": BIGINT,
    "store_and_fwd_flag": STRING,
    "pulocationid": BIGINT,
    "dolocationid": BIGINT,
    "payment_type": BIGINT,
    "fare_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tip_amount": DOUBLE,
    "tolls_amount": DOUBLE,
    "improvement_surcharge": DOUBLE,
    "total_amount": DOUBLE,
    "congestion_surcharge": DOUBLE,
    "airport_fee": DOUBLE,
}

# The columns that gold is built from, with the casing used in published files and live messages.
CORE_SOURCE_NAMES = (
    "VendorID",
    "tpep_pickup_datetime",
    "trip_distance",
    "PULocationID",
    "DOLocationID",
    "fare_amount",
    "tip_amount",
    "tolls_amount",
    "congestion_surcharge",
    "Airport_fee",
    "total_amount",
)
CORE_COLUMNS = {name.lower(): TRIP_COLUMNS[name.lower()] for name in CORE_SOURCE_NAMES}

# Trips missing any of these values are excluded from gold and from the database.
REQUIRED_COLUMNS = ("fare_amount", "total_amount", "trip_distance")

# The charges that add up to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

PICKUP_TIME_COLUMN = "tpep_pickup_datetime"
DROPOFF_TIME_COLUMN = "tpep_dropoff_datetime"
ZONE_COLUMN = "pulocationid"
ROUTE_COLUMNS = ("pulocationid", "dolocationid")

# The monthly job's stage names as recorded in the run log, in execution order.
STAGES = ("ingest", "bronze_to_silver", "silver_to_gold", "warehouse_load")

TRIPS_SCHEMA = build_schema(LINEAGE_COLUMNS | TRIP_COLUMNS)
BRONZE_FILES_SCHEMA = build_schema(
    {"source_key": STRING, "modified_at": TIMESTAMP, "file_bytes": BINARY}
)
LAKE_OBJECTS_SCHEMA = build_schema(
    {"object_key": STRING, "size_bytes": BIGINT, "modified_at": TIMESTAMP}
)
GOLD_FILES_SCHEMA = build_schema(
    {"batch_id": BIGINT, "file_name": STRING, "file_bytes": BINARY}
)
DLQ_MESSAGES_SCHEMA = build_schema(
    {"message_id": STRING, "sent_at": TIMESTAMP, "message_body": STRING}
)
TRIP_FEED_SCHEMA = build_schema(
    {"message_id": BIGINT, "arrived_at": TIMESTAMP, "payload": STRING}
)
RUN_LOG_SCHEMA = build_schema(
    {
        "run_id": BIGINT,
        "stage_name": STRING,
        "attempt_no": BIGINT,
        "started_at": TIMESTAMP,
        "ended_at": TIMESTAMP,
        "outcome": STRING,
    }
)
DEAD_LETTERS_SCHEMA = build_schema(
    {
        "message_id": STRING,
        "stage": STRING,
        "source_key": STRING,
        "error_message": STRING,
        "failed_at": TIMESTAMP,
    }
)
REJECTED_VALUES_SCHEMA = build_schema(
    LINEAGE_COLUMNS
    | dict.fromkeys(
        ("column_name", "raw_value", "stored_type", "wanted_type", "reason"), STRING
    )
)


@dataclass(frozen=True, eq=False)
class GoldTable:
    """Definition of a gold table: its warehouse name, CSV export path, schema and key."""

    name: str
    token: str
    export_path: str
    headers: Mapping[str, DataType]
    key: tuple[str, ...]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, DataType]:
        """Map the lowercase column names used by the library's DataFrames to their data types."""
        return {header.lower(): data_type for header, data_type in self.headers.items()}

    @property
    def feeds(self) -> dict[str, str]:
        """Map each accepted CSV header, including aliases, to its target column."""
        return {**{header: header.lower() for header in self.headers}, **self.aliases}


# Table names, file-name tokens, export paths and columns that existing warehouses and their
# loaders expect. The order of GOLD_TABLES sets the precedence for token matching.
MONTHLY_FACT = GoldTable(
    name="TotalAggregatedFact",
    token="total_aggregated",
    export_path="aggregated/yearly/total_aggregated_data.csv",
    headers={
        "year": BIGINT,
        "month": BIGINT,
        "total_trips": BIGINT,
        "total_revenue": DOUBLE,
        "total_fare": DOUBLE,
        "total_tips": DOUBLE,
        "total_tolls": DOUBLE,
        "total_congestion_surcharge": DOUBLE,
        "total_airport_fee": DOUBLE,
        "avg_trip_distance": DOUBLE,
        "avg_fare_per_trip": DOUBLE,
    },
    key=("year", "month"),
    # Legacy exports name the year column after the source column it was derived from.
    aliases={"tpep_pickup_datetime": "year"},
)
ZONE_FACT = GoldTable(
    name="LocationAggregatedFact",
    token="location_aggregated",
    export_path="location_aggregated/yearly/location_aggregated_data.csv",
    headers={
        "PULocationID": BIGINT,
        "total_trips": BIGINT,
        "total_revenue": DOUBLE,
        "total_fare": DOUBLE,
        "avg_trip_distance": DOUBLE,
        "avg_fare_per_trip": DOUBLE,
    },
    key=(ZONE_COLUMN,),
)
ROUTE_DIMENSION = GoldTable(
    name="LocationDimension",
    token="location_dimension",
    export_path="location_dim/yearly/location_dimension.csv",
    headers={"location_id": BIGINT, "PULocationID": BIGINT, "DOLocationID": BIGINT},
    key=ROUTE_COLUMNS,
)
TIME_DIMENSION = GoldTable(
    name="TimeDimension",
    token="time_dimension",
    export_path="time_dim/yearly/time_dimension.csv",
    headers={
        "date": DATE,
        "day_of_week": BIGINT,
        "month": BIGINT,
        "year": BIGINT,
        "holiday_flag": STRING,
    },
    key=("date",),
)
GOLD_TABLES = (MONTHLY_FACT, ZONE_FACT, ROUTE_DIMENSION, TIME_DIMENSION)
