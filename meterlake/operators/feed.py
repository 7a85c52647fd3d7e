"""Parsing, validation and aggregation of live trip messages.

All transformations support both batch and streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from meterlake.functions.text_forms import strict_cast
from meterlake.functions.values import all_of, any_of, with_column_evaluated_once
from meterlake.schemas import (
    BIGINT,
    CORE_COLUMNS,
    CORE_SOURCE_NAMES,
    PICKUP_TIME_COLUMN,
    ROUTE_COLUMNS,
    STRING,
    TIMESTAMP,
    ZONE_COLUMN,
    build_schema,
)

ACCEPTED = "accepted"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_FIELDS = dict.fromkeys(CORE_SOURCE_NAMES, STRING)
_TYPED_FIELDS = {name: CORE_COLUMNS[name.lower()] for name in CORE_SOURCE_NAMES} | {
    PICKUP_TIME_COLUMN: STRING
}
_END_SENTINEL = "end of payload"


def _with_parsed_payload(
    messages: DataFrame, name: str, fields: Mapping[str, DataType], should_parse: Column
) -> DataFrame:
    """Add the payload as a struct; null unless ``should_parse`` is true and it is one JSON object.

    Spark's parser ignores anything after the first JSON value. To detect trailing content, the
    payload is wrapped in an array, followed by a sentinel containing its hash. The sender cannot
    forge the sentinel, so finding it as the second element confirms where the payload ends.
    """
    payload_hash = F.xxhash64("payload")
    suffix = F.concat(
        F.lit(f',{{"{_END_SENTINEL}":'), payload_hash.cast("string"), F.lit("}]")
    )
    schema = ArrayType(build_schema({**fields, _END_SENTINEL: BIGINT}))
    items = F.from_json(
        F.concat(F.lit("["), "payload", suffix), schema, _STRICT_JSON_OPTIONS
    )
    is_well_formed = (F.size("_items") == 2) & (
        F.get("_items", 1)[_END_SENTINEL] == payload_hash
    )
    parsed_df = with_column_evaluated_once(
        messages, "_items", F.when(should_parse, items)
    )
    return with_column_evaluated_once(
        parsed_df, name, F.when(is_well_formed, F.get("_items", 0))
    ).drop("_items")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each message, and typed core columns if it is accepted.

    The status is the first match among ``malformed`` (not a single strict JSON object),
    ``bad_field`` (a core field with an invalid type or format, such as a quoted number),
    ``incomplete`` (a core field is absent or null) and ``accepted``. Other fields are ignored.

    Valid messages are parsed once. Invalid ones are reparsed to classify the failure: first with
    no fields, because the parser tolerates some syntax errors inside the fields it reads, then
    with string fields, to distinguish missing fields from failed type conversions.
    """
    parsed_df = _with_parsed_payload(messages, "_typed", _TYPED_FIELDS, F.lit(True))
    pickup_time = strict_cast(F.col("_typed")[PICKUP_TIME_COLUMN], TIMESTAMP)
    parsed_df = with_column_evaluated_once(parsed_df, "_pickup", pickup_time)
    values = {name: F.col("_typed")[name] for name in CORE_SOURCE_NAMES} | {
        PICKUP_TIME_COLUMN: F.col("_pickup")
    }
    is_valid = all_of(value.isNotNull() for value in values.values())

    parsed_df = _with_parsed_payload(parsed_df, "_syntax", {}, ~is_valid)
    parsed_df = _with_parsed_payload(
        parsed_df, "_texts", _STRING_FIELDS, F.col("_syntax").isNotNull()
    )
    cast_failures = (
        value.isNull() & F.col("_texts")[name].isNotNull()
        for name, value in values.items()
    )
    status = (
        F.when(is_valid, ACCEPTED)
        .when(F.col("_syntax").isNull(), "malformed")
        .when(any_of(cast_failures), "bad_field")
        .otherwise("incomplete")
    )
    is_accepted = F.col("status") == ACCEPTED
    return parsed_df.withColumn("status", status).select(
        *messages.columns,
        "status",
        *(
            F.when(is_accepted, value).alias(name.lower())
            for name, value in values.items()
        ),
    )


def select_accepted_trips(parsed_df: DataFrame) -> DataFrame:
    accepted_df = parsed_df.filter(F.col("status") == ACCEPTED)
    return accepted_df.select("message_id", "arrived_at", *CORE_COLUMNS)


def zone_demand(
    trips: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> DataFrame:
    """Aggregate trip counts and revenue per pickup zone over sliding windows of pickup time."""
    return (
        trips.groupBy(
            F.window(PICKUP_TIME_COLUMN, window_duration, slide_duration), ZONE_COLUMN
        )
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
        .select(
            F.col("window.start").alias("period_start"),
            F.col("window.end").alias("period_end"),
            ZONE_COLUMN,
            "trips",
            "revenue",
        )
    )


def summarise_feed_routes(trips: DataFrame) -> DataFrame:
    """Return the message count and the earliest-arriving message for each route."""
    first_message = F.min(F.struct("arrived_at", "message_id")).alias("first")
    return (
        trips.groupBy(*ROUTE_COLUMNS)
        .agg(first_message, F.count("*").alias("trips"))
        .select(
            *ROUTE_COLUMNS,
            F.col("first.message_id").alias("first_message_id"),
            F.col("first.arrived_at").alias("first_arrived_at"),
            "trips",
        )
    )
