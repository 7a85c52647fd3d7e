"""Parsing and triage of raw dead-letter queue messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions import lake_keys, string_literals
from meterlake.functions.values import with_column_evaluated_once
from meterlake.operators.inventory import select_silver_objects

# Message field names for each stage: (object key field or None, error field).
_PYTHON_MESSAGE_FIELDS = {
    "bronze": ("bronze_key", "error_message"),
    "silver": ("silver_key", "error_message"),
    "ingest": (None, "errorMessage"),
}
# Workflow-level failures are reported as JSON with an error class and an error message.
_WORKFLOW_CLASS, _WORKFLOW_TEXT = "Error", "Cause"


def _build_dead_letter_struct(
    stage: str, error: Column, source_key: Column | None = None
) -> Column:
    key = F.lit(None).cast("string") if source_key is None else source_key
    return F.struct(
        F.lit(stage).alias("stage"),
        key.alias("source_key"),
        error.alias("error_message"),
    )


def _field_names_match(names: Column, *expected: str | None) -> Column:
    return F.sort_array(names) == F.lit(sorted(name for name in expected if name))


def decode_dead_letters(messages: DataFrame) -> DataFrame:
    """Parse each message into a typed row with its stage, source key and decoded error.

    A body in an unrecognised format, such as a truncated one, gets the stage ``unparsed`` and is
    preserved in full as the error message.
    """
    body = F.col("message_body")
    parsed_df = with_column_evaluated_once(
        messages.distinct(), "strings", string_literals.parse_python_record(body)
    )
    parsed_df = with_column_evaluated_once(
        parsed_df, "json", string_literals.parse_json_record(body)
    )
    parsed_df = parsed_df.withColumn(
        "names", F.filter("strings", lambda _, index: index % 2 == 0)
    )

    def get_field(name: str) -> Column:
        return F.get("strings", (F.array_position("names", name) * 2 - 1).cast("int"))

    stage_cases = (
        F.when(
            _field_names_match(F.col("names"), key_field, error_field),
            _build_dead_letter_struct(
                stage,
                get_field(error_field),
                get_field(key_field) if key_field else None,
            ),
        )
        for stage, (key_field, error_field) in _PYTHON_MESSAGE_FIELDS.items()
    )
    workflow_case = F.when(
        _field_names_match(F.map_keys("json"), _WORKFLOW_CLASS, _WORKFLOW_TEXT),
        _build_dead_letter_struct("workflow", F.col("json")[_WORKFLOW_TEXT]),
    )
    dead_letter = F.coalesce(
        *stage_cases, workflow_case, _build_dead_letter_struct("unparsed", body)
    )
    return with_column_evaluated_once(parsed_df, "letter", dead_letter).select(
        "message_id", "letter.*", F.col("sent_at").alias("failed_at")
    )


def summarise_failure_causes(dead_letters: DataFrame) -> DataFrame:
    """Aggregate dead letters by stage and normalised error message.

    Errors differ mostly in timestamps, sizes and row numbers, so masking numbers reduces them to a
    few causes that can be prioritised by count. Stack traces are grouped by their last line, which
    names the error. All unparsed messages count as a single cause.
    """
    last_line = F.substring_index(F.rtrim("error_message", F.lit(" \t\r\n")), "\n", -1)
    masked_error = F.regexp_replace(F.trim(last_line), "[0-9]+", "#")
    cause = F.when(F.col("stage") == "unparsed", "not a known message").otherwise(
        masked_error
    )
    cause = cause.alias("cause")
    return dead_letters.groupBy("stage", cause).agg(
        F.count("*").alias("letters"),
        F.count_distinct("source_key").alias("files"),
        F.min("failed_at").alias("first_failed_at"),
        F.max("failed_at").alias("last_failed_at"),
    )


def build_retry_list(dead_letters: DataFrame, objects: DataFrame) -> DataFrame:
    """Assign an action to each dead-lettered file based on the lake's object listing.

    The ``action`` is ``gone`` if the file no longer exists, ``resolved`` if it is a bronze file
    whose silver copy was written after its last failure, and ``retry`` otherwise.
    """
    latest_failure = F.max(F.struct("failed_at", "message_id", "error_message"))
    failed_files = (
        dead_letters.filter(F.col("stage").isin("bronze", "silver"))
        .groupBy(F.col("source_key").alias("object_key"))
        .agg(F.count("*").alias("failures"), latest_failure.alias("latest"))
        .withColumn("silver_key", lake_keys.silver_key("object_key"))
    )
    is_bronze = F.col("object_key").startswith(lake_keys.BRONZE_PREFIX)
    action = (
        F.when(F.col("listed").isNull(), "gone")
        .when(
            is_bronze & (F.col("cleansed_at") > F.col("latest.failed_at")), "resolved"
        )
        .otherwise("retry")
    )
    return (
        failed_files.join(
            objects.select("object_key", F.lit(True).alias("listed")),
            "object_key",
            "left",
        )
        .join(select_silver_objects(objects), "silver_key", "left")
        .select(
            "object_key",
            "failures",
            F.col("latest.failed_at").alias("last_failed_at"),
            F.col("latest.error_message").alias("last_error"),
            action.alias("action"),
        )
    )
