"""Append-only Parquet dead-letter table with one row per failed file or stage.

A second table nested inside it stores individual values that could not be cast to their column type.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.dates import timestamp_literal, utc_now
from meterlake.runtime import create_metadata_df
from meterlake.schemas import (
    DEAD_LETTERS_SCHEMA,
    REJECTED_VALUES_SCHEMA,
    STRING,
    build_schema,
)
from meterlake.sources.files import (
    StorageFolder,
    append_table,
    literal_path,
    read_parquet_or_empty,
    stream_reader,
)

# A dead letter's stage identifies what was being read: the source, a layer, or the whole run.
INGEST = "ingest"
BRONZE = "bronze"
SILVER = "silver"
WORKFLOW = "workflow"

FAILURES_SCHEMA = build_schema({"source_key": STRING, "error_message": STRING})


@dataclass(frozen=True)
class DeadLetterTable:
    spark: SparkSession
    path: str

    def record(
        self, stage: str, errors: Mapping[str | None, str], sending: str | None = None
    ) -> None:
        """Append a dead letter for each source key and its error message."""
        if errors:
            failures_df = create_metadata_df(
                self.spark, errors.items(), FAILURES_SCHEMA
            ).coalesce(1)
            self.record_all(stage, failures_df, sending)

    def record_all(
        self, stage: str, failures_df: DataFrame, sending: str | Column | None = None
    ) -> None:
        """Append a dead letter for each row of ``source_key`` and ``error_message``.

        ``sending`` is an idempotency key: calls that share it are deduplicated by source key.
        """
        idempotency_key = F.lit(uuid.uuid4().hex if sending is None else sending)
        message_id = F.md5(F.concat_ws("/", idempotency_key, "source_key"))
        failed_at = timestamp_literal(utc_now())
        dead_letters_df = failures_df.withColumns(
            {"message_id": message_id, "stage": F.lit(stage), "failed_at": failed_at}
        )
        (self._append if sending is None else self.add_new)(dead_letters_df)

    def add_new(self, dead_letters_df: DataFrame) -> None:
        """Append the dead letters whose ``message_id`` is not already in the table."""
        self._append(dead_letters_df.join(self.read(), "message_id", "left_anti"))

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path, DEAD_LETTERS_SCHEMA)

    def record_values(self, rejected_df: DataFrame) -> None:
        """Append only the rejected values not already stored, so that reruns are idempotent."""
        join_keys = REJECTED_VALUES_SCHEMA.names
        append_table(
            rejected_df.join(self.read_values(), join_keys, "left_anti"),
            self._values_path,
        )

    def read_values(self) -> DataFrame:
        """Return every value that failed to cast, with its file, position, raw text and reason."""
        return read_parquet_or_empty(
            self.spark, self._values_path, REJECTED_VALUES_SCHEMA
        )

    def read_stream(self) -> DataFrame:
        StorageFolder(self.spark, self.path).create()
        return stream_reader(self.spark, DEAD_LETTERS_SCHEMA).parquet(
            literal_path(self.path)
        )

    def export_json(self, path: str) -> None:
        """Export the dead letters as JSON Lines, overwriting the path."""
        writer = self.read().write.mode("overwrite").option("ignoreNullFields", False)
        writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)

    @property
    def _values_path(self) -> str:
        return f"{self.path}/_rejected/values"

    def _append(self, dead_letters_df: DataFrame) -> None:
        append_table(dead_letters_df.select(*DEAD_LETTERS_SCHEMA.names), self.path)
