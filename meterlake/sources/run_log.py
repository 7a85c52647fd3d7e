"""Log of the monthly job's attempts, used for both progress tracking and monitoring."""

import datetime as dt
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterlake.runtime import create_metadata_df
from meterlake.schemas import RUN_LOG_SCHEMA, STRING
from meterlake.sources.files import append_table, read_parquet_or_empty

_SCHEMA = StructType([*RUN_LOG_SCHEMA, StructField("inputs", STRING)])


@dataclass(frozen=True)
class Attempt:
    """One attempt at a stage. ``inputs`` is a fingerprint of its bronze input files."""

    run_id: int
    stage_name: str
    attempt_no: int
    started_at: dt.datetime
    ended_at: dt.datetime
    outcome: str
    inputs: str | None


@dataclass(frozen=True)
class RunLog:
    spark: SparkSession
    path: str

    def append(self, attempt: Attempt) -> None:
        append_table(
            create_metadata_df(self.spark, [astuple(attempt)], _SCHEMA), self.path
        )

    def read(self) -> DataFrame:
        return read_parquet_or_empty(self.spark, self.path, RUN_LOG_SCHEMA)

    def latest_run(self) -> list[Attempt]:
        """Return the attempts of the run with the highest ID, oldest first."""
        log_df = read_parquet_or_empty(self.spark, self.path, _SCHEMA)
        latest_df = log_df.filter(
            F.col("run_id") == log_df.agg(F.max("run_id")).scalar()
        )
        return sorted(
            (Attempt(*row) for row in latest_df.collect()), key=lambda a: a.started_at
        )
