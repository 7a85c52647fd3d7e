"""Manifest of the bronze files processed into silver, shared by the batch and streaming jobs.

It is stored inside silver and has two parts: a table of each month's files with their size and
modification time, and a commit marker per year listing the months whose silver data matches that
table. A job removes a month from the marker before modifying it and adds it back as its final
step. An interrupted job therefore leaves the month uncommitted, and it is cleansed again.
"""

import json
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.runtime import create_metadata_df
from meterlake.schemas import BIGINT, STRING, build_schema
from meterlake.sources import layers
from meterlake.sources.files import StorageFolder, literal_path, overwrite_partitions
from meterlake.sources.layers import PERIOD_COLUMN, Period

_NOTES = "_cleansed/years"
_TABLE = "_cleansed/files"
_FILES_SCHEMA = build_schema(
    {"key": STRING, "size": BIGINT, "modified": BIGINT, PERIOD_COLUMN: STRING}
)


@dataclass(frozen=True)
class PeriodState:
    """A period's bronze file count and last ``source_key``, even if that file produced no rows."""

    files: int = 0
    last_file: str = ""


@dataclass(frozen=True)
class PeriodDiff:
    """Differences between a period's bronze ``files`` and the manifest.

    ``unannounced`` flags a new file that a stream either never reports, because it is empty, or
    may have reported too early, before it was fully landed.
    """

    files: int
    added: bool
    changed_or_gone: bool
    unannounced: bool


class CleansedFileManifest:
    """Tracks cleansed files. ``turns.FencingToken`` enforces a single writer per year."""

    def __init__(self, silver: StorageFolder):
        self._silver = silver

    def periods(self, scope: Period = Period()) -> dict[Period, PeriodState]:
        """Return the committed periods that overlap the scope."""
        years = (key.rpartition("/")[2] for key in self._silver.matching(f"{_NOTES}/*"))
        markers = (self._read(year) for year in years if scope.overlaps(Period(year)))
        return {
            p: state
            for marker in markers
            for p, state in marker.items()
            if scope.overlaps(p)
        }

    def last_file(self, year: int | None) -> str | None:
        """Return the greatest file key processed for a year, or across all years if None."""
        keys = [
            state.last_file for state in self.periods(Period.of_year(year)).values()
        ]
        return max(keys, default="") or None

    def files(self, periods: Mapping[Period, PeriodState]) -> DataFrame:
        """Return the recorded ``key``, ``size`` and ``modified`` time of these periods' files."""
        spark = self._silver.spark
        table_path = self._silver.path_of(_TABLE)
        paths = [
            f"{table_path}/{PERIOD_COLUMN}={period}"
            for period, state in periods.items()
            if state.files
        ]
        if not paths:
            return create_metadata_df(spark, [], _FILES_SCHEMA)
        reader = spark.read.schema(_FILES_SCHEMA).option("basePath", table_path)
        return reader.parquet(*map(literal_path, paths))

    def compare(
        self, listing_df: DataFrame, periods: Mapping[Period, PeriodState]
    ) -> dict[Period, PeriodDiff]:
        """Compare a bronze listing with these periods' recorded files; return a diff per period."""
        version = F.struct("size", "modified")
        current = F.col("now")
        previous = F.col("then")
        current_df = listing_df.select(PERIOD_COLUMN, "key", version.alias("now"))
        previous_df = self.files(periods).select(
            PERIOD_COLUMN, "key", version.alias("then")
        )
        stream_may_miss = (current["size"] == 0) | layers.is_landed_part(F.col("key"))
        diff_df = (
            current_df.join(previous_df, [PERIOD_COLUMN, "key"], "full")
            .groupBy(PERIOD_COLUMN)
            .agg(
                F.count(current),
                F.bool_or(previous.isNull()),
                F.bool_or(previous.isNotNull() & ~previous.eqNullSafe(current)),
                F.bool_or(previous.isNull() & stream_may_miss),
            )
        )
        return {
            Period.parse(name): PeriodDiff(*metrics)
            for name, *metrics in diff_df.collect()
        }

    def forget(self, periods: Collection[Period]) -> None:
        """Invalidate every committed period that overlaps the given periods."""
        committed = self.periods()
        remaining = {
            period: state
            for period, state in committed.items()
            if not period.overlaps(*periods)
        }
        self._write(
            {period.year for period in committed.keys() - remaining.keys()}, remaining
        )

    def store_files(self, listing_df: DataFrame) -> None:
        """Overwrite the listed periods' file entries. Invalidate them with ``forget`` first."""
        files_df = listing_df.select(*_FILES_SCHEMA.names).repartition(PERIOD_COLUMN)
        overwrite_partitions(files_df, self._silver.path_of(_TABLE), (PERIOD_COLUMN,))

    def vouch(self, periods: Mapping[Period, PeriodState]) -> None:
        self._write({period.year for period in periods}, {**self.periods(), **periods})

    def _read(self, year: str) -> dict[Period, PeriodState]:
        """Read a year's commit marker, treating a partially written one as empty."""
        try:
            months = json.loads(self._silver.read_mark(f"{_NOTES}/{year}"))
        except json.JSONDecodeError:
            return {}
        return {
            Period(year, month): PeriodState(**state) for month, state in months.items()
        }

    def _write(
        self, years: Collection[str], periods: Mapping[Period, PeriodState]
    ) -> None:
        for year in years:
            months = {
                p.month: asdict(state) for p, state in periods.items() if p.year == year
            }
            self._silver.mark(
                f"{_NOTES}/{year}", json.dumps(months, sort_keys=True).encode()
            )
