"""Run the monthly pipeline from published files through bronze, silver, gold and the warehouse."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.dates import utc_now
from meterlake.operators.monitoring import FAILED, SUCCEEDED
from meterlake.plans.gold import GoldUpdate, Scope, build_gold, update_gold
from meterlake.plans.ingest import ingest_months
from meterlake.plans.silver import SilverUpdate, update_silver
from meterlake.plans.warehouse_load import load_gold_exports
from meterlake.schemas import STAGES
from meterlake.sources.dead_letter_table import WORKFLOW, DeadLetterTable
from meterlake.sources.files import StorageFolder
from meterlake.sources.listing import compute_period_fingerprints, list_year_files
from meterlake.sources.run_log import Attempt, RunLog
from meterlake.sources.warehouse import Warehouse

INGEST, CLEANSE, GOLD, LOAD = STAGES


@dataclass(frozen=True)
class LakePaths:
    """Layer paths and operational tables under a data lake's root."""

    spark: SparkSession
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def dead_letters(self) -> DeadLetterTable:
        return DeadLetterTable(self.spark, f"{self.root}/dead_letters")

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.spark, f"{self.root}/run_log")


def refresh(
    lake: LakePaths,
    source: str | DataFrame,
    year: int,
    months: Iterable[int],
    warehouse: Warehouse | None = None,
    scope: Scope = "all",
    stop_after: str | None = None,
) -> list[str]:
    """Run the ingest, cleanse, gold and warehouse load stages in order; return those that ran.

    Only files for ``year`` are ingested and cleansed. Gold and the warehouse cover all of
    silver, so they retain other years and origins. Only changed months are read, unless
    ``scope`` is something other than ``all``.

    Without a ``warehouse``, the run ends after gold. A failed month or file is dead-lettered and
    the run continues. A failed stage is logged and dead-lettered, and its error is re-raised.
    ``stop_after`` stops the run after the given stage, leaving it incomplete.

    Calling this again resumes an incomplete run: ingested months are not fetched again, and
    successful stages are skipped unless bronze has changed. After a completed run, a new run
    starts and produces the same rows.
    """
    if warehouse and scope == "per_file":
        raise ValueError(
            "Figures per file would repeat the warehouse's keys; choose another scope."
        )
    spark = lake.spark
    dead_letters = lake.dead_letters

    def run_gold_stage() -> object:
        if scope == "all":
            return update_gold(spark, lake.silver, lake.gold, dead_letters)
        return build_gold(spark, lake.silver, lake.gold, None, dead_letters, scope)

    actions = {
        INGEST: lambda: ingest_months(
            spark, source, lake.bronze, year, months, dead_letters
        ),
        CLEANSE: lambda: update_silver(
            spark, lake.bronze, lake.silver, year, dead_letters
        ),
        GOLD: run_gold_stage,
        LOAD: lambda: load_gold_exports(lake.gold, warehouse),
    }
    stages = STAGES if warehouse else STAGES[:-1]
    if stop_after is not None and stop_after not in stages:
        raise ValueError(
            f"stop_after must be one of {', '.join(stages)}, not {stop_after!r}."
        )
    requested_stages = stages[: stages.index(stop_after) + 1] if stop_after else stages

    run = _Run.resume_or_start(lake, last_stage=stages[-1])
    run.attempt(INGEST, actions[INGEST], inputs=None)
    input_fingerprint = _compute_bronze_fingerprint(lake, year, scope)
    executed_stages = [INGEST]
    for stage in requested_stages[1:]:
        if len(executed_stages) > 1 or not run.has_done(stage, input_fingerprint):
            run.attempt(stage, actions[stage], input_fingerprint)
            executed_stages.append(stage)
    return executed_stages


def refresh_incrementally(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    gold_root: str,
    dead_letters: DeadLetterTable,
) -> tuple[SilverUpdate, GoldUpdate]:
    """Update silver and gold for bronze files that were added, modified or deleted.

    Handles both initial and incremental loads across all years, and always matches a full rebuild.
    Trips in unchanged month partitions are neither read nor written. Rerun after an interruption.
    """
    silver_update = update_silver(spark, bronze_root, silver_root, None, dead_letters)
    return silver_update, update_gold(spark, silver_root, gold_root, dead_letters)


def _compute_bronze_fingerprint(lake: LakePaths, year: int, scope: Scope) -> str:
    fingerprints = compute_period_fingerprints(
        list_year_files(StorageFolder(lake.spark, lake.bronze), year)
    )
    return f"{year} {scope} {sorted(fingerprints.items())}"


@dataclass
class _Run:
    lake: LakePaths
    run_id: int
    attempts: list[Attempt]

    @classmethod
    def resume_or_start(cls, lake: LakePaths, last_stage: str) -> "_Run":
        attempts = lake.run_log.latest_run()
        if not attempts:
            return cls(lake, 1, [])
        last_attempt = attempts[-1]
        reached_last_stage = STAGES.index(last_attempt.stage_name) >= STAGES.index(
            last_stage
        )
        if reached_last_stage and last_attempt.outcome == SUCCEEDED:
            return cls(lake, last_attempt.run_id + 1, [])
        return cls(lake, last_attempt.run_id, attempts)

    def has_done(self, stage: str, inputs: str) -> bool:
        """Return whether the stage's latest attempt succeeded with the same inputs."""
        stage_attempts = [
            attempt for attempt in self.attempts if attempt.stage_name == stage
        ]
        return bool(stage_attempts) and (
            stage_attempts[-1].outcome,
            stage_attempts[-1].inputs,
        ) == (SUCCEEDED, inputs)

    def attempt(
        self, stage: str, action: Callable[[], object], inputs: str | None
    ) -> None:
        attempt_number = 1 + sum(
            attempt.stage_name == stage for attempt in self.attempts
        )
        started_at = utc_now()

        def log_attempt(outcome: str) -> None:
            attempt = Attempt(
                self.run_id,
                stage,
                attempt_number,
                started_at,
                utc_now(),
                outcome,
                inputs,
            )
            self.lake.run_log.append(attempt)

        try:
            action()
        except Exception as error:
            log_attempt(FAILED)
            self.lake.dead_letters.record(WORKFLOW, {None: f"{stage} failed: {error}"})
            raise
        log_attempt(SUCCEEDED)
