import pytest

from meterlake.functions.lake_keys import landing_key
from meterlake.operators import monitoring
from meterlake.plans import refresh as job
from meterlake.plans.audit import audit_warehouse
from meterlake.plans.refresh import CLEANSE, GOLD, INGEST, LOAD, refresh
from meterlake.schemas import MONTHLY_FACT, ROUTE_DIMENSION, ZONE_FACT
from meterlake.sources import layers
from meterlake.sources.warehouse import Warehouse
from tests.support import at, to_source_table, put, rows, trip


@pytest.fixture
def source(tmp_path):
    for month in (1, 2):
        pickup_time = at(f"2024-0{month}-05")
        trips = [
            trip(tpep_pickup_datetime=pickup_time, pulocationid=z)
            for z in (None, month, 9, 9)
        ]
        put(
            tmp_path / "source",
            landing_key(2024, month).rpartition("/")[2],
            to_source_table(trips),
        )
    return str(tmp_path / "source")


def assert_both_months_are_loaded(warehouse):
    assert rows(warehouse.read(MONTHLY_FACT), "month", "total_trips") == [
        (1, 3),
        (2, 3),
    ]
    assert rows(warehouse.read(ROUTE_DIMENSION)) == [(1, 1, 20), (2, 9, 20), (4, 2, 20)]


def test_refresh_is_idempotent(spark, lake, source):
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        assert refresh(lake, source, 2024, [1, 2, 3], warehouse) == [
            INGEST,
            CLEANSE,
            GOLD,
            LOAD,
        ]
        assert_both_months_are_loaded(warehouse)
    dead_letters = rows(lake.dead_letters.read(), "stage", "source_key")
    assert dead_letters == [("ingest", landing_key(2024, 3))] * 2
    assert rows(lake.run_log.read().select("run_id").distinct()) == [(1,), (2,)]


def test_stage_failure_aborts_run_and_retry_resumes_from_failed_stage(
    spark, lake, source, monkeypatch
):
    def fail(*_):
        raise OSError("the disk is full")

    warehouse = Warehouse.scratch(spark)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(job, "update_gold", fail)
        refresh(lake, source, 2024, [1, 2], warehouse)
    assert not spark.catalog.databaseExists(warehouse.database)
    assert rows(lake.dead_letters.read(), "stage", "error_message") == [
        ("workflow", "silver_to_gold failed: the disk is full")
    ]
    assert rows(
        monitoring.detect_failure_alarms(lake.run_log.read()), "failed_runs"
    ) == [(1,)]

    assert refresh(lake, source, 2024, [1, 2], warehouse) == [INGEST, GOLD, LOAD]
    assert_both_months_are_loaded(warehouse)
    attempts_df = lake.run_log.read().filter(f"stage_name = '{GOLD}'")
    assert rows(attempts_df, "run_id", "attempt_no", "outcome") == [
        (1, 1, "failed"),
        (1, 2, "succeeded"),
    ]


def test_completed_stages_rerun_when_bronze_changes(spark, lake, source):
    warehouse = Warehouse.scratch(spark)
    refresh(lake, source, 2024, [1], warehouse, stop_after=CLEANSE)
    assert refresh(lake, source, 2024, [1, 2], warehouse) == [
        INGEST,
        CLEANSE,
        GOLD,
        LOAD,
    ]
    assert_both_months_are_loaded(warehouse)


def test_audit_detects_duplicate_table_load(spark, lake, source):
    warehouse = Warehouse.scratch(spark)
    refresh(lake, source, 2024, [1, 2], warehouse)

    def get_mismatches():
        checks_df = audit_warehouse(layers.read_silver(spark, lake.silver), warehouse)
        return rows(checks_df.filter("NOT agrees").drop("agrees"))

    assert get_mismatches() == []
    warehouse.insert({ZONE_FACT: warehouse.read(ZONE_FACT)})
    assert get_mismatches() == [
        (ZONE_FACT.name, "rows", 3.0, 6.0),
        (ZONE_FACT.name, "total_revenue", 102.0, 204.0),
        (ZONE_FACT.name, "total_trips", 6.0, 12.0),
    ]


def test_rejects_stop_after_load_without_warehouse(lake, source):
    with pytest.raises(ValueError, match="stop_after"):
        refresh(lake, source, 2024, [1], stop_after=LOAD)


def test_rejects_per_file_scope_with_warehouse(spark, lake, source):
    with pytest.raises(ValueError, match="per file"):
        refresh(lake, source, 2024, [1], Warehouse.scratch(spark), scope="per_file")


def test_loading_new_year_preserves_previous_year_in_warehouse(spark, lake, source):
    previous_year_trips = [
        trip(tpep_pickup_datetime=at(day)) for day in ("2023-01-05", "2024-01-01")
    ]
    put(
        source,
        landing_key(2023, 1).rpartition("/")[2],
        to_source_table(previous_year_trips),
    )
    warehouse = Warehouse.scratch(spark)
    for year in (2023, 2024, 2023):
        refresh(lake, source, year, [1], warehouse)
    monthly_rows = rows(warehouse.read(MONTHLY_FACT), "year", "month", "total_trips")
    assert monthly_rows == [(2023, 1, 1), (2024, 1, 4)]
