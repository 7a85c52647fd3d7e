"""Test batch and streaming updates of silver and gold as bronze files are added, changed or deleted."""

from functools import partial
from pathlib import Path

import pytest

from meterlake.plans import compaction, gold
from meterlake.plans.compaction import compact_silver
from meterlake.plans.refresh import refresh_incrementally
from meterlake.plans.silver import cleanse_year, replace_silver_months, update_silver
from meterlake.schemas import GOLD_TABLES, ROUTE_DIMENSION, TRIPS_SCHEMA
from meterlake.sources import layers
from meterlake.sources.cleansed_files import CleansedFileManifest
from meterlake.sources.files import StorageFolder
from meterlake.sources.gold_exports import read_export
from meterlake.sources.layers import Period
from meterlake.sources.stored_tables import VersionedTables
from meterlake.sources.turns import ConcurrentWriteError, FencingToken
from meterlake.streaming.trips import cleanse_file_stream
from tests import awkward_tables
from tests.support import (
    make_arrow_table,
    assert_rows_equal,
    at,
    make_df,
    to_source_table,
    put,
    rows,
    stopping,
    trip,
    unreadable,
    values,
)

JAN, FEB, MAR = (Period("2024", month) for month in ("01", "02", "03"))


class BronzeFixture:
    """Writes simple bronze files with one trip per zone and tracks the rows expected in silver."""

    def __init__(self, lake):
        self.lake, self.files = lake, {}

    def put(self, month, name, zones):
        key = f"year={month.year}/month={month.month}/{name}.parquet"
        days = [at(f"2024-{month.month}-{1 + (zone or 0):02d}") for zone in zones]
        trips = [
            trip(pulocationid=z, tpep_pickup_datetime=d) for z, d in zip(zones, days)
        ]
        put(self.lake.bronze, key, to_source_table(trips))
        self.files[key] = zones
        return key

    def withdraw(self, key):
        Path(self.lake.bronze, key).unlink()
        del self.files[key]

    def batch(self, job=update_silver):
        lake = self.lake
        return job(lake.spark, lake.bronze, lake.silver, 2024, lake.dead_letters)

    def stream(self, checkpoint_name="progress", **options):
        lake = self.lake
        stream_args = (
            lake.bronze,
            lake.silver,
            2024,
            f"{lake.root}/{checkpoint_name}",
            lake.dead_letters,
        )
        cleanse_file_stream(lake.spark, *stream_args, **options).awaitTermination()

    def refresh(self):
        lake = self.lake
        return refresh_incrementally(
            lake.spark, lake.bronze, lake.silver, lake.gold, lake.dead_letters
        )

    def assert_mirrored(self):
        silver_df = layers.read_silver(self.lake.spark, self.lake.silver)
        expected = [
            (k, n, z)
            for k, zones in self.files.items()
            for n, z in enumerate(zones)
            if z
        ]
        assert rows(silver_df, "source_key", "row_pos", "pulocationid") == sorted(
            expected
        )


@pytest.fixture
def bronze(lake):
    return BronzeFixture(lake)


def snapshot_mtimes(root):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def read_export_lines(root):
    parts_by_table = [
        sorted(Path(root, table.export_path).glob("*.csv")) for table in GOLD_TABLES
    ]
    return [
        [line for part in parts for line in part.read_text().split()[1:]]
        for parts in parts_by_table
    ]


def assert_gold_matches_full_rebuild(lake):
    """Compare the gold exports with a full rebuild line by line, which also checks row order."""
    rebuild_path = f"{lake.root}/rebuilt"
    gold.build_gold(lake.spark, lake.silver, rebuild_path, None, lake.dead_letters)
    assert read_export_lines(lake.gold) == read_export_lines(rebuild_path)


def test_stream_resumes_after_backfill_without_rereading_files(spark, lake, bronze):
    backfilled_key = bronze.put(JAN, "a", [1, None, 2])
    bronze.put(FEB, "a", [3])
    bronze.batch(cleanse_year)

    bronze.put(JAN, "b", [4])
    bronze.put(FEB, "a", [5, 6])
    last_key = bronze.put(MAR, "z", [None])
    with unreadable(Path(lake.bronze, backfilled_key)):
        bronze.stream()
        bronze.assert_mirrored()
        mtimes_before = snapshot_mtimes(lake.silver)
        bronze.stream("a new checkpoint")
        assert not bronze.batch().replaced
    assert snapshot_mtimes(lake.silver) == mtimes_before
    assert (
        CleansedFileManifest(StorageFolder(spark, lake.silver)).last_file(2024)
        == last_key
    )


def test_stream_resumes_after_compaction_and_batch_run(spark, lake, bronze):
    for name in "abc":
        bronze.put(JAN, name, [1, 2])
        bronze.stream()
    assert compact_silver(spark, lake.silver) == 1
    bronze.put(JAN, "d", [3])
    bronze.stream()
    bronze.assert_mirrored()

    bronze.put(JAN, "b", [7])
    bronze.put(JAN, "e", [8])
    assert bronze.batch().replaced == {JAN}
    bronze.stream()
    bronze.assert_mirrored()


def test_follow_changes_detects_updates_and_deletes_without_new_files(lake, bronze):
    unchanged_key, _, deleted_key = (
        bronze.put(month, "a", [1, 2]) for month in (JAN, FEB, MAR)
    )
    bronze.stream(follow_changes=True)
    bronze.put(FEB, "a", [3])
    bronze.withdraw(deleted_key)
    with unreadable(Path(lake.bronze, unchanged_key)):
        bronze.stream(follow_changes=True)
    bronze.assert_mirrored()

    mtimes_before = snapshot_mtimes(lake.silver)
    bronze.stream(follow_changes=True)
    assert snapshot_mtimes(lake.silver) == mtimes_before


def inject_concurrent_job(monkeypatch, target, name, concurrent_job):
    """Patch ``target.name`` to run ``concurrent_job`` once, just before its next call."""
    original = getattr(target, name)

    def wrapper(*args):
        monkeypatch.setattr(target, name, original)
        concurrent_job()
        return original(*args)

    monkeypatch.setattr(target, name, wrapper)


def test_concurrent_runs_never_expose_duplicate_rows(spark, lake, bronze, monkeypatch):
    bronze.put(JAN, "a", [1])
    bronze.put(FEB, "a", [3])
    bronze.batch()
    bronze.put(JAN, "b", [2])
    inject_concurrent_job(monkeypatch, layers, "replace_batch", bronze.batch)
    with pytest.raises(ConcurrentWriteError):
        bronze.batch()
    with pytest.raises(RuntimeError, match="didn't finish"):
        layers.read_silver(spark, lake.silver)
    assert bronze.batch().replaced == {JAN}
    bronze.assert_mirrored()


def test_compaction_does_not_overwrite_concurrent_update(spark, lake, monkeypatch):
    for n in range(3):
        layers.replace_batch(
            make_df(spark, [trip(row_pos=n)]), lake.silver, layers.MONTHLY, str(n)
        )
    corrected_df = make_df(spark, [trip(row_pos=n, pulocationid=7) for n in range(3)])
    apply_correction = partial(replace_silver_months, corrected_df, lake.silver)
    inject_concurrent_job(
        monkeypatch, compaction, "_require_whole_copy", apply_correction
    )
    with pytest.raises(ConcurrentWriteError):
        compact_silver(spark, lake.silver)
    assert values(layers.read_silver(spark, lake.silver), "pulocationid") == [7] * 3


def test_concurrent_writes_conflict_only_within_same_year(spark, lake):
    silver = StorageFolder(spark, lake.silver)
    with FencingToken(silver).writing([JAN]):
        stale_token = FencingToken(silver)
        with FencingToken(silver).writing([Period("2023", "01")]):
            pass
    with pytest.raises(ConcurrentWriteError), stale_token.writing([FEB]):
        pytest.fail("The plan is out of date.")
    assert not layers.list_pending_markers(silver)


def test_crash_before_manifest_update_does_not_duplicate_rows(spark, lake, bronze):
    for name in "ab":
        bronze.put(JAN, name, [1, 2])
    bronze.stream()
    bronze.put(JAN, "c", [3])
    with stopping(CleansedFileManifest, "vouch"):
        bronze.stream()
    assert compact_silver(spark, lake.silver) == 1
    bronze.stream()
    bronze.assert_mirrored()


def test_months_out_of_sync_with_manifest_are_reprocessed(spark, lake, bronze):
    bronze.put(JAN, "a", [1])
    bronze.put(FEB, "a", [2])
    bronze.batch()
    corrections = [
        trip(f"year=2024/month={month}/v2.parquet") for month in ("02", "03")
    ]
    replace_silver_months(make_df(spark, corrections), lake.silver)
    assert bronze.batch().replaced == {FEB, MAR}
    bronze.assert_mirrored()
    assert not bronze.batch().replaced


def test_invalid_file_is_dead_lettered_once_per_version(lake, bronze):
    invalid_key = "year=2024/month=01/bad.parquet"
    put(lake.bronze, invalid_key, b"made up for the test")
    for zones in ([1], [2, 3]):
        bronze.put(JAN, "a", zones)
        assert list(bronze.batch().failures) == [invalid_key]
    assert values(lake.dead_letters.read(), "source_key") == [invalid_key]
    put(lake.bronze, invalid_key, b"")
    bronze.batch()
    assert values(lake.dead_letters.read(), "source_key") == [invalid_key, invalid_key]
    bronze.assert_mirrored()


def test_refresh_reads_only_changed_months_and_matches_full_rebuild(
    spark, lake, bronze
):
    december = Period("2023", "12")
    bronze.put(JAN, "a", [1, 1, None, 2])
    bronze.put(FEB, "a", [3, 2])
    deleted_key = bronze.put(MAR, "a", [4, 9])
    bronze.refresh()

    bronze.put(december, "late", [2, 5])
    bronze.put(FEB, "a", [6, 6, 3])
    bronze.withdraw(deleted_key)
    with unreadable(*Path(lake.root).glob("*/year=2024/month=01/**/*.parquet")):
        silver_result, gold_result = bronze.refresh()
    assert silver_result.replaced == gold_result.scanned == {december, FEB, MAR}
    assert not silver_result.failures and not gold_result.failures
    bronze.assert_mirrored()
    routes_df = read_export(spark, lake.gold, ROUTE_DIMENSION)
    assert rows(routes_df, "location_id", "pulocationid") == [
        (1, 2),
        (2, 5),
        (3, 1),
        (6, 6),
        (8, 3),
    ]
    assert_gold_matches_full_rebuild(lake)

    mtimes_before = snapshot_mtimes(lake.root)
    bronze.refresh()
    assert snapshot_mtimes(lake.root) == mtimes_before


def test_refresh_recovers_from_crash_at_each_step(lake, bronze):
    bronze.put(JAN, "a", [1, 2])
    bronze.put(FEB, "a", [3])
    bronze.refresh()
    bronze.put(JAN, "b", [4])
    bronze.put(FEB, "a", [5, 1])
    steps = [
        (layers, "replace_periods"),
        (VersionedTables, "commit"),
        (gold, "write_export"),
    ]
    for target, step in steps:
        with stopping(target, step):
            bronze.refresh()
    assert not bronze.refresh()[1].scanned
    bronze.assert_mirrored()
    assert_gold_matches_full_rebuild(lake)


def test_exports_with_different_scope_are_replaced_without_scanning_silver(
    spark, lake, bronze
):
    bronze.put(JAN, "a", [1])
    bronze.put(FEB, "a", [2])
    bronze.refresh()
    expected = read_export_lines(lake.gold)
    gold.build_gold(spark, lake.silver, lake.gold, 2024, lake.dead_letters, "last_file")
    _, gold_result = bronze.refresh()
    assert not gold_result.scanned and read_export_lines(lake.gold) == expected


@pytest.mark.parametrize("place", ["own folder", "any folder", "flat archive"])
def test_merged_aggregates_match_single_pass_on_edge_case_trips(
    spark, lake, many_partitions, place
):
    input_trips = awkward_tables.trips()
    keys = sorted({row["source_key"] for row in input_trips})
    for index, key in enumerate(keys):
        if place == "own folder":
            folder = (
                key[:19]
                if key.startswith("year=2024/month=0")
                else "year=2023/month=x/"
            )
            file_trips = [row for row in input_trips if row["source_key"] == key]
        else:
            folder = "" if place == "flat archive" else f"year=2024/month=0{index % 3}/"
            file_trips = input_trips[index :: len(keys)]
        put(
            lake.silver,
            f"{folder}{index}.parquet",
            make_arrow_table(file_trips, TRIPS_SCHEMA),
        )
    gold.update_gold(spark, lake.silver, lake.gold, lake.dead_letters)
    for table in GOLD_TABLES:
        expected = rows(gold.build_gold_table(make_df(spark, input_trips), table))
        assert_rows_equal(read_export(spark, lake.gold, table), expected)
