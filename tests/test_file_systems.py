"""Test the lake on a file system only Spark can access: a Hadoop ViewFs mount of a local directory."""

import uuid
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from meterlake.plans.compaction import compact_silver
from meterlake.plans.gold import build_gold
from meterlake.plans.refresh import LakePaths
from meterlake.plans.silver import cleanse_year
from meterlake.schemas import ZONE_FACT
from meterlake.sources import layers, probing
from meterlake.sources.files import StorageFolder
from meterlake.sources.gold_exports import read_export
from meterlake.sources.trip_files import TripFiles
from meterlake.streaming.trips import cleanse_file_stream
from tests.support import (
    FEBRUARY,
    JANUARY,
    to_parquet_bytes,
    to_source_table,
    put,
    rows,
    trip,
    values,
    with_column,
    make_corrupt_parquet,
)

TWO_TRIPS = to_source_table([trip(), trip()])
VALID_FILES = {
    JANUARY: TWO_TRIPS,
    "year=2024/month=01/dé pôt+%20.parquet": with_column(TWO_TRIPS, "levy", [1, 2]),
}

# Synthetic corrupt files.
INVALID_FILES = {
    "year=2024/month=01/cut.parquet": to_parquet_bytes(TWO_TRIPS)[:-20],
    "year=2024/month=01/damaged.parquet": make_corrupt_parquet(TWO_TRIPS),
    "year=2024/month=02/empty.parquet": b"",
    "year=2024/month=02/tiny.parquet": b"x",
}


@pytest.fixture
def mounted(spark, tmp_path):
    mount_table = f"t{uuid.uuid4().hex}"
    link_conf_key = f"fs.viewfs.mounttable.{mount_table}.link./lake"
    spark.conf.set(link_conf_key, tmp_path.as_uri())
    for key, content in (VALID_FILES | INVALID_FILES).items():
        put(tmp_path / "bronze", key, content)
    yield LakePaths(spark, f"viewfs://{mount_table}/lake")
    spark.conf.unset(link_conf_key)


def test_jobs_run_on_viewfs_and_dead_letter_invalid_files(spark, mounted, tmp_path):
    lake, dead_letters = mounted, mounted.dead_letters
    assert (
        cleanse_year(spark, lake.bronze, lake.silver, 2024, dead_letters).keys()
        == INVALID_FILES.keys()
    )
    assert (
        set(values(layers.read_silver(spark, lake.silver), "source_key"))
        == VALID_FILES.keys()
    )

    put(tmp_path / "bronze", "year=2024/month=01/late.parquet", TWO_TRIPS)
    checkpoint_dir = str(tmp_path / "progress")
    cleanse_file_stream(
        spark, lake.bronze, lake.silver, 2024, checkpoint_dir, dead_letters
    ).awaitTermination()
    assert compact_silver(spark, lake.silver) == 1
    assert not build_gold(spark, lake.silver, lake.gold, 2024, dead_letters)
    assert values(read_export(spark, lake.gold, ZONE_FACT), "total_trips") == [6]
    assert values(dead_letters.read(), "source_key") == sorted(INVALID_FILES)


def test_fetches_only_footer_of_large_files(spark, mounted, monkeypatch):
    original_read_range = StorageFolder.read_range
    fetched_ranges = []

    def spy_read_range(self, key, start, length):
        fetched_ranges.append((key, length))
        return original_read_range(self, key, start, length)

    monkeypatch.setattr(probing, "WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(StorageFolder, "read_range", spy_read_range)
    files = TripFiles.of_year(spark, mounted.bronze, 2024)
    assert {Path(key).stem for key in files.failures} == {"cut", "empty", "tiny"}
    assert sorted(layout.files.count for layout in files.layouts) == [1, 2]
    assert (
        0
        < sum(length for key, length in fetched_ranges if key == JANUARY)
        < len(to_parquet_bytes(TWO_TRIPS))
    )


@pytest.mark.parametrize(
    "content", [to_parquet_bytes(TWO_TRIPS), b"no Parquet"], ids=["sound", "broken"]
)
def test_storage_error_fails_job_without_dead_lettering(spark, lake, content):
    # Overwriting the file leaves Hadoop's checksum stale, so reading the new content fails.
    StorageFolder(spark, lake.bronze).mark(JANUARY, b"x" * len(content))
    put(lake.bronze, JANUARY, content)
    with pytest.raises(Py4JJavaError, match="Checksum"):
        cleanse_year(spark, lake.bronze, lake.silver, 2024, lake.dead_letters)
    assert rows(lake.dead_letters.read()) == []


def test_scan_reads_only_validated_files(spark, lake):
    for key in (JANUARY, FEBRUARY):
        put(lake.bronze, key, TWO_TRIPS)
    first_listing, second_listing = (
        TripFiles.of_year(spark, lake.bronze, 2024) for _ in range(2)
    )
    put(lake.bronze, "year=2024/month=01/since.parquet", b"half of an upload")
    assert first_listing.read().count() == 4

    Path(lake.bronze, FEBRUARY).unlink()
    put(lake.bronze, "year=2024/month=01/since_too.parquet", TWO_TRIPS)
    with pytest.raises(FileNotFoundError, match="since it was listed"):
        second_listing.read()


def test_partition_with_one_invalid_file_is_still_read_by_directory(spark, lake):
    for n in range(40):
        put(
            lake.bronze,
            f"year=2024/month=01/{n}.parquet",
            TWO_TRIPS if n else b"no Parquet",
        )
    files = TripFiles.of_year(spark, lake.bronze, 2024)
    assert [layout.files.keys for layout in files.layouts] == [["year=2024/month=01"]]
    assert files.read().count() == 78
