"""Tests that driver overhead stays low with many small files, each in its own directory."""

from meterlake.plans.compaction import compact_silver
from meterlake.runtime import checkpoint
from meterlake.schemas import TRIPS_SCHEMA
from meterlake.sources import layers
from meterlake.sources.files import StorageFolder
from meterlake.sources.listing import list_files
from meterlake.sources.trip_files import TripFiles
from tests.event_log import event_log
from tests.support import make_arrow_table, put, trip, values, with_column

JANUARY, FEBRUARY = (f"year=2024/month={month}/origin=fleet" for month in ("01", "02"))


def write_batches(root, folder, batch_ids, **extra_columns):
    for batch_id in batch_ids:
        table = make_arrow_table(
            [trip(f"{folder}/{batch_id}.parquet", batch_id)], TRIPS_SCHEMA
        )
        for name, value in extra_columns.items():
            table = with_column(table, name, [value])
        put(root, f"{folder}/batch={batch_id}/part.parquet", table)


def test_compaction_does_not_launch_one_task_per_directory(spark, lake, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    batch_ids = range(40 * cores)
    write_batches(lake.silver, JANUARY, batch_ids)
    with event_log(spark, tmp_path / "events") as log:
        assert compact_silver(spark, lake.silver) == 1
    assert len(log.tasks()) < len(batch_ids)
    assert sorted(values(layers.read_silver(spark, lake.silver), "row_pos")) == list(
        batch_ids
    )


def test_batches_with_same_schema_collapse_to_origin_directory(spark, lake):
    write_batches(lake.silver, JANUARY, [0, 1, 2])
    write_batches(lake.silver, FEBRUARY, [3])
    write_batches(lake.silver, FEBRUARY, [4], levy=0.5)
    silver = StorageFolder(spark, lake.silver)
    files = TripFiles.of_listing(
        silver, checkpoint(list_files(silver, [JANUARY, FEBRUARY]))
    )
    keys_per_layout = [layout.files.keys for layout in files.layouts]
    assert keys_per_layout == [
        [JANUARY, f"{FEBRUARY}/batch=3"],
        [f"{FEBRUARY}/batch=4"],
    ]
    assert values(files.read(), "row_pos") == [0, 1, 2, 3, 4]
