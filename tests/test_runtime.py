from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from meterlake.runtime import (
    checkpoint,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)
from meterlake.sources.files import staging_folder


def make_stub_session(master, checkpoint_dir=None):
    """Return a stub SparkSession whose SparkContext has no checkpoint directory set yet."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", "hdfs://names/shared/")
    assert new_scratch_path(session, "lake").startswith("hdfs://names/shared/lake-")


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_stub_session("yarn"))


def test_checkpoints_are_written_to_shared_dir(spark):
    plan = checkpoint(spark.range(3))._jdf.queryExecution().analyzed()
    assert urlsplit(get_shared_dir(spark)).path in plan.rdd().getCheckpointFile().get()


def test_staging_folder_is_removed_on_failure(spark):
    with pytest.raises(KeyError), staging_folder(spark, "trial") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
        raise KeyError
    assert not Path(urlsplit(folder).path).exists()


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 1, 2])
    assert sorted(results) == [3, 6]
