"""Utilities for Spark sessions, shared scratch storage, checkpointing and concurrent actions."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of active contexts using each temporary setting, keyed by (session id, config key).
_ref_counts: Counter[tuple[int, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the lake's jobs, which also run in any other session."""
    builder = SparkSession.builder.appName("meterlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def settings_unless_set(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings without overriding those the caller has already set.

    Settings are reference-counted across threads and unset when the last context exits.
    """
    session_id = spark._jsparkSession.hashCode()
    acquired_keys = []
    try:
        with _ref_counts_lock:
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _ref_counts[session_id, key]:
                    continue
                _ref_counts[session_id, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired_keys:
                _ref_counts[session_id, key] -= 1
                if not _ref_counts[session_id, key]:
                    del _ref_counts[session_id, key]
                    spark.conf.unset(key)


def load_java_class(spark: SparkSession, name: str):
    """Load a JVM class by its fully qualified name, avoiding a classpath search per package."""
    return getattr(spark._jvm, name)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_dir(df.sparkSession)
    if urlsplit(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint()


def observed(observation: Observation) -> dict:
    """Return the observed metrics, or ``{}`` if Spark pruned the observation on empty input."""
    return observation.get if observation._jo.getRow().size() else {}


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame of job metadata, such as file names.

    It is built through Arrow so that reading it does not start a Python worker.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a few independent Spark actions in a thread pool to improve cluster utilisation.

    Waits for all actions to finish, then re-raises the first exception in input order, if any.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
