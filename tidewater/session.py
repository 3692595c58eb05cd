"""Session construction and the shared working folder.

Every job in this package is a plain function over DataFrames, so any
SparkSession works.  `build_session` only collects the settings the jobs
are tuned for: adaptive query execution (partition coalescing and skew-join
splitting), UTC as the session time zone (all timestamps in the data are
UTC and the report formats print UTC), Arrow for the pandas-backed steps,
and no web UI.

Streaming runs, staged files and lineage cuts need a folder that every
executor can reach.  `shared_dir` takes it from the session's checkpoint
directory (`spark.checkpoint.dir`), which a cluster points at shared
storage.  Only a local-mode session (one machine, nothing to lose) without
one gets a fresh scratch folder; on a cluster the setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# State store for streams whose windows or keys hold more state than fits
# on the executor heap: RocksDB keeps it on local disk and checkpoints only
# the changes of each micro-batch.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tidewater",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, large_state: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    `large_state` switches streaming state to the RocksDB store.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_SETTINGS)
    if large_state:
        settings.update(LARGE_STATE_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def large_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in the RocksDB store, for
    state that grows with the history.  A running stream keeps its store."""
    before = {key: spark.conf.get(key, None) for key in LARGE_STATE_SETTINGS}
    for key, value in LARGE_STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints.

    Reads `spark.checkpoint.dir` (or the directory set through
    `SparkContext.setCheckpointDir`).  When neither is set, a local-mode
    session gets a scratch folder; any other session raises, because a
    streaming checkpoint in a machine-local folder would not survive the
    loss of that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidewater-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no shared checkpoint folder: set spark.checkpoint.dir "
        "(or call SparkContext.setCheckpointDir) to a path all executors reach")


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/tidewater/{purpose}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of `spark`.

    Steps that run Python inside tasks (Arrow batch functions, partition
    writers) refer to code in this package, so the workers must be able to
    import it.  A zip of the package is added with ``addPyFile`` once per
    application; Spark serves it to every executor, including executors
    started later.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    handle, archive = tempfile.mkstemp(prefix="tidewater-", suffix=".zip")
    os.close(handle)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
