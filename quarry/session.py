"""Session construction and the shared working folder.

Jobs that must cut lineage or stage intermediate tables write them under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared by
all executors, so a lost executor never takes staged data with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "quarry", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None, partition_bytes: int | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    ``shuffle_partitions`` is the starting point; adaptive execution coalesces
    small shuffle partitions and splits skewed ones at run time. On a large
    cluster set it high (tens of thousands for 100 TB) and let adaptive
    execution coalesce. ``partition_bytes`` sets both the advisory shuffle
    partition size and the file split size, so tasks stay within executor
    memory and spill gracefully.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Checkpoints that nothing refers to any more are removed from the shared folder.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Streaming state (hire ids, window counts, unmatched join rows) lives on executor disk.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if partition_bytes:
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = str(partition_bytes)
        conf["spark.sql.files.maxPartitionBytes"] = str(partition_bytes)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``. Only a local-mode session without one gets a
    fresh temporary folder; a cluster session without one is an error, because a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master == "local" or sc.master.startswith("local["):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/quarry/{job}/{run_id or uuid.uuid4().hex}"


def filesystem(path: str):
    """The Arrow filesystem and in-filesystem path of a local path or URI (HDFS, S3, GCS, ...)."""
    import pyarrow.fs as pafs

    return pafs.FileSystem.from_uri(local_path(path) if path.startswith("file:") else path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python-side code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``quarry`` importable in the session's Python workers (like ``--py-files``).

    Python code that runs on executors (Arrow-batched readers and writers, the
    NFC pandas UDF) refers to this package by name. A zip of the package is
    added once per application; clusters that install the package on every
    node can skip it.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package)
    archive = os.path.join(tempfile.mkdtemp(prefix="quarry-pkg-"), "quarry.zip")
    with zipfile.ZipFile(archive, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
