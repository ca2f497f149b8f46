"""Session helpers: the shared working folder and a local session builder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir``. On a cluster it must be
    set (it has to be storage every executor can reach). Only a local-mode
    session without the setting gets a fresh private folder, which is then
    registered as the checkpoint folder for the rest of the session.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "iterative jobs and written tables live there"
        )
    folder = tempfile.mkdtemp(prefix="tessera-")
    spark.conf.set(_CHECKPOINT_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


_scratch_paths: set[str] = set()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one job's output."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    _scratch_paths.add(path)
    return path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that this process wrote to its own :func:`scratch_path` and no longer reads."""
    if path not in _scratch_paths:
        raise ValueError("only scratch tables of this process can be discarded")
    _scratch_paths.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stable_path(spark: SparkSession, name: str) -> str:
    """A fixed path under the shared folder, reused from run to run."""
    return f"{shared_dir(spark)}/tables/{name}"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tessera") -> SparkSession:
    """A local session tuned for small runs (UI off, adaptive execution on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
