"""Session helpers: local sessions for tests and benches, shared folders for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
WORK_DIR_CONF = "spark.scorewise.workDir"

_shipped: set[str] = set()


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None,
                  app_name: str = "scorewise") -> SparkSession:
    """Build (or reuse) a local session configured like the cluster jobs expect.

    ``checkpoint_dir`` is only used when the session has no checkpoint folder yet; on a cluster
    ``spark.checkpoint.dir`` names a shared folder and wins.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None and not _configured_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    ensure_checkpoint_dir(spark)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    """``spark.checkpoint.dir`` as the cluster configured it, if at all."""
    return spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder, registering ``spark.checkpoint.dir`` if needed.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` and be shared by every
    executor; it is never invented there. A local-mode session without one (a laptop or a
    test run) gets a fresh scratch folder, since its single machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_dir(spark)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach "
                "(HDFS, S3, ABFS, ...) so ranked tables can be checkpointed reliably")
        configured = tempfile.mkdtemp(prefix="scorewise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under ``spark.scorewise.workDir`` or the checkpoint folder."""
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = ensure_checkpoint_dir(spark)
        base = base.rstrip("/") + "/scorewise-work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a path can be used with the local file system (tests only)."""
    return path[len("file:"):] if path.startswith("file:") else os.fspath(path)


def ship_package(spark: SparkSession) -> None:
    """Send this package's modules to the session's Python workers, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="scorewise-modules-"), "scorewise_modules.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
