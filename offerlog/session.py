"""Spark session settings and the shared work area.

Jobs that write (stores, reports, staged fetches, stream checkpoints) put
their files under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage; a local session without
the setting gets a fresh temporary folder so that tests can run.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", app: str = "offerlog", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way these jobs expect.

    Adaptive execution is on so that Spark picks broadcast joins and
    coalesces shuffle partitions from runtime sizes; the session zone is
    UTC, although no job depends on it.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  Only a local session
    without it gets its own temporary folder; a cluster session without it
    is an error, because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a unique sub-folder; share its parent.
        return os.path.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running these jobs")
    folder = tempfile.mkdtemp(prefix="offerlog-")
    spark.conf.set(CHECKPOINT_KEY, folder)
    sc.setCheckpointDir(folder)
    return folder


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared work area for one run."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()
#: Rows that a Python worker gets at a time, at most: a row may hold a whole document.
BATCH_ROWS = 2000
BATCH_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers of the session.

    Jobs that run Python on executors need it.  The package is zipped once
    per application into a folder of Spark's driver and added with
    ``addPyFile``; an installed package makes this a no-op in effect.  Larger
    Arrow batches than ``BATCH_ROWS`` are turned down, so that workers stay small.
    """
    import shutil

    if not 0 < int(spark.conf.get(BATCH_KEY, "10000")) <= BATCH_ROWS:
        spark.conf.set(BATCH_KEY, BATCH_ROWS)
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="offerlog-zip-")
    archive = shutil.make_archive(os.path.join(staging, "offerlog"), "zip",
                                  os.path.dirname(package_dir), os.path.basename(package_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
