"""Session construction, table access and shared-storage helpers."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "litmine", extra: dict | None = None) -> SparkSession:
    """A session tuned for the workload: AQE on, UI off, UTC, small Arrow batches.

    Arrow batches are kept small because a single article record can be
    hundreds of kilobytes; the XML pass must not hold thousands of them at once.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set[str] = set()
_BATCH_BYTES = "8m"


def ship_package(spark: SparkSession) -> None:
    """Make ``litmine`` importable in Python workers (once per Spark application).

    Steps that run Python on executors (the XML and markup passes, user
    annotators) pickle functions by module reference, so workers need the
    package.  It is zipped once and shipped with ``addPyFile``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    zip_base = os.path.join(tempfile.mkdtemp(prefix="litmine-pkg-"), "litmine")
    archive = shutil.make_archive(zip_base, "zip", root_dir=os.path.dirname(pkg_dir), base_dir="litmine")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable in Python workers and bound the bytes that each Arrow batch brings them.

    By default only rows are counted closely, so batches of long texts can outgrow a worker.  The session keeps the bound.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session may
    fall back to a fresh temporary folder; on a cluster a machine-local folder
    would be lost with its executor, so the setting is required there.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(found)
        return found.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    local = tempfile.mkdtemp(prefix="litmine-ckpt-")
    sc.setCheckpointDir(local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return os.path.join(shared_dir(spark), "litmine", job, uuid.uuid4().hex)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven to hold at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows.  Above the bound the frame is
    returned unchanged and Spark picks a shuffle join (AQE can still convert it
    at run time from measured sizes).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
