"""Session construction and the shared work folder for materialised intermediates."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Session setting that names a shared folder for tables and totals that outlast a run.
STATE_CONF = "spark.tweetlab.stateDir"


def local_session(app_name: str = "tweetlab", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for.

    On a cluster, build the session with spark-submit instead and set
    ``spark.checkpoint.dir`` to a shared folder.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialised tables.

    Read from ``spark.checkpoint.dir``. A local session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tweetlab-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing sub-folder of the work root for one run's outputs."""
    root = work_root(spark)
    path = os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
    return path


def materialised(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the work folder and read back, so that later steps neither repeat nor depend on its tasks."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def state_dir(spark: SparkSession, name: str) -> str:
    """Where a job keeps ``name`` between runs: below the folder in ``STATE_CONF``, else only for this run."""
    root = spark.conf.get(STATE_CONF, None)
    return os.path.join(root, name) if root else new_work_dir(spark, name)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Code that runs inside ``mapInPandas`` or ``applyInPandas`` imports the package
    on the executors; a zip of it is added to the session once.
    """
    import shutil

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="tweetlab-pkg-"), "tweetlab")
    archive = shutil.make_archive(target, "zip", os.path.dirname(package_dir), "tweetlab")
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
