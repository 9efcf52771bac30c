"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: A lasting folder for models and training data. Jobs that train write there, and all jobs that
#: score or report on models see what was published there.
HOME_KEY = "spark.txnrisk.home"


def build_session(master: str | None = None, app_name: str = "txnrisk",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode, where every
    task shares one file system, a fresh folder is made and recorded when the
    setting is absent.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        value = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; jobs need a shared folder on the cluster")
    value = tempfile.mkdtemp(prefix="txnrisk-")
    spark.conf.set(CHECKPOINT_KEY, value)
    spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd"))
    return value


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def home_dir(spark: SparkSession) -> str | None:
    """The lasting folder that ``spark.txnrisk.home`` names, if any."""
    value = spark.conf.get(HOME_KEY, None)
    return value.rstrip("/") if value else None


def work_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """Where a training job keeps its data and models: ``root``, else the lasting folder, else a new one."""
    return root or home_dir(spark) or run_dir(spark, job)


def model_store(spark: SparkSession) -> str | None:
    home = home_dir(spark)
    return f"{home}/models" if home else None
