"""Session settings and the shared work location of catalog jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Folders made for local sessions that run without a shared folder setting.
_LOCAL_DIRS: dict[str, str] = {}

# Settings the jobs are tuned for: UTC times, adaptive execution (partition
# coalescing and skew-join splitting), and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, extra: dict | None = None, driver_memory: str = "8g"
) -> SparkSession:
    """A session with the recommended settings, for command-line use and tests."""
    builder = SparkSession.builder.master(master).appName("opencatalog")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, read from ``spark.checkpoint.dir``.

    If the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh local folder is created and set as the checkpoint directory.  On a
    cluster the setting must be given, since a machine-local folder is not
    visible to executors.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if value:
        return value.rstrip("/")
    key = spark.sparkContext.applicationId
    if key in _LOCAL_DIRS:
        return _LOCAL_DIRS[key]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
    value = tempfile.mkdtemp(prefix="opencatalog-")
    spark.sparkContext.setCheckpointDir(value)
    _LOCAL_DIRS[key] = value
    return value


def cut_lineage(spark: SparkSession, df):
    """Materialise ``df`` in the shared checkpoint folder and continue from the stored copy.

    Used where a plan would otherwise repeat a long lineage in several
    branches; the stored copy survives the loss of executors.
    """
    shared_dir(spark)
    return df.checkpoint(eager=True)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex}"
