"""Session settings and the location of stored results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

STORE_SETTING = "spark.girder.store.dir"

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "girder", **conf: str) -> SparkSession:
    """A session with the settings the jobs are written for (AQE on, UTC)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**DEFAULTS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting a private temporary folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="girder-")
    sc.setCheckpointDir(folder)
    return folder


def store_dir(spark: SparkSession) -> str:
    """Root of the result store: ``spark.girder.store.dir`` or a folder under the checkpoint dir."""
    configured = spark.conf.get(STORE_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/girder-store"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
