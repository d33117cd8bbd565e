"""Session defaults and the shared work folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "priceseries") -> SparkSession:
    """A session with the settings the jobs are planned for (UTC dates, AQE)."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Folders made for local sessions that were started without a checkpoint dir.
_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that written tables, stream checkpoints and lineage
    cuts go to: the cluster's ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode (tests, a laptop),
    a fresh folder is created and registered; a cluster without the setting is
    a configuration error, because a machine-local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running priceseries jobs")
    root = _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
    if root is None:
        root = tempfile.mkdtemp(prefix="priceseries-ckpt-")
        spark.sparkContext.setCheckpointDir(root)
        _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}") if "://" not in root else f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
