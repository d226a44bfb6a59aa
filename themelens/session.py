"""Session settings and shared storage locations.

Jobs that write intermediate tables or streaming checkpoints keep them under
the folder the cluster names in ``spark.checkpoint.dir``; that setting is read
from the session and only filled in by the caller when it is unset (for
example in local tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution for runtime
# partition coalescing and skew-join splitting, and no speculation, so a model
# request is never issued twice by a speculative task copy.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, app_name: str = "themelens",
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.sql.session.timeZone", "UTC")
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        except Exception:
            root = None
    if not root:
        # A folder set with SparkContext.setCheckpointDir (the context holds it).
        try:
            held = spark.sparkContext._jsc.sc().getCheckpointDir()
            root = held.get() if held.isDefined() else None
        except Exception:
            root = None
    if not root and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist intermediate "
            "tables or stream checkpoints need a shared folder")
    return root.rstrip("/") if root else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or in local mode ``fallback`` when none is set."""
    root = checkpoint_root(spark, required=not spark.sparkContext.master.startswith("local["))
    if root:
        return root
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """Where jobs keep written intermediate tables: the session's checkpoint folder.

    A local session without one uses its warehouse folder. On a cluster that
    folder may lie on one machine, so there the setting is required.
    """
    root = checkpoint_root(spark, required=not spark.sparkContext.master.startswith("local["))
    return root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/themelens-work"


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
