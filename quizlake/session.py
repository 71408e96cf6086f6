"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "quizlake", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the reports are tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate or side tables put them below this folder, so
    every executor of a cluster sees them.  A cluster session must name it; a
    local session without one gets a fresh temporary folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and spark.sparkContext.master.startswith("local"):
            # a single-machine session has no shared storage to name; use a fresh private folder
            root = tempfile.mkdtemp(prefix="run-")
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder on storage every executor can reach")
    return root


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    root = checkpoint_root(spark)
    return os.path.join(root.replace("file:", "", 1) if root.startswith("file:") else root,
                        f"{label}-{uuid.uuid4().hex[:12]}")
