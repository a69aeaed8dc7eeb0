"""Where jobs may keep intermediate data.

Lineage is cut with ``checkpoint()`` or a written table under the shared folder
the cluster names in ``spark.checkpoint.dir``; a machine-local folder would be
lost with its executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder, or None if none is configured."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def require_checkpoint_dir(spark: SparkSession) -> str:
    d = checkpoint_dir(spark)
    if not d:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder every executor can reach; "
            "dense keys and stored intermediate tables are written there"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's tables."""
    base = require_checkpoint_dir(spark).rstrip("/")
    return f"{base}/starload-{label}-{uuid.uuid4().hex}"
