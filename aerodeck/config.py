"""Session settings the library reads.

Jobs that must cut lineage or keep state (stream checkpoints, written
tables) place their files under the shared folder named by the session
setting ``spark.checkpoint.dir``. The library never invents a machine-local
folder: when the setting is missing the caller has to provide it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables."""
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        value = opt.get() if opt.isDefined() else None
    if not value:
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder every executor can reach; "
            "streams and written tables keep their state there"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` only when the session names no checkpoint folder."""
    try:
        return shared_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(default)
        return shared_dir(spark)
