"""Where jobs keep files they make themselves: outputs, checkpoints, state.

On a cluster this must be a folder every executor and the driver share, so it
comes from the session's ``spark.checkpoint.dir`` setting. A local session
without that setting gets a fresh temporary folder; a cluster session without
it is an error, because a machine-local folder would not survive the loss of
the machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by the session, set up for local sessions."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; jobs need a folder shared by the whole cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-"))
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh folder and read back, so later steps never compute it again."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
