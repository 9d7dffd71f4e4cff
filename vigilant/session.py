"""Spark session settings and shared work folders.

The jobs rely on three things from the session: adaptive query execution
(so joins against small tables become broadcasts after their size is known,
and skewed join partitions are split), UTC as the session time zone (page
days and landing times are calendar values, never local times), and a
shared checkpoint folder that every executor can reach.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

# Settings every job assumes. Cluster-specific sizes (executors, memory,
# shuffle partitions) are left to the deployment.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "vigilant",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    This is ``spark.checkpoint.dir`` as the deployment names it (or the
    context's checkpoint folder when one was set in code). On a cluster it
    must be set, since a machine-local folder would not survive the loss of
    an executor; only a ``local`` master falls back to a fresh temporary
    folder, which is then also used as the context's checkpoint folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="vigilant-checkpoints-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, purpose: str = "lineage", partition_by: Sequence[str] = ()):
    """Write ``df`` to a fresh table below the checkpoint folder and return it read back.

    Used where later steps must all see exactly the same rows (for example
    partition-local row numbers) and where recomputing a long plan after an
    executor loss would be costly. The table lives in the shared checkpoint
    folder, so it survives the loss of any executor; the plan is computed
    once (unlike an RDD checkpoint, which computes its input a second time).
    Steps that each need the rows of one value of ``partition_by`` read only those.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
