"""Where jobs keep their outputs and stream checkpoints.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``, a
shared location that survives the loss of any executor; they never fall back
to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, which must be set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return root


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as any program on the cluster's machines opens it, or None if it lies in a store such as HDFS or S3."""
    scheme, found, _ = path.partition(":/")
    if not found:
        scheme = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").partition(":/")[0]
    if scheme != "file":
        return None
    return os.path.abspath(path.removeprefix("file:") if found else path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished; Spark marks that with a file."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS"))
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return False


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared root."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used for small tables (rules, rule versions) that several outputs of one
    job must see identically, even if an executor is lost and work recomputes.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df, name: str):
    """``df`` written to a fresh folder under the shared root and read back.

    For large tables that several steps of one job read: each step then reads
    only the columns it needs, and a lost executor costs a part of one step.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
