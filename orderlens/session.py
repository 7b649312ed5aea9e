"""Session settings the jobs read: where lineage checkpoints and job state go."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    Iterative jobs cut their lineage there, and streaming jobs keep their
    progress under it. When the session names none (a local trial run), a
    fresh local folder is made and set, with a warning: on a cluster the
    setting must name storage every executor can reach.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect: the setting is read from the session only
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir must be set for this job") from None
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="orderlens-checkpoints-")
        warnings.warn(f"spark.checkpoint.dir is not set; using local folder {configured}", stacklevel=2)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_dir(spark: SparkSession, name: str) -> str:
    """A folder for one job's state under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/orderlens/{name}"


def is_local(uri: str) -> bool:
    """True for plain paths and 'file:' URIs."""
    scheme = re.match(r"^([A-Za-z][A-Za-z0-9+.-]*):", uri)
    return scheme is None or scheme.group(1).lower() == "file"


def local_path(uri: str) -> str:
    """A 'file:' URI or plain path as a local path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def fresh_job_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder.

    On local storage the folder is created; on a cluster file system a new
    unique path is returned and Spark's writers create it.
    """
    base = job_dir(spark, name)
    if not is_local(base):
        return f"{base.rstrip('/')}/run-{uuid.uuid4().hex}"
    local = local_path(base)
    os.makedirs(local, exist_ok=True)
    return tempfile.mkdtemp(prefix="run-", dir=local)


def stored(df: DataFrame) -> DataFrame:
    """The rows as a Parquet table under the shared checkpoint folder.

    Like a checkpoint this cuts the lineage, and Spark also learns the table's
    true size. The estimate it keeps with a checkpoint is multiplied by every
    join, which a loop of joins can't afford.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/orderlens-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
