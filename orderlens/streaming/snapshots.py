"""Versioned snapshot folders with an atomically swapped pointer.

A job writes a complete new version folder, then renames a one-line pointer
file to name it. Readers follow the pointer, so they see either the old or
the new version, never a half-written one, and a job that fails before the
swap leaves the old version current. Version names derived from a batch id
make a replayed batch overwrite its own earlier attempt.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.session import is_local, local_path

POINTER = "_CURRENT"


def _local(root: str) -> str:
    if not is_local(root):
        raise ValueError(f"snapshot tables need a driver-mounted file system, not {root}")
    return local_path(root)


def current_version(root: str) -> str | None:
    pointer = os.path.join(_local(root), POINTER)
    if not os.path.exists(pointer):
        return None
    with open(pointer, encoding="utf-8") as fh:
        return fh.read().strip() or None


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    version = current_version(root)
    return None if version is None else spark.read.parquet(os.path.join(_local(root), version))


def publish(df: DataFrame, root: str, version: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as version `version` of the table at `root` and make it current."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    root = _local(root)
    writer.parquet(os.path.join(root, version))
    os.makedirs(root, exist_ok=True)
    tmp = os.path.join(root, f".{POINTER}.{version}")
    with open(tmp, "w", encoding="utf-8") as fh:
        fh.write(version)
    os.replace(tmp, os.path.join(root, POINTER))
