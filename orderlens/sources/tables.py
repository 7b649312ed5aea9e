"""Readers for the landed tables.

Every job takes the folder that holds the tables as an argument; nothing here
knows where the data lives. Parquet keeps projection and filter pushdown, so
a job reading three of forty-five columns scans only those three.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path` on any storage, or None before its first rows."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def order_export(spark: SparkSession, folder: str) -> DataFrame:
    """Landed export rows: file_id, source_row and 43 text cells."""
    return read_table(spark, folder, "order_export")


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per uploaded export file with its raw header row."""
    return read_table(spark, folder, "export_files")


def header_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Known header spellings and the canonical column each stands for."""
    return read_table(spark, folder, "header_aliases")


def workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export spreadsheets: path, modified_at, length, content."""
    return read_table(spark, folder, "workbooks")


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Settled order lines of the years before the exports, amounts as numbers."""
    return read_table(spark, folder, "order_history")
