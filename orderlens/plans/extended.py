"""Jobs for identity clusters, landed-table refresh and fast estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import identity, landing, sketches
from orderlens.plans.analyses import order_lines
from orderlens.session import fresh_job_dir
from orderlens.sources import export_files, order_export


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Customer IDs grouped into people or accounts through shared email or mobile number."""
    cols = ["customer_id", "customer_email", "customer_mobile"]
    return identity.customer_identity_clusters(order_export(spark, folder).select(*cols))


def landed_export_refresh_job(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Merge the folder's landed rows into the landed table at `table` by file
    name; superseded uploads are replaced in one pointer swap."""
    return landing.refresh_landed(spark, table, order_export(spark, folder), export_files(spark, folder))


def landed_export_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The landed table after a refresh into a fresh folder: rows of current
    uploads only, every column unchanged."""
    table = fresh_job_dir(spark, "landed_export_refresh")
    refreshed = landed_export_refresh_job(spark, folder, table)
    columns = order_export(spark, folder).columns
    return refreshed.select(F.col("file_id").cast("long"), *[c for c in columns if c != "file_id"])


def approx_overall_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders, customers and vendors (HyperLogLog++, 1% standard error)."""
    return sketches.approx_overall_counts(order_export(spark, folder))


def order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of row revenue per order-size band."""
    return sketches.order_value_quantiles(order_lines(spark, folder))


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer IDs holding at least one percent of all rows, with their row counts."""
    return sketches.frequent_customers(order_export(spark, folder))
