"""Jobs that conform, coerce and backfill landed export rows.

Per-row jobs return one row per distinct (file_id, source_row): they project
the few columns they need first and de-duplicate those, so a row landed twice
costs a narrow record in the shuffle rather than a full row.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schema
from orderlens.functions import parse_amount, parse_timestamp
from orderlens.operators import backfill, headers, orders, prepare
from orderlens.session import fresh_job_dir
from orderlens.sources import export_files, header_aliases, order_export

KEY = ["file_id", "source_row"]


def _unique(df: DataFrame) -> DataFrame:
    return orders.distinct_rows(df)


def conformed_headers(spark: SparkSession, folder: str) -> DataFrame:
    return headers.conform_headers(export_files(spark, folder), header_aliases(spark, folder))


def conform_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical column name of every header cell of every export file."""
    return conformed_headers(spark, folder)


def coerce_numerics(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 amount columns as doubles: unparseable or missing gives 0."""
    raw = order_export(spark, folder).select(*KEY, *schema.AMOUNT_COLUMNS)
    return _unique(raw).select(*KEY, *[parse_amount(c).alias(c) for c in schema.AMOUNT_COLUMNS])


def coerce_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """created_at and menu_date as TIMESTAMP_NTZ; unusable text gives NULL."""
    raw = order_export(spark, folder).select(*KEY, *schema.TIMESTAMP_COLUMNS)
    return _unique(raw).select(*KEY, *[parse_timestamp(c).alias(c) for c in schema.TIMESTAMP_COLUMNS])


def _layout_rows(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    rows = _unique(order_export(spark, folder).select(*KEY, *columns))
    layout = headers.file_layout(conformed_headers(spark, folder), files=export_files(spark, folder))
    return backfill.with_layout(rows, layout)


def backfill_order_number(spark: SparkSession, folder: str) -> DataFrame:
    """Order numbers for files without the column: sheet-order row numbers."""
    rows = _layout_rows(spark, folder, ["order_number"])
    out = backfill.backfill_order_number(rows)
    return out.select(*KEY, "order_number", F.col("order_number_backfilled").alias("backfilled"))


def backfill_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer key and name, each filled from the other where a file has one."""
    rows = _layout_rows(spark, folder, ["customer_id", "customer"])
    return backfill.backfill_customer(rows).select(*KEY, "customer_id", "customer")


def backfill_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor from the outlet, or 'Unknown', for files without a vendor column."""
    rows = _layout_rows(spark, folder, ["vendor", "outlet"])
    out = backfill.backfill_vendor(rows)
    return out.select(*KEY, "vendor", F.col("vendor_backfilled").alias("backfilled"))


def resolve_measures(spark: SparkSession, folder: str) -> DataFrame:
    """REV, MAR and LOGM per sheet row, bound by which columns the table has."""
    raw = order_export(spark, folder)
    typed = orders.clean_order_lines(raw)
    rev, mar = orders.revenue(typed), orders.margin(typed)
    narrow = typed.select(
        *KEY,
        (rev if rev is not None else F.lit(0.0)).alias("revenue"),
        (mar if mar is not None else F.lit(0.0)).alias("margin"),
        orders.logistics_margin(typed).alias("logistics_margin"))
    return _unique(narrow)


def late_flag(spark: SparkSession, folder: str) -> DataFrame:
    """is_late per sheet row: red status, or late reason or remarks text."""
    raw = order_export(spark, folder)
    return _unique(raw.select(*KEY, orders.late_flag(raw).alias("is_late")))


def refund_flag(spark: SparkSession, folder: str) -> DataFrame:
    """is_refund per sheet row: a positive refund amount."""
    typed = orders.clean_order_lines(order_export(spark, folder))
    return _unique(typed.select(*KEY, orders.refund_flag(typed).alias("is_refund")))


def order_size_band(spark: SparkSession, folder: str) -> DataFrame:
    """Order-size band of each sheet row by its own revenue."""
    typed = orders.clean_order_lines(order_export(spark, folder))
    segment, order = orders.size_band(orders.revenue(typed))
    return _unique(typed.select(*KEY, segment.alias("segment"), order.alias("segment_order")))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The clean typed order table, one row per sheet row, computed lazily."""
    return prepare.prepare_orders(order_export(spark, folder), conformed_headers(spark, folder), files=export_files(spark, folder))


def prepare_orders_job(spark: SparkSession, folder: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Write the clean table partitioned by file and the per-file load report
    (missing important columns, alias renames) beside it; warn about files
    lacking important columns. Returns (clean table as written, report)."""
    conformed = conformed_headers(spark, folder)
    files = export_files(spark, folder)
    clean = prepare.prepare_orders(order_export(spark, folder), conformed, files=files)
    prepare.write_clean_orders(clean, os.path.join(output, "clean"))
    prepare.load_report(conformed, files=files).write.mode("overwrite").parquet(os.path.join(output, "load_report"))
    report = spark.read.parquet(os.path.join(output, "load_report"))
    for row in report.where("missing != ''").limit(100).collect():
        warnings.warn(f"file {row.file_id} lacks {row.missing}", stacklevel=2)
    return read_clean_orders(spark, os.path.join(output, "clean")), report


def read_clean_orders(spark: SparkSession, path: str, key: str = "file_id") -> DataFrame:
    """A clean order table written partitioned by file, in its column order."""
    typed = schema.clean_order_schema([T.StructField("source_row", T.IntegerType()), T.StructField(key, T.LongType())])
    # A table without rows has no files to take the schema from.
    return spark.read.schema(typed).parquet(path).select(key, "source_row", *schema.TEXT_COLUMNS)


def prepare_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Run the clean-table job into a fresh folder under the checkpoint
    folder and return the table as written."""
    clean, _ = prepare_orders_job(spark, folder, fresh_job_dir(spark, "prepare_orders"))
    return clean


def export_layout_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: bound revenue and margin columns, missing important
    columns, landed row count and whether a later upload supersedes it."""
    files = export_files(spark, folder)
    layout = headers.file_layout(headers.conform_headers(files, header_aliases(spark, folder)), files=files)
    counts = order_export(spark, folder).groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    checked = (headers.current_uploads(files).select("file_id", "file_name", "superseded")
               .join(layout, "file_id", "left")
               .join(counts, "file_id", "left"))
    result = checked.select(
        "file_id", "file_name", "revenue_column", "margin_column",
        "missing",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "superseded")
    warn_on_revenue_disagreement(result)
    return result


def warn_on_revenue_disagreement(layout_check: DataFrame) -> list[str | None]:
    """Warn when current (not superseded) files bind different revenue
    columns: per-table binding would then zero the others. Returns the
    distinct columns (a handful of values at most)."""
    cols = [r.revenue_column for r in
            layout_check.where(~F.col("superseded")).select("revenue_column").distinct().limit(10).collect()]
    if len(cols) > 1:
        warnings.warn(f"current export files disagree on the revenue column: {sorted(map(str, cols))}",
                      stacklevel=2)
    return cols
