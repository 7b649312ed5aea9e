"""Streaming jobs run to completion over the landed tables in a folder.

Each call streams the folder's export rows through the job with
`availableNow`, into a fresh state folder under the session's checkpoint
folder, and returns the job's final result table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schema
from orderlens.operators import metrics as m
from orderlens.operators.orders import clean_order_lines
from orderlens.plans.cleaning import read_clean_orders
from orderlens.session import fresh_job_dir
from orderlens.sources.tables import read_if_written
from orderlens.streaming import exports, snapshots

KEY = ["file_id", "source_row"]
# Size of the files in a micro-batch. A backlog is processed in several batches, each large enough to
# occupy a cluster: every batch has fixed costs (state, snapshots), which one batch a file would multiply.
BYTES_PER_TRIGGER = 1 << 30


def incremental_export_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean order rows loaded from the export stream, each sheet row once."""
    run = fresh_job_dir(spark, "incremental_export_load")
    table = os.path.join(run, "clean")
    exports.incremental_clean_load(
        exports.file_stream(spark, folder, "order_export", max_bytes_per_trigger=BYTES_PER_TRIGGER), table, os.path.join(run, "checkpoint"))
    if read_if_written(spark, table) is None:
        empty = schema.clean_order_schema([T.StructField("file_id", T.LongType()), T.StructField("source_row", T.IntegerType())])
        return spark.createDataFrame([], empty)
    return read_clean_orders(spark, table)


def _figures(spark: SparkSession, folder: str, name: str, sums_of, keys: dict) -> DataFrame:
    run = fresh_job_dir(spark, name)
    rows = exports.file_stream(spark, folder, "order_export", max_bytes_per_trigger=BYTES_PER_TRIGGER)
    typed = clean_order_lines(rows)
    sums = sums_of(typed)
    exports.running_figures(typed, sums, keys, run)
    return exports.read_figures(spark, run, list(sums), list(keys))


def streaming_operational_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Refund, late and on-time rates kept current as export rows stream in."""
    f = _figures(spark, folder, "streaming_operational_risk", exports.risk_sums,
                 {"order_count": F.col("order_number")})
    return f.select(*m.risk_columns())


def streaming_overall_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The headline overall figures kept current as export rows stream in."""
    f = _figures(spark, folder, "streaming_overall_metrics", exports.overall_sums,
                 {"order_count": F.col("order_number"), "customer_count": F.col("customer_id"),
                  "vendor_count": F.col("vendor")})
    return f.select(*m.overall_columns())


def streaming_vendor_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-vendor totals upserted into an output table as rows stream in."""
    run = fresh_job_dir(spark, "streaming_vendor_totals")
    rows = clean_order_lines(exports.file_stream(spark, folder, "order_export", max_bytes_per_trigger=BYTES_PER_TRIGGER))
    out = os.path.join(run, "vendor_totals")
    exports.vendor_totals_stream(rows, out, os.path.join(run, "checkpoint"))
    result = snapshots.read_current(spark, out)
    return result.select("vendor", "rows", "revenue", "margin", "late_rows", "refund_rows")
