"""Jobs over uploads: the dashboard of current ones, and what corrections changed."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import alerts, headers, uploads
from orderlens.operators.landing import current_file_ids
from orderlens.operators.prepare import prepare_orders
from orderlens.plans.cleaning import conformed_headers
from orderlens.session import fresh_job_dir, stored
from orderlens.sources import export_files, order_export


def bound_orders(spark: SparkSession, folder: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows with figures bound per file, and the layout of every file."""
    files, conformed = export_files(spark, folder), conformed_headers(spark, folder)
    layout = stored(headers.file_layout(conformed, files=files))
    narrow = rows.select(*[c for c in uploads.NEEDED if c in rows.columns])
    return uploads.bind_by_file(prepare_orders(narrow, conformed, files=files), layout), layout


def current_dashboard_job(spark: SparkSession, folder: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Write the figures of every analysis and the alerts over current uploads; return both tables.

    Rows of superseded uploads are left out before anything else. Warns which
    current files lack important columns.
    """
    current = stored(current_file_ids(export_files(spark, folder)))
    orders, layout = bound_orders(spark, folder, order_export(spark, folder).join(current, "file_id", "left_semi"))
    orders = stored(orders)
    written = []
    for name, table in (("figures", uploads.dashboard_figures(orders)), ("alerts", alerts.all_alerts(orders))):
        path = os.path.join(output, name)
        table.coalesce(1).write.mode("overwrite").parquet(path)
        written.append(spark.read.schema(table.schema).parquet(path))
    lacking = layout.join(current, "file_id", "left_semi").where("missing <> ''").groupBy("missing").agg(F.count(F.lit(1)).alias("n"), F.min("file_id").alias("first"))
    for row in lacking.collect():
        warnings.warn(f"{row.n} current files lack {row.missing}, the first is {row.first}", stacklevel=2)
    return written[0], written[1]


def current_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The whole dashboard over current uploads: one row per figure, as written into a fresh folder."""
    figures, _ = current_dashboard_job(spark, folder, fresh_job_dir(spark, "current_dashboard"))
    return figures


def upload_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """What each re-uploaded export changed, order by order."""
    files = export_files(spark, folder)
    chain = uploads.upload_chain(files)
    compared = chain.select("file_id").union(chain.select("previous_file_id")).distinct()
    orders, _ = bound_orders(spark, folder, order_export(spark, folder).join(compared, "file_id", "left_semi"))
    return uploads.upload_corrections(orders, files)
