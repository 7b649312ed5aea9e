"""Jobs about customers: one record per person, and who comes back."""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import headers, identity, returns
from orderlens.operators.landing import current_rows
from orderlens.operators.orders import ROW_KEY, clean_order_lines
from orderlens.operators.uploads import REVENUES, bound_revenue
from orderlens.plans.cleaning import conformed_headers
from orderlens.session import fresh_job_dir, stored
from orderlens.sources import export_files, order_export, order_history

CONTACTS = ("customer_id", "customer", "customer_email", "customer_mobile")
#: Customers are scored as of this moment.
CUTOFF = datetime(2024, 10, 7)


def customer_master_job(spark: SparkSession, folder: str, output: str) -> tuple[DataFrame, DataFrame]:
    """Write one record per person and the person of every customer ID, over current uploads; return both tables."""
    files = export_files(spark, folder)
    rows = current_rows(order_export(spark, folder).select(*ROW_KEY, *CONTACTS, "order_number", "created_at", *REVENUES), files)
    layout = headers.file_layout(conformed_headers(spark, folder), files=files).select("file_id", "revenue_column")
    orders = stored(clean_order_lines(rows.where("customer_id is not null")).join(layout, "file_id", "left")
                    .select(*CONTACTS, "order_number", "created_at", bound_revenue().alias("revenue")))
    clusters = stored(identity.customer_identity_clusters(orders))
    written = []
    for name, table in (("persons", identity.customer_master(orders, clusters)),
                        ("members", clusters.select("customer_id", F.col("cluster_id").alias("person_id")))):
        path = os.path.join(output, name)
        table.write.mode("overwrite").parquet(path)
        written.append(spark.read.schema(table.schema).parquet(path))
    return written[0], written[1]


def customer_master(spark: SparkSession, folder: str) -> DataFrame:
    """One record per real customer behind several IDs, as written into a fresh folder."""
    persons, _ = customer_master_job(spark, folder, fresh_job_dir(spark, "customer_master"))
    return persons


def return_after_bad_order(spark: SparkSession, folder: str) -> DataFrame:
    """Whether customers come back less often after a late or refunded order."""
    return returns.return_after_bad_order(order_history(spark, folder))


def customer_return_model(spark: SparkSession, folder: str, cutoff: datetime = CUTOFF, model_path: str | None = None) -> DataFrame:
    """Score every customer known before `cutoff` with the probability of ordering again within thirteen weeks.

    The model learns from earlier quarters, is saved to `model_path` (or a fresh
    folder under the checkpoint folder) and scores as loaded. Without an earlier
    quarter in which some customers returned and some didn't, all get 0.5.
    """
    history = order_history(spark, folder).select("customer_id", "order_number", "created_at")
    customers = returns.known_customers(history, cutoff)
    known = stored(returns.profiles(returns.active_days(history, cutoff)))
    examples = stored(returns.return_examples(known))
    if examples.select("label").distinct().count() < 2:
        return customers.select("customer_id", "orders", "last_order_at", F.lit(returns.UNKNOWN).alias("p_return"))
    path = model_path or os.path.join(fresh_job_dir(spark, "customer_return_model"), "model")
    returns.fit_return_model(examples).write().overwrite().save(path)
    return returns.score_returns(PipelineModel.load(path), customers.join(known.where("quarter = 0"), "customer_id"))
