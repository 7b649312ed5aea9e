"""Model jobs: late-delivery and refund scores, weekly revenue forecast."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import models
from orderlens.operators.orders import ROW_KEY, clean_order_lines, distinct_rows
from orderlens.plans.analyses import order_lines
from orderlens.session import fresh_job_dir
from orderlens.sources import order_export


def _unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    rows = order_export(spark, folder)
    return clean_order_lines(distinct_rows(rows.select(*ROW_KEY, *[c for c in models.INPUTS if c in rows.columns])))


def late_delivery_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on earlier export files, save the fitted pipeline (to `model_path`,
    or a fresh folder under the checkpoint folder) and score held-out files
    with p_late using the saved model. Without earlier files every row gets 0.5."""
    train, scored = models.holdout_split(_unique_lines(spark, folder))
    if train.isEmpty():
        return scored.select(*ROW_KEY, F.lit(models.UNKNOWN).alias("p_late"))
    path = model_path or os.path.join(fresh_job_dir(spark, "late_delivery_model"), "model")
    models.fit_late_model(train).write().overwrite().save(path)
    return models.score_late(PipelineModel.load(path), scored)


def refund_risk_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Train on earlier export files, save the pipeline and score held-out
    files with p_refund using the saved model. Without earlier files every row gets 0.5."""
    train, scored = models.holdout_split(_unique_lines(spark, folder))
    if train.isEmpty():
        return scored.select(*ROW_KEY, F.lit(models.UNKNOWN).alias("p_refund"))
    path = model_path or os.path.join(fresh_job_dir(spark, "refund_risk_model"), "model")
    models.fit_refund_model(train).write().overwrite().save(path)
    return models.score_refund(PipelineModel.load(path), scored)


def weekly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly revenue for the next thirteen weeks from the weekly history."""
    return models.weekly_revenue_forecast(order_lines(spark, folder))
