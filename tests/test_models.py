"""Model jobs: held-out quality, output range and saved-model scoring."""

import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from orderlens.plans import cleaning, models


def test_late_model_quality_on_held_out_files(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.1")
    path = os.path.join(scratch, "late_model")
    scored = models.late_delivery_model(spark, folder, model_path=path)
    assert os.path.isdir(path)
    labels = cleaning.late_flag(spark, folder)
    joined = scored.join(labels, ["file_id", "source_row"]).withColumn("label", F.col("is_late").cast("double"))
    stats = joined.agg(F.count(F.lit(1)).alias("n"), F.min("p_late").alias("lo"), F.max("p_late").alias("hi"),
                       F.count("p_late").alias("non_null")).first()
    assert stats.n >= 10_000 and stats.non_null == stats.n
    assert 0.0 <= stats.lo <= stats.hi <= 1.0
    assert (joined.select(F.col("file_id") % 5).distinct().collect()[0][0]) == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(joined)
    assert auc >= 0.60


def test_refund_model_scores_held_out_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    scored = models.refund_risk_model(spark, folder)
    stats = scored.agg(F.min("p_refund").alias("lo"), F.max("p_refund").alias("hi"),
                       F.count(F.lit(1)).alias("n"), F.count("p_refund").alias("non_null")).first()
    assert stats.n > 0 and stats.n == stats.non_null and 0.0 <= stats.lo <= stats.hi <= 1.0


def test_forecast_covers_thirteen_weeks(spark, data_dir):
    got = models.weekly_revenue_forecast(spark, os.path.join(data_dir, "sf0.01")).orderBy("week_ahead").collect()
    assert [r.week_ahead for r in got] == list(range(1, 14))
    assert all(r.week_start.weekday() == 0 for r in got)
    assert all(r.lower_80 <= r.forecast_revenue <= r.upper_80 for r in got)
