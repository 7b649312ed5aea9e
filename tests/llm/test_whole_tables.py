"""The models on labelled documents they never saw, and the corpus pipeline's result."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import decontaminate, queries
from orderlens.sources.tables import read_table


@pytest.mark.parametrize("scores,label", [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")])
def test_models_rank_held_out_documents(spark, data_dir, scores, label):
    folder = os.path.join(data_dir, "sf0.1")  # a tenth of it has six toxic documents held out, too few to rank
    judged = (scores(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id")
              .where(F.col(label).isNotNull()).select("score", F.col(label).cast("double").alias("label")).cache())
    assert {r.label for r in judged.select("label").distinct().collect()} == {0.0, 1.0}
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(judged) >= 0.9


def test_pipeline_result(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, folder, "documents")
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == docs.columns and mixed.join(docs, "doc_id", "left_anti").isEmpty()
    kept = mixed.distinct().cache()
    # Copies of one document share its id; two documents never share a text.
    assert kept.count() == kept.select("doc_id").distinct().count() == kept.select("text").distinct().count() > 0
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert decontaminate.contamination(kept, read_table(spark, folder, "benchmark")).where("contaminated").isEmpty()
    masked = kept.where(F.col("text").rlike(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"))
    assert docs.where(F.col("text").contains("@")).count() > masked.count() == 0
