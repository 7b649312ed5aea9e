"""Turn raw documents into a training mix, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents it keeps; its
result is written as Parquet in the shared checkpoint folder and read again, so
a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import decontaminate, mixing, near_duplicates, personal_data, quality_model
from orderlens.llm.queries import KEEP_QUALITY, SOURCE_WEIGHTS
from orderlens.llm.text import written
from orderlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = quality_model.fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_model.quality_score(model, F.col("text")) >= KEEP_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_representatives(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold benchmark text."""
    return decontaminate.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask personal data in the texts."""
    return personal_data.mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    return mixing.repeat_documents(docs, SOURCE_WEIGHTS)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmarks),
    ("personal data", mask_people),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
