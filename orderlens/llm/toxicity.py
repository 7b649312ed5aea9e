"""Toxicity: boosted trees over dense features, with calibrated scores.

A lexicon is learned from the labelled documents: words much more common in
toxic ones. Features are its density, also after common character swaps are
undone, how close hits stand to words that address the reader, and the rates of
capitals, exclamation marks, other punctuation and disguised words. Gradient-
boosted trees rank the documents; an isotonic curve, fitted on documents that
the trees did not see, makes the scores probabilities.

Training uses at most `MAX_TRAINING` labelled documents. NULL and empty texts
have zero features and are scored like any other text. Without labels of both
kinds every document scores 0.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import training_sample
from orderlens.llm.text import settled

MAX_TRAINING = 12_000
MAX_LEXICON = 1_000
#: Words that address the reader, in the corpus's languages.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr tu te toi ton ta vous votre tú ti usted vosotros".encode().split())
LETTERS = b"abcdefghijklmnopqrstuvwxyz"
PLAIN = bytes.maketrans(LETTERS.upper() + bytes(c for c in range(128) if not chr(c).isalnum()),
                        LETTERS + b" " * sum(not chr(c).isalnum() for c in range(128)))
#: Characters that stand in for letters: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t, @ a, $ s, ! i.
SWAPS = bytes.maketrans(b"013457@$!", b"oieastasi")
PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
NEAR = 3


def dense_features(text: str | None, lexicon: frozenset[bytes]) -> list[float]:
    """The numbers that the trees see, for one text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.translate(PLAIN).split()
    n, size = max(1, len(words)), max(1, len(raw))
    present = lexicon.intersection(words)
    hits = [i for i, w in enumerate(words) if w in present] if present else []
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR):i + NEAR + 1]) for i in hits)
    turned = raw.translate(SWAPS, b"*_-.").translate(PLAIN).split()
    disguised = lexicon.intersection(turned) - present
    hidden = sum(w in disguised for w in turned) if disguised else 0
    capitals = len(raw) - len(raw.translate(None, LETTERS.upper()))
    return [len(hits) / n, float(len(hits)), float(len(present)), near / n, float(near), hidden / n, float(hidden), capitals / size,
            raw.count(b"!") / n, (len(raw) - len(raw.translate(None, PUNCTUATION))) / size, float(np.log1p(len(words)))]


def learn_lexicon(sample: DataFrame, most: int = MAX_LEXICON, least_docs: int = 3, times: float = 4.0) -> frozenset[bytes]:
    """Words at least `times` as common in toxic as in other documents."""
    @F.pandas_udf("array<string>")
    def distinct(text: pd.Series) -> pd.Series:
        return text.map(lambda t: sorted({w.decode("utf-8", "replace") for w in (t or "").encode("utf-8", "replace").translate(PLAIN).split()}))

    totals = sample.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    if not totals["toxic"] or totals["toxic"] == totals["n"]:
        return frozenset()
    counts = (sample.select("label", F.explode(distinct("text")).alias("word")).groupBy("word")
              .agg(F.sum("label").alias("t"), F.count(F.lit(1)).alias("n")))
    ratio = ((F.col("t") + 0.5) / totals["toxic"]) / ((F.col("n") - F.col("t") + 0.5) / (totals["n"] - totals["toxic"]))
    top = (counts.where((F.col("t") >= least_docs) & (ratio >= times)).withColumn("weight", F.col("t") * F.log(ratio))
           .orderBy(F.desc("weight"), "word").limit(most).select("word").collect())
    return frozenset(r["word"].encode() for r in top)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING) -> Callable[[Column], Callable[[DataFrame], DataFrame]]:
    """Fit on labelled documents outside the held-out fifth.

    Returns `scorer(text)`, which adds a `score` column to a table, in place of
    one that it has; all other columns stay, whatever their names.
    """
    parts = max(1, docs.sparkSession.sparkContext.defaultParallelism)
    sample = settled(training_sample(docs, labels, "toxic", most))
    lexicon = learn_lexicon(sample)

    @F.pandas_udf("array<double>")
    def numbers(text: pd.Series) -> pd.Series:
        return text.map(lambda t: dense_features(t, lexicon))

    rows = settled(sample.select("doc_id", F.col("label").cast("double").alias("label"), numbers("text").alias("x")).coalesce(parts))
    rows = rows.withColumn("features", array_to_vector("x")).withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(4)))
    if not lexicon or rows.where("fold > 0").select("label").distinct().count() < 2:
        return lambda text: lambda df: df.withColumn("score", F.lit(0.0))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=3).fit(rows.where("fold > 0"))

    def ranked(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("rank", vector_to_array("probability")[1]).drop("rawPrediction", "probability", "prediction")

    curve_rows = ranked(rows.where("fold = 0"))
    curve = IsotonicRegression(featuresCol="rank", labelCol="label").fit(curve_rows) if curve_rows.limit(1).count() else None

    def scorer(text: Column) -> Callable[[DataFrame], DataFrame]:
        def add(df: DataFrame) -> DataFrame:
            out = ranked(df.select(F.struct("*").alias("row"), array_to_vector(numbers(text)).alias("features")))
            out = curve.transform(out) if curve else out.withColumn("prediction", F.col("rank"))
            kept = [F.col("row")[c].alias(c) for c in df.columns if c != "score"]
            return out.select(*kept, F.least(F.lit(1.0), F.greatest(F.lit(0.0), "prediction")).alias("score"))
        return add

    return scorer
