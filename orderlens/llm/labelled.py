"""Labelled documents for training, split by document id.

A fixed fifth of the ids is held out: no model learns from their labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the documents whose labels are kept for measuring."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """doc_id, text and label of about `most` training documents at the most.

    The choice is by a hash of the id, so reruns agree. The labels, at most
    `most` small rows in expectation, are broadcast; texts are not shuffled.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1_000_000)) < int(share * 1_000_000))
    chosen = chosen.groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
