"""The operators applied to whole tables, one function per query.

Each takes a session and the folder that holds the tables, runs one operator
with its production parameters and derives the columns that reports need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (clustering, decontaminate, labelled, minmax, mixing, near_duplicates, personal_data, quality_model, quality_rules, repeated_text,
                           secret_scan, toxicity, url_filter, whitening)
from orderlens.sources.tables import read_table

URL_RULES = [
    url_filter.UrlRule("allow", "org"),
    url_filter.UrlRule("block", "example.org", "/es/"),
    url_filter.UrlRule("block", "example.org", "/en/1"),
    url_filter.UrlRule("allow", "com", "/fr/"),
    url_filter.UrlRule("block", "com", "/de/"),
]
#: Documents below this quality score are rejected.
KEEP_QUALITY = 0.3
SOURCE_WEIGHTS = [5, 2, 1]
BASE_KINDS = ("email", "ip", "card", "phone")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict."""
    ledger = quality_rules.rule_ledger(read_table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failed")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    report = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(ids, 256).alias("items_sha256"), "contaminated")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, counted by kind, with all spans."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, counted by pattern, with all spans."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secret_scan.KINDS[:3]]
    base = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality model's score of every document."""
    docs = read_table(spark, folder, "documents")
    model = quality_model.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select("doc_id", labelled.held_out().alias("held_out"), quality_model.quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_QUALITY).cast("int"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity model's score of every document."""
    docs = read_table(spark, folder, "documents")
    scorer = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = scorer(F.col("text"))(docs.select("doc_id", "text", labelled.held_out().alias("held_out")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without its repeated passages."""
    kept = repeated_text.remove_repeated_text(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first four whitened principal components."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=4)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster, with the cluster's spread and a digest of its centroid."""
    found = clustering.cluster_vectors(read_table(spark, folder, "embeddings"), clusters=40, rounds=5)
    digest = F.sha2(F.array_join(F.transform("centroid", lambda c: c.cast("string")), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def min_max_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates by four-word shingles, and whether it stands for the group."""
    groups = minmax.min_max_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
