"""Find and remove benchmark text from training documents.

Both sides are reduced to words: A-Z lower-cased, every run of other ASCII
characters than letters and digits separates. Each run of ten benchmark words
is a test window, and an item of fewer words is one window as a whole. The
hashes of the distinct windows are broadcast, when their count is at most
`max_broadcast`, and probed with every window of every document; hits are
verified against the window's words. A larger benchmark is joined by a shuffle.

NULL or wordless texts have no windows, on either side. Items that repeat a text
are all reported. Documents are told apart by id and text (a 64-bit hash), so
those without an id, or with a shared one, are judged each by its own text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import ascii_lower, let, split_words, written

WINDOW = 10
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
WORD = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def plain_words(text: Column) -> Column:
    """The lower-cased words that windows are made of."""
    return split_words(ascii_lower(text), SEPARATORS)


def _key() -> Column:
    """What tells documents apart; as a struct, NULL ids are equal too."""
    return F.struct("doc_id", F.xxhash64("text").alias("text")).alias("_key")


def _windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """The rows of `texts` once for each run of words of the given lengths, with
    its hash, at (its first word, from 1) and length.

    Only the hashes of single words come from a lambda. The runs are hashed
    after the explode, in generated code, which copies no words for them.
    """
    def run(n: int) -> Column:
        return F.struct(F.xxhash64(*[F.get("hashes", F.col("at") + (i - 1)) for i in range(n)]).alias("hash"), F.lit(n).alias("length"))

    hashed = texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w))).where(F.size("words") >= min(lengths))
    starts = hashed.withColumn("at", F.explode(F.sequence(F.lit(1), F.size("hashes"))))
    return (starts.withColumn("run", F.explode(F.array(*[run(n) for n in lengths])))
            .where(F.col("at") + F.col("run.length") - 1 <= F.size("hashes"))
            .select(*texts.columns, "run.hash", "at", "run.length"))


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the benchmark with the ids of the items that hold them."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    runs = _windows(items, list(range(1, window + 1))).where((F.col("length") == window) | (F.col("length") == F.size("words")))
    return (runs.select("item_id", "hash", "length", F.array_join(F.slice("words", F.col("at"), F.col("length")), " ").alias("window"))
            .groupBy("hash", "length", "window").agg(F.collect_set("item_id").alias("items")))


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_broadcast: int = 1_000_000) -> DataFrame:
    """Per contaminated document: _key, doc_id, n_hit, items (ids) and hits, the word ranges
    (first word from 1, length) that benchmark windows cover."""
    tests = written(benchmark_windows(benchmark, window))
    lengths = [r[0] for r in tests.select("length").distinct().collect()]  # at most `window` numbers
    words = docs.select(_key(), plain_words(F.col("text")).alias("words"))
    runs = _windows(words, lengths or [window])
    if tests.count() <= max_broadcast:
        met = runs.join(F.broadcast(tests), ["hash", "length"])
    else:  # hashes are shuffled without the texts, which only hits need
        hit = runs.drop("words").join(tests, ["hash", "length"]).dropDuplicates(["_key", "at", "length", "window"])
        met = hit.join(words, "_key")
    found = (met.where(F.array_join(F.slice("words", F.col("at"), F.col("length")), " ") == F.col("window"))
             .select("_key", "at", "length", "items"))
    covered = F.aggregate("hits", F.struct(F.lit(0).cast("long").alias("n"), F.lit(1).alias("free")), lambda acc, h: F.struct(
        (acc["n"] + F.greatest(F.lit(0), h["at"] + h["length"] - F.greatest(h["at"], acc["free"]))).alias("n"),
        F.greatest(acc["free"], h["at"] + h["length"]).alias("free")))["n"]
    return (found.groupBy("_key").agg(F.array_sort(F.collect_set(F.struct("at", "length"))).alias("hits"),
                                        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
            .select("_key", "_key.doc_id", covered.alias("n_hit"), "items", "hits"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: n_words, n_hit, items and contaminated."""
    hits = written(find_hits(docs, benchmark).select("_key", "n_hit", "items"))
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return (docs.select(_key(), "doc_id", n_words.alias("n_words")).join(hits, "_key", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark window, with their own columns."""
    return docs.withColumn("_key", _key()).join(written(find_hits(docs, benchmark).select("_key")), "_key", "left_anti").select(docs.columns)


def cut_spans(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with the words inside benchmark windows cut from the text.

    Each word goes with the separators before it; the rest stays as it was.
    """
    hits = written(find_hits(docs, benchmark).select("_key", F.col("hits").alias("_hits")))
    covered = F.flatten(F.transform("_hits", lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1)))
    gaps, words = F.split("text", WORD), F.regexp_extract_all("text", F.lit(WORD), F.lit(0))
    kept = let(F.map_from_entries(F.transform(F.array_distinct(covered), lambda i: F.struct(i, F.lit(True)))), lambda cut: F.array_join(
        F.zip_with(F.slice(F.transform(gaps, lambda g, i: F.struct(g.alias("g"), (i + 1).alias("at"))), 1, F.size(words)), words,
                   lambda g, w: F.when(F.element_at(cut, g["at"]), "").otherwise(F.concat(g["g"], w))), ""))
    return docs.withColumn("_key", _key()).join(hits, "_key", "left").withColumn(
        "text", F.when(F.col("_hits").isNull(), F.col("text")).otherwise(F.concat(kept, F.element_at(gaps, -1)))).select(docs.columns)
