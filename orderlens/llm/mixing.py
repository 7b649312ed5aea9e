"""Mix sources to target weights with whole copies of documents.

Every source gets a target number of words. The copies a document should have,
target / source size, are rarely whole: all get the whole part, and the
fraction becomes a probability that dependent rounding turns into zero or one.
Pairs of documents pass words to each other, in a random direction that keeps
each one's expectation, until one of them is whole. The pairing runs within
small groups of documents of one source and similar size; each group leaves at
most one document undecided, and those meet in groups again, up a tree, so no
task sees more than a few hundred documents. At the root, what a source still
has undecided is settled from the largest document down, each one making up for
the words that the ones before it missed. A source ends near its target by the
size of a small document.

Random choices are hashes of the document ids, so reruns agree; where an id is
NULL, the row's number stands for it. NULL is a source like any other, sorted
last. Documents without words are never repeated or dropped: they count as one
copy of nothing. Rows that share an id are rounded one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.text import numbered, settled, split_words, with_copies, written

GROUP = 64
#: `key` is what random choices hash.
ITEM = "struct<key:bigint,size:bigint,p:double,whole:int,row:bigint,doc_id:bigint>"


def source_targets(sizes: DataFrame, weights: list[float], most: float) -> DataFrame:
    """source, source_size and target: the sources share all words by weight.

    `sizes` has one row per source. Weights repeat over the sources in order. A
    target stops at `most` times the source's size, and the excess goes to the
    others by weight. With the sources ordered by cap per weight, the words left
    after the first caps, shared by the rest, give a level that rises while those
    caps are too low and falls afterwards: its maximum is the final share.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_share", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    at = (F.row_number().over(order) - 1) % len(weights) + 1
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(
        by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), at))
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("cap_share", F.col("cap") / F.col("weight"))
            .withColumn("level", level).withColumn("final", F.max("level").over(every))
            .select("source", "source_size",
                    F.least(F.col("cap"), F.col("final") * F.col("weight")).alias("target")))


def _chance(a: Column, b: Column, seed: int) -> Column:
    """A number in [0, 1) that depends on two documents and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), a["key"], b["key"]), F.lit(1 << 30)) / float(1 << 30)


def _item(x: Column, p: Column) -> Column:
    return F.struct(x["key"].alias("key"), x["size"].alias("size"), p.alias("p"), x["whole"].alias("whole"),
                    x["row"].alias("row"), x["doc_id"].alias("doc_id"))


def _pair(a: Column, b: Column, seed: int) -> Column:
    """Pass words between two fractional documents until one is whole.

    Returns `done`, the whole one with p 0 or 1, and `open`, the other.
    """
    to_a = F.least(a["size"] * (1 - a["p"]), b["size"] * b["p"])
    to_b = F.least(a["size"] * a["p"], b["size"] * (1 - b["p"]))

    def moved(up: Column, down: Column, words: Column) -> Column:
        filled = up["size"] * (1 - up["p"]) <= down["size"] * down["p"]
        return F.when(filled, F.struct(_item(up, F.lit(1.0)).alias("done"),
                                       _item(down, F.greatest(F.lit(0.0), down["p"] - words / down["size"])).alias("open"))).otherwise(
            F.struct(_item(down, F.lit(0.0)).alias("done"),
                     _item(up, F.least(F.lit(1.0), up["p"] + words / up["size"])).alias("open")))

    return F.when(_chance(a, b, seed) * (to_a + to_b) < to_b, moved(a, b, to_a)).otherwise(moved(b, a, to_b))


def _round_group(items: Column, seed: int) -> Column:
    """Pair the documents of a group one after another: done (array) and open."""
    none = F.array().cast(f"array<{ITEM}>")
    first = F.struct(none.alias("done"), F.element_at(items, 1).alias("open"))

    def step(acc: Column, x: Column) -> Column:
        return F.element_at(F.transform(F.array(_pair(acc["open"], x, seed)), lambda r: F.struct(
            F.concat(acc["done"], F.array(r["done"])).alias("done"), r["open"].alias("open"))), 1)

    return F.aggregate(F.slice(items, 2, F.size(items)), first, step)


def _settle(items: Column) -> Column:
    """Whole copies for a source's last documents, the largest first; each one
    takes over the words by which the ones before it missed."""
    start = F.struct(F.array().cast(f"array<{ITEM}>").alias("done"), F.lit(0.0).alias("owed"))

    def step(acc: Column, x: Column) -> Column:
        p = F.when(x["p"] * x["size"] + acc["owed"] >= x["size"] / 2, 1.0).otherwise(0.0)
        return F.struct(F.concat(acc["done"], F.array(_item(x, p))).alias("done"),
                        (acc["owed"] + (x["p"] - p) * x["size"]).alias("owed"))

    return F.aggregate(F.reverse(F.array_sort(F.transform(items, lambda x: F.struct(x["size"].alias("size"), x.alias("x"))))),
                       start, lambda acc, s: step(acc, s["x"]))["done"]


def _mix_rows(rows: DataFrame, weights: list[float], most: float, seed: int) -> DataFrame:
    """What `mix_sources` returns, and the `_row` of every document."""
    sized = rows.select("_row", "doc_id", "source", F.size(split_words(F.col("text"))).cast("long").alias("size"))
    sized = settled(sized)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
    targets = source_targets(totals.drop("docs"), weights, most)
    shares = written(targets.withColumn("share", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
                     .withColumn("known", F.col("source").isNotNull()).withColumn("source", F.coalesce("source", F.lit(""))))
    wanted = (sized.withColumn("known", F.col("source").isNotNull()).withColumn("source", F.coalesce("source", F.lit("")))
              .join(shares, ["source", "known"]))
    whole = F.when(F.col("size") > 0, F.floor("share")).otherwise(1).cast("int")
    p = F.when(F.col("size") > 0, F.col("share") - F.floor("share")).otherwise(0.0)
    items = wanted.select("source", "known", F.struct(
        F.coalesce("doc_id", "_row").alias("key"), "size", p.alias("p"), whole.alias("whole"), F.col("_row").alias("row"), "doc_id").cast(ITEM).alias("item"))
    done = [items.where("item.p = 0")]

    # Each level divides the number of groups by GROUP, down to one.
    groups = max(1, -(-sized.count() // GROUP))
    rest = (items.where("item.p > 0").withColumn("band", F.floor(F.log2("item.size")).cast("int"))
            .withColumn("at", F.pmod(F.xxhash64(F.lit(seed), "item.key"), F.lit(groups))))
    while True:
        level = settled(rest.groupBy("source", "known", "band", "at").agg(
            _round_group(F.array_sort(F.collect_list("item")), seed).alias("r")))
        done.append(level.select("source", "known", F.explode("r.done").alias("item")))
        rest = level.select("source", "known", "band", "at", F.col("r.open").alias("item"))
        if groups == 1:
            break
        groups = -(-groups // GROUP)
        rest = rest.withColumn("at", F.pmod("at", F.lit(groups)))
    last = rest.groupBy("source", "known").agg(_settle(F.collect_list("item")).alias("done"))
    done.append(last.select("source", "known", F.explode("done").alias("item")))
    decided = done[0]
    for more in done[1:]:
        decided = decided.unionByName(more)
    return (decided.join(shares, ["source", "known"])
            .select(F.col("item.row").alias("_row"), "item.doc_id", F.when(F.col("known"), F.col("source")).alias("source"), "item.size", "source_size", "target",
                    (F.col("item.whole") + F.col("item.p")).cast("int").alias("copies")))


def mix_sources(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 7) -> DataFrame:
    """doc_id, source, size, source_size, target and copies of every document."""
    return _mix_rows(docs.withColumn("_row", F.monotonically_increasing_id()), weights, most, seed).drop("_row")


def repeat_documents(docs: DataFrame, weights: list[float], most: float = 3.0, seed: int = 7) -> DataFrame:
    """The documents with their own columns, each row as often as the mix takes it."""
    rows = numbered(docs)
    copies = _mix_rows(rows, weights, most, seed).select("_row", F.col("copies").alias("_copies"))
    return with_copies(rows, copies).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)
