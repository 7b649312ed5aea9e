"""Links between sets of numbers whose Jaccard similarity reaches a share, and the groups they make.

Candidates come as marks: sets that may be linked have a mark in common. In each
mark's list every set meets the list's leader, the one with the fewest elements
of its own: among edited copies, the text that they were made from. Sets that
link to their leader need no further test among each other. Of the others, those
with too many elements of their own to link with a set as large as the smallest
that met the leader are done; the rest are compared with all that met it, in
blocks of bounded size. No link between sets with a common mark is lost, as far
as it connects anything new.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import settled
from orderlens.llm.word_hash import mixed
from orderlens.operators.components import connected_components

#: Elements on either side that one task compares with each other at the most.
BLOCK = 4_000_000
#: Comparisons of two sets in one block at the most: a few seconds of work.
COMPARISONS = 1_000_000


def set_id(tokens: np.ndarray) -> int:
    """One number for a whole set."""
    if not len(tokens):
        return 0
    spread = mixed(tokens ^ np.uint64(0x5851F42D4C957F2D))
    return int(mixed(np.array([spread.sum() + np.uint64(len(tokens)), np.bitwise_xor.reduce(spread)])).view(np.int64).sum())


def overlaps(x: np.ndarray, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many of the sorted elements x each of the concatenated sets holds."""
    at = np.minimum(np.searchsorted(x, tokens), len(x) - 1)
    return np.add.reduceat((x[at] == tokens).astype(np.int64), starts)


def _linked(common: np.ndarray, a: int, b: np.ndarray, share: int) -> np.ndarray:
    return 100 * common >= share * (a + b - common)


def compare_block(rows: pd.DataFrame, share: int) -> pd.DataFrame:
    """Links between the block's open sets and all its sets.

    Links that connect nothing new within the block are left out, and a link to
    a set that is joined to the leader is given as one to the leader.
    """
    leader = rows["leader"].iloc[0] if len(rows) else 0
    rows = rows.drop_duplicates(["set_id", "open"])
    every = rows[~rows["open"]].reset_index(drop=True)
    asking = rows[rows["open"]]
    if not len(every) or not len(asking):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    sets = [np.asarray(s, np.int64) for s in every["tokens"]]
    sizes = np.array([len(s) for s in sets])
    starts, tokens, ids = np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.concatenate(sets), every["set_id"].to_numpy()
    group = np.where(every["joined"], -1, np.arange(len(every)))
    place = {s: i for i, s in enumerate(ids)}
    links = []
    for own, x in zip(asking["set_id"], asking["tokens"], strict=True):
        x = np.asarray(x, np.int64)
        near = np.flatnonzero(_linked(overlaps(x, tokens, starts), len(x), sizes, share) & (ids != own))
        _, first = np.unique(group[near], return_index=True)
        links += [(own, leader if group[near[i]] < 0 else ids[near[i]]) for i in first]
        if len(near):  # x connects them all, and itself if it is among them
            joined = [*group[near], *([group[place[own]]] if own in place else [])]
            group[np.isin(group, joined)] = min(joined)
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def find_links(bags: DataFrame, marks: DataFrame, share: int) -> DataFrame:
    """a, b: pairs of linked sets that connect all that links connect.

    `bags` holds set_id and its sorted tokens; `marks` holds set_id, own (how many
    of its tokens no other set has) and mark.
    """
    leaders = settled(marks.groupBy("mark").agg(F.min(F.struct("own", "set_id"))["set_id"].alias("leader"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").select("mark", "leader"))
    met = settled(marks.join(leaders, "mark").where("set_id <> leader").select("leader", "set_id", "own").distinct())

    size = F.size("tokens")
    both = F.size(F.array_intersect("tokens", "of_leader"))
    tested = settled(met.join(bags, "set_id").join(bags.select(F.col("set_id").alias("leader"), F.col("tokens").alias("of_leader")), "leader")
                     .select("leader", "set_id", "own", size.alias("n"), (100 * both >= share * (size + F.size("of_leader") - both)).alias("joined")))
    least = settled(tested.groupBy("leader").agg(F.min("n").alias("least"), F.count_if(~F.col("joined")).alias("open")).where("open > 0"))
    # What a set shares with one of at least `smallest` shingles must reach this part of both sizes.
    smallest = F.greatest(F.col("least"), F.ceil(F.col("n") * share / 100))
    possible = (F.col("n") - F.col("own")) * (100 + share) >= share * (F.col("n") + smallest)
    tested_open = tested.join(least, "leader").withColumn("asks", ~F.col("joined") & possible)
    groups = (tested_open.groupBy("leader").agg(F.sum(F.when(F.col("asks"), F.col("n"))).alias("asking_tokens"), F.sum("n").alias("all_tokens"),
                                                F.count(F.lit(1)).alias("members"), F.count_if("asks").alias("asking"))
              .where("asking > 0 and members > 1")
              .withColumn("blocks", F.greatest(F.col("members") * F.col("asking") / COMPARISONS,
                                               F.col("asking_tokens") / BLOCK * F.col("all_tokens") / BLOCK, F.lit(1.0)))
              .withColumn("rows", F.ceil(F.sqrt(F.col("blocks") * F.col("asking") / F.col("members"))))
              .select("leader", "rows", F.ceil(F.col("blocks") / F.col("rows")).alias("columns")))
    placed = tested_open.join(settled(groups), "leader")
    row, column = F.pmod(F.xxhash64("set_id"), F.col("rows")), F.pmod(F.xxhash64("set_id"), F.col("columns"))
    every = placed.withColumns({"column": column, "open": F.lit(False), "row": F.explode(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1))})
    asking = placed.where("asks").withColumns(
        {"row": row, "open": F.lit(True), "column": F.explode(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1))})
    names = ["leader", "row", "column", "open", "joined", "set_id"]
    blocks = every.select(names).unionByName(asking.select(names))
    more = blocks.join(bags, "set_id").groupBy("leader", "row", "column").applyInPandas(lambda rows: compare_block(rows, share), "a long, b long")
    return tested.where("joined").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).unionByName(more)


def _fewer_links(links: DataFrame) -> DataFrame:
    """Links that connect the same sets, most of them only once.

    Every set keeps the link to its smallest partner, which takes over the
    links to the others; many sets of a group hand over the same ones.
    """
    links = settled(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("partner")).where("partner < node").distinct())
    smallest = settled(links.groupBy("node").agg(F.min("partner").alias("first")))
    handed = links.join(smallest, "node").where("first < partner").select(F.col("partner").alias("a"), F.col("first").alias("b"))
    return smallest.select(F.col("node").alias("a"), F.col("first").alias("b")).union(handed).distinct()


def name_groups(described: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links reach.

    `described` holds doc_id, set_id and n_shingles of every document; `sets` one
    row for each set_id, with its smallest doc_id. An empty set links with nothing.
    """
    groups = connected_components(_fewer_links(links))
    named = groups.join(sets, groups["node"] == sets["set_id"]).select("set_id", "component", "doc_id")
    smallest = settled(named.groupBy("component").agg(F.min("doc_id").alias("least")))
    merged = named.join(smallest, "component").select("set_id", "least")
    classes = settled(sets.join(merged, "set_id", "left").select("set_id", F.coalesce("least", "doc_id").alias("component_id")))
    return described.join(classes, "set_id").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
