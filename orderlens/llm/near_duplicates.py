"""Near-duplicate documents: an exact join on the Jaccard similarity of shingles.

A document's set holds the hashes of its runs of `SHINGLE` words. Two documents
link when the intersection is at least `SHARE` percent of the union; groups are
what links connect. The steps, none of which drops a link:

1. Documents with equal sets become one class, kept by its smallest id.
2. A set of n shingles can miss at most `slack(n)` of them in a linked set. A
   class with more shingles than that which occur in no other class has no
   partner. This is first tested on part of each set, then on all of it.
3. The rest is indexed by prefixes. Shingles are ordered from rare to frequent.
   The prefix holds as many as must include a shared one: a rare shingle is a
   signature by itself, while frequent ones, whose lists would be long, are
   signatures in pairs and very frequent ones in threes, for which the prefix is
   longer.
4. Classes that share a signature are compared (`set_links`).

NULL texts and texts without words have an empty set and link with nothing; a
text of fewer than `SHINGLE` words is one shingle. Rows that share a doc_id are
pooled. Equality of shingles is equality of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.set_links import find_links, name_groups, set_id
from orderlens.llm.text import numbered, settled, with_copies
from orderlens.llm.word_hash import gram_hashes, word_hashes

SHINGLE = 5
SHARE = 75
#: Shingles in more classes than these are indexed in pairs and in threes.
FREQUENT = 64
VERY_FREQUENT = 1024
#: The first test reads the shingles whose hashes are below this: 40 percent.
PROBE = np.uint64(2**64 * 2 // 5)


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = word_hashes(text)
    return np.unique(gram_hashes(words, max(1, min(SHINGLE, len(words)))))


def slack(n: int | np.ndarray) -> int | np.ndarray:
    """How many of n shingles a linked set can miss."""
    return n - -(-SHARE * n // 100)


def _sets(docs: DataFrame) -> DataFrame:
    """doc_id, set_id and n_shingles of every row."""
    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "set_id": [set_id(s) for s in sets], "n_shingles": [len(s) for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(described, "doc_id long, set_id long, n_shingles long")


def _tokens(docs: DataFrame) -> DataFrame:
    """set_id and token, for the hashes below PROBE. Within a batch a token is
    listed for two sets at the most, which is enough to show that it is shared."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = {set_id(s): s for s in map(shingles, batch["text"]) if len(s)}
            if not sets:
                continue
            cut = [s[:np.searchsorted(s, PROBE)] for s in sets.values()]
            owner = np.repeat(np.fromiter(sets, np.int64, len(sets)), [len(c) for c in cut])
            token = np.concatenate(cut).view(np.int64)
            order = np.argsort(token, kind="stable")
            same = np.zeros(len(token), bool)
            same[order[2:]] = token[order[2:]] == token[order[:-2]]
            yield pd.DataFrame({"token": token[~same], "set_id": owner[~same]})

    return docs.select("text").mapInPandas(listed, "token long, set_id long")


def _with_partners(sets: DataFrame, tokens: DataFrame) -> DataFrame:
    """The sets that have few enough shingles of their own to be linked."""
    own = (tokens.groupBy("token").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("other"))
           .where("set_id = other").groupBy("set_id").agg(F.count(F.lit(1)).alias("own")))
    n = F.col("n_shingles")
    return (sets.where("n_shingles > 0").join(own, "set_id", "left")
            .where(F.coalesce("own", F.lit(0)) <= n - F.ceil(n * SHARE / 100)).select(sets.columns))


def _bands(n: int) -> range:
    """The size bands that sets linked to one of n shingles can be in."""
    return range(int(np.log2(max(1, -(-SHARE * n // 100)))), int(np.log2(100 * n / SHARE)) + 1)


def signatures(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The index entries of a set, given how many sets hold each shingle.

    Frequent shingles are dealt into cells by their hash; a cell with c of them
    in the prefix gives all combinations of k (two, or three of the very frequent
    ones), and keeps a shared one unless c - k + 1 of them are missed. The number
    of cells depends on the size band, and a set is indexed for every band that a
    linked set can be in.
    """
    order = np.lexsort((tokens, np.where(counts > FREQUENT, FREQUENT + 1, counts)))
    tokens, counts = tokens[order], counts[order]
    need, rare = int(slack(len(tokens))) + 1, int((counts <= FREQUENT).sum())
    found = [tokens[:min(need, rare)][counts[:min(need, rare)] > 1]]
    need -= min(need, rare)
    for band in _bands(len(tokens)) if need else ():
        n_cells = max(1, 2 ** band // 16)
        cells: dict[tuple[int, int], list[np.uint64]] = {}
        left = need
        for token, n, cell in zip(tokens[rare:], counts[rare:], (tokens[rare:] >> np.uint64(7)) % np.uint64(n_cells), strict=True):
            if not left:
                break
            k = 3 if n > VERY_FREQUENT else 2
            held = cells.setdefault((k, int(cell)), [])
            left -= len(held) >= k - 1
            held.append(token)
        for k in (2, 3):
            combined = np.array([c for (size, _), held in cells.items() if size == k for c in combinations(held, k)], np.uint64).reshape(-1, k)
            found.append(gram_hashes(combined.T, k)[0] + np.uint64(band) if len(combined) else combined[:, 0])
    return np.unique(np.concatenate(found))


def _links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """a, b: pairs of linked sets that connect all that links connect."""
    likely = settled(_with_partners(sets, _tokens(docs)))

    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"set_id": batch["set_id"], "tokens": [np.sort(shingles(t).view(np.int64)) for t in batch["text"]]})

    texts = docs.select("doc_id", "text").join(likely.select("doc_id", "set_id"), "doc_id").select("set_id", "text")
    bags = settled(texts.mapInPandas(full, "set_id long, tokens array<long>"))
    held = bags.select("set_id", F.explode("tokens").alias("token"))
    shared = settled(held.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    common = held.join(shared, "token").groupBy("set_id").agg(F.collect_list(F.struct("token", "n")).alias("shared"))

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, found, alone = [], [], []
            for own, tokens, shared_tokens, held_by in batch.itertuples(index=False):
                counts = np.ones(len(tokens), np.int64)
                counts[np.searchsorted(tokens, shared_tokens)] = held_by
                single = int((counts == 1).sum())
                if single <= slack(len(tokens)):
                    marks = signatures(tokens.view(np.uint64), counts)
                    ids.append(np.full(len(marks), own))
                    alone.append(np.full(len(marks), single))
                    found.append(marks.view(np.int64))
            if ids:
                yield pd.DataFrame({"set_id": np.concatenate(ids), "own": np.concatenate(alone), "mark": np.concatenate(found)})

    lists = bags.join(common, "set_id").select("set_id", "tokens", F.col("shared.token"), F.col("shared.n"))
    marks = settled(lists.mapInPandas(indexed, "set_id long, own long, mark long"))
    return find_links(bags, marks, SHARE)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links reach."""
    described = settled(_sets(docs))
    sets = settled(described.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")))
    return name_groups(described, sets, _links(docs, sets))


def keep_representatives(docs: DataFrame) -> DataFrame:
    """One row of each group, that of the smallest id, with its own columns.

    Every row counts by itself, whether it has an id, shares one or has none.
    Texts without words are in no group; of those with the same id one is kept.
    """
    rows = numbered(docs)
    groups = near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    alone = F.col("n_shingles") == 0
    firsts = (groups.join(rows.select("_row", "doc_id"), "_row")
              .groupBy(F.when(alone, F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.col("_row")))).alias("alone"),
                       F.when(~alone, F.col("component_id")).alias("group"))
              .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")).select("first._row"))
    return with_copies(rows, firsts.withColumn("_copies", F.lit(1))).select(docs.columns)
