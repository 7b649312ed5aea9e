"""Near-duplicate documents by min-max hashing.

A document's set holds the hashes of its runs of `SHINGLE` words. Each random
permutation of the hash values gives two values of a signature, the smallest and
the largest shingle under it: sets agree in either with a probability equal to
their Jaccard similarity, so half as many permutations do. `BANDS` groups of
`ROWS` such values are the marks of a set. Sets with a mark in common are then
compared in full; they link when the intersection is at least `SHARE` percent of
the union, and groups are what links connect.

Two sets at exactly `SHARE` percent have no mark in common with a probability of
3 in 100 million, and more similar ones even less often.

NULL texts and texts without words have an empty set and link with nothing; a
text of fewer than `SHINGLE` words is one shingle. A row without a doc_id can
join a group; if no row of its group has one, the group's id is NULL. Rows that
share a doc_id are judged each by its own text. Equality of shingles is equality
of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.set_links import find_links, name_groups, set_id
from orderlens.llm.text import settled
from orderlens.llm.word_hash import gram_hashes, word_hashes

SHINGLE = 4
SHARE = 80
BANDS, ROWS = 44, 5
#: A permutation of the 64-bit numbers is a multiplication by an odd one.
PERMUTATIONS = np.random.default_rng(2013).integers(0, 2**63, BANDS * ROWS // 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Shingles of a long text that are permuted at a time.
PIECE = 4096


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = word_hashes(text)
    return np.unique(gram_hashes(words, max(1, min(SHINGLE, len(words)))))


def marks_of(tokens: np.ndarray) -> np.ndarray:
    """One hash per band of the set's smallest and largest permuted shingles."""
    if not len(tokens):
        return np.zeros(0, np.uint64)
    least, most = PERMUTATIONS * tokens[0], PERMUTATIONS * tokens[0]
    for start in range(0, len(tokens), PIECE):
        moved = tokens[start:start + PIECE] * PERMUTATIONS[:, None]
        least, most = np.minimum(least, moved.min(axis=1)), np.maximum(most, moved.max(axis=1))
    bands = np.concatenate([least, most]).reshape(BANDS, ROWS)
    return gram_hashes(bands.T, ROWS)[0] + np.arange(BANDS, dtype=np.uint64)


def _described(docs: DataFrame) -> DataFrame:
    """doc_id, set_id, n_shingles and marks of every row."""
    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "set_id": [set_id(s) for s in sets], "n_shingles": [len(s) for s in sets],
                                "marks": [marks_of(s).view(np.int64) for s in sets]})

    return docs.select("doc_id", "text").mapInPandas(described, "doc_id long, set_id long, n_shingles long, marks array<long>")


def _bags(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """set_id and sorted tokens of the texts that stand for the given sets."""
    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {set_id(s): np.sort(s.view(np.int64)) for s in map(shingles, batch["text"]) if len(s)}
            yield pd.DataFrame({"set_id": list(found), "tokens": list(found.values())})

    wanted = sets.select(F.col("doc_id").alias("of")).distinct()
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("of")), "left_semi")
    return texts.mapInPandas(full, "set_id long, tokens array<long>").dropDuplicates(["set_id"])


def min_max_groups(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links reach."""
    described = settled(_described(docs))
    sets = settled(described.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles")))
    marks = described.select("set_id", F.explode("marks").alias("mark"))
    shared = settled(marks.groupBy("mark").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most").select("mark"))
    candidates = settled(marks.join(shared, "mark").distinct())

    bags = settled(_bags(docs, sets.join(candidates.select("set_id").distinct(), "set_id", "left_semi")))
    own = (bags.select("set_id", F.explode("tokens").alias("token"))
           .groupBy("token").agg(F.min("set_id").alias("set_id"), F.count(F.lit(1)).alias("n")).where("n = 1")
           .groupBy("set_id").agg(F.count(F.lit(1)).alias("own")))
    # A linked set holds at least SHARE percent of the tokens, so no more than the rest can be a set's own.
    possible = settled(bags.select("set_id", F.size("tokens").alias("n")).join(own, "set_id", "left")
                       .select("set_id", "n", F.coalesce("own", F.lit(0)).alias("own"))
                       .where(100 * F.col("own") <= (100 - SHARE) * F.col("n")).select("set_id", "own"))
    return name_groups(described, sets, find_links(bags, candidates.join(possible, "set_id"), SHARE))
