"""Exact removal of repeated passages: suffix arrays over shards of the corpus.

A byte is removed when it lies in a string of `WIDTH` bytes that also starts
somewhere else, in the same or another document. One suffix array over a large
corpus fits no machine, so windows are dealt first: each window of `WIDTH` bytes
belongs to its anchor, the run of `GRAM` bytes with the smallest hash inside it.
Equal windows have equal anchors at the same place, so only windows whose anchor
occurs twice can repeat. Neighbouring windows with one anchor form a piece.

Pieces that occur twice as a whole repeat entirely; no text is moved for them.
Different pieces with the same anchor meet in one shard, where a suffix array,
built by induced sorting, and the common prefixes of neighbours show which
windows repeat. An anchor with more than `CROWD` different pieces would make a
shard grow with the corpus: its pieces are cut into blocks of windows instead,
which are counted by hash and cut further only where they agree in part.

NULL counts as an empty text, texts are read as UTF-8 bytes, and matches never
cross documents. Rows must have different ids; rows without an id are kept whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.suffix_array import repeated_windows
from orderlens.llm.text import settled
from orderlens.llm.word_hash import mixed

WIDTH = 400
GRAM = 192
CROWD = 500
#: Windows of crowded anchors are compared in blocks of so many, then in smaller ones.
STEPS = (36, 6, 1)
SHARD_BYTES = 2_000_000
CHUNK = 1 << 22
STEP, JOIN = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))


def run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each run of `length` bytes, built from runs half as long."""
    out, done, power = None, 0, BYTE_HASHES[data]
    size = 1
    while size <= length:
        if length & size:
            out = power if out is None else out[:len(out) - size] * JOIN + power[done:done + len(out) - size]
            done += size
        power = power[:-size] * np.uint64(STEP ** size % 2**64) + power[size:] if len(power) > size else power[:0]
        size *= 2
    return mixed(out)


def window_minima(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest value of each run of `span` values."""
    n = len(values) - span + 1
    padded = np.full(-(-len(values) // span) * span, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, span)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[span - 1:span - 1 + n])


def pieces_of(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window and number of windows of each piece."""
    found = []
    for at in range(0, len(data) - WIDTH + 1, CHUNK):
        hashes = run_hashes(data[at:at + CHUNK + WIDTH - 1], GRAM)
        # The upper bits choose the anchor, the lower ones hold its place.
        ranked = (hashes & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (window_minima(ranked, WIDTH - GRAM + 1) & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
        windows = np.diff(np.append(starts, len(anchors)))
        # The hashes of all runs inside a piece, added up, stand for its content.
        total = np.concatenate([[np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)])
        content = mixed(total[starts + windows + WIDTH - GRAM] - total[starts] + windows.astype(np.uint64))
        found.append((hashes[anchors[starts]].view(np.int64), content.view(np.int64), starts + at, windows))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def text_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)


def _pieces(docs: DataFrame) -> DataFrame:
    """doc_id, anchor, content (hash of the piece), start and windows."""
    names = ["doc_id", "anchor", "content", "start", "windows"]

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                parts = pieces_of(text_bytes(text))
                rows.append((np.full(len(parts[0]), doc_id), *parts))
            if rows:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*rows, strict=True)), strict=True)))

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInPandas(
        listed, ", ".join(f"{name} long" for name in names))


def _piece_texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted pieces, read from their documents."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, pieces in zip(batch["text"], batch["pieces"], strict=True):
                data = text_bytes(text).tobytes()
                rows += [(p["anchor"], p["content"], p["crowded"], data[p["start"]:p["start"] + p["windows"] + WIDTH - 1]) for p in pieces]
            yield pd.DataFrame(rows, columns=["anchor", "content", "crowded", "piece"])

    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "crowded", "start", "windows")).alias("pieces"))
    return docs.select("doc_id", "text").join(by_doc, "doc_id").select("text", "pieces").mapInPandas(
        cut, "anchor long, content long, crowded boolean, piece binary")


def _ranges(flags: np.ndarray) -> np.ndarray:
    """First and one past the last of each run of true flags."""
    return np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))).reshape(-1, 2)


def search_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """The repeated windows of each piece of a shard, as ranges."""
    found = [(content, a, b) for content, flags in zip(shard["content"], repeated_windows(list(shard["piece"]), WIDTH), strict=True)
             for a, b in _ranges(flags)]
    return pd.DataFrame(found, columns=["content", "first", "last"], dtype="int64")


def _with_slots(crowded: DataFrame) -> DataFrame:
    """Pieces with the slot of their first window. Slots count from the first
    window that can hold the anchor, so equal windows have equal slots."""
    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = [WIDTH - GRAM - int(np.argmax(run_hashes(np.frombuffer(piece, np.uint8), GRAM).view(np.int64) == anchor))
                     for anchor, piece in zip(batch["anchor"], batch["piece"], strict=True)]
            yield batch[["content", "piece"]].assign(first=0, slot=slots)

    return crowded.select("anchor", "content", "piece").mapInPandas(placed, "content long, piece binary, first long, slot long")


def _cut_at_slots(parts: DataFrame, step: int) -> DataFrame:
    """Parts cut into blocks of `step` slots.

    `whole` stands for all bytes of a part and `core` for those that each window
    of its block holds: parts with different cores have no window in common.
    """
    low = F.greatest("slot", F.col("block") * step)
    windows = F.least(F.col("slot") + F.length("piece") - WIDTH + 1, (F.col("block") + 1) * step) - low
    blocks = F.sequence(F.floor(F.col("slot") / step), F.floor((F.col("slot") + F.length("piece") - WIDTH) / step))
    cut = (parts.withColumn("block", F.explode(blocks)).withColumn("low", low).withColumn("windows", windows)
           .select("content", (F.col("first") + F.col("low") - F.col("slot")).alias("first"), F.col("low").alias("slot"), "windows", "block",
                   F.expr(f"substring(piece, int(low - slot + 1), int(windows + {WIDTH - 1}))").alias("piece")))
    core = F.expr(f"substring(piece, int((block + 1) * {step} - slot), {WIDTH - step + 1})")
    return cut.select("content", "first", "slot", "windows", "piece", F.xxhash64("block", core).alias("core"), F.xxhash64("piece").alias("whole"))


def _search_crowds(texts: DataFrame) -> DataFrame:
    """The repeated windows of pieces with a very common anchor.

    Parts that occur twice as a whole repeat entirely. One of each kind is cut
    further where another kind has the same core, down to single windows.
    """
    parts, found = settled(_with_slots(texts.where("crowded"))), []
    for step in STEPS:
        cut = _cut_at_slots(parts, step)
        kinds = settled(cut.groupBy("core", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("content", "first", "slot", "piece")).alias("one")))
        found.append(cut.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"])
                     .select("content", "first", (F.col("first") + F.col("windows")).alias("last")))
        if step > 1:
            shared = kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("core")
            parts = settled(kinds.join(settled(shared), "core").select("one.*"))
    return reduce(DataFrame.unionByName, found)


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """doc_id and ranges (start, end) of the bytes in repeated windows."""
    pieces = settled(_pieces(docs))
    anchors = settled(pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
                      .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("contested")))
    candidates = settled(pieces.join(anchors, "anchor"))
    distinct = settled(candidates.groupBy("anchor", "content", "contested").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "start", "windows")).alias("one")))
    crowds = settled(distinct.where("contested").groupBy("anchor").agg((F.count(F.lit(1)) > CROWD).alias("crowded")))
    wanted = distinct.where("contested").join(crowds, "anchor").select("anchor", "content", "crowded", "one.*")
    texts = settled(_piece_texts(docs, wanted))
    total = texts.agg(F.coalesce(F.sum(F.length("piece")), F.lit(0))).first()[0]
    shards = max(docs.sparkSession.sparkContext.defaultParallelism, -(-total // SHARD_BYTES))
    arrays = (texts.where("NOT crowded").groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"))
              .applyInPandas(lambda shard: search_shard(shard), "content long, first long, last long"))
    partial = arrays.unionByName(_search_crowds(texts))
    whole = distinct.where("n > 1").select("content", F.lit(0).cast("long").alias("first"), F.col("one.windows").alias("last"))
    found = settled(partial.join(whole.select("content"), "content", "left_anti").unionByName(whole)
                    .groupBy("content").agg(F.collect_list(F.struct("first", "last")).alias("found")))
    return (candidates.join(found, "content").select("doc_id", "start", F.explode("found").alias("f"))
            .groupBy("doc_id").agg(F.collect_list(F.struct((F.col("start") + F.col("f.first")).alias("start"),
                                                           (F.col("start") + F.col("f.last") + WIDTH - 1).alias("end"))).alias("ranges")))


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(batch["doc_id"], batch["text"], batch["ranges"], strict=True):
                data = text_bytes(text)
                depth = np.zeros(len(data) + 1, np.int64)
                if ranges is not None:
                    np.add.at(depth, [r["start"] for r in ranges], 1)
                    np.add.at(depth, [r["end"] for r in ranges], -1)
                gone = np.cumsum(depth[:-1]) > 0
                rows.append((doc_id, len(data), int(gone.sum()), len(_ranges(gone)), data[~gone].tobytes()))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
            yield out.assign(doc_id=out["doc_id"].astype("Int64"))

    return docs.select("doc_id", "text").join(settled(repeated_ranges(docs)), "doc_id", "left").mapInPandas(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
