"""Embedding vectors as whole numbers, packed into blocks that passes over the data can add up.

A component c becomes floor(256 * c), so that sums and distances are exact. Rows
whose vector is NULL or holds NULL, NaN or infinite components are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderlens.llm.text import written

SCALE = 256


def whole_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """vec_id and x, the vector as longs, of every row with a finite vector."""
    finite = F.forall(column, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return table.where(finite).select("vec_id", F.transform(column, lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def matrix(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """One row per list, short ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(sizes), sizes.max(initial=0) if width is None else width), np.int64)
    filled[np.arange(filled.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return filled


def packed(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray] = np.asarray) -> DataFrame:
    """The vectors as a stored table of blocks: n, width, kind and data, and ids where there is a vec_id.

    `change` is applied to each block. Numbers take two bytes each where they fit.
    """
    named = "vec_id" in vectors.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = change(matrix(batch.column("x")))
                kind = "<i2" if abs(x).max(initial=0) < 2**15 else "<i8"
                block = {"n": [len(x)], "width": [x.shape[1]], "kind": [kind], "data": [x.astype(kind).tobytes()]}
                if named:
                    block["ids"] = pa.array([batch.column("vec_id").to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_pydict(block)

    return written(vectors.mapInArrow(pack, "n long, width long, kind string, data binary" + ", ids array<long>" * named))


def unpacked(block: Row, width: int) -> np.ndarray:
    """A block's vectors as longs, filled up to `width` components."""
    x = np.frombuffer(block["data"], block["kind"]).reshape(block["n"], block["width"]).astype(np.int64)
    return np.pad(x, ((0, 0), (0, width - block["width"])))


def total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `part(x)` over all blocks, added up on the executors in two levels."""
    return blocks.select("n", "width", "kind", "data").rdd.treeAggregate(
        0, lambda done, block: done + part(unpacked(block, width)), lambda a, b: a + b)
