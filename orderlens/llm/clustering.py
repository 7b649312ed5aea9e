"""Clusters of embeddings around centroids, by a progressive search in the Walsh-Hadamard domain.

Vectors and centroids are transformed once with the 64 x 64 matrix of Walsh
functions, from few to many sign changes. The transform is exact in whole numbers
and multiplies every squared distance by 64. Squared differences are added up from
coarse to fine coefficients; a partial sum can only grow, so a centroid whose sum
exceeds the full distance to another one is out. The rest get all 64 coefficients.

Only vectors with exactly 64 components, all of them finite, take part; their
components must lie within 65,536 of zero, so that the sums fit 64 bits. With fewer
vectors than clusters each starts a cluster of its own; without any there are no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import written
from orderlens.llm.vectors import packed, total, whole_vectors

WIDTH = 64
#: Where the groups of coefficients end, from coarse to fine.
STAGES = (8, 16, 32, WIDTH)


def walsh_functions() -> np.ndarray:
    """The Walsh functions as columns, by their number of sign changes."""
    functions = np.ones((1, 1), np.int64)
    while len(functions) < WIDTH:
        functions = np.block([[functions, functions], [functions, -functions]])
    return functions[:, np.argsort((np.diff(functions, axis=0) != 0).sum(axis=0))]


WALSH = walsh_functions()


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, the first of equally near ones, and 64 times the squared distance."""
    start = STAGES[0]
    sums = np.stack([((points[:, :start] - c[:start]) ** 2).sum(axis=1) for c in centres], axis=1)
    bound = ((points - centres[sums.argmin(axis=1)]) ** 2).sum(axis=1)
    point, centre = np.nonzero(sums <= bound[:, None])
    sums = sums[point, centre]
    for end in STAGES[1:]:
        sums += ((points[point, start:end] - centres[centre, start:end]) ** 2).sum(axis=1)
        left = sums <= bound[point]
        point, centre, sums, start = point[left], centre[left], sums[left], end
    order = np.lexsort((centre, sums, point))
    first = order[np.unique(point[order], return_index=True)[1]]
    return centre[first], sums[first]


def cluster_vectors(table: DataFrame, clusters: int = 40, rounds: int = 5, seed: str = "2") -> DataFrame:
    """vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid of every vector.

    The first centroids are the vectors whose hashes of seed and id are smallest.
    In each round every vector goes to its nearest centroid, which then moves to
    the rounded-down mean of its vectors; centroids without vectors stay.
    """
    spark = table.sparkSession
    vectors = whole_vectors(table).where(F.size("x") == WIDTH)
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(by_hash, "x").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid array<long>")
    centroids = np.array([row["x"] for row in first], np.int64)
    blocks = packed(vectors, lambda x: x @ WALSH)

    for _ in range(rounds):
        centres = centroids @ WALSH

        def sums(points: np.ndarray, centres: np.ndarray = centres) -> np.ndarray:
            cluster, _ = nearest(points, centres)
            return np.array([[*points[cluster == k].sum(axis=0), (cluster == k).sum()] for k in range(len(centres))])

        moved = total(blocks, WIDTH, sums)
        filled = moved[:, -1] > 0
        # The transform's own transpose undoes it, but for a factor of 64.
        centroids[filled] = moved[filled, :-1] @ WALSH.T // WIDTH // moved[filled, -1:]

    centres = centroids @ WALSH

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, kind, data in zip(*(batch.column(c) for c in ("ids", "kind", "data")), strict=True):
                points = np.frombuffer(data.as_py(), kind.as_py()).reshape(-1, WIDTH).astype(np.int64)
                cluster, distance = nearest(points, centres)
                yield pa.RecordBatch.from_pydict({"vec_id": ids.values, "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance // WIDTH)})

    found = written(blocks.select("ids", "kind", "data").mapInArrow(assigned, schema))
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = [(k, value, sum(inertia.values()), centroids[k].tolist()) for k, value in inertia.items()]
    return found.join(spark.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid array<long>"), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
