"""Whitening and clustering of embeddings against plain numpy versions, on vectors made up here."""

import hashlib

import numpy as np
import pytest

from orderlens.llm import clustering, whitening

SCHEMA = "vec_id long, embedding array<float>, x int, component string"  # two columns whose names clash
RNG = np.random.default_rng(5)


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], 1, "c") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def whole(vectors):
    return np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(np.int64)


UNUSABLE = [None, [None] * 64, [float("nan")] + [0.5] * 63, [float("-inf")] + [0.5] * 63]


@pytest.mark.parametrize("width", [3, 64, 90])
def test_whitened_components_match_an_eigendecomposition(spark, width):
    vectors = RNG.standard_normal((200, width)) * np.linspace(2, 1, width) - 0.3
    vectors[50:90] = vectors[0]  # a third of the rows are copies, which count once
    found = whitening.whiten(table(spark, [*vectors, *UNUSABLE]), components=4).toPandas().sort_values(["vec_id", "component"])
    x = whole(vectors)
    once = np.unique(x, axis=0)
    n, mean = len(once), once.sum(axis=0) / len(once)
    values, directions = np.linalg.eigh(np.cov((once - mean).T, bias=True))
    k = min(4, width)
    expected = ((x - mean) @ directions / np.sqrt(values))[:, ::-1][:, :k]
    white = found["whitened"].to_numpy().reshape(-1, k)
    assert len(white) == len(vectors)
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found["explained"].to_numpy()[:k], values[::-1][:k] / values.sum())
    assert found["deviation"].tolist() == np.repeat(((n * x - once.sum(axis=0)) ** 2).sum(axis=1), k).tolist()
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9


def test_vectors_that_hardly_vary(spark):
    line = [[1.0, 2.0, 3.0], [2.0, 4.0, 6.0], [1.0, 2.0, 3.0]]
    found = whitening.whiten(table(spark, line)).collect()
    assert sorted((r["vec_id"], r["component"], round(abs(r["whitened"]), 9)) for r in found) == [(0, 1, 1.0), (1, 1, 1.0), (2, 1, 1.0)]
    for same in ([[1.0, 2.0]] * 3, [[]], UNUSABLE, []):
        assert whitening.whiten(table(spark, same)).collect() == []


def test_deviations_beyond_a_long_are_null(spark):
    found = whitening.whiten(table(spark, [[2.0**25], [-2.0**25]])).collect()
    assert [r["deviation"] for r in found] == [None, None] and {abs(round(r["whitened"], 9)) for r in found} == {1.0}


def lloyd(x, ids, clusters, rounds):
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = x[order[:clusters]].copy()
    for done in range(rounds + 1):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for k in set(nearest.tolist()) if done < rounds else ():
            centroids[k] = x[nearest == k].sum(axis=0) // (nearest == k).sum()
    return nearest, distances.min(axis=1), centroids


def test_clusters_match_an_exhaustive_search(spark):
    vectors = RNG.standard_normal((300, 64)) + 2 * RNG.integers(0, 2, (300, 1))
    vectors[40:140] = vectors[3]  # copies: centroids may coincide, and ties go to the smaller number
    found = clustering.cluster_vectors(table(spark, [*vectors, *UNUSABLE, [1.0] * 63, []]), clusters=12, rounds=3).toPandas().sort_values("vec_id")
    nearest, distance, centroids = lloyd(whole(vectors), range(300), 12, 3)
    assert found["cluster"].tolist() == nearest.tolist() and found["distance"].tolist() == distance.tolist()
    assert set(found["inertia"]) == {distance.sum()}
    assert found["cluster_inertia"].tolist() == [distance[nearest == k].sum() for k in nearest]
    assert np.array_equal(np.array(found["centroid"].tolist()), centroids[nearest])


def test_fewer_vectors_than_clusters_and_none(spark):
    found = clustering.cluster_vectors(table(spark, [[1.0] * 64, [2.0] * 64])).collect()
    assert sorted(r["distance"] for r in found) == [0, 0] and len({r["cluster"] for r in found}) == 2
    assert clustering.cluster_vectors(table(spark, UNUSABLE)).collect() == []
