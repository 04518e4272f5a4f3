"""Clusters and whitening of vectors against plain, exact computations."""

import hashlib

import numpy as np

from finclose.llm.centroid_clusters import cluster_vectors
from finclose.llm.exact_spectrum import BITS, characteristic_polynomial, spectrum
from finclose.llm.jobs import embedding_clusters, whitened_embeddings
from finclose.llm.whitening import fit_whitening, identity_error, whiten

SCHEMA = "vec_id bigint, embedding array<float>, cluster string, id string"


def plain_clusters(rows, clusters, rounds, scale):
    """Every distance in every round, in whole numbers."""
    rows = sorted(rows, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    points = [[int(np.floor(scale * float(np.float32(x)))) for x in vector] for _, vector in rows]
    centroids = points[:clusters]

    def assign():
        found = []
        for p in points:
            found.append(min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centroids)))
        return found

    for _ in range(rounds):
        found = assign()
        for j in range(len(centroids)):
            members = [p for p, (_, cluster) in zip(points, found) if cluster == j]
            if members:
                centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    return {(key, cluster, distance) for (key, _), (distance, cluster) in zip(rows, assign())}, centroids


def test_embedding_clusters(spark, odd):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
            if r.embedding and len(r.embedding) == 64 and all(x is not None and np.isfinite(x) for x in r.embedding)]
    expected, centroids = plain_clusters(rows, 16, 3, 64)
    got = embedding_clusters(spark, odd).collect()
    assert len(got) == len(rows) and {(r.vec_id, r.cluster, r.distance) for r in got} == expected
    for r in got:
        assert r.cluster_inertia == sum(o.distance for o in got if o.cluster == r.cluster)
        assert r.inertia == sum(o.distance for o in got)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_clusters_over_many_rounds(spark):
    """Vectors around five places, with ties, in eight rounds: the bounds decide most cases."""
    draw = np.random.default_rng(4)
    points = draw.integers(-40, 40, (5, 3))[draw.integers(0, 5, 3000)] + draw.integers(-3, 4, (3000, 3))
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    found = cluster_vectors(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA), 12, 8, 3, 1.0)
    expected, centroids = plain_clusters(rows, 12, 8, 1)
    assert {tuple(r) for r in found.members.collect()} == expected
    assert found.centroids.tolist() == centroids
    assert found.evaluated < 0.5 * 9 * 12 * len(rows)


def test_clusters_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0]), (5, [None, 1.0]), (6, [nan, 1.0]), (7, [1.0, -inf]), (None, [-3e38, 3e38])]
    docs = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    found = cluster_vectors(docs, 16, 2, 2, 64)
    assert sorted((str(r.vec_id), r.distance) for r in found.members.collect()) == [("1", 0), ("1", 0), ("None", 0)]
    assert cluster_vectors(docs.limit(0), 16, 2, 2, 64).members.collect() == []


def test_whitened_embeddings(spark, odd):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
            if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding)}
    x = np.floor(64 * np.array(list(rows.values()), np.float64)).astype(np.int64) + 1_000_000
    n, centred = len(x), len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    got = np.zeros((32, n))
    at, explained = {key: i for i, key in enumerate(rows)}, {}
    found = whitened_embeddings(spark, odd).collect()
    assert len(found) == 32 * n
    for r in found:
        assert r.n == n and r.deviation == sum(int(v) ** 2 for v in centred[at[r.vec_id]]) and r.identity_error < 1e-9
        got[r.component - 1, at[r.vec_id]], explained[r.component] = r.whitened, r.explained
    for k in range(32):
        expected = centred / n @ axes[:, -1 - k] / np.sqrt(values[-1 - k])
        assert np.abs(got[k] * np.sign(got[k] @ expected) - expected).max() < 1e-6
        assert np.isclose(explained[k + 1], values[-1 - k] / values.sum(), rtol=1e-9)


def test_spectrum_of_known_matrices(spark):
    """Repeated, missing and close eigenvalues."""
    assert characteristic_polynomial(spark, np.diag([2, 3, 3, 0]).astype(object)) == [1, -8, 21, -18, 0]
    roots, axes = spectrum(spark, np.diag([5, 7, 5, 0, 5]).astype(object), 3)
    assert [root >> BITS for root in roots] == [7, 5, 5]
    assert np.allclose(axes.T @ axes, np.eye(3)) and np.allclose(axes[[1, 3]], [[1, 0, 0], [0, 0, 0]])
    big = 10 ** 15
    roots, axes = spectrum(spark, np.array([[big, 1], [1, big]], object), 2)
    assert [root >> BITS for root in roots] == [big + 1, big - 1]
    assert np.allclose(np.abs(axes), 0.5 ** 0.5) and abs(axes[0] @ axes[1]) < 1e-15


def test_whitening_of_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, None), (3, []), (4, [1.0]), (5, [None, 1.0]), (6, [nan, 1.0]), (None, [3.0, 4.0])]
    docs = spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)
    fitted = fit_whitening(docs, 1, 32)
    assert (fitted.count, fitted.explained) == (3, [1.0]) and identity_error(docs, fitted) < 1e-12
    got = sorted((str(r.vec_id), int(r.deviation), round(abs(r.whitened[0]), 6)) for r in whiten(docs, fitted).collect())
    assert got == [("1", 8, 0.707107), ("1", 8, 0.707107), ("None", 32, 1.414214)]
    for few in (docs.filter("vec_id = 1"), docs.limit(0)):
        fitted = fit_whitening(few, 1, 32)
        assert fitted.explained == [] and identity_error(few, fitted) == 0
        assert [r.whitened for r in whiten(few, fitted).collect()] == [[]] * few.count()
    huge = spark.createDataFrame([(i, [3e38, float(i)], "", "") for i in range(3)], SCHEMA)
    assert fit_whitening(huge, 64, 32).explained == [1.0]
