"""Clusters of embedding vectors around centroids, exact, with few distances computed.

Each vector keeps its distance to every centroid and the round in which that was measured.
A centroid has moved since then by the norm of its total displacement, which the history
of centroids gives. That is at most the sum of its moves, and often far less. So a distance
now lies within the old one plus and minus that displacement. Only centroids that may be as
near as the vector's own are measured again, and the rest can't have come nearest.

Vectors travel in blocks. A round reads a table of blocks and writes the next one, with each
block's sums, so that the driver sees one row of sums and the centroids.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.llm.tables import stored

LARGEST = 1 << 27  # squared distances of larger components would leave 64 bits
_EXACT_IN_DOUBLE = 1 << 21
_SLACK = 1e-6  # more than rounding takes from a distance kept in 32 bits
_BLOCK = ("ids array<bigint>, points binary, width int, cluster binary, distance binary, measured binary, round binary, "
          "sums array<bigint>, sizes array<bigint>, inertia array<bigint>, evaluated bigint")


@dataclass
class Clustering:
    """``members`` has a row for each vector: its id, ``cluster`` and ``distance`` (squared).
    ``inertia`` sums up the distances of each cluster. ``evaluated`` counts the distances computed."""
    members: DataFrame
    centroids: np.ndarray
    inertia: list[int]
    evaluated: int


def usable(vector: Column, components: int) -> Column:
    """Whether a vector has exactly that many components, none null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == components) & finite, F.lit(False))


def scaled(values: np.ndarray, scale: float) -> np.ndarray:
    """Components as integers: the floor of ``scale`` times each, at most ``LARGEST`` in size."""
    return np.clip(np.floor(values.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int64)


def _squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", difference, difference)


def _all_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centroids, as exact integers."""
    small = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT_IN_DOUBLE
    a, b = (x.astype(np.float64 if small else np.int64) for x in (points, centroids))
    return (_squared(a)[:, None] - 2 * (a @ b.T) + _squared(b)).astype(np.int64)


def _nearest(points, centroids, moved, cluster, measured, round_of, now):
    """The nearest centroid of each point and the squared distance, for points whose
    distances ``measured`` come from the rounds ``round_of``; both are brought up to date."""
    rows = np.arange(len(points))
    since = moved[round_of, np.arange(len(centroids))]
    least = measured * (1 - _SLACK) - since
    most = measured[rows, cluster] * (1 + _SLACK) + since[rows, cluster]
    doubtful = least <= most[:, None]
    doubtful[rows, cluster] = True  # the own distance is part of the result
    row, column = np.nonzero(doubtful)
    exact = np.full(measured.shape, np.iinfo(np.int64).max)
    for at in range(0, len(row), 50_000):
        i, j = row[at:at + 50_000], column[at:at + 50_000]
        exact[i, j] = _squared(points[i] - centroids[j])
    measured[row, column], round_of[row, column] = np.sqrt(exact[row, column]), now
    cluster = exact.argmin(axis=1)  # the first of equals
    return cluster, exact[rows, cluster], len(row)


def _packed(ids, points, cluster, distance, measured, round_of, centroids, evaluated) -> pa.RecordBatch:
    """One block with its sums for each cluster."""
    count = len(centroids)
    sums = np.zeros((count, points.shape[1]), np.int64)
    np.add.at(sums, cluster, points)
    inertia = np.zeros(count, np.int64)
    np.add.at(inertia, cluster, distance)
    kind = np.min_scalar_type(-1 - np.abs(points).max(initial=0))
    values = {
        "ids": pa.ListArray.from_arrays([0, len(ids)], ids), "points": points.astype(kind).tobytes(), "width": kind.itemsize,
        "cluster": cluster.astype(np.int32).tobytes(), "distance": distance.tobytes(), "measured": measured.tobytes(), "round": round_of.tobytes(),
        "sums": sums.ravel(), "sizes": np.bincount(cluster, minlength=count), "inertia": inertia, "evaluated": evaluated}
    types = {"width": pa.int32(), "evaluated": pa.int64(), **dict.fromkeys(("sums", "sizes", "inertia"), pa.list_(pa.int64()))}
    return pa.RecordBatch.from_arrays([v if name == "ids" else pa.array([v], types.get(name, pa.binary())) for name, v in values.items()], list(values))


def _first_round(vectors: DataFrame, centroids: np.ndarray, scale: float) -> DataFrame:
    """Blocks of the vectors (id, vector) with all distances to the first centroids."""
    def measure(batches):
        for batch in batches:
            if len(batch):
                points = scaled(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1), scale)
                exact = _all_distances(points, centroids)
                cluster = exact.argmin(axis=1)
                yield _packed(batch.column(0), points, cluster, exact.min(axis=1), np.sqrt(exact).astype(np.float32),
                              np.zeros(exact.shape, np.uint16), centroids, exact.size)

    return vectors.mapInArrow(measure, _BLOCK)


def _next_round(blocks: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """Blocks with the nearest of the last centroids in ``history``."""
    centroids, now = history[-1], len(history) - 1
    moved = np.array([np.sqrt(_squared((centroids - earlier).astype(np.float64))) for earlier in history]) * (1 + _SLACK)

    def measure(batches):
        for batch in batches:
            for at in range(len(batch)):
                ids = batch.column("ids")[at].values
                field = lambda name, kind: np.frombuffer(batch.column(name)[at].as_py(), kind)
                points = field("points", f"i{batch.column('width')[at]}").reshape(len(ids), -1).astype(np.int64)
                measured, round_of = (field(*f).reshape(len(ids), -1).copy() for f in (("measured", np.float32), ("round", np.uint16)))
                cluster, distance, evaluated = _nearest(points, centroids, moved, field("cluster", np.int32), measured, round_of, now)
                yield _packed(ids, points, cluster, distance, measured, round_of, centroids, evaluated)

    return blocks.select("ids", "points", "width", "cluster", "measured", "round").mapInArrow(measure, _BLOCK)


def _totals(blocks: DataFrame, name: str, size: int) -> np.ndarray:
    """The array column ``name`` summed up over all blocks, position by position."""
    sums = dict(blocks.select(F.posexplode(name)).groupBy("pos").agg(F.sum("col")).collect())
    return np.array([sums.get(i, 0) for i in range(size)], np.int64)


def _members(blocks: DataFrame, key: str) -> DataFrame:
    def rows(batches):
        for batch in batches:
            for at in range(len(batch)):
                cluster, distance = (pa.array(np.frombuffer(batch.column(name)[at].as_py(), kind))
                                     for name, kind in (("cluster", np.int32), ("distance", np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("ids")[at].values, cluster, distance], ["id", "cluster", "distance"])

    return blocks.select("ids", "cluster", "distance").mapInArrow(rows, "id bigint, cluster int, distance bigint").withColumnRenamed("id", key)


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, components: int, scale: float, seed: int = 1,
                    key: str = "vec_id", vector: str = "embedding") -> Clustering:
    """Deals all usable vectors to ``clusters`` centroids in ``rounds`` rounds of assigning each
    to the nearest (of equals, the first) and moving centroids to the floor of the mean.

    Vectors count with the floor of ``scale`` times each component; larger ones than ``LARGEST``
    count as that. Vectors that are null, have another number of components, or hold a null or
    one that is not finite are left out. The centroids start from the vectors with the smallest
    SHA-256 of ``seed:key``; with fewer vectors there are fewer centroids, and none give no rows. An
    empty cluster keeps its centroid. Repeated keys and vectors stay, and other columns don't matter.
    """
    kept = vectors.filter(usable(F.col(vector), components)).select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "vector").limit(clusters).collect()
    history = [scaled(np.array([row["vector"] for row in first], np.float64).reshape(-1, components), scale)]
    if not first:
        return Clustering(kept.select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), history[0], [], 0)
    blocks, evaluated = stored(_first_round(kept, history[0], scale), "vector_blocks"), 0
    for _ in range(rounds):
        evaluated += blocks.agg(F.sum("evaluated")).first()[0]
        sizes = _totals(blocks, "sizes", len(first))[:, None]
        sums = _totals(blocks, "sums", history[0].size).reshape(history[0].shape)
        history.append(np.where(sizes > 0, sums // np.maximum(sizes, 1), history[-1]))
        blocks = stored(_next_round(blocks, history), "vector_blocks")
    evaluated += blocks.agg(F.sum("evaluated")).first()[0]
    return Clustering(_members(blocks, key), history[-1], _totals(blocks, "inertia", len(first)).tolist(), evaluated)
