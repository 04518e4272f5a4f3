"""Whitening of embedding vectors: their principal components, each with variance one.

Vectors count as whole numbers, so that their sums and products add up exactly in any
order, on any number of tasks. The components come from the exact scatter matrix.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.llm.centroid_clusters import scaled, usable
from finclose.llm.exact_spectrum import BITS, spectrum

_LIMB = 40  # products travel as three numbers of this many bits, whose sums stay exact


@dataclass
class Whitening:
    """A fitted transformation of vectors with ``width`` entries: of ``count`` vectors with the
    given ``sums``, ``axes`` holds the components as columns, ``spread`` the roots of their
    scatter, and ``explained`` their shares of the total variance, falling."""
    width: int
    scale: float
    count: int
    sums: np.ndarray
    axes: np.ndarray
    spread: np.ndarray
    explained: list[float]

    def centred(self, points: np.ndarray) -> np.ndarray:
        """``count`` times each point's distance from the mean, exactly."""
        return self.count * points - self.sums

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points).astype(np.float64) @ self.axes / self.spread


def _points(column: pa.Array, scale: float) -> np.ndarray:
    return scaled(column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1), scale)


def _products(points: np.ndarray) -> np.ndarray:
    """Sums of the products of all pairs of columns, as Python integers."""
    largest = int(np.abs(points).max(initial=1))
    # In doubles products are exact up to 2**53, in 64-bit integers up to 2**63.
    kind, limit = (np.float64, 1 << 52) if largest < 1 << 20 else (np.int64, 1 << 62)
    total, step = np.zeros((points.shape[1],) * 2, object), limit // largest ** 2
    for at in range(0, len(points), step):
        some = points[at:at + step].astype(kind)
        total = total + (some.T @ some).astype(np.int64).astype(object)
    return total


def _sum_by_position(parts: DataFrame) -> list:
    """One array column summed up over all rows, position by position."""
    return [row[1] for row in sorted(parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col")).collect())]


def _of_width(vectors: DataFrame, vector: str, width: int, *others) -> DataFrame:
    return vectors.filter(usable(F.col(vector), width)).select(F.col(vector).alias("vector"), *others)


def fit_whitening(vectors: DataFrame, scale: float, most: int, vector: str = "embedding") -> Whitening:
    """The ``most`` strongest principal components of all vectors, each entry taken as the
    floor of ``scale`` times its value (and no larger than 2**27 in size).

    Vectors that are null, or hold a null or an entry that is not finite, don't count, nor do
    those of another length than most have. Directions without variance give no component,
    so that equal vectors, a single one or none have none. Other columns don't matter.
    """
    lengths = vectors.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("width")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0

    def add_up(batches):
        total = np.zeros((width + 1,) * 2, object)
        for batch in batches:
            points = _points(batch.column(0), scale) if len(batch) else np.zeros((0, width), np.int64)
            total = total + _products(np.insert(points, 0, 1, axis=1))  # the ones give the count and the sums
        limbs = [total & (1 << _LIMB) - 1, total >> _LIMB & (1 << _LIMB) - 1, total >> 2 * _LIMB]
        yield pa.RecordBatch.from_arrays([pa.array([np.stack(limbs).astype(np.int64).ravel()], pa.list_(pa.int64()))], ["part"])

    sums = _sum_by_position(_of_width(vectors, vector, width).mapInArrow(add_up, "part array<bigint>")) or [0] * 3 * (width + 1) ** 2
    low, middle, high = np.array(sums, object).reshape(3, width + 1, width + 1)
    moments = low + middle * (1 << _LIMB) + high * (1 << 2 * _LIMB)
    count, sums = moments[0, 0], moments[0, 1:]
    scatter = count * moments[1:, 1:] - np.outer(sums, sums)  # count squared times the covariance
    roots, axes = spectrum(vectors.sparkSession, scatter, most)
    trace = int(sum(scatter.diagonal()))
    return Whitening(width, scale, count, sums.astype(np.int64), axes, np.sqrt([root / (1 << BITS) for root in roots]),
                     [root / (trace << BITS) for root in roots])


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For each vector that counts: ``key``, ``whitened`` (its place along each component, in
    standard deviations), and ``deviation``, the exact squared distance from the mean times
    the squared count."""
    def transform(batches):
        for batch in batches:
            points = _points(batch.column(0), fitted.scale) if len(batch) else np.zeros((0, fitted.width), np.int64)
            whitened, centred = fitted(points), fitted.centred(points)
            if int(np.abs(centred).max(initial=0)) ** 2 * fitted.width >= 1 << 63:
                centred = centred.astype(object)
            offsets = np.arange(len(points) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch.column(1), pa.ListArray.from_arrays(offsets, whitened.ravel()),
                pa.array([Decimal(int(d)) for d in (centred * centred).sum(axis=1)], pa.decimal128(38, 0))], ["key", "whitened", "deviation"])

    kind = vectors.schema[key].dataType.simpleString()
    return _of_width(vectors, vector, fitted.width, F.col(key).alias("key")).mapInArrow(
        transform, f"key {kind}, whitened array<double>, deviation decimal(38,0)").withColumnRenamed("key", key)


def identity_error(vectors: DataFrame, fitted: Whitening, vector: str = "embedding") -> float:
    """The largest difference between the whitened vectors' covariance, taken from all of
    them, and the identity."""
    size = len(fitted.explained)

    def add_up(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                whitened = fitted(_points(batch.column(0), fitted.scale))
                total += whitened.T @ whitened
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["part"])

    if not size:
        return 0.0
    sums = _sum_by_position(_of_width(vectors, vector, fitted.width).mapInArrow(add_up, "part array<double>"))
    return float(np.abs(np.reshape(sums, (size, size)) / fitted.count - np.eye(size)).max())
