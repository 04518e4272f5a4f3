"""Dimension lookups: broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a derived dimension is shipped to every executor.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    Nothing is cached: a dimension is small enough to be built anew for each
    lookup, and a session that runs several closes always reads the files as they
    are. A larger dimension is left to a shuffled join, which adaptive execution
    may still turn into a broadcast from runtime sizes.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


@contextmanager
def broadcast_while_used(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> Iterator[DataFrame]:
    """``bounded_broadcast`` for the actions run inside the ``with`` block; the
    cached rows are released when it ends, so repeated calls (one per stream
    batch, say) do not pile up cached tables."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield F.broadcast(cached) if cached.count() <= max_rows else df
    finally:
        cached.unpersist()
