"""Explicit difference rows: the shared primitive of every reconciliation.

A reconciliation sums ``target - parts`` per key and appends the result to the
parts under a label, so that parts plus differences add up to the target on
every key. Written as a signed union and one aggregation it needs a single
shuffle and no outer join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _no_null_key(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def difference_rows(target: DataFrame, parts: DataFrame, keys: Sequence[str],
                    amounts: Sequence[str]) -> DataFrame:
    """Per key without a null part: sum of target minus sum of parts, nulls as 0.

    A key present on one side only still gets a row; zero differences stay.
    Rows with a null key part never get a difference (they are left out of
    both sides).
    """
    keys = list(keys)

    def side(df: DataFrame, sign: int) -> DataFrame:
        cols = [F.col(a) if sign > 0 else -F.col(a) for a in amounts]
        return df.filter(_no_null_key(keys)).select(
            *keys, *[c.alias(a) for c, a in zip(cols, amounts)]
        )

    signed = side(target, 1).unionByName(side(parts, -1))
    types = {f.name: f.dataType for f in signed.schema.fields}
    return signed.groupBy(*keys).agg(
        *[F.coalesce(F.sum(a), F.lit(0).cast(types[a])).alias(a) for a in amounts]
    )


def no_null_key(keys: Sequence[str]):
    """Condition that none of ``keys`` is null."""
    return _no_null_key(keys)
