"""Signed contributions: the linear core of the close.

Monthly movements, third-party residuals and bridge scopes are all sums of
signed copies of input rows. Emitting the copies with ``fan_out`` and summing
them once lets a whole chain of such steps run as a single aggregation, which
Spark pre-aggregates on the map side before its one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEEP = "__keep"


def fan_out(df: DataFrame, variants: Sequence[dict[str, Column]],
            keep: Sequence[Column | None] | None = None) -> DataFrame:
    """Emit one copy of every row per variant, with the variant's columns replaced.

    Every variant must override the same columns. ``keep[i]``, when given, is a
    condition a row must meet for copy ``i`` to be emitted.
    """
    names = list(variants[0])
    for variant in variants:
        if list(variant) != names:
            raise ValueError("every variant must override the same columns in the same order")
    keep = list(keep) if keep is not None else [None] * len(variants)
    structs = [
        F.struct(*[variant[n].alias(n) for n in names],
                 (F.lit(True) if cond is None else F.coalesce(cond, F.lit(False))).alias(_KEEP))
        for variant, cond in zip(variants, keep)
    ]
    others = [c for c in df.columns if c not in names]
    return (
        df.select(*others, F.inline(F.array(*structs)))
        .filter(F.col(_KEEP))
        .drop(_KEEP)
    )


def ytd_movements(df: DataFrame, last: Column, period: str = "period",
                  amount: str = "amount") -> DataFrame:
    """Turn year-to-date rows into movement contributions.

    A YTD balance counts positively in its own month and negatively in the next
    month of the same fiscal year, unless that month is after ``last``. Summed
    by key and month this is YTD(m) - YTD(m-1), with January starting from 0 and
    an absent key counting 0, so a key that disappears is reversed.
    """
    nxt = F.add_months(F.col(period), 1)
    return fan_out(
        df,
        [
            {period: F.col(period), amount: F.col(amount)},
            {period: nxt, amount: -F.col(amount)},
        ],
        keep=[None, (F.year(nxt) == F.year(F.col(period))) & (nxt <= last)],
    )


def third_party_contributions(df: DataFrame, partner: str, amount: str,
                              third_party: str) -> DataFrame:
    """Replace totals by third-party residuals, as contributions.

    A row with an empty or null partner is a total and counts for the third
    party; a named-partner row counts for its partner and against the third
    party. Summed by key, the third party holds total minus named partners.
    """
    is_total = F.col(partner).isNull() | (F.col(partner) == "")
    return fan_out(
        df,
        [
            {partner: F.when(is_total, F.lit(third_party)).otherwise(F.col(partner)),
             amount: F.col(amount)},
            {partner: F.lit(third_party), amount: -F.col(amount)},
        ],
        keep=[None, ~is_total],
    )


def third_party_residual(df: DataFrame, keys: Sequence[str], partner: str, amount: str,
                         third_party: str) -> DataFrame:
    """Named-partner rows as they are, plus one third-party row per key.

    The third-party row holds the sum of total rows (empty or null partner)
    minus the named-partner rows of the key, and is emitted for every key that
    has any row, zero or not.
    """
    is_total = F.col(partner).isNull() | (F.col(partner) == "")
    named = df.filter(~is_total)
    residual = (
        df.groupBy(*keys)
        .agg(F.coalesce(
            F.sum(F.when(is_total, F.col(amount)).otherwise(-F.col(amount))),
            F.lit(0).cast(df.schema[amount].dataType),
        ).alias(amount))
        .withColumn(partner, F.lit(third_party))
    )
    return named.unionByName(residual.select(*named.columns))
