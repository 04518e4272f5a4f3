"""Period summaries, threshold breaches, null audits and control totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def period_grid(df: DataFrame, index: Sequence[Column], names: Sequence[str],
                amount: str = "amount_eur", threshold: float = 10.0) -> DataFrame:
    """Sum ``amount`` per index value and period, on a full grid of periods.

    Every index value gets a row for every period present among the rows of
    ``df``, 0 where it has none. ``breach`` is true on all rows of an index value
    with some period at or above ``threshold`` in absolute value. Null index
    values form groups of their own.

    The period list is a scalar subquery (it is bounded by the number of
    months), so no cross join and no driver round trip is needed; each index
    value carries at most one entry per month.
    """
    names = list(names)
    rows = df.filter(F.col("period").isNotNull()).select(
        *[c.alias(n) for c, n in zip(index, names)], "period", F.col(amount).alias("_a")
    )
    periods = rows.agg(F.array_sort(F.collect_set("period"))).scalar()
    sums = rows.groupBy(*names, "period").agg(F.coalesce(F.sum("_a"), F.lit(0.0)).alias("_a"))
    per_index = sums.groupBy(*names).agg(
        F.map_from_entries(F.collect_list(F.struct("period", "_a"))).alias("_by_period"),
        F.max(F.abs("_a")).alias("_peak"),
    )
    return per_index.select(
        *names, F.explode(periods).alias("period"), "_by_period", "_peak"
    ).select(
        *names,
        "period",
        F.coalesce(F.try_element_at("_by_period", F.col("period")), F.lit(0.0)).cast("double").alias(amount),
        (F.col("_peak") >= F.lit(threshold)).alias("breach"),
    )


def null_counts(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """One row per column of ``df``: how many of its values are null, and the row
    count; empty text is not null."""
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(columns)
    ])
    return agg.select(
        F.lit(label).alias("input"), F.inline(entries), F.col("_rows").alias("rows")
    ).select("input", "column", F.col("nulls").cast("long"), F.col("rows").cast("long"))
