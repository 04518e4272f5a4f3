"""Currency lookups and the flow-rate comparison of group and local books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.operators.differences import difference_rows
from finclose.operators.rates import divide_by_rate, flow_rate
from finclose.rules import Rules
from finclose.schema import LOCAL_KEY


def with_currency(df: DataFrame, scope_dimension: DataFrame) -> DataFrame:
    """Replace any carried currency by the unit's currency that month from the
    scope dimension; a repeated key repeats the row, no match gives null."""
    dim = scope_dimension.select(
        F.col("unit").alias("_unit"), F.col("period").alias("_period"),
        F.col("currency").alias("_currency"),
    )
    base = df.drop("currency") if "currency" in df.columns else df
    joined = base.join(
        dim, (base["unit"] == dim["_unit"]) & (base["period"] == dim["_period"]), "left"
    )
    return joined.withColumnRenamed("_currency", "currency").drop("_unit", "_period")


def with_rates(df: DataFrame, rates: DataFrame, month: str = "period") -> DataFrame:
    """Attach the rate-table row of the row's currency and ``month``."""
    r = rates.select(
        F.col("currency").alias("_rcur"), F.col("period").alias("_rper"),
        "rate_close", "rate_avg", "rate_open",
    )
    joined = df.join(
        r, (df["currency"] == r["_rcur"]) & (df[month] == r["_rper"]), "left"
    )
    return joined.drop("_rcur", "_rper")


def group_in_local_currency(group_monthly: DataFrame, scope_dimension: DataFrame,
                            rates: DataFrame, rules: Rules) -> DataFrame:
    """Group EUR movements in the unit's currency at the rate the flow calls
    for, with their closing-rate value."""
    rated = with_rates(with_currency(group_monthly, scope_dimension), rates)
    fx = flow_rate(F.col("flow"), F.col("rate_open"), F.col("rate_avg"), rules)
    eur = F.col("amount_eur").cast("double")
    return rated.select(
        "scope", "period", "unit", "account", "flow", "partner", "audit_id", "dim_le", "dim_nu",
        "currency",
        fx.alias("fx"),
        "amount_eur",
        (eur * fx).alias("amount_lc"),
        (eur * F.col("rate_close")).alias("closing_lc"),
    )


def flow_rate_fx_ledger(group_monthly: DataFrame, local_ledger: DataFrame,
                        scope_dimension: DataFrame, rates: DataFrame, rules: Rules) -> DataFrame:
    """Local rows translated to EUR at their flow's rate, plus consolidation
    difference rows holding group minus local in both currencies per key."""
    keys = list(LOCAL_KEY) + ["currency"]
    fx = flow_rate(F.col("flow"), F.col("rate_open"), F.col("rate_avg"), rules)
    group = with_rates(with_currency(group_monthly, scope_dimension), rates).select(
        *keys,
        (F.col("amount_eur").cast("double") * fx).alias("amount_lc"),
        F.col("amount_eur").cast("double").alias("amount_eur"),
    )
    local = with_rates(with_currency(local_ledger, scope_dimension), rates).select(
        "source", *keys,
        fx.alias("fx"),
        F.col("amount_lc").cast("double").alias("amount_lc"),
    ).withColumn("amount_eur", divide_by_rate(F.col("amount_lc"), F.col("fx")))
    diffs = difference_rows(group, local, keys, ["amount_lc", "amount_eur"]).select(
        F.lit(rules.consolidation_difference).alias("source"), *keys,
        F.lit(None).cast("double").alias("fx"), "amount_lc", "amount_eur",
    )
    return local.unionByName(diffs)
