"""Audits of the close's stage tables: nulls, control totals and gaps in the
dimensions the revaluation relies on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.functions.codes import is_true, month_range
from finclose.functions.paths import is_local_currency_copy, month_folder
from finclose.operators.rates import month_rate
from finclose.operators.summary import null_counts
from finclose.plans.fx_ledger import with_currency
from finclose.plans.journal import parse_journal
from finclose.rules import Rules
from finclose.schema import MONEY_SUM

AUDITED_KEYS = ["unit", "account", "flow", "audit_id", "partner", "scope", "period", "currency"]


def null_audit(group_monthly: DataFrame, local_ledger: DataFrame, scope_dimension: DataFrame,
               rates: DataFrame) -> DataFrame:
    """Null counts per key column of the revaluation inputs after the currency
    lookup, plus the rate each local row will use; all should be zero."""
    group = with_currency(group_monthly, scope_dimension)
    local = with_currency(local_ledger, scope_dimension)
    # At most one rate per currency and month, so the lookup cannot repeat rows.
    available = rates.groupBy("currency", "period").agg(
        F.max("rate_close").alias("_close"), F.max("rate_avg").alias("_avg")
    ).withColumnRenamed("currency", "_rcur").withColumnRenamed("period", "_rper")
    rated = local.join(
        F.broadcast(available),
        (local["currency"] == available["_rcur"]) & (local["period"] == available["_rper"]),
        "left",
    ).withColumn("fx", month_rate(F.col("account"), F.col("_avg"), F.col("_close")))
    return null_counts(group, AUDITED_KEYS, "group").unionByName(
        null_counts(rated, AUDITED_KEYS + ["fx"], "local")
    )


def calendar_gaps(extract_lines: DataFrame, package_rows: DataFrame, journal_lines: DataFrame,
                  rules: Rules) -> DataFrame:
    """Months that a ledger's source does not cover, over the months from the first
    to the last that any of the three covers; without this, an empty month reads as
    zero movement. ``covered_by`` counts the other ledgers that have the month.

    Group extracts and packages cover their folder's month (local-currency copies
    do not count), the journal its posting months outside the opening files.
    """
    folder = month_folder(F.col("source_file")).alias("period")
    sources = {
        "group": extract_lines.filter(~is_true(is_local_currency_copy(F.col("source_file")))).select(folder),
        "package": package_rows.select(folder),
        "journal": parse_journal(journal_lines, rules).filter(~is_true(F.col("opening"))).select(
            F.trunc("posting_date", "month").alias("period")),
    }
    months = None
    for ledger, periods in sources.items():
        part = periods.distinct().select(F.lit(ledger).alias("ledger"), "period")
        months = part if months is None else months.unionByName(part)
    covered = months.filter(F.col("period").isNotNull()).groupBy("period").agg(F.collect_set("ledger").alias("have"))
    calendar = covered.agg(F.min("period").alias("first"), F.max("period").alias("last")).select(
        F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("period"))
    have = F.coalesce("have", F.array().cast("array<string>"))
    return calendar.join(covered, "period", "left").select(
        F.explode(F.array_except(F.array(*map(F.lit, sources)), have)).alias("ledger"),
        "period", F.size(have).alias("covered_by"))


def control_totals(group_monthly: DataFrame, package_monthly: DataFrame,
                   local_ledger: DataFrame) -> DataFrame:
    """Balance and row count per stage, scope and month."""
    def stage(df: DataFrame, name: str, amount: str) -> DataFrame:
        return df.groupBy("scope", "period").agg(
            F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM).alias("amount"),
            F.count(F.lit(1)).cast("long").alias("rows"),
        ).select(F.lit(name).alias("stage"), "scope", "period", "amount", "rows")

    return (
        stage(group_monthly, "group_monthly", "amount_eur")
        .unionByName(stage(package_monthly, "package_monthly", "amount_lc"))
        .unionByName(stage(local_ledger, "local_ledger", "amount_lc"))
    )


def units_without_currency(group_monthly: DataFrame, local_ledger: DataFrame,
                           scope_dimension: DataFrame) -> DataFrame:
    """Units and months of the ledgers without a currency in the scope dimension."""
    counts = (
        group_monthly.select("unit", "period", F.lit(1).alias("_g"), F.lit(0).alias("_l"))
        .unionByName(local_ledger.select("unit", "period", F.lit(0).alias("_g"), F.lit(1).alias("_l")))
        .groupBy("unit", "period")
        .agg(F.sum("_g").cast("long").alias("group_rows"), F.sum("_l").cast("long").alias("local_rows"))
    )
    known = scope_dimension.filter(F.col("currency").isNotNull()).select("unit", "period").distinct()
    return counts.join(known, ["unit", "period"], "left_anti")


def missing_fx_rates(local_ledger: DataFrame, scope_dimension: DataFrame, rates: DataFrame,
                     first_period: dt.date) -> DataFrame:
    """Currency months the local ledger needs and the actual rates lack, with the
    number of local rows booked in that currency and month."""
    last = local_ledger.agg(F.max("period")).scalar()
    booked = (
        with_currency(local_ledger.select("unit", "period"), scope_dimension)
        .filter(F.col("currency").isNotNull())
        .groupBy("currency", "period")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"))
    )
    months = booked.select("currency").distinct().select(
        "currency",
        F.explode(month_range(F.lit(first_period), last)).alias("period"),
    )
    usable = rates.filter(F.col("rate_close").isNotNull() & F.col("rate_avg").isNotNull()).select(
        "currency", "period"
    )
    gaps = months.join(usable, ["currency", "period"], "left_anti")
    return gaps.join(booked, ["currency", "period"], "left").select(
        "currency", "period", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )
