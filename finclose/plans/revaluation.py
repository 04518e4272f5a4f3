"""The revalued EUR ledger, its cumulative views and its compact forms.

For a local amount L of month p, a rate r(m) of month m (average for result
and unmapped accounts, closing otherwise) and e(m) = L / r(m), 0 without a
rate, the ledger books:

* the local row in p at r(p) (``Original``);
* in each later month m of the fiscal year up to the last month, the change
  e(m) - e(m-1) of its EUR value (``Revaluation``);
* per key and month, a consolidation difference: the group movement minus the
  EUR value of the rows booked in that month minus the revaluations booked in
  it (``Original``).

These closed forms replace the month-by-month cumulative snapshots: local
amounts are summed at the grain of each output first and only then exploded
over the months that follow, so the plan size does not depend on the number
of months and no snapshot is materialized.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.functions.codes import fiscal_year_end, month_range
from finclose.operators.differences import no_null_key
from finclose.operators.rates import divide_by_rate, month_rate
from finclose.plans.fx_ledger import with_currency
from finclose.rules import Rules
from finclose.schema import LITE_KEY, MONEY, MONEY_SUM, REVALUATION_KEY, REVALUED_COLUMNS

DIFF_KEY = list(REVALUATION_KEY)
LOCAL_GRAIN = ["source", "document_number", "gl_account", "line_text"]
ACCOUNT_GRAIN = ["unit", "account", "flow", "audit_id", "partner", "scope", "currency", "source"]
# Local rows that a task sums up in memory.
ROWS_PER_TASK = 250_000


def _rate_at(df: DataFrame, rates: DataFrame, month: Column, name: str) -> DataFrame:
    """Attach the month rate (by account class) of the row's currency in ``month``."""
    r = rates.select(
        F.col("currency").alias(f"_{name}_cur"), F.col("period").alias(f"_{name}_per"),
        F.col("rate_close").alias(f"_{name}_close"), F.col("rate_avg").alias(f"_{name}_avg"),
    )
    keyed = df.withColumn(f"_{name}_month", month)
    joined = keyed.join(
        r, (keyed["currency"] == r[f"_{name}_cur"]) & (keyed[f"_{name}_month"] == r[f"_{name}_per"]),
        "left",
    )
    return joined.withColumn(
        name, month_rate(F.col("account"), F.col(f"_{name}_avg"), F.col(f"_{name}_close"))
    ).drop(f"_{name}_cur", f"_{name}_per", f"_{name}_close", f"_{name}_avg", f"_{name}_month")


def _eur(amount: Column, rate: Column) -> Column:
    """e(m): the EUR value at a rate, 0 without one."""
    return F.coalesce(divide_by_rate(amount, rate), F.lit(0.0))


def inverse_rates(rates: DataFrame) -> DataFrame:
    """Per currency and month, the sum of 1/rate over its rate rows (closing and
    average), skipping null and zero rates.

    A month's EUR value of a local amount L is then L times this sum: L / r(m)
    for one rate, 0 without a usable one, and the sum over every row when a
    month has repeated rates, as a snapshot joined to the rates would count.
    """
    def inv(c):
        return F.sum(F.when(F.col(c) != 0, F.lit(1.0) / F.col(c)))

    return rates.groupBy("currency", "period").agg(
        inv("rate_close").alias("inv_close"), inv("rate_avg").alias("inv_avg")
    )


def _inverse_at(df: DataFrame, inverses: DataFrame, month: Column, name: str) -> DataFrame:
    """Attach the summed inverse month rate (by account class) of ``month``."""
    r = inverses.select(
        F.col("currency").alias(f"_{name}_cur"), F.col("period").alias(f"_{name}_per"),
        F.col("inv_close").alias(f"_{name}_close"), F.col("inv_avg").alias(f"_{name}_avg"),
    )
    keyed = df.withColumn(f"_{name}_month", month)
    joined = keyed.join(
        F.broadcast(r),
        (keyed["currency"] == r[f"_{name}_cur"]) & (keyed[f"_{name}_month"] == r[f"_{name}_per"]),
        "left",
    )
    return joined.withColumn(
        name, F.coalesce(month_rate(F.col("account"), F.col(f"_{name}_avg"), F.col(f"_{name}_close")),
                         F.lit(0.0))
    ).drop(f"_{name}_cur", f"_{name}_per", f"_{name}_close", f"_{name}_avg", f"_{name}_month")


def local_rows(local_ledger: DataFrame, scope_dimension: DataFrame, last) -> DataFrame:
    """Local ledger rows up to ``last`` with the unit's currency; local rows
    carry no group dims, so those are ``-``."""
    return (
        with_currency(local_ledger, scope_dimension)
        .filter(F.col("period") <= last)
        .withColumn("dim_le", F.lit("-"))
        .withColumn("dim_nu", F.lit("-"))
    )


def group_rows(group_monthly: DataFrame, scope_dimension: DataFrame, last) -> DataFrame:
    """Group movements up to ``last`` with the unit's currency; null dims are ``-``."""
    return (
        with_currency(group_monthly, scope_dimension)
        .filter(F.col("period") <= last)
        .withColumn("dim_le", F.coalesce(F.col("dim_le"), F.lit("-")))
        .withColumn("dim_nu", F.coalesce(F.col("dim_nu"), F.lit("-")))
    )


def _null(name: str, type_: str) -> Column:
    return F.lit(None).cast(type_).alias(name)


def _by_account(local: DataFrame, rows: int) -> DataFrame:
    """All rows of an account in one task, which can then sum them up at any finer grain
    without a further shuffle. The number of tasks follows the number of rows, so that
    the sums of a task fit its memory however large the ledger is."""
    return local.repartition(max(local.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TASK), *ACCOUNT_GRAIN)


def revalued_ledger(*args, **options) -> DataFrame:
    """The revalued EUR ledger: all of its ``ledger_parts``."""
    originals, revaluations, differences = ledger_parts(*args, **options)
    return originals.unionByName(revaluations).unionByName(differences)


def revalued_ledger_lite(*args, **options) -> DataFrame:
    """``ledger_lite`` of the revalued ledger with the same arguments, summed up while it is built.

    The parts differ in source or entry kind, so none of them shares a key with another."""
    originals, revaluations, differences = map(ledger_lite, ledger_parts(*args, by_account=True, **options))
    return originals.unionByName(revaluations).unionByName(differences)


def ledger_parts(local_ledger: DataFrame, group_monthly: DataFrame, scope_dimension: DataFrame,
                 rates: DataFrame, rules: Rules, last: Column | dt.date | None = None,
                 booked_month: dt.date | None = None, by_account: bool = False) -> list[DataFrame]:
    """The revalued EUR ledger up to ``last`` (default: the last local month): local rows,
    their revaluations, and consolidation differences.

    With ``booked_month`` only the rows booked in that month are built, and
    only the local rows of its fiscal year up to it are read; with ``last``
    equal to that month these are the rows any later run books there.
    Immaterial and null EUR amounts are dropped at the end, blank profit
    centers become the unit's default one, and placeholder G/L accounts take
    the group account. ``by_account`` brings all local rows of an account together,
    for sums of them.
    """
    rows = local_ledger.count()
    if last is None:
        last = local_ledger.agg(F.max("period")).scalar()
    last = F.lit(last) if isinstance(last, dt.date) else last
    local = local_rows(local_ledger, scope_dimension, last)
    group = group_rows(group_monthly, scope_dimension, last)
    if booked_month is not None:
        c = F.lit(booked_month)
        local = local.filter((F.col("period") <= c) & (F.year("period") == F.year(c)))
        group = group.filter(F.col("period") == c)
    end = F.least(last, fiscal_year_end(F.col("period")))

    # (1) Local rows at the rate of their own month.
    originals = local if booked_month is None else local.filter(F.col("period") == F.lit(booked_month))
    originals = _rate_at(_by_account(originals, rows) if by_account else originals, rates, F.col("period"), "fx").select(
        "source", F.lit(rules.original).alias("entry_kind"), *REVALUATION_KEY, "period",
        F.col("period").alias("origin_period"), "gl_account", "profit_center", "document_number",
        "line_text", "conso_pct", F.col("amount_lc").cast(MONEY).alias("amount_lc"), "fx",
        divide_by_rate(F.col("amount_lc"), F.col("fx")).alias("amount_eur"),
    )

    # (2) Revaluation of earlier rows, per key and document detail.
    detail = _by_account(local, rows).groupBy(*REVALUATION_KEY, *LOCAL_GRAIN, "period").agg(
        F.sum("amount_lc").alias("_l")
    )
    if booked_month is None:
        months = F.explode(month_range(F.add_months(F.col("period"), 1), end))
    else:
        months = F.explode(month_range(F.greatest(F.add_months(F.col("period"), 1), F.lit(booked_month)),
                                       F.least(end, F.lit(booked_month))))
    inverses = inverse_rates(rates)
    shifted = detail.select("*", months.alias("_m"))
    shifted = _inverse_at(shifted, inverses, F.col("_m"), "_inv_m")
    shifted = _inverse_at(shifted, inverses, F.add_months(F.col("_m"), -1), "_inv_prev")
    revaluations = shifted.select(
        "source", F.lit(rules.revaluation).alias("entry_kind"), *REVALUATION_KEY,
        F.col("_m").alias("period"), F.col("period").alias("origin_period"), "gl_account",
        _null("profit_center", "string"), "document_number", "line_text", _null("conso_pct", "double"),
        _null("amount_lc", MONEY.simpleString()), _null("fx", "double"),
        (F.coalesce(F.col("_l").cast("double"), F.lit(0.0))
         * (F.col("_inv_m") - F.col("_inv_prev"))).alias("amount_eur"),
    )

    # (3) Consolidation differences per key and month. By telescoping, the
    # rows booked in m from an origin p sum to e_p(m) at m = p and to
    # e_p(m) - e_p(m-1) later, so the local side is exploded at key grain.
    by_key = local.filter(no_null_key(DIFF_KEY)).groupBy(*DIFF_KEY, "period").agg(
        F.sum("amount_lc").alias("_l")
    )
    if booked_month is None:
        booked = F.explode(month_range(F.col("period"), end))
    else:
        booked = F.explode(month_range(F.lit(booked_month), F.least(end, F.lit(booked_month))))
    local_side = by_key.select("*", booked.alias("_m"))
    local_side = _inverse_at(local_side, inverses, F.col("_m"), "_inv_m")
    local_side = _inverse_at(local_side, inverses, F.add_months(F.col("_m"), -1), "_inv_prev")
    earlier = F.when(F.col("_m") > F.col("period"), F.col("_inv_prev")).otherwise(F.lit(0.0))
    local_side = local_side.select(
        *DIFF_KEY, F.col("_m").alias("period"),
        (F.coalesce(F.col("_l").cast("double"), F.lit(0.0)) * (earlier - F.col("_inv_m"))).alias("_eur"),
    )
    group_side = group.filter(no_null_key(DIFF_KEY)).select(
        *DIFF_KEY, "period", F.col("amount_eur").cast("double").alias("_eur")
    )
    differences = (
        group_side.unionByName(local_side)
        .groupBy(*DIFF_KEY, "period")
        .agg(F.sum("_eur").alias("amount_eur"))
        .select(
            F.lit(rules.consolidation_difference).alias("source"), F.lit(rules.original).alias("entry_kind"),
            *REVALUATION_KEY, "period", F.col("period").alias("origin_period"),
            _null("gl_account", "string"), _null("profit_center", "string"),
            _null("document_number", "string"), _null("line_text", "string"),
            _null("conso_pct", "double"), _null("amount_lc", MONEY.simpleString()), _null("fx", "double"),
            "amount_eur",
        )
    )

    return [_published(part, rules) for part in (originals, revaluations, differences)]


def _published(part: DataFrame, rules: Rules) -> DataFrame:
    """Material rows with their default profit center and G/L account."""
    pc, gl = F.col("profit_center"), F.col("gl_account")
    return (
        part.filter(F.col("amount_eur").isNotNull() & (F.abs("amount_eur") > F.lit(rules.materiality)))
        .withColumn("profit_center",
                    F.when((pc == "") | (pc == "-"), F.concat(F.col("unit"), F.lit("0000"))).otherwise(pc))
        .withColumn("gl_account", F.when((gl == "-") | (gl == "0"), F.col("account")).otherwise(gl))
        .select(*REVALUED_COLUMNS)
    )


def ledger_lite(revalued: DataFrame) -> DataFrame:
    """The revalued ledger summed to the sixteen reporting keys, without
    document detail; null keys form their own groups and sums of only nulls
    are 0."""
    return revalued.groupBy(*LITE_KEY).agg(
        F.coalesce(F.sum("amount_lc"), F.lit(0)).cast(MONEY_SUM).alias("amount_lc"),
        F.coalesce(F.sum("amount_eur"), F.lit(0.0)).alias("amount_eur"),
    )


def profit_center_list(revalued: DataFrame) -> DataFrame:
    """Distinct unit and profit center pairs of the revalued ledger."""
    return revalued.select("unit", "profit_center").distinct()


def revaluation_by_currency(revalued: DataFrame, rules: Rules) -> DataFrame:
    """Revaluation booked per currency, scope and month, with its row count."""
    return (
        revalued.filter(F.col("entry_kind") == rules.revaluation)
        .groupBy("currency", "scope", "period")
        .agg(F.sum("amount_eur").alias("amount_eur"), F.count(F.lit(1)).cast("long").alias("rows"))
    )


def ledger_ytd_balances(lite: DataFrame) -> DataFrame:
    """YTD EUR balance per scope, unit, account, flow, partner and month.

    Each month's sum counts in every later month of its fiscal year up to the
    last ledger month, so every group has a row from its first month with rows
    in a year on, zero balances included.
    """
    keys = ["scope", "unit", "account", "flow", "partner"]
    last = lite.agg(F.max("period")).scalar()
    monthly = lite.groupBy(*keys, "period").agg(F.sum("amount_eur").alias("_a"))
    spread = monthly.select(
        *keys, F.explode(month_range(F.col("period"), F.least(last, fiscal_year_end(F.col("period")))))
        .alias("_m"), "_a",
    )
    return spread.groupBy(*keys, F.col("_m").alias("period")).agg(
        F.coalesce(F.sum("_a"), F.lit(0.0)).alias("ytd_eur")
    )


def cumulative_translation(local_ledger: DataFrame, scope_dimension: DataFrame,
                           rates: DataFrame) -> DataFrame:
    """The local ledger as of each month: every row of the fiscal year so far
    at that month's rate (average for result and unmapped accounts, closing
    otherwise)."""
    last = local_ledger.agg(F.max("period")).scalar()
    local = with_currency(local_ledger, scope_dimension)
    spread = local.select(
        "*", F.explode(month_range(F.col("period"), F.least(last, fiscal_year_end(F.col("period")))))
        .alias("as_of")
    )
    rated = _rate_at(spread, rates, F.col("as_of"), "fx")
    return rated.select(
        "as_of", "period", "source", "unit", "account", "flow", "audit_id", "partner", "scope",
        "currency", "gl_account", "document_number", F.col("amount_lc").cast(MONEY).alias("amount_lc"), "fx",
        divide_by_rate(F.col("amount_lc"), F.col("fx")).alias("amount_eur"),
    )


def cumulative_reconciliation(local_ledger: DataFrame, group_monthly: DataFrame,
                              scope_dimension: DataFrame, rates: DataFrame, rules: Rules) -> DataFrame:
    """Per as-of month: the cumulative translation plus consolidation
    differences holding the group movement minus the translated local amounts
    of each key and month.

    The difference side sums local amounts per key and month before it spreads
    them over the as-of months, instead of re-summing the translated rows.
    """
    translated = cumulative_translation(local_ledger, scope_dimension, rates).select(
        "as_of", "source", "unit", "account", "flow", "audit_id", "partner", "scope", "period",
        "currency", F.lit("-").alias("dim_le"), F.lit("-").alias("dim_nu"), "amount_eur",
    )
    keys = ["unit", "account", "flow", "audit_id", "partner", "scope", "period", "currency",
            "dim_le", "dim_nu"]
    last = local_ledger.agg(F.max("period")).scalar()
    end = F.least(last, fiscal_year_end(F.col("period")))
    local = local_rows(local_ledger, scope_dimension, last).filter(no_null_key(keys))
    local_side = local.groupBy(*keys).agg(F.sum("amount_lc").alias("_l")).select(
        *keys, "_l", F.explode(month_range(F.col("period"), end)).alias("as_of")
    )
    local_side = _rate_at(local_side, rates, F.col("as_of"), "_r").select(
        "as_of", *keys, (-_eur(F.col("_l"), F.col("_r"))).alias("amount_eur")
    )
    group = group_rows(group_monthly, scope_dimension, last).filter(no_null_key(keys))
    group_side = group.select(
        *keys, F.col("amount_eur").cast("double").alias("amount_eur"),
        F.explode(month_range(F.col("period"), end)).alias("as_of"),
    ).select("as_of", *keys, "amount_eur")
    diffs = (
        group_side.unionByName(local_side)
        .groupBy("as_of", *keys)
        .agg(F.coalesce(F.sum("amount_eur"), F.lit(0.0)).alias("amount_eur"))
        .select("as_of", F.lit(rules.consolidation_difference).alias("source"), *keys, "amount_eur")
    )
    return translated.unionByName(diffs.select(*translated.columns))
