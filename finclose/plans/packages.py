"""Reporting packages: local-currency YTD balances per unit to monthly movements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.functions.codes import is_result_account, is_true, negates_sign, starts_with_any
from finclose.functions.paths import month_folder
from finclose.operators.contributions import third_party_contributions, ytd_movements
from finclose.rules import Rules
from finclose.schema import MONEY, PACKAGE_MONTHLY_COLUMNS

_MOVEMENT_KEY = ("unit", "account", "flow", "audit_id", "partner", "period")


def package_rejection_reason(rules: Rules):
    """The first package rule a row fails, or null when the row counts."""
    account, flow, unit = F.col("d_ac"), F.col("d_fl"), F.col("d_ru")
    analysis = None
    for c in rules.analysis_columns:
        term = F.col(c).isNotNull()
        analysis = term if analysis is None else analysis | term
    return (
        F.when(~is_true(starts_with_any(account, rules.account_classes)), F.lit("account"))
        .when(~is_true(flow.startswith("F")) | is_true(starts_with_any(flow, rules.dropped_flow_prefixes)),
              F.lit("flow"))
        .when(is_true(F.col("d_t1") == rules.third_party), F.lit("reported_third_party"))
        .when(analysis, F.lit("analysis"))
        .when((account == rules.excluded_account) & (flow == rules.result_flow), F.lit("p8800000_f10"))
        .when(~is_result_account(account) & (flow == rules.closing_flow), F.lit("balance_on_f99"))
        .when(is_result_account(account) & (flow != rules.closing_flow), F.lit("result_off_f99"))
        .when(~is_true(unit.startswith(rules.package_unit_prefix)), F.lit("unit"))
    )


def package_rejections(package_rows: DataFrame, rules: Rules) -> DataFrame:
    """Package rows the filters discard, with the first failing rule; repeated
    rows give repeated output rows."""
    return package_rows.select(
        "source_file", "line_no", "d_ru", "d_ac", "d_fl", "p_amount",
        package_rejection_reason(rules).alias("reason"),
    ).filter(F.col("reason").isNotNull())


def package_ytd(package_rows: DataFrame, rules: Rules) -> DataFrame:
    """Counting package rows as signed YTD rows of the file's month: P and R
    accounts negated, R accounts on the result flow, partner as given."""
    kept = package_rows.filter(package_rejection_reason(rules).isNull())
    account = F.col("d_ac")
    amount = F.col("p_amount").cast(MONEY)
    return kept.select(
        F.col("d_ru").alias("unit"),
        account.alias("account"),
        F.when(is_result_account(account), F.lit(rules.result_flow)).otherwise(F.col("d_fl")).alias("flow"),
        F.col("d_au").alias("audit_id"),
        F.col("d_t1").alias("partner"),
        month_folder(F.col("source_file")).alias("period"),
        F.when(negates_sign(account), -amount).otherwise(amount).alias("amount"),
    )


def package_movements(package_rows: DataFrame, rules: Rules) -> DataFrame:
    """Monthly local-currency movements per unit, account, flow, audit id and partner.

    Totals (no partner) become third-party residuals, and YTD becomes monthly
    within each fiscal year up to the last package month. All of it is one signed
    sum, so a single aggregation does it; dropping zeros in between would not
    change any sum.
    """
    last = package_rows.agg(F.max(month_folder(F.col("source_file")))).scalar()
    residual = third_party_contributions(package_ytd(package_rows, rules), "partner", "amount", rules.third_party)
    return ytd_movements(residual, last).groupBy(*_MOVEMENT_KEY).agg(F.sum("amount").alias("amount"))


def package_monthly(package_rows: DataFrame, scope_dimension: DataFrame, rules: Rules) -> DataFrame:
    """``package_movements`` with each distinct scope that the dimension gives the unit
    that month (default scope without one). Amounts are rounded half-even to cents
    and zeros dropped."""
    summed = package_movements(package_rows, rules)
    scopes = scope_dimension.select(
        F.col("unit").alias("_unit"), F.col("period").alias("_period"), F.col("scope").alias("_scope")
    ).distinct()
    joined = summed.join(
        scopes, (summed["unit"] == scopes["_unit"]) & (summed["period"] == scopes["_period"]), "left"
    )
    return (
        joined.select(
            *_MOVEMENT_KEY,
            F.coalesce(F.col("_scope"), F.lit(rules.default_scope)).alias("scope"),
            F.bround("amount", 2).cast(MONEY).alias("amount_lc"),
        )
        .filter(F.col("amount_lc") != 0)
        .select(*PACKAGE_MONTHLY_COLUMNS)
    )
