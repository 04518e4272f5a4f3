"""Group consolidation extracts: YTD normalization and monthly movements.

Extracts are YTD balances in EUR hundredths, one file per scope and month,
each line a ``unit/account/flow/partner/audit_id/dim_le/dim_nu`` key and an
amount. The consolidated scope is replaced in the monthly ledger by the bridge
scope, which holds what the consolidation adds to the sum of the individual
scopes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.functions.codes import hundredths, is_result_account, negates_sign
from finclose.functions.paths import file_name, first_token, is_local_currency_copy, month_folder
from finclose.operators.contributions import (
    fan_out, third_party_contributions, third_party_residual, ytd_movements,
)
from finclose.rules import Rules
from finclose.schema import GROUP_KEY, GROUP_MONTHLY_COLUMNS, GROUP_YTD_COLUMNS, MONEY

KEY_PARTS = ("unit", "account", "flow", "partner", "audit_id", "dim_le", "dim_nu")


def parse_extract_lines(extract_lines: DataFrame, rules: Rules) -> DataFrame:
    """Split every extract line into its key, signed EUR amount and file metadata,
    with ``reason`` set to the first rule that discards it (null when kept).

    Reasons: ``blank`` (no key), ``bad_key`` (not 7 parts), ``p8800000_f10``,
    ``balance_on_f99``, ``result_off_f99``, ``reported_third_party``. Kept lines
    are signed (liability, equity and result accounts negated) and result
    accounts move to the result flow. Empty or ``nan`` dims become ``-``.
    """
    parts = F.split(F.col("c0"), "/", -1)
    df = extract_lines.select(
        "source_file", "line_no", "c0", "c2",
        first_token(file_name(F.col("source_file"))).alias("scope"),
        month_folder(F.col("source_file")).alias("period"),
        is_local_currency_copy(F.col("source_file")).alias("lc"),
        F.size(parts).alias("_parts"),
        *[F.get(parts, i).alias(f"_{name}") for i, name in enumerate(KEY_PARTS)],
    )
    account, flow, partner = F.col("_account"), F.col("_flow"), F.col("_partner")
    reason = (
        F.when(F.col("c0").isNull(), F.lit("blank"))
        .when(F.col("_parts") != len(KEY_PARTS), F.lit("bad_key"))
        .when((account == rules.excluded_account) & (flow == rules.result_flow), F.lit("p8800000_f10"))
        .when(~is_result_account(account) & (flow == rules.closing_flow), F.lit("balance_on_f99"))
        .when(is_result_account(account) & (flow != rules.closing_flow), F.lit("result_off_f99"))
        .when(partner == rules.third_party, F.lit("reported_third_party"))
    )
    amount = hundredths(F.col("c2"))

    def dim(c):
        return F.when((c == "") | (c == "nan") | c.isNull(), F.lit("-")).otherwise(c)

    return df.select(
        "source_file", "line_no", "c0", "c2", "scope", "period", "lc",
        F.col("_unit").alias("unit"),
        account.alias("account"),
        F.when(is_result_account(account), F.lit(rules.result_flow)).otherwise(flow).alias("flow"),
        partner.alias("partner"),
        F.col("_audit_id").alias("audit_id"),
        dim(F.col("_dim_le")).alias("dim_le"),
        dim(F.col("_dim_nu")).alias("dim_nu"),
        F.when(negates_sign(account), -amount).otherwise(amount).cast(MONEY).alias("amount_eur"),
        reason.alias("reason"),
    )


def extract_rejections(extract_lines: DataFrame, rules: Rules) -> DataFrame:
    """Every extract line that normalization discards, with the first reason."""
    return parse_extract_lines(extract_lines, rules).filter(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "c0", "c2", "reason"
    )


def normalize_group_extracts(extract_lines: DataFrame, rules: Rules) -> DataFrame:
    """Signed YTD EUR balances per scope, month, LC flag and key.

    Named-partner lines are kept one per line; the totals of each key are
    replaced by a third-party row holding total minus named partners.
    """
    kept = parse_extract_lines(extract_lines, rules).filter(F.col("reason").isNull())
    keys = ["scope", "period", "lc", "unit", "account", "flow", "audit_id", "dim_le", "dim_nu"]
    rows = kept.select(*keys, "partner", "amount_eur")
    return third_party_residual(rows, keys, "partner", "amount_eur", rules.third_party).select(
        *GROUP_YTD_COLUMNS
    )


def extract_files(extract_lines: DataFrame) -> DataFrame:
    """One row per extract file: scope, period and LC flag."""
    return extract_lines.select(
        first_token(file_name(F.col("source_file"))).alias("scope"),
        month_folder(F.col("source_file")).alias("period"),
        is_local_currency_copy(F.col("source_file")).alias("lc"),
    ).distinct()


def missing_extract_months(extract_lines: DataFrame, scope_aliases: DataFrame) -> DataFrame:
    """Scope and month pairs without a group extract file (LC copies do not
    count), over the months from the first to the last extract file."""
    files = extract_files(extract_lines).filter(~F.col("lc")).select("scope", "period")
    first = files.agg(F.min("period")).scalar()
    last = files.agg(F.max("period")).scalar()
    expected = scope_aliases.select(
        "scope", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("period")
    )
    return expected.join(files, ["scope", "period"], "left_anti").select("scope", "period")


def delivered_scopes(extract_lines: DataFrame, scope_aliases: DataFrame) -> tuple[list[str], dt.date | None]:
    """The scopes that deliver extracts (LC copies do not count), and the latest
    month for which each of them has a file; no month without any file.

    Raises when one of these scopes lacks a file for a month up to that month: the
    monthly conversion would read the gap as a reversal of every balance. The
    check reads only file metadata: one row per scope and month.
    """
    listed = scope_aliases.select("scope").distinct()
    files = (extract_files(extract_lines).filter(~F.col("lc") & F.col("period").isNotNull())
             .join(listed, "scope", "left_semi").select("scope", "period").collect())
    by_period: dict[dt.date, set[str]] = {}
    for r in files:
        by_period.setdefault(r["period"], set()).add(r["scope"])
    scopes = sorted({r["scope"] for r in files})
    complete = [p for p, found in by_period.items() if len(found) == len(scopes)]
    if not complete:
        return scopes, None
    month, last, missing = min(by_period), max(complete), []
    while month <= last:
        missing += [f"{scope} {month:%Y-%m}" for scope in scopes if scope not in by_period.get(month, set())]
        month = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    if missing:
        raise ValueError("group extract files missing for: " + ", ".join(missing))
    return scopes, last


def group_monthly(extract_lines: DataFrame, scope_aliases: DataFrame, rules: Rules) -> DataFrame:
    """Monthly EUR movements per scope and key, with the bridge scope.

    YTD balances become movements (absent keys count 0, so vanished keys are
    reversed), and the consolidated scope is replaced by the bridge scope:
    consolidated minus the sum of the individual scopes, per key. Because every
    step is a signed sum, third-party residuals, monthly differences and the
    bridge are emitted as contributions and summed in one aggregation. Amounts
    are rounded half-even to cents and zeros dropped. Scopes that deliver no
    extracts are left out, as are scopes that ``scope_aliases`` doesn't list.
    """
    spark = extract_lines.sparkSession
    scopes, last = delivered_scopes(extract_lines, scope_aliases)
    if last is None:
        return spark.createDataFrame(
            [], "scope string, period date, unit string, account string, flow string, "
                "partner string, audit_id string, dim_le string, dim_nu string, "
                "amount_eur decimal(28,6)"
        )
    consolidated = [r["scope"] for r in scope_aliases.filter("is_consolidated").select("scope").distinct().collect()]

    kept = (
        parse_extract_lines(extract_lines, rules)
        .filter(F.col("reason").isNull() & ~F.col("lc") & (F.col("period") <= F.lit(last)) & F.col("scope").isin(scopes))
        .select("scope", "period", *GROUP_KEY, F.col("amount_eur").alias("amount"))
    )
    residual = third_party_contributions(kept, "partner", "amount", rules.third_party)
    movements = ytd_movements(residual, F.lit(last))
    scope = F.col("scope")
    bridged = fan_out(
        movements,
        [
            {"scope": scope, "amount": F.col("amount")},
            {"scope": F.lit(rules.bridge_scope),
             "amount": F.when(scope.isin(consolidated), F.col("amount")).otherwise(-F.col("amount"))},
        ],
        keep=[~scope.isin(consolidated), None],
    )
    summed = bridged.groupBy("scope", "period", *GROUP_KEY).agg(F.sum("amount").alias("amount"))
    return (
        summed.select(*GROUP_MONTHLY_COLUMNS[:-1], F.bround("amount", 2).cast(MONEY).alias("amount_eur"))
        .filter(F.col("amount_eur") != 0)
    )
