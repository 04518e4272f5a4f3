"""Accounting checks of the close, read from the lite ledger.

Summary checks sum EUR per index value and month on a full grid of months and
flag every index value that reaches the threshold in some month; sign checks
list the lite rows with the wrong sign. No check stops the close.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.functions.codes import joined_text
from finclose.operators.dimensions import bounded_broadcast
from finclose.operators.summary import period_grid
from finclose.rules import Rules
from finclose.session import cut_lineage


def period_summary(lite: DataFrame, index: list[str] | None = None,
                   row_filter: Column | None = None, threshold: float | None = None) -> DataFrame:
    """EUR per index value (index columns joined by ``|``, nulls as empty text)
    and period, with every period present among the filtered rows."""
    index = index or ["unit"]
    rows = lite if row_filter is None else lite.filter(row_filter)
    grid = period_grid(rows, [joined_text([F.col(c) for c in index])], ["index_value"],
                       threshold=threshold if threshold is not None else 0.0)
    return grid.select("index_value", "period", "amount_eur", "breach")


def period_breaches(lite: DataFrame, index: list[str] | None = None,
                    row_filter: Column | None = None, threshold: float = 10.0) -> DataFrame:
    """Period summary rows of index values with some month at or above the
    threshold, shown with all their months."""
    return period_summary(lite, index, row_filter, threshold).filter("breach").select(
        "index_value", "period", "amount_eur"
    )


def _summary(lite: DataFrame, column: str, rows: DataFrame | None, rules: Rules) -> DataFrame:
    rows = lite if rows is None else rows
    return period_grid(rows, [F.col(column)], [column], threshold=rules.breach_threshold)


def check_trial_balance(lite: DataFrame, rules: Rules) -> DataFrame:
    """Every unit's EUR ledger should net to zero in each month."""
    return _summary(lite, "unit", None, rules)


def check_result_accounts(lite: DataFrame, rules: Rules) -> DataFrame:
    """Five-character result total accounts should net to zero in each month."""
    return _summary(lite, "account", lite.filter(F.col("account").rlike(r"^R.{4}$")), rules)


def check_balance_accounts(lite: DataFrame, rules: Rules) -> DataFrame:
    """Five-character asset and liability total accounts, each on its own."""
    return _summary(lite, "account", lite.filter(F.col("account").rlike(r"^[AP].{4}$")), rules)


def check_f28_offset(lite: DataFrame, rules: Rules) -> DataFrame:
    """F28 movements should offset the listed financial result accounts per
    unit; a row in both sets counts twice."""
    rows = lite.filter(F.col("account").isin(list(rules.f28_accounts))).unionByName(
        lite.filter(F.col("flow") == "F28")
    )
    return _summary(lite, "unit", rows, rules)


def check_f45_nets(lite: DataFrame, rules: Rules) -> DataFrame:
    """Flow F45 should net to zero across the group in each month."""
    return (
        lite.filter(F.col("flow") == "F45")
        .groupBy("period")
        .agg(F.coalesce(F.sum("amount_eur"), F.lit(0.0)).alias("amount_eur"))
        .withColumn("breach", F.abs("amount_eur") >= F.lit(rules.breach_threshold))
    )


def check_consol_differences(lite: DataFrame, rules: Rules) -> DataFrame:
    """Consolidation differences of journal audit id per scope and month."""
    rows = lite.filter((F.col("source") == rules.consolidation_difference)
                       & (F.col("audit_id") == rules.journal_audit_id))
    return _summary(lite, "scope", rows, rules)


def check_package_differences(lite: DataFrame, rules: Rules) -> DataFrame:
    """Package-versus-journal differences per scope and month."""
    return _summary(lite, "scope", lite.filter(F.col("source") == rules.package_difference), rules)


def sign_check(lite: DataFrame, prefix: str, flow: str, wrong_sign: int) -> DataFrame:
    """Lite rows of ``prefix`` + five characters on ``flow`` with the wrong sign."""
    amount = F.col("amount_eur")
    wrong = amount < 0 if wrong_sign < 0 else amount > 0
    return lite.filter(F.col("account").rlike("^" + prefix + r".{5}$") & (F.col("flow") == flow) & wrong)


def _sign(name: str) -> Callable[[DataFrame, Rules], DataFrame]:
    def run(lite: DataFrame, rules: Rules) -> DataFrame:
        for check, prefix, flow, sign in rules.sign_checks:
            if check == name:
                return sign_check(lite, prefix, flow, sign)
        raise KeyError(name)
    return run


check_a42_sign = _sign("check_a42_sign")
check_a43_sign = _sign("check_a43_sign")
check_a44_sign = _sign("check_a44_sign")



def _summary_rows(rules: Rules) -> list[tuple[str, Column, Column]]:
    """(check, index value, condition) of every way in which a lite row counts for a summary
    check. F45 is judged month by month, so that its index is the month."""
    account, flow, source = F.col("account"), F.col("flow"), F.col("source")
    return [
        ("check_trial_balance", F.col("unit"), F.lit(True)),
        ("check_result_accounts", account, account.rlike(r"^R.{4}$")),
        ("check_balance_accounts", account, account.rlike(r"^[AP].{4}$")),
        ("check_f28_offset", F.col("unit"), account.isin(list(rules.f28_accounts))),
        ("check_f28_offset", F.col("unit"), flow == "F28"),
        ("check_f45_nets", F.col("period").cast("string"), flow == "F45"),
        ("check_consol_differences", F.col("scope"),
         (source == rules.consolidation_difference) & (F.col("audit_id") == rules.journal_audit_id)),
        ("check_package_differences", F.col("scope"), source == rules.package_difference),
    ]


def close_check_summary(lite: DataFrame, rules: Rules) -> DataFrame:
    """All summary checks as one long table: check, index value, period, amount and breach.

    Each row of the ledger is read once and tagged with the checks and index values it counts
    for, so that one aggregation sums them all. Its sums are kept as a small table."""
    tags = F.array(*[F.when(condition, F.struct(F.lit(name).alias("check"), index.alias("index_value")))
                     for name, index, condition in _summary_rows(rules)])
    tagged = lite.filter(F.col("period").isNotNull()).select("period", "amount_eur", F.inline(F.array_compact(tags)))
    sums = cut_lineage(tagged.groupBy("check", "index_value", "period").agg(
        F.coalesce(F.sum("amount_eur"), F.lit(0.0)).alias("_amount")), "check_sums")
    # A check covers the months in which any row counts for it; one row per check.
    months = sums.groupBy("check").agg(F.collect_set("period").alias("_months"))
    by_index = sums.groupBy("check", "index_value").agg(
        F.map_from_entries(F.collect_list(F.struct("period", "_amount"))).alias("_by_period"), F.max(F.abs("_amount")).alias("_peak"))
    monthly = F.col("check") == "check_f45_nets"
    covered = F.when(monthly, F.map_keys("_by_period")).otherwise(F.col("_months"))
    return by_index.join(F.broadcast(months), "check").select("*", F.explode(covered).alias("period")).select(
        "check", F.when(~monthly, F.col("index_value")).alias("index_value"), "period",
        F.coalesce(F.try_element_at("_by_period", F.col("period")), F.lit(0.0)).cast("double").alias("amount_eur"),
        (F.col("_peak") >= F.lit(rules.breach_threshold)).alias("breach"))


def close_check_exceptions(lite: DataFrame, rules: Rules) -> DataFrame:
    """The rows of all sign checks, tagged with their check."""
    out = None
    for name, prefix, flow, sign in rules.sign_checks:
        part = sign_check(lite, prefix, flow, sign).select(F.lit(name).alias("check"), *lite.columns)
        out = part if out is None else out.unionByName(part)
    return out


def intercompany_balance(lite: DataFrame, scope_dimension: DataFrame, rules: Rules) -> DataFrame:
    """Per month and pair of group units, the EUR each books against the other
    and their net, which must be zero for the pair to eliminate on
    consolidation; ``breach`` flags a net at or above the threshold.

    A row counts when its partner is a unit of the scope dimension in that
    month and not the unit itself; the pair is (lower code, higher code). One
    aggregation with map-side partial sums: no self-join, and a pair holding a
    large share of the rows costs one partial sum per task. The units by month
    are broadcast behind a size check.
    """
    units = bounded_broadcast(scope_dimension.select(
        F.col("unit").alias("_partner"), F.col("period").alias("_period")
    ).distinct())
    rows = lite.filter(F.col("unit").isNotNull() & F.col("partner").isNotNull()
                       & (F.col("unit") != F.col("partner")))
    internal = rows.join(
        units, (rows["partner"] == units["_partner"]) & (rows["period"] == units["_period"]), "left_semi"
    ).select(
        F.least("unit", "partner").alias("unit_a"), F.greatest("unit", "partner").alias("unit_b"),
        "period", "unit", "amount_eur",
    )
    amount = F.col("amount_eur").cast("double")
    sums = internal.groupBy("unit_a", "unit_b", "period").agg(
        F.coalesce(F.sum(F.when(F.col("unit") == F.col("unit_a"), amount)), F.lit(0.0)).alias("a_against_b"),
        F.coalesce(F.sum(F.when(F.col("unit") == F.col("unit_b"), amount)), F.lit(0.0)).alias("b_against_a"),
    )
    net = F.col("a_against_b") + F.col("b_against_a")
    return sums.select(
        "unit_a", "unit_b", "period", "a_against_b", "b_against_a", net.alias("net_eur"),
        (F.abs(net) >= F.lit(rules.breach_threshold)).alias("breach"),
    )
