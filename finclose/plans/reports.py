"""Reports that accountants read before, during and after a close."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finclose.functions.codes import any_date, decimal_text, gl_excluded, is_result_account, is_true
from finclose.functions.paths import (
    file_name, first_token, is_local_currency_copy, journal_file_month, journal_file_unit, month_folder, opening_date,
    opening_file, scope_file_period,
)
from finclose.operators.contributions import fan_out
from finclose.operators.dimensions import bounded_broadcast
from finclose.plans.journal import parse_journal
from finclose.plans.packages import package_movements
from finclose.rules import Rules
from finclose.schema import LOCAL_KEY, MONEY, MONEY_SUM


def _zero_if_immaterial(amount: Column) -> Column:
    """Sums closer to 0 than half a cent are 0, absent ones too."""
    return F.when(F.abs(amount) < 0.005, 0.0).otherwise(F.coalesce(amount, F.lit(0.0)))


def delivery_report(extract_lines: DataFrame, package_rows: DataFrame, scope_lines: DataFrame, journal_lines: DataFrame,
                    scope_aliases: DataFrame, rules: Rules) -> DataFrame:
    """Files that a close needs or has, per source, owner and month, with their lines.

    In each month from the first to the last package, one package, one scope file, an
    extract of each scope and a journal workbook of each unit in that month's package are
    expected. Local-currency copies and opening balances don't count.
    """
    file, nobody = F.col("source_file"), F.lit("-")
    delivered = None
    for name, table, owner, period in (
        ("package", package_rows, nobody, month_folder(file)),
        ("scope", scope_lines, nobody, scope_file_period(file)),
        ("group", extract_lines.filter(~is_local_currency_copy(file)), first_token(file_name(file)), month_folder(file)),
        ("journal", journal_lines.filter(~opening_file(file, rules.opening_marker)), journal_file_unit(file), journal_file_month(file)),
    ):
        files = table.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines")).select(
            F.lit(name).alias("source"), owner.alias("owner"), period.alias("period"), F.lit(False).alias("expected"),
            F.lit(1).alias("files"), "lines")
        delivered = files if delivered is None else delivered.unionByName(files)
    first, last = (package_rows.agg(edge(month_folder(file))).scalar() for edge in (F.min, F.max))
    months = F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("period")
    whole_group = package_rows.sparkSession.createDataFrame([("package", "-"), ("scope", "-")], "source string, owner string")
    expected = whole_group.select("source", "owner", months).unionByName(
        scope_aliases.select(F.lit("group").alias("source"), F.col("scope").alias("owner")).distinct().select("source", "owner", months)).unionByName(
        package_rows.select(F.lit("journal").alias("source"), F.col("d_ru").alias("owner"), month_folder(file).alias("period")).distinct())
    rows = delivered.unionByName(expected.select(
        "source", "owner", "period", F.lit(True).alias("expected"), F.lit(0).alias("files"), F.lit(0).alias("lines")))
    return rows.groupBy("source", "owner", "period").agg(
        F.max("expected").alias("expected"), F.sum("files").cast("long").alias("files"), F.sum("lines").cast("long").alias("lines"))


def entered_late(journal_lines: DataFrame, closing_month: dt.date, rules: Rules) -> DataFrame:
    """Journal lines entered after the last day of ``closing_month``. A line without a real
    entry date counts as entered in time."""
    return journal_lines.filter(any_date(F.col("entry_date"), rules.date_formats) > F.last_day(F.lit(closing_month)))


def ledger_restatements(local_ledger: DataFrame, late_journal: DataFrame, closing_month: dt.date, rules: Rules) -> DataFrame:
    """Balances of the months up to ``closing_month`` that differ from those published then.

    ``late_journal`` holds the enriched journal lines entered since. Only they tell the
    two ledgers apart: their amounts, and the package differences that shrank by as much. So
    the published ledger isn't built again, and one sum gives both sides.
    """
    keys = ["source", "unit", "account", "flow", "partner", "scope", "period"]
    nothing, amount = F.lit(0).cast(MONEY), F.coalesce("amount_lc", F.lit(0)).cast(MONEY)
    complete = F.lit(True)
    for key in LOCAL_KEY:
        complete &= F.col(key).isNotNull()
    changes = fan_out(
        late_journal.select(F.lit("").alias("source"), *LOCAL_KEY, "gl_account", nothing.alias("current"), amount.alias("change")),
        [{"source": F.lit(rules.journal_source), "change": F.col("change")},
         {"source": F.lit(rules.package_difference), "change": -F.col("change")}],
        keep=[~gl_excluded(F.col("gl_account"), rules.gl_upper_bound, rules.gl_excluded), complete])
    current = local_ledger.select(*keys, amount.alias("current"), nothing.alias("change"))
    summed = current.unionByName(changes.select(*keys, "current", "change")).filter(F.col("period") <= F.lit(closing_month)).groupBy(*keys).agg(
        F.sum("current").cast(MONEY_SUM).alias("current_lc"), F.sum("change").cast(MONEY_SUM).alias("change_lc"))
    return summed.filter("change_lc <> 0").select(
        *keys, (F.col("current_lc") - F.col("change_lc")).cast(MONEY_SUM).alias("published_lc"), "current_lc", "change_lc")


def opening_balance_continuity(package_rows: DataFrame, journal_lines: DataFrame, account_map: DataFrame, rules: Rules) -> DataFrame:
    """Balance accounts' closing balances of a fiscal year beside the next year's opening
    ones, in packages and in the journal, for years whose packages cover the turn."""
    months = package_rows.select(month_folder(F.col("source_file")).alias("period")).distinct()
    turns = months.filter(F.month("period") == 1).select(F.year("period").alias("fiscal_year")).intersect(
        months.filter(F.month("period") == 12).select((F.year("period") + 1).alias("fiscal_year")))
    names = ("closing_lc", "opening_lc", "journal_opening_lc")

    def part(name: str, rows: DataFrame, year: Column, amount: str) -> DataFrame:
        return rows.select("unit", "account", year.alias("fiscal_year"), *[
            (F.col(amount) if n == name else F.lit(0)).cast(MONEY).alias(n) for n in names])

    moved = package_movements(package_rows, rules).filter("amount <> 0")
    opened = moved.filter((F.month("period") == 1) & (F.col("flow") == rules.opening_flow))
    # The file alone says that a line opens a year, so other lines' dates needn't be read.
    posted = journal_lines.filter(opening_file(F.col("source_file"), rules.opening_marker)).select(
        F.col("company_code").alias("unit"), "gl_account", decimal_text(F.col("amount_lc")).alias("amount"),
        opening_date(F.col("source_file"), rules.opening_marker).alias("period"))
    posted = posted.join(bounded_broadcast(account_map), "gl_account").withColumnRenamed("group_account", "account")
    rows = part("closing_lc", moved, F.year("period") + 1, "amount").unionByName(
        part("opening_lc", opened, F.year("period"), "amount")).unionByName(
        part("journal_opening_lc", posted, F.year("period"), "amount"))
    summed = rows.filter(F.col("account").rlike("^[AP]")).join(F.broadcast(turns), "fiscal_year", "left_semi").groupBy(
        "unit", "account", "fiscal_year").agg(*[F.coalesce(F.sum(n), F.lit(0)).cast(MONEY_SUM).alias(n) for n in names])
    return summed.select(
        "*", (F.col("opening_lc") - F.col("closing_lc")).cast(MONEY_SUM).alias("package_gap_lc"),
        (F.col("journal_opening_lc") - F.col("opening_lc")).cast(MONEY_SUM).alias("journal_gap_lc"))


def constant_currency_results(local_ledger: DataFrame, scope_dimension: DataFrame, fx_rates: DataFrame, budget: str = "Budget") -> DataFrame:
    """Results per scope, unit, account and month in EUR, at that month's average rate and at
    that of a year before; the difference is the currency's effect."""
    results = local_ledger.filter(is_result_account(F.col("account"))).groupBy("scope", "unit", "account", "period").agg(
        F.coalesce(F.sum("amount_lc"), F.lit(0)).cast(MONEY_SUM).alias("amount_lc"))
    currencies = bounded_broadcast(scope_dimension.select("unit", "period", "currency").distinct())
    rates = fx_rates.filter(~F.col("scenario").eqNullSafe(budget) & (F.col("fx_rate_avg") != 0))

    def translated(rows: DataFrame, name: str, years_later: int) -> DataFrame:
        """Quotients are summed where a month has several rates."""
        of_month = rates.groupBy("currency", F.add_months("period", 12 * years_later).alias("period")).agg(F.collect_list("fx_rate_avg").alias("_rates"))
        quotient = F.aggregate("_rates", F.lit(0.0), lambda total, rate: total + F.col("amount_lc").cast("double") / rate)
        return rows.join(bounded_broadcast(of_month), ["currency", "period"], "left").withColumn(name, quotient).drop("_rates")

    rows = translated(translated(results.join(currencies, ["unit", "period"], "left"), "amount_eur", 0), "prior_rate_eur", 1)
    return rows.select("scope", "unit", "currency", "account", "period", "amount_lc", "amount_eur", "prior_rate_eur",
                       (F.col("amount_eur") - F.col("prior_rate_eur")).alias("fx_effect_eur"))


def comparative_statements(ledger_lite: DataFrame, scope_dimension: DataFrame, closing_month: dt.date, rules: Rules) -> DataFrame:
    """Balances from January to ``closing_month`` beside those of the year before, per account
    and the scope that a unit belongs to in ``closing_month``; the year before also by the scope
    booked then. The bridge scope, and units with no or several scopes, keep theirs."""
    today = scope_dimension.filter(F.col("period") == F.lit(closing_month)).groupBy("unit").agg(F.collect_set("scope").alias("_scopes"))
    booked, month = F.col("scope"), F.col("period")
    year = F.when(month.between(F.lit(closing_month.replace(month=1)), F.lit(closing_month)), "this").when(
        F.add_months(month, 12).between(F.lit(closing_month.replace(month=1)), F.lit(closing_month)), "prior")
    rows = ledger_lite.withColumn("_year", year).filter("_year IS NOT NULL").join(bounded_broadcast(today), "unit", "left")
    current = F.when(~is_true(booked == rules.bridge_scope) & (F.size("_scopes") == 1), F.get("_scopes", F.lit(0))).otherwise(booked)
    eur, prior = F.col("amount_eur"), F.col("_year") == "prior"
    names = ("ytd_eur", "prior_ytd_eur", "prior_booked_eur")
    sides = rows.select("account", booked, current.alias("_current"), *[F.lit(0.0).alias(n) for n in names], eur, prior.alias("_prior"))
    nothing = F.lit(0.0)
    both = fan_out(sides, [
        {"scope": F.col("_current"), "ytd_eur": F.when(F.col("_prior"), nothing).otherwise(eur),
         "prior_ytd_eur": F.when(F.col("_prior"), eur).otherwise(nothing), "prior_booked_eur": nothing},
        {"scope": booked, "ytd_eur": nothing, "prior_ytd_eur": nothing, "prior_booked_eur": eur},
    ], keep=[None, F.col("_prior")])
    return both.groupBy("scope", "account").agg(*[_zero_if_immaterial(F.sum(n)).alias(n) for n in names])


def minority_results(ledger_lite: DataFrame, scope_dimension: DataFrame) -> DataFrame:
    """Monthly results of fully consolidated units, split between the group and their outside
    owners by the ownership of that month."""
    results = ledger_lite.filter(is_result_account(F.col("account"))).groupBy("unit", "period").agg(
        _zero_if_immaterial(F.sum("amount_eur")).alias("result_eur"))
    owned = scope_dimension.filter("conso_pct = 100").select("unit", "period", "own_int_pct").distinct()
    share, result = F.col("own_int_pct"), F.col("result_eur")
    return results.join(bounded_broadcast(owned), ["unit", "period"]).select(
        "unit", "period", "own_int_pct", "result_eur", (result * share / 100).alias("group_eur"), (result * (100 - share) / 100).alias("minority_eur"))


def unpublished_postings(journal_lines: DataFrame, account_map: DataFrame, scope_dimension: DataFrame, rates: DataFrame, rules: Rules) -> DataFrame:
    """Journal lines that never reach the revalued ledger, with the first reason that applies.

    A line may stand for several ledger rows, one for each account, scope and rate it
    matches, and is listed only if none is published. What can match is summed up per G/L
    account and per unit and month first, so that lines are never multiplied.
    """
    result = is_true(F.col("group_account").startswith("R"))
    accounts = account_map.groupBy("gl_account").agg(
        F.max(result).alias("_result"), F.max(F.col("group_account").isNull()).alias("_unmapped"),
        F.max(F.col("group_account").isNotNull() & ~result).alias("_balance"))
    # The smallest rate gives the largest amount, which decides whether any is material.
    lowest = lambda rate: F.min(F.when(F.col(rate) != 0, F.col(rate)))
    smallest = rates.groupBy("currency", "period").agg(lowest("rate_avg").alias("_avg"), lowest("rate_close").alias("_close"))
    units = scope_dimension.select("unit", "period", "currency").join(smallest, ["currency", "period"], "left").groupBy("unit", "period").agg(
        F.max(F.col("currency").isNotNull()).alias("_currency"), F.min("_avg").alias("_avg"), F.min("_close").alias("_close"))
    lines = parse_journal(journal_lines, rules).withColumn("period", F.trunc("posting_date", "month"))
    rows = lines.join(bounded_broadcast(accounts), "gl_account", "left").join(bounded_broadcast(units), ["unit", "period"], "left")
    at_average = F.coalesce("_unmapped", F.lit(True)) | (~F.col("opening") & is_true(F.col("_result")))
    at_closing = is_true(F.col("_balance"))
    rate = F.least(F.when(at_average, F.col("_avg")), F.when(at_closing, F.col("_close")))
    reason = (
        F.when(~at_average & ~at_closing, "opening_result")
        .when(gl_excluded(F.col("gl_account"), rules.gl_upper_bound, rules.gl_excluded), "excluded_gl")
        .when(F.col("amount_lc").isNull(), "no_amount")
        .when(~is_true(F.col("_currency")), "no_currency")
        .when(rate.isNull(), "no_rate")
        .when(F.abs(F.col("amount_lc").cast("double") / rate) <= rules.materiality, "immaterial"))
    return rows.select("source_file", "line_no", "unit", "gl_account", "period", F.col("amount_lc").cast(MONEY).alias("amount_lc"), reason.alias("reason")).filter("reason IS NOT NULL")
