"""Entry points of the close: one function per job, each taking a Spark session
and the folder holding the raw input tables (``<root>/<table>.parquet``) and
returning the job's result as a lazy DataFrame.

Jobs that land or write tables put them under the session's shared checkpoint
folder (``spark.checkpoint.dir``), in a fresh subfolder per call.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finclose.plans import audits, checks, fx_ledger, group, journal, ledger, packages, reports, revaluation, scopes
from finclose.plans.close import MonthlyClose, append_closing_month, run_monthly_close
from finclose.operators.rates import rate_table as build_rate_table
from finclose.functions.paths import journal_file_month, month_folder
from finclose.rules import DEFAULT_RULES
from finclose.session import checkpoint_dir
from finclose.sources.delivered import DeliveredFiles, packages_up_to
from finclose.sources.landing import land_new_files, read_landed, unmatched_files
from finclose.sources.sinks import write_table
from finclose.sources.tables import InputTables

R = DEFAULT_RULES


def _close(spark: SparkSession, root: str, published: str | None = None) -> MonthlyClose:
    return MonthlyClose(spark, root, R, published=published)


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for ``job`` under the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if base is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that write tables")
    return f"{base.rstrip('/')}/finclose/{job}-{uuid.uuid4().hex}"


# Group books.

def group_extract_ytd(spark: SparkSession, root: str) -> DataFrame:
    """Signed YTD EUR balances per scope, month and key from the raw extracts."""
    return _close(spark, root, "group_ytd").group_ytd


def extract_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Every raw extract line normalization discards, with the reason."""
    return group.extract_rejections(InputTables(spark, root).extract_lines, R)


def group_monthly_movements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly EUR movements per scope and key, with the bridge scope."""
    return _close(spark, root, "group_monthly").group_monthly


def missing_extract_months(spark: SparkSession, root: str) -> DataFrame:
    """Scope and month pairs without an extract file."""
    t = InputTables(spark, root)
    return group.missing_extract_months(t.extract_lines, t.scope_aliases)


def close_calendar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months that the source of a ledger does not cover."""
    t = InputTables(spark, root)
    return audits.calendar_gaps(t.extract_lines, t.package_rows, t.journal_lines, R)


# Dimensions.

def scope_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Unit-by-month scope, method, percentages and currency with fallback units."""
    return _close(spark, root).scope_dimension


def rate_table(spark: SparkSession, root: str) -> DataFrame:
    """Monthly actual closing, average and opening rates per currency."""
    return build_rate_table(InputTables(spark, root).fx_rates, R.first_rate_period)


def dimension_key_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Dimension keys that repeat."""
    t = InputTables(spark, root)
    return scopes.dimension_key_uniqueness(t.account_map, t.scope_lines, t.company_currencies, t.fx_rates)


def unit_scope_changes(spark: SparkSession, root: str) -> DataFrame:
    """Units whose scope, method or currency changes from one month to the next."""
    return scopes.unit_scope_changes(_close(spark, root).scope_dimension)


# Packages and journal.

def package_monthly_movements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly local-currency package movements per key and scope."""
    return _close(spark, root, "package_monthly").package_monthly


def package_rejections(spark: SparkSession, root: str) -> DataFrame:
    """Package rows the filters discard, with the first failing rule."""
    return packages.package_rejections(InputTables(spark, root).package_rows, R)


def enriched_journal(spark: SparkSession, root: str) -> DataFrame:
    """Journal postings parsed, mapped and enriched for their month."""
    return _close(spark, root, "enriched_journal").enriched_journal


def journal_parse_errors(spark: SparkSession, root: str) -> DataFrame:
    """Journal lines whose amounts or dates do not parse."""
    return journal.journal_parse_errors(InputTables(spark, root).journal_lines, R)


def journal_duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Journal lines that occur more than once verbatim."""
    return journal.journal_duplicate_lines(InputTables(spark, root).journal_lines)


def unmapped_gl_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Posted G/L accounts without a group account, with their volume."""
    t = InputTables(spark, root)
    return journal.unmapped_gl_accounts(t.journal_lines, t.account_map)


def check_result_flow(spark: SparkSession, root: str) -> DataFrame:
    """Journal files whose result-account lines carry more than one flow."""
    return journal.check_result_flow(_close(spark, root).enriched_journal)


def local_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Journal postings plus package difference rows."""
    return _close(spark, root, "local_ledger").local_ledger


def offsetting_differences(spark: SparkSession, root: str) -> DataFrame:
    """Package differences that cancel each other within a unit and month."""
    return ledger.offsetting_differences(_close(spark, root).local_ledger, R)


def difference_causes(spark: SparkSession, root: str) -> DataFrame:
    """The likely cause of every package difference."""
    c = _close(spark, root)
    return ledger.difference_causes(c.local_ledger, c.tables.package_rows, c.package_monthly, c.tables.journal_lines,
                                    c.enriched_journal, c.tables.account_map, R)


def unexplained_balance(spark: SparkSession, root: str) -> DataFrame:
    """Package balance the journal does not explain, per unit, account and month."""
    return ledger.unexplained_balance(_close(spark, root).local_ledger, R)


def postings_after_close(spark: SparkSession, root: str) -> DataFrame:
    """Journal volume dated after the last package month."""
    c = _close(spark, root)
    return ledger.postings_after_close(c.package_monthly, c.enriched_journal)


# Currencies.

def flow_rate_fx_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Group and local books compared at flow rates in both currencies."""
    return _close(spark, root).flow_rate_fx_ledger


def group_in_local_currency(spark: SparkSession, root: str) -> DataFrame:
    """Group EUR movements in the units' currencies."""
    c = _close(spark, root)
    return fx_ledger.group_in_local_currency(c.group_monthly, c.scope_dimension, c.rates, R)


def missing_fx_rates(spark: SparkSession, root: str) -> DataFrame:
    """Currency months the local ledger needs that the rates lack."""
    c = _close(spark, root)
    return audits.missing_fx_rates(c.local_ledger, c.scope_dimension, c.rates, R.first_rate_period)


def units_without_currency(spark: SparkSession, root: str) -> DataFrame:
    """Ledger units and months without a currency."""
    c = _close(spark, root)
    return audits.units_without_currency(c.group_monthly, c.local_ledger, c.scope_dimension)


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null counts per key column of the revaluation inputs."""
    return _close(spark, root).null_audit


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Balance and row count per stage, scope and month."""
    c = _close(spark, root)
    return audits.control_totals(c.group_monthly, c.package_monthly, c.local_ledger)


# Revaluation.

def revalued_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The revalued EUR ledger: originals, revaluations and consolidation differences."""
    return _close(spark, root, "revalued_ledger").revalued_ledger


def ledger_lite(spark: SparkSession, root: str) -> DataFrame:
    """The revalued ledger summed to the sixteen reporting keys."""
    return _close(spark, root, "ledger_lite").ledger_lite


def profit_center_list(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unit and profit center pairs of the revalued ledger."""
    return _close(spark, root).profit_center_list


def revaluation_by_currency(spark: SparkSession, root: str) -> DataFrame:
    """FX revaluation per currency, scope and month."""
    return revaluation.revaluation_by_currency(_close(spark, root).revalued_ledger, R)


def ledger_ytd_balances(spark: SparkSession, root: str) -> DataFrame:
    """YTD EUR balances per scope, unit, account, flow, partner and month."""
    return revaluation.ledger_ytd_balances(_close(spark, root).ledger_lite)


def cumulative_translation(spark: SparkSession, root: str) -> DataFrame:
    """The local ledger as of each month at that month's rates."""
    c = _close(spark, root)
    return revaluation.cumulative_translation(c.local_ledger, c.scope_dimension, c.rates)


def cumulative_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per as-of month, group movements against the cumulatively translated ledger."""
    c = _close(spark, root)
    return revaluation.cumulative_reconciliation(c.local_ledger, c.group_monthly, c.scope_dimension,
                                                 c.rates, R)


def revalued_ledger_month_append(spark: SparkSession, root: str, month: dt.date | None = None,
                                 ledger_path: str | None = None) -> DataFrame:
    """Book ``month`` (the latest local one by default) into the revalued ledger table
    at ``ledger_path`` (a new one by default), replacing only that month's partition."""
    month = month or _close(spark, root).local_ledger.agg(F.max("period")).first()[0]
    ledger_path = ledger_path or work_folder(spark, "revalued_ledger") + "/ledger"
    return append_closing_month(spark, root, ledger_path, month, R)


# Checks.

def period_summary(spark: SparkSession, root: str) -> DataFrame:
    """EUR per unit and month on a full month grid."""
    return checks.period_summary(_close(spark, root).ledger_lite).select("index_value", "period", "amount_eur")


def period_breaches(spark: SparkSession, root: str) -> DataFrame:
    """Period summary rows of units reaching the threshold in some month."""
    return checks.period_breaches(_close(spark, root).ledger_lite, threshold=R.breach_threshold)


def check_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """Units' EUR ledgers should net to zero each month."""
    return checks.check_trial_balance(_close(spark, root).ledger_lite, R)


def check_result_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Five-character result accounts should net to zero each month."""
    return checks.check_result_accounts(_close(spark, root).ledger_lite, R)


def check_balance_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Five-character asset and liability accounts month by month."""
    return checks.check_balance_accounts(_close(spark, root).ledger_lite, R)


def check_f28_offset(spark: SparkSession, root: str) -> DataFrame:
    """F28 should offset the financial result accounts per unit."""
    return checks.check_f28_offset(_close(spark, root).ledger_lite, R)


def check_f45_nets(spark: SparkSession, root: str) -> DataFrame:
    """F45 should net to zero across the group each month."""
    return checks.check_f45_nets(_close(spark, root).ledger_lite, R)


def check_a42_sign(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-asset additions should never be negative."""
    return checks.check_a42_sign(_close(spark, root).ledger_lite, R)


def check_a43_sign(spark: SparkSession, root: str) -> DataFrame:
    """Depreciation should never be positive."""
    return checks.check_a43_sign(_close(spark, root).ledger_lite, R)


def check_a44_sign(spark: SparkSession, root: str) -> DataFrame:
    """Impairment should never be positive."""
    return checks.check_a44_sign(_close(spark, root).ledger_lite, R)


def check_consol_differences(spark: SparkSession, root: str) -> DataFrame:
    """Consolidation differences per scope and month."""
    return checks.check_consol_differences(_close(spark, root).ledger_lite, R)


def check_package_differences(spark: SparkSession, root: str) -> DataFrame:
    """Package-versus-journal differences per scope and month."""
    return checks.check_package_differences(_close(spark, root).ledger_lite, R)


def intercompany_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per month and pair of group units, their EUR positions against each
    other and the net that elimination needs to be zero."""
    c = _close(spark, root)
    return checks.intercompany_balance(c.ledger_lite, c.scope_dimension, R)


def close_checks(spark: SparkSession, root: str) -> DataFrame:
    """All checks of the close: the summary table is written partitioned by
    check and the sign-check rows to a second table; returns the summary."""
    lite = _close(spark, root).ledger_lite
    out = work_folder(spark, "close_checks")
    summary = checks.close_check_summary(lite, R)
    write_table(summary, f"{out}/summary", ["check"])
    write_table(checks.close_check_exceptions(lite, R), f"{out}/exceptions")
    return spark.read.schema(summary.schema).parquet(f"{out}/summary").select("check", "index_value", "period", "amount_eur", "breach")


# Reports.

def _last_package_month(tables: InputTables) -> dt.date:
    return tables.package_rows.agg(F.max(month_folder(F.col("source_file")))).first()[0]


def delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Every file the close needs or has, by source, owner and month."""
    t = InputTables(spark, root)
    return reports.delivery_report(t.extract_lines, t.package_rows, t.scope_lines, t.journal_lines, t.scope_aliases, R)


def ledger_restatements(spark: SparkSession, root: str, closing_month: dt.date | None = None) -> DataFrame:
    """Balances that journal entries made after ``closing_month`` (the month before the latest
    package by default) changed in the months up to it."""
    c = _close(spark, root)
    closing_month = closing_month or (_last_package_month(c.tables) - dt.timedelta(days=1)).replace(day=1)
    late = journal.enrich_journal(reports.entered_late(c.tables.journal_lines, closing_month, R), c.account_map, c.scope_dimension, R)
    return reports.ledger_restatements(c.local_ledger, late, closing_month, R)


def opening_balance_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Closing balances of each fiscal year against the next one's opening balances."""
    t = InputTables(spark, root)
    return reports.opening_balance_continuity(t.package_rows, t.journal_lines, t.account_map, R)


def constant_currency_results(spark: SparkSession, root: str) -> DataFrame:
    """Monthly results at this year's and last year's exchange rates."""
    c = _close(spark, root)
    return reports.constant_currency_results(c.local_ledger, c.scope_dimension, c.tables.fx_rates)


def comparative_statements(spark: SparkSession, root: str, closing_month: dt.date | None = None) -> DataFrame:
    """Balances up to ``closing_month`` (the latest package's by default) beside the year before."""
    c = _close(spark, root)
    return reports.comparative_statements(c.ledger_lite, c.scope_dimension, closing_month or _last_package_month(c.tables), R)


def minority_results(spark: SparkSession, root: str) -> DataFrame:
    """Monthly results of fully consolidated units, split between the group and other owners."""
    c = _close(spark, root)
    return reports.minority_results(c.ledger_lite, c.scope_dimension)


def unpublished_postings(spark: SparkSession, root: str) -> DataFrame:
    """Journal lines that never reach the revalued ledger, with the reason."""
    c = _close(spark, root)
    return reports.unpublished_postings(c.tables.journal_lines, c.tables.account_map, c.scope_dimension, c.rates, R)


# Whole close.

def monthly_close(spark: SparkSession, root: str, closing_month: dt.date | None = None,
                  out: str | None = None) -> DataFrame:
    """Run the whole close for ``closing_month`` (the latest by default) into stage
    tables under ``out`` (a new folder by default); one row per stage."""
    return run_monthly_close(spark, root, out or work_folder(spark, "monthly_close"), R, closing_month)


def close_from_files(spark: SparkSession, files: str, closing_month: dt.date | None = None,
                     out: str | None = None) -> DataFrame:
    """The published EUR ledger straight from the delivery folder ``files`` (see
    ``finclose.sources.delivered``), without packages after ``closing_month``.

    Writes the lite ledger by period to ``<out>/ledger_lite`` and the journal workbooks none of
    whose lines reached the ledger to ``<out>/unread_workbooks``, and returns the former."""
    out = out or work_folder(spark, "close_from_files")
    tables = DeliveredFiles(spark, files)
    tables.package_rows = packages_up_to(tables.package_rows, closing_month)
    close = MonthlyClose(spark, files, R, tables=tables)
    lost = unmatched_files(tables.journal_workbooks(), close.enriched_journal).filter("side = 'input'")
    write_table(lost.select("source_file"), f"{out}/unread_workbooks")
    write_table(close.ledger_lite, f"{out}/ledger_lite", ["period"])
    return spark.read.schema(close.ledger_lite.schema).parquet(f"{out}/ledger_lite").select(close.ledger_lite.columns)


def close_restart(spark: SparkSession, root: str) -> DataFrame:
    """Stop a close after the local ledger and resume it: the resumed run keeps
    the finished stages and writes only the rest. One row per stage."""
    out = work_folder(spark, "close_restart")
    run_monthly_close(spark, root, out, R, stop_after="local_ledger")
    return run_monthly_close(spark, root, out, R)


# Landing.

def journal_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Land the journal workbooks into a conformed table, twice over: the rerun
    finds every file landed and adds nothing. Files on one side only are
    written next to the table. Returns the landed table."""
    out = work_folder(spark, "journal_landing")
    lines = InputTables(spark, root).journal_lines
    land_new_files(lines, f"{out}/landed")
    landed = land_new_files(lines, f"{out}/landed")
    write_table(unmatched_files(lines, landed), f"{out}/unmatched")
    return landed


def unmatched_journal_files(spark: SparkSession, root: str, landed_path: str | None = None) -> DataFrame:
    """Journal workbooks without a counterpart in the landed table at ``landed_path``,
    and the reverse, matched by file stem.

    By default compares with a new landed table of the workbooks posted up to the last package
    month, as a close would have it: those for later months are left."""
    t = InputTables(spark, root)
    lines = t.journal_lines
    if landed_path is None:
        landed_path = work_folder(spark, "journal_landing") + "/landed"
        last = _last_package_month(t)
        land_new_files(lines.filter(~F.coalesce(journal_file_month(F.col("source_file")) > F.lit(last), F.lit(False))), landed_path)
    return unmatched_files(lines.select("source_file"), read_landed(spark, landed_path))
