"""Plan shape of the main jobs: dimensions are broadcast, no Python runs in
the ledger jobs, scans read only the columns they need, and the revaluation
plan does not grow with the number of months."""

import datetime as dt
import re

from finclose import jobs
from finclose.plans import revaluation
from finclose.plans.close import MonthlyClose
from finclose.rules import DEFAULT_RULES as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_journal_enrichment_broadcasts_dimensions(spark, sf001):
    close = MonthlyClose(spark, sf001, materialize=False)
    plan = _plan(close.enriched_journal)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_ledger_jobs_run_no_python(spark, sf001):
    close = MonthlyClose(spark, sf001, materialize=False)
    for df in (close.local_ledger, close.revalued_ledger, close.group_monthly):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scans_prune_columns(spark, sf001):
    plan = _plan(jobs.unmapped_gl_accounts(spark, sf001))
    assert "ReadSchema: struct<company_code:string,gl_account:string,amount_lc:string>" in plan or (
        "line_text" not in plan.split("ReadSchema")[1].split("\n")[0]
    )


def test_revaluation_plan_size_does_not_depend_on_months(spark, sf001):
    close = MonthlyClose(spark, sf001, materialize=False)
    sizes = []
    for last in (dt.date(2024, 3, 1), dt.date(2024, 10, 1)):
        df = revaluation.revalued_ledger(close.local_ledger, close.group_monthly, close.scope_dimension,
                                         close.rates, R, last=last)
        sizes.append(len(_plan(df).splitlines()))
    assert sizes[0] == sizes[1]


def test_lite_ledger_is_summed_where_accounts_meet(spark, sf001, monkeypatch):
    """No shuffle by the reporting keys, and as many tasks as the local rows ask for."""
    monkeypatch.setattr(revaluation, "ROWS_PER_TASK", 100)
    close = MonthlyClose(spark, sf001)
    expected = close.local_ledger.count() // 100
    plan = _plan(revaluation.revalued_ledger_lite(
        close.local_ledger, close.group_monthly, close.scope_dimension, close.rates, R))
    dealt = re.findall(r"hashpartitioning\((.*?)\)", plan)
    assert expected > 100 and sum(keys.endswith(f" {expected}") for keys in dealt) == 2
    assert not any("profit_center" in keys or "entry_kind" in keys for keys in dealt)
