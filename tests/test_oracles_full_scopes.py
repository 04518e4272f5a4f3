"""Group-side jobs against their DuckDB statements on the tables in which
every scope has its extract files, so the bridge scope and the consolidation
differences are exercised."""

import pytest

from finclose import jobs
from finclose.plans.oracles import ORACLES

from helpers import assert_same_rows, duckdb_for, rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("name", ["group_monthly_movements", "revalued_ledger", "units_without_currency",
                                  "flow_rate_fx_ledger", "group_in_local_currency", "null_audit",
                                  "revalued_ledger_month_append", "intercompany_balance"])
def test_group_side_matches_oracle(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    columns = df.columns
    expected = rows_of_duckdb(duckdb_for(sf01), ORACLES[name], columns)
    actual = rows_of_spark(df, columns)
    assert len(actual) > 0
    assert_same_rows(actual, expected, f"{name} on sf0.1")
