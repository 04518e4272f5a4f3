"""Every job with a DuckDB statement of its result matches it, on the regular
tables and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from finclose import jobs
from finclose.plans.oracles import ORACLES

from helpers import assert_same_rows, duckdb_for, rows_of_duckdb, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_oracle(spark, name, folder, request):
    root = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, root)
    columns = df.columns
    expected = rows_of_duckdb(duckdb_for(root), ORACLES[name], columns)
    assert_same_rows(rows_of_spark(df, columns), expected, f"{name} on {folder}")
