"""The staged close: a run stopped after a stage and resumed writes the same
stage tables as one uninterrupted run, and keeps the stages it finished."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from finclose import jobs
from finclose.plans.close import STAGES, committed_stages, run_monthly_close
from finclose.session import checkpoint_dir, cut_lineage


def assert_equal_tables(a, b, name):
    """Double sums may differ in the last bits with the order of summation."""
    columns = [F.round(c, 6).alias(c) if kind == "double" else c for c, kind in a.dtypes]
    a, b = a.select(*columns), b.select(*columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_resumed_close_equals_uninterrupted_run(spark, sf0001):
    whole = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    parts = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    run_monthly_close(spark, sf0001, whole)
    first = run_monthly_close(spark, sf0001, parts, stop_after="enriched_journal").collect()
    assert [r.stage for r in first] == [name for name, _ in STAGES][:5]
    resumed = {r.stage: r.written for r in run_monthly_close(spark, sf0001, parts).collect()}
    assert not resumed["enriched_journal"] and resumed["revalued_ledger"]
    expected, found = committed_stages(spark, whole), committed_stages(spark, parts)
    assert set(expected) == set(found) == {name for name, _ in STAGES}
    for name, table in expected.items():
        assert_equal_tables(table, found[name], name)


def test_a_month_closed_again_after_the_next_one(spark, sf0001):
    """Its tables are those of the first time, and the next month's stay."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    march, april = dt.date(2024, 3, 1), dt.date(2024, 4, 1)
    lite, fresh = {}, tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for month in (march, april):
        report = run_monthly_close(spark, sf0001, out, closing_month=month, stop_after="ledger_lite").collect()
        assert all(r.written for r in report)
        lite[month] = committed_stages(spark, out, month)["ledger_lite"]
        assert lite[month].agg(F.max("period")).first()[0] == month
    run_monthly_close(spark, sf0001, fresh, closing_month=march, stop_after="ledger_lite")
    assert_equal_tables(committed_stages(spark, fresh, march)["ledger_lite"], committed_stages(spark, out, march)["ledger_lite"], "march")


def test_stage_by_month_is_written_where_its_rows_are(spark):
    rows = spark.range(0, 4000, 1, 4).select(
        F.spark_partition_id().alias("task"), F.add_months(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 6).cast("int")).alias("period"))
    stage = cut_lineage(rows, "months", "period")
    tasks_of_file = stage.groupBy(F.input_file_name().alias("file")).agg(F.countDistinct("task").alias("tasks"))
    assert tasks_of_file.agg(F.max("tasks"), F.count("*")).first() == (1, 24)
    assert stage.count() == 4000


def test_lite_ledger_is_summed_without_storing_the_full_one(spark, sf0001):
    def stages():
        return set(os.listdir(f"{checkpoint_dir(spark).removeprefix('file:')}/finclose-stages"))

    jobs.scope_dimension(spark, sf0001)
    before = stages()
    lite = jobs.ledger_lite(spark, sf0001)
    new = {name.rsplit("-", 1)[0] for name in stages() - before}
    assert "ledger_lite" in new and "revalued_ledger" not in new
    full = jobs.revalued_ledger(spark, sf0001)
    assert lite.agg(F.round(F.sum("amount_eur"), 2)).first() == full.agg(F.round(F.sum("amount_eur"), 2)).first()
