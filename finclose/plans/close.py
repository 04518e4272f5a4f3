"""The monthly close as a graph of stages, and its restartable runner.

``MonthlyClose`` builds every stage lazily from the raw inputs and keeps each
stage's DataFrame, so that stages used by several outputs are one subplan that
Spark plans and reuses once. ``run_monthly_close`` writes the stages as tables,
each read back by the next stage, and records finished stages in a commit log
so that an interrupted run resumes where it stopped.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finclose.operators.dimensions import bounded_broadcast
from finclose.operators.rates import rate_table
from finclose.plans import audits, checks, fx_ledger, group, journal, ledger, packages, revaluation, scopes
from finclose.rules import DEFAULT_RULES, Rules
from finclose.session import cut_lineage
from finclose.sources.delivered import packages_up_to
from finclose.sources.sinks import append_log, read_months, read_table, replace_month, write_table
from finclose.sources.tables import InputTables


class MonthlyClose:
    """Every stage of the close over the inputs under ``root``, built lazily.

    Stages that several outputs read (the enriched journal, the local and group
    ledgers, the revalued and lite ledgers) are checkpointed in the session's
    shared checkpoint folder when it has one: later stages and their scalar
    subqueries then read the stage instead of recomputing its lineage. The stage
    named ``published`` is a result of its own and has a folder for each month.
    """

    def __init__(self, spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES,
                 last: dt.date | None = None, materialize: bool = True, tables: InputTables | None = None,
                 published: str | None = None):
        self.spark = spark
        self.tables = tables or InputTables(spark, root)
        self.rules = rules
        self.last = last
        self.materialize = materialize
        self.published = published

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        return cut_lineage(df, name, "period" if name == self.published else None) if self.materialize else df

    # Dimensions, size-checked for broadcast.
    @cached_property
    def scope_dimension(self) -> DataFrame:
        t = self.tables
        dimension = scopes.build_scope_dimension(t.scope_lines, t.extra_units, t.company_currencies,
                                                 t.scope_aliases, self.rules)
        return bounded_broadcast(cut_lineage(dimension, "scope_dimension") if self.materialize else dimension)

    @cached_property
    def account_map(self) -> DataFrame:
        return bounded_broadcast(self.tables.account_map)

    @cached_property
    def rates(self) -> DataFrame:
        return bounded_broadcast(rate_table(self.tables.fx_rates, self.rules.first_rate_period))

    # Group books.
    @cached_property
    def group_ytd(self) -> DataFrame:
        return self._stage(group.normalize_group_extracts(self.tables.extract_lines, self.rules), "group_ytd")

    @cached_property
    def group_monthly(self) -> DataFrame:
        return self._stage(group.group_monthly(self.tables.extract_lines, self.tables.scope_aliases,
                                               self.rules), "group_monthly")

    # Local books.
    @cached_property
    def package_monthly(self) -> DataFrame:
        return self._stage(packages.package_monthly(self.tables.package_rows, self.scope_dimension, self.rules),
                           "package_monthly")

    @cached_property
    def enriched_journal(self) -> DataFrame:
        return self._stage(journal.enrich_journal(
            self.tables.journal_lines, self.account_map, self.scope_dimension, self.rules
        ), "enriched_journal")

    @cached_property
    def local_ledger(self) -> DataFrame:
        return self._stage(ledger.local_ledger(self.package_monthly, self.enriched_journal, self.rules),
                           "local_ledger")

    # EUR ledgers.
    @cached_property
    def flow_rate_fx_ledger(self) -> DataFrame:
        return fx_ledger.flow_rate_fx_ledger(
            self.group_monthly, self.local_ledger, self.scope_dimension, self.rates, self.rules
        )

    def _revalued(self, build) -> DataFrame:
        return build(self.local_ledger, self.group_monthly, self.scope_dimension, self.rates, self.rules, last=self.last)

    @cached_property
    def revalued_ledger(self) -> DataFrame:
        return self._stage(self._revalued(revaluation.revalued_ledger), "revalued_ledger")

    @cached_property
    def ledger_lite(self) -> DataFrame:
        # Summed while it is built: the full ledger is several times as long.
        return self._stage(self._revalued(revaluation.revalued_ledger_lite), "ledger_lite")

    @cached_property
    def profit_center_list(self) -> DataFrame:
        return self._stage(revaluation.profit_center_list(self.revalued_ledger), "profit_center_list")

    @cached_property
    def null_audit(self) -> DataFrame:
        return audits.null_audit(self.group_monthly, self.local_ledger, self.scope_dimension, self.rates)

    def month_rows(self, month: dt.date) -> DataFrame:
        """The revalued ledger rows booked in ``month``, built with it as the last month."""
        return revaluation.revalued_ledger(
            self.local_ledger, self.group_monthly, self.scope_dimension, self.rates, self.rules,
            last=month, booked_month=month,
        )


# Stage tables of a close run, in dependency order, with their partition column.
STAGES: tuple[tuple[str, str | None], ...] = (
    ("scope_dimension", None),
    ("group_ytd", "period"),
    ("group_monthly", "period"),
    ("package_monthly", "period"),
    ("enriched_journal", "period"),
    ("local_ledger", "period"),
    ("null_audit", None),
    ("revalued_ledger", "period"),
    ("ledger_lite", "period"),
    ("profit_center_list", None),
    ("close_check_summary", "check"),
    ("close_check_exceptions", None),
)

_LOG = "_committed_stages"


def committed_stages(spark: SparkSession, out: str, closing_month: dt.date | None = None) -> dict[str, DataFrame]:
    """The stage tables that runs in ``out`` for ``closing_month`` (None: the latest one)
    have finished writing.

    Every write of a stage has a folder of its own, and the log points to it once it is whole.
    So a table is never seen half written, and closing a month again leaves others as they are."""
    log = read_table(spark, f"{out}/{_LOG}")
    if log is None:
        return {}
    log = log.filter(F.col("closing_month").eqNullSafe(F.lit(closing_month).cast("date")))
    return {r["stage"]: _stage_table(spark, out, r["stage"], r["run_id"], r["schema"]) for r in log.collect()}


def _stage_table(spark: SparkSession, out: str, stage: str, run_id: str, schema: str) -> DataFrame:
    """One written stage. An empty partitioned one leaves no data file to read the schema from."""
    columns = T.StructType.fromJson(json.loads(schema))
    return spark.read.schema(columns).parquet(f"{out}/{stage}/run={run_id}").select(*columns.names)


def _build_stage(name: str, close: MonthlyClose, read) -> DataFrame:
    rules = close.rules
    if name == "scope_dimension":
        return close.scope_dimension
    if name == "group_ytd":
        return close.group_ytd
    if name == "group_monthly":
        return close.group_monthly
    if name == "package_monthly":
        return packages.package_monthly(close.tables.package_rows, bounded_broadcast(read("scope_dimension")),
                                        rules)
    if name == "enriched_journal":
        return journal.enrich_journal(close.tables.journal_lines, close.account_map,
                                      bounded_broadcast(read("scope_dimension")), rules)
    if name == "local_ledger":
        return ledger.local_ledger(read("package_monthly"), read("enriched_journal"), rules)
    if name == "null_audit":
        return audits.null_audit(read("group_monthly"), read("local_ledger"), bounded_broadcast(read("scope_dimension")),
                                 close.rates)
    if name == "revalued_ledger":
        return revaluation.revalued_ledger(read("local_ledger"), read("group_monthly"),
                                           bounded_broadcast(read("scope_dimension")), close.rates, rules,
                                           last=close.last)
    if name == "ledger_lite":
        return revaluation.ledger_lite(read("revalued_ledger"))
    if name == "profit_center_list":
        return revaluation.profit_center_list(read("revalued_ledger"))
    if name == "close_check_summary":
        return checks.close_check_summary(read("ledger_lite"), rules)
    if name == "close_check_exceptions":
        return checks.close_check_exceptions(read("ledger_lite"), rules)
    raise KeyError(name)


def run_monthly_close(spark: SparkSession, root: str, out: str, rules: Rules = DEFAULT_RULES,
                      closing_month: dt.date | None = None, stop_after: str | None = None) -> DataFrame:
    """Run the close over the inputs under ``root`` into stage tables under ``out``.

    Each stage reads the written tables of the stages before it, so lineage is
    cut at every stage and a lost executor costs at most the current stage.
    Stages already in the commit log of ``out`` for this closing month are kept, so
    rerunning an interrupted close finishes it with the tables one uninterrupted run
    gives. Other closing months run in the same folder and keep tables of their own, which
    ``committed_stages`` reads. Fails when a package month up to the closing one is missing.
    ``stop_after`` ends the run after that stage (to stage a close in steps).
    Returns one row per stage: its name, whether this run wrote it, and its
    row count.
    """
    close = MonthlyClose(spark, root, rules, last=closing_month, materialize=False)
    packages_up_to(close.tables.package_rows, closing_month)
    done = committed_stages(spark, out, closing_month)
    run_id = uuid.uuid4().hex
    report = []

    def read(stage: str) -> DataFrame:
        return done[stage]

    for name, partition in STAGES:
        if name in done:
            report.append((name, False))
        else:
            df = _build_stage(name, close, read)
            # A run that stopped may have left part of the stage, under a run id of its own.
            write_table(df, f"{out}/{name}/run={run_id}", [partition] if partition else ())
            entry = (name, run_id, closing_month, df.schema.json())
            append_log(spark.createDataFrame([entry], "stage string, run_id string, closing_month date, schema string"),
                       f"{out}/{_LOG}")
            done[name] = _stage_table(spark, out, name, run_id, entry[-1])
            report.append((name, True))
        if stop_after == name:
            break
    counts = {name: read(name).count() for name, _ in report}
    rows = [(name, written, counts[name]) for name, written in report]
    return spark.createDataFrame(rows, "stage string, written boolean, rows long")


def append_closing_month(spark: SparkSession, root: str, ledger_path: str, month: dt.date,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Book one closing month into the revalued ledger at ``ledger_path`` without recomputing
    the year: only ``month`` is replaced, also by no rows. ``read_months`` reads the whole ledger."""
    replace_month(MonthlyClose(spark, root, rules).month_rows(month), ledger_path, month)
    return read_months(spark, ledger_path).filter(F.col("period") == F.lit(month))
