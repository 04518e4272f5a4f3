"""Journal postings: parsing, account and flow mapping, enrichment and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.functions.codes import any_date, decimal_text, empty_as, is_result_account, is_true
from finclose.functions.paths import opening_date, opening_file
from finclose.rules import Rules
from finclose.schema import ENRICHED_JOURNAL_COLUMNS, JOURNAL_COLUMNS, MONEY_SUM


def classify_flow(account, flow_type, opening, rules: Rules):
    """The group flow of a posting; the first rule that applies wins.

    Opening files post on the opening flow. Otherwise: result and unmapped
    accounts take the result flow; the addition flow type, and a blank flow type
    on addition accounts, take the addition flow; a flow type that is already a
    flow code (F and two digits) stays; anything else takes the default flow.
    """
    blank = flow_type.isNull() | (flow_type == "")
    addition_account = F.substring(account, 1, 3).isin(list(rules.addition_accounts))
    return (
        F.when(opening, F.lit(rules.opening_flow))
        .when(account.isNull() | account.startswith("R"), F.lit(rules.result_flow))
        .when(flow_type == rules.addition_flow_type, F.lit(rules.addition_flow))
        .when(blank & is_true(addition_account), F.lit(rules.addition_flow))
        .when(is_true(flow_type.rlike(r"^F[0-9]{2}$")), flow_type)
        .otherwise(F.lit(rules.default_flow))
    )


def parse_journal(journal_lines: DataFrame, rules: Rules) -> DataFrame:
    """Dates, amounts and the opening flag of every journal line.

    Posting and document dates take the first listed format that reads them as
    a real date; opening files post on 1 January of their year. A posting date
    that fits no format stops the job, naming the line; an unreadable document
    date becomes null. Amounts lose thousands commas and become decimals.
    """
    opening = opening_file(F.col("source_file"), rules.opening_marker)
    posting = F.when(opening, opening_date(F.col("source_file"), rules.opening_marker)).otherwise(
        any_date(F.col("posting_date"), rules.date_formats)
    )
    checked = F.when(
        posting.isNull(),
        F.raise_error(F.concat(
            F.lit("journal posting date fits no format: "), F.col("source_file"), F.lit(" line "),
            F.col("line_no").cast("string"), F.lit(": "), F.coalesce(F.col("posting_date"), F.lit("null")),
        )).cast("date"),
    ).otherwise(posting)
    return journal_lines.select(
        "source_file", "line_no",
        F.col("company_code").alias("unit"),
        "gl_account", "trading_partner", "flow_type",
        opening.alias("opening"),
        checked.alias("posting_date"),
        any_date(F.col("document_date"), rules.date_formats).alias("document_date"),
        decimal_text(F.col("amount_lc")).alias("amount_lc"),
        decimal_text(F.col("amount_doc")).alias("amount_doc"),
        decimal_text(F.col("gl_amount")).alias("gl_amount"),
        "document_number", "document_type", "line_text", "profit_center",
    )


def enrich_journal(journal_lines: DataFrame, account_map: DataFrame, scope_dimension: DataFrame,
                   rules: Rules) -> DataFrame:
    """Journal postings mapped to group accounts and flows, with the unit's scope,
    description, method, percentage and currency and the partner's method for
    the posting month.

    Lookups are left joins on exact codes, so a repeated dimension key repeats
    the posting; result-account lines of opening files are dropped (unmapped
    ones stay). ``account_map`` and ``scope_dimension`` should come size-checked
    for broadcast.
    """
    parsed = parse_journal(journal_lines, rules)
    accounts = account_map.select(
        F.col("gl_account").alias("_gl"), F.col("group_account").alias("account")
    )
    mapped = parsed.join(accounts, parsed["gl_account"] == accounts["_gl"], "left").drop("_gl")
    mapped = mapped.filter(~(F.col("opening") & is_result_account(F.col("account"))))
    typed = mapped.select(
        "*",
        empty_as(F.col("trading_partner"), rules.third_party, "nan").alias("partner"),
        classify_flow(F.col("account"), F.col("flow_type"), F.col("opening"), rules).alias("flow"),
        F.lit(rules.journal_audit_id).alias("audit_id"),
        F.trunc("posting_date", "month").alias("period"),
    )
    unit_dim = scope_dimension.select(
        F.col("unit").alias("_unit"), F.col("period").alias("_period"),
        F.col("scope").alias("_scope"), "unit_description", "method", "conso_pct", "currency",
    )
    with_unit = typed.join(
        unit_dim, (typed["unit"] == unit_dim["_unit"]) & (typed["period"] == unit_dim["_period"]), "left"
    )
    partner_dim = scope_dimension.select(
        F.col("unit").alias("_partner"), F.col("period").alias("_partner_period"),
        F.col("method").alias("_partner_method"),
    )
    with_partner = with_unit.join(
        partner_dim,
        (with_unit["partner"] == partner_dim["_partner"])
        & (with_unit["period"] == partner_dim["_partner_period"]),
        "left",
    )
    return with_partner.select(
        *[c for c in ENRICHED_JOURNAL_COLUMNS if c not in ("scope", "partner_method", "currency",
                                                        "unit_description", "method", "conso_pct")],
        F.coalesce(F.col("_scope"), F.lit(rules.default_scope)).alias("scope"),
        "unit_description", "method", "conso_pct",
        F.coalesce(F.col("_partner_method"), F.lit(rules.partner_external)).alias("partner_method"),
        "currency",
    ).select(*ENRICHED_JOURNAL_COLUMNS)


def journal_parse_errors(journal_lines: DataFrame, rules: Rules) -> DataFrame:
    """One row per journal line and problem: unreadable posting date (opening
    files exempt), unreadable document date, unreadable or missing amount."""
    opening = opening_file(F.col("source_file"), rules.opening_marker)
    posting = any_date(F.col("posting_date"), rules.date_formats)
    document = any_date(F.col("document_date"), rules.date_formats)
    amount = decimal_text(F.col("amount_lc"))

    def problem(cond, name, value):
        return F.when(cond, F.struct(F.lit(name).alias("problem"), value.alias("value")))

    problems = F.array(
        problem(~opening & posting.isNull(), "posting_date", F.col("posting_date")),
        problem(F.col("document_date").isNotNull() & document.isNull(), "document_date", F.col("document_date")),
        problem(F.col("amount_lc").isNotNull() & amount.isNull(), "amount", F.col("amount_lc")),
        problem(F.col("amount_lc").isNull(), "amount_missing", F.lit(None).cast("string")),
    )
    return journal_lines.select(
        "source_file", "line_no", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("_p")
    ).select("source_file", "line_no", "_p.problem", "_p.value")


def journal_duplicate_lines(journal_lines: DataFrame) -> DataFrame:
    """Journal lines that occur more than once with every column equal (nulls
    equal to nulls), with the number of copies."""
    cols = [c for c in JOURNAL_COLUMNS if c in journal_lines.columns]
    return (
        journal_lines.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("source_file", "line_no", F.col("copies").cast("long"))
    )


def unmapped_gl_accounts(journal_lines: DataFrame, account_map: DataFrame) -> DataFrame:
    """G/L accounts posted in the journal with no mapped group account, with their
    line count, unit count and local amount (nulls skipped, 0 if none)."""
    mapped = account_map.filter(F.col("group_account").isNotNull()).select("gl_account").distinct()
    unmapped = journal_lines.join(F.broadcast(mapped), "gl_account", "left_anti")
    return unmapped.groupBy("gl_account").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("company_code").cast("long").alias("units"),
        F.coalesce(F.sum(decimal_text(F.col("amount_lc"))), F.lit(0)).cast(MONEY_SUM).alias("amount_lc"),
    )


def check_result_flow(enriched_journal: DataFrame) -> DataFrame:
    """Journal files whose result-account lines carry more than one flow."""
    return (
        enriched_journal.filter(is_result_account(F.col("account")) & F.col("flow").isNotNull())
        .groupBy("source_file")
        .agg(F.count_distinct("flow").cast("long").alias("flows"))
        .filter(F.col("flows") > 1)
    )
