"""Worked examples of the close's operators, on small rows built here.

All codes, amounts and rates are made up for the tests.
"""

import datetime as dt
from decimal import Decimal
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.operators.contributions import ytd_movements
from finclose.operators.rates import rate_table
from finclose.plans import audits, checks, group, journal, ledger, revaluation
from finclose.rules import DEFAULT_RULES as R

D = dt.date

EXTRACT_SCHEMA = "source_file string, line_no long, c0 string, c1 string, c2 string, c3 string"


def _extract(spark, lines, path="extracts/2024/01/BR YTD 01M 2024.csv"):
    rows = [(path, i + 1, c0, None, c2, None) for i, (c0, c2) in enumerate(lines)]
    return spark.createDataFrame(rows, EXTRACT_SCHEMA)


def test_group_extract_normalization(spark):
    lines = [
        (None, None),  # the blank first line of a file
        ("3001/A1100000/F15//0LIA01//", "100000"),
        ("3001/A1100000/F15/3002/0LIA01//", "30000"),
        ("3001/A1100000/F15/S9999/0LIA01//", "65000"),
        ("3001/A1100000/F99//0LIA01//", "100000"),
        ("3001/R7100000/F99//0LIA01//", "50000"),
        ("3001/R7100000/F15//0LIA01//", "999"),
        ("3001/P8800000/F10//0LIA01//", "50000"),
        ("3001/P2200000/F15/3002/0LIA01//", "20000"),
        ("3001/A4200000/F20//0LIA01//", "-"),
        ("3001/A4300000/F30//0LIA01/nan/", "-1200"),
        ("3001/A4300000/F30/only-six-parts", "5"),
    ]
    df = group.normalize_group_extracts(_extract(spark, lines), R)
    got = sorted((r.account, r.flow, r.partner, r.dim_le, float(r.amount_eur)) for r in df.collect())
    assert got == sorted([
        ("A1100000", "F15", "S9999", "-", 700.0),
        ("A1100000", "F15", "3002", "-", 300.0),
        ("R7100000", "F10", "S9999", "-", -500.0),
        ("P2200000", "F15", "3002", "-", -200.0),
        ("P2200000", "F15", "S9999", "-", 200.0),
        ("A4200000", "F20", "S9999", "-", 0.0),
        ("A4300000", "F30", "S9999", "-", -12.0),
    ])
    reasons = {r.line_no: r.reason for r in group.extract_rejections(_extract(spark, lines), R).collect()}
    assert reasons == {1: "blank", 4: "reported_third_party", 5: "balance_on_f99", 7: "result_off_f99",
                       8: "p8800000_f10", 12: "bad_key"}


def test_ytd_to_monthly_reverses_vanished_keys(spark):
    ytd = spark.createDataFrame(
        [("k", D(2024, 1, 1), 100.0), ("k", D(2024, 2, 1), 150.0), ("k", D(2024, 4, 1), 40.0)],
        "key string, period date, amount double",
    )
    moved = ytd_movements(ytd, F.lit(D(2024, 4, 1))).groupBy("key", "period").agg(F.sum("amount").alias("a"))
    got = {r.period: r.a for r in moved.collect()}
    assert got == {D(2024, 1, 1): 100.0, D(2024, 2, 1): 50.0, D(2024, 3, 1): -150.0, D(2024, 4, 1): 40.0}


def test_bridge_scope(spark):
    aliases = spark.createDataFrame(
        [("SUB-BR", "BR", False), ("N3", "N3", False), ("GR", "TOP", True)],
        "raw_scope string, scope string, is_consolidated boolean",
    )
    key = "3001/A1100000/F15/3002/0LIA01//"
    lines = _extract(spark, [(key, "6000")], "extracts/2024/01/BR YTD 01M 2024.csv").unionByName(
        _extract(spark, [(key, "5000")], "extracts/2024/01/N3 YTD 01M 2024.csv")
    ).unionByName(_extract(spark, [(key, "10000")], "extracts/2024/01/TOP YTD 01M 2024.csv"))
    out = group.group_monthly(lines, aliases, R).filter(F.col("partner") == "3002")
    got = sorted((r.scope, float(r.amount_eur)) for r in out.collect())
    assert got == [("BR", 60.0), ("CH", -10.0), ("N3", 50.0)]


def test_missing_extract_month_fails(spark):
    aliases = spark.createDataFrame([("A", "A", False), ("B", "B", True)],
                                    "raw_scope string, scope string, is_consolidated boolean")
    key = "3001/A1100000/F15/3002/0LIA01//"
    lines = (
        _extract(spark, [(key, "1")], "extracts/2024/01/A x.csv")
        .unionByName(_extract(spark, [(key, "1")], "extracts/2024/01/B x.csv"))
        .unionByName(_extract(spark, [(key, "1")], "extracts/2024/03/A x.csv"))
        .unionByName(_extract(spark, [(key, "1")], "extracts/2024/03/B x.csv"))
        .unionByName(_extract(spark, [(key, "1")], "extracts/2024/02/A x.csv"))
    )
    with pytest.raises(ValueError, match="B 2024-02"):
        group.group_monthly(lines, aliases, R)


JOURNAL_COLS = ["source_file", "line_no", "company_code", "gl_account", "trading_partner", "flow_type",
                "amount_lc", "amount_doc", "gl_amount", "posting_date", "document_date", "document_number",
                "document_type", "line_text", "profit_center"]


def _journal(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'line_no' else 'string'}"
                                                 for c in JOURNAL_COLS))


def _scopes(spark, rows):
    return spark.createDataFrame(
        rows, "unit string, period date, unit_description string, method string, conso_pct double, "
              "own_int_pct double, fin_int_pct double, scope string, currency string")


def test_scopes_without_extracts_are_left_out(spark):
    """NA never delivers, so that BR and TOP alone make the group ledger; a month that BR misses still fails."""
    aliases = spark.createDataFrame([("raw-br", "BR", False), ("raw-na", "NA", False), ("raw-top", "TOP", True)],
                                    "raw_scope string, scope string, is_consolidated boolean")
    balances = {("BR", 1): "100", ("TOP", 1): "400", ("BR", 2): "300", ("TOP", 2): "400", ("XX", 1): "900"}
    files = {key: _extract(spark, [("3001/A1100000/F15//0LIA01//", cents)], f"extracts/2024/{key[1]:02}/{key[0]} YTD {key[1]:02}M 2024.csv")
             for key, cents in balances.items()}
    lines = reduce(DataFrame.unionByName, files.values())
    got = {(r.scope, r.period.month, float(r.amount_eur)) for r in group.group_monthly(lines, aliases, R).collect()}
    assert got == {("BR", 1, 1.0), ("CH", 1, 3.0), ("BR", 2, 2.0), ("CH", 2, -2.0)}
    later = lines.filter("source_file NOT LIKE '%/02/BR %'").union(
        _extract(spark, [("3001/A1100000/F15//0LIA01//", "1")], "extracts/2024/03/BR YTD 03M 2024.csv")).union(
        _extract(spark, [("3001/A1100000/F15//0LIA01//", "1")], "extracts/2024/03/TOP YTD 03M 2024.csv"))
    with pytest.raises(ValueError, match="BR 2024-02"):
        group.group_monthly(later, aliases, R)


def test_flow_classification(spark):
    account_map = spark.createDataFrame(
        [("100", "R7100000"), ("200", "A1100000"), ("300", "A4200000")], "gl_account string, group_account string"
    )
    scopes = _scopes(spark, [("3001", D(2024, 3, 1), "Unit", "Full", 100.0, 100.0, 100.0, "BR", "EUR")])
    cases = [("100", "120"), ("999", "F30"), ("200", "120"), ("300", None), ("300", "F30"), ("300", "ZZ"),
             ("200", "")]
    rows = []
    for i, (gl, ftype) in enumerate(cases):
        rows.append(("journal/2024/JE 3001 2024-03.xlsx", i, "3001", gl, None, ftype, "1,000.50", "1", "1",
                     "2024/03/15", "31/02/2024", "D1", "SA", "t", "PC1"))
        rows.append(("journal/2024/JE 3001 OPENING 2024.xlsx", i, "3001", gl, "nan", ftype, "5", "5", "5",
                     "garbage", None, "D2", "SA", "t", ""))
    df = journal.enrich_journal(_journal(spark, rows), account_map, scopes, R)
    normal = {r.line_no: r.flow for r in df.filter(~F.col("source_file").contains("OPENING")).collect()}
    opening = {r.line_no: (r.flow, r.posting_date, r.partner) for r in
               df.filter(F.col("source_file").contains("OPENING")).collect()}
    assert normal == {0: "F10", 1: "F10", 2: "F20", 3: "F20", 4: "F30", 5: "F15", 6: "F15"}
    assert set(opening) == {1, 2, 3, 4, 5, 6}  # the result-account line is dropped
    assert all(v == ("F00", D(2024, 1, 1), "S9999") for v in opening.values())
    first = df.filter(F.col("line_no") == 0).first()
    assert first.amount_lc == Decimal("1000.500000") and first.document_date is None
    assert first.scope == "BR" and first.partner_method == "External"


def test_unreadable_posting_date_stops_the_job(spark):
    rows = [("journal/2024/JE 3001 2024-03.xlsx", 1, "3001", "1", None, None, "1", "1", "1",
             "2024/13/45", None, "D", "SA", "t", "")]
    account_map = spark.createDataFrame([("1", "A1")], "gl_account string, group_account string")
    df = journal.enrich_journal(_journal(spark, rows), account_map, _scopes(spark, []), R)
    with pytest.raises(Exception, match="posting date fits no format"):
        df.collect()


def test_local_ledger_differences_and_exclusion(spark):
    package = spark.createDataFrame(
        [("3001", "A1100000", "F15", "0LIA01", "S9999", D(2024, 1, 1), "BR", Decimal("100"))],
        "unit string, account string, flow string, audit_id string, partner string, period date, scope string, "
        "amount_lc decimal(28,6)",
    )
    account_map = spark.createDataFrame([("1000000000", "A1100000"), ("8800000001", "A1100000")],
                                        "gl_account string, group_account string")
    scopes = _scopes(spark, [("3001", D(2024, 1, 1), "Unit", "Full", 100.0, 100.0, 100.0, "BR", "EUR")])
    rows = [
        ("journal/2024/JE 3001 2024-01.xlsx", 1, "3001", "1000000000", None, None, "70", "70", "70",
         "2024/01/10", None, "D1", "SA", "t", "PC"),
        ("journal/2024/JE 3001 2024-01.xlsx", 2, "3001", "8800000001", None, None, "20", "20", "20",
         "2024/01/10", None, "D2", "SA", "t", "PC"),
        ("journal/2024/JE 3001 2024-01.xlsx", 3, "3001", "5555555555", None, None, "7", "7", "7",
         "2024/01/10", None, "D3", "SA", "t", "PC"),
    ]
    enriched = journal.enrich_journal(_journal(spark, rows), account_map, scopes, R)
    out = ledger.local_ledger(package, enriched, R).collect()
    diffs = [r for r in out if r.source == "Differences"]
    assert len(diffs) == 1 and diffs[0].amount_lc == Decimal("10") and diffs[0].gl_account == "0"
    assert sum(r.amount_lc for r in out if r.account == "A1100000") == Decimal("80")
    assert any(r.account is None and r.amount_lc == Decimal("7") for r in out)


def test_revaluation_worked_example(spark):
    local = spark.createDataFrame(
        [("SAP", "3001", "A1100000", "F15", "0LIA01", "S9999", "BR", D(2024, 1, 1), "1000000000",
          Decimal("1000"), "D1", "t", "PC1", None, "Unit", 100.0)],
        "source string, unit string, account string, flow string, audit_id string, partner string, "
        "scope string, period date, gl_account string, amount_lc decimal(28,6), document_number string, "
        "line_text string, profit_center string, currency string, unit_description string, conso_pct double",
    )
    group_rows = spark.createDataFrame(
        [("BR", D(2024, 1, 1), "3001", "A1100000", "F15", "S9999", "0LIA01", "-", "-", Decimal("520"))],
        "scope string, period date, unit string, account string, flow string, partner string, "
        "audit_id string, dim_le string, dim_nu string, amount_eur decimal(28,6)",
    )
    scopes = _scopes(spark, [("3001", D(2024, m, 1), "Unit", "Full", 100.0, 100.0, 100.0, "BR", "XXX")
                             for m in (1, 2, 3)])
    rates = spark.createDataFrame(
        [("XXX", D(2024, m, 1), c, c, None) for m, c in ((1, 2.0), (2, 2.5), (3, 4.0))],
        "currency string, period date, rate_close double, rate_avg double, rate_open double",
    )
    lrows = local.unionByName(local.withColumn("period", F.lit(D(2024, 3, 1))).withColumn(
        "amount_lc", F.lit(Decimal("0")).cast("decimal(28,6)")))
    out = revaluation.revalued_ledger(lrows, group_rows, scopes, rates, R).collect()
    got = sorted((r.period.month, r.source, r.entry_kind, r.amount_lc, round(r.amount_eur, 6)) for r in out)
    assert got == sorted([
        (1, "SAP", "Original", Decimal("1000.000000"), 500.0),
        (1, "Differences Consol", "Original", None, 20.0),
        (2, "SAP", "Revaluation", None, -100.0),
        (2, "Differences Consol", "Original", None, 100.0),
        (3, "SAP", "Revaluation", None, -150.0),
        (3, "Differences Consol", "Original", None, 150.0),
    ])
    by_month = {}
    for r in out:
        by_month[r.period.month] = by_month.get(r.period.month, 0) + r.amount_eur
    assert by_month == pytest.approx({1: 520.0, 2: 0.0, 3: 0.0})


def test_constant_rates_give_no_revaluation(spark):
    local = spark.createDataFrame(
        [("SAP", "3001", "A1", "F15", "0LIA01", "S9999", "BR", D(2024, m, 1), "1", Decimal(100 * m), "D", "t",
          "", None, "U", 1.0) for m in (1, 2, 3)],
        "source string, unit string, account string, flow string, audit_id string, partner string, "
        "scope string, period date, gl_account string, amount_lc decimal(28,6), document_number string, "
        "line_text string, profit_center string, currency string, unit_description string, conso_pct double",
    )
    empty_group = spark.createDataFrame([], "scope string, period date, unit string, account string, flow string, "
                                            "partner string, audit_id string, dim_le string, dim_nu string, "
                                            "amount_eur decimal(28,6)")
    scopes = _scopes(spark, [("3001", D(2024, m, 1), "U", "Full", 1.0, 1.0, 1.0, "BR", "XXX") for m in (1, 2, 3)])
    rates = spark.createDataFrame([("XXX", D(2024, m, 1), 1.25, 1.25, None) for m in (1, 2, 3)],
                                  "currency string, period date, rate_close double, rate_avg double, "
                                  "rate_open double")
    out = revaluation.revalued_ledger(local, empty_group, scopes, rates, R)
    assert out.filter(F.col("entry_kind") == "Revaluation").count() == 0
    assert {r.profit_center for r in out.collect() if r.source == "SAP"} == {"30010000"}


def test_opening_rate_is_previous_december(spark):
    fx = spark.createDataFrame(
        [("Actual", "USD", D(2022, 12, 1), 1.1, 1.0), ("Actual", "USD", D(2023, 1, 1), 1.25, 1.2),
         ("Budget", "USD", D(2023, 1, 1), 9.0, 9.0), (None, "BRL", D(2023, 1, 1), 5.0, 5.0)],
        "scenario string, currency string, period date, fx_rate_final double, fx_rate_avg double",
    )
    got = {(r.currency, r.period): (r.rate_close, r.rate_avg, r.rate_open)
           for r in rate_table(fx, D(2023, 1, 1)).collect()}
    assert got == {("USD", D(2023, 1, 1)): (1.25, 1.2, 1.1), ("BRL", D(2023, 1, 1)): (5.0, 5.0, None)}


def test_thresholds(spark):
    lite = spark.createDataFrame(
        [("u1", D(2024, 1, 1), -10.0), ("u1", D(2024, 2, 1), 3.0),
         ("u2", D(2024, 1, 1), 9.99), ("u2", D(2024, 2, 1), -9.99), ("u3", D(2024, 1, 1), 1.0)],
        "unit string, period date, amount_eur double",
    )
    breaches = checks.period_breaches(lite, ["unit"], threshold=10.0).collect()
    assert sorted((r.index_value, r.period.month, r.amount_eur) for r in breaches) == [
        ("u1", 1, -10.0), ("u1", 2, 3.0)
    ]
    summary = checks.period_summary(lite, ["unit"]).collect()
    assert ("u3", 2, 0.0) in {(r.index_value, r.period.month, r.amount_eur) for r in summary}


def test_intercompany_balance_against_brute_force(spark):
    # Made-up units u1..u3 in January and February; u3 joins the group in February.
    dims = spark.createDataFrame(
        [(u, D(2024, m, 1)) for u in ("u1", "u2") for m in (1, 2)] + [("u3", D(2024, 2, 1))],
        "unit string, period date",
    )
    rows = [
        ("u1", "u2", D(2024, 1, 1), 100.0), ("u2", "u1", D(2024, 1, 1), -100.0),
        ("u1", "u2", D(2024, 2, 1), 50.0), ("u1", "u2", D(2024, 2, 1), 50.0),  # repeated row
        ("u2", "u1", D(2024, 2, 1), -80.0),
        ("u3", "u1", D(2024, 1, 1), 7.0),  # u1 is a unit, so this counts for (u1, u3)
        ("u1", "u3", D(2024, 1, 1), 5.0),  # u3 is not a unit in January
        ("u1", "u3", D(2024, 2, 1), 12.0), ("u3", "u1", D(2024, 2, 1), None),
        ("u1", None, D(2024, 1, 1), 9.0), ("u1", "u1", D(2024, 1, 1), 4.0), ("u2", "S9999", D(2024, 1, 1), 3.0),
        (None, "u2", D(2024, 2, 1), 1.0),
    ]
    lite = spark.createDataFrame(rows, "unit string, partner string, period date, amount_eur double")
    got = {
        (r.unit_a, r.unit_b, r.period.month): (r.a_against_b, r.b_against_a, r.net_eur, r.breach)
        for r in checks.intercompany_balance(lite, dims, R).collect()
    }
    members = {(r.unit, r.period) for r in dims.collect()}
    want: dict = {}
    for unit, partner, period, amount in rows:
        if unit is None or partner is None or unit == partner or (partner, period) not in members:
            continue
        a, b = sorted((unit, partner))
        sums = want.setdefault((a, b, period.month), [0.0, 0.0])
        sums[0 if unit == a else 1] += amount or 0.0
    want = {k: (x, y, x + y, abs(x + y) >= R.breach_threshold) for k, (x, y) in want.items()}
    assert got == want
    assert got[("u1", "u2", 2)] == (100.0, -80.0, 20.0, True)


def test_months_that_a_source_does_not_cover(spark):
    extracts = _extract(spark, [("x", "1")], "extracts/2024/01/BR.csv").unionByName(
        _extract(spark, [("x", "1")], "extracts/2024/02/LC/BR.csv"))
    packages = spark.createDataFrame([("packages/2024/01/a.csv",), ("packages/2024/04/a.csv",), (None,)], "source_file string")
    lines = [dict.fromkeys(JOURNAL_COLS) | {"source_file": f, "posting_date": d} for f, d in (
        ("book/A.xlsx", "2024/02/10"), ("book/A.xlsx", "15/02/2024"), ("book/OPENING 2023.xlsx", None))]
    journal_lines = _journal(spark, [tuple(r[c] for c in JOURNAL_COLS) for r in lines])
    got = {tuple(r) for r in audits.calendar_gaps(extracts, packages, journal_lines, R).collect()}
    assert got == {("journal", D(2024, 1, 1), 2), ("group", D(2024, 2, 1), 1), ("package", D(2024, 2, 1), 1),
                   ("group", D(2024, 3, 1), 0), ("package", D(2024, 3, 1), 0), ("journal", D(2024, 3, 1), 0),
                   ("group", D(2024, 4, 1), 1), ("journal", D(2024, 4, 1), 1)}
    assert audits.calendar_gaps(*(t.limit(0) for t in (extracts, packages, journal_lines)), R).count() == 0


def test_differences_that_cancel_each_other(spark):
    rows = [("Differences", "1", a, D(2024, m, 1), Decimal(x)) for a, m, x in (
        ("A1", 1, "5"), ("A2", 1, "-5"), ("A3", 1, "-5"), ("A4", 1, "7"), ("A5", 2, "-7"), ("A6", 1, "0"))]
    rows.append(("SAP", "1", "A7", D(2024, 1, 1), Decimal("-7")))
    local = spark.createDataFrame(rows, "source string, unit string, account string, period date, amount_lc decimal(28,6)").select(
        "*", *[F.lit("x").alias(c) for c in ("flow", "audit_id", "partner", "scope")])
    got = {(r.account, r.offsets) for r in ledger.offsetting_differences(local, R).collect()}
    assert got == {("A1", 2), ("A2", 1), ("A3", 1)}


def test_causes_of_package_differences(spark):
    """One difference for each cause; amounts are package minus journal."""
    key = {"unit": "3001", "account": "A1", "flow": "F15", "audit_id": "0LIA01", "partner": "S9999", "scope": "BR", "period": D(2024, 1, 1)}
    schema = "unit string, account string, flow string, audit_id string, partner string, scope string, period date, "

    def row(amount, **values):
        return (*(key | values).values(), Decimal(amount))

    expected = [
        ("after_close", row(1, period=D(2024, 4, 1))), ("no_package", row(2, unit="3002")), ("no_journal", row(3, unit="3003")),
        ("repeated_lines", row("-6.02", account="A2")), ("account_map", row(-7, account="A3")),
        ("timing", row(8, account="A4")), ("timing", row(-8, account="A4", period=D(2024, 2, 1))),
        ("open", row(9, account="A5")), ("open", row(-9, account="A5", period=D(2024, 3, 1))),
        ("partner", row(10, account="A6")), ("partner", row(-10, account="A6", partner="3002")),
        ("flow", row(11, account="A7")), ("flow", row(-11, account="A7", flow="F20")),
        ("account", row(12, account="A8", partner="3004")), ("account", row(-12, account="A9", partner="3004"))]
    local = spark.createDataFrame([("Differences", *r) for _, r in expected] + [("Differences", *row(0)), ("SAP", *row(5))],
                                  "source string, " + schema + "amount_lc decimal(28,6)")
    packages = spark.createDataFrame([("packages/2024/03/PCK YTD 03M 2024.csv",), ("packages/2023/12/PCK YTD 12M 2023.csv",)], "source_file string")
    months = [D(2024, m, 1) for m in (1, 2, 3)]
    monthly = spark.createDataFrame([(u, m) for u in ("3001", "3003") for m in months], "unit string, period date")
    # Line 1 came three times, line 2 has a G/L account with two group accounts.
    lines = [("je", 1, "g1", *row("3.01", account="A2"))] * 3 + [("je", 2, "g2", *row(7, account=a)) for a in ("A3", "A10")]
    lines += [("je", 3, "g1", *row(5, unit=u, period=m)) for u in ("3001", "3002") for m in months]
    enriched = spark.createDataFrame(lines, "source_file string, line_no long, gl_account string, " + schema + "amount_lc decimal(28,6)")
    journal_lines = spark.createDataFrame([("je", 1)] * 3 + [("je", 2), ("je", 3)], "source_file string, line_no long")
    account_map = spark.createDataFrame([("g1", "A2"), ("g2", "A3"), ("g2", "A10")], "gl_account string, group_account string")
    got = ledger.difference_causes(local, packages, monthly, journal_lines, enriched, account_map, R).collect()
    assert sorted((r.cause, tuple(r)[:-1]) for r in got) == sorted(expected)


def test_checks_of_a_ledger_that_breaks_them(spark):
    """One ledger row or pair for each summary check, in two months; also each check on its own."""
    def row(**values):
        values = {"source": "SAP", "unit": "3001", "account": "A1100000", "flow": "F15", "audit_id": "0LIA01", "scope": "BR",
                  "period": D(2024, 1, 1), "amount_eur": 0.0} | values
        return tuple(values.values())

    lite = spark.createDataFrame([
        row(account="R6100", amount_eur=12.0), row(account="R6100", amount_eur=-12.0, unit="3002"), row(account="R6200", amount_eur=3.0, period=D(2024, 2, 1)),
        row(account="A1100", amount_eur=-10.0), row(account="P2200", amount_eur=9.0),
        row(account="R6871000", flow="F28", amount_eur=6.0), row(flow="F45", amount_eur=11.0), row(flow="F45", amount_eur=1.0, period=D(2024, 3, 1)),
        row(source="Differences Consol", amount_eur=50.0), row(source="Differences", amount_eur=-20.0, scope=None), row(source="Differences", amount_eur=None),
    ], "source string, unit string, account string, flow string, audit_id string, scope string, period date, amount_eur double")
    got = {}
    for r in checks.close_check_summary(lite, R).collect():
        got.setdefault(r.check, set()).add((r.index_value, r.period.month, r.amount_eur, r.breach))
    assert got["check_result_accounts"] == {("R6100", 1, 0.0, False), ("R6100", 2, 0.0, False), ("R6200", 1, 0.0, False), ("R6200", 2, 3.0, False)}
    assert got["check_balance_accounts"] == {("A1100", 1, -10.0, True), ("P2200", 1, 9.0, False)}
    assert got["check_f28_offset"] == {("3001", 1, 12.0, True)}
    assert got["check_f45_nets"] == {(None, 1, 11.0, True), (None, 3, 1.0, False)}
    assert got["check_consol_differences"] == {("BR", 1, 50.0, True)}
    assert got["check_package_differences"] == {(None, 1, -20.0, True), ("BR", 1, 0.0, False)}
    for name, index in (("check_trial_balance", "unit"), ("check_result_accounts", "account"), ("check_balance_accounts", "account"), ("check_f28_offset", "unit"),
                        ("check_f45_nets", None), ("check_consol_differences", "scope"), ("check_package_differences", "scope")):
        alone = getattr(checks, name)(lite, R).collect()
        assert {(r[index] if index else None, r.period.month, r.amount_eur, r.breach) for r in alone} == got[name]


def test_result_accounts_on_two_flows(spark):
    posted = spark.createDataFrame([("a", "R61", "F10"), ("a", "R62", "F15"), ("a", "A11", "F20"), ("b", "R61", "F10")], "source_file string, account string, flow string")
    assert [tuple(r) for r in journal.check_result_flow(posted).collect()] == [("a", 2)]


def test_missing_rates_of_currencies_in_use(spark):
    """BRL has no rate in February, USD none at all in use; rows count only where they are booked."""
    booked = spark.createDataFrame([("1", D(2024, 1, 1)), ("1", D(2024, 2, 1)), ("1", D(2024, 2, 1))], "unit string, period date")
    scopes = spark.createDataFrame([("1", D(2024, month, 1), "BRL") for month in (1, 2)], "unit string, period date, currency string")
    rates = spark.createDataFrame([("BRL", D(2024, 1, 1), 5.0, 5.0)], "currency string, period date, rate_close double, rate_avg double")
    got = audits.missing_fx_rates(booked, scopes, rates, D(2024, 1, 1)).collect()
    assert [(r.currency, r.period, r.rows) for r in got] == [("BRL", D(2024, 2, 1), 2)]
