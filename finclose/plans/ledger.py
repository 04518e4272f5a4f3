"""The local ledger: journal postings reconciled to the monthly packages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from finclose.functions.codes import gl_excluded, is_true
from finclose.functions.paths import month_folder
from finclose.operators.differences import difference_rows
from finclose.operators.dimensions import bounded_broadcast
from finclose.rules import Rules
from finclose.schema import LOCAL_KEY, LOCAL_LEDGER_COLUMNS, MONEY, MONEY_SUM


def package_differences(package_monthly: DataFrame, enriched_journal: DataFrame) -> DataFrame:
    """Per local key without a null part: packages minus journal, unrounded,
    zeros kept; keys on one side only still get a row."""
    return difference_rows(package_monthly, enriched_journal, LOCAL_KEY, ["amount_lc"])


def offsetting_differences(local_ledger: DataFrame, rules: Rules) -> DataFrame:
    """Package differences that others of the same unit and month cancel exactly,
    the usual sign of a posting on the wrong key; ``offsets`` counts those others.

    Opposite amounts are counted before the join, so it adds no rows however often
    an amount repeats.
    """
    rows = local_ledger.filter((F.col("source") == rules.package_difference) & (F.col("amount_lc") != 0)).select(
        *LOCAL_KEY, F.col("amount_lc").cast(MONEY).alias("amount_lc"))
    opposite = rows.groupBy(
        F.col("unit").alias("_unit"), F.col("period").alias("_period"), (-F.col("amount_lc")).alias("_amount")
    ).agg(F.count("*").alias("offsets"))
    return rows.join(
        opposite, (F.col("unit") == F.col("_unit")) & (F.col("period") == F.col("_period"))
        & (F.col("amount_lc") == F.col("_amount")),
    ).select("unit", "account", "flow", "audit_id", "partner", "scope", "period", "amount_lc", "offsets")


def local_ledger(package_monthly: DataFrame, enriched_journal: DataFrame, rules: Rules) -> DataFrame:
    """Journal postings plus difference rows that make them add up to the
    packages on every key, then without the excluded G/L accounts.

    The exclusion runs after the reconciliation, so the ledger misses the
    packages by the excluded postings; difference rows carry G/L ``0`` and
    are never excluded.
    """
    journal = enriched_journal.select(
        F.lit(rules.journal_source).alias("source"),
        *[c for c in LOCAL_LEDGER_COLUMNS if c != "source"],
    )
    diffs = package_differences(package_monthly, enriched_journal).select(
        F.lit(rules.package_difference).alias("source"),
        *LOCAL_KEY,
        F.lit("0").alias("gl_account"),
        F.col("amount_lc").cast(MONEY).alias("amount_lc"),
        F.lit(None).cast("string").alias("document_number"),
        F.lit(None).cast("string").alias("line_text"),
        F.lit(None).cast("string").alias("profit_center"),
        F.lit(None).cast("string").alias("currency"),
        F.lit(None).cast("string").alias("unit_description"),
        F.lit(None).cast("double").alias("conso_pct"),
    )
    return (
        journal.unionByName(diffs)
        .filter(~gl_excluded(F.col("gl_account"), rules.gl_upper_bound, rules.gl_excluded))
        .select(*LOCAL_LEDGER_COLUMNS)
    )


def difference_causes(local_ledger_rows: DataFrame, package_rows: DataFrame, package_monthly: DataFrame, journal_lines: DataFrame,
                      enriched_journal: DataFrame, account_map: DataFrame, rules: Rules) -> DataFrame:
    """Package differences with their likely cause, the first of these that holds:

    - ``after_close``, ``no_package``, ``no_journal``: the month is later than every package,
      or one of the two books has nothing of the unit in that month.
    - ``repeated_lines``, ``account_map``: the difference vanishes if repeated journal lines count
      once, or without the lines whose G/L account is mapped more than once.
    - ``timing``: the month before or after has the opposite difference.
    - ``partner``, ``flow``, ``account``: the differences of all partners, flows or accounts cancel out.
    - ``open``: none of these.
    """
    rows = local_ledger_rows.filter((F.col("source") == rules.package_difference) & (F.col("amount_lc") != 0)).select(
        *LOCAL_KEY, F.col("amount_lc").cast(MONEY).alias("amount_lc"))

    # Only lines that one of the two corrections touches are summed. Copies of a line are mapped
    # alike, so their sum divides evenly.
    copies = journal_lines.groupBy("source_file", "line_no").agg(F.count(F.lit(1)).alias("_copies")).filter("_copies > 1")
    mapped_often = account_map.groupBy("gl_account").agg(F.count(F.lit(1)).alias("_mapped")).filter("_mapped > 1")
    touched = (enriched_journal.select("source_file", "line_no", "gl_account", *LOCAL_KEY, "amount_lc")
               .join(bounded_broadcast(copies), ["source_file", "line_no"], "left")
               .join(bounded_broadcast(mapped_often), "gl_account", "left")
               .filter("_copies IS NOT NULL OR _mapped IS NOT NULL"))
    count = F.coalesce("_copies", F.lit(1)).cast("decimal(10,0)")
    corrections = touched.groupBy(*LOCAL_KEY, count.alias("_count")).agg(
        F.sum("amount_lc").cast(MONEY_SUM).alias("_all"), F.sum(F.when(F.col("_mapped") > 1, F.col("amount_lc"))).alias("_often")
    ).groupBy(*LOCAL_KEY).agg(F.sum((F.col("_all") * (F.col("_count") - 1) / F.col("_count")).cast(MONEY_SUM)).alias("_surplus"),
                              F.sum("_often").alias("_often"))

    unit_month = ["unit", "period"]
    in_package = package_monthly.select(*unit_month, F.lit(True).alias("_in_package")).distinct()
    in_journal = enriched_journal.select(*unit_month, F.lit(True).alias("_in_journal")).distinct()
    rows = rows.join(corrections, list(LOCAL_KEY), "left").join(bounded_broadcast(in_package), unit_month, "left").join(
        bounded_broadcast(in_journal), unit_month, "left")

    def others(key: str) -> WindowSpec:
        """Differences that agree in all key columns but ``key``."""
        return Window.partitionBy(*[k for k in LOCAL_KEY if k != key])

    amount, period, months = F.col("amount_lc"), F.col("period"), others("period").orderBy("period")
    last_package = package_rows.agg(F.max(month_folder(F.col("source_file")))).scalar()
    tests = {
        "after_close": period > last_package,
        "no_package": F.col("_in_package").isNull(),
        "no_journal": F.col("_in_journal").isNull(),
        "repeated_lines": amount + F.col("_surplus") == 0,
        "account_map": amount + F.col("_often") == 0,
        "timing": is_true((F.lag(period).over(months) == F.add_months(period, -1)) & (F.lag(amount).over(months) == -amount))
        | is_true((F.lead(period).over(months) == F.add_months(period, 1)) & (F.lead(amount).over(months) == -amount)),
        **{key: F.sum(amount).over(others(key)) == 0 for key in ("partner", "flow", "account")},
    }
    cause = F.coalesce(*[F.when(test, name) for name, test in tests.items()], F.lit("open"))
    return rows.select(*LOCAL_KEY, "amount_lc", cause.alias("cause"))


def unexplained_balance(local_ledger_rows: DataFrame, rules: Rules) -> DataFrame:
    """Per unit, account and month: the package balance the journal does not
    explain, i.e. the sum of the difference rows, where it is not zero."""
    return (
        local_ledger_rows.filter(F.col("source") == rules.package_difference)
        .groupBy("unit", "account", "period")
        .agg(F.sum("amount_lc").cast(MONEY_SUM).alias("amount_lc"))
        .filter(F.col("amount_lc") != 0)
    )


def postings_after_close(package_monthly: DataFrame, enriched_journal: DataFrame) -> DataFrame:
    """Journal lines and amount per unit and month after the last package month."""
    last = package_monthly.agg(F.max("period")).scalar()
    return (
        enriched_journal.filter(F.col("period") > last)
        .groupBy("unit", "period")
        .agg(
            F.count(F.lit(1)).cast("long").alias("lines"),
            F.coalesce(F.sum("amount_lc"), F.lit(0)).cast(MONEY_SUM).alias("amount_lc"),
        )
    )
