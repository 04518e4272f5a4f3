"""The unit-by-month scope dimension and its audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finclose.functions.paths import scope_file_period
from finclose.rules import Rules
from finclose.schema import SCOPE_COLUMNS


def map_scope(df: DataFrame, raw: str, scope_aliases: DataFrame, default: str,
              out: str = "scope") -> DataFrame:
    """Replace the raw scope name by its scope; unlisted names and null give
    ``default``. Names compare exactly."""
    aliases = F.broadcast(scope_aliases.select(
        F.col("raw_scope").alias("_raw_scope"), F.col("scope").alias("_alias_scope")
    ))
    joined = df.join(aliases, df[raw] == aliases["_raw_scope"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_alias_scope"), F.lit(default))).drop(
        "_raw_scope", "_alias_scope"
    )


def scope_file_rows(scope_lines: DataFrame, scope_aliases: DataFrame, rules: Rules) -> DataFrame:
    """One row per scope file line, with its month and mapped scope."""
    rows = scope_lines.select(
        F.col("unit_code").alias("unit"),
        scope_file_period(F.col("source_file")).alias("period"),
        "unit_description",
        F.col("revised_method").alias("method"),
        F.col("revised_conso").cast("double").alias("conso_pct"),
        F.col("revised_own_int").cast("double").alias("own_int_pct"),
        F.col("revised_fin_int").cast("double").alias("fin_int_pct"),
        F.col("scope").alias("_raw_scope_name"),
        F.col("d_cu").alias("currency"),
    )
    return map_scope(rows, "_raw_scope_name", scope_aliases, rules.default_scope).drop(
        "_raw_scope_name"
    )


def build_scope_dimension(scope_lines: DataFrame, extra_units: DataFrame,
                          company_currencies: DataFrame, scope_aliases: DataFrame,
                          rules: Rules) -> DataFrame:
    """Units by month with method, percentages, scope and currency.

    The monthly scope files give the rows; fallback units fill every month
    from January of the first scope year to the last scope month in which the
    files omit them, with the default scope and the company master's currency
    (no match: null; several: one row each). Repeated file rows stay repeated.
    """
    files = scope_file_rows(scope_lines, scope_aliases, rules)
    first = files.agg(F.make_date(F.year(F.min("period")), F.lit(1), F.lit(1))).scalar()
    last = files.agg(F.max("period")).scalar()
    companies = company_currencies.select(
        F.col("sim_co").alias("_sim_co"), F.col("currency")
    )
    fallback = extra_units.join(
        companies, extra_units["unit_code"] == companies["_sim_co"], "left"
    ).select(
        F.col("unit_code").alias("unit"),
        F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("period"),
        "unit_description",
        F.col("revised_method").alias("method"),
        F.col("revised_conso").cast("double").alias("conso_pct"),
        F.col("revised_own_int").cast("double").alias("own_int_pct"),
        F.col("revised_fin_int").cast("double").alias("fin_int_pct"),
        F.lit(rules.default_scope).alias("scope"),
        "currency",
    )
    listed = files.select("unit", "period").distinct()
    gaps = fallback.join(listed, ["unit", "period"], "left_anti")
    return files.select(*SCOPE_COLUMNS).unionByName(gaps.select(*SCOPE_COLUMNS))


def unit_scope_changes(scope_dimension: DataFrame) -> DataFrame:
    """Units whose set of (scope, method, currency) differs from the month before.

    Units without rows in the calendar month before give no row.
    """
    triple = F.struct("scope", "method", "currency")
    text = F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in ("scope", "method", "currency")])
    states = scope_dimension.groupBy("unit", "period").agg(
        F.array_sort(F.collect_set(triple)).alias("_set"),
        F.array_join(F.array_sort(F.collect_set(text)), ";").alias("_state"),
    )
    prev = states.select(
        F.col("unit").alias("_unit"),
        F.add_months("period", 1).alias("_next"),
        F.col("_set").alias("_prev_set"),
        F.col("_state").alias("prev_state"),
    )
    joined = states.join(
        prev, (states["unit"] == prev["_unit"]) & (states["period"] == prev["_next"]), "inner"
    )
    return joined.filter(~F.col("_set").eqNullSafe(F.col("_prev_set"))).select(
        "unit", "period", "prev_state", F.col("_state").alias("new_state")
    )


def _repeated_keys(df: DataFrame, dimension: str, key_cols, value_cols) -> DataFrame:
    key_value = F.concat_ws(
        "|", *[F.coalesce(F.date_format(c, "yyyy-MM-dd") if is_date else c.cast("string"), F.lit(""))
               for c, is_date in key_cols]
    )
    keyed = df.select(key_value.alias("key_value"), *value_cols)
    distinct_rows = keyed.groupBy("key_value", *value_cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("key_value")
        .agg(F.sum("_n").cast("long").alias("occurrences"),
             F.count(F.lit(1)).cast("long").alias("distinct_rows"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(dimension).alias("dimension"), "key_value", "occurrences", "distinct_rows")
    )


def dimension_key_uniqueness(account_map: DataFrame, scope_lines: DataFrame,
                             company_currencies: DataFrame, fx_rates: DataFrame,
                             budget: str = "Budget") -> DataFrame:
    """Dimension keys found in more than one row, with how many distinct rows
    they have; each repeat multiplies fact rows in lookups. Keys compare exactly."""
    scope_values = [c for c in scope_lines.columns if c not in ("source_file", "line_no")]
    scopes = scope_lines.withColumn("_period", scope_file_period(F.col("source_file")))
    rates = fx_rates.filter(~F.col("scenario").eqNullSafe(budget))
    parts = [
        _repeated_keys(account_map, "account_map", [(F.col("gl_account"), False)], account_map.columns),
        _repeated_keys(scopes, "scope", [(F.col("unit_code"), False), (F.col("_period"), True)], scope_values),
        _repeated_keys(company_currencies, "company", [(F.col("sim_co"), False)], company_currencies.columns),
        _repeated_keys(rates, "rates", [(F.col("currency"), False), (F.col("period"), True)], fx_rates.columns),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

