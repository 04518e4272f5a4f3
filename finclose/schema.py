"""Column types and the column lists of the stage tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Money is held in decimal so that sums are exact and order-independent.
MONEY = T.DecimalType(28, 6)
MONEY_SUM = T.DecimalType(38, 6)

# The reconciliation key of the local books.
LOCAL_KEY = ("unit", "account", "flow", "audit_id", "partner", "scope", "period")

# Key of the group ledger without scope and period.
GROUP_KEY = ("unit", "account", "flow", "partner", "audit_id", "dim_le", "dim_nu")

GROUP_YTD_COLUMNS = (
    "scope", "period", "lc", "unit", "account", "flow", "partner", "audit_id",
    "dim_le", "dim_nu", "amount_eur",
)

GROUP_MONTHLY_COLUMNS = (
    "scope", "period", "unit", "account", "flow", "partner", "audit_id",
    "dim_le", "dim_nu", "amount_eur",
)

PACKAGE_MONTHLY_COLUMNS = (
    "unit", "account", "flow", "audit_id", "partner", "period", "scope", "amount_lc",
)

SCOPE_COLUMNS = (
    "unit", "period", "unit_description", "method", "conso_pct", "own_int_pct",
    "fin_int_pct", "scope", "currency",
)

ENRICHED_JOURNAL_COLUMNS = (
    "source_file", "line_no", "unit", "gl_account", "account", "partner",
    "flow_type", "flow", "audit_id", "posting_date", "document_date", "period",
    "amount_lc", "amount_doc", "gl_amount", "document_number", "document_type",
    "line_text", "profit_center", "scope", "unit_description", "method",
    "conso_pct", "partner_method", "currency",
)

LOCAL_LEDGER_COLUMNS = (
    "source", "unit", "account", "flow", "audit_id", "partner", "scope", "period",
    "gl_account", "amount_lc", "document_number", "line_text", "profit_center",
    "currency", "unit_description", "conso_pct",
)

# Key of revaluation and consolidation differences.
REVALUATION_KEY = (
    "unit", "account", "flow", "audit_id", "partner", "scope", "currency",
    "dim_le", "dim_nu",
)

REVALUED_COLUMNS = (
    "source", "entry_kind", "unit", "account", "flow", "audit_id", "partner",
    "scope", "currency", "dim_le", "dim_nu", "period", "origin_period",
    "gl_account", "profit_center", "document_number", "line_text", "conso_pct",
    "amount_lc", "fx", "amount_eur",
)

# The sixteen reporting keys of the lite ledger.
LITE_KEY = (
    "source", "entry_kind", "unit", "account", "flow", "audit_id", "partner",
    "scope", "currency", "dim_le", "dim_nu", "period", "gl_account",
    "profit_center", "fx", "conso_pct",
)

LITE_COLUMNS = LITE_KEY + ("amount_lc", "amount_eur")

JOURNAL_COLUMNS = (
    "source_file", "line_no", "company_code", "gl_account", "trading_partner",
    "flow_type", "amount_lc", "amount_doc", "gl_amount", "posting_date",
    "document_date", "entry_date", "year_month", "document_number",
    "document_type", "header_text", "line_text", "item", "reference",
    "reversed_with", "assignment", "user_name", "document_currency",
    "local_currency", "profit_center", "cost_center", "account", "asset",
    "customer", "vendor", "order_no", "wbs_element", "purchasing_doc", "material",
)

# Journal columns that some workbooks leave out entirely.
OPTIONAL_JOURNAL_COLUMNS = (
    "flow_type", "item", "profit_center", "cost_center", "account", "asset",
    "customer", "vendor",
)

JOURNAL_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "line_no" else T.StringType())
        for c in JOURNAL_COLUMNS
    ]
)
