"""Business codes and thresholds of the monthly close.

Every literal code the close depends on lives here, so that a group with other
codes can run the same jobs by passing its own ``Rules``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Partner code for third parties and the audit id journal postings carry.
    third_party: str = "S9999"
    journal_audit_id: str = "0LIA01"

    # Scope given to units without a known scope, and the bridge scope that
    # replaces the consolidated scope in the group ledger.
    default_scope: str = "OTHER"
    bridge_scope: str = "CH"

    # Flow codes with rules attached: opening, result, default, fixed-asset
    # addition, no local amount, closing total.
    opening_flow: str = "F00"
    result_flow: str = "F10"
    default_flow: str = "F15"
    addition_flow: str = "F20"
    no_rate_flow: str = "F80"
    closing_flow: str = "F99"

    # The account that never counts on the result flow.
    excluded_account: str = "P8800000"

    # Journal flow-type code for fixed-asset additions, and the account
    # prefixes whose blank flow type also means an addition.
    addition_flow_type: str = "120"
    addition_accounts: tuple[str, ...] = ("A42", "A43", "A44")

    # Packages: account classes kept, flow prefixes dropped, unit prefix kept,
    # and the analysis columns that must all be empty for a row to count.
    account_classes: tuple[str, ...] = ("A", "P", "R")
    dropped_flow_prefixes: tuple[str, ...] = ("FA", "FB")
    package_unit_prefix: str = "3"
    analysis_columns: tuple[str, ...] = (
        "d_clientes", "d_produtos", "d_t2", "d_le", "d_nu",
        "d_dest", "d_area", "d_mu", "d_pmu",
    )

    # G/L accounts dropped from the local ledger: above the bound, or listed.
    gl_upper_bound: int = 8800000000
    gl_excluded: tuple[int, ...] = (2629900999,)

    # Journal files holding opening balances carry this word in their name.
    opening_marker: str = "OPENING"

    # Journal date formats, tried in this order, with the shape each needs.
    date_formats: tuple[tuple[str, str], ...] = (
        ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
        ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
        ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    )

    # Ledger sources and entry kinds.
    journal_source: str = "SAP"
    package_difference: str = "Differences"
    consolidation_difference: str = "Differences Consol"
    original: str = "Original"
    revaluation: str = "Revaluation"
    partner_external: str = "External"

    # Revalued rows at or below this absolute EUR amount are immaterial.
    materiality: float = 0.01
    # A check breaches when a period reaches this absolute EUR amount.
    breach_threshold: float = 10.0

    # First month of the rate table.
    first_rate_period: dt.date = dt.date(2023, 1, 1)

    # Financial result accounts that flow F28 must offset.
    f28_accounts: tuple[str, ...] = (
        "R6833600", "R6871000", "R6872000", "R6873000", "R6874000",
        "R6875000", "R6876000", "R6876100", "R6876200", "R6876300",
        "R6876900", "R6878000", "R6879000",
    )

    # Sign checks: (check name, account prefix, flow, sign that is wrong).
    sign_checks: tuple[tuple[str, str, str, int], ...] = (
        ("check_a42_sign", "A42", "F20", -1),
        ("check_a43_sign", "A43", "F30", 1),
        ("check_a44_sign", "A44", "F32", 1),
    )


DEFAULT_RULES = Rules()
