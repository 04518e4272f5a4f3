"""DuckDB SQL stating what the close's jobs return, as independent checks.

Each constant is one statement over the raw input tables registered as views
under their names. The SQL is written in a different form from the Spark
plans on purpose: monthly movements and reconciliations use explicit full
outer joins of this month against last month, or of one side against the
other, instead of signed contributions.
"""

from __future__ import annotations

# Extract lines split into key, reason and signed amount (hundredths to EUR).
_EXTRACT_LINES = r"""
extract_parsed AS (
    SELECT source_file, line_no, c0, c2,
           split_part(regexp_extract(source_file, '([^/]*)$', 1), ' ', 1) AS scope,
           make_date(CAST(regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{2})/', 2) AS INTEGER),
                     CAST(regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{2})/', 3) AS INTEGER), 1) AS period,
           contains(source_file, '/LC/') AS lc,
           string_split(c0, '/') AS parts
    FROM extract_lines
),
extract_keyed AS (
    SELECT source_file, line_no, c0, c2, scope, period, lc,
           parts[1] AS unit, parts[2] AS account, parts[3] AS raw_flow, parts[4] AS partner,
           parts[5] AS audit_id,
           CASE WHEN parts[6] IS NULL OR parts[6] IN ('', 'nan') THEN '-' ELSE parts[6] END AS dim_le,
           CASE WHEN parts[7] IS NULL OR parts[7] IN ('', 'nan') THEN '-' ELSE parts[7] END AS dim_nu,
           CASE
               WHEN c0 IS NULL THEN 'blank'
               WHEN len(parts) <> 7 THEN 'bad_key'
               WHEN parts[2] = 'P8800000' AND parts[3] = 'F10' THEN 'p8800000_f10'
               WHEN NOT starts_with(parts[2], 'R') AND parts[3] = 'F99' THEN 'balance_on_f99'
               WHEN starts_with(parts[2], 'R') AND parts[3] <> 'F99' THEN 'result_off_f99'
               WHEN parts[4] = 'S9999' THEN 'reported_third_party'
           END AS reason,
           CAST(CAST(CASE WHEN c2 IS NULL OR c2 = '-' THEN 0 ELSE TRY_CAST(c2 AS DECIMAL(28, 0)) END
                     AS DECIMAL(28, 6)) * 0.01 AS DECIMAL(28, 6)) AS cents_eur
    FROM extract_parsed
),
extract_kept AS (
    SELECT scope, period, lc, unit, account,
           CASE WHEN starts_with(account, 'R') THEN 'F10' ELSE raw_flow END AS flow,
           partner, audit_id, dim_le, dim_nu,
           CASE WHEN starts_with(account, 'P') OR starts_with(account, 'R') THEN -cents_eur ELSE cents_eur END
               AS amount_eur
    FROM extract_keyed
    WHERE reason IS NULL
),
group_ytd AS (
    SELECT scope, period, lc, unit, account, flow, partner, audit_id, dim_le, dim_nu, amount_eur
    FROM extract_kept WHERE partner <> ''
    UNION ALL
    SELECT scope, period, lc, unit, account, flow, 'S9999' AS partner, audit_id, dim_le, dim_nu,
           CAST(COALESCE(SUM(CASE WHEN partner = '' THEN amount_eur ELSE -amount_eur END), 0) AS DECIMAL(28, 6))
    FROM extract_kept
    GROUP BY scope, period, lc, unit, account, flow, audit_id, dim_le, dim_nu
)
"""

GROUP_EXTRACT_YTD_SQL = "WITH " + _EXTRACT_LINES + "SELECT * FROM group_ytd"

EXTRACT_REJECTIONS_SQL = (
    "WITH " + _EXTRACT_LINES
    + "SELECT source_file, line_no, c0, c2, reason FROM extract_keyed WHERE reason IS NOT NULL"
)

MISSING_EXTRACT_MONTHS_SQL = r"""
WITH files AS (
    SELECT DISTINCT split_part(regexp_extract(source_file, '([^/]*)$', 1), ' ', 1) AS scope,
           make_date(CAST(regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{2})/', 2) AS INTEGER),
                     CAST(regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{2})/', 3) AS INTEGER), 1) AS period
    FROM extract_lines WHERE NOT contains(source_file, '/LC/')
),
months AS (
    SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period
    FROM files
)
SELECT a.scope, m.period
FROM scope_aliases a CROSS JOIN months m
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.scope = a.scope AND f.period = m.period)
"""

# Monthly group movements: this month's YTD against last month's, full outer join.
_GROUP_MONTHLY = _EXTRACT_LINES + r""",
files AS (
    SELECT DISTINCT scope, period FROM extract_parsed WHERE NOT lc
),
last_month AS (
    SELECT max(period) AS last FROM (
        SELECT f.period FROM files f JOIN scope_aliases a ON a.scope = f.scope
        GROUP BY f.period HAVING count(DISTINCT f.scope) =
            (SELECT count(DISTINCT f.scope) FROM files f JOIN scope_aliases a ON a.scope = f.scope)
    )
),
ytd AS (
    SELECT scope, period, unit, account, flow, partner, audit_id, dim_le, dim_nu, SUM(amount_eur) AS ytd
    FROM group_ytd
    WHERE NOT lc AND period <= (SELECT last FROM last_month)
    GROUP BY ALL
),
moved AS (
    SELECT COALESCE(c.scope, p.scope) AS scope, COALESCE(c.period, p.next_period) AS period,
           COALESCE(c.unit, p.unit) AS unit, COALESCE(c.account, p.account) AS account,
           COALESCE(c.flow, p.flow) AS flow, COALESCE(c.partner, p.partner) AS partner,
           COALESCE(c.audit_id, p.audit_id) AS audit_id, COALESCE(c.dim_le, p.dim_le) AS dim_le,
           COALESCE(c.dim_nu, p.dim_nu) AS dim_nu,
           COALESCE(c.ytd, 0) - COALESCE(p.ytd, 0) AS amount
    FROM ytd c
    FULL OUTER JOIN (
        SELECT *, CAST(period + INTERVAL 1 MONTH AS DATE) AS next_period FROM ytd
        WHERE month(period) < 12 AND CAST(period + INTERVAL 1 MONTH AS DATE) <= (SELECT last FROM last_month)
    ) p
      ON c.scope = p.scope AND c.period = p.next_period AND c.unit = p.unit AND c.account = p.account
     AND c.flow = p.flow AND c.partner = p.partner AND c.audit_id = p.audit_id
     AND c.dim_le = p.dim_le AND c.dim_nu = p.dim_nu
),
consolidated AS (
    SELECT m.* FROM moved m JOIN scope_aliases a ON a.scope = m.scope AND a.is_consolidated
),
individual AS (
    SELECT m.* FROM moved m JOIN scope_aliases a ON a.scope = m.scope AND NOT a.is_consolidated
),
individual_sum AS (
    SELECT period, unit, account, flow, partner, audit_id, dim_le, dim_nu, SUM(amount) AS amount
    FROM individual GROUP BY ALL
),
bridge AS (
    SELECT 'CH' AS scope, COALESCE(c.period, i.period) AS period, COALESCE(c.unit, i.unit) AS unit,
           COALESCE(c.account, i.account) AS account, COALESCE(c.flow, i.flow) AS flow,
           COALESCE(c.partner, i.partner) AS partner, COALESCE(c.audit_id, i.audit_id) AS audit_id,
           COALESCE(c.dim_le, i.dim_le) AS dim_le, COALESCE(c.dim_nu, i.dim_nu) AS dim_nu,
           COALESCE(c.amount, 0) - COALESCE(i.amount, 0) AS amount
    FROM (SELECT period, unit, account, flow, partner, audit_id, dim_le, dim_nu, SUM(amount) AS amount
          FROM consolidated GROUP BY ALL) c
    FULL OUTER JOIN individual_sum i
      ON c.period = i.period AND c.unit = i.unit AND c.account = i.account AND c.flow = i.flow
     AND c.partner = i.partner AND c.audit_id = i.audit_id AND c.dim_le = i.dim_le AND c.dim_nu = i.dim_nu
),
group_monthly AS (
    SELECT scope, period, unit, account, flow, partner, audit_id, dim_le, dim_nu,
           CAST(round_even(amount, 2) AS DECIMAL(28, 6)) AS amount_eur
    FROM (SELECT * FROM individual UNION ALL SELECT * FROM bridge)
    WHERE round_even(amount, 2) <> 0
)
"""

GROUP_MONTHLY_MOVEMENTS_SQL = "WITH " + _GROUP_MONTHLY + "SELECT * FROM group_monthly"

# Scope dimension: file rows plus fallback units in months the files omit.
_SCOPE_DIMENSION = r"""
scope_file AS (
    SELECT s.unit_code AS unit,
           make_date(CAST(regexp_extract(s.source_file, '(^|/)([0-9]{4})-[0-9]{2}/', 2) AS INTEGER),
                     CAST(regexp_extract(regexp_extract(s.source_file, '([^/]*)$', 1), '([0-9]+)M', 1) AS INTEGER),
                     1) AS period,
           s.unit_description, s.revised_method AS method, CAST(s.revised_conso AS DOUBLE) AS conso_pct,
           CAST(s.revised_own_int AS DOUBLE) AS own_int_pct, CAST(s.revised_fin_int AS DOUBLE) AS fin_int_pct,
           COALESCE(a.scope, 'OTHER') AS scope, s.d_cu AS currency
    FROM scope_lines s LEFT JOIN scope_aliases a ON a.raw_scope = s.scope
),
fallback_months AS (
    SELECT CAST(unnest(generate_series(make_date(year(min(period)), 1, 1), max(period), INTERVAL 1 MONTH)) AS DATE)
               AS period
    FROM scope_file
),
scope_dimension AS (
    SELECT * FROM scope_file
    UNION ALL
    SELECT e.unit_code, m.period, e.unit_description, e.revised_method, CAST(e.revised_conso AS DOUBLE),
           CAST(e.revised_own_int AS DOUBLE), CAST(e.revised_fin_int AS DOUBLE), 'OTHER', c.currency
    FROM extra_units e
    CROSS JOIN fallback_months m
    LEFT JOIN company_currencies c ON c.sim_co = e.unit_code
    WHERE NOT EXISTS (SELECT 1 FROM scope_file f WHERE f.unit = e.unit_code AND f.period = m.period)
)
"""

SCOPE_DIMENSION_SQL = "WITH " + _SCOPE_DIMENSION + "SELECT * FROM scope_dimension"

RATE_TABLE_SQL = r"""
WITH actual AS (SELECT * FROM fx_rates WHERE scenario IS DISTINCT FROM 'Budget')
SELECT r.currency, r.period, r.fx_rate_final AS rate_close, r.fx_rate_avg AS rate_avg, d.fx_rate_final AS rate_open
FROM actual r
LEFT JOIN actual d ON d.currency = r.currency AND d.period = make_date(year(r.period) - 1, 12, 1)
WHERE r.period >= DATE '2023-01-01'
"""

# Packages: filter reasons, then residuals and monthly movements by full outer join.
_PACKAGE_REASON = r"""
CASE
    WHEN d_ac IS NULL OR NOT (starts_with(d_ac, 'A') OR starts_with(d_ac, 'P') OR starts_with(d_ac, 'R'))
        THEN 'account'
    WHEN d_fl IS NULL OR NOT starts_with(d_fl, 'F') OR starts_with(d_fl, 'FA') OR starts_with(d_fl, 'FB')
        THEN 'flow'
    WHEN d_t1 = 'S9999' THEN 'reported_third_party'
    WHEN d_clientes IS NOT NULL OR d_produtos IS NOT NULL OR d_t2 IS NOT NULL OR d_le IS NOT NULL
      OR d_nu IS NOT NULL OR d_dest IS NOT NULL OR d_area IS NOT NULL OR d_mu IS NOT NULL
      OR d_pmu IS NOT NULL THEN 'analysis'
    WHEN d_ac = 'P8800000' AND d_fl = 'F10' THEN 'p8800000_f10'
    WHEN NOT starts_with(d_ac, 'R') AND d_fl = 'F99' THEN 'balance_on_f99'
    WHEN starts_with(d_ac, 'R') AND d_fl <> 'F99' THEN 'result_off_f99'
    WHEN d_ru IS NULL OR NOT starts_with(d_ru, '3') THEN 'unit'
END
"""

PACKAGE_REJECTIONS_SQL = (
    "SELECT source_file, line_no, d_ru, d_ac, d_fl, p_amount, reason FROM (SELECT *, "
    + _PACKAGE_REASON + " AS reason FROM package_rows) WHERE reason IS NOT NULL"
)

_PACKAGE_MONTHLY = _SCOPE_DIMENSION + r""",
package_period AS (
    SELECT *, make_date(CAST(regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{2})/', 2) AS INTEGER),
                        CAST(regexp_extract(source_file, '(^|/)([0-9]{4})/([0-9]{2})/', 3) AS INTEGER), 1)
                  AS file_period
    FROM package_rows
),
package_last AS (SELECT max(file_period) AS last FROM package_period),
package_kept AS (
    SELECT d_ru AS unit, d_ac AS account, CASE WHEN starts_with(d_ac, 'R') THEN 'F10' ELSE d_fl END AS flow,
           d_au AS audit_id, d_t1 AS partner, d_ca, d_dp, d_pe, file_period AS period,
           CAST(CASE WHEN starts_with(d_ac, 'P') OR starts_with(d_ac, 'R') THEN -p_amount ELSE p_amount END
                AS DECIMAL(28, 6)) AS amount
    FROM (SELECT *, """ + _PACKAGE_REASON + r""" AS reason FROM package_period)
    WHERE reason IS NULL
),
package_residual AS (
    SELECT unit, account, flow, audit_id, partner, period, amount FROM package_kept WHERE partner IS NOT NULL
    UNION ALL
    SELECT unit, account, flow, audit_id, 'S9999', period,
           COALESCE(SUM(CASE WHEN partner IS NULL THEN amount ELSE -amount END), 0)
    FROM package_kept GROUP BY unit, account, flow, audit_id, d_ca, d_dp, d_pe, period
),
package_ytd AS (
    SELECT unit, account, flow, audit_id, partner, period, SUM(amount) AS ytd
    FROM package_residual WHERE amount <> 0 GROUP BY ALL
),
package_moved AS (
    SELECT COALESCE(c.unit, p.unit) AS unit, COALESCE(c.account, p.account) AS account,
           COALESCE(c.flow, p.flow) AS flow, COALESCE(c.audit_id, p.audit_id) AS audit_id,
           COALESCE(c.partner, p.partner) AS partner, COALESCE(c.period, p.next_period) AS period,
           COALESCE(c.ytd, 0) - COALESCE(p.ytd, 0) AS amount
    FROM package_ytd c
    FULL OUTER JOIN (
        SELECT *, CAST(period + INTERVAL 1 MONTH AS DATE) AS next_period FROM package_ytd
        WHERE month(period) < 12 AND CAST(period + INTERVAL 1 MONTH AS DATE) <= (SELECT last FROM package_last)
    ) p
      ON c.unit = p.unit AND c.account = p.account AND c.flow = p.flow AND c.audit_id = p.audit_id
     AND c.partner = p.partner AND c.period = p.next_period
),
package_monthly AS (
    SELECT m.unit, m.account, m.flow, m.audit_id, m.partner, m.period, COALESCE(s.scope, 'OTHER') AS scope,
           CAST(round_even(m.amount, 2) AS DECIMAL(28, 6)) AS amount_lc
    FROM package_moved m
    LEFT JOIN (SELECT DISTINCT unit, period, scope FROM scope_dimension) s
      ON s.unit = m.unit AND s.period = m.period
    WHERE round_even(m.amount, 2) <> 0
)
"""

PACKAGE_MONTHLY_MOVEMENTS_SQL = "WITH " + _PACKAGE_MONTHLY + "SELECT * FROM package_monthly"

# Journal: parsing, mapping and enrichment.
_JOURNAL_DATE = r"""
COALESCE(
    CASE WHEN regexp_full_match({c}, '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y/%m/%d') AS DATE) END,
    CASE WHEN regexp_full_match({c}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime({c}, '%d/%m/%Y') AS DATE) END,
    CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) END
)
"""


def _date(col: str) -> str:
    return _JOURNAL_DATE.format(c=col)


_ENRICHED_JOURNAL = _PACKAGE_MONTHLY + r""",
journal_parsed AS (
    SELECT j.*, contains(regexp_extract(source_file, '([^/]*)$', 1), 'OPENING') AS opening,
           CASE WHEN contains(regexp_extract(source_file, '([^/]*)$', 1), 'OPENING')
                THEN make_date(CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), 'OPENING ([0-9]{4})', 1)
                                    AS INTEGER), 1, 1)
                ELSE """ + _date("posting_date") + r""" END AS posting,
           """ + _date("document_date") + r""" AS document,
           TRY_CAST(replace(amount_lc, ',', '') AS DECIMAL(28, 6)) AS lc,
           TRY_CAST(replace(amount_doc, ',', '') AS DECIMAL(28, 6)) AS doc,
           TRY_CAST(replace(gl_amount, ',', '') AS DECIMAL(28, 6)) AS gla
    FROM journal_lines j
),
journal_mapped AS (
    SELECT p.* EXCLUDE (account), m.group_account AS account
    FROM journal_parsed p LEFT JOIN account_map m ON m.gl_account = p.gl_account
    WHERE NOT (p.opening AND COALESCE(starts_with(m.group_account, 'R'), false))
),
enriched_journal AS (
    SELECT j.source_file, j.line_no, j.company_code AS unit, j.gl_account, j.account,
           CASE WHEN j.trading_partner IS NULL OR j.trading_partner IN ('', 'nan') THEN 'S9999'
                ELSE j.trading_partner END AS partner,
           j.flow_type,
           CASE WHEN j.opening THEN 'F00'
                WHEN j.account IS NULL OR starts_with(j.account, 'R') THEN 'F10'
                WHEN j.flow_type = '120' THEN 'F20'
                WHEN (j.flow_type IS NULL OR j.flow_type = '') AND substr(j.account, 1, 3) IN ('A42', 'A43', 'A44')
                    THEN 'F20'
                WHEN regexp_full_match(j.flow_type, 'F[0-9]{2}') THEN j.flow_type
                ELSE 'F15' END AS flow,
           '0LIA01' AS audit_id, j.posting AS posting_date, j.document AS document_date,
           CAST(date_trunc('month', j.posting) AS DATE) AS period,
           j.lc AS amount_lc, j.doc AS amount_doc, j.gla AS gl_amount,
           j.document_number, j.document_type, j.line_text, j.profit_center,
           COALESCE(u.scope, 'OTHER') AS scope, u.unit_description, u.method, u.conso_pct,
           COALESCE(pm.method, 'External') AS partner_method, u.currency
    FROM journal_mapped j
    LEFT JOIN scope_dimension u ON u.unit = j.company_code AND u.period = CAST(date_trunc('month', j.posting) AS DATE)
    LEFT JOIN scope_dimension pm
      ON pm.unit = (CASE WHEN j.trading_partner IS NULL OR j.trading_partner IN ('', 'nan') THEN 'S9999'
                         ELSE j.trading_partner END)
     AND pm.period = CAST(date_trunc('month', j.posting) AS DATE)
)
"""

ENRICHED_JOURNAL_SQL = "WITH " + _ENRICHED_JOURNAL + "SELECT * FROM enriched_journal"

# Local ledger: journal rows plus packages minus journal by full outer join.
_LOCAL_LEDGER = _ENRICHED_JOURNAL + r""",
journal_by_key AS (
    SELECT unit, account, flow, audit_id, partner, scope, period, COALESCE(SUM(amount_lc), 0) AS amount
    FROM enriched_journal
    WHERE unit IS NOT NULL AND account IS NOT NULL AND flow IS NOT NULL AND audit_id IS NOT NULL
      AND partner IS NOT NULL AND scope IS NOT NULL AND period IS NOT NULL
    GROUP BY ALL
),
package_by_key AS (
    SELECT unit, account, flow, audit_id, partner, scope, period, SUM(amount_lc) AS amount
    FROM package_monthly GROUP BY ALL
),
package_differences AS (
    SELECT COALESCE(p.unit, j.unit) AS unit, COALESCE(p.account, j.account) AS account,
           COALESCE(p.flow, j.flow) AS flow, COALESCE(p.audit_id, j.audit_id) AS audit_id,
           COALESCE(p.partner, j.partner) AS partner, COALESCE(p.scope, j.scope) AS scope,
           COALESCE(p.period, j.period) AS period,
           CAST(COALESCE(p.amount, 0) - COALESCE(j.amount, 0) AS DECIMAL(28, 6)) AS amount_lc
    FROM package_by_key p
    FULL OUTER JOIN journal_by_key j
      ON p.unit = j.unit AND p.account = j.account AND p.flow = j.flow AND p.audit_id = j.audit_id
     AND p.partner = j.partner AND p.scope = j.scope AND p.period = j.period
),
local_ledger AS (
    SELECT * FROM (
        SELECT 'SAP' AS source, unit, account, flow, audit_id, partner, scope, period, gl_account, amount_lc,
               document_number, line_text, profit_center, currency, unit_description, conso_pct
        FROM enriched_journal
        UNION ALL
        SELECT 'Differences', unit, account, flow, audit_id, partner, scope, period, '0', amount_lc,
               NULL, NULL, NULL, NULL, NULL, NULL
        FROM package_differences
    )
    WHERE NOT COALESCE(TRY_CAST(gl_account AS BIGINT) > 8800000000 OR TRY_CAST(gl_account AS BIGINT) = 2629900999,
                       false)
)
"""

LOCAL_LEDGER_SQL = "WITH " + _LOCAL_LEDGER + "SELECT * FROM local_ledger"

UNEXPLAINED_BALANCE_SQL = "WITH " + _LOCAL_LEDGER + r"""
SELECT unit, account, period, CAST(SUM(amount_lc) AS DECIMAL(38, 6)) AS amount_lc
FROM local_ledger WHERE source = 'Differences'
GROUP BY ALL HAVING SUM(amount_lc) <> 0
"""

# Each cause is looked up among all differences by a subquery of its own.
DIFFERENCE_CAUSES_SQL = "WITH " + _LOCAL_LEDGER + r""",
d AS (
    SELECT unit, account, flow, audit_id, partner, scope, period, amount_lc
    FROM local_ledger WHERE source = 'Differences' AND amount_lc <> 0
),
copies AS (SELECT source_file, line_no, count(*) AS copies FROM journal_lines GROUP BY ALL),
surplus AS (
    SELECT unit, account, flow, audit_id, partner, scope, period, SUM(amount_lc * (n * (copies - 1) // copies)) AS amount
    FROM (SELECT source_file, line_no, gl_account, unit, account, flow, audit_id, partner, scope, period, amount_lc, count(*) AS n
          FROM enriched_journal GROUP BY ALL) JOIN copies USING (source_file, line_no)
    GROUP BY ALL
),
often AS (
    SELECT unit, account, flow, audit_id, partner, scope, period, SUM(amount_lc) AS amount
    FROM enriched_journal
    WHERE gl_account IN (SELECT gl_account FROM account_map GROUP BY gl_account HAVING count(*) > 1)
    GROUP BY ALL
),
by_partner AS (SELECT unit, account, flow, audit_id, scope, period FROM d GROUP BY ALL HAVING SUM(amount_lc) = 0),
by_flow AS (SELECT unit, account, audit_id, partner, scope, period FROM d GROUP BY ALL HAVING SUM(amount_lc) = 0),
by_account AS (SELECT unit, flow, audit_id, partner, scope, period FROM d GROUP BY ALL HAVING SUM(amount_lc) = 0)
SELECT d.*, CASE
    WHEN period > (SELECT max(make_date(CAST(split_part(source_file, '/', -3) AS INTEGER), CAST(split_part(source_file, '/', -2) AS INTEGER), 1))
                   FROM package_rows) THEN 'after_close'
    WHEN (unit, period) NOT IN (SELECT (unit, period) FROM package_monthly) THEN 'no_package'
    WHEN NOT EXISTS (SELECT 1 FROM enriched_journal e WHERE e.unit = d.unit AND e.period = d.period) THEN 'no_journal'
    WHEN EXISTS (SELECT 1 FROM surplus s WHERE (s.unit, s.account, s.flow, s.audit_id, s.partner, s.scope, s.period)
                 = (d.unit, d.account, d.flow, d.audit_id, d.partner, d.scope, d.period) AND s.amount = -d.amount_lc) THEN 'repeated_lines'
    WHEN EXISTS (SELECT 1 FROM often s WHERE (s.unit, s.account, s.flow, s.audit_id, s.partner, s.scope, s.period)
                 = (d.unit, d.account, d.flow, d.audit_id, d.partner, d.scope, d.period) AND s.amount = -d.amount_lc) THEN 'account_map'
    WHEN EXISTS (SELECT 1 FROM d n WHERE (n.unit, n.account, n.flow, n.audit_id, n.partner, n.scope)
                 = (d.unit, d.account, d.flow, d.audit_id, d.partner, d.scope) AND n.amount_lc = -d.amount_lc
                 AND abs(date_diff('month', n.period, d.period)) = 1) THEN 'timing'
    WHEN (unit, account, flow, audit_id, scope, period) IN (SELECT (unit, account, flow, audit_id, scope, period) FROM by_partner) THEN 'partner'
    WHEN (unit, account, audit_id, partner, scope, period) IN (SELECT (unit, account, audit_id, partner, scope, period) FROM by_flow) THEN 'flow'
    WHEN (unit, flow, audit_id, partner, scope, period) IN (SELECT (unit, flow, audit_id, partner, scope, period) FROM by_account) THEN 'account'
    ELSE 'open' END AS cause
FROM d
"""

POSTINGS_AFTER_CLOSE_SQL = "WITH " + _ENRICHED_JOURNAL + r"""
SELECT unit, period, count(*) AS lines, CAST(COALESCE(SUM(amount_lc), 0) AS DECIMAL(38, 6)) AS amount_lc
FROM enriched_journal
WHERE period > (SELECT max(period) FROM package_monthly)
GROUP BY ALL
"""

CONTROL_TOTALS_SQL = "WITH " + _LOCAL_LEDGER + r""",
""" + _GROUP_MONTHLY + r"""
SELECT 'group_monthly' AS stage, scope, period, CAST(COALESCE(SUM(amount_eur), 0) AS DECIMAL(38, 6)) AS amount,
       count(*) AS rows FROM group_monthly GROUP BY ALL
UNION ALL
SELECT 'package_monthly', scope, period, CAST(COALESCE(SUM(amount_lc), 0) AS DECIMAL(38, 6)), count(*)
FROM package_monthly GROUP BY ALL
UNION ALL
SELECT 'local_ledger', scope, period, CAST(COALESCE(SUM(amount_lc), 0) AS DECIMAL(38, 6)), count(*)
FROM local_ledger GROUP BY ALL
"""

UNMAPPED_GL_ACCOUNTS_SQL = r"""
SELECT gl_account, count(*) AS lines, count(DISTINCT company_code) AS units,
       CAST(COALESCE(SUM(TRY_CAST(replace(amount_lc, ',', '') AS DECIMAL(28, 6))), 0) AS DECIMAL(38, 6)) AS amount_lc
FROM journal_lines j
WHERE NOT EXISTS (SELECT 1 FROM account_map m WHERE m.gl_account = j.gl_account AND m.group_account IS NOT NULL)
GROUP BY gl_account
"""

JOURNAL_DUPLICATE_LINES_SQL = r"""
SELECT source_file, line_no, count(*) AS copies
FROM journal_lines
GROUP BY ALL
HAVING count(*) > 1
"""

JOURNAL_PARSE_ERRORS_SQL = r"""
SELECT source_file, line_no, 'posting_date' AS problem, posting_date AS value FROM journal_lines
WHERE NOT contains(regexp_extract(source_file, '([^/]*)$', 1), 'OPENING') AND """ + _date("posting_date") + r""" IS NULL
UNION ALL
SELECT source_file, line_no, 'document_date', document_date FROM journal_lines
WHERE document_date IS NOT NULL AND """ + _date("document_date") + r""" IS NULL
UNION ALL
SELECT source_file, line_no, 'amount', amount_lc FROM journal_lines
WHERE amount_lc IS NOT NULL AND TRY_CAST(replace(amount_lc, ',', '') AS DECIMAL(28, 6)) IS NULL
UNION ALL
SELECT source_file, line_no, 'amount_missing', NULL FROM journal_lines WHERE amount_lc IS NULL
"""

UNITS_WITHOUT_CURRENCY_SQL = "WITH " + _LOCAL_LEDGER + r""",
""" + _GROUP_MONTHLY + r""",
ledger_units AS (
    SELECT unit, period, SUM(g) AS group_rows, SUM(l) AS local_rows FROM (
        SELECT unit, period, 1 AS g, 0 AS l FROM group_monthly
        UNION ALL SELECT unit, period, 0, 1 FROM local_ledger
    ) GROUP BY ALL
)
SELECT * FROM ledger_units u
WHERE NOT EXISTS (SELECT 1 FROM scope_dimension s
                  WHERE s.unit = u.unit AND s.period = u.period AND s.currency IS NOT NULL)
"""

# Revalued ledger from explicit as-of snapshots: every local row of the year so
# far restated at each month's rate, revaluation as the change between
# consecutive snapshots, differences as group minus what is booked each month.
_REVALUED_LEDGER = _LOCAL_LEDGER + r""",
""" + _GROUP_MONTHLY + r""",
rates AS (
    SELECT r.currency, r.period, r.fx_rate_final AS rate_close, r.fx_rate_avg AS rate_avg
    FROM fx_rates r WHERE r.scenario IS DISTINCT FROM 'Budget' AND r.period >= DATE '2023-01-01'
),
last_local AS (SELECT max(period) AS last FROM local_ledger),
local_c AS (
    SELECT l.* EXCLUDE (currency), d.currency, '-' AS dim_le, '-' AS dim_nu
    FROM local_ledger l LEFT JOIN scope_dimension d ON d.unit = l.unit AND d.period = l.period
    WHERE l.period <= (SELECT last FROM last_local)
),
as_of_months AS (
    SELECT CAST(unnest(generate_series((SELECT min(period) FROM local_c), (SELECT last FROM last_local),
                                       INTERVAL 1 MONTH)) AS DATE) AS as_of
),
snapshots AS (
    SELECT l.*, m.as_of,
           CASE WHEN (CASE WHEN l.account IS NULL OR starts_with(l.account, 'R') THEN r.rate_avg ELSE r.rate_close END) <> 0
                THEN CAST(l.amount_lc AS DOUBLE)
                     / (CASE WHEN l.account IS NULL OR starts_with(l.account, 'R') THEN r.rate_avg ELSE r.rate_close END)
           END AS eur,
           CASE WHEN l.account IS NULL OR starts_with(l.account, 'R') THEN r.rate_avg ELSE r.rate_close END AS rate
    FROM local_c l
    JOIN as_of_months m ON l.period <= m.as_of AND year(l.period) = year(m.as_of)
    LEFT JOIN rates r ON r.currency = l.currency AND r.period = m.as_of
),
originals AS (
    SELECT source, 'Original' AS entry_kind, unit, account, flow, audit_id, partner, scope, currency,
           dim_le, dim_nu, period, period AS origin_period, gl_account, profit_center, document_number,
           line_text, conso_pct, amount_lc, rate AS fx, eur AS amount_eur
    FROM snapshots WHERE as_of = period
),
grain_snapshots AS (
    SELECT unit, account, flow, audit_id, partner, scope, currency, dim_le, dim_nu, source, document_number,
           gl_account, line_text, period, as_of, SUM(COALESCE(eur, 0)) AS eur
    FROM snapshots GROUP BY ALL
),
revaluations AS (
    SELECT a.source, 'Revaluation' AS entry_kind, a.unit, a.account, a.flow, a.audit_id, a.partner, a.scope,
           a.currency, a.dim_le, a.dim_nu, a.as_of AS period, a.period AS origin_period, a.gl_account,
           CAST(NULL AS VARCHAR) AS profit_center, a.document_number, a.line_text, CAST(NULL AS DOUBLE) AS conso_pct,
           CAST(NULL AS DECIMAL(28, 6)) AS amount_lc, CAST(NULL AS DOUBLE) AS fx, a.eur - b.eur AS amount_eur
    FROM grain_snapshots a
    JOIN grain_snapshots b
      ON b.as_of = CAST(a.as_of - INTERVAL 1 MONTH AS DATE) AND a.as_of > a.period
     AND a.unit IS NOT DISTINCT FROM b.unit AND a.account IS NOT DISTINCT FROM b.account
     AND a.flow IS NOT DISTINCT FROM b.flow AND a.audit_id IS NOT DISTINCT FROM b.audit_id
     AND a.partner IS NOT DISTINCT FROM b.partner AND a.scope IS NOT DISTINCT FROM b.scope
     AND a.currency IS NOT DISTINCT FROM b.currency AND a.source IS NOT DISTINCT FROM b.source
     AND a.document_number IS NOT DISTINCT FROM b.document_number
     AND a.gl_account IS NOT DISTINCT FROM b.gl_account AND a.line_text IS NOT DISTINCT FROM b.line_text
     AND a.period = b.period
),
booked AS (
    SELECT unit, account, flow, audit_id, partner, scope, currency, dim_le, dim_nu, period,
           SUM(COALESCE(amount_eur, 0)) AS eur FROM (
        SELECT unit, account, flow, audit_id, partner, scope, currency, dim_le, dim_nu, period, amount_eur
        FROM originals
        UNION ALL
        SELECT unit, account, flow, audit_id, partner, scope, currency, dim_le, dim_nu, period, amount_eur
        FROM revaluations
    )
    WHERE unit IS NOT NULL AND account IS NOT NULL AND flow IS NOT NULL AND audit_id IS NOT NULL
      AND partner IS NOT NULL AND scope IS NOT NULL AND currency IS NOT NULL
    GROUP BY ALL
),
group_c AS (
    SELECT g.unit, g.account, g.flow, g.audit_id, g.partner, g.scope, d.currency,
           COALESCE(g.dim_le, '-') AS dim_le, COALESCE(g.dim_nu, '-') AS dim_nu, g.period,
           SUM(CAST(g.amount_eur AS DOUBLE)) AS eur
    FROM group_monthly g LEFT JOIN scope_dimension d ON d.unit = g.unit AND d.period = g.period
    WHERE g.period <= (SELECT last FROM last_local) AND d.currency IS NOT NULL
    GROUP BY ALL
),
consolidation_differences AS (
    SELECT 'Differences Consol' AS source, 'Original' AS entry_kind,
           COALESCE(g.unit, b.unit) AS unit, COALESCE(g.account, b.account) AS account,
           COALESCE(g.flow, b.flow) AS flow, COALESCE(g.audit_id, b.audit_id) AS audit_id,
           COALESCE(g.partner, b.partner) AS partner, COALESCE(g.scope, b.scope) AS scope,
           COALESCE(g.currency, b.currency) AS currency, COALESCE(g.dim_le, b.dim_le) AS dim_le,
           COALESCE(g.dim_nu, b.dim_nu) AS dim_nu, COALESCE(g.period, b.period) AS period,
           COALESCE(g.period, b.period) AS origin_period, CAST(NULL AS VARCHAR) AS gl_account,
           CAST(NULL AS VARCHAR) AS profit_center, CAST(NULL AS VARCHAR) AS document_number,
           CAST(NULL AS VARCHAR) AS line_text, CAST(NULL AS DOUBLE) AS conso_pct,
           CAST(NULL AS DECIMAL(28, 6)) AS amount_lc, CAST(NULL AS DOUBLE) AS fx,
           COALESCE(g.eur, 0) - COALESCE(b.eur, 0) AS amount_eur
    FROM group_c g
    FULL OUTER JOIN booked b
      ON g.unit = b.unit AND g.account = b.account AND g.flow = b.flow AND g.audit_id = b.audit_id
     AND g.partner = b.partner AND g.scope = b.scope AND g.currency = b.currency AND g.dim_le = b.dim_le
     AND g.dim_nu = b.dim_nu AND g.period = b.period
),
revalued_ledger AS (
    SELECT source, entry_kind, unit, account, flow, audit_id, partner, scope, currency, dim_le, dim_nu, period,
           origin_period,
           CASE WHEN gl_account IN ('-', '0') THEN account ELSE gl_account END AS gl_account,
           CASE WHEN profit_center IN ('', '-') THEN unit || '0000' ELSE profit_center END AS profit_center,
           document_number, line_text, conso_pct, amount_lc, fx, amount_eur
    FROM (SELECT * FROM originals UNION ALL SELECT * FROM revaluations
          UNION ALL SELECT * FROM consolidation_differences)
    WHERE amount_eur IS NOT NULL AND abs(amount_eur) > 0.01
)
"""

REVALUED_LEDGER_SQL = "WITH " + _REVALUED_LEDGER + "SELECT * FROM revalued_ledger"

_LEDGER_LITE = _REVALUED_LEDGER + r""",
ledger_lite AS (
    SELECT source, entry_kind, unit, account, flow, audit_id, partner, scope, currency, dim_le, dim_nu, period,
           gl_account, profit_center, fx, conso_pct,
           CAST(COALESCE(SUM(amount_lc), 0) AS DECIMAL(38, 6)) AS amount_lc,
           COALESCE(SUM(amount_eur), 0) AS amount_eur
    FROM revalued_ledger GROUP BY ALL
)
"""

LEDGER_LITE_SQL = "WITH " + _LEDGER_LITE + "SELECT * FROM ledger_lite"

PROFIT_CENTER_LIST_SQL = "WITH " + _REVALUED_LEDGER + "SELECT DISTINCT unit, profit_center FROM revalued_ledger"

REVALUATION_BY_CURRENCY_SQL = "WITH " + _REVALUED_LEDGER + r"""
SELECT currency, scope, period, SUM(amount_eur) AS amount_eur, count(*) AS rows
FROM revalued_ledger WHERE entry_kind = 'Revaluation' GROUP BY ALL
"""


def _period_grid(rows: str) -> str:
    """CTEs over ``rows`` (a query over ledger_lite giving idx, period and
    amount_eur): the sum per index value and period on the grid of every period
    present among the rows (0 where an index value has none), and whether the
    index value reaches 10 in absolute value in some period. Null index values
    form a group of their own."""
    return "WITH " + _LEDGER_LITE + f""",
check_rows AS (SELECT * FROM ({rows}) WHERE period IS NOT NULL),
check_periods AS (SELECT list(DISTINCT period) AS periods FROM check_rows),
check_index AS (SELECT DISTINCT idx FROM check_rows),
check_sums AS (SELECT idx, period, SUM(amount_eur) AS amount_eur FROM check_rows GROUP BY ALL),
check_cells AS (SELECT idx, UNNEST((SELECT periods FROM check_periods)) AS period FROM check_index),
check_grid AS (
    SELECT c.idx, c.period, CAST(COALESCE(s.amount_eur, 0) AS DOUBLE) AS amount_eur
    FROM check_cells c LEFT JOIN check_sums s ON s.idx IS NOT DISTINCT FROM c.idx AND s.period = c.period
),
check_summary AS (
    SELECT idx, period, amount_eur, MAX(ABS(amount_eur)) OVER (PARTITION BY idx) >= 10 AS breach
    FROM check_grid
)
"""


def _summary_check(index: str, where: str = "TRUE") -> str:
    rows = f"SELECT {index} AS idx, period, amount_eur FROM ledger_lite WHERE {where}"
    return _period_grid(rows) + f"SELECT idx AS {index}, period, amount_eur, breach FROM check_summary"


PERIOD_SUMMARY_SQL = _period_grid(
    "SELECT COALESCE(unit, '') AS idx, period, amount_eur FROM ledger_lite"
) + "SELECT idx AS index_value, period, amount_eur FROM check_summary"

PERIOD_BREACHES_SQL = _period_grid(
    "SELECT COALESCE(unit, '') AS idx, period, amount_eur FROM ledger_lite"
) + "SELECT idx AS index_value, period, amount_eur FROM check_summary WHERE breach"

CHECK_TRIAL_BALANCE_SQL = _summary_check("unit")

CHECK_RESULT_ACCOUNTS_SQL = _summary_check("account", "regexp_full_match(account, 'R.{4}')")

CHECK_BALANCE_ACCOUNTS_SQL = _summary_check("account", "regexp_full_match(account, '[AP].{4}')")

# The financial result accounts that flow F28 movements should offset.
_F28_ACCOUNTS = (
    "'R6833600', 'R6871000', 'R6872000', 'R6873000', 'R6874000', 'R6875000', 'R6876000', "
    "'R6876100', 'R6876200', 'R6876300', 'R6876900', 'R6878000', 'R6879000'"
)

CHECK_F28_OFFSET_SQL = _period_grid(
    f"SELECT unit AS idx, period, amount_eur FROM ledger_lite WHERE account IN ({_F28_ACCOUNTS}) "
    "UNION ALL SELECT unit AS idx, period, amount_eur FROM ledger_lite WHERE flow = 'F28'"
) + "SELECT idx AS unit, period, amount_eur, breach FROM check_summary"

CHECK_F45_NETS_SQL = "WITH " + _LEDGER_LITE + r"""
SELECT period, CAST(COALESCE(SUM(amount_eur), 0) AS DOUBLE) AS amount_eur,
       ABS(COALESCE(SUM(amount_eur), 0)) >= 10 AS breach
FROM ledger_lite WHERE flow = 'F45' GROUP BY period
"""

CHECK_CONSOL_DIFFERENCES_SQL = _summary_check("scope", "source = 'Differences Consol' AND audit_id = '0LIA01'")

CHECK_PACKAGE_DIFFERENCES_SQL = _summary_check("scope", "source = 'Differences'")


def _sign_check(prefix: str, flow: str, wrong: str) -> str:
    return "WITH " + _LEDGER_LITE + (
        f"SELECT * FROM ledger_lite WHERE regexp_full_match(account, '{prefix}.{{5}}') "
        f"AND flow = '{flow}' AND amount_eur {wrong} 0"
    )


CHECK_A42_SIGN_SQL = _sign_check("A42", "F20", "<")
CHECK_A43_SIGN_SQL = _sign_check("A43", "F30", ">")
CHECK_A44_SIGN_SQL = _sign_check("A44", "F32", ">")

LEDGER_YTD_BALANCES_SQL = "WITH " + _LEDGER_LITE + r""",
ytd_monthly AS (
    SELECT scope, unit, account, flow, partner, period, SUM(amount_eur) AS amount_eur
    FROM ledger_lite GROUP BY ALL
),
ytd_starts AS (
    SELECT scope, unit, account, flow, partner, year(period) AS fiscal_year, MIN(period) AS first_month
    FROM ytd_monthly GROUP BY ALL
),
ytd_months AS (
    SELECT scope, unit, account, flow, partner, fiscal_year,
           CAST(UNNEST(generate_series(first_month,
                                       LEAST(make_date(fiscal_year, 12, 1), (SELECT MAX(period) FROM ledger_lite)),
                                       INTERVAL 1 MONTH)) AS DATE) AS period
    FROM ytd_starts
),
ytd_filled AS (
    SELECT m.*, COALESCE(y.amount_eur, 0) AS amount_eur
    FROM ytd_months m LEFT JOIN ytd_monthly y
      ON y.scope IS NOT DISTINCT FROM m.scope AND y.unit IS NOT DISTINCT FROM m.unit
     AND y.account IS NOT DISTINCT FROM m.account AND y.flow IS NOT DISTINCT FROM m.flow
     AND y.partner IS NOT DISTINCT FROM m.partner AND y.period = m.period
)
SELECT scope, unit, account, flow, partner, period,
       CAST(SUM(amount_eur) OVER (PARTITION BY scope, unit, account, flow, partner, fiscal_year
                                  ORDER BY period ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS ytd_eur
FROM ytd_filled
"""


# Currency views over the local and group ledgers.
_CURRENCY_VIEWS = _REVALUED_LEDGER + r""",
rate_table AS (""" + RATE_TABLE_SQL + r"""),
fx_group AS (
    SELECT g.scope, g.period, g.unit, g.account, g.flow, g.partner, g.audit_id, g.dim_le, g.dim_nu,
           d.currency, g.amount_eur, r.rate_close,
           CASE WHEN g.flow = 'F00' THEN r.rate_open WHEN g.flow = 'F80' THEN 0 ELSE r.rate_avg END AS fx
    FROM group_monthly g
    LEFT JOIN scope_dimension d ON d.unit = g.unit AND d.period = g.period
    LEFT JOIN rate_table r ON r.currency = d.currency AND r.period = g.period
),
fx_local AS (
    SELECT l.source, l.unit, l.account, l.flow, l.audit_id, l.partner, l.scope, l.period, d.currency,
           CASE WHEN l.flow = 'F00' THEN r.rate_open WHEN l.flow = 'F80' THEN 0 ELSE r.rate_avg END AS fx,
           CAST(l.amount_lc AS DOUBLE) AS amount_lc
    FROM local_ledger l
    LEFT JOIN scope_dimension d ON d.unit = l.unit AND d.period = l.period
    LEFT JOIN rate_table r ON r.currency = d.currency AND r.period = l.period
),
fx_local_eur AS (SELECT *, CASE WHEN fx <> 0 THEN amount_lc / fx END AS amount_eur FROM fx_local),
fx_differences AS (
    SELECT 'Differences Consol' AS source, unit, account, flow, audit_id, partner, scope, period, currency,
           CAST(NULL AS DOUBLE) AS fx, SUM(amount_lc) AS amount_lc, SUM(amount_eur) AS amount_eur
    FROM (
        SELECT unit, account, flow, audit_id, partner, scope, period, currency,
               COALESCE(CAST(amount_eur AS DOUBLE) * fx, 0) AS amount_lc, COALESCE(CAST(amount_eur AS DOUBLE), 0) AS amount_eur
        FROM fx_group
        UNION ALL
        SELECT unit, account, flow, audit_id, partner, scope, period, currency,
               -COALESCE(amount_lc, 0), -COALESCE(amount_eur, 0)
        FROM fx_local_eur
    )
    WHERE unit IS NOT NULL AND account IS NOT NULL AND flow IS NOT NULL AND audit_id IS NOT NULL
      AND partner IS NOT NULL AND scope IS NOT NULL AND period IS NOT NULL AND currency IS NOT NULL
    GROUP BY ALL
)
"""

FLOW_RATE_FX_LEDGER_SQL = "WITH " + _CURRENCY_VIEWS + r"""
SELECT source, unit, account, flow, audit_id, partner, scope, period, currency, fx, amount_lc, amount_eur
FROM fx_local_eur
UNION ALL
SELECT * FROM fx_differences
"""

GROUP_IN_LOCAL_CURRENCY_SQL = "WITH " + _CURRENCY_VIEWS + r"""
SELECT scope, period, unit, account, flow, partner, audit_id, dim_le, dim_nu, currency, fx, amount_eur,
       CAST(amount_eur AS DOUBLE) * fx AS amount_lc, CAST(amount_eur AS DOUBLE) * rate_close AS closing_lc
FROM fx_group
"""

MISSING_FX_RATES_SQL = "WITH " + _CURRENCY_VIEWS + r""",
mf_booked AS (
    SELECT d.currency, l.period, count(*) AS rows
    FROM local_ledger l JOIN scope_dimension d ON d.unit = l.unit AND d.period = l.period
    WHERE d.currency IS NOT NULL GROUP BY ALL
),
mf_months AS (
    SELECT list(CAST(m AS DATE)) AS months
    FROM (SELECT UNNEST(generate_series(DATE '2023-01-01', (SELECT max(period) FROM local_ledger),
                                        INTERVAL 1 MONTH)) AS m)
),
mf_grid AS (
    SELECT currency, UNNEST((SELECT months FROM mf_months)) AS period
    FROM (SELECT DISTINCT currency FROM mf_booked)
)
SELECT g.currency, g.period, COALESCE(b.rows, 0) AS rows
FROM mf_grid g LEFT JOIN mf_booked b ON b.currency = g.currency AND b.period = g.period
WHERE NOT EXISTS (SELECT 1 FROM rate_table r WHERE r.currency = g.currency AND r.period = g.period
                  AND r.rate_close IS NOT NULL AND r.rate_avg IS NOT NULL)
"""

# The as-of snapshots of the revalued ledger statement are the cumulative translation.
CUMULATIVE_TRANSLATION_SQL = "WITH " + _REVALUED_LEDGER + r"""
SELECT as_of, period, source, unit, account, flow, audit_id, partner, scope, currency, gl_account,
       document_number, amount_lc, rate AS fx, eur AS amount_eur
FROM snapshots
"""


# Dimension audits.
DIMENSION_KEY_UNIQUENESS_SQL = r"""
WITH keyed AS (
    SELECT 'account_map' AS dimension, COALESCE(gl_account, '') AS key_value,
           to_json(struct_pack(gl_account, group_account)) AS row_value
    FROM account_map
    UNION ALL
    SELECT 'scope',
           COALESCE(unit_code, '') || '|' || COALESCE(strftime(
               make_date(CAST(regexp_extract(source_file, '(^|/)([0-9]{4})-[0-9]{2}/', 2) AS INTEGER),
                         CAST(regexp_extract(regexp_extract(source_file, '([^/]*)$', 1), '([0-9]+)M', 1) AS INTEGER),
                         1), '%Y-%m-%d'), ''),
           to_json(struct_pack(unit_code, unit_description, revised_method, revised_conso, revised_own_int,
                               revised_fin_int, scope, d_cu))
    FROM scope_lines
    UNION ALL
    SELECT 'company', COALESCE(sim_co, ''), to_json(struct_pack(sim_co, currency))
    FROM company_currencies
    UNION ALL
    SELECT 'rates', COALESCE(currency, '') || '|' || COALESCE(strftime(period, '%Y-%m-%d'), ''),
           to_json(struct_pack(scenario, currency, period, fx_rate_final, fx_rate_avg))
    FROM fx_rates WHERE scenario IS DISTINCT FROM 'Budget'
)
SELECT dimension, key_value, count(*) AS occurrences, count(DISTINCT row_value) AS distinct_rows
FROM keyed GROUP BY dimension, key_value HAVING count(*) > 1
"""

UNIT_SCOPE_CHANGES_SQL = "WITH " + _SCOPE_DIMENSION + r""",
unit_states AS (
    SELECT unit, period,
           list_sort(list(DISTINCT struct_pack(scope := scope, method := method, currency := currency))) AS triples,
           array_to_string(list_sort(list(DISTINCT COALESCE(scope, '') || '|' || COALESCE(method, '') || '|'
                                               || COALESCE(currency, ''))), ';') AS state
    FROM scope_dimension GROUP BY unit, period
)
SELECT s.unit, s.period, p.state AS prev_state, s.state AS new_state
FROM unit_states s JOIN unit_states p ON p.unit = s.unit AND p.period = CAST(s.period - INTERVAL 1 MONTH AS DATE)
WHERE s.triples IS DISTINCT FROM p.triples
"""

CHECK_RESULT_FLOW_SQL = "WITH " + _ENRICHED_JOURNAL + r"""
SELECT source_file, count(DISTINCT flow) AS flows
FROM enriched_journal WHERE starts_with(account, 'R') AND flow IS NOT NULL
GROUP BY source_file HAVING count(DISTINCT flow) > 1
"""


_AUDITED = ("unit", "account", "flow", "audit_id", "partner", "scope", "period", "currency")


def _null_counts(input_name: str, table: str, columns) -> str:
    return " UNION ALL ".join(
        f"SELECT '{input_name}' AS input, '{c}' AS column, count(*) - count({c}) AS nulls, count(*) AS rows "
        f"FROM {table}"
        for c in columns
    )


NULL_AUDIT_SQL = "WITH " + _CURRENCY_VIEWS + r""",
na_group AS (
    SELECT g.* EXCLUDE (currency), d.currency
    FROM (SELECT *, NULL AS currency FROM group_monthly) g
    LEFT JOIN scope_dimension d ON d.unit = g.unit AND d.period = g.period
),
na_rates AS (
    SELECT currency, period, max(rate_close) AS rate_close, max(rate_avg) AS rate_avg FROM rate_table GROUP BY ALL
),
na_local AS (
    SELECT l.* EXCLUDE (currency), d.currency,
           CASE WHEN l.account IS NULL OR starts_with(l.account, 'R') THEN r.rate_avg ELSE r.rate_close END AS fx
    FROM local_ledger l
    LEFT JOIN scope_dimension d ON d.unit = l.unit AND d.period = l.period
    LEFT JOIN na_rates r ON r.currency = d.currency AND r.period = l.period
)
""" + _null_counts("group", "na_group", _AUDITED) + " UNION ALL " + _null_counts("local", "na_local", _AUDITED + ("fx",))

CUMULATIVE_RECONCILIATION_SQL = "WITH " + _REVALUED_LEDGER + r""",
cr_translated AS (
    SELECT as_of, source, unit, account, flow, audit_id, partner, scope, period, currency,
           '-' AS dim_le, '-' AS dim_nu, eur AS amount_eur
    FROM snapshots
),
cr_group AS (
    SELECT g.unit, g.account, g.flow, g.audit_id, g.partner, g.scope, g.period, d.currency,
           COALESCE(g.dim_le, '-') AS dim_le, COALESCE(g.dim_nu, '-') AS dim_nu,
           CAST(g.amount_eur AS DOUBLE) AS amount_eur
    FROM group_monthly g LEFT JOIN scope_dimension d ON d.unit = g.unit AND d.period = g.period
    WHERE g.period <= (SELECT last FROM last_local)
),
cr_group_as_of AS (
    SELECT *, CAST(UNNEST(generate_series(period, LEAST(make_date(year(period), 12, 1), (SELECT last FROM last_local)),
                                          INTERVAL 1 MONTH)) AS DATE) AS as_of
    FROM cr_group
),
cr_differences AS (
    SELECT as_of, 'Differences Consol' AS source, unit, account, flow, audit_id, partner, scope, period, currency,
           dim_le, dim_nu, COALESCE(SUM(amount_eur), 0) AS amount_eur
    FROM (
        SELECT as_of, unit, account, flow, audit_id, partner, scope, period, currency, dim_le, dim_nu, amount_eur
        FROM cr_group_as_of
        UNION ALL
        SELECT as_of, unit, account, flow, audit_id, partner, scope, period, currency, dim_le, dim_nu,
               -COALESCE(amount_eur, 0)
        FROM cr_translated
    )
    WHERE unit IS NOT NULL AND account IS NOT NULL AND flow IS NOT NULL AND audit_id IS NOT NULL
      AND partner IS NOT NULL AND scope IS NOT NULL AND period IS NOT NULL AND currency IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM cr_translated
UNION ALL
SELECT * FROM cr_differences
"""


# The close's summary table: every summary check under its name, index value as text.
CLOSE_CHECKS_SQL = " UNION ALL ".join(
    f'SELECT \'{name}\' AS "check", CAST({index} AS VARCHAR) AS index_value, period, amount_eur, breach '
    f"FROM ({sql})"
    for name, index, sql in (
        ("check_trial_balance", "unit", CHECK_TRIAL_BALANCE_SQL),
        ("check_result_accounts", "account", CHECK_RESULT_ACCOUNTS_SQL),
        ("check_balance_accounts", "account", CHECK_BALANCE_ACCOUNTS_SQL),
        ("check_f28_offset", "unit", CHECK_F28_OFFSET_SQL),
        ("check_f45_nets", "NULL", CHECK_F45_NETS_SQL),
        ("check_consol_differences", "scope", CHECK_CONSOL_DIFFERENCES_SQL),
        ("check_package_differences", "scope", CHECK_PACKAGE_DIFFERENCES_SQL),
    )
)


# Booking the latest local month alone gives the full ledger's rows of that month.
REVALUED_LEDGER_MONTH_APPEND_SQL = "WITH " + _REVALUED_LEDGER + r"""
SELECT * FROM revalued_ledger WHERE period = (SELECT last FROM last_local)
"""


INTERCOMPANY_BALANCE_SQL = "WITH " + _LEDGER_LITE + r""",
ic_units AS (SELECT DISTINCT unit, period FROM scope_dimension),
ic_rows AS (
    SELECT least(l.unit, l.partner) AS unit_a, greatest(l.unit, l.partner) AS unit_b, l.period, l.unit,
           CAST(l.amount_eur AS DOUBLE) AS amount_eur
    FROM ledger_lite l
    WHERE l.unit IS NOT NULL AND l.partner IS NOT NULL AND l.unit <> l.partner
      AND EXISTS (SELECT 1 FROM ic_units u WHERE u.unit = l.partner AND u.period = l.period)
),
ic_sums AS (
    SELECT unit_a, unit_b, period,
           COALESCE(SUM(CASE WHEN unit = unit_a THEN amount_eur END), 0) AS a_against_b,
           COALESCE(SUM(CASE WHEN unit = unit_b THEN amount_eur END), 0) AS b_against_a
    FROM ic_rows GROUP BY unit_a, unit_b, period
)
SELECT unit_a, unit_b, period, a_against_b, b_against_a, a_against_b + b_against_a AS net_eur,
       abs(a_against_b + b_against_a) >= 10 AS breach
FROM ic_sums
"""


# Oracles by job name.
DELIVERY_REPORT_SQL = r"""
WITH months AS (
    SELECT DISTINCT CAST(replace(regexp_extract(source_file, '([0-9]{4}/[0-9]{2})/', 1), '/', '-') || '-01' AS DATE) AS period, d_ru
    FROM package_rows
),
span AS (SELECT CAST(unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS DATE) AS period FROM months),
expected AS (
    SELECT source, '-' AS owner, period FROM span CROSS JOIN (VALUES ('package'), ('scope')) v(source)
    UNION SELECT 'group', scope, period FROM span CROSS JOIN scope_aliases
    UNION SELECT 'journal', d_ru, period FROM months
),
delivered AS (
    SELECT 'package' AS source, '-' AS owner,
           CAST(replace(regexp_extract(source_file, '([0-9]{4}/[0-9]{2})/', 1), '/', '-') || '-01' AS DATE) AS period, source_file
    FROM package_rows
    UNION ALL
    SELECT 'scope', '-', make_date(CAST(regexp_extract(source_file, '([0-9]{4})-[0-9]{2}/', 1) AS INTEGER),
                                   CAST(regexp_extract(source_file, ' ([0-9]+)M', 1) AS INTEGER), 1), source_file
    FROM scope_lines
    UNION ALL
    SELECT 'group', regexp_extract(source_file, '/([^/ ]*)[^/]*$', 1),
           CAST(replace(regexp_extract(source_file, '([0-9]{4}/[0-9]{2})/', 1), '/', '-') || '-01' AS DATE), source_file
    FROM extract_lines WHERE source_file NOT LIKE '%/LC/%'
    UNION ALL
    SELECT 'journal', regexp_extract(source_file, 'JE (.*) [0-9]{4}-[0-9]{2}', 1),
           CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})[^/]*$', 1) || '-01' AS DATE), source_file
    FROM journal_lines WHERE source_file NOT LIKE '%OPENING%'
)
SELECT source, owner, period, e.period IS NOT NULL AS expected, COALESCE(files, 0) AS files, COALESCE(lines, 0) AS lines
FROM expected e FULL JOIN (
    SELECT source, owner, period, count(DISTINCT source_file) AS files, count(*) AS lines FROM delivered GROUP BY ALL
) d USING (source, owner, period)
"""

# The ledger as it was published: the same statement over the files and entries of that time.
_RESTATED_SUMS = """
SELECT source, unit, account, flow, partner, scope, period, SUM(COALESCE(amount_lc, 0)) AS amount
FROM local_ledger WHERE period <= (SELECT month FROM closing) GROUP BY ALL
"""
LEDGER_RESTATEMENTS_SQL = r"""
WITH closing AS (
    SELECT CAST(max(CAST(replace(regexp_extract(source_file, '([0-9]{4}/[0-9]{2})/', 1), '/', '-') || '-01' AS DATE))
                - INTERVAL 1 MONTH AS DATE) AS month
    FROM package_rows
),
current_sums AS (WITH """ + _LOCAL_LEDGER + _RESTATED_SUMS + r"""),
published_sums AS (
    WITH package_rows AS (
        SELECT * FROM main.package_rows
        WHERE CAST(replace(regexp_extract(source_file, '([0-9]{4}/[0-9]{2})/', 1), '/', '-') || '-01' AS DATE) <= (SELECT month FROM closing)
    ),
    journal_lines AS (
        SELECT * FROM main.journal_lines
        WHERE NOT COALESCE(""" + _date("entry_date") + r""" > last_day((SELECT month FROM closing)), false)
    ),
    """ + _LOCAL_LEDGER + _RESTATED_SUMS + r"""
)
SELECT COALESCE(c.source, p.source) AS source, COALESCE(c.unit, p.unit) AS unit, COALESCE(c.account, p.account) AS account,
       COALESCE(c.flow, p.flow) AS flow, COALESCE(c.partner, p.partner) AS partner, COALESCE(c.scope, p.scope) AS scope,
       COALESCE(c.period, p.period) AS period, COALESCE(p.amount, 0) AS published_lc, COALESCE(c.amount, 0) AS current_lc,
       COALESCE(c.amount, 0) - COALESCE(p.amount, 0) AS change_lc
FROM current_sums c FULL JOIN published_sums p
  ON c.source = p.source AND c.unit = p.unit AND c.account IS NOT DISTINCT FROM p.account AND c.flow IS NOT DISTINCT FROM p.flow
 AND c.partner IS NOT DISTINCT FROM p.partner AND c.scope IS NOT DISTINCT FROM p.scope AND c.period = p.period
WHERE COALESCE(c.amount, 0) <> COALESCE(p.amount, 0)
"""

OPENING_BALANCE_CONTINUITY_SQL = "WITH " + _PACKAGE_MONTHLY + r""",
moved AS (SELECT * FROM package_moved WHERE round_even(amount, 2) <> 0 AND regexp_matches(account, '^[AP]')),
years AS (
    SELECT DISTINCT year(a.file_period) AS y FROM package_period a JOIN package_period b
      ON month(a.file_period) = 1 AND b.file_period = a.file_period - INTERVAL 1 MONTH
),
closing AS (SELECT unit, account, year(period) + 1 AS fiscal_year, SUM(amount) AS amount FROM moved GROUP BY ALL),
opening AS (SELECT unit, account, year(period) AS fiscal_year, SUM(amount) AS amount FROM moved WHERE month(period) = 1 AND flow = 'F00' GROUP BY ALL),
posted AS (
    SELECT company_code AS unit, group_account AS account, CAST(regexp_extract(source_file, 'OPENING ([0-9]{4})', 1) AS INTEGER) AS fiscal_year,
           COALESCE(SUM(TRY_CAST(replace(amount_lc, ',', '') AS DECIMAL(28, 6))), 0) AS amount
    FROM journal_lines j JOIN account_map m ON m.gl_account = j.gl_account
    WHERE source_file LIKE '%OPENING%' AND regexp_matches(group_account, '^[AP]') GROUP BY ALL
)
SELECT unit, account, CAST(fiscal_year AS INTEGER) AS fiscal_year, COALESCE(c.amount, 0) AS closing_lc, COALESCE(o.amount, 0) AS opening_lc,
       COALESCE(j.amount, 0) AS journal_opening_lc, opening_lc - closing_lc AS package_gap_lc, journal_opening_lc - opening_lc AS journal_gap_lc
FROM closing c FULL JOIN opening o USING (unit, account, fiscal_year) FULL JOIN posted j USING (unit, account, fiscal_year)
WHERE fiscal_year IN (SELECT y FROM years)
"""

CONSTANT_CURRENCY_RESULTS_SQL = "WITH " + _LOCAL_LEDGER + r""",
results AS (
    SELECT scope, unit, account, period, COALESCE(SUM(amount_lc), 0) AS amount_lc FROM local_ledger
    WHERE starts_with(account, 'R') GROUP BY ALL
),
priced AS (
    SELECT r.scope, r.unit, d.currency, r.account, r.period, r.amount_lc,
           (SELECT SUM(CAST(r.amount_lc AS DOUBLE) / NULLIF(f.fx_rate_avg, 0)) FROM fx_rates f
            WHERE f.scenario IS DISTINCT FROM 'Budget' AND f.currency = d.currency AND f.period = r.period) AS amount_eur,
           (SELECT SUM(CAST(r.amount_lc AS DOUBLE) / NULLIF(f.fx_rate_avg, 0)) FROM fx_rates f
            WHERE f.scenario IS DISTINCT FROM 'Budget' AND f.currency = d.currency AND f.period = r.period - INTERVAL 1 YEAR) AS prior_rate_eur
    FROM results r LEFT JOIN (SELECT DISTINCT unit, period, currency FROM scope_dimension) d ON d.unit = r.unit AND d.period = r.period
)
SELECT *, amount_eur - prior_rate_eur AS fx_effect_eur FROM priced
"""

COMPARATIVE_STATEMENTS_SQL = "WITH " + _LEDGER_LITE + r""",
closing AS (SELECT max(file_period) AS c FROM package_period),
today AS (
    SELECT unit, min(scope) AS today FROM scope_dimension WHERE period = (SELECT c FROM closing)
    GROUP BY unit HAVING count(DISTINCT scope) = 1
),
placed AS (
    SELECT l.*, CASE WHEN l.scope = 'CH' OR t.today IS NULL THEN l.scope ELSE t.today END AS now_in
    FROM ledger_lite l LEFT JOIN today t USING (unit)
),
sums AS (
    SELECT now_in AS scope, account, SUM(amount_eur) AS ytd, 0 AS prior, 0 AS booked FROM placed, closing
    WHERE period BETWEEN date_trunc('year', c) AND c GROUP BY ALL
    UNION ALL
    SELECT now_in, account, 0, SUM(amount_eur), 0 FROM placed, closing
    WHERE period BETWEEN date_trunc('year', c) - INTERVAL 1 YEAR AND c - INTERVAL 1 YEAR GROUP BY ALL
    UNION ALL
    SELECT scope, account, 0, 0, SUM(amount_eur) FROM placed, closing
    WHERE period BETWEEN date_trunc('year', c) - INTERVAL 1 YEAR AND c - INTERVAL 1 YEAR GROUP BY ALL
)
SELECT scope, account, CASE WHEN abs(SUM(ytd)) < 0.005 THEN 0 ELSE SUM(ytd) END AS ytd_eur,
       CASE WHEN abs(SUM(prior)) < 0.005 THEN 0 ELSE SUM(prior) END AS prior_ytd_eur,
       CASE WHEN abs(SUM(booked)) < 0.005 THEN 0 ELSE SUM(booked) END AS prior_booked_eur
FROM sums GROUP BY scope, account
"""

MINORITY_RESULTS_SQL = "WITH " + _LEDGER_LITE + r""",
results AS (
    SELECT unit, period, CASE WHEN abs(SUM(amount_eur)) < 0.005 THEN 0 ELSE SUM(amount_eur) END AS result_eur
    FROM ledger_lite WHERE starts_with(account, 'R') GROUP BY unit, period
)
SELECT DISTINCT r.unit, r.period, d.own_int_pct, r.result_eur, r.result_eur * d.own_int_pct / 100 AS group_eur,
       r.result_eur * (100 - d.own_int_pct) / 100 AS minority_eur
FROM results r JOIN scope_dimension d ON d.unit = r.unit AND d.period = r.period AND d.conso_pct = 100
"""

# Every row that a journal line gives in the ledger, then the furthest that any of them got.
UNPUBLISHED_POSTINGS_SQL = "WITH " + _REVALUED_LEDGER + r""",
numbered AS (SELECT *, row_number() OVER () AS n FROM journal_parsed),
ledger_rows AS (
    SELECT p.n, CASE
        WHEN p.opening AND COALESCE(starts_with(m.group_account, 'R'), false) THEN 1
        WHEN COALESCE(TRY_CAST(p.gl_account AS BIGINT) > 8800000000 OR TRY_CAST(p.gl_account AS BIGINT) = 2629900999, false) THEN 2
        WHEN p.lc IS NULL THEN 3
        WHEN d.currency IS NULL THEN 4
        WHEN COALESCE(CASE WHEN m.group_account IS NULL OR starts_with(m.group_account, 'R') THEN r.fx_rate_avg ELSE r.fx_rate_final END, 0) = 0 THEN 5
        WHEN abs(CAST(p.lc AS DOUBLE) / CASE WHEN m.group_account IS NULL OR starts_with(m.group_account, 'R')
                                             THEN r.fx_rate_avg ELSE r.fx_rate_final END) <= 0.01 THEN 6
        ELSE 7 END AS reached
    FROM numbered p
    LEFT JOIN account_map m ON m.gl_account = p.gl_account
    LEFT JOIN scope_dimension d ON d.unit = p.company_code AND d.period = date_trunc('month', p.posting)
    LEFT JOIN fx_rates r ON r.currency = d.currency AND r.period = d.period AND r.scenario IS DISTINCT FROM 'Budget'
)
SELECT source_file, line_no, company_code AS unit, gl_account, CAST(date_trunc('month', posting) AS DATE) AS period, lc AS amount_lc,
       ['opening_result', 'excluded_gl', 'no_amount', 'no_currency', 'no_rate', 'immaterial'][max(reached)] AS reason
FROM numbered JOIN ledger_rows USING (n) GROUP BY n, source_file, line_no, company_code, gl_account, posting, lc HAVING max(reached) < 7
"""


ORACLES: dict[str, str] = {
    "group_extract_ytd": GROUP_EXTRACT_YTD_SQL,
    "extract_rejections": EXTRACT_REJECTIONS_SQL,
    "missing_extract_months": MISSING_EXTRACT_MONTHS_SQL,
    "group_monthly_movements": GROUP_MONTHLY_MOVEMENTS_SQL,
    "delivery_report": DELIVERY_REPORT_SQL,
    "ledger_restatements": LEDGER_RESTATEMENTS_SQL,
    "opening_balance_continuity": OPENING_BALANCE_CONTINUITY_SQL,
    "constant_currency_results": CONSTANT_CURRENCY_RESULTS_SQL,
    "comparative_statements": COMPARATIVE_STATEMENTS_SQL,
    "minority_results": MINORITY_RESULTS_SQL,
    "unpublished_postings": UNPUBLISHED_POSTINGS_SQL,
    "scope_dimension": SCOPE_DIMENSION_SQL,
    "rate_table": RATE_TABLE_SQL,
    "package_rejections": PACKAGE_REJECTIONS_SQL,
    "package_monthly_movements": PACKAGE_MONTHLY_MOVEMENTS_SQL,
    "enriched_journal": ENRICHED_JOURNAL_SQL,
    "local_ledger": LOCAL_LEDGER_SQL,
    "difference_causes": DIFFERENCE_CAUSES_SQL,
    "unexplained_balance": UNEXPLAINED_BALANCE_SQL,
    "postings_after_close": POSTINGS_AFTER_CLOSE_SQL,
    "control_totals": CONTROL_TOTALS_SQL,
    "unmapped_gl_accounts": UNMAPPED_GL_ACCOUNTS_SQL,
    "journal_duplicate_lines": JOURNAL_DUPLICATE_LINES_SQL,
    "journal_parse_errors": JOURNAL_PARSE_ERRORS_SQL,
    "units_without_currency": UNITS_WITHOUT_CURRENCY_SQL,
    "revalued_ledger": REVALUED_LEDGER_SQL,
    "ledger_lite": LEDGER_LITE_SQL,
    "profit_center_list": PROFIT_CENTER_LIST_SQL,
    "revaluation_by_currency": REVALUATION_BY_CURRENCY_SQL,
    "period_summary": PERIOD_SUMMARY_SQL,
    "period_breaches": PERIOD_BREACHES_SQL,
    "check_trial_balance": CHECK_TRIAL_BALANCE_SQL,
    "check_result_accounts": CHECK_RESULT_ACCOUNTS_SQL,
    "check_balance_accounts": CHECK_BALANCE_ACCOUNTS_SQL,
    "check_f28_offset": CHECK_F28_OFFSET_SQL,
    "check_f45_nets": CHECK_F45_NETS_SQL,
    "check_a42_sign": CHECK_A42_SIGN_SQL,
    "check_a43_sign": CHECK_A43_SIGN_SQL,
    "check_a44_sign": CHECK_A44_SIGN_SQL,
    "check_consol_differences": CHECK_CONSOL_DIFFERENCES_SQL,
    "check_package_differences": CHECK_PACKAGE_DIFFERENCES_SQL,
    "ledger_ytd_balances": LEDGER_YTD_BALANCES_SQL,
    "flow_rate_fx_ledger": FLOW_RATE_FX_LEDGER_SQL,
    "group_in_local_currency": GROUP_IN_LOCAL_CURRENCY_SQL,
    "missing_fx_rates": MISSING_FX_RATES_SQL,
    "cumulative_translation": CUMULATIVE_TRANSLATION_SQL,
    "dimension_key_uniqueness": DIMENSION_KEY_UNIQUENESS_SQL,
    "unit_scope_changes": UNIT_SCOPE_CHANGES_SQL,
    "check_result_flow": CHECK_RESULT_FLOW_SQL,
    "null_audit": NULL_AUDIT_SQL,
    "cumulative_reconciliation": CUMULATIVE_RECONCILIATION_SQL,
    "close_checks": CLOSE_CHECKS_SQL,
    "revalued_ledger_month_append": REVALUED_LEDGER_MONTH_APPEND_SQL,
    "intercompany_balance": INTERCOMPANY_BALANCE_SQL,
}
