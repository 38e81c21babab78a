"""Reference SQL (DuckDB) stating what the report jobs return.

The raw feeds are views under their own names (claims, providers, ...).
Every query starts from one shared prelude that restates the silver and gold
rules in SQL; tests run the jobs and these queries on the same folder and
compare the rows.
"""

from __future__ import annotations

from revcycle.operators import medallion
from revcycle.plans import claims, finance, metrics, refresh
from revcycle.functions.sqltext import bucket_sort, cents, money, pct, pdate, ri, rr

_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "member_id", "provider_id", "claim_type", "service_date", "submit_date", "billed_amount",
    "allowed_amount", "paid_amount", "member_liability", "claim_status", "denial_category",
    "lob", "state", "load_timestamp"])


def _score_sql() -> str:
    lines = {"0-30": (1, 30, 9900, 8500), "31-60": (31, 60, 8900, 7000),
             "61-90": (61, 90, 7400, 4500), "91-120": (91, 120, 5400, 2500),
             "120+": (121, 365, 2900, 500)}
    parts = []
    for b, (first, last, top, bottom) in lines.items():
        span = last - first
        n = f"({top * span} - {top - bottom} * (days - {first}))::HUGEINT"
        units = f"(sign({n}) * ((2 * abs({n}) + {span}) // {2 * span}))"
        parts.append(f"WHEN '{b}' THEN least(greatest({units}, {bottom}), {top})::DOUBLE / 10000.0")
    return "CASE bucket " + " ".join(parts) + " END"


# Silver claims, denials, receivables aging (as of 2025-07-31), budget actuals and daily KPIs.
SILVER_GOLD_PRELUDE = f"""
WITH
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY (load_timestamp IS NOT NULL) DESC,
      load_timestamp DESC NULLS LAST, {_TIE_BREAK}) AS rn
    FROM claims WHERE claim_id IS NOT NULL AND billed_amount > 0) WHERE rn = 1),
silver AS (
  SELECT l.claim_id, l.member_id, l.provider_id, l.claim_type, l.service_date, l.submit_date,
    l.billed_amount, l.allowed_amount, l.paid_amount, l.member_liability,
    upper(trim(l.claim_status)) AS claim_status, l.denial_category, l.lob, l.state,
    l.load_timestamp, p.provider_tier, p.specialty, p.is_network,
    {pdate('l.service_date')} AS service_date_dt, {pdate('l.submit_date')} AS submit_date_dt,
    date_trunc('month', service_date_dt)::DATE AS service_month,
    date_diff('day', service_date_dt, submit_date_dt)::BIGINT AS days_to_submit,
    TIMESTAMPTZ '2025-08-01 00:00:00+00' AS silver_load_ts
  FROM latest l LEFT JOIN providers p ON l.provider_id = p.provider_id),
appeal_pick AS (
  SELECT claim_id, appeal_dt AS appeal_date, outcome AS appeal_outcome FROM (
    SELECT claim_id, {pdate('appeal_date')} AS appeal_dt, lower(trim(appeal_outcome)) AS outcome,
      row_number() OVER (PARTITION BY claim_id ORDER BY appeal_level DESC NULLS LAST,
        appeal_dt DESC, appeal_id DESC NULLS LAST, outcome DESC NULLS LAST) AS rn
    FROM appeals WHERE {pdate('appeal_date')} IS NOT NULL) WHERE rn = 1),
denials AS (
  SELECT 'DEN-' || s.claim_id AS denial_id, s.claim_id, s.member_id, s.provider_id,
    s.submit_date_dt AS denial_date, s.denial_category, c.carc_code, c.denial_description,
    c.recommended_action, s.billed_amount AS denial_amount,
    a.appeal_date IS NOT NULL AS is_appealed, a.appeal_date, a.appeal_outcome, s.lob, s.state
  FROM silver s LEFT JOIN denial_codes c ON s.denial_category = c.denial_category
  LEFT JOIN appeal_pick a ON s.claim_id = a.claim_id
  WHERE s.claim_status = 'DENIED'),
ar_days AS (
  SELECT *, date_diff('day', submit_date_dt, DATE '2025-07-31')::BIGINT AS days,
    CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
         WHEN days <= 120 THEN '91-120' ELSE '120+' END AS bucket
  FROM silver WHERE claim_status IN ('DENIED', 'PENDING') AND submit_date_dt IS NOT NULL
    AND submit_date_dt <= DATE '2025-07-31'),
ar AS (
  SELECT 'AR-' || claim_id AS ar_id, claim_id, member_id, provider_id,
    service_date_dt AS service_date,
    ({money('billed_amount')} - {money('paid_amount')} - {money('member_liability')})::DOUBLE
      AS balance_amount,
    lob, state, bucket AS aging_bucket, days AS days_outstanding,
    {_score_sql()} AS recovery_score, claim_status = 'DENIED' AS denial_related
  FROM ar_days),
budget_sums AS (
  SELECT period, department, sum({money('budget_amount')}) AS b FROM budget_lines GROUP BY ALL),
actual_sums AS (
  SELECT period, department, sum({money('amount')}) AS a FROM (
    SELECT DISTINCT ON (entry_id) * FROM actual_lines WHERE department IS NOT NULL)
  GROUP BY ALL),
budget AS (
  SELECT coalesce(bs.period, acs.period) AS period,
    substr(coalesce(bs.period, acs.period), 1, 4)::BIGINT AS year,
    substr(coalesce(bs.period, acs.period), 6, 2)::BIGINT AS month,
    coalesce(bs.department, acs.department) AS department,
    bs.b::DOUBLE AS budget_amount, acs.a::DOUBLE AS actual_amount,
    (acs.a - bs.b)::DOUBLE AS variance_amount,
    CASE WHEN bs.b <> 0 THEN {rr(cents('acs.a - bs.b') + ' * 100', cents('bs.b'), 2)} END
      AS variance_pct
  FROM budget_sums bs FULL OUTER JOIN actual_sums acs
    ON bs.period = acs.period AND bs.department = acs.department),
kpi AS (
  SELECT d.kpi_date, year(d.kpi_date)::BIGINT AS year, month(d.kpi_date)::BIGINT AS month,
    {rr('d.denied', 'd.received', 4)} AS denial_rate,
    {rr('d.paid_c', 'd.billed_c', 4)} AS collection_rate,
    {rr('a.days_sum', 'a.n', 1)} AS avg_days_in_ar,
    d.received AS claims_received, d.paid AS claims_paid, d.denied AS claims_denied
  FROM (SELECT service_date_dt AS kpi_date, count(*) AS received,
          count(*) FILTER (claim_status = 'PAID') AS paid,
          count(*) FILTER (claim_status = 'DENIED') AS denied,
          {cents(f"sum({money('paid_amount')})")} AS paid_c,
          {cents(f"sum({money('billed_amount')})")} AS billed_c
        FROM silver WHERE service_date_dt IS NOT NULL GROUP BY 1) d
  LEFT JOIN (SELECT service_date AS kpi_date, sum(days_outstanding) AS days_sum, count(*) AS n
             FROM ar GROUP BY 1) a ON d.kpi_date = a.kpi_date)
"""

_BILLED = cents(f"sum({money('billed_amount')})")
_PAID = cents(f"sum({money('paid_amount')})")
_DENIED = "count(*) FILTER (claim_status = 'DENIED')"


def _r0(sum_cents: str) -> str:
    return rr(sum_cents, "100", 0)


def _r2(sum_cents: str) -> str:
    return rr(sum_cents, "100", 2)


CLAIMS_BY_STATUS = f"""
SELECT claim_status, count(*) AS claim_count, {_r2(_BILLED)} AS total_billed,
  {_r2(_PAID)} AS total_paid, {rr(_BILLED, 'count(*) * 100', 2)} AS avg_billed
FROM silver GROUP BY claim_status"""

OVERALL_RATES = f"""
SELECT count(*) AS total_claims, {_DENIED} AS denied_claims,
  count(*) FILTER (claim_status = 'PAID') AS paid_claims,
  count(*) FILTER (claim_status = 'PENDING') AS pending_claims,
  {pct(_DENIED, 'count(*)')} AS denial_rate_pct, {pct(_PAID, _BILLED)} AS collection_rate_pct
FROM silver"""

MONTHLY_VOLUME = f"""
SELECT service_month, count(*) AS claims_submitted, {_DENIED} AS claims_denied,
  {_r0(_BILLED)} AS total_billed, {_r0(_PAID)} AS total_collected,
  {pct(_DENIED, 'count(*)')} AS denial_rate_pct
FROM silver WHERE service_month IS NOT NULL GROUP BY service_month"""

LOB_SUMMARY = f"""
SELECT lob, count(*) AS total_claims, {_DENIED} AS denied_claims, {_r0(_BILLED)} AS total_billed,
  {_r0(_PAID)} AS total_paid, {pct(_DENIED, 'count(*)')} AS denial_rate_pct,
  {pct(_PAID, _BILLED)} AS collection_rate_pct
FROM silver GROUP BY lob"""

STATE_FINANCIALS = f"""
SELECT state, count(*) AS claim_count, {_r0(_BILLED)} AS total_billed, {_r0(_PAID)} AS total_paid,
  {_r0(cents(f"sum({money('member_liability')})"))} AS total_member_liability,
  {_r0(cents(f"sum({money('billed_amount')} - {money('paid_amount')} - {money('member_liability')})"))}
    AS total_uncollected,
  {pct(_PAID, _BILLED)} AS collection_rate_pct
FROM silver GROUP BY state"""

TOP_PROVIDERS_BILLED = f"""
SELECT * FROM (
  SELECT s.provider_id, p.provider_name, p.specialty, p.provider_tier, p.is_network,
    count(*) AS claim_count, {_r0(_BILLED.replace('billed_amount', 's.billed_amount'))} AS total_billed,
    {_r0(_PAID.replace('paid_amount', 's.paid_amount'))} AS total_paid,
    {rr(_BILLED.replace('billed_amount', 's.billed_amount'), 'count(*) * 100', 2)} AS avg_billed,
    {pct(_DENIED.replace('claim_status', 's.claim_status'), 'count(*)')} AS denial_rate_pct
  FROM silver s JOIN providers p ON s.provider_id = p.provider_id
  GROUP BY s.provider_id, p.provider_name, p.specialty, p.provider_tier, p.is_network)
ORDER BY total_billed DESC, provider_id LIMIT 10"""

SPECIALTY_DENIALS = f"""
SELECT p.specialty, count(*) AS total_claims, {_DENIED.replace('claim_status', 's.claim_status')}
    AS denied_claims,
  {pct(_DENIED.replace('claim_status', 's.claim_status'), 'count(*)')} AS denial_rate_pct,
  {_r0(_BILLED.replace('billed_amount', 's.billed_amount'))} AS total_billed,
  {pct(_PAID.replace('paid_amount', 's.paid_amount'), _BILLED.replace('billed_amount', 's.billed_amount'))}
    AS collection_rate_pct
FROM silver s JOIN providers p ON s.provider_id = p.provider_id GROUP BY p.specialty"""

_DEN_AMT = cents(f"sum({money('denial_amount')})")
_APPEALED = "count(*) FILTER (is_appealed)"
_APPROVED = "count(*) FILTER (appeal_outcome = 'approved')"

DENIAL_CATEGORY_SUMMARY = f"""
SELECT denial_category, carc_code, denial_description, count(*) AS denial_count,
  {_r0(_DEN_AMT)} AS total_denied_amount, {rr(_DEN_AMT, 'count(*) * 100', 2)} AS avg_denied_amount,
  {_APPEALED} AS appealed_count, {pct(_APPEALED, 'count(*)')} AS appeal_rate_pct,
  {pct(_APPROVED, _APPEALED)} AS appeal_win_rate_pct
FROM denials GROUP BY ALL"""

DENIAL_HEATMAP = f"""
SELECT state, denial_category, count(*) AS denial_count, {_r0(_DEN_AMT)} AS total_amount,
  {rr(_DEN_AMT, 'count(*) * 100', 2)} AS avg_amount
FROM denials GROUP BY ALL"""

MONTHLY_REVENUE_BY_LOB = f"""
SELECT lob, service_month, count(*) AS claim_count, {_r0(_BILLED)} AS total_billed,
  {_r0(_PAID)} AS total_collected, {_r0(f"{_BILLED} - {_PAID}")} AS revenue_gap,
  {pct(_PAID, _BILLED)} AS collection_rate_pct
FROM silver WHERE service_date_dt >= DATE '2024-01-01' GROUP BY ALL"""

TOP_MEMBERS_BILLED = f"""
SELECT * FROM (
  SELECT s.member_id, m.state, m.plan_type, m.lob, count(*) AS total_claims,
    {_r2(_BILLED.replace('billed_amount', 's.billed_amount'))} AS total_billed,
    {_r2(_PAID.replace('paid_amount', 's.paid_amount'))} AS total_paid,
    {_r2(_BILLED.replace('billed_amount', 's.billed_amount') + ' - ' + _PAID.replace('paid_amount', 's.paid_amount'))}
      AS total_outstanding
  FROM silver s JOIN members m ON s.member_id = m.member_id
  GROUP BY s.member_id, m.state, m.plan_type, m.lob)
ORDER BY total_billed DESC, member_id LIMIT 10"""

PROVIDERS_BY_SPECIALTY = f"""
SELECT specialty, count(DISTINCT provider_id) AS provider_count,
  count(*) FILTER (is_network) AS in_network_count,
  count(*) FILTER (NOT is_network) AS out_of_network_count,
  {pct('count(*) FILTER (is_network)', 'count(DISTINCT provider_id)', 1)} AS in_network_pct
FROM providers GROUP BY specialty"""

DAYS_TO_SUBMIT_BY_TYPE = f"""
SELECT claim_type, count(*) AS claim_count, {rr('sum(days_to_submit)', 'count(*)', 1)}
    AS avg_days_to_submit,
  min(days_to_submit) AS min_days, max(days_to_submit) AS max_days,
  CASE WHEN sum(days_to_submit) > 30 * count(*) THEN '⚠ Timely filing risk' ELSE '✓ OK' END
    AS filing_flag
FROM silver WHERE claim_status = 'PAID' AND days_to_submit IS NOT NULL GROUP BY claim_type"""

TOP_DENIAL_CATEGORY_BY_LOB = """
SELECT lob, denial_category, denial_count FROM (
  SELECT *, max(denial_count) OVER (PARTITION BY lob) AS top FROM (
    SELECT lob, denial_category, count(*) AS denial_count
    FROM silver WHERE claim_status = 'DENIED' AND denial_category IS NOT NULL
    GROUP BY lob, denial_category))
WHERE denial_count = top"""

OON_RATE_BY_STATE = f"""
SELECT s.state, count(*) AS total_claims,
  count(*) FILTER (p.is_network = false) AS oon_claims,
  count(*) FILTER (p.is_network) AS in_network_claims,
  {pct('count(*) FILTER (p.is_network = false)', 'count(*)')} AS oon_rate_pct
FROM silver s JOIN providers p ON s.provider_id = p.provider_id GROUP BY s.state"""

PROVIDER_WRITE_OFF = f"""
SELECT * FROM (
  SELECT s.provider_id, p.provider_name, p.specialty, count(*) AS total_claims,
    count(*) FILTER (s.claim_status = 'DENIED') AS denied_claims,
    count(*) FILTER (s.claim_status = 'DENIED' AND d.is_appealed = false) AS written_off_claims,
    {pct("count(*) FILTER (s.claim_status = 'DENIED' AND d.is_appealed = false)", 'count(*)')}
      AS write_off_rate_pct
  FROM silver s JOIN providers p ON s.provider_id = p.provider_id
  LEFT JOIN denials d ON s.claim_id = d.claim_id
  WHERE s.service_month >= DATE '2025-01-31'
  GROUP BY s.provider_id, p.provider_name, p.specialty HAVING count(*) >= 10)
ORDER BY write_off_rate_pct DESC, provider_id LIMIT 20"""

DS_CLAIMS_TREND = f"""
SELECT service_month, lob, count(*) AS total_claims, {_DENIED} AS denied_claims,
  count(*) FILTER (claim_status = 'PAID') AS paid_claims, {_r0(_BILLED)} AS total_billed,
  {_r0(_PAID)} AS total_collected, {pct(_DENIED, 'count(*)')} AS denial_rate_pct,
  {pct(_PAID, _BILLED)} AS collection_rate_pct
FROM silver WHERE service_month >= DATE '2024-01-01' GROUP BY ALL"""

_BAL = cents(f"sum({money('balance_amount')})")
_SCORE_SUM = "(sum(recovery_score::DECIMAL(9,4)) * 10000)::HUGEINT"

DS_AR_AGING = f"""
SELECT aging_bucket, lob, count(*) AS record_count, {_r0(_BAL)} AS total_balance,
  {rr(_SCORE_SUM, 'count(*) * 10000', 4)} AS avg_recovery_score,
  {rr('sum(days_outstanding)', 'count(*)', 1)} AS avg_days_outstanding,
  {bucket_sort()} AS bucket_sort,
  {pct(_BAL, f"sum({_BAL}) OVER (PARTITION BY lob)")} AS pct_of_lob
FROM ar GROUP BY aging_bucket, lob"""

DS_DENIAL_BREAKDOWN = f"""
SELECT denial_category, carc_code, denial_description, lob, state, count(*) AS denial_count,
  {_r0(_DEN_AMT)} AS total_denied_amount, {rr(_DEN_AMT, 'count(*) * 100', 2)} AS avg_denied_amount,
  {_APPEALED} AS appealed_count, {pct(_APPROVED, _APPEALED)} AS appeal_win_rate_pct
FROM denials GROUP BY ALL"""


def _rolling(col: str, scale: int, digits: int) -> str:
    frame = "OVER (ORDER BY kpi_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
    s = f"(sum(({col})::DECIMAL(18,{scale})) {frame} * {10 ** scale})::HUGEINT"
    return rr(s, f"count({col}) {frame} * {10 ** scale}", digits)


KPI_ROLLING_7D = f"""
SELECT kpi_date, denial_rate, collection_rate, avg_days_in_ar,
  {_rolling('denial_rate', 4, 4)} AS rolling_7d_denial_rate,
  {_rolling('collection_rate', 4, 4)} AS rolling_7d_collection_rate
FROM kpi"""

DS_KPI_TREND = f"""
SELECT *, {_rolling('denial_rate', 4, 4)} AS rolling_7d_denial_rate,
  {_rolling('collection_rate', 4, 4)} AS rolling_7d_collection_rate,
  {_rolling('avg_days_in_ar', 1, 1)} AS rolling_7d_days_in_ar
FROM kpi"""

KPI_DAILY_BUILD = "SELECT * FROM kpi"
BUDGET_ACTUALS_BUILD = "SELECT * FROM budget"
SILVER_DENIALS_BUILD = "SELECT * FROM denials"
AR_AGING_BUILD = "SELECT * FROM ar"
SILVER_CLAIMS_BUILD = "SELECT * FROM silver"

BUDGET_YTD = f"""
SELECT department, {_r0(cents(f"sum({money('budget_amount')})"))} AS ytd_budget,
  {_r0(cents(f"sum({money('actual_amount')})"))} AS ytd_actual,
  {_r0(cents(f"sum({money('variance_amount')})"))} AS ytd_variance,
  {pct(cents(f"sum({money('variance_amount')})"), cents(f"sum({money('budget_amount')})"))}
    AS ytd_variance_pct
FROM budget WHERE year = 2024 AND budget_amount IS NOT NULL AND actual_amount IS NOT NULL
GROUP BY department"""

_AR_SUMS = f"""count(*) AS record_count, {_BAL} AS bal_c, {_SCORE_SUM} AS score_u,
  sum(days_outstanding) AS days_sum,
  (sum({money('balance_amount')} * recovery_score::DECIMAL(9,4)) * 1000000)::HUGEINT AS coll_u,
  (sum({money('balance_amount')} * (1 - recovery_score::DECIMAL(9,4))) * 1000000)::HUGEINT AS wo_u"""

AR_RECOVERY_WATERFALL = f""",
g AS (SELECT aging_bucket, lob, {_AR_SUMS} FROM ar GROUP BY aging_bucket, lob),
h AS (SELECT *, {bucket_sort()} AS bucket_sort,
        (sign(coll_u) * ((abs(coll_u) + 5000) // 10000)) AS coll2 FROM g)
SELECT aging_bucket, lob, record_count, bal_c::DOUBLE / 100.0 AS total_balance,
  {rr('score_u', 'record_count * 10000', 4)} AS avg_recovery_score,
  coll2::DOUBLE / 100.0 AS expected_collections,
  {rr('wo_u', '1000000', 2)} AS expected_writeoff, bucket_sort,
  (sum(coll2) OVER (PARTITION BY lob ORDER BY bucket_sort ROWS UNBOUNDED PRECEDING))::DOUBLE
    / 100.0 AS cumulative_expected_collections,
  {pct('sum(coll2) OVER (PARTITION BY lob ORDER BY bucket_sort ROWS UNBOUNDED PRECEDING)',
       'sum(bal_c) OVER (PARTITION BY lob)')} AS cumulative_recovery_pct_of_ar,
  {pct('coll2', 'bal_c')} AS bucket_recovery_pct
FROM h"""

AR_WRITEOFF_CONCENTRATION = f""",
g AS (
  SELECT lob, (sum({money('balance_amount')} * (1 - recovery_score::DECIMAL(9,4))) * 1000000)::HUGEINT AS t,
    (coalesce(sum({money('balance_amount')} * (1 - recovery_score::DECIMAL(9,4)))
      FILTER (aging_bucket = '120+'), 0) * 1000000)::HUGEINT AS o
  FROM ar GROUP BY lob)
SELECT lob, {rr('t', '1000000', 2)} AS total_expected_writeoff,
  {rr('o', '1000000', 2)} AS writeoff_120_plus, {pct('o', 't')} AS writeoff_120_plus_pct,
  CASE WHEN t <> 0 AND o * 100 > 60 * t THEN 'High write-off concentration' ELSE 'Normal' END
    AS concentration_flag
FROM g"""

AR_HIGH_RISK_BY_STATE = """
SELECT state, count(*) AS high_risk_count FROM ar
WHERE aging_bucket = '120+' AND balance_amount > 10000 AND recovery_score < 0.20 GROUP BY state"""

MV_BY_LOB = f"""
SELECT s.lob, {pct("count(*) FILTER (s.claim_status = 'DENIED')", 'count(s.claim_status)')}
    AS denial_rate,
  {pct(_PAID.replace('paid_amount', 's.paid_amount'), _BILLED.replace('billed_amount', 's.billed_amount'))}
    AS collection_rate,
  sum({money('a.balance_amount')})::DOUBLE AS total_ar_balance, count(a.ar_id) AS record_count
FROM ar a LEFT JOIN silver s ON a.claim_id = s.claim_id GROUP BY s.lob"""

MV_HIGH_VALUE_RISK = f"""
SELECT coalesce(balance_amount > 10000 AND aging_bucket = '120+', false) AS is_high_value_risk,
  count(*) AS record_count, sum({money('balance_amount')})::DOUBLE AS total_ar_balance
FROM ar GROUP BY 1"""

MV_PRIOR_AUTH_BY_STATE = f"""
SELECT state, count(*) AS total_claims,
  count(*) FILTER (claim_status = 'DENIED' AND denial_category = 'prior_auth') AS prior_auth_denials,
  {pct("count(*) FILTER (claim_status = 'DENIED' AND denial_category = 'prior_auth')", 'count(*)')}
    AS prior_auth_denial_rate
FROM silver WHERE service_date_dt BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY state"""

RUN_SUMMARY = f"""
SELECT lob, count(*) AS total_claims, count(*) FILTER (claim_status = 'PAID') AS paid_claims,
  {_DENIED} AS denied_claims, {_r0(_BILLED)} AS total_billed, {_r0(_PAID)} AS total_collected,
  {pct(_DENIED, 'count(*)')} AS denial_rate_pct
FROM silver WHERE service_month = DATE '2025-06-01' GROUP BY lob"""

MEMBER_PLAN_TYPE = """
SELECT member_id, lob, CASE lob WHEN 'MA' THEN 'HMO' WHEN 'MCD' THEN 'Managed_Medicaid'
  WHEN 'COM' THEN 'PPO' END AS plan_type FROM members"""

CLAIMS_AS_OF_LOAD = """
SELECT * FROM claims
WHERE load_timestamp IS NULL OR load_timestamp <= TIMESTAMPTZ '2025-03-31 23:59:59.999999+00'"""

DQ_INVALID_AMOUNTS = """
SELECT 'invalid_billed_amounts' AS "check", count(*)::DOUBLE AS observed,
  CASE WHEN count(*) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM claims WHERE billed_amount IS NULL OR billed_amount <= 0"""

DQ_DUPLICATE_KEYS = """
SELECT 'duplicate_claim_ids' AS "check", count(*)::DOUBLE AS observed,
  CASE WHEN count(*) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)"""

# --- trends -----------------------------------------------------------------
# Rates are kept as integers in units of 1e-4 (q) so that differences, means
# and comparisons are exact; output divides by 10000.

def _monthly_denial_units(where: str) -> str:
    return f"""
m AS (
  SELECT lob, service_month, count(*) AS total_claims,
    {ri(_DENIED + ' * 1000000', 'count(*)')} AS q
  FROM silver WHERE {where} GROUP BY lob, service_month),
w AS (
  SELECT *, lag(q) OVER (PARTITION BY lob ORDER BY service_month) AS pq,
    {ri('sum(q) OVER r3', 'count(q) OVER r3')} AS rq
  FROM m WINDOW r3 AS (PARTITION BY lob ORDER BY service_month
                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))"""


_TREND_ROWS = """
SELECT service_month, lob, total_claims, q / 10000.0 AS denial_rate_pct,
  pq / 10000.0 AS prev_month_rate, (q - pq) / 10000.0 AS mom_change_ppts,
  CASE WHEN pq IS NULL THEN '— (first month)' WHEN q > pq THEN '↑ Worse'
       WHEN q < pq THEN '↓ Better' ELSE '→ Flat' END AS mom_direction,
  rq / 10000.0 AS rolling_3m_avg, (q - rq) / 10000.0 AS deviation_from_rolling_avg,
  CASE WHEN q - rq > 10000 THEN '⚠ Spike — investigate'
       WHEN q - rq < -10000 THEN '✓ Improvement' ELSE '→ Within trend' END AS trend_alert
FROM w"""

_YEAR_2024 = "service_month >= DATE '2024-01-01' AND service_month < DATE '2025-01-01'"

DENIAL_TREND_ROLLING = "," + _monthly_denial_units(_YEAR_2024) + _TREND_ROWS

DENIAL_SPIKES = ("," + _monthly_denial_units(_YEAR_2024) + ", t AS (" + _TREND_ROWS + ")"
                 + """
SELECT * FROM t WHERE trend_alert = '⚠ Spike — investigate'
ORDER BY deviation_from_rolling_avg DESC, lob, service_month""")

DENIAL_MOM = "," + _monthly_denial_units("service_month >= DATE '2024-01-01'") + """
SELECT service_month, lob, total_claims, q / 10000.0 AS denial_rate,
  pq / 10000.0 AS prev_month_rate, (q - pq) / 10000.0 AS mom_change,
  CASE WHEN q > pq THEN '↑ Worse' WHEN q < pq THEN '↓ Better' ELSE '→ Flat' END AS trend
FROM w"""

YTD_COLLECTIONS = f""",
m AS (
  SELECT lob, service_month, {ri(_PAID, '100')} AS c, {ri(_BILLED, '100')} AS b
  FROM silver WHERE claim_status = 'PAID' AND service_month >= DATE '2024-01-01'
  GROUP BY lob, service_month)
SELECT service_month, lob, c::DOUBLE AS monthly_collected, b::DOUBLE AS monthly_billed,
  (sum(c) OVER y)::DOUBLE AS ytd_collected, (sum(b) OVER y)::DOUBLE AS ytd_billed
FROM m WINDOW y AS (PARTITION BY lob, year(service_month) ORDER BY service_month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

_MA_MONTHS = f"""
ma AS (
  SELECT service_month, count(*) AS total_claims,
    {ri(_PAID + ' * 1000000', _BILLED)} AS q
  FROM silver WHERE lob = 'MA' AND service_month IS NOT NULL GROUP BY service_month)"""

COLLECTION_TREND_MOM = "," + _MA_MONTHS + """,
w AS (SELECT *, lag(q) OVER (ORDER BY service_month) AS pq FROM ma
      WHERE service_month >= DATE '2024-01-01' AND service_month < DATE '2025-01-01')
SELECT service_month, total_claims, q / 10000.0 AS collection_rate_pct,
  pq / 10000.0 AS prev_month_rate, (q - pq) / 10000.0 AS mom_change_ppts,
  CASE WHEN q > pq THEN '↑ Improved' WHEN q < pq THEN '↓ Worsened'
       WHEN pq IS NULL THEN '— First month' ELSE '→ Flat' END AS direction
FROM w"""

COLLECTION_YOY = "," + _MA_MONTHS + """
SELECT c.service_month, c.total_claims, c.q / 10000.0 AS collection_rate_pct,
  p.q / 10000.0 AS prior_year_rate, (c.q - p.q) / 10000.0 AS yoy_change_ppts
FROM ma c LEFT JOIN ma p ON p.service_month = c.service_month - INTERVAL 1 YEAR
WHERE c.service_month >= DATE '2024-01-01' AND c.service_month < DATE '2025-01-01'"""

# Daily rolling means are s/n with n in 1..7; scaled by 420 (a multiple of
# every n) they become integers m, in units of 1/(420 * 10000).
COLLECTION_BREACH_MONTHS = f""",
k AS (
  SELECT kpi_date, (collection_rate * 10000)::HUGEINT AS c FROM kpi),
r AS (
  SELECT kpi_date, (sum(c) OVER w7) * (420 // count(c) OVER w7) AS m, count(c) OVER w7 AS n
  FROM k WINDOW w7 AS (ORDER BY kpi_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
g AS (
  SELECT date_trunc('month', kpi_date)::DATE AS month, sum(m) AS sm, count(*) AS d,
    min(m) AS mn, count(*) FILTER (m < 3696000) AS below
  FROM r GROUP BY 1)
SELECT month, {ri('sm', '420 * d')} / 100.0 AS avg_rolling_cr_pct,
  {ri('mn', '420')} / 100.0 AS worst_day_pct, below AS days_below_threshold,
  CASE WHEN {ri('sm', '420 * d')} < 8800 THEN '🔴 Below threshold — investigate'
       WHEN mn < 3696000 THEN '🟡 Dipped below threshold at least once'
       ELSE '🟢 OK' END AS status
FROM g"""

# --- provider scorecards ------------------------------------------------------
# Denial and collection percentages kept as integers in hundredths (dq, cq).

def _provider_grain(where: str, group: str, min_claims: int) -> str:
    return f"""
SELECT {group}, count(*) AS total_claims,
  {ri(_DENIED + ' * 10000', 'count(*)')} AS dq, {ri(_PAID + ' * 10000', _BILLED)} AS cq
FROM silver s JOIN providers p ON s.provider_id = p.provider_id
WHERE {where} GROUP BY ALL HAVING count(*) >= {min_claims}"""


def _scored(where: str) -> str:
    return f"""
SELECT *, {ri('(denial_rank + collection_rank + volume_rank) * 100', '3')} AS cs,
  {ri('(denial_rank + collection_rank + volume_rank) * 10000', '3 * specialty_provider_count')}
    AS pq
FROM (
  SELECT *, rank() OVER (PARTITION BY specialty ORDER BY dq) AS denial_rank,
    rank() OVER (PARTITION BY specialty ORDER BY cq DESC) AS collection_rank,
    rank() OVER (PARTITION BY specialty ORDER BY total_claims DESC) AS volume_rank,
    count(*) OVER (PARTITION BY specialty) AS specialty_provider_count
  FROM ({_provider_grain(where, 's.provider_id, p.specialty', 20)}))"""


_TIER = """CASE WHEN pq <= 2500 THEN 'Tier 1 — Top Performer'
       WHEN pq <= 5000 THEN 'Tier 2 — Above Average'
       WHEN pq <= 7500 THEN 'Tier 3 — Below Average' ELSE 'Tier 4 — Underperformer' END"""

PROVIDER_SCORECARD = f"""
SELECT g.provider_id, g.specialty, p.provider_name, p.provider_tier, p.is_network,
  g.total_claims, dq / 100.0 AS denial_rate_pct, cq / 100.0 AS collection_rate_pct,
  denial_rank::BIGINT AS denial_rank, collection_rank::BIGINT AS collection_rank,
  volume_rank::BIGINT AS volume_rank, cs / 100.0 AS composite_score,
  specialty_provider_count::BIGINT AS specialty_provider_count, {_TIER} AS performance_tier
FROM ({_scored('TRUE')}) g JOIN providers p ON g.provider_id = p.provider_id
WHERE pq <= 2500"""


def _signed_ppts(units: str) -> str:
    return (f"(CASE WHEN {units} < 0 THEN '-' ELSE '+' END || (abs({units}) // 100)::VARCHAR || '.' "
            f"|| lpad((abs({units}) % 100)::VARCHAR, 2, '0') || ' ppts')")


SCORECARD_OON_VS_SPECIALTY = f"""
SELECT provider_id, specialty, provider_name, total_claims, denial_rate_pct, composite_score,
  performance_tier, {_signed_ppts('v')} AS vs_specialty
FROM (
  SELECT g.provider_id, g.specialty, p.provider_name, g.total_claims, dq / 100.0 AS denial_rate_pct,
    cs / 100.0 AS composite_score, {_TIER} AS performance_tier, p.is_network, pq,
    {ri('dq * count(*) OVER sp - sum(dq) OVER sp', 'count(*) OVER sp')} AS v
  FROM ({_scored('TRUE')}) g JOIN providers p ON g.provider_id = p.provider_id
  WINDOW sp AS (PARTITION BY g.specialty))
WHERE is_network = false AND pq <= 2500"""

_STATE_GRAIN = _provider_grain("TRUE", "s.state, s.provider_id, p.provider_name, p.specialty, "
                               "p.provider_tier", 10)

PROVIDER_RANK_IN_STATE = f"""
SELECT state, provider_id, provider_name, specialty, provider_tier, total_claims,
  dq / 100.0 AS denial_rate_pct, rk::BIGINT AS denial_rank_in_state,
  {ri('sum_ss', 'n_ss')} / 100.0 AS state_specialty_avg_denial_rate
FROM (
  SELECT *, rank() OVER (PARTITION BY state ORDER BY dq DESC) AS rk,
    sum(dq) OVER (PARTITION BY state, specialty) AS sum_ss,
    count(*) OVER (PARTITION BY state, specialty) AS n_ss
  FROM ({_STATE_GRAIN}))
WHERE rk <= 3"""

PROVIDER_PEER_DEVIATION = f"""
SELECT provider_id, state, provider_name, specialty, provider_tier, total_claims,
  dq / 100.0 AS denial_rate_pct, {ri('sum_ss', 'n_ss')} / 100.0 AS state_specialty_avg_denial_rate,
  {ri('dq * n_ss - sum_ss', 'n_ss')} / 100.0 AS deviation_from_peer_avg,
  CASE WHEN dq * n_ss > sum_ss + 200 * n_ss THEN '⚠ Outlier — review'
       ELSE '→ Within peer range' END AS peer_comparison
FROM (
  SELECT *, sum(dq) OVER (PARTITION BY state, specialty) AS sum_ss,
    count(*) OVER (PARTITION BY state, specialty) AS n_ss
  FROM ({_STATE_GRAIN}))"""

_Y24 = "s.service_month >= DATE '2024-01-01' AND s.service_month < DATE '2025-01-01'"
_Y25 = "s.service_month >= DATE '2025-01-01' AND s.service_month < DATE '2026-01-01'"

PROVIDER_SCORECARD_YOY = f""",
a AS ({_scored(_Y24)}),
b AS ({_scored(_Y25)}),
both_years AS (
  SELECT coalesce(a.provider_id, b.provider_id) AS provider_id, a.cs AS c24, b.cs AS c25,
    a.dq AS d24, b.dq AS d25
  FROM a FULL OUTER JOIN b ON a.provider_id = b.provider_id)
SELECT x.provider_id, p.provider_name, p.specialty, c24 / 100.0 AS score_2024,
  c25 / 100.0 AS score_2025, d24 / 100.0 AS denial_rate_2024, d25 / 100.0 AS denial_rate_2025,
  CASE WHEN c24 IS NULL THEN '🆕 New in 2025' WHEN c25 IS NULL THEN '❌ No 2025 data'
       WHEN c25 < c24 THEN '↑ Improved' WHEN c25 > c24 THEN '↓ Worsened' ELSE '→ Flat' END
    AS yoy_trend
FROM both_years x JOIN providers p ON x.provider_id = p.provider_id"""

# --- budget -------------------------------------------------------------------

def _budget_status(where: str, over: str, under: str, on_track: str) -> str:
    return f"""
SELECT period, year, month, department, {ri(cents('budget_amount'), '100')}::DOUBLE AS budget_amount,
  {ri(cents('actual_amount'), '100')}::DOUBLE AS actual_amount,
  {ri(cents('variance_amount'), '100')}::DOUBLE AS variance_amount, variance_pct,
  CASE WHEN variance_pct > 5 THEN '{over}' WHEN variance_pct < -5 THEN '{under}'
       ELSE '{on_track}' END AS budget_status
FROM budget WHERE budget_amount IS NOT NULL AND actual_amount IS NOT NULL AND {where}"""


BUDGET_STATUS_MONTHLY = (_budget_status("TRUE", "⚠ Over Budget", "✓ Under Budget", "→ On Track")
                         + "\nORDER BY year, month, abs(variance_pct) DESC")

DS_BUDGET_VARIANCE = (_budget_status("year = 2024", "Over Budget", "Under Budget", "On Track")
                      + "\nORDER BY department, period")

BUDGET_CHRONIC_OVERSPEND = f"""
SELECT department, count(*) AS months_tracked,
  count(*) FILTER (variance_pct > 5) AS months_over_budget,
  {ri('sum((variance_pct * 100)::HUGEINT)', 'count(*)')} / 100.0 AS avg_variance_pct,
  max(variance_pct) AS worst_variance_pct
FROM budget WHERE year = 2024 AND variance_pct IS NOT NULL
GROUP BY department HAVING count(*) FILTER (variance_pct > 5) >= 3
ORDER BY months_over_budget DESC"""

# --- receivables --------------------------------------------------------------

_BAL = cents(f"sum({money('balance_amount')})")
_SCORE = "sum((recovery_score * 10000)::HUGEINT)"
_OLD_LOW = "aging_bucket = '120+' AND recovery_score < 0.20"

AR_BUCKET_SHARE = f"""
SELECT aging_bucket, lob, record_count, tb::DOUBLE AS total_balance,
  {ri('bc', 'record_count')} / 100.0 AS avg_balance,
  {ri('sc', 'record_count')} / 10000.0 AS avg_recovery_score,
  {ri('ds * 10', 'record_count')} / 10.0 AS avg_days_out,
  {rr('tb * 100', 'sum(tb) OVER (PARTITION BY aging_bucket)', 2)} AS pct_of_bucket
FROM (SELECT *, {ri('bc', '100')} AS tb FROM (
  SELECT aging_bucket, lob, count(*) AS record_count, {_BAL} AS bc, {_SCORE} AS sc,
    sum(days_outstanding) AS ds
  FROM ar GROUP BY ALL))
ORDER BY {bucket_sort()}, lob"""

AR_AT_RISK = f"""
SELECT state, lob, specialty, high_risk_count, high_value_count,
  tb::DOUBLE AS total_at_risk_balance, {ri('sc', 'high_risk_count')} / 10000.0 AS avg_recovery_score,
  {ri('ds * 10', 'high_risk_count')} / 10.0 AS avg_days_outstanding
FROM (
  SELECT a.state, a.lob, p.specialty, count(*) AS high_risk_count,
    count(*) FILTER (a.balance_amount > 10000) AS high_value_count,
    {ri(_BAL, '100')} AS tb, {_SCORE} AS sc, sum(days_outstanding) AS ds
  FROM ar a LEFT JOIN providers p ON a.provider_id = p.provider_id
  WHERE {_OLD_LOW} GROUP BY ALL)
WHERE tb > 50000
ORDER BY total_at_risk_balance DESC"""

_CRITICAL = "a.aging_bucket = '120+' AND a.recovery_score < 0.20 AND a.balance_amount > 10000"

AR_CRITICAL_BY_STATE = f"""
SELECT s.state, count(*) AS total_at_risk, count(*) FILTER ({_CRITICAL}) AS critical_count,
  coalesce(sum({money('a.balance_amount')}) FILTER ({_CRITICAL}), 0)::DOUBLE AS critical_balance
FROM ar a JOIN silver s ON a.claim_id = s.claim_id JOIN providers p ON a.provider_id = p.provider_id
WHERE a.aging_bucket IN ('91-120', '120+') AND a.recovery_score < 0.50
GROUP BY s.state ORDER BY critical_balance DESC"""

AR_AT_RISK_BY_PROVIDER = f"""
SELECT a.provider_id, p.provider_name, p.specialty, count(*) AS at_risk_count,
  sum({money('a.balance_amount')})::DOUBLE AS at_risk_balance
FROM ar a JOIN providers p ON a.provider_id = p.provider_id
WHERE {_OLD_LOW} GROUP BY ALL ORDER BY at_risk_balance DESC, a.provider_id LIMIT 10"""

AR_CLAIM_JOIN = """
SELECT a.ar_id, a.claim_id, a.aging_bucket, a.balance_amount, s.claim_status, s.lob,
  s.billed_amount, s.paid_amount
FROM ar a JOIN silver s ON a.claim_id = s.claim_id ORDER BY a.ar_id LIMIT 10"""

AR_CLAIM_DENIAL_JOIN = """
SELECT a.ar_id, a.claim_id, a.aging_bucket, a.balance_amount, s.claim_status, d.denial_category,
  d.carc_code, d.is_appealed
FROM ar a JOIN silver s ON a.claim_id = s.claim_id LEFT JOIN denials d ON a.claim_id = d.claim_id
ORDER BY a.ar_id LIMIT 10"""

CLAIMS_MEMBER_PREVIEW = """
SELECT s.claim_id, s.member_id, m.first_name || ' ' || m.last_name AS member_name, s.claim_type,
  s.service_date_dt, s.billed_amount, s.claim_status
FROM silver s JOIN members m ON s.member_id = m.member_id ORDER BY s.claim_id LIMIT 100"""

# --- metric layer -------------------------------------------------------------

_METRIC_BASE_CTE = """,
mb AS (
  SELECT a.ar_id, s.lob, s.claim_type, a.state, a.aging_bucket, a.denial_related,
    a.balance_amount, a.days_outstanding, a.recovery_score, d.denial_category, d.carc_code,
    d.is_appealed, d.appeal_outcome, p.provider_tier, p.specialty, p.is_network,
    s.service_month, year(s.service_date_dt)::BIGINT AS service_year, s.claim_status,
    s.billed_amount, s.paid_amount
  FROM ar a LEFT JOIN silver s ON a.claim_id = s.claim_id
  LEFT JOIN denials d ON a.claim_id = d.claim_id
  LEFT JOIN providers p ON s.provider_id = p.provider_id)"""

_MB_BAL = f"sum({money('balance_amount')})"
# balance (cents) times score (1e-4 units): exact, in units of 1e-6
_NET_UNITS = "sum((balance_amount * 100)::HUGEINT * (recovery_score * 10000)::HUGEINT)"
_NET_CENTS = ri(_NET_UNITS, "10000")
_MB_DENIAL_RATE = pct("count(*) FILTER (claim_status = 'DENIED')", "count(*)")
_MB_COLLECTION_RATE = pct(_PAID, _BILLED)

METRIC_BASE = _METRIC_BASE_CTE + "\nSELECT * FROM mb"

MV_AGING = _METRIC_BASE_CTE + f"""
SELECT aging_bucket, lob, count(*) AS record_count, {_MB_BAL}::DOUBLE AS total_ar_balance,
  avg(days_outstanding) AS avg_days_in_ar, {ri(_SCORE, 'count(*)')} / 10000.0 AS avg_recovery_score,
  {_NET_CENTS} / 100.0 AS net_recoverable_amount
FROM mb GROUP BY aging_bucket, lob ORDER BY {bucket_sort()}, lob"""

MV_APPEALS = _METRIC_BASE_CTE + f"""
SELECT denial_category, carc_code, count(*) AS record_count, {_MB_DENIAL_RATE} AS denial_rate,
  {pct("count(*) FILTER (is_appealed)", "count(*) FILTER (claim_status = 'DENIED')")} AS appeal_rate,
  {pct("count(*) FILTER (appeal_outcome = 'approved')", "count(*) FILTER (is_appealed)")}
    AS appeal_approval_rate,
  {_MB_BAL}::DOUBLE AS total_ar_balance
FROM mb WHERE denial_category IS NOT NULL GROUP BY ALL"""

MV_MONTHLY = _METRIC_BASE_CTE + f"""
SELECT service_month, {_MB_DENIAL_RATE} AS denial_rate, {_MB_COLLECTION_RATE} AS collection_rate,
  {_MB_BAL}::DOUBLE AS total_ar_balance, count(*) AS record_count
FROM mb WHERE service_month >= DATE '2024-01-01' GROUP BY ALL ORDER BY service_month"""

MV_STATE_RECOVERY = _METRIC_BASE_CTE + f"""
SELECT state, {_MB_BAL}::DOUBLE AS total_ar_balance, {_NET_CENTS} / 100.0 AS net_recoverable_amount,
  {rr(_NET_CENTS + ' * 100', cents(_MB_BAL), 1)} AS recovery_pct
FROM mb GROUP BY ALL"""

MV_RECOVERABLE_CHECK = _METRIC_BASE_CTE + f""",
m AS (SELECT aging_bucket, {_NET_CENTS} AS v FROM mb GROUP BY ALL),
d AS (SELECT aging_bucket, {_NET_CENTS} AS v FROM ar GROUP BY ALL)
SELECT d.aging_bucket, m.v / 100.0 AS measure_value, d.v / 100.0 AS direct_value,
  m.v = d.v AS matches
FROM d LEFT JOIN m ON d.aging_bucket = m.aging_bucket"""

MV_RECOVERY_BY_BUCKET = _METRIC_BASE_CTE + f"""
SELECT aging_bucket, lob, {_NET_CENTS} / 100.0 AS net_recoverable_amount,
  {_MB_BAL}::DOUBLE AS total_ar_balance, {rr(_NET_CENTS + ' * 100', cents(_MB_BAL), 2)} AS recovery_pct
FROM mb GROUP BY aging_bucket, lob ORDER BY {bucket_sort()}, lob"""

MV_STATE_LOB_YEAR = _METRIC_BASE_CTE + f"""
SELECT state, lob, {_MB_DENIAL_RATE} AS denial_rate, {_MB_COLLECTION_RATE} AS collection_rate,
  {_MB_BAL}::DOUBLE AS total_ar_balance, {ri(_SCORE, 'count(*)')} / 10000.0 AS avg_recovery_score,
  count(*) AS record_count
FROM mb WHERE service_year = 2024 GROUP BY ALL"""

MV_POINT_LOOKUP = _METRIC_BASE_CTE + f"""
SELECT 'MA' AS lob, '0-30' AS aging_bucket, {_MB_BAL}::DOUBLE AS total_ar_balance
FROM mb WHERE lob = 'MA' AND aging_bucket = '0-30'"""

MV_AGING_TREND = _METRIC_BASE_CTE + f"""
SELECT service_month, aging_bucket, count(*) AS record_count, {_MB_BAL}::DOUBLE AS total_ar_balance
FROM mb WHERE lob = 'MA' AND service_month BETWEEN DATE '2024-08-01' AND DATE '2025-07-01'
GROUP BY service_month, aging_bucket ORDER BY service_month, {bucket_sort()}"""

def _lob_collection_rate(lob: str) -> str:
    def lob_sum(col: str) -> str:
        return cents(f"sum(CASE WHEN lob = '{lob}' THEN {money(col)} END)")
    return pct(lob_sum("paid_amount"), lob_sum("billed_amount"))


MV_LOB_COLLECTION_COMPARE = f"""
SELECT service_month, {_lob_collection_rate('MA')} AS ma_collection_rate,
  {_lob_collection_rate('MCD')} AS mcd_collection_rate
FROM silver WHERE service_month IS NOT NULL AND lob IN ('MA', 'MCD') GROUP BY service_month"""

# --- dashboard widgets, monthly KPI row and checks ------------------------------

DASHBOARD_FILTER = f""",
t AS ({DS_CLAIMS_TREND})
SELECT * FROM t
WHERE service_month BETWEEN DATE '2024-03-01' AND DATE '2024-08-01' AND lob IN ('MA', 'MCD')"""

WIDGET_SERIES = f""",
t AS ({DS_DENIAL_BREAKDOWN})
SELECT denial_category, lob, sum(denial_count)::BIGINT AS denial_count,
  sum(appealed_count)::BIGINT AS appealed_count,
  sum({money('total_denied_amount')})::DOUBLE AS total_denied_amount,
  {pct('sum(appealed_count)', 'sum(denial_count)')} AS appeal_rate_pct
FROM t GROUP BY denial_category, lob"""

KPI_THRESHOLD_FLAGS = f""",
t AS ({DS_KPI_TREND})
SELECT kpi_date, rolling_7d_collection_rate, rolling_7d_collection_rate < 0.90 AS below_target,
  rolling_7d_collection_rate < 0.88 AS below_alert
FROM t"""

KPI_MONTH_ROW = f"""
SELECT DATE '2025-06-01' AS kpi_date, 2025::BIGINT AS year, 6::BIGINT AS month,
  {rr(_DENIED, 'count(*)', 4)} AS denial_rate, {rr(_PAID, _BILLED, 4)} AS collection_rate,
  40.0::DOUBLE AS avg_days_in_ar, count(*) AS claims_received,
  count(*) FILTER (claim_status = 'PAID') AS claims_paid, {_DENIED} AS claims_denied
FROM silver WHERE service_month = DATE '2025-06-01'"""

_RANGE_CHECK = f"""
SELECT 'denial_rate_range' AS "check", observed,
  CASE WHEN observed < 2 OR observed > 20 THEN 'WARN' ELSE 'PASS' END AS status
FROM (SELECT {pct(_DENIED, 'count(*)')} AS observed
      FROM silver WHERE service_month = DATE '2025-06-01')"""

DQ_DENIAL_RATE_RANGE = _RANGE_CHECK

DQ_REPORT = ("\n" + DQ_DUPLICATE_KEYS.strip().replace("FROM claims", "FROM silver")
             + "\nUNION ALL" + _RANGE_CHECK + "\nUNION ALL\n"
             + DQ_INVALID_AMOUNTS.strip().replace("FROM claims", "FROM silver"))

EXPORT_REPORT_CSV = DS_CLAIMS_TREND

MASK_MEMBER_DOB = """
SELECT member_id, first_name, last_name, '****' AS date_of_birth, gender, state, lob, plan_type,
  enrollment_date, is_active, created_at
FROM members"""

LOAD_HISTORY = """
SELECT load_date, rows_added,
  sum(rows_added) OVER (ORDER BY load_date NULLS FIRST ROWS UNBOUNDED PRECEDING)::BIGINT
    AS total_rows,
  first_load_ts, last_load_ts
FROM (SELECT load_timestamp::DATE AS load_date, count(*) AS rows_added,
        min(load_timestamp) AS first_load_ts, max(load_timestamp) AS last_load_ts
      FROM claims GROUP BY 1)"""

BACKFILL_LOAD_TIMESTAMP = """
SELECT claim_id, member_id, provider_id, claim_type, service_date, submit_date, billed_amount,
  allowed_amount, paid_amount, member_liability, claim_status, denial_category, lob, state,
  coalesce(load_timestamp, TIMESTAMPTZ '2025-01-01 00:00:00+00') AS load_timestamp
FROM claims"""

# --- table changes and loads --------------------------------------------------

_CLAIM_COLUMNS = ("claim_id, member_id, provider_id, claim_type, service_date, submit_date, "
                  "billed_amount, allowed_amount, paid_amount, member_liability, claim_status, "
                  "denial_category, lob, state, load_timestamp")

KEYED_APPEND = f"""
SELECT * FROM claims
UNION ALL
SELECT DISTINCT {_CLAIM_COLUMNS} FROM claim_arrivals a
WHERE NOT EXISTS (SELECT 1 FROM claims c WHERE c.claim_id = a.claim_id)"""

_RAW_SOURCE = "FROM claims WHERE claim_id IS NOT NULL AND billed_amount > 0"
assert SILVER_GOLD_PRELUDE.count(_RAW_SOURCE) == 1

# The same silver and gold rules over bronze claims after the keyed append.
AFTER_APPEND_PRELUDE = ("WITH\nappended AS (" + KEYED_APPEND + "),"
                        + SILVER_GOLD_PRELUDE.split("WITH", 1)[1]
                        .replace(_RAW_SOURCE, "FROM appended WHERE claim_id IS NOT NULL "
                                              "AND billed_amount > 0"))

_SILVER_BODY = SILVER_GOLD_PRELUDE.split("silver AS (", 1)[1].split("),\nappeal_pick AS", 1)[0]

CLAIMS_UPSERT = f""",
src_rows AS (
  SELECT DISTINCT {_CLAIM_COLUMNS} FROM claim_arrivals
  WHERE claim_id IS NOT NULL AND billed_amount > 0),
src AS ({_SILVER_BODY.replace("FROM latest l", "FROM src_rows l")})
SELECT * FROM src
UNION ALL
SELECT * FROM silver WHERE claim_id NOT IN (SELECT claim_id FROM src)"""

SILVER_INCREMENTAL_UPSERT = AFTER_APPEND_PRELUDE + "\nSELECT * FROM silver"

RUN_SUMMARY_AFTER_APPEND = AFTER_APPEND_PRELUDE + RUN_SUMMARY.replace("2025-06-01", "2025-07-01")

_MONTH_ROW_COLUMNS = f"""year(service_month)::BIGINT AS year, month(service_month)::BIGINT AS month,
  {rr(_DENIED, 'count(*)', 4)} AS denial_rate, {rr(_PAID, _BILLED, 4)} AS collection_rate,
  40.0::DOUBLE AS avg_days_in_ar, count(*) AS claims_received,
  count(*) FILTER (claim_status = 'PAID') AS claims_paid, {_DENIED} AS claims_denied"""

# Month rows of silver before the batch, restated from the raw claims.
KPI_MONTHLY_UPSERT = AFTER_APPEND_PRELUDE + f""",
before AS (
  SELECT upper(trim(claim_status)) AS claim_status,
    date_trunc('month', {pdate('service_date')})::DATE AS service_month, paid_amount, billed_amount
  FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY
          (load_timestamp IS NOT NULL) DESC, load_timestamp DESC NULLS LAST, {_TIE_BREAK}) AS rn
        {_RAW_SOURCE}) WHERE rn = 1)
SELECT service_month AS kpi_date, {_MONTH_ROW_COLUMNS}
FROM before WHERE service_month IS NOT NULL AND service_month <> DATE '2025-07-01'
GROUP BY service_month
UNION ALL
SELECT DATE '2025-07-01' AS kpi_date, 2025::BIGINT AS year, 7::BIGINT AS month,
  {rr(_DENIED, 'count(*)', 4)} AS denial_rate, {rr(_PAID, _BILLED, 4)} AS collection_rate,
  40.0::DOUBLE AS avg_days_in_ar, count(*) AS claims_received,
  count(*) FILTER (claim_status = 'PAID') AS claims_paid, {_DENIED} AS claims_denied
FROM silver WHERE service_month = DATE '2025-07-01'"""

RESTORE_LOAD = CLAIMS_AS_OF_LOAD

BRONZE_LOAD = """
SELECT 'bronze_members' AS table_name, count(*) AS row_count FROM members
UNION ALL SELECT 'bronze_providers', count(*) FROM providers
UNION ALL SELECT 'bronze_claims', count(*) FROM claims"""

GOLD_REBUILD = """
SELECT 'silver_claims' AS table_name, count(*) AS row_count FROM silver
UNION ALL SELECT 'silver_denials', count(*) FROM denials
UNION ALL SELECT 'gold_ar_aging', count(*) FROM ar
UNION ALL SELECT 'gold_budget_actuals', count(*) FROM budget
UNION ALL SELECT 'gold_kpi_daily', count(*) FROM kpi"""

TABLE_INVENTORY = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in
    ["claims", "claim_arrivals", "members", "providers", "appeals", "denial_codes",
     "budget_lines", "actual_lines"])

DQ_REQUIRED_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, 'PASS' AS status FROM {t}"
    for t in ["claims", "members", "providers"])

DASHBOARD_REFRESH = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset_name, (SELECT count(*) FROM ({sql})) AS row_count"
    for name, sql in [("ds_claims_trend", DS_CLAIMS_TREND), ("ds_ar_aging", DS_AR_AGING),
                      ("ds_budget_variance", DS_BUDGET_VARIANCE),
                      ("ds_denial_breakdown", DS_DENIAL_BREAKDOWN),
                      ("ds_kpi_trend", DS_KPI_TREND)])

APPEAL_TURNAROUND = f""",
t AS (SELECT *, date_diff('day', denial_date, appeal_date)::BIGINT AS days FROM denials)
SELECT denial_category, count(*) AS denial_count, count(*) FILTER (is_appealed) AS appealed_count,
  {rr('sum(days) FILTER (is_appealed AND days IS NOT NULL)',
      'count(*) FILTER (is_appealed AND days IS NOT NULL)', 1)} AS avg_days_to_appeal,
  {pct('count(*) FILTER (is_appealed AND days <= 30)',
       'count(*) FILTER (is_appealed AND days IS NOT NULL)')} AS within_pct,
  {pct("count(*) FILTER (is_appealed AND appeal_outcome = 'approved')",
       'count(*) FILTER (is_appealed)')} AS approved_pct
FROM t GROUP BY denial_category
ORDER BY denial_count DESC, denial_category NULLS LAST"""

# All eleven metric-layer measures per aging bucket and line of business.
METRIC_QUERY = _METRIC_BASE_CTE + f"""
SELECT aging_bucket, lob, {_MB_BAL}::DOUBLE AS total_ar_balance, count(ar_id) AS record_count,
  {pct("count(*) FILTER (claim_status = 'DENIED')", 'count(claim_status)')} AS denial_rate,
  {_MB_COLLECTION_RATE} AS collection_rate,
  sum(days_outstanding)::DOUBLE / count(days_outstanding) AS avg_days_in_ar,
  {ri(_SCORE, 'count(recovery_score)')} / 10000.0 AS avg_recovery_score,
  sum({money('billed_amount')})::DOUBLE AS total_billed,
  sum({money('paid_amount')})::DOUBLE AS total_paid,
  {pct("count(*) FILTER (is_appealed)", "count(*) FILTER (claim_status = 'DENIED')")}
    AS appeal_rate,
  {pct("count(*) FILTER (appeal_outcome = 'approved')", "count(*) FILTER (is_appealed)")}
    AS appeal_approval_rate,
  {_NET_CENTS} / 100.0 AS net_recoverable_amount
FROM mb GROUP BY aging_bucket, lob"""

_PRELUDED = {
    "silver_claims_build": SILVER_CLAIMS_BUILD,
    "silver_denials_build": SILVER_DENIALS_BUILD,
    "ar_aging_build": AR_AGING_BUILD,
    "budget_actuals_build": BUDGET_ACTUALS_BUILD,
    "kpi_daily_build": KPI_DAILY_BUILD,
    "claims_by_status": CLAIMS_BY_STATUS,
    "overall_rates": OVERALL_RATES,
    "monthly_volume": MONTHLY_VOLUME,
    "lob_summary": LOB_SUMMARY,
    "state_financials": STATE_FINANCIALS,
    "top_providers_billed": TOP_PROVIDERS_BILLED,
    "specialty_denials": SPECIALTY_DENIALS,
    "denial_category_summary": DENIAL_CATEGORY_SUMMARY,
    "denial_heatmap": DENIAL_HEATMAP,
    "monthly_revenue_by_lob": MONTHLY_REVENUE_BY_LOB,
    "top_members_billed": TOP_MEMBERS_BILLED,
    "days_to_submit_by_type": DAYS_TO_SUBMIT_BY_TYPE,
    "top_denial_category_by_lob": TOP_DENIAL_CATEGORY_BY_LOB,
    "oon_rate_by_state": OON_RATE_BY_STATE,
    "provider_write_off": PROVIDER_WRITE_OFF,
    "ds_claims_trend": DS_CLAIMS_TREND,
    "ds_ar_aging": DS_AR_AGING,
    "ds_denial_breakdown": DS_DENIAL_BREAKDOWN,
    "ds_kpi_trend": DS_KPI_TREND,
    "kpi_rolling_7d": KPI_ROLLING_7D,
    "budget_ytd": BUDGET_YTD,
    "ar_recovery_waterfall": AR_RECOVERY_WATERFALL,
    "ar_writeoff_concentration": AR_WRITEOFF_CONCENTRATION,
    "ar_high_risk_by_state": AR_HIGH_RISK_BY_STATE,
    "mv_by_lob": MV_BY_LOB,
    "mv_high_value_risk": MV_HIGH_VALUE_RISK,
    "mv_prior_auth_by_state": MV_PRIOR_AUTH_BY_STATE,
    "run_summary": RUN_SUMMARY,
    "denial_trend_rolling": DENIAL_TREND_ROLLING,
    "denial_spikes": DENIAL_SPIKES,
    "denial_mom": DENIAL_MOM,
    "ytd_collections": YTD_COLLECTIONS,
    "collection_trend_mom": COLLECTION_TREND_MOM,
    "collection_yoy": COLLECTION_YOY,
    "collection_breach_months": COLLECTION_BREACH_MONTHS,
    "provider_scorecard": PROVIDER_SCORECARD,
    "scorecard_oon_vs_specialty": SCORECARD_OON_VS_SPECIALTY,
    "provider_rank_in_state": PROVIDER_RANK_IN_STATE,
    "provider_peer_deviation": PROVIDER_PEER_DEVIATION,
    "provider_scorecard_yoy": PROVIDER_SCORECARD_YOY,
    "budget_status_monthly": BUDGET_STATUS_MONTHLY,
    "ds_budget_variance": DS_BUDGET_VARIANCE,
    "budget_chronic_overspend": BUDGET_CHRONIC_OVERSPEND,
    "ar_bucket_share": AR_BUCKET_SHARE,
    "ar_at_risk": AR_AT_RISK,
    "ar_critical_by_state": AR_CRITICAL_BY_STATE,
    "ar_at_risk_by_provider": AR_AT_RISK_BY_PROVIDER,
    "ar_claim_join": AR_CLAIM_JOIN,
    "ar_claim_denial_join": AR_CLAIM_DENIAL_JOIN,
    "claims_member_preview": CLAIMS_MEMBER_PREVIEW,
    "metric_base": METRIC_BASE,
    "mv_aging": MV_AGING,
    "mv_appeals": MV_APPEALS,
    "mv_monthly": MV_MONTHLY,
    "mv_state_recovery": MV_STATE_RECOVERY,
    "mv_recoverable_check": MV_RECOVERABLE_CHECK,
    "mv_recovery_by_bucket": MV_RECOVERY_BY_BUCKET,
    "mv_state_lob_year": MV_STATE_LOB_YEAR,
    "mv_point_lookup": MV_POINT_LOOKUP,
    "mv_aging_trend": MV_AGING_TREND,
    "mv_lob_collection_compare": MV_LOB_COLLECTION_COMPARE,
    "dashboard_filter": DASHBOARD_FILTER,
    "widget_series": WIDGET_SERIES,
    "kpi_threshold_flags": KPI_THRESHOLD_FLAGS,
    "kpi_month_row": KPI_MONTH_ROW,
    "dq_denial_rate_range": DQ_DENIAL_RATE_RANGE,
    "dq_report": DQ_REPORT,
    "export_report_csv": EXPORT_REPORT_CSV,
    "claims_upsert": CLAIMS_UPSERT,
    "gold_rebuild": GOLD_REBUILD,
    "dashboard_refresh": DASHBOARD_REFRESH,
    "appeal_turnaround": APPEAL_TURNAROUND,
    "metric_query": METRIC_QUERY,
    "silver_rejects": medallion.SILVER_REJECTS_SQL.format(ties=_TIE_BREAK),
    "recovery_worklist": finance.RECOVERY_WORKLIST_SQL.format(share=pct("upto * 100", "total * 100")),
    "denial_rate_by_claim_type_month": claims.DENIAL_RATE_BY_CLAIM_TYPE_MONTH_SQL.format(
        rate=pct("count(*) FILTER (claim_status = 'DENIED')", "count(*)")),
    "member_liability_share": claims.MEMBER_LIABILITY_SHARE_SQL.format(
        share=pct("liability", "allowed"), paid_share=pct("paid_liability", "paid_allowed")),
    "claims_metric_query": metrics.CLAIMS_METRIC_QUERY_SQL.format(
        denied=pct("denied", "n"), paid=pct("paid", "billed"), appealed=pct("appealed", "denied"), won=pct("won", "appealed")),
}

_PLAIN = {
    "ar_roll_forward": finance.AR_ROLL_FORWARD_SQL.format(
        month_ends=", ".join(f"'{d}'" for d in finance.month_ends("2024-12-31", "2025-07-31")), ties=_TIE_BREAK,
        submit_date=pdate("submit_date")),
    "budget_line_type_mix": finance.BUDGET_LINE_TYPE_MIX_SQL.format(
        planned=pct("p", "ps"), actual=pct("a", "al"), gap=pct("(a * ps - p * al)", "(al * ps)")),
    "late_claims_restatement": refresh.LATE_CLAIMS_RESTATEMENT_SQL.format(
        ties=_TIE_BREAK, service_date=pdate("service_date"), before=pct("d0", "n0"), after=pct("d1", "n1")),
    "providers_by_specialty": PROVIDERS_BY_SPECIALTY,
    "member_plan_type": MEMBER_PLAN_TYPE,
    "claims_as_of_load": CLAIMS_AS_OF_LOAD,
    "dq_invalid_amounts": DQ_INVALID_AMOUNTS,
    "dq_duplicate_keys": DQ_DUPLICATE_KEYS,
    "mask_member_dob": MASK_MEMBER_DOB,
    "load_history": LOAD_HISTORY,
    "backfill_load_timestamp": BACKFILL_LOAD_TIMESTAMP,
    "keyed_append": KEYED_APPEND,
    "silver_incremental_upsert": SILVER_INCREMENTAL_UPSERT,
    "month_end_refresh": RUN_SUMMARY_AFTER_APPEND,
    "kpi_monthly_upsert": KPI_MONTHLY_UPSERT,
    "restore_load": RESTORE_LOAD,
    "bronze_load": BRONZE_LOAD,
    "table_inventory": TABLE_INVENTORY,
    "dq_required_tables": DQ_REQUIRED_TABLES,
}


def oracle_queries() -> dict[str, str]:
    """Query name -> complete DuckDB SQL over the raw feeds."""
    out = {name: SILVER_GOLD_PRELUDE + sql for name, sql in _PRELUDED.items()}
    out.update({name: sql.strip() for name, sql in _PLAIN.items()})
    return out
