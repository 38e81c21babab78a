"""Receivables and budget reports.

Expected collections are ``sum(balance * score)``: cents times a 4-decimal
score, summed exactly as DECIMAL.  Running and whole-partition sums run on
(bucket, lob) aggregates, never on receivable rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.dates import add_months, month_start, parse_iso_date
from revcycle.functions.measures import DENIED, PENDING, bucket_sort, count_if, sum_cents
from revcycle.functions.rounding import (
    SCORE,
    as_integer,
    cents,
    fixed,
    mean,
    pct,
    round_exact,
    round_ratio,
)
from revcycle.operators.medallion import claims_at
from revcycle.operators.ranking import ranks_and_running_totals

OLDEST = "120+"


def _collected() -> Column:
    return cents("balance_amount") * F.col("recovery_score").cast(SCORE)


def _written_off() -> Column:
    return cents("balance_amount") * (F.lit(1).cast(SCORE) - F.col("recovery_score").cast(SCORE))


def _ar_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("record_count"),
        sum_cents("balance_amount").alias("_balance"),
        F.sum(F.col("recovery_score").cast(SCORE)).alias("_score"),
        F.sum("days_outstanding").alias("_days"),
        F.sum(_collected()).alias("_collect"),
        F.sum(_written_off()).alias("_writeoff"),
    ]


def _bucket_order(df: DataFrame) -> DataFrame:
    return df.orderBy(bucket_sort("aging_bucket").asc_nulls_last(),
                      F.col("lob").asc_nulls_last())


def recovery_worklist(ar: DataFrame, denials: DataFrame) -> DataFrame:
    """Every open receivable, ranked by the money it should still bring in.

    ``net_recoverable_amount`` is the balance times the recovery score.  Equal
    amounts share a rank; ``cumulative_share_pct`` is the share of all
    recoverable money in this and better ranks.
    """
    actions = denials.select("claim_id", "denial_category", "recommended_action", "is_appealed")
    net = F.round(cents("balance_amount") * F.col("recovery_score").cast(SCORE), 2)
    listed = ar.join(actions, "claim_id", "left").withColumn("_cents", (net * 100).cast("bigint"))
    ranked = ranks_and_running_totals(listed, "_cents", "priority_rank", "_running", "_total")
    return ranked.select(
        "ar_id", "claim_id", "provider_id", "lob", "state", "aging_bucket", "balance_amount", "denial_category",
        "recommended_action", "is_appealed",
        (F.col("_cents").cast("decimal(20,0)") / 100).cast("double").alias("net_recoverable_amount"), "priority_rank",
        pct(F.col("_running"), F.col("_total")).alias("cumulative_share_pct"))


def budget_line_type_mix(budget_lines: DataFrame, budget_splits: DataFrame, actual_lines: DataFrame,
                         entry_types: DataFrame) -> DataFrame:
    """Planned and actual spend per year, department and expense type, with each type's share."""
    def by_type(rows: DataFrame, amount: str, name: str) -> DataFrame:
        kind = F.lower(F.trim("expense_type"))
        return (rows.filter(F.col(amount).isNotNull())
                .groupBy(F.substring("period", 1, 4).cast("bigint").alias("year"), "department",
                         F.when(kind != "", kind).otherwise("unclassified").alias("expense_type"))
                .agg(sum_cents(amount).alias(name)))

    planned = by_type(budget_splits.join(budget_lines.select("line_id", "department", "period"), "line_id"),
                      "split_amount", "_planned")
    spent = actual_lines.filter(F.col("department").isNotNull()).dropDuplicates(["entry_id"])
    actual = by_type(spent.join(entry_types, "entry_id", "left"), "amount", "_actual")
    # One row per type, so a department's year has a handful of rows.
    both = planned.unionByName(actual, allowMissingColumns=True).groupBy("year", "department", "expense_type").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("_planned", "_actual")])
    year = Window.partitionBy("year", "department")
    all_planned, all_actual = (F.sum(c).over(year).cast("decimal(28,2)") for c in ("_planned", "_actual"))
    both = both.withColumn("_all_planned", all_planned).withColumn("_all_actual", all_actual)
    # The gap of the unrounded shares, over their common divisor.
    p, a, ps, as_ = (as_integer(F.col(c), 2) for c in ("_planned", "_actual", "_all_planned", "_all_actual"))
    return both.select(
        "year", "department", "expense_type", round_exact(F.col("_planned"), 2).alias("planned_amount"),
        round_exact(F.col("_actual"), 2).alias("actual_amount"),
        pct(F.col("_planned"), F.col("_all_planned"), 2, scale=2).alias("planned_share_pct"),
        pct(F.col("_actual"), F.col("_all_actual"), 2, scale=2).alias("actual_share_pct"),
        round_ratio((a * ps - p * as_) * 100, as_ * ps, 2).alias("share_gap_pct"))


def month_ends(first: str | dt.date, last: str | dt.date) -> list[dt.date]:
    """The last days of all months from that of `first` to that of `last`."""
    start, stop = month_start(first), month_start(last)
    months = (stop.year - start.year) * 12 + stop.month - start.month
    return [add_months(start, k + 1) - dt.timedelta(days=1) for k in range(months + 1)]


def ar_roll_forward(bronze: DataFrame, ends: list[dt.date] | None = None) -> DataFrame:
    """Receivables from one month-end to the next per lob: opening, new, resolved, revalued, closing.

    A receivable counts twice: at its own month-end, and as the previous state
    of the next one.  Both meet in one aggregation, without a join.
    """
    ends = ends or month_ends("2024-12-31", "2025-07-31")
    status, submitted = F.upper(F.trim("claim_status")), parse_iso_date("submit_date")
    balance = cents("billed_amount") - cents("paid_amount") - cents("member_liability")
    rows = claims_at(bronze, ends).filter(status.isin(DENIED, PENDING) & (submitted <= F.col("as_of"))).select(
        "claim_id", "lob", "as_of", F.coalesce(balance, F.lit(0)).cast("decimal(20,2)").alias("_balance"))
    following = F.create_map(*[F.lit(d) for pair in zip(ends, ends[1:]) for d in pair])
    states = rows.select("claim_id", "lob", F.inline(F.array(
        F.struct(F.col("as_of").alias("month_end"), F.col("_balance").alias("_now"), F.lit(None).cast("decimal(20,2)").alias("_was")),
        F.struct(F.try_element_at(following, "as_of").alias("month_end"), F.lit(None).cast("decimal(20,2)").alias("_now"),
                 F.col("_balance").alias("_was"))))).filter(F.col("month_end") > F.lit(ends[0]))
    claims = states.groupBy("month_end", "lob", "claim_id").agg(F.max("_now").alias("_now"), F.max("_was").alias("_was"))
    now, was = F.col("_now"), F.col("_was")

    def money(value: Column) -> Column:
        return F.coalesce(round_exact(F.sum(value), 2), F.lit(0.0))

    return claims.groupBy("month_end", "lob").agg(
        money(was).alias("opening_balance"), money(F.when(was.isNull(), now)).alias("new_balance"),
        money(F.when(now.isNull(), was)).alias("resolved_balance"), money(now - was).alias("revalued_balance"),
        money(now).alias("closing_balance"), count_if(was.isNull()).alias("new_claims"),
        count_if(now.isNull()).alias("resolved_claims"), F.count(now).alias("closing_claims"))


def ar_bucket_share(ar: DataFrame) -> DataFrame:
    """Per bucket and lob: counts, balances, mean score and days, and the lob's
    share of the bucket's (rounded) balance."""
    g = ar.groupBy("aging_bucket", "lob").agg(*_ar_sums())
    total0 = F.round(F.col("_balance"), 0)
    g = g.withColumn("_total0", total0).withColumn(
        "_bucket_total", F.sum("_total0").over(Window.partitionBy("aging_bucket")))
    out = g.select(
        "aging_bucket", "lob", "record_count",
        F.col("_total0").cast("double").alias("total_balance"),
        mean(F.col("_balance"), F.col("record_count"), 2, scale=2).alias("avg_balance"),
        mean(F.col("_score"), F.col("record_count"), 4, scale=4).alias("avg_recovery_score"),
        mean(F.col("_days"), F.col("record_count"), 1).alias("avg_days_out"),
        pct(F.col("_total0"), F.col("_bucket_total")).alias("pct_of_bucket"))
    return _bucket_order(out)


def _at_risk_rows(ar: DataFrame, max_score: float) -> DataFrame:
    return ar.filter((F.col("aging_bucket") == OLDEST) & (F.col("recovery_score") < max_score))


def ar_at_risk(ar: DataFrame, providers: DataFrame, max_score: float = 0.20,
               high_value: float = 10_000, min_exposure: float = 50_000) -> DataFrame:
    """Old, unlikely-to-recover receivables per state, lob and specialty with large exposure."""
    rows = _at_risk_rows(ar, max_score)
    per_provider = rows.groupBy("state", "lob", "provider_id").agg(
        F.count(F.lit(1)).alias("_n"),
        count_if(F.col("balance_amount") > high_value).alias("_hv"),
        sum_cents("balance_amount").alias("_balance"),
        F.sum(F.col("recovery_score").cast(SCORE)).alias("_score"),
        F.sum("days_outstanding").alias("_days"))
    with_spec = per_provider.join(providers.select("provider_id", "specialty"), "provider_id",
                                  "left")
    g = with_spec.groupBy("state", "lob", "specialty").agg(
        F.sum("_n").alias("high_risk_count"), F.sum("_hv").alias("high_value_count"),
        F.sum("_balance").alias("_balance"), F.sum("_score").alias("_score"),
        F.sum("_days").alias("_days"))
    total0 = F.round(F.col("_balance"), 0)
    out = g.filter(total0 > F.lit(min_exposure)).select(
        "state", "lob", "specialty",
        F.col("high_risk_count").cast("bigint"), F.col("high_value_count").cast("bigint"),
        total0.cast("double").alias("total_at_risk_balance"),
        mean(F.col("_score"), F.col("high_risk_count"), 4, scale=4).alias("avg_recovery_score"),
        mean(F.col("_days"), F.col("high_risk_count"), 1).alias("avg_days_outstanding"))
    return out.orderBy(F.desc("total_at_risk_balance"), "state", "lob", "specialty")


def ar_critical_by_state(ar: DataFrame, silver: DataFrame, providers: DataFrame) -> DataFrame:
    """Per claim state: receivables at risk and the critical subset with its balance."""
    bucket, score, bal = F.col("aging_bucket"), F.col("recovery_score"), F.col("balance_amount")
    at_risk = bucket.isin("91-120", OLDEST) & (score < 0.50)
    critical = (bucket == OLDEST) & (score < 0.20) & (bal > 10_000)
    rows = (ar.filter(at_risk).select("claim_id", "provider_id", "aging_bucket",
                                      "recovery_score", "balance_amount")
            .join(silver.select("claim_id", "state"), "claim_id", "inner")
            .join(providers.select("provider_id"), "provider_id", "inner"))
    g = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("total_at_risk"),
        count_if(critical).alias("critical_count"),
        F.sum(F.when(critical, cents("balance_amount"))).alias("_crit"))
    return g.select(
        "state", "total_at_risk", "critical_count",
        round_exact(F.coalesce(F.col("_crit"), F.lit(0).cast("decimal(18,2)")), 2)
        .alias("critical_balance")).orderBy(F.desc("critical_balance"), "state")


def ar_recovery_waterfall(ar: DataFrame) -> DataFrame:
    """Expected collections and write-offs per bucket and lob, with cumulative
    recovery in bucket order within each lob."""
    g = ar.groupBy("aging_bucket", "lob").agg(*_ar_sums()).withColumn(
        "bucket_sort", bucket_sort("aging_bucket"))
    g = (g.withColumn("_coll2", F.round(F.col("_collect"), 2))
         .withColumn("_bal2", F.round(F.col("_balance"), 2)))
    running = Window.partitionBy("lob").orderBy("bucket_sort").rowsBetween(
        Window.unboundedPreceding, 0)
    whole = Window.partitionBy("lob")
    g = (g.withColumn("_cum", F.sum("_coll2").over(running))
         .withColumn("_lob_balance", F.sum("_bal2").over(whole)))
    out = g.select(
        "aging_bucket", "lob", "record_count",
        F.col("_bal2").cast("double").alias("total_balance"),
        mean(F.col("_score"), F.col("record_count"), 4, scale=4).alias("avg_recovery_score"),
        F.col("_coll2").cast("double").alias("expected_collections"),
        round_exact(F.col("_writeoff"), 2).alias("expected_writeoff"),
        "bucket_sort",
        F.col("_cum").cast("double").alias("cumulative_expected_collections"),
        pct(F.col("_cum"), F.col("_lob_balance"), 2, scale=2)
        .alias("cumulative_recovery_pct_of_ar"),
        pct(F.col("_coll2"), F.col("_bal2"), 2, scale=2).alias("bucket_recovery_pct"))
    return out.orderBy(F.col("lob").asc_nulls_last(), "bucket_sort")


def ar_writeoff_concentration(ar: DataFrame, threshold: float = 60) -> DataFrame:
    """Share of expected write-off sitting in the oldest bucket, per lob."""
    g = ar.groupBy("lob").agg(
        F.sum(_written_off()).alias("_total"),
        F.sum(F.when(F.col("aging_bucket") == OLDEST, _written_off())
              .otherwise(F.lit(0).cast("decimal(27,6)"))).alias("_old"))
    thr = F.lit(str(threshold)).cast("decimal(24,6)")
    concentrated = (F.col("_total") != 0) & (F.col("_old") * 100 > thr * F.col("_total"))
    return g.select(
        "lob",
        round_exact(F.col("_total"), 2).alias("total_expected_writeoff"),
        round_exact(F.col("_old"), 2).alias("writeoff_120_plus"),
        pct(F.col("_old"), F.col("_total"), 2, scale=6).alias("writeoff_120_plus_pct"),
        F.when(concentrated, "High write-off concentration").otherwise("Normal")
        .alias("concentration_flag"))


def ar_high_risk_by_state(ar: DataFrame, min_balance: float = 10_000,
                          max_score: float = 0.20) -> DataFrame:
    """Count per state of oldest-bucket receivables above `min_balance` scoring below `max_score`."""
    rows = _at_risk_rows(ar, max_score).filter(F.col("balance_amount") > min_balance)
    return rows.groupBy("state").agg(F.count(F.lit(1)).alias("high_risk_count"))


def ar_at_risk_by_provider(ar: DataFrame, providers: DataFrame, max_score: float = 0.20,
                           n: int = 10) -> DataFrame:
    """Providers with the largest oldest-bucket, low-score balances."""
    g = _at_risk_rows(ar, max_score).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("at_risk_count"), sum_cents("balance_amount").alias("_bal"))
    out = g.join(providers.select("provider_id", "provider_name", "specialty"), "provider_id",
                 "inner").select("provider_id", "provider_name", "specialty", "at_risk_count",
                                 round_exact(F.col("_bal"), 2).alias("at_risk_balance"))
    return out.orderBy(F.desc("at_risk_balance"), "provider_id").limit(n)


def ar_claim_join(ar: DataFrame, silver: DataFrame, n: int = 10) -> DataFrame:
    """First `n` receivables by id with their claim's status, lob and amounts."""
    claims = silver.select("claim_id", "claim_status", F.col("lob").alias("_claim_lob"),
                           "billed_amount", "paid_amount")
    joined = ar.select("ar_id", "claim_id", "aging_bucket", "balance_amount").join(
        claims, "claim_id", "inner")
    return joined.select("ar_id", "claim_id", "aging_bucket", "balance_amount", "claim_status",
                         F.col("_claim_lob").alias("lob"), "billed_amount", "paid_amount"
                         ).orderBy("ar_id").limit(n)


def ar_claim_denial_join(ar: DataFrame, silver: DataFrame, denials: DataFrame,
                         n: int = 10) -> DataFrame:
    """First `n` receivables by id with claim status and, when denied, the denial details."""
    joined = (ar.select("ar_id", "claim_id", "aging_bucket", "balance_amount")
              .join(silver.select("claim_id", "claim_status"), "claim_id", "inner")
              .join(denials.select("claim_id", "denial_category", "carc_code", "is_appealed"),
                    "claim_id", "left"))
    return joined.select("ar_id", "claim_id", "aging_bucket", "balance_amount", "claim_status",
                         "denial_category", "carc_code", "is_appealed").orderBy("ar_id").limit(n)


OVER, UNDER, ON_TRACK = "⚠ Over Budget", "✓ Under Budget", "→ On Track"


def _status(tolerance: float, over: str, under: str, on_track: str) -> Column:
    p = fixed("variance_pct", 2)
    tol = F.lit(str(tolerance)).cast("decimal(24,2)")
    return F.when(p > tol, over).when(p < -tol, under).otherwise(on_track)


def budget_status_monthly(budget: DataFrame, tolerance: float = 5,
                          labels: tuple[str, str, str] = (OVER, UNDER, ON_TRACK)) -> DataFrame:
    """Monthly budget, actuals and variance (r0) per department with a status label."""
    rows = budget.filter(F.col("budget_amount").isNotNull() & F.col("actual_amount").isNotNull())
    out = rows.select(
        "period", "year", "month", "department",
        round_exact(cents("budget_amount"), 0).alias("budget_amount"),
        round_exact(cents("actual_amount"), 0).alias("actual_amount"),
        round_exact(cents("variance_amount"), 0).alias("variance_amount"),
        "variance_pct", _status(tolerance, *labels).alias("budget_status"))
    return out.orderBy("year", "month", F.abs("variance_pct").desc_nulls_last(), "department")


def budget_ytd(budget: DataFrame, year: int = 2024) -> DataFrame:
    """Year-to-date budget, actuals and variance per department."""
    rows = budget.filter((F.col("year") == year) & F.col("budget_amount").isNotNull()
                         & F.col("actual_amount").isNotNull())
    g = rows.groupBy("department").agg(
        sum_cents("budget_amount").alias("_b"), sum_cents("actual_amount").alias("_a"),
        sum_cents("variance_amount").alias("_v"))
    return g.select(
        "department", round_exact(F.col("_b"), 0).alias("ytd_budget"),
        round_exact(F.col("_a"), 0).alias("ytd_actual"),
        round_exact(F.col("_v"), 0).alias("ytd_variance"),
        pct(F.col("_v"), F.col("_b"), 2, scale=2).alias("ytd_variance_pct"))


def budget_chronic_overspend(budget: DataFrame, year: int = 2024, tolerance: float = 5,
                             min_months: int = 3) -> DataFrame:
    """Departments over budget by more than `tolerance` % in at least `min_months` months."""
    rows = budget.filter((F.col("year") == year) & F.col("variance_pct").isNotNull())
    p = fixed("variance_pct", 2)
    tol = F.lit(str(tolerance)).cast("decimal(24,2)")
    g = rows.groupBy("department").agg(
        F.count(F.lit(1)).alias("months_tracked"),
        count_if(p > tol).alias("months_over_budget"),
        F.sum(p).alias("_sum"), F.max("variance_pct").alias("worst_variance_pct"))
    return g.filter(F.col("months_over_budget") >= min_months).select(
        "department", "months_tracked", "months_over_budget",
        mean(F.col("_sum"), F.col("months_tracked"), 2, scale=2).alias("avg_variance_pct"),
        "worst_variance_pct").orderBy(F.desc("months_over_budget"), "department")


# Reference SQL, after the tables silver, denials and ar.
RECOVERY_WORKLIST_SQL = """
, listed AS (SELECT a.*, d.denial_category AS category, d.recommended_action, d.is_appealed,
    round(a.balance_amount::DECIMAL(18,2) * a.recovery_score::DECIMAL(9,4), 2)::DECIMAL(38,2) AS net
  FROM ar a LEFT JOIN denials d ON a.claim_id = d.claim_id),
ranked AS (SELECT *, rank() OVER (ORDER BY net DESC) AS place, sum(net) OVER (ORDER BY net DESC) AS upto,
    sum(net) OVER () AS total FROM listed)
SELECT ar_id, claim_id, provider_id, lob, state, aging_bucket, balance_amount, category AS denial_category,
  recommended_action, is_appealed, net::DOUBLE AS net_recoverable_amount, place::BIGINT AS priority_rank,
  {share} AS cumulative_share_pct
FROM ranked
"""

BUDGET_LINE_TYPE_MIX_SQL = """
WITH planned AS (SELECT l.period, l.department, s.expense_type, s.split_amount::DECIMAL(18,2) AS planned, 0 AS actual
  FROM budget_splits s JOIN budget_lines l ON s.line_id = l.line_id WHERE s.split_amount IS NOT NULL),
spent AS (SELECT a.period, a.department, t.expense_type, 0, a.amount::DECIMAL(18,2)
  FROM (SELECT DISTINCT ON (entry_id) * FROM actual_lines WHERE department IS NOT NULL) a
  LEFT JOIN entry_types t ON a.entry_id = t.entry_id WHERE a.amount IS NOT NULL),
sums AS (SELECT period[1:4]::BIGINT AS year, department, coalesce(nullif(lower(trim(expense_type)), ''), 'unclassified') AS kind,
    (sum(planned) * 100)::HUGEINT AS p, (sum(actual) * 100)::HUGEINT AS a
  FROM (SELECT * FROM planned UNION ALL SELECT * FROM spent) GROUP BY ALL),
shared AS (SELECT *, sum(p) OVER g AS ps, sum(a) OVER g AS al FROM sums WINDOW g AS (PARTITION BY year, department))
SELECT year, department, kind AS expense_type, p / 100.0 AS planned_amount, a / 100.0 AS actual_amount,
  {planned} AS planned_share_pct, {actual} AS actual_share_pct, {gap} AS share_gap_pct
FROM shared
"""


# Reference SQL over the raw claims; `month_ends` lists the days.
AR_ROLL_FORWARD_SQL = """
WITH ends AS (SELECT unnest([{month_ends}])::DATE AS day),
latest AS (SELECT *, row_number() OVER (PARTITION BY day, claim_id ORDER BY (load_timestamp IS NOT NULL) DESC,
    load_timestamp DESC NULLS LAST, {ties}) AS place
  FROM claims, ends WHERE claim_id IS NOT NULL AND billed_amount > 0
    AND (load_timestamp IS NULL OR load_timestamp < (day + INTERVAL 1 DAY)::TIMESTAMP AT TIME ZONE 'UTC')),
open AS (SELECT day, claim_id, lob, billed_amount::DECIMAL(18,2) - paid_amount::DECIMAL(18,2) - member_liability::DECIMAL(18,2) AS b
  FROM latest WHERE place = 1 AND upper(trim(claim_status)) IN ('DENIED', 'PENDING') AND {submit_date} <= day),
both_ends AS (SELECT coalesce(n.day, (p.day + INTERVAL 1 DAY + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE) AS month_end,
    coalesce(n.lob, p.lob) AS lob, n.b AS now, p.b AS was
  FROM open n FULL JOIN open p ON n.claim_id = p.claim_id AND n.lob IS NOT DISTINCT FROM p.lob
    AND n.day = (p.day + INTERVAL 1 DAY + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE)
SELECT month_end, lob, coalesce(sum(was), 0)::DOUBLE AS opening_balance,
  coalesce(sum(now) FILTER (was IS NULL), 0)::DOUBLE AS new_balance,
  coalesce(sum(was) FILTER (now IS NULL), 0)::DOUBLE AS resolved_balance,
  coalesce(sum(now - was), 0)::DOUBLE AS revalued_balance, coalesce(sum(now), 0)::DOUBLE AS closing_balance,
  count(*) FILTER (was IS NULL) AS new_claims, count(*) FILTER (now IS NULL) AS resolved_claims, count(now) AS closing_claims
FROM both_ends WHERE month_end > (SELECT min(day) FROM ends) AND month_end <= (SELECT max(day) FROM ends) GROUP BY month_end, lob
"""
