"""Claim, denial and provider summaries over silver claims and denials.

Provider and member reports aggregate claims by id first and join the master
afterwards, so the join sees one row per provider or member instead of every
claim (and a provider holding a large share of claims is combined map-side).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.dates import add_months, month_start, to_date
from revcycle.functions.measures import DENIED, PAID, PENDING, count_if, count_status, sum_cents
from revcycle.functions.rounding import as_integer, cents, mean, pct, round_exact, round_ratio

DEFAULT_AS_OF = dt.date(2025, 7, 31)


def _claim_sums(*keys: str) -> list:
    """Per-group partial sums that every claim report is derived from."""
    return [
        F.count(F.lit(1)).alias("_n"),
        count_status(DENIED).alias("_denied"),
        count_status(PAID).alias("_paid_n"),
        count_status(PENDING).alias("_pending"),
        sum_cents("billed_amount").alias("_billed"),
        sum_cents("paid_amount").alias("_paid"),
        sum_cents("member_liability").alias("_liab"),
    ]


def _dr(digits: int = 2):
    return pct(F.col("_denied"), F.col("_n"), digits)


def _cr(digits: int = 2):
    return pct(F.col("_paid"), F.col("_billed"), digits, scale=2)


def _provider_totals(silver: DataFrame, providers: DataFrame, *keys: str) -> DataFrame:
    """Claim sums per provider (and `keys`), inner-joined to the provider master."""
    sums = silver.groupBy("provider_id", *keys).agg(*_claim_sums())
    master = providers.select("provider_id", "provider_name", "specialty", "provider_tier",
                              "is_network")
    return sums.join(master, "provider_id", "inner")


def claims_member_preview(silver: DataFrame, members: DataFrame, n: int = 100) -> DataFrame:
    """First `n` claims by id with the member's full name (first, space, last)."""
    names = members.select("member_id", F.concat(F.col("first_name"), F.lit(" "),
                                                 F.col("last_name")).alias("member_name"))
    joined = silver.select("claim_id", "member_id", "claim_type", "service_date_dt",
                           "billed_amount", "claim_status").join(names, "member_id", "inner")
    return joined.select("claim_id", "member_id", "member_name", "claim_type", "service_date_dt",
                         "billed_amount", "claim_status").orderBy("claim_id").limit(n)


def claims_by_status(silver: DataFrame) -> DataFrame:
    """Per status: count, billed and paid totals and mean billed, largest first."""
    g = silver.groupBy("claim_status").agg(*_claim_sums())
    return g.select(
        "claim_status", F.col("_n").alias("claim_count"),
        round_exact(F.col("_billed"), 2).alias("total_billed"),
        round_exact(F.col("_paid"), 2).alias("total_paid"),
        mean(F.col("_billed"), F.col("_n"), 2, scale=2).alias("avg_billed"),
    ).orderBy(F.desc("claim_count"), "claim_status")


def overall_rates(silver: DataFrame) -> DataFrame:
    """Portfolio totals in exactly one row."""
    g = silver.agg(*_claim_sums())
    return g.select(
        F.col("_n").alias("total_claims"), F.col("_denied").alias("denied_claims"),
        F.col("_paid_n").alias("paid_claims"), F.col("_pending").alias("pending_claims"),
        _dr().alias("denial_rate_pct"), _cr().alias("collection_rate_pct"))


def monthly_volume(silver: DataFrame) -> DataFrame:
    """Per service month: volume, denials, billed and collected, denial rate."""
    g = silver.filter(F.col("service_month").isNotNull()).groupBy("service_month").agg(
        *_claim_sums())
    return g.select(
        "service_month", F.col("_n").alias("claims_submitted"),
        F.col("_denied").alias("claims_denied"),
        round_exact(F.col("_billed"), 0).alias("total_billed"),
        round_exact(F.col("_paid"), 0).alias("total_collected"),
        _dr().alias("denial_rate_pct")).orderBy("service_month")


def top_providers_billed(silver: DataFrame, providers: DataFrame, n: int = 10) -> DataFrame:
    """The `n` providers with the largest rounded billed total (ties by id)."""
    t = _provider_totals(silver, providers)
    out = t.select(
        "provider_id", "provider_name", "specialty", "provider_tier", "is_network",
        F.col("_n").alias("claim_count"),
        round_exact(F.col("_billed"), 0).alias("total_billed"),
        round_exact(F.col("_paid"), 0).alias("total_paid"),
        mean(F.col("_billed"), F.col("_n"), 2, scale=2).alias("avg_billed"),
        _dr().alias("denial_rate_pct"))
    return out.orderBy(F.desc("total_billed"), "provider_id").limit(n)


def specialty_denials(silver: DataFrame, providers: DataFrame) -> DataFrame:
    """Per provider specialty: volume, denial rate, billed and collection rate."""
    t = _provider_totals(silver, providers).groupBy("specialty").agg(
        F.sum("_n").alias("_n"), F.sum("_denied").alias("_denied"),
        F.sum("_billed").alias("_billed"), F.sum("_paid").alias("_paid"))
    return t.select(
        "specialty", F.col("_n").alias("total_claims"), F.col("_denied").alias("denied_claims"),
        _dr().alias("denial_rate_pct"), round_exact(F.col("_billed"), 0).alias("total_billed"),
        _cr().alias("collection_rate_pct")).orderBy(F.desc("denial_rate_pct"), "specialty")


def lob_summary(silver: DataFrame) -> DataFrame:
    """Per line of business: claims, denials, billed, paid, denial and collection rates."""
    g = silver.groupBy("lob").agg(*_claim_sums())
    return g.select(
        "lob", F.col("_n").alias("total_claims"), F.col("_denied").alias("denied_claims"),
        round_exact(F.col("_billed"), 0).alias("total_billed"),
        round_exact(F.col("_paid"), 0).alias("total_paid"),
        _dr().alias("denial_rate_pct"), _cr().alias("collection_rate_pct"))


def state_financials(silver: DataFrame) -> DataFrame:
    """Per claim state: billed, paid, member liability, uncollected and collection rate."""
    g = silver.groupBy("state").agg(*_claim_sums())
    uncollected = F.col("_billed") - F.col("_paid") - F.col("_liab")
    return g.select(
        "state", F.col("_n").alias("claim_count"),
        round_exact(F.col("_billed"), 0).alias("total_billed"),
        round_exact(F.col("_paid"), 0).alias("total_paid"),
        round_exact(F.col("_liab"), 0).alias("total_member_liability"),
        round_exact(uncollected, 0).alias("total_uncollected"),
        _cr().alias("collection_rate_pct"))


def _denial_sums() -> list:
    return [
        F.count(F.lit(1)).alias("_n"),
        sum_cents("denial_amount").alias("_amount"),
        count_if(F.col("is_appealed")).alias("_appealed"),
        count_if(F.col("appeal_outcome") == "approved").alias("_approved"),
    ]


def denial_category_summary(denials: DataFrame) -> DataFrame:
    """Per category and reason code: denials, amounts, appeal rate and win rate."""
    keys = ["denial_category", "carc_code", "denial_description"]
    g = denials.groupBy(*keys).agg(*_denial_sums())
    return g.select(
        *keys, F.col("_n").alias("denial_count"),
        round_exact(F.col("_amount"), 0).alias("total_denied_amount"),
        mean(F.col("_amount"), F.col("_n"), 2, scale=2).alias("avg_denied_amount"),
        F.col("_appealed").alias("appealed_count"),
        pct(F.col("_appealed"), F.col("_n")).alias("appeal_rate_pct"),
        pct(F.col("_approved"), F.col("_appealed")).alias("appeal_win_rate_pct"))


def appeal_turnaround(denials: DataFrame, within_days: int = 30) -> DataFrame:
    """Per denial category: how many denials were appealed, how long appeals
    took and how many were filed within `within_days` of the denial.

    days_to_appeal is the deciding appeal's date minus the denial date, taken
    where both are known.  avg_days_to_appeal = r1(mean days);
    within_pct = r2(100 * appeals filed within `within_days` / appeals with
    both dates), NULL when there are none; approved_pct = r2(100 * approved /
    appealed).  A NULL category is a group of its own.
    """
    days = F.datediff("appeal_date", "denial_date").cast("bigint")
    dated = F.col("is_appealed") & days.isNotNull()
    g = denials.groupBy("denial_category").agg(
        F.count(F.lit(1)).alias("_n"),
        count_if(F.col("is_appealed")).alias("_appealed"),
        count_if(F.col("is_appealed") & (F.col("appeal_outcome") == "approved")).alias("_won"),
        count_if(dated).alias("_dated"),
        F.sum(F.when(dated, days)).alias("_days"),
        count_if(dated & (days <= within_days)).alias("_within"))
    return g.select(
        "denial_category", F.col("_n").alias("denial_count"),
        F.col("_appealed").alias("appealed_count"),
        mean(F.col("_days"), F.col("_dated"), 1).alias("avg_days_to_appeal"),
        pct(F.col("_within"), F.col("_dated")).alias("within_pct"),
        pct(F.col("_won"), F.col("_appealed")).alias("approved_pct"),
    ).orderBy(F.desc("denial_count"), F.col("denial_category").asc_nulls_last())


def denial_heatmap(denials: DataFrame) -> DataFrame:
    """Per state and category, in long form: denial count, total and mean amount."""
    g = denials.groupBy("state", "denial_category").agg(*_denial_sums())
    return g.select(
        "state", "denial_category", F.col("_n").alias("denial_count"),
        round_exact(F.col("_amount"), 0).alias("total_amount"),
        mean(F.col("_amount"), F.col("_n"), 2, scale=2).alias("avg_amount"),
    ).orderBy(F.col("state").asc_nulls_last(), F.desc("denial_count"),
              F.col("denial_category").asc_nulls_last())


def monthly_revenue_by_lob(silver: DataFrame, start: str | dt.date = "2024-01-01") -> DataFrame:
    """Per lob and month from `start`: billed, collected, revenue gap and collection rate."""
    g = silver.filter(F.col("service_date_dt") >= F.lit(to_date(start))).groupBy(
        "lob", "service_month").agg(*_claim_sums())
    return g.select(
        "lob", "service_month", F.col("_n").alias("claim_count"),
        round_exact(F.col("_billed"), 0).alias("total_billed"),
        round_exact(F.col("_paid"), 0).alias("total_collected"),
        round_exact(F.col("_billed") - F.col("_paid"), 0).alias("revenue_gap"),
        _cr().alias("collection_rate_pct"),
    ).orderBy(F.col("lob").asc_nulls_last(), "service_month")


def top_members_billed(silver: DataFrame, members: DataFrame, n: int = 10) -> DataFrame:
    """The `n` members with the largest billed total, with state, plan and lob."""
    sums = silver.groupBy("member_id").agg(*_claim_sums())
    joined = sums.join(members.select("member_id", "state", "plan_type", "lob"),
                       "member_id", "inner")
    out = joined.select(
        "member_id", "state", "plan_type", "lob", F.col("_n").alias("total_claims"),
        round_exact(F.col("_billed"), 2).alias("total_billed"),
        round_exact(F.col("_paid"), 2).alias("total_paid"),
        round_exact(F.col("_billed") - F.col("_paid"), 2).alias("total_outstanding"))
    return out.orderBy(F.desc("total_billed"), "member_id").limit(n)


def providers_by_specialty(providers: DataFrame) -> DataFrame:
    """Per specialty: providers, in- and out-of-network counts, in-network share (r1)."""
    g = providers.groupBy("specialty").agg(
        F.count_distinct("provider_id").alias("provider_count"),
        count_if(F.col("is_network")).alias("in_network_count"),
        count_if(~F.col("is_network")).alias("out_of_network_count"))
    return g.select("specialty", "provider_count", "in_network_count", "out_of_network_count",
                    pct(F.col("in_network_count"), F.col("provider_count"), 1)
                    .alias("in_network_pct"))


def days_to_submit_by_type(silver: DataFrame, risk_days: int = 30) -> DataFrame:
    """Submission lag of PAID claims per type; flags types whose mean lag exceeds `risk_days`."""
    paid = silver.filter((F.col("claim_status") == PAID) & F.col("days_to_submit").isNotNull())
    g = paid.groupBy("claim_type").agg(
        F.count(F.lit(1)).alias("claim_count"), F.sum("days_to_submit").alias("_days"),
        F.min("days_to_submit").alias("min_days"), F.max("days_to_submit").alias("max_days"))
    at_risk = as_integer(F.col("_days")) > as_integer(F.col("claim_count")) * risk_days
    return g.select(
        "claim_type", "claim_count",
        mean(F.col("_days"), F.col("claim_count"), 1).alias("avg_days_to_submit"),
        F.col("min_days").cast("bigint"), F.col("max_days").cast("bigint"),
        F.when(at_risk, "⚠ Timely filing risk").otherwise("✓ OK").alias("filing_flag"))


def top_denial_category_by_lob(silver: DataFrame) -> DataFrame:
    """Most frequent denial category in each lob; tied categories all kept."""
    counts = (silver.filter((F.col("claim_status") == DENIED)
                            & F.col("denial_category").isNotNull())
              .groupBy("lob", "denial_category").agg(F.count(F.lit(1)).alias("denial_count")))
    # Windows run over the aggregated (lob, category) rows only.
    top = F.max("denial_count").over(Window.partitionBy("lob"))
    return (counts.withColumn("_top", top).filter(F.col("denial_count") == F.col("_top"))
            .select("lob", "denial_category", "denial_count"))


def oon_rate_by_state(silver: DataFrame, providers: DataFrame) -> DataFrame:
    """Per claim state: claims served out of network and their share (r2)."""
    t = _provider_totals(silver, providers, "state")
    g = t.groupBy("state").agg(
        F.sum("_n").alias("total_claims"),
        F.sum(F.when(F.col("is_network") == F.lit(False), F.col("_n")).otherwise(0))
        .alias("oon_claims"),
        F.sum(F.when(F.col("is_network"), F.col("_n")).otherwise(0)).alias("in_network_claims"))
    return g.select(
        "state", F.col("total_claims").cast("bigint"), F.col("oon_claims").cast("bigint"),
        F.col("in_network_claims").cast("bigint"),
        pct(F.col("oon_claims"), F.col("total_claims")).alias("oon_rate_pct"))


def provider_write_off(silver: DataFrame, providers: DataFrame, denials: DataFrame,
                       as_of: str | dt.date = DEFAULT_AS_OF, months: int = 6,
                       min_claims: int = 10, n: int = 20) -> DataFrame:
    """Providers with the highest share of recent claims denied and never appealed.

    Recent means ``service_month >= add_months(as_of, -months)``.  A DENIED
    claim without a denial record is not counted as written off.
    """
    since = add_months(to_date(as_of), -months)
    recent = silver.filter(F.col("service_month") >= F.lit(since)).select(
        "claim_id", "provider_id", "claim_status")
    with_denial = recent.join(denials.select("claim_id", "is_appealed"), "claim_id", "left")
    sums = with_denial.groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        count_status(DENIED).alias("denied_claims"),
        count_if((F.col("claim_status") == DENIED) & (F.col("is_appealed") == F.lit(False)))
        .alias("written_off_claims"))
    joined = sums.filter(F.col("total_claims") >= min_claims).join(
        providers.select("provider_id", "provider_name", "specialty"), "provider_id", "inner")
    out = joined.select(
        "provider_id", "provider_name", "specialty", "total_claims", "denied_claims",
        "written_off_claims",
        pct(F.col("written_off_claims"), F.col("total_claims")).alias("write_off_rate_pct"))
    return out.orderBy(F.desc("write_off_rate_pct"), "provider_id").limit(n)


def denial_rate_by_claim_type_month(silver: DataFrame) -> DataFrame:
    """Monthly denial rate per claim type, as stored."""
    return (silver.filter(F.col("service_month").isNotNull()).groupBy("service_month", "claim_type")
            .agg(F.count(F.lit(1)).alias("total_claims"), count_status(DENIED).alias("denied_claims"))
            .withColumn("denial_rate_pct", pct(F.col("denied_claims"), F.col("total_claims"))))


def member_liability_share(silver: DataFrame) -> DataFrame:
    """Member liability as a share of the allowed amount per lob and month, over all claims and over
    paid ones only, in which a change in denials does not look like a cost shift."""
    paid = F.col("claim_status") == PAID
    sums = silver.filter(F.col("service_month").isNotNull()).groupBy("lob", "service_month").agg(
        sum_cents("allowed_amount").alias("_allowed"), sum_cents("member_liability").alias("_liability"),
        F.sum(F.when(paid, cents("allowed_amount"))).alias("_paid_allowed"),
        F.sum(F.when(paid, cents("member_liability"))).alias("_paid_liability"))
    return sums.select(
        "lob", "service_month", round_exact(F.col("_allowed"), 2).alias("total_allowed"),
        round_exact(F.col("_liability"), 2).alias("total_member_liability"),
        pct(F.col("_liability"), F.col("_allowed"), 2, scale=2).alias("liability_share_pct"),
        pct(F.col("_paid_liability"), F.col("_paid_allowed"), 2, scale=2).alias("paid_liability_share_pct"))


# Reference SQL, after the table silver.
DENIAL_RATE_BY_CLAIM_TYPE_MONTH_SQL = """
SELECT service_month, claim_type, count(*) AS total_claims, count(*) FILTER (claim_status = 'DENIED') AS denied_claims,
  {rate} AS denial_rate_pct
FROM silver WHERE service_month IS NOT NULL GROUP BY ALL
"""

MEMBER_LIABILITY_SHARE_SQL = """
, sums AS (SELECT lob, service_month, (sum(allowed_amount::DECIMAL(18,2)) * 100)::HUGEINT AS allowed,
    (sum(member_liability::DECIMAL(18,2)) * 100)::HUGEINT AS liability,
    (sum(allowed_amount::DECIMAL(18,2)) FILTER (claim_status = 'PAID') * 100)::HUGEINT AS paid_allowed,
    (sum(member_liability::DECIMAL(18,2)) FILTER (claim_status = 'PAID') * 100)::HUGEINT AS paid_liability
  FROM silver WHERE service_month IS NOT NULL GROUP BY lob, service_month)
SELECT lob, service_month, allowed / 100.0 AS total_allowed, liability / 100.0 AS total_member_liability,
  {share} AS liability_share_pct, {paid_share} AS paid_liability_share_pct
FROM sums
"""
