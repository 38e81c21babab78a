"""Trends and rankings: month-over-month and rolling denial rates, year-to-date
collections, rolling KPI means, collection breaches and provider scorecards.

Windows run on data that is already aggregated to (lob, month), (provider,
specialty) or day grain, so each partition holds a few hundred rows at most.
Frames count rows, not calendar periods; gaps are not filled.
"""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.dates import to_date
from revcycle.functions.measures import DENIED, PAID, count_status, sum_cents
from revcycle.functions.rounding import (
    as_integer,
    exact_diff,
    fixed,
    mean,
    pct,
    round_exact,
    round_half_away_int,
    round_ratio,
)
from revcycle.operators.ranking import competition_ranks

UP_WORSE, DOWN_BETTER, FLAT = "↑ Worse", "↓ Better", "→ Flat"
FIRST_MONTH = "— (first month)"
SPIKE, IMPROVEMENT, WITHIN = "⚠ Spike — investigate", "✓ Improvement", "→ Within trend"


def _year_months(silver: DataFrame, year: int) -> DataFrame:
    """Rows whose service month lies in `year`, as a range filter the scan can use."""
    return silver.filter(F.col("service_month").between(F.lit(dt.date(year, 1, 1)),
                                                        F.lit(dt.date(year, 12, 1))))


def _monthly_rates(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys, "service_month").agg(
        F.count(F.lit(1)).alias("total_claims"),
        count_status(DENIED).alias("_denied"),
        sum_cents("paid_amount").alias("_paid"),
        sum_cents("billed_amount").alias("_billed"))


def denial_trend_rolling(silver: DataFrame, year: int = 2024, band: float = 1.0) -> DataFrame:
    """Monthly denial rate (r4) per lob with change, 3-row mean, deviation and alert."""
    g = _monthly_rates(_year_months(silver, year), "lob").withColumn(
        "denial_rate_pct", pct(F.col("_denied"), F.col("total_claims"), 4))
    w = Window.partitionBy("lob").orderBy("service_month")
    w3 = w.rowsBetween(-2, 0)
    rate4 = fixed("denial_rate_pct", 4)
    out = (g.withColumn("prev_month_rate", F.lag("denial_rate_pct").over(w))
           .withColumn("mom_change_ppts", exact_diff("denial_rate_pct", "prev_month_rate", 4))
           .withColumn("rolling_3m_avg",
                       mean(F.sum(rate4).over(w3), F.count(rate4).over(w3), 4, scale=4))
           .withColumn("deviation_from_rolling_avg",
                       exact_diff("denial_rate_pct", "rolling_3m_avg", 4)))
    change = F.col("mom_change_ppts")
    dev = fixed("deviation_from_rolling_avg", 4)
    band_d = F.lit(str(band)).cast("decimal(24,4)")
    return out.select(
        "service_month", "lob", "total_claims", "denial_rate_pct", "prev_month_rate",
        "mom_change_ppts",
        F.when(change.isNull(), FIRST_MONTH).when(change > 0, UP_WORSE)
        .when(change < 0, DOWN_BETTER).otherwise(FLAT).alias("mom_direction"),
        "rolling_3m_avg", "deviation_from_rolling_avg",
        F.when(dev > band_d, SPIKE).when(dev < -band_d, IMPROVEMENT).otherwise(WITHIN)
        .alias("trend_alert"))


def denial_spikes(silver: DataFrame, year: int = 2024, band: float = 1.0) -> DataFrame:
    """Only the spike months of the rolling trend, largest deviation first."""
    t = denial_trend_rolling(silver, year, band)
    return t.filter(F.col("trend_alert") == SPIKE).orderBy(
        F.desc("deviation_from_rolling_avg"), F.col("lob").asc_nulls_last(), "service_month")


def denial_mom(silver: DataFrame, start: str | dt.date = "2024-01-01") -> DataFrame:
    """Monthly denial rate (r4) per lob against the previous month."""
    g = _monthly_rates(silver.filter(F.col("service_month") >= F.lit(to_date(start))), "lob")
    g = g.withColumn("denial_rate", pct(F.col("_denied"), F.col("total_claims"), 4))
    w = Window.partitionBy("lob").orderBy("service_month")
    out = g.withColumn("prev_month_rate", F.lag("denial_rate").over(w))
    rate, prev = F.col("denial_rate"), F.col("prev_month_rate")
    return out.select(
        "service_month", "lob", "total_claims", "denial_rate", "prev_month_rate",
        exact_diff("denial_rate", "prev_month_rate", 4).alias("mom_change"),
        F.when(rate > prev, UP_WORSE).when(rate < prev, DOWN_BETTER).otherwise(FLAT)
        .alias("trend"))


DRIVERS = ("claim_type", "state", "specialty", "provider_id")


def denial_change_drivers(silver: DataFrame, year: int = 2024) -> DataFrame:
    """What each claim type, state, specialty and provider added to the monthly change in a lob's denial rate.

    ``rate_effect_ppts`` is the change of a value's own denial rate, weighed by
    its share of claims now; ``mix_effect_ppts`` the change of its share, weighed
    by how far its earlier rate lay from the lob's.  Per dimension, both add up
    to the lob's change.  A month is compared with the lob's previous one present.
    """
    rows = _year_months(silver, year)
    lob = Window.partitionBy("lob").orderBy("service_month")
    totals = rows.groupBy("lob", "service_month").agg(F.count(F.lit(1)).alias("_n"), count_status(DENIED).alias("_D"))
    # One row per lob and month.
    totals = totals.select("lob", "service_month", F.col("_n").alias("_N"), F.lag("_n").over(lob).alias("_N0"),
                           F.lag("_D").over(lob).alias("_D0"),
                           F.lead("service_month").over(lob).alias("_later"))
    values = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("dimension_value")) for d in DRIVERS])
    counts = (rows.select("lob", "service_month", "claim_status", F.inline(values))
              .groupBy("lob", "service_month", "dimension", "dimension_value")
              .agg(F.count(F.lit(1)).alias("n"), count_status(DENIED).alias("d")))
    months = totals.select(F.col("lob").alias("_lob"), F.col("service_month").alias("_month"), "_later")
    counts = counts.join(months, F.col("lob").eqNullSafe(F.col("_lob")) & (F.col("service_month") == F.col("_month")))
    zero = F.lit(0).cast("bigint")
    # Each count stands for its own month, and for the earlier state of the next.
    keys = ["lob", "dimension", "dimension_value"]
    both = counts.select(*keys, F.inline(F.array(
        F.struct(F.col("service_month"), F.col("n"), F.col("d"), zero.alias("n0"), zero.alias("d0")),
        F.struct(F.col("_later").alias("service_month"), zero.alias("n"), zero.alias("d"), F.col("n").alias("n0"),
                 F.col("d").alias("d0"))))).filter(F.col("service_month").isNotNull())
    both = both.groupBy("service_month", *keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n", "d", "n0", "d0")])
    compared = totals.filter(F.col("_N0").isNotNull()).select(
        F.col("lob").alias("_lob"), F.col("service_month").alias("_month"), "_N", "_N0", "_D0")
    both = both.join(compared, F.col("lob").eqNullSafe(F.col("_lob")) & (F.col("service_month") == F.col("_month")))
    n, d, n0, d0, all_n, all_n0, all_d0 = (as_integer(F.col(c)) for c in ("n", "d", "n0", "d0", "_N", "_N0", "_D0"))
    rate = (F.when(F.col("n") == 0, 0.0)
            .when(F.col("n0") == 0, round_ratio((d * all_n0 - all_d0 * n) * 100, all_n * all_n0, 4))
            .otherwise(round_ratio((d * n0 - d0 * n) * 100, all_n * n0, 4)))
    # (s - s0) * (r0 - R0) over one divisor; exact for lobs of up to some ten million claims a month.
    mix = F.when(F.col("n0") == 0, 0.0).otherwise(round_ratio(
        ((n * all_n0 - n0 * all_n) * (d0 * all_n0 - all_d0 * n0)).cast("decimal(38,0)") * 100,
        (all_n * all_n0).cast("decimal(38,0)") * (all_n0 * n0).cast("decimal(38,0)"), 4))
    return both.select("service_month", "lob", "dimension", "dimension_value", F.col("n").alias("total_claims"),
                       F.col("d").alias("denied_claims"), rate.alias("rate_effect_ppts"), mix.alias("mix_effect_ppts"))


def ytd_collections(silver: DataFrame, start: str | dt.date = "2024-01-01") -> DataFrame:
    """PAID claims per lob and month with year-to-date running totals of the rounded sums."""
    paid = silver.filter((F.col("claim_status") == PAID)
                         & (F.col("service_month") >= F.lit(to_date(start))))
    g = paid.groupBy("lob", "service_month").agg(
        F.round(sum_cents("paid_amount"), 0).alias("_collected"),
        F.round(sum_cents("billed_amount"), 0).alias("_billed"))
    w = (Window.partitionBy("lob", F.year("service_month")).orderBy("service_month")
         .rowsBetween(Window.unboundedPreceding, 0))
    return g.select(
        "service_month", "lob",
        F.col("_collected").cast("double").alias("monthly_collected"),
        F.col("_billed").cast("double").alias("monthly_billed"),
        F.sum("_collected").over(w).cast("double").alias("ytd_collected"),
        F.sum("_billed").over(w).cast("double").alias("ytd_billed"))


def _rolling_mean(col: str, w: Window, digits: int, scale: int) -> Column:
    """Rounded mean of an already-rounded column over a row frame, NULLs ignored."""
    v = fixed(col, scale)
    return mean(F.sum(v).over(w), F.count(v).over(w), digits, scale=scale)


def _kpi_window(rows: int, partition_by: list[str] | None = None) -> Window:
    # Day-grain KPI tables hold one row per day (a few thousand rows), so an
    # unpartitioned window is acceptable; pass `partition_by` for wider tables.
    base = Window.partitionBy(*partition_by) if partition_by else Window
    return base.orderBy("kpi_date").rowsBetween(-(rows - 1), 0)


def kpi_rolling_7d(kpi: DataFrame, rows: int = 7, partition_by: list[str] | None = None
                   ) -> DataFrame:
    """Daily denial and collection fractions with `rows`-row rolling means (r4)."""
    w = _kpi_window(rows, partition_by)
    return kpi.select(
        "kpi_date", "denial_rate", "collection_rate", "avg_days_in_ar",
        _rolling_mean("denial_rate", w, 4, 4).alias("rolling_7d_denial_rate"),
        _rolling_mean("collection_rate", w, 4, 4).alias("rolling_7d_collection_rate"))


RED = "🔴 Below threshold — investigate"
YELLOW = "🟡 Dipped below threshold at least once"
GREEN = "🟢 OK"


def collection_breach_months(kpi: DataFrame, threshold: float = 0.88,
                             only_breaches: bool = False, rows: int = 7) -> DataFrame:
    """Per month, from each day's unrounded `rows`-row rolling collection mean:
    its monthly average and minimum as % (r2), days below `threshold` and a status.

    The daily means are exact fractions whose denominators divide
    ``lcm(1..rows)``; scaling by that makes every comparison and average exact.
    """
    lcm = reduce(lambda a, b: a * b // math.gcd(a, b), range(1, rows + 1), 1)
    w = _kpi_window(rows)
    v = fixed("collection_rate", 4)
    scale = lcm * 10_000
    # Daily rolling mean times lcm * 10^4: an exact integer.
    daily = kpi.select(
        "kpi_date",
        (as_integer(F.sum(v).over(w), 4) * lcm / F.count(v).over(w)).cast("decimal(38,0)")
        .alias("_v"))
    thr = as_integer(F.lit(str(threshold)).cast("decimal(24,8)") * scale)
    g = daily.groupBy(F.trunc("kpi_date", "month").alias("month")).agg(
        F.sum("_v").alias("_sum"), F.count("_v").alias("_n"), F.min("_v").alias("_min"),
        F.count(F.when(F.col("_v") < thr, True)).alias("days_below_threshold"))
    avg4 = round_half_away_int(as_integer(F.col("_sum")) * 10_000,
                               as_integer(F.col("_n")) * scale)
    out = g.select(
        "month",
        (avg4.cast("double") / 100.0).alias("avg_rolling_cr_pct"),
        round_ratio(as_integer(F.col("_min")) * 100, F.lit(scale), 2).alias("worst_day_pct"),
        "days_below_threshold",
        F.when(avg4 < as_integer(F.lit(str(threshold)).cast("decimal(24,8)") * 10_000), RED)
        .when(F.col("_min") < thr, YELLOW).otherwise(GREEN).alias("status"))
    if only_breaches:
        out = out.filter(F.col("status") == RED)
    return out


IMPROVED, WORSENED, FIRST = "↑ Improved", "↓ Worsened", "— First month"


def collection_trend_mom(silver: DataFrame, lob: str = "MA", year: int = 2024) -> DataFrame:
    """Monthly collection rate (r4) of one lob against the previous month."""
    g = _monthly_rates(_year_months(silver, year).filter(F.col("lob") == lob))
    g = g.withColumn("collection_rate_pct", pct(F.col("_paid"), F.col("_billed"), 4, scale=2))
    # One lob and one year: at most twelve rows in this window.
    w = Window.orderBy("service_month")
    out = g.withColumn("prev_month_rate", F.lag("collection_rate_pct").over(w))
    rate, prev = F.col("collection_rate_pct"), F.col("prev_month_rate")
    return out.select(
        "service_month", "total_claims", "collection_rate_pct", "prev_month_rate",
        exact_diff("collection_rate_pct", "prev_month_rate", 4).alias("mom_change_ppts"),
        F.when(rate > prev, IMPROVED).when(rate < prev, WORSENED)
        .when(prev.isNull(), FIRST).otherwise(FLAT).alias("direction"))


def collection_yoy(silver: DataFrame, lob: str = "MA", year: int = 2024) -> DataFrame:
    """Monthly collection rate of one lob beside the same month one year earlier."""
    rows = silver.filter((F.col("lob") == lob) & F.col("service_month").between(
        F.lit(dt.date(year - 1, 1, 1)), F.lit(dt.date(year, 12, 1))))
    g = _monthly_rates(rows).withColumn(
        "collection_rate_pct", pct(F.col("_paid"), F.col("_billed"), 4, scale=2))
    cur = g.filter(F.year("service_month") == year)
    prior = g.select(F.add_months("service_month", 12).alias("service_month"),
                     F.col("collection_rate_pct").alias("prior_year_rate"))
    out = cur.join(prior, "service_month", "left")
    return out.select(
        "service_month", "total_claims", "collection_rate_pct", "prior_year_rate",
        exact_diff("collection_rate_pct", "prior_year_rate", 4).alias("yoy_change_ppts"))


TIER_1, TIER_2 = "Tier 1 — Top Performer", "Tier 2 — Above Average"
TIER_3, TIER_4 = "Tier 3 — Below Average", "Tier 4 — Underperformer"


def _provider_rates(silver: DataFrame, providers: DataFrame, keys: list[str],
                    min_claims: int) -> DataFrame:
    """Per provider (and `keys`) with at least `min_claims` claims, joined to its master row."""
    sums = silver.groupBy("provider_id", *keys).agg(
        F.count(F.lit(1)).alias("total_claims"),
        count_status(DENIED).alias("_denied"),
        sum_cents("paid_amount").alias("_paid"),
        sum_cents("billed_amount").alias("_billed")).filter(F.col("total_claims") >= min_claims)
    master = providers.select("provider_id", "provider_name", "specialty", "provider_tier",
                              "is_network")
    return sums.join(master, "provider_id", "inner").select(
        "*",
        pct(F.col("_denied"), F.col("total_claims")).alias("denial_rate_pct"),
        pct(F.col("_paid"), F.col("_billed"), 2, scale=2).alias("collection_rate_pct"))


def _scorecard(rated: DataFrame, peers: list[str]) -> DataFrame:
    """Competition ranks within peer groups, composite score, percentile and tier."""
    ranks = competition_ranks(rated, peers, {
        "denial_rank": ("denial_rate_pct", False), "collection_rank": ("collection_rate_pct", True),
        "volume_rank": ("total_claims", True)}, "specialty_provider_count")
    rank_sum = F.col("denial_rank") + F.col("collection_rank") + F.col("volume_rank")
    pct4 = round_half_away_int(as_integer(rank_sum) * 10_000,
                               as_integer(F.col("specialty_provider_count")) * 3)
    return (ranks
            .withColumn("composite_score", round_ratio(rank_sum, F.lit(3), 2))
            .withColumn("_pct4", pct4)
            .withColumn("percentile", pct4.cast("double") / 10_000.0)
            .withColumn("performance_tier",
                        F.when(F.col("_pct4") <= 2500, TIER_1).when(F.col("_pct4") <= 5000, TIER_2)
                        .when(F.col("_pct4") <= 7500, TIER_3).otherwise(TIER_4)))


SCORECARD_COLUMNS = ["provider_id", "specialty", "provider_name", "provider_tier", "is_network",
                     "total_claims", "denial_rate_pct", "collection_rate_pct", "denial_rank",
                     "collection_rank", "volume_rank", "composite_score",
                     "specialty_provider_count", "performance_tier"]


def _top_filter(top: float) -> Column:
    return F.col("_pct4") <= F.lit(round(top * 10_000))


def provider_scorecard(silver: DataFrame, providers: DataFrame, min_claims: int = 20,
                       top: float = 0.25) -> DataFrame:
    """Rank providers within their specialty on denial rate, collection rate and
    volume; tier them and keep those with percentile at most `top`."""
    scored = _scorecard(_provider_rates(silver, providers, [], min_claims), ["specialty"])
    return scored.filter(_top_filter(top)).select(*SCORECARD_COLUMNS)


def _signed_ppts(units: Column) -> Column:
    """Hundredths as text with a sign and two decimals, e.g. ``+1.25 ppts``."""
    a = F.abs(units).cast("long")
    sign = F.when(units < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.format_string("%s%d.%02d ppts", sign, (a / 100).cast("long"), a % 100)


def scorecard_oon_vs_specialty(silver: DataFrame, providers: DataFrame, top: float = 0.25,
                               min_claims: int = 20) -> DataFrame:
    """Out-of-network top performers with their denial rate against the specialty mean."""
    scored = _scorecard(_provider_rates(silver, providers, [], min_claims), ["specialty"])
    rate_units = as_integer(fixed("denial_rate_pct", 2), 2)
    scored = _with_peers(scored, ["specialty"], rate_units)
    diff_units = round_half_away_int(rate_units * as_integer(F.col("_n")) - F.col("_sum"),
                                     F.col("_n"))
    return scored.filter((F.col("is_network") == F.lit(False)) & _top_filter(top)).select(
        "provider_id", "specialty", "provider_name", "total_claims", "denial_rate_pct",
        "composite_score", "performance_tier", _signed_ppts(diff_units).alias("vs_specialty"))


def _with_peers(rated: DataFrame, peers: list[str], rate_units: Column) -> DataFrame:
    """Add the peer group's number of rows and sum of rates, taken from one small row per group."""
    sums = rated.groupBy(*[F.col(p).alias(f"_{p}") for p in peers]).agg(
        F.sum(rate_units).cast("decimal(38,0)").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    same = [rated[p].eqNullSafe(sums[f"_{p}"]) for p in peers]
    return rated.join(sums, reduce(lambda a, b: a & b, same)).drop(*[f"_{p}" for p in peers])


def _state_candidates(silver: DataFrame, providers: DataFrame, min_claims: int) -> DataFrame:
    return _provider_rates(silver, providers, ["state"], min_claims)


def provider_rank_in_state(silver: DataFrame, providers: DataFrame, min_claims: int = 10,
                           k: int = 3) -> DataFrame:
    """Providers with the highest denial rates in each claim state (ties at the cut kept)."""
    cand = _state_candidates(silver, providers, min_claims)
    ranked = competition_ranks(cand, ["state"], {"denial_rank_in_state": ("denial_rate_pct", True)}, "_candidates")
    ranked = _with_peers(ranked, ["state", "specialty"], as_integer(fixed("denial_rate_pct", 2), 2)).withColumn(
        "state_specialty_avg_denial_rate", round_ratio(F.col("_sum"), as_integer(F.col("_n")) * 100, 2))
    return ranked.filter(F.col("denial_rank_in_state") <= k).select(
        "state", "provider_id", "provider_name", "specialty", "provider_tier", "total_claims",
        "denial_rate_pct", "denial_rank_in_state", "state_specialty_avg_denial_rate")


OUTLIER, WITHIN_PEERS = "⚠ Outlier — review", "→ Within peer range"


def provider_peer_deviation(silver: DataFrame, providers: DataFrame, min_claims: int = 10,
                            margin: float = 2) -> DataFrame:
    """Each provider's denial rate in a state against its state and specialty peers."""
    cand = _state_candidates(silver, providers, min_claims)
    units = as_integer(fixed("denial_rate_pct", 2), 2)
    cand = _with_peers(cand, ["state", "specialty"], units)
    n = as_integer(F.col("_n"))
    above = units * n - F.col("_sum")          # (rate - peer mean) * n, in hundredths
    margin_units = as_integer(F.lit(str(margin)).cast("decimal(24,2)"), 2)
    return cand.select(
        "provider_id", "state", "provider_name", "specialty", "provider_tier", "total_claims",
        "denial_rate_pct",
        round_ratio(F.col("_sum"), n * 100, 2).alias("state_specialty_avg_denial_rate"),
        round_ratio(above, n * 100, 2).alias("deviation_from_peer_avg"),
        F.when(above > margin_units * n, OUTLIER).otherwise(WITHIN_PEERS)
        .alias("peer_comparison"))


NEW, NO_DATA = "🆕 New in {y2}", "❌ No {y2} data"


def provider_scorecard_yoy(silver: DataFrame, providers: DataFrame,
                           years: tuple[int, int] = (2024, 2025), min_claims: int = 20
                           ) -> DataFrame:
    """Composite scores of two years side by side with denial rates and a trend.

    Both years are scored in one pass (peers are specialty x year) and then
    pivoted, so each provider appears exactly once.
    """
    y1, y2 = years
    rows = silver.filter(F.col("service_month").between(
        F.lit(dt.date(min(years), 1, 1)), F.lit(dt.date(max(years), 12, 1)))).withColumn(
        "_year", F.year("service_month"))
    rows = rows.filter(F.col("_year").isin(y1, y2))
    scored = _scorecard(_provider_rates(rows, providers, ["_year"], min_claims),
                        ["specialty", "_year"])

    def pick(col: str, y: int) -> Column:
        return F.max(F.when(F.col("_year") == y, F.col(col)))

    wide = scored.groupBy("provider_id", "provider_name", "specialty").agg(
        pick("composite_score", y1).alias(f"score_{y1}"),
        pick("composite_score", y2).alias(f"score_{y2}"),
        pick("denial_rate_pct", y1).alias(f"denial_rate_{y1}"),
        pick("denial_rate_pct", y2).alias(f"denial_rate_{y2}"))
    s1, s2 = F.col(f"score_{y1}"), F.col(f"score_{y2}")
    trend = (F.when(s1.isNull(), NEW.format(y2=y2)).when(s2.isNull(), NO_DATA.format(y2=y2))
             .when(s2 < s1, IMPROVED).when(s2 > s1, WORSENED).otherwise(FLAT))
    return wide.select("provider_id", "provider_name", "specialty", f"score_{y1}", f"score_{y2}",
                       f"denial_rate_{y1}", f"denial_rate_{y2}", trend.alias("yoy_trend"))
