"""Bronze -> silver -> gold transforms.

* silver claims: one current row per valid claim, typed and enriched
* silver denials: one record per denied claim with code lookup and appeals
* receivables aging: open claims aged as of a date, bucketed and scored
* budget actuals: budget against ledger per period and department
* daily and monthly KPI rows

Skew: one provider holds about a tenth of all claims, and any key may hold
far more.  "Latest row per key" is a ``row_number() = 1`` filter, which Spark
plans as a group limit on both sides of the shuffle: each input partition
keeps only its best row per key before anything is shuffled, so a hot key
arrives at its task as at most one row per input partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.functions.dates import month_start, parse_iso_date, to_date, utc
from revcycle.functions.measures import (
    DENIED,
    PAID,
    PENDING,
    RECOVERY_SCORE_LINES,
    aging_bucket,
    count_status,
    sum_cents,
)
from revcycle.functions.rounding import (
    as_integer,
    cents,
    mean,
    round_exact,
    round_half_away_int,
    round_ratio,
)
from revcycle.operators.joins import join_lookup
from revcycle.sources.schemas import SILVER_COLUMNS

DEFAULT_LOAD_TS = utc("2025-08-01 00:00:00")
DEFAULT_AS_OF = dt.date(2025, 7, 31)
PROVIDER_ATTRIBUTES = ["provider_tier", "specialty", "is_network"]


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per `key`: the row with the greatest `order` values.

    Rows that tie on `order` are told apart by the remaining columns, so the
    pick is deterministic and exact copies collapse to one.  NULL `key` rows
    are kept as one group.
    """
    others = [c for c in df.columns if c != key]
    ranking = Window.partitionBy(key).orderBy(
        *[o.desc_nulls_last() for o in order], *[F.col(c).desc_nulls_last() for c in others])
    return (df.withColumn("_pick", F.row_number().over(ranking))
            .filter(F.col("_pick") == 1).drop("_pick"))


def valid_claims(bronze: DataFrame) -> DataFrame:
    """Claims rows that carry an id and a positive billed amount."""
    return bronze.filter(F.col("claim_id").isNotNull() & (F.col("billed_amount") > 0))


def dedup_claims(bronze: DataFrame) -> DataFrame:
    """Latest load of each claim: greatest ``load_timestamp``, NULL counting oldest."""
    ts = F.col("load_timestamp")
    return latest_per_key(bronze, "claim_id", [ts.isNotNull(), ts])


def enrich_claims(claims: DataFrame, providers: DataFrame,
                  load_ts: dt.datetime | str = DEFAULT_LOAD_TS) -> DataFrame:
    """Silver rules on already-deduplicated rows: status, provider, dates, lag, audit time."""
    attrs = providers.select("provider_id", *PROVIDER_ATTRIBUTES)
    service_dt = parse_iso_date("service_date")
    submit_dt = parse_iso_date("submit_date")
    out = (
        claims.withColumn("claim_status", F.upper(F.trim("claim_status")))
        .join(attrs, "provider_id", "left")
        .withColumn("service_date_dt", service_dt)
        .withColumn("submit_date_dt", submit_dt)
        .withColumn("service_month", F.trunc("service_date_dt", "month"))
        .withColumn("days_to_submit",
                    F.datediff("submit_date_dt", "service_date_dt").cast("bigint"))
        .withColumn("silver_load_ts", F.lit(utc(load_ts)))
    )
    return out.select(*SILVER_COLUMNS)


def silver_claims(bronze: DataFrame, providers: DataFrame,
                  load_ts: dt.datetime | str = DEFAULT_LOAD_TS) -> DataFrame:
    """Clean bronze claims into silver: one current row per valid claim.

    Drops rows with NULL ``claim_id`` or NULL / non-positive ``billed_amount``,
    keeps the latest load of each claim, trims and upper-cases the status,
    left-joins provider tier, specialty and network flag, and adds typed
    dates, service month, submission lag and the silver load time.
    """
    return enrich_claims(dedup_claims(valid_claims(bronze)), providers, load_ts)


def claims_at(bronze: DataFrame, days: list[dt.date]) -> DataFrame:
    """Valid claims as they stood at the end of each of `days` (UTC), with the day as ``as_of``.

    One pass over the claims: each load of a claim is current until its next
    one, so it is repeated only for the days on which it was current.  A NULL
    load time is the initial load.
    """
    columns = [c for c in bronze.columns if c not in ("claim_id", "load_timestamp")]
    ts = F.col("load_timestamp")
    loads = Window.partitionBy("claim_id").orderBy(ts.asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in columns])
    ends = [(day, utc(f"{day + dt.timedelta(days=1)} 00:00:00")) for day in days]
    listed = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(end).alias("until")) for day, end in ends])
    rows = (valid_claims(bronze).withColumn("_next", F.lead(F.struct(ts.alias("at"))).over(loads))
            .withColumn("_day", F.explode(listed)))
    end = F.col("_day.until")
    loaded = ts.isNull() | (ts < end)
    replaced = F.col("_next").isNotNull() & (F.col("_next.at").isNull() | (F.col("_next.at") < end))
    return rows.filter(loaded & ~replaced).withColumn("as_of", F.col("_day.day")).drop("_next", "_day")


def member_plan_type(members: DataFrame) -> DataFrame:
    """Plan type from the line of business: MA -> HMO, MCD -> Managed_Medicaid, COM -> PPO."""
    lob = F.col("lob")
    plan = (F.when(lob == "MA", "HMO").when(lob == "MCD", "Managed_Medicaid")
            .when(lob == "COM", "PPO"))
    return members.select("member_id", "lob", plan.alias("plan_type"))


def mask_columns(df: DataFrame, cols: list[str], allowed: bool, mask: str = "****") -> DataFrame:
    """Replace `cols` with `mask` on every row unless the caller is allowed to see them."""
    if allowed:
        return df
    return df.select(*[F.lit(mask).cast("string").alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def latest_appeals(appeals: DataFrame) -> DataFrame:
    """Per claim, the deciding appeal among those with a valid date.

    The deciding appeal has the highest level, then the latest date, then the
    highest id.  Exact copies share an id and collapse.
    """
    dated = appeals.withColumn("appeal_dt", parse_iso_date("appeal_date")).filter(
        F.col("appeal_dt").isNotNull())
    top = F.max(F.struct(
        F.col("appeal_level"), F.col("appeal_dt"), F.col("appeal_id"),
        F.lower(F.trim("appeal_outcome")).alias("outcome"))).alias("a")
    return dated.groupBy("claim_id").agg(top).select(
        "claim_id", F.col("a.appeal_dt").alias("appeal_date"),
        F.col("a.outcome").alias("appeal_outcome"))


def silver_denials(silver: DataFrame, appeals: DataFrame, denial_codes: DataFrame) -> DataFrame:
    """One denial record per DENIED silver claim.

    Reason code, description and recommended action come from the code lookup
    by exact category; the appeal fields from the claim's deciding appeal.
    """
    denied = silver.filter(F.col("claim_status") == DENIED).select(
        "claim_id", "member_id", "provider_id", "submit_date_dt", "denial_category",
        "billed_amount", "lob", "state")
    codes = denial_codes.select("denial_category", "carc_code", "denial_description",
                                "recommended_action")
    with_codes = join_lookup(denied, codes, "denial_category", "left")
    joined = with_codes.join(latest_appeals(appeals), "claim_id", "left")
    return joined.select(
        F.concat(F.lit("DEN-"), F.col("claim_id")).alias("denial_id"),
        "claim_id", "member_id", "provider_id",
        F.col("submit_date_dt").alias("denial_date"),
        "denial_category", "carc_code", "denial_description", "recommended_action",
        F.col("billed_amount").alias("denial_amount"),
        F.col("appeal_date").isNotNull().alias("is_appealed"),
        "appeal_date", "appeal_outcome", "lob", "state",
    )


def recovery_score(bucket: Column, days: Column) -> Column:
    """Score that falls linearly across each bucket's days, clamped, r4."""
    expr = None
    for name, (first, last, top, bottom) in RECOVERY_SCORE_LINES.items():
        top4, bottom4 = round(top * 10_000), round(bottom * 10_000)
        span = last - first
        num = F.lit(top4 * span) - F.lit(top4 - bottom4) * (days - F.lit(first))
        units = round_half_away_int(num.cast("long"), F.lit(span))
        clamped = F.least(F.greatest(units, F.lit(bottom4)), F.lit(top4))
        value = clamped.cast("double") / F.lit(10_000.0)
        expr = F.when(bucket == name, value) if expr is None else expr.when(bucket == name, value)
    return expr


def ar_aging(silver: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Receivables aging as of a date: one row per open DENIED or PENDING claim.

    Age is days since submission; claims submitted after `as_of` are left out.
    Balance is billed - paid - member liability.
    """
    as_of_d = to_date(as_of)
    open_claims = silver.filter(
        F.col("claim_status").isin(DENIED, PENDING)
        & F.col("submit_date_dt").isNotNull()
        & (F.col("submit_date_dt") <= F.lit(as_of_d)))
    days = F.datediff(F.lit(as_of_d), F.col("submit_date_dt")).cast("bigint")
    balance = cents("billed_amount") - cents("paid_amount") - cents("member_liability")
    return (
        open_claims.withColumn("days_outstanding", days)
        .withColumn("aging_bucket", aging_bucket(F.col("days_outstanding")))
        .select(
            F.concat(F.lit("AR-"), F.col("claim_id")).alias("ar_id"),
            "claim_id", "member_id", "provider_id",
            F.col("service_date_dt").alias("service_date"),
            round_exact(balance, 2).alias("balance_amount"),
            "lob", "state", "aging_bucket", "days_outstanding",
            recovery_score(F.col("aging_bucket"), F.col("days_outstanding")).alias("recovery_score"),
            (F.col("claim_status") == DENIED).alias("denial_related"),
        )
    )


def budget_actuals(budget_lines: DataFrame, actual_lines: DataFrame) -> DataFrame:
    """Budget against ledger actuals per (period, department).

    Budget sums original and supplemental lines; actuals sum postings by their
    period, reversals negative, each entry once, unassigned postings left out.
    """
    budget = budget_lines.groupBy("period", "department").agg(
        sum_cents("budget_amount").alias("_budget"))
    actual = (actual_lines.filter(F.col("department").isNotNull())
              .dropDuplicates(["entry_id"])
              .groupBy("period", "department").agg(sum_cents("amount").alias("_actual")))
    both = budget.join(actual, ["period", "department"], "full_outer")
    variance = F.col("_actual") - F.col("_budget")
    return both.select(
        "period",
        F.substring("period", 1, 4).cast("bigint").alias("year"),
        F.substring("period", 6, 2).cast("bigint").alias("month"),
        "department",
        round_exact(F.col("_budget"), 2).alias("budget_amount"),
        round_exact(F.col("_actual"), 2).alias("actual_amount"),
        round_exact(variance, 2).alias("variance_amount"),
        F.when(F.col("_budget") != 0,
               round_ratio(as_integer(variance, 2) * 100, as_integer(F.col("_budget"), 2), 2)
               ).alias("variance_pct"),
    )


def _kpi_counts() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("claims_received"),
        count_status(PAID).alias("claims_paid"),
        count_status(DENIED).alias("claims_denied"),
        sum_cents("paid_amount").alias("_paid"),
        sum_cents("billed_amount").alias("_billed"),
    ]


def _kpi_rates() -> list[Column]:
    return [
        round_ratio(F.col("claims_denied"), F.col("claims_received"), 4).alias("denial_rate"),
        round_ratio(F.col("_paid"), F.col("_billed"), 4, scale=2).alias("collection_rate"),
    ]


KPI_COLUMNS = ["kpi_date", "year", "month", "denial_rate", "collection_rate", "avg_days_in_ar",
               "claims_received", "claims_paid", "claims_denied"]


def kpi_daily(silver: DataFrame, ar: DataFrame) -> DataFrame:
    """Daily KPIs per service day: counts, denial and collection fractions (r4)
    and mean days outstanding of that day's receivables (r1)."""
    daily = (silver.filter(F.col("service_date_dt").isNotNull())
             .groupBy(F.col("service_date_dt").alias("kpi_date")).agg(*_kpi_counts()))
    ar_days = ar.groupBy(F.col("service_date").alias("kpi_date")).agg(
        F.sum("days_outstanding").alias("_days"), F.count(F.lit(1)).alias("_n"))
    joined = daily.join(ar_days, "kpi_date", "left")
    return joined.select(
        "kpi_date",
        F.year("kpi_date").cast("bigint").alias("year"),
        F.month("kpi_date").cast("bigint").alias("month"),
        *_kpi_rates(),
        mean(F.col("_days"), F.col("_n"), 1).alias("avg_days_in_ar"),
        "claims_received", "claims_paid", "claims_denied",
    ).select(*KPI_COLUMNS)


def kpi_month_row(silver: DataFrame, month: str | dt.date = "2025-06",
                  days_in_ar: float = 40.0) -> DataFrame:
    """One KPI row for a month, dated its first day; always exactly one row."""
    first = month_start(month)
    rows = silver.filter(F.col("service_month") == F.lit(first)).agg(*_kpi_counts())
    return rows.select(
        F.lit(first).alias("kpi_date"),
        F.lit(first.year).cast("bigint").alias("year"),
        F.lit(first.month).cast("bigint").alias("month"),
        *_kpi_rates(),
        F.lit(float(days_in_ar)).alias("avg_days_in_ar"),
        "claims_received", "claims_paid", "claims_denied",
    ).select(*KPI_COLUMNS)


def kpi_monthly(silver: DataFrame, days_in_ar: float = 40.0) -> DataFrame:
    """One KPI row per distinct non-NULL service month, dated its first day."""
    rows = silver.filter(F.col("service_month").isNotNull()).groupBy(
        F.col("service_month").alias("kpi_date")).agg(*_kpi_counts())
    return rows.select(
        "kpi_date",
        F.year("kpi_date").cast("bigint").alias("year"),
        F.month("kpi_date").cast("bigint").alias("month"),
        *_kpi_rates(),
        F.lit(float(days_in_ar)).alias("avg_days_in_ar"),
        "claims_received", "claims_paid", "claims_denied",
    ).select(*KPI_COLUMNS)


def clean_batch(batch: DataFrame, providers: DataFrame,
                load_ts: dt.datetime | str = DEFAULT_LOAD_TS) -> DataFrame:
    """Silver rules applied to a newly landed batch on its own: exact copies
    removed, invalid rows dropped, latest row per claim, enriched."""
    rows = valid_claims(batch.select(*[c for c in SILVER_COLUMNS[:15]]).distinct())
    return enrich_claims(dedup_claims(rows), providers, load_ts)


def upsert_source(batch: DataFrame, providers: DataFrame,
                  load_ts: dt.datetime | str = DEFAULT_LOAD_TS) -> DataFrame:
    """A landed batch prepared as a merge source: exact copies removed, invalid
    rows dropped and the silver rules applied, but no per-key pick, so a claim
    sent twice with different values stays twice (and the merge rejects it)."""
    rows = valid_claims(batch.select(*[c for c in SILVER_COLUMNS[:15]]).distinct())
    return enrich_claims(rows, providers, load_ts)


def silver_rejects(bronze: DataFrame) -> DataFrame:
    """Every distinct bronze claims row that silver does not keep, how often it occurs, and why.

    A multiset difference over all columns, in which NULLs are equal: silver's
    rows are counted beside bronze's, so that rows are dealt by their whole
    content and one claim's many rows do not meet in one task.  Distinct bronze
    rows are these rejects plus silver's rows.
    """
    columns = bronze.columns
    kept = dedup_claims(valid_claims(bronze)).select(*columns, F.lit(0).alias("_copy"), F.lit(1).alias("_kept"))
    rows = bronze.select("*", F.lit(1).alias("_copy"), F.lit(0).alias("_kept")).unionByName(kept)
    counted = rows.groupBy(*columns).agg(F.sum("_copy").cast("bigint").alias("copies"), F.max("_kept").alias("_kept"))
    invalid = F.col("billed_amount").isNull() | (F.col("billed_amount") <= 0)
    reason = (F.when(F.col("claim_id").isNull(), "missing_claim_id").when(invalid, "invalid_amount")
              .otherwise("superseded"))
    return counted.filter(F.col("_kept") == 0).select(*columns, "copies", reason.alias("reject_reason"))


# Reference SQL over the raw claims; which of several differing latest loads is kept follows silver's order of columns.
SILVER_REJECTS_SQL = """
, counted AS (SELECT *, count(*) AS copies FROM claims GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY (load_timestamp IS NOT NULL) DESC,
    load_timestamp DESC NULLS LAST, {ties}) AS place, claim_id IS NULL AS nameless,
    coalesce(billed_amount <= 0, true) AS invalid
  FROM counted WHERE claim_id IS NOT NULL AND billed_amount > 0
  UNION ALL SELECT *, 2, claim_id IS NULL, coalesce(billed_amount <= 0, true) FROM counted
  WHERE claim_id IS NULL OR billed_amount IS NULL OR billed_amount <= 0)
SELECT * EXCLUDE (place, nameless, invalid), CASE WHEN nameless THEN 'missing_claim_id' WHEN invalid THEN 'invalid_amount'
  ELSE 'superseded' END AS reject_reason
FROM ranked WHERE place > 1
"""
