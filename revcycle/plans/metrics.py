"""The finance metric layer: named dimensions and measures over receivables.

A :class:`MetricView` names dimensions (row-level expressions) and measures
(aggregate expressions) over a base of receivables joined to their claim,
denial and provider.  :func:`metric_query` filters on dimensions, groups by
any subset and evaluates any measures at that grain in one aggregation.

Each dimension and measure names the joins it needs, and the base adds only
those: Spark keeps an unused left join in the plan, so asking for balance by
bucket never touches claims, denials or providers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revcycle.functions.dates import add_months, month_start, to_date
from revcycle.functions.measures import BUCKETS, DENIED, bucket_sort, count_if, sum_cents
from revcycle.functions.rounding import SCORE, cents, fixed, mean, pct, round_exact

CLAIMS, DENIALS, PROVIDERS, RECEIVABLES = "claims", "denials", "providers", "receivables"


@dataclass(frozen=True)
class Dimension:
    expr: Column
    joins: frozenset = frozenset()


@dataclass(frozen=True)
class Measure:
    expr: Column
    joins: frozenset = frozenset()


def _j(*names: str) -> frozenset:
    return frozenset(names)


def _dims() -> dict[str, Dimension]:
    c = F.col
    return {
        "lob": Dimension(c("lob"), _j(CLAIMS)),
        "claim_type": Dimension(c("claim_type"), _j(CLAIMS)),
        "state": Dimension(c("state")),
        "aging_bucket": Dimension(c("aging_bucket")),
        "denial_related": Dimension(c("denial_related")),
        "denial_category": Dimension(c("denial_category"), _j(DENIALS)),
        "carc_code": Dimension(c("carc_code"), _j(DENIALS)),
        "provider_tier": Dimension(c("provider_tier"), _j(CLAIMS, PROVIDERS)),
        "specialty": Dimension(c("specialty"), _j(CLAIMS, PROVIDERS)),
        "is_network": Dimension(c("is_network"), _j(CLAIMS, PROVIDERS)),
        "service_month": Dimension(c("service_month"), _j(CLAIMS)),
        "service_year": Dimension(c("service_year"), _j(CLAIMS)),
    }


def _measures() -> dict[str, Measure]:
    c = F.col
    denied = count_if(c("claim_status") == DENIED)
    appealed = count_if(c("is_appealed"))
    return {
        "total_ar_balance": Measure(sum_cents("balance_amount").cast("double")),
        "record_count": Measure(F.count("ar_id")),
        "denial_rate": Measure(pct(denied, F.count("claim_status")), _j(CLAIMS)),
        "collection_rate": Measure(
            pct(sum_cents("paid_amount"), sum_cents("billed_amount"), 2, scale=2), _j(CLAIMS)),
        "avg_days_in_ar": Measure(F.sum("days_outstanding").cast("double")
                                  / F.count("days_outstanding")),
        "avg_recovery_score": Measure(
            mean(F.sum(c("recovery_score").cast(SCORE)), F.count("recovery_score"), 4, scale=4)),
        "total_billed": Measure(round_exact(sum_cents("billed_amount"), 2), _j(CLAIMS)),
        "total_paid": Measure(round_exact(sum_cents("paid_amount"), 2), _j(CLAIMS)),
        "appeal_rate": Measure(pct(appealed, denied), _j(CLAIMS, DENIALS)),
        "appeal_approval_rate": Measure(
            pct(count_if(c("appeal_outcome") == "approved"), appealed), _j(DENIALS)),
        "net_recoverable_amount": Measure(round_exact(F.sum(
            cents("balance_amount") * c("recovery_score").cast(SCORE)), 2)),
    }


@dataclass(frozen=True)
class MetricView:
    """A metric view: dimensions and measures over a base, by default the receivables'.

    `base` is a function of the tables and the joins that a query needs.
    """

    name: str
    dimensions: dict = field(default_factory=_dims)
    measures: dict = field(default_factory=_measures)
    base: Callable = field(default_factory=lambda: metric_base)

    def with_dimension(self, name: str, dim: Dimension) -> MetricView:
        return replace(self, dimensions={**self.dimensions, name: dim})

    def with_measure(self, name: str, measure: Measure) -> MetricView:
        return replace(self, measures={**self.measures, name: measure})


def rcm_finance() -> MetricView:
    """The receivables-rooted finance view (columns are built in the active session)."""
    return MetricView("mv_rcm_finance")


def _claim_dims() -> dict[str, Dimension]:
    c = F.col
    own = ["lob", "claim_type", "state", "denial_category", "provider_tier", "specialty", "is_network", "service_month",
           "service_year"]
    return {**{name: Dimension(c(name)) for name in own},
            **{name: Dimension(c(name), _j(RECEIVABLES)) for name in ("aging_bucket", "denial_related")},
            "carc_code": Dimension(c("carc_code"), _j(DENIALS))}


def _claim_measures() -> dict[str, Measure]:
    c = F.col
    denied, appealed, zero = count_if(c("claim_status") == DENIED), count_if(c("is_appealed")), F.lit(0.0)
    return {
        "claim_count": Measure(F.count(F.lit(1))),
        "denial_rate": Measure(pct(denied, F.count(F.lit(1)))),
        "collection_rate": Measure(pct(sum_cents("paid_amount"), sum_cents("billed_amount"), 2, scale=2)),
        "appeal_rate": Measure(pct(appealed, denied), _j(DENIALS)),
        "appeal_approval_rate": Measure(pct(count_if(c("is_appealed") & (c("appeal_outcome") == "approved")), appealed),
                                        _j(DENIALS)),
        "total_billed": Measure(round_exact(sum_cents("billed_amount"), 2)),
        "total_paid": Measure(round_exact(sum_cents("paid_amount"), 2)),
        "total_ar_balance": Measure(F.coalesce(round_exact(sum_cents("balance_amount"), 2), zero), _j(RECEIVABLES)),
        "net_recoverable_amount": Measure(F.coalesce(round_exact(F.sum(
            cents("balance_amount") * c("recovery_score").cast(SCORE)), 2), zero), _j(RECEIVABLES)),
    }


def rcm_claims() -> MetricView:
    """The finance view rooted in all claims, with or without an open receivable."""
    return MetricView("mv_rcm_claims", _claim_dims(), _claim_measures(), claims_base)


def claims_base(tables: MetricTables, joins: frozenset | set | None = None) -> DataFrame:
    """Silver claims, one row each, with their denial and receivable where `joins` asks for them.

    Provider attributes and the category of a denial are in silver already.
    """
    joins = {DENIALS, RECEIVABLES} if joins is None else joins
    base = tables.claims.select(
        "claim_id", "lob", "claim_type", "state", "provider_tier", "specialty", "is_network", "claim_status",
        "billed_amount", "paid_amount", F.trunc("service_date_dt", "month").alias("service_month"),
        F.year("service_date_dt").cast("bigint").alias("service_year"),
        F.when(F.col("claim_status") == DENIED, F.col("denial_category")).alias("denial_category"))
    if DENIALS in joins:
        base = base.join(tables.denials.select("claim_id", "carc_code", "is_appealed", "appeal_outcome"), "claim_id", "left")
    if RECEIVABLES in joins:
        base = base.join(tables.ar.select("claim_id", "aging_bucket", "denial_related", "balance_amount", "recovery_score"),
                         "claim_id", "left")
    return base


def high_value_risk() -> Dimension:
    """Flag added by the high-value-risk extension: balance over 10,000 in the oldest bucket."""
    return Dimension(F.coalesce(
        (F.col("balance_amount") > 10_000) & (F.col("aging_bucket") == "120+"), F.lit(False)))


@dataclass
class MetricTables:
    """Inputs of the metric base: receivables, silver claims, denials, providers."""

    ar: DataFrame
    claims: DataFrame
    denials: DataFrame
    providers: DataFrame


BASE_COLUMNS = ["ar_id", "lob", "claim_type", "state", "aging_bucket", "denial_related",
                "balance_amount", "days_outstanding", "recovery_score", "denial_category",
                "carc_code", "is_appealed", "appeal_outcome", "provider_tier", "specialty",
                "is_network", "service_month", "service_year", "claim_status", "billed_amount",
                "paid_amount"]


def metric_base(tables: MetricTables, joins: frozenset | set | None = None) -> DataFrame:
    """Receivable rows left-joined to their claim, denial and the claim's provider.

    All joins are many-to-one (claims, denials and providers are unique on
    their keys), so the row count equals the receivables count.  With
    `joins`, only those joins are made and the columns of others are left out.
    """
    joins = {CLAIMS, DENIALS, PROVIDERS} if joins is None else set(joins)
    if PROVIDERS in joins:
        joins.add(CLAIMS)
    base = tables.ar.select("ar_id", "claim_id", "state", "aging_bucket", "denial_related",
                            "balance_amount", "days_outstanding", "recovery_score")
    if CLAIMS in joins:
        claim = tables.claims.select(
            "claim_id", "lob", "claim_type", "claim_status", "billed_amount", "paid_amount",
            F.col("provider_id").alias("_claim_provider"),
            F.trunc("service_date_dt", "month").alias("service_month"),
            F.year("service_date_dt").cast("bigint").alias("service_year"))
        base = base.join(claim, "claim_id", "left")
    if DENIALS in joins:
        base = base.join(tables.denials.select("claim_id", "denial_category", "carc_code",
                                               "is_appealed", "appeal_outcome"),
                         "claim_id", "left")
    if PROVIDERS in joins:
        base = base.join(tables.providers.select(
            F.col("provider_id").alias("_claim_provider"), "provider_tier", "specialty",
            "is_network"), "_claim_provider", "left")
    return base.select(*[c for c in BASE_COLUMNS if c in base.columns])


class MetricQueryError(ValueError):
    """A metric query names an unknown field or uses a measure as a dimension."""


def metric_query(view: MetricView, tables: MetricTables, dims: list[str] | tuple = (),
                 measures: list[str] | tuple = (), where: Column | None = None,
                 where_dims: list[str] | tuple = (), order_by: list | None = None
                 ) -> DataFrame:
    """Evaluate `measures` grouped by `dims`, after filtering on dimensions.

    `where` may refer to any dimension; list the ones it uses in `where_dims`
    so that only their joins are made; with none listed, all joins are.
    Without `dims` the result is one row.
    """
    for d in list(dims) + list(where_dims):
        if d in view.measures:
            raise MetricQueryError(f"{d} is a measure and cannot be used as a dimension")
        if d not in view.dimensions:
            raise MetricQueryError(f"unknown dimension {d}")
    for m in measures:
        if m not in view.measures:
            raise MetricQueryError(f"unknown measure {m}")
    joins: set = set()
    if where is not None and not where_dims:
        joins = set().union(*[d.joins for d in view.dimensions.values()])
    for d in list(dims) + list(where_dims):
        joins |= view.dimensions[d].joins
    for m in measures:
        joins |= view.measures[m].joins
    base = view.base(tables, joins)
    base = base.withColumns({d: view.dimensions[d].expr for d in [*dims, *where_dims]})
    if where is not None:
        base = base.filter(where)
    aggs = [view.measures[m].expr.alias(m) for m in measures]
    out = base.groupBy(*dims).agg(*aggs) if dims else base.agg(*aggs)
    if order_by:
        out = out.orderBy(*order_by)
    return out


ALL_MEASURES = ["total_ar_balance", "record_count", "denial_rate", "collection_rate",
                "avg_days_in_ar", "avg_recovery_score", "total_billed", "total_paid",
                "appeal_rate", "appeal_approval_rate", "net_recoverable_amount"]


def _bucket_then_lob() -> list[Column]:
    return [bucket_sort("aging_bucket").asc_nulls_last(), F.col("lob").asc_nulls_last()]


def mv_by_lob(tables: MetricTables, view: MetricView | None = None) -> DataFrame:
    """Per lob: denial rate, collection rate, receivable balance and record count."""
    view = view or rcm_finance()
    return metric_query(view, tables, ["lob"], ["denial_rate", "collection_rate",
                                                "total_ar_balance", "record_count"],
                        order_by=[F.desc("total_ar_balance"), F.col("lob").asc_nulls_last()])


def mv_aging(tables: MetricTables, view: MetricView | None = None) -> DataFrame:
    """Per bucket and lob: records, balance, mean days, mean score, net recoverable."""
    view = view or rcm_finance()
    return metric_query(view, tables, ["aging_bucket", "lob"],
                        ["record_count", "total_ar_balance", "avg_days_in_ar",
                         "avg_recovery_score", "net_recoverable_amount"],
                        order_by=_bucket_then_lob())


def mv_appeals(tables: MetricTables, view: MetricView | None = None) -> DataFrame:
    """Per denial category and reason code: records, denial, appeal and approval rates, balance."""
    view = view or rcm_finance()
    return metric_query(view, tables, ["denial_category", "carc_code"],
                        ["record_count", "denial_rate", "appeal_rate", "appeal_approval_rate",
                         "total_ar_balance"],
                        where=F.col("denial_category").isNotNull(),
                        where_dims=["denial_category"])


def mv_monthly(tables: MetricTables, start: str | dt.date = "2024-01-01",
               view: MetricView | None = None) -> DataFrame:
    """Per service month from `start`: both rates, balance and record count."""
    view = view or rcm_finance()
    return metric_query(view, tables, ["service_month"],
                        ["denial_rate", "collection_rate", "total_ar_balance", "record_count"],
                        where=F.col("service_month") >= F.lit(to_date(start)),
                        where_dims=["service_month"], order_by=["service_month"])


def _recovery_pct(digits: int) -> Column:
    return pct(fixed("net_recoverable_amount", 2), fixed("total_ar_balance", 2), digits, scale=2)


def mv_state_recovery(tables: MetricTables, view: MetricView | None = None) -> DataFrame:
    """Per receivable state: balance, net recoverable and their ratio as % (r1)."""
    view = view or rcm_finance()
    q = metric_query(view, tables, ["state"], ["total_ar_balance", "net_recoverable_amount"])
    return q.withColumn("recovery_pct", _recovery_pct(1))


def mv_high_value_risk(tables: MetricTables, view: MetricView | None = None) -> DataFrame:
    """Records and balance split by the high-value-risk flag added to the view."""
    view = view or rcm_finance()
    extended = view.with_dimension("is_high_value_risk", high_value_risk())
    return metric_query(extended, tables, ["is_high_value_risk"],
                        ["record_count", "total_ar_balance"])


def mv_recoverable_check(tables: MetricTables, view: MetricView | None = None) -> DataFrame:
    """Per bucket: the net recoverable measure beside the same sum taken straight from AR."""
    view = view or rcm_finance()
    measure = metric_query(view, tables, ["aging_bucket"], ["net_recoverable_amount"]).select(
        "aging_bucket", F.col("net_recoverable_amount").alias("measure_value"))
    direct = tables.ar.groupBy("aging_bucket").agg(round_exact(F.sum(
        cents("balance_amount") * F.col("recovery_score").cast(SCORE)), 2).alias("direct_value"))
    out = direct.join(measure, "aging_bucket", "left")
    return out.select("aging_bucket", "measure_value", "direct_value",
                      F.coalesce(F.col("measure_value") == F.col("direct_value"), F.lit(False))
                      .alias("matches")).orderBy(bucket_sort("aging_bucket").asc_nulls_last())


def mv_recovery_by_bucket(tables: MetricTables, view: MetricView | None = None) -> DataFrame:
    """Per bucket and lob: net recoverable, balance and recovery % (r2)."""
    view = view or rcm_finance()
    q = metric_query(view, tables, ["aging_bucket", "lob"],
                     ["net_recoverable_amount", "total_ar_balance"])
    return q.withColumn("recovery_pct", _recovery_pct(2)).orderBy(*_bucket_then_lob())


def mv_state_lob_year(tables: MetricTables, year: int = 2024,
                      view: MetricView | None = None) -> DataFrame:
    """Per state and lob for one service year (a filter, not a grouping column)."""
    view = view or rcm_finance()
    return metric_query(view, tables, ["state", "lob"],
                        ["denial_rate", "collection_rate", "total_ar_balance",
                         "avg_recovery_score", "record_count"],
                        where=F.col("service_year") == year, where_dims=["service_year"])


def mv_point_lookup(tables: MetricTables, lob: str = "MA", bucket: str = "0-30",
                    view: MetricView | None = None) -> DataFrame:
    """Receivable balance of one lob in one bucket: exactly one row."""
    view = view or rcm_finance()
    q = metric_query(view, tables, [], ["total_ar_balance"],
                     where=(F.col("lob") == lob) & (F.col("aging_bucket") == bucket),
                     where_dims=["lob", "aging_bucket"])
    return q.select(F.lit(lob).alias("lob"), F.lit(bucket).alias("aging_bucket"),
                    "total_ar_balance")


def mv_aging_trend(tables: MetricTables, as_of: str | dt.date = "2025-07-31", lob: str = "MA",
                   months: int = 12, view: MetricView | None = None) -> DataFrame:
    """Balance per service month and bucket for one lob over the last `months` months."""
    view = view or rcm_finance()
    last = month_start(to_date(as_of))
    first = add_months(last, -(months - 1))
    q = metric_query(view, tables, ["service_month", "aging_bucket"],
                     ["record_count", "total_ar_balance"],
                     where=(F.col("lob") == lob)
                     & F.col("service_month").between(F.lit(first), F.lit(last)),
                     where_dims=["lob", "service_month"])
    return q.orderBy("service_month", bucket_sort("aging_bucket").asc_nulls_last())


def claims_metric_query(tables: MetricTables, dims: list[str] | tuple = ("service_year", "lob", "provider_tier"),
                        where: Column | None = None, where_dims: list[str] | tuple = ()) -> DataFrame:
    """Every measure of the claims view per combination of any dimensions, after any filter."""
    view = rcm_claims()
    return metric_query(view, tables, dims, list(view.measures), where, where_dims)


def mv_prior_auth_by_state(tables: MetricTables, year: int = 2024,
                           category: str = "prior_auth") -> DataFrame:
    """Claims-rooted: prior-authorization denials as a share of all claims per state.

    The divisor is every claim of the year, not only those with the category.
    """
    view = rcm_claims().with_measure("prior_auth_denials", Measure(count_if(F.col("denial_category") == category)))
    g = metric_query(view, tables, ["state"], ["claim_count", "prior_auth_denials"],
                     where=F.col("service_month").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 1))),
                     where_dims=["service_month"]).withColumnRenamed("claim_count", "total_claims")
    return g.select("state", "total_claims", "prior_auth_denials",
                    pct(F.col("prior_auth_denials"), F.col("total_claims"))
                    .alias("prior_auth_denial_rate"))


def mv_lob_collection_compare(tables: MetricTables, lobs: tuple[str, ...] = ("MA", "MCD")
                              ) -> DataFrame:
    """Claims-rooted: monthly collection rate of the given lobs side by side."""
    rates = metric_query(rcm_claims(), tables, ["service_month", "lob"], ["collection_rate"],
                         where=F.col("service_month").isNotNull() & F.col("lob").isin(*lobs),
                         where_dims=["service_month", "lob"])
    return rates.groupBy("service_month").agg(*[
        F.max(F.when(F.col("lob") == lob, F.col("collection_rate"))).alias(f"{lob.lower()}_collection_rate")
        for lob in lobs]).orderBy("service_month")


__all__ = ["BUCKETS", "MetricView", "MetricTables", "metric_base", "metric_query"]


# Reference SQL of the claims view at its default grain, after the tables silver, denials and ar.
CLAIMS_METRIC_QUERY_SQL = """
, base AS (SELECT s.*, year(s.service_date_dt)::BIGINT AS service_year, d.is_appealed, d.appeal_outcome,
    a.balance_amount::DECIMAL(18,2) AS balance, a.recovery_score::DECIMAL(9,4) AS score
  FROM silver s LEFT JOIN denials d ON s.claim_id = d.claim_id LEFT JOIN ar a ON s.claim_id = a.claim_id),
sums AS (SELECT service_year, lob, provider_tier, count(*) AS n, count(*) FILTER (claim_status = 'DENIED') AS denied,
    count(*) FILTER (is_appealed) AS appealed, count(*) FILTER (is_appealed AND appeal_outcome = 'approved') AS won,
    (sum(billed_amount::DECIMAL(18,2)) * 100)::HUGEINT AS billed, (sum(paid_amount::DECIMAL(18,2)) * 100)::HUGEINT AS paid,
    coalesce(sum(balance), 0)::DOUBLE AS balance, coalesce(round(sum(balance * score), 2), 0)::DOUBLE AS net
  FROM base GROUP BY ALL)
SELECT service_year, lob, provider_tier, n AS claim_count, {denied} AS denial_rate, {paid} AS collection_rate,
  {appealed} AS appeal_rate, {won} AS appeal_approval_rate, billed / 100.0 AS total_billed, paid / 100.0 AS total_paid,
  balance AS total_ar_balance, net AS net_recoverable_amount
FROM sums
"""
