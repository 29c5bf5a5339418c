"""Customer summaries, RFM segmentation and cohort retention.

Customer-level tables are built in two aggregation steps (lines -> orders ->
customers), each combining map-side, so a wholesale customer holding a large
share of all lines costs one partial row per task.  Scores come from exact
global ranks (:mod:`tessera.operators.ranking`), never from a window without
partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import attach_row, exact_percentiles, null_safe_join, row_positions
from tessera.plans.retail.lines import customer_lines, with_partial_flag
from tessera.session import freeze

#: RFM segments, tested in this order; the first match wins.
SEGMENT_RULES = (
    ("Champions", "r >= 4 AND f >= 4 AND m >= 4"),
    ("Cannot Lose", "r <= 2 AND f >= 4 AND m >= 4"),
    ("Hibernating High Value", "r <= 2 AND f <= 2 AND m >= 4"),
    ("At Risk", "r <= 2 AND f >= 3"),
    ("New / Recent", "r >= 4 AND f <= 2"),
    ("Loyal", "r >= 3 AND f >= 4"),
    ("Potential", "r >= 3 AND m >= 4"),
    ("Need Attention", "r >= 3"),
    ("Hibernating High Value", "m >= 4"),
)
FALLBACK_SEGMENT = "Hibernating"

#: CRM action of each segment: retain, nurture, reactivate, watch, low priority.
SEGMENT_ACTIONS = {
    "Champions": "유지",
    "Loyal": "유지",
    "Potential": "육성",
    "New / Recent": "육성",
    "Cannot Lose": "재활성화",
    "At Risk": "재활성화",
    "Hibernating High Value": "재활성화",
    "Need Attention": "관찰",
    "Hibernating": "저우선",
}

#: Priority of the actions, most urgent first.
ACTION_ORDER = ("유지", "육성", "재활성화", "관찰", "저우선")

#: Actions kept in the priority list: retain and reactivate.
PRIORITY_ACTIONS = ("유지", "재활성화")

#: Short notes attached to the priority segments.
SEGMENT_NOTES = {
    "Champions": "Best customers: protect with service and early access.",
    "Loyal": "Frequent buyers: reward loyalty and cross-sell.",
    "Cannot Lose": "High past value now lapsing: win back personally.",
    "At Risk": "Used to buy often, now quiet: targeted reactivation offer.",
    "Hibernating High Value": "High spend but long inactive: reactivate with value offers.",
}


def customer_orders(lines: DataFrame) -> DataFrame:
    """One row per (customer, order) of identified-customer sales lines."""
    return customer_lines(lines).groupBy("customer_id", "order_key").agg(
        F.sum("amount").alias("amount"),
        F.sum("quantity").alias("units"),
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
    )


def customer_summary(lines: DataFrame) -> DataFrame:
    """Per identified customer: orders, revenue, units, first and last purchase, AOV."""
    per_customer = customer_orders(lines).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").cast("double").alias("revenue"),
        F.sum("units").cast("long").alias("units"),
        F.min("first_ts").alias("first_purchase"),
        F.max("last_ts").alias("last_purchase"),
    )
    return per_customer.select(
        "customer_id",
        "orders",
        "revenue",
        "units",
        "first_purchase",
        "last_purchase",
        (F.col("revenue") / F.col("orders")).alias("aov"),
        (F.col("orders") >= 2).alias("is_repeat"),
    )


def customer_revenue(lines: DataFrame) -> DataFrame:
    """``(customer_id, revenue)`` per identified customer over sales lines."""
    return (
        customer_lines(lines)
        .groupBy("customer_id")
        .agg(F.sum("amount").cast("double").alias("revenue"))
    )


def quintile_score_expr(rank: Column, n: Column) -> Column:
    """Interpolated quintile of a 1-based rank among ``n`` ranked rows.

    ``max(1, ((r - 1) * b + n - 2) div (n - 1))`` with ``b = min(5, n)``, and
    3 for a single row.  This is where a rank falls among the quintile cuts of
    the rank sequence; it differs from ``ntile`` on most sizes.
    """
    b = F.least(F.lit(5), n)
    score = F.greatest(F.lit(1), F.floor(((rank - 1) * b + n - 2) / (n - 1)))
    return F.when(n == 1, F.lit(3)).otherwise(score).cast("int")


def with_quintile_score(
    df: DataFrame,
    value: str,
    key: str,
    score_col: str,
    rank_col: str | None = None,
    reverse: bool = False,
) -> DataFrame:
    """Add a 1-5 score of ``value`` from its position in (value, key) order.

    Ties on the value are broken by ``key`` ascending, so equal values can get
    different scores.  ``reverse`` gives ``b + 1 - score``.
    """
    tmp_rank = rank_col or f"_rank_{score_col}"
    ranked = row_positions(df, [F.col(value).asc_nulls_first(), F.col(key).asc_nulls_first()], name=tmp_rank, size="_n")
    n = F.col("_n")
    score = quintile_score_expr(F.col(tmp_rank), n)
    if reverse:
        score = (F.least(F.lit(5), n) + 1 - score).cast("int")
    out = ranked.withColumn(score_col, score).drop("_n")
    return out if rank_col else out.drop(tmp_rank)


def quintile_scores(lines: DataFrame) -> DataFrame:
    """Revenue rank and quintile score of every identified customer."""
    cust = customer_revenue(lines)
    return with_quintile_score(cust, "revenue", "customer_id", "score", rank_col="rank").select(
        "customer_id", "revenue", "rank", "score"
    )


def segment_expr(r: Column, f: Column, m: Column) -> Column:
    """Segment of a score triple, first matching rule in :data:`SEGMENT_RULES`."""
    env = {"r": r, "f": f, "m": m}
    expr: Column | None = None
    for name, rule in SEGMENT_RULES:
        cond = _rule_condition(rule, env)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(FALLBACK_SEGMENT))


def _rule_condition(rule: str, env: dict[str, Column]) -> Column:
    cond: Column | None = None
    for term in rule.split(" AND "):
        name, op, bound = term.split()
        c = env[name] >= int(bound) if op == ">=" else env[name] <= int(bound)
        cond = c if cond is None else cond & c
    return cond


def action_expr(segment: Column) -> Column:
    pairs = [x for kv in SEGMENT_ACTIONS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]
    return F.create_map(*pairs)[segment]


def action_rank_expr(action: Column) -> Column:
    pairs = [x for i, a in enumerate(ACTION_ORDER) for x in (F.lit(a), F.lit(i))]
    return F.create_map(*pairs)[action]


def rfm_segments(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores, code, segment and action per customer.

    The snapshot is the latest identified-customer sale plus one day (time of
    day kept); recency counts whole 24-hour periods up to it.
    """
    # One row per customer: the latest sale of all comes from these instead of the lines.
    summary = freeze(customer_summary(lines))
    snapshot = summary.agg((F.max("last_purchase") + F.expr("INTERVAL 1 DAY")).alias("snapshot"))
    base = attach_row(summary, snapshot).select(
        "customer_id",
        F.expr("timestampdiff(DAY, last_purchase, snapshot)").cast("int").alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("revenue").alias("monetary"),
    )
    scored = with_quintile_score(base, "recency_days", "customer_id", "r_score", reverse=True)
    scored = with_quintile_score(scored, "frequency", "customer_id", "f_score")
    scored = with_quintile_score(scored, "monetary", "customer_id", "m_score")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    segment = segment_expr(r, f, m)
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "r_score",
        "f_score",
        "m_score",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_code"),
        segment.alias("segment"),
        action_expr(segment).alias("action"),
    )


#: Where customers come from in the month of their first purchase.
NEW_CUSTOMER = "New customer"


def customer_months(lines: DataFrame) -> DataFrame:
    """Per customer and month with a purchase: revenue, latest purchase, and orders begun."""
    parts = customer_lines(lines).groupBy("customer_id", "order_key", "month").agg(F.sum("amount").alias("amount"), F.max("invoice_date").alias("last_ts"))
    # An order whose lines carry dates of several months counts in the first.
    orders = parts.groupBy("customer_id", "order_key").agg(F.min("month").alias("begun"), F.collect_list(F.struct("month", "amount", "last_ts")).alias("p"))
    return orders.select("customer_id", "begun", F.explode("p").alias("p")).groupBy("customer_id", "p.month").agg(
        F.sum("p.amount").alias("amount"), F.max("p.last_ts").alias("last_ts"), F.count_if(F.col("p.month") == F.col("begun")).alias("orders")
    )


def monthly_segments(lines: DataFrame) -> DataFrame:
    """Segment of every known customer at every month's end, with the revenue of that month.

    A customer has one row for each month from the first purchase on, so rows grow with
    customers times months, never with lines times months.
    """
    months = freeze(customer_months(lines))
    last = months.agg(F.max("month").alias("last_month"))
    firsts = months.groupBy("customer_id").agg(F.min("month").alias("first"))
    calendar = attach_row(firsts, last).select("customer_id", F.explode(F.expr("sequence(first, last_month, INTERVAL 1 MONTH)")).alias("month"))
    so_far = Window.partitionBy("customer_id").orderBy("month")
    known = calendar.join(months, ["customer_id", "month"], "left").select(
        "customer_id",
        "month",
        F.coalesce("amount", F.lit(0)).alias("amount"),
        F.sum("orders").over(so_far).alias("frequency"),
        F.sum("amount").over(so_far).cast("double").alias("monetary"),
        F.expr("timestampdiff(DAY, max(last_ts) OVER (PARTITION BY customer_id ORDER BY month), CAST(add_months(month, 1) AS TIMESTAMP_NTZ))").alias("recency_days"),
    )
    scored = freeze(known)
    for value, score in (("recency_days", "r"), ("frequency", "f"), ("monetary", "m")):
        ranked = row_positions(scored, [F.col(value), F.col("customer_id")], by=["month"], name="_rank", size="_n")
        found = quintile_score_expr(F.col("_rank"), F.col("_n"))
        found = (F.least(F.lit(5), F.col("_n")) + 1 - found).cast("int") if score == "r" else found
        scored = ranked.withColumn(score, found).drop("_rank", "_n")
    return scored.select("customer_id", "month", "amount", segment_expr(F.col("r"), F.col("f"), F.col("m")).alias("segment"))


def segment_transitions(lines: DataFrame) -> DataFrame:
    """Per month, how many customers went from which segment to which, and their revenue in it."""
    before = F.lag("segment", 1, NEW_CUSTOMER).over(Window.partitionBy("customer_id").orderBy("month"))
    moved = monthly_segments(lines).select("month", before.alias("from_segment"), F.col("segment").alias("to_segment"), "amount")
    return moved.groupBy("month", "from_segment", "to_segment").agg(F.count("*").alias("customers"), F.sum("amount").cast("double").alias("revenue"))


def segment_summary(rfm: DataFrame) -> DataFrame:
    """Per segment: customers, orders, revenue, exact medians and shares, in priority order."""
    totals = rfm.groupBy("segment", "action").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("frequency").cast("long").alias("orders"),
        F.sum("monetary").alias("revenue"),
    )
    long = (
        rfm.select(
            "segment",
            F.explode(
                F.array(
                    F.struct(F.lit("recency").alias("metric"), F.col("recency_days").cast("double").alias("v")),
                    F.struct(F.lit("frequency").alias("metric"), F.col("frequency").cast("double").alias("v")),
                    F.struct(F.lit("monetary").alias("metric"), F.col("monetary").cast("double").alias("v")),
                )
            ).alias("kv"),
        )
        .select("segment", "kv.metric", "kv.v")
    )
    medians = (
        exact_percentiles(long, "v", {"median": 0.5}, by=["segment", "metric"])
        .groupBy("segment")
        .pivot("metric", ["recency", "frequency", "monetary"])
        .agg(F.first("median"))
    )
    joined = null_safe_join(totals, medians, ["segment"], "left")
    # At most one row per segment (nine): a global window here is bounded.
    everything = Window.partitionBy()
    ordered = Window.orderBy(action_rank_expr(F.col("action")), F.col("revenue").desc(), F.col("segment"))
    return joined.select(
        "segment",
        "action",
        "customers",
        "orders",
        "revenue",
        F.col("recency").alias("median_recency"),
        F.col("frequency").alias("median_frequency"),
        F.col("monetary").alias("median_monetary"),
        (F.col("customers") / F.sum("customers").over(everything)).alias("customer_share"),
        (F.col("revenue") / F.sum("revenue").over(everything)).alias("revenue_share"),
        F.row_number().over(ordered).cast("int").alias("order_rank"),
    )


def segment_priority(summary: DataFrame) -> DataFrame:
    """Retain and reactivate segments with their (not rescaled) shares and a note."""
    pairs = [x for kv in SEGMENT_NOTES.items() for x in (F.lit(kv[0]), F.lit(kv[1]))]
    return summary.where(F.col("action").isin(*PRIORITY_ACTIONS)).select(
        "segment",
        "action",
        "customers",
        "revenue",
        "customer_share",
        "revenue_share",
        "order_rank",
        F.coalesce(F.create_map(*pairs)[F.col("segment")], F.lit("")).alias("note"),
    )


def action_summary(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy("action").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").alias("revenue")
    )


def cohort_retention(lines: DataFrame, partial_months: Sequence[date] | None = None) -> DataFrame:
    """Share of each monthly acquisition cohort active in each later month.

    One shuffle: the set of active months per customer (bounded by the
    calendar span, combined map-side) gives both the cohort and the periods.
    """
    months = customer_lines(lines).groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    active = months.select(
        F.array_min("months").alias("cohort"), F.explode("months").alias("month")
    ).select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("period"),
    )
    counts = active.groupBy("cohort", "period").agg(F.count(F.lit(1)).alias("active"))
    sizes = counts.where(F.col("period") == 0).select("cohort", F.col("active").alias("cohort_size"))
    out = counts.join(sizes, "cohort").select(
        "cohort",
        "period",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )
    return with_partial_flag(out, lines, "cohort", "is_partial_cohort", partial_months)


def cohort_matrix(retention: DataFrame, periods: int = 6) -> DataFrame:
    """Complete cohorts by periods 0..``periods``, gaps null, with median period-1 retention."""
    complete = retention.where(~F.col("is_partial_cohort"))
    wide = (
        complete.where(F.col("period") <= periods)
        .groupBy("cohort")
        .pivot("period", list(range(periods + 1)))
        .agg(F.first("retention"))
    )
    cohorts = complete.select("cohort").distinct()
    wide = cohorts.join(wide, "cohort", "left")
    p1 = complete.where(F.col("period") == 1).select(F.lit(1).alias("_g"), "retention")
    # A global aggregate always yields one row: null when no cohort has a period 1.
    med = exact_percentiles(p1, "retention", {"median_p1": 0.5}, by=["_g"]).agg(
        F.max("median_p1").alias("median_p1")
    )
    return attach_row(wide, med).select(
        "cohort", *[F.col(str(p)).cast("double").alias(f"p{p}") for p in range(periods + 1)], "median_p1"
    )
