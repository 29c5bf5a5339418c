"""Concentration, hypothesis tests and sensitivity of the retail analysis.

Concentration is measured over entity totals (customers or products), never
lines.  The four hypothesis tests reduce to small aggregated rows before any
p-value is computed.  Sensitivity scenarios are reduced to totals per customer
and product, and every metric is computed once from these, grouped by scenario.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators import concentration as cc
from tessera.operators import rank_tests as rt
from tessera.operators.ranking import attach_row, null_safe_join
from tessera.plans.retail import customers, revenue
from tessera.plans.retail.lines import HOME_COUNTRY, is_sale, sales_lines, sheet_rank
from tessera.session import freeze

#: Significance level of the hypothesis tests.
ALPHA = 0.05

#: Relative change of any metric, and absolute change of a share metric, that
#: make a sensitivity scenario material.
MATERIAL_RELATIVE_CHANGE = 0.05
MATERIAL_SHARE_POINTS = 0.01


def product_revenue(lines: DataFrame) -> DataFrame:
    """``(stock_code, revenue)`` per trimmed stock code over sales lines."""
    return sales_lines(lines).groupBy("stock_code").agg(F.sum("amount").cast("double").alias("revenue"))


# Concentration -------------------------------------------------------------------


def gini(lines: DataFrame) -> DataFrame:
    return cc.gini(customers.customer_revenue(lines), "revenue")


def top_share(lines: DataFrame, fraction: float = 0.1, k: int = 10) -> DataFrame:
    return cc.top_shares(customers.customer_revenue(lines), "revenue", fraction, k).select(
        "n", "top_fraction_share", "top_k_share"
    )


def customer_concentration(lines: DataFrame, fraction: float = 0.1, k: int = 10) -> DataFrame:
    """One row: n, total, Gini and top shares of identified-customer revenue, from one ranking."""
    out = cc.concentration(customers.customer_revenue(lines), "revenue", fraction, k)
    return out.select("n", F.coalesce(F.col("total"), F.lit(0.0)).alias("total"), "gini", "top_fraction_share", "top_k_share")


def herfindahl(lines: DataFrame) -> DataFrame:
    cust = customers.customer_revenue(lines).select(F.lit("customer").alias("entity"), "revenue")
    prod = product_revenue(lines).select(F.lit("product").alias("entity"), "revenue")
    return cc.herfindahl(cust.unionByName(prod), "revenue", by=["entity"])


def trim_top_fraction(lines: DataFrame, fraction: float = 0.01) -> DataFrame:
    return cc.trim_top_fraction(customers.customer_revenue(lines), "revenue", "customer_id", fraction).select(
        "customer_id", "revenue"
    )


def lorenz_curve(lines: DataFrame) -> DataFrame:
    return cc.lorenz_curve(customers.customer_revenue(lines), "revenue", "customer_id")


def log_histogram(lines: DataFrame, bins: int = 34) -> DataFrame:
    return cc.log_histogram(customers.customer_revenue(lines), "revenue", bins)


def bootstrap_ci(lines: DataFrame, replicates: int = 1000, seed: int = 42, alpha: float = ALPHA) -> DataFrame:
    return cc.bootstrap_ci(
        customers.customer_revenue(lines), "revenue", "customer_id", replicates=replicates, seed=seed, alpha=alpha
    )


def concentration_report(
    lines: DataFrame, replicates: int = 1000, seed: int = 42, top_n: int = 10, trim: float = 0.01
) -> DataFrame:
    """Customer and product concentration, with and without the top 1% of entities.

    One row per (entity, scope): n, total, Gini and top-10% share with
    bootstrap intervals, top-``top_n`` share and Herfindahl index.  The four
    inputs are one tagged DataFrame, so every measure runs once, grouped.
    """
    cust = customers.customer_revenue(lines).select(F.lit("customer").alias("entity"), F.col("customer_id").alias("key"), "revenue")
    prod = product_revenue(lines).select(F.lit("product").alias("entity"), F.col("stock_code").alias("key"), "revenue")
    entities = cust.unionByName(prod)
    full = entities.withColumn("scope", F.lit("all"))
    trimmed = cc.trim_top_fraction(entities, "revenue", "key", trim, by=["entity"]).withColumn(
        "scope", F.lit("without_top_1pct")
    )
    # Materialised once: shares, Herfindahl and the bootstrap all read it.
    tagged = freeze(full.unionByName(trimmed))
    by = ["entity", "scope"]
    shares = cc.concentration(tagged, "revenue", 0.1, top_n, by=by)
    hhi = cc.herfindahl(tagged, "revenue", by=by).select(*by, "hhi")
    boot = cc.bootstrap_ci(tagged, "revenue", "key", replicates=replicates, seed=seed, by=by, estimates=shares)
    g = boot.where(F.col("metric") == "gini").select(
        *by, F.col("estimate").alias("gini"), F.col("lower").alias("gini_lower"), F.col("upper").alias("gini_upper")
    )
    t = boot.where(F.col("metric") == "top_share").select(
        *by, F.col("lower").alias("top10pct_lower"), F.col("upper").alias("top10pct_upper")
    )
    out = null_safe_join(null_safe_join(null_safe_join(shares.drop("gini"), hhi, by), g, by, "left"), t, by, "left")
    return out.select(
        *by,
        "n",
        "total",
        "gini",
        "gini_lower",
        "gini_upper",
        F.col("top_fraction_share").alias("top10pct_share"),
        "top10pct_lower",
        "top10pct_upper",
        F.col("top_k_share").alias("top_n_share"),
        "hhi",
    )


def return_concentration(lines: DataFrame) -> DataFrame:
    """Gini and top shares of return value over customers and over products.

    Return value is the negated sum of negative line values (quantity times
    price), over all lines whatever their flags.
    """
    value = F.col("amount")
    identified = lines.where(F.col("customer_id").isNotNull())
    per_customer = identified.groupBy("customer_id").agg(
        (-F.coalesce(F.sum(F.when(value < 0, value)), F.lit(0))).cast("double").alias("return_value"),
        F.coalesce(F.sum(F.when(value > 0, value)), F.lit(0)).cast("double").alias("sales_value"),
        F.count_if(value < 0).alias("return_rows"),
    )
    returning = per_customer.where(F.col("return_value") > 0)
    per_product = (
        identified.where(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg((-F.coalesce(F.sum(F.when(value < 0, value)), F.lit(0))).cast("double").alias("return_value"))
        .where(F.col("return_value") > 0)
    )
    # The three populations are tagged and measured in one grouped call, so
    # they share one ranking; the three result rows are folded into one.
    populations = (
        per_customer.select(F.lit("all").alias("_pop"), "return_value")
        .unionByName(returning.select(F.lit("returning").alias("_pop"), "return_value"))
        .unionByName(per_product.select(F.lit("product").alias("_pop"), "return_value"))
    )
    measured = cc.concentration(populations, "return_value", 0.1, 10, by=["_pop"], every_group=False)

    def pick(pop: str, col: str) -> F.Column:
        return F.max(F.when(F.col("_pop") == pop, F.col(col)))

    one = measured.agg(
        pick("all", "gini").alias("customer_gini_all"),
        pick("returning", "gini").alias("customer_gini_returning"),
        pick("returning", "top_fraction_share").alias("top10pct_share_returning"),
        pick("product", "gini").alias("product_gini"),
        pick("product", "top_k_share").alias("product_top10_share"),
        F.coalesce(pick("all", "total"), F.lit(0.0)).alias("total_return_value"),
    )
    metrics = [
        "customer_gini_all",
        "customer_gini_returning",
        "top10pct_share_returning",
        "product_gini",
        "product_top10_share",
        "total_return_value",
    ]
    return one.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias(
            "r"
        )
    ).select("r.*")


# Hypothesis tests ----------------------------------------------------------------


def wilcoxon_signed_rank(lines: DataFrame, earlier: int = 2021, later: int = 2022) -> DataFrame:
    """Signed-rank test of later-minus-earlier revenue over months complete in both years."""
    return _signed_rank_of_pairs(revenue.yoy_pairs(revenue.monthly_sales(lines), earlier, later))


def _signed_rank_of_pairs(pairs: DataFrame) -> DataFrame:
    ratio = F.col("later_revenue") / F.col("earlier_revenue")
    return rt.wilcoxon_signed_rank(pairs.withColumn("_ratio", ratio), "diff", "_ratio")


def complete_orders(lines: DataFrame, home_country: str = HOME_COUNTRY, partial_months: Sequence[date] | None = None) -> DataFrame:
    return revenue.invoice_rollup(lines, home_country, partial_months).where(~F.col("is_partial"))


def mann_whitney(lines: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Order revenue of other countries (x) against the home market (y), complete months."""
    return rt.mann_whitney(complete_orders(lines, home_country), "revenue", F.col("is_home"))


def kruskal_wallis(lines: DataFrame) -> DataFrame:
    """Order revenue across calendar months, complete months only."""
    orders = complete_orders(lines).withColumn("calendar_month", F.month("month"))
    return rt.kruskal_wallis(orders, "revenue", "calendar_month")


def chi_square(lines: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Independence of home market and order cancellation, with Cramér's V."""
    table = revenue.cancellation_rates(lines, home_country)
    return rt.chi_square(table, "is_home", "is_cancelled", "orders")


def retail_hypotheses(lines: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Four rows: H1 year-over-year, H2 month effect, H3 home vs other, H4 home vs cancellation.

    The four tests re-aggregate one materialised (order, month, country) grain.
    """
    parts = revenue.order_month_parts(lines)
    orders = freeze(revenue.invoice_rollup_of_parts(parts).where(~F.col("is_partial")).select("month", "revenue", "is_home"))
    pairs = revenue.yoy_pairs(revenue.monthly_revenue_of_parts(parts))
    h1 = _signed_rank_of_pairs(pairs).select(
        F.lit("H1").alias("hypothesis"), F.lit("wilcoxon_signed_rank").alias("test"),
        F.col("w").alias("statistic"), "p_value", F.col("rank_biserial").alias("effect"),
    )
    h2 = rt.kruskal_wallis(orders.withColumn("calendar_month", F.month("month")), "revenue", "calendar_month").select(
        F.lit("H2").alias("hypothesis"), F.lit("kruskal_wallis").alias("test"),
        F.col("h").alias("statistic"), "p_value", F.col("epsilon_squared").alias("effect"),
    )
    h3 = rt.mann_whitney(orders, "revenue", F.col("is_home")).select(
        F.lit("H3").alias("hypothesis"), F.lit("mann_whitney").alias("test"),
        F.col("u").alias("statistic"), "p_value", F.col("delta").alias("effect"),
    )
    table = revenue.rates_of_orders(revenue.cancellation_orders_of_parts(parts))
    h4 = rt.chi_square(table, "is_home", "is_cancelled", "orders").select(
        F.lit("H4").alias("hypothesis"), F.lit("chi_square").alias("test"),
        F.col("chi2").alias("statistic"), "p_value", F.col("v").alias("effect"),
    )
    rows = h1.unionByName(h2).unionByName(h3).unionByName(h4)
    significant = F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False))
    return rows.select(
        "hypothesis",
        "test",
        F.col("statistic").cast("double").alias("statistic"),
        F.col("p_value").cast("double").alias("p_value"),
        F.col("effect").cast("double").alias("effect"),
        significant.alias("significant"),
        F.when(significant, F.lit("reject")).otherwise(F.lit("retain")).alias("verdict"),
    )


# Sensitivity -----------------------------------------------------------------------

SCENARIOS = ("baseline", "drop_duplicate_extras", "exclude_flag_mismatch")
SCENARIO_METRICS = (
    "rows_raw",
    "rows_sales",
    "gross_sales",
    "home_share",
    "customer_gini",
    "top_10pct_customer_share",
    "top_10_stockcode_share",
    "repeat_customer_rate",
    "negative_to_gross",
)
SHARE_METRICS = (
    "home_share",
    "customer_gini",
    "top_10pct_customer_share",
    "top_10_stockcode_share",
    "repeat_customer_rate",
    "negative_to_gross",
)


def first_copies(lines: DataFrame) -> DataFrame:
    """One row for each group of lines equal in the business columns, with the order of its first line.

    The first line in source order decides only which sheet, and so which order, a group
    counts in.  Sheets are therefore numbered in source order, one row per sheet of a delivered
    file, and a group keeps its smallest number.  That combines map-side without sorting, and
    nothing but the columns that the metrics need is moved.
    """
    sheets = lines.select("source_file", "source_sheet").distinct()
    sheets = freeze(sheets.withColumn("_at", F.row_number().over(Window.orderBy("source_file", sheet_rank(F.col("source_sheet")), "source_sheet"))))
    placed = null_safe_join(lines, F.broadcast(sheets), ["source_file", "source_sheet"])
    # A hash stands for the business columns that no metric reads.  It is 64 bits long, as only lines of
    # the same invoice, product, customer and amount could be mistaken for each other.
    rest = F.xxhash64(*[c for name in ("description", "quantity", "invoice_date", "price", "country") for c in (F.col(name).isNull(), F.col(name))])
    groups = placed.groupBy(rest.alias("_rest"), "invoice", "stock_code", "customer_id", "amount", "_sale", "_home").agg(F.min("_at").alias("_at"))
    return groups.join(F.broadcast(sheets.select("_at", "source_sheet")), "_at").withColumn("order_key", F.concat("source_sheet", F.lit("|"), "invoice"))


def scenario_totals(lines: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Totals per scenario of all lines, of each customer and of each product, materialised.

    ``entity`` is ``all``, ``customer`` or ``product``.  Each scenario is one pass over its
    lines, whose partial totals are as few as customers and products.  A customer
    ``repeats`` with sales in more than one order.  Two 64-bit hashes tell orders apart, so that
    all orders of a customer look the same with a chance below 1e-30.
    """
    tagged = lines.withColumn("_sale", is_sale()).withColumn("_home", F.col("country") == F.lit(home_country))
    scenarios = {
        "baseline": tagged,
        "drop_duplicate_extras": first_copies(tagged),
        "exclude_flag_mismatch": tagged.where(F.col("is_cancelled") == F.col("is_negative_quantity")),
    }
    amount, sale = F.col("amount"), F.col("_sale")
    orders = [F.when(sale, F.xxhash64("order_key")), F.when(sale, F.xxhash64(F.lit(1), "order_key"))]

    def totals(name: str, rows: DataFrame) -> DataFrame:
        return rows.groupingSets([["customer_id"], ["stock_code"], []], "customer_id", "stock_code").agg(
            F.lit(name).alias("scenario"),
            F.element_at(F.array(F.lit("customer"), F.lit("product"), F.lit("all")), F.grouping_id().cast("int")).alias("entity"),
            F.count("*").alias("rows"),
            F.count_if(sale).alias("sales"),
            F.sum(F.when(sale, amount)).cast("double").alias("revenue"),
            F.sum(F.when(sale & F.col("_home"), amount)).cast("double").alias("home"),
            (-F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0))).cast("double").alias("negative"),
            reduce(Column.__or__, [F.min(o) != F.max(o) for o in orders]).alias("repeats"),
        )

    return freeze(reduce(DataFrame.unionByName, [totals(name, rows) for name, rows in scenarios.items()]))


def sensitivity_table(lines: DataFrame, home_country: str = HOME_COUNTRY, totals: DataFrame | None = None) -> DataFrame:
    """Nine metrics per scenario and whether the scenario changes any materially.

    A scenario is material when a metric moves by more than 5% relative, or a
    share metric by more than 0.01 absolute, against the baseline; a zero or
    missing baseline value skips that metric.  ``totals`` may pass the :func:`scenario_totals`
    that the caller already has.
    """
    by = ["scenario"]
    totals = scenario_totals(lines, home_country) if totals is None else totals
    basic = totals.where(F.col("entity") == "all").select(
        *by, F.col("rows").cast("double").alias("rows_raw"), F.col("sales").cast("double").alias("rows_sales"), F.col("revenue").alias("gross_sales"), F.col("home").alias("_home"), F.col("negative").alias("_neg")
    )
    cust = totals.where((F.col("entity") == "customer") & F.col("customer_id").isNotNull() & (F.col("sales") > 0))
    repeat = cust.groupBy(*by).agg((F.count_if("repeats") / F.count(F.lit(1))).alias("repeat_customer_rate"))
    prod = totals.where((F.col("entity") == "product") & (F.col("sales") > 0))
    # Customers and products of every scenario share one ranking.
    entities = cust.unionByName(prod).select(*by, F.col("entity").alias("_entity"), "revenue")
    measured = cc.concentration(entities, "revenue", 0.1, 10, [*by, "_entity"], every_group=False)
    g = measured.where(F.col("_entity") == "customer").select(
        *by, F.col("gini").alias("customer_gini"), F.col("top_fraction_share").alias("top_10pct_customer_share")
    )
    tp = measured.where(F.col("_entity") == "product").select(*by, F.col("top_k_share").alias("top_10_stockcode_share"))
    wide = basic
    for part in (g, tp, repeat):
        wide = null_safe_join(wide, part, by, "left")
    gross = F.col("gross_sales")
    wide = wide.select(
        "scenario",
        "rows_raw",
        "rows_sales",
        "gross_sales",
        F.when(gross != 0, F.coalesce(F.col("_home"), F.lit(0.0)) / gross).alias("home_share"),
        "customer_gini",
        "top_10pct_customer_share",
        "top_10_stockcode_share",
        "repeat_customer_rate",
        F.when(gross != 0, F.col("_neg") / gross).alias("negative_to_gross"),
    )
    base = wide.where(F.col("scenario") == "baseline").select(*[F.col(m).alias(f"_b_{m}") for m in SCENARIO_METRICS])
    joined = attach_row(wide, base)
    changes = []
    for m in SCENARIO_METRICS:
        b = F.col(f"_b_{m}")
        v = F.col(m)
        usable = b.isNotNull() & ~F.isnan(b) & (b != 0)
        rel = F.abs(v - b) / F.abs(b) > F.lit(MATERIAL_RELATIVE_CHANGE)
        pts = F.abs(v - b) > F.lit(MATERIAL_SHARE_POINTS) if m in SHARE_METRICS else F.lit(False)
        changes.append(F.coalesce(usable & (rel | pts), F.lit(False)))
    material = changes[0]
    for c in changes[1:]:
        material = material | c
    return joined.select(
        "scenario",
        *SCENARIO_METRICS,
        (F.when(F.col("scenario") == "baseline", F.lit(False)).otherwise(material)).alias("material_change"),
    )
