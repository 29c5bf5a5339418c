"""Revenue analysis over sales lines: months, orders, countries, products, KPIs.

Money is summed as exact decimals (``amount``) and turned into doubles only
after aggregation, so results do not depend on summation order.  Distinct
counts are preceded by a pre-aggregation to one row per order, which keeps the
expanded rows of a multi-distinct aggregate at order grain rather than line
grain.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import attach_row, null_safe_join, row_positions
from tessera.plans.retail.lines import (
    HOME_COUNTRY,
    customer_lines,
    is_sale,
    sales_lines,
    source_order,
    with_partial_flag,
)
from tessera.session import freeze

#: Label used for a product without any description ("no description").
NO_DESCRIPTION = "설명 없음"

#: Characters of the description kept in a product label.
LABEL_CHARS = 38

#: So many order keys reach every task; more are joined by a shuffle.
FEW_ORDERS = 100_000


def _money(col: str) -> F.Column:
    return F.sum(col).cast("double")


def order_month_grain(lines: DataFrame) -> DataFrame:
    """Sales pre-aggregated to (month, order, customer): the grain of the distinct counts."""
    return sales_lines(lines).groupBy("month", "order_key", "customer_id").agg(
        F.sum("amount").alias("amount"), F.sum("quantity").alias("units")
    )


def monthly_sales(lines: DataFrame, partial_months: Sequence[date] | None = None) -> DataFrame:
    """Per month with sales: revenue, orders, units, customers, AOV and partial flag."""
    monthly = order_month_grain(lines).groupBy("month").agg(
        _money("amount").alias("revenue"),
        F.countDistinct("order_key").alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.countDistinct("customer_id").alias("customers"),
    )
    out = monthly.select(
        "month",
        F.year("month").alias("year"),
        F.month("month").alias("calendar_month"),
        "revenue",
        "orders",
        "units",
        "customers",
        (F.col("revenue") / F.col("orders")).alias("aov"),
    )
    if partial_months is not None:
        return with_partial_flag(out, lines, "month", "is_partial", partial_months)
    # Months with sales are exactly these rows, so their extremes are the sales
    # bounds; a window over one row per calendar month avoids a second scan.
    every_month = Window.partitionBy()
    m = F.col("month")
    return out.withColumn(
        "is_partial", (m == F.min(m).over(every_month)) | (m == F.max(m).over(every_month))
    )


def complete_months(monthly: DataFrame) -> DataFrame:
    return monthly.where(~F.col("is_partial"))


def invoice_rollup(
    lines: DataFrame,
    home_country: str = HOME_COUNTRY,
    partial_months: Sequence[date] | None = None,
) -> DataFrame:
    """One row per sales order: revenue, first time, first country, month and flags.

    The order's country is the first non-null country in (invoice date,
    invoice, stock code, file, sheet, row) order.
    """
    return invoice_rollup_of_parts(order_month_parts(sales_lines(lines)), home_country, partial_months)


def _rollup_orders(orders: DataFrame, home_country: str, partial_months: Sequence[date] | None) -> DataFrame:
    """Month, home-market and partial-month flags of per-order aggregates."""
    # The extremes of every order's line months are the sales bounds.
    bounds = orders.agg(
        F.trunc(F.min("first_ts"), "month").alias("first_month"), F.max("_last_line_month").alias("last_month")
    )
    out = orders.select(
        "order_key",
        "revenue",
        "first_ts",
        "country",
        F.trunc("first_ts", "month").alias("month"),
        (F.col("country") == F.lit(home_country)).alias("is_home"),
    )
    return with_partial_flag(out, None, "month", "is_partial", partial_months, bounds=bounds)


def country_summary(lines: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Revenue, orders, units and share per country (null kept), with two rankings.

    Countries are a bounded set, so the ranking windows run over a small
    aggregate.
    """
    per_order = sales_lines(lines).groupBy("country", "order_key").agg(
        F.sum("amount").alias("amount"), F.sum("quantity").alias("units")
    )
    per_country = per_order.groupBy("country").agg(
        F.sum("amount").alias("amount"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("units").cast("long").alias("units"),
    )
    everything = Window.partitionBy()
    by_revenue = Window.orderBy(F.col("amount").desc(), F.col("country").asc_nulls_last())
    is_other = F.col("country").isNull() | (F.col("country") != F.lit(home_country))
    ex_home = Window.partitionBy(is_other).orderBy(F.col("amount").desc(), F.col("country").asc_nulls_last())
    return per_country.select(
        "country",
        F.col("amount").cast("double").alias("revenue"),
        "orders",
        "units",
        F.when(F.sum(F.col("amount")).over(everything) != 0, F.col("amount").cast("double") / F.sum(F.col("amount").cast("double")).over(everything)).alias("share"),
        F.row_number().over(by_revenue).cast("int").alias("rank"),
        F.when(is_other, F.row_number().over(ex_home)).cast("int").alias("rank_ex_home"),
    )


def product_summary(lines: DataFrame) -> DataFrame:
    """Per stock code: revenue, units, orders, share, most frequent description, label, rank.

    Products grow with the data, so the ranking uses the distributed
    positions of :mod:`tessera.operators.ranking`.
    """
    sales = sales_lines(lines)
    # A product has few descriptions, so their totals stay small in every task.
    per_description = sales.groupBy("stock_code", "description").agg(
        F.sum("amount").alias("amount"), F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("n")
    )
    most_frequent = F.when(F.col("description").isNotNull(), F.struct((-F.col("n")).alias("k"), F.col("description")))
    per_product = per_description.groupBy("stock_code").agg(
        F.sum("amount").alias("amount"),
        F.sum("units").cast("long").alias("units"),
        F.min_by("description", most_frequent).alias("description"),
    )
    # There are nearly as many pairs of product and order as lines, so they carry nothing else.
    orders = sales.select("stock_code", "order_key").distinct().groupBy("stock_code").agg(F.count(F.lit(1)).alias("orders"))
    positions = row_positions(
        per_product.join(orders, "stock_code"), [F.col("amount").desc(), F.col("stock_code").asc_nulls_last()], name="rank"
    )
    # The positions read materialised products, so their total doesn't read the lines again.
    ranked = attach_row(positions, positions.agg(F.sum("amount").cast("double").alias("_total")))
    label = F.concat(
        F.coalesce(F.substring("description", 1, LABEL_CHARS), F.lit(NO_DESCRIPTION)),
        F.lit(" ["),
        F.col("stock_code"),
        F.lit("]"),
    )
    return ranked.select(
        "stock_code",
        F.col("amount").cast("double").alias("revenue"),
        "units",
        "orders",
        F.when(F.col("_total") != 0, F.col("amount").cast("double") / F.col("_total")).alias("share"),
        "description",
        label.alias("label"),
        F.col("rank").cast("int").alias("rank"),
    )


def yoy_pairs(monthly: DataFrame, earlier: int = 2021, later: int = 2022) -> DataFrame:
    """Calendar months complete in both years: later minus earlier and their ratio."""
    done = complete_months(monthly)
    a = done.where(F.col("year") == earlier).select("calendar_month", F.col("revenue").alias("earlier_revenue"))
    b = done.where(F.col("year") == later).select("calendar_month", F.col("revenue").alias("later_revenue"))
    return a.join(b, "calendar_month").select(
        "calendar_month",
        "earlier_revenue",
        "later_revenue",
        (F.col("later_revenue") - F.col("earlier_revenue")).alias("diff"),
        F.when(F.col("earlier_revenue") != 0, F.col("later_revenue") / F.col("earlier_revenue")).alias("ratio"),
    )


def revenue_bridge(lines: DataFrame, earlier: int = 2021, later: int = 2022) -> DataFrame:
    """Why revenue changed between two years, by products and by customers, in their common complete months.

    Products: codes dropped and added, and the change of quantity and of average price of those
    sold in both years.  Customers: those lost, won and kept, and guests without an id.  Each
    view's four values add up to the whole change; a component without any case is 0.
    """
    sales = sales_lines(lines)
    # One row per calendar month.
    ends = Window.partitionBy()
    months = sales.groupBy("month").agg(_money("amount").alias("revenue")).select(
        F.year("month").alias("year"), F.month("month").alias("calendar_month"), "revenue", F.col("month").isin(F.min("month").over(ends), F.max("month").over(ends)).alias("is_partial")
    )
    compared = F.broadcast(yoy_pairs(months, earlier, later).select("calendar_month"))
    sales = sales.where(F.year("month").isin(earlier, later)).withColumn("calendar_month", F.month("month")).join(compared, "calendar_month")
    is_later = F.year("month") == later

    def by_year(key: str) -> DataFrame:
        total = lambda year, column: F.coalesce(F.sum(F.when(year, F.col(column))), F.lit(0)).cast("double")
        return sales.groupBy(key).agg(
            total(~is_later, "amount").alias("before"), total(is_later, "amount").alias("after"), total(~is_later, "quantity").alias("units_before"), total(is_later, "quantity").alias("units_after")
        )

    def view(name: str, totals: DataFrame, components: dict[str, F.Column]) -> DataFrame:
        sums = totals.agg(*[F.coalesce(F.sum(value), F.lit(0.0)).alias(component) for component, value in components.items()])
        return sums.select(F.lit(name).alias("view"), F.explode(F.create_map(*[x for c in components for x in (F.lit(c), F.col(c))])).alias("component", "value"))

    before, after, units_before, units_after = (F.col(c) for c in ("before", "after", "units_before", "units_after"))
    # Every sales line has units, so a year without units is a year without sales.
    only_before, only_after, both = units_after == 0, units_before == 0, (units_before > 0) & (units_after > 0)
    known = F.col("customer_id").isNotNull()
    products = {
        "dropped": F.when(only_before, -before),
        "added": F.when(only_after, after),
        "quantity": F.when(both, (units_after - units_before) * before / units_before),
        "price": F.when(both, (after / units_after - before / units_before) * units_after),
    }
    customers = {"lost": F.when(known & only_before, -before), "won": F.when(known & only_after, after), "kept": F.when(known & both, after - before), "guest": F.when(~known, after - before)}
    return view("product", by_year("stock_code"), products).unionByName(view("customer", by_year("customer_id"), customers))


def peak_month(monthly: DataFrame) -> DataFrame:
    """Highest-revenue complete month per year (earliest on ties) and overall (year null).

    Months are a bounded calendar set, so the windows here are small.
    """
    done = complete_months(monthly)
    per_year = Window.partitionBy("year").orderBy(F.col("revenue").desc(), F.col("month"))
    overall = Window.orderBy(F.col("revenue").desc(), F.col("month"))
    yearly = (
        done.withColumn("_rn", F.row_number().over(per_year))
        .where(F.col("_rn") == 1)
        .select(F.col("year").cast("int").alias("year"), "month", "revenue")
    )
    best = (
        done.withColumn("_rn", F.row_number().over(overall))
        .where(F.col("_rn") == 1)
        .select(F.lit(None).cast("int").alias("year"), "month", "revenue")
    )
    return yearly.unionByName(best)


def retail_kpis(
    lines: DataFrame,
    home_country: str = HOME_COUNTRY,
    partial_months: Sequence[date] | None = None,
) -> DataFrame:
    """Ten headline KPIs as (kpi, value, value_text, unit) rows."""
    # One pass over the lines for every additive total; distinct orders come
    # from the order-grain pre-aggregate so no line is expanded.
    sale = is_sale()
    amount = F.col("amount")
    totals = attach_row(
        lines.agg(
            F.sum(amount).cast("double").alias("net_value"),
            F.sum(F.when(amount < 0, amount)).cast("double").alias("negative_value"),
            F.sum(F.when(sale, amount)).cast("double").alias("gross"),
            F.sum(F.when(sale & (F.col("country") == F.lit(home_country)), amount)).cast("double").alias("home_revenue"),
        ),
        order_month_grain(lines).agg(F.countDistinct("order_key").alias("orders")),
    )
    per_customer = (
        customer_lines(lines)
        .groupBy("customer_id", "order_key")
        .agg(F.sum("amount").alias("amount"))
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("orders"))
    )
    cust = per_customer.agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("amount").cast("double").alias("customer_revenue"),
        F.count_if(F.col("orders") >= 2).alias("repeaters"),
    )
    monthly = monthly_sales(lines, partial_months)
    peak = (
        peak_month(monthly)
        .where(F.col("year").isNull())
        .select(F.col("month").alias("peak_month"), F.col("revenue").alias("peak_revenue"))
    )
    peak_row = peak.groupBy().agg(F.first("peak_month").alias("peak_month"), F.first("peak_revenue").alias("peak_revenue"))
    one = attach_row(attach_row(totals, cust), peak_row)
    g = F.col("gross")

    def ratio(num: F.Column, den: F.Column) -> F.Column:
        return F.when(den != 0, num / den)

    rows = [
        ("gross_sales", g, None, "currency"),
        ("net_value", F.col("net_value"), None, "currency"),
        ("orders", F.col("orders").cast("double"), None, "count"),
        ("aov", ratio(g, F.col("orders")), None, "currency"),
        ("identified_customers", F.col("customers").cast("double"), None, "count"),
        ("customer_revenue_share", ratio(F.col("customer_revenue"), g), None, "ratio"),
        ("repeat_rate", ratio(F.col("repeaters").cast("double"), F.col("customers")), None, "ratio"),
        ("home_revenue_share", ratio(F.coalesce(F.col("home_revenue"), F.lit(0.0)), g), None, "ratio"),
        ("negative_ratio", ratio(-F.coalesce(F.col("negative_value"), F.lit(0.0)), g), None, "ratio"),
        ("peak_month", F.col("peak_revenue"), F.col("peak_month").cast("string"), "month"),
    ]
    structs = [
        F.struct(
            F.lit(k).alias("kpi"),
            v.cast("double").alias("value"),
            (t if t is not None else F.lit(None).cast("string")).alias("value_text"),
            F.lit(u).alias("unit"),
        )
        for k, v, t, u in rows
    ]
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def returns_overview(lines: DataFrame) -> DataFrame:
    """Flagged rows and rate, gross, negative and net value, ratio and flag mismatches."""
    from tessera.plans.retail.lines import is_sale

    one = lines.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_flagged")).alias("flagged_rows"),
        F.sum(F.when(is_sale(), F.col("amount"))).cast("double").alias("gross"),
        F.sum(F.when(F.col("quantity") < 0, F.col("amount"))).cast("double").alias("negative_value"),
        F.sum("amount").cast("double").alias("net_value"),
        F.count_if(F.col("is_cancelled") != F.col("is_negative_quantity")).alias("mismatch_rows"),
    )
    return one.select(
        "flagged_rows",
        F.when(F.col("rows") > 0, F.col("flagged_rows") / F.col("rows")).alias("flagged_rate"),
        "gross",
        "negative_value",
        "net_value",
        F.when(F.col("gross") != 0, -F.coalesce(F.col("negative_value"), F.lit(0.0)) / F.col("gross")).alias(
            "negative_to_gross"
        ),
        "mismatch_rows",
    )


def cancellation_orders(lines: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Every order (any population): cancelled if any line is, and its first country.

    The country is the first non-null country in source order (file, sheet,
    row); orders without one are left out.
    """
    return cancellation_orders_of_parts(order_month_parts(lines), home_country)


def _market_of_orders(orders: DataFrame, home_country: str) -> DataFrame:
    return orders.where(F.col("country").isNotNull()).select(
        "order_key", (F.col("country") == F.lit(home_country)).alias("is_home"), "is_cancelled"
    )


def cancellation_rates(lines: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """Orders per (home market, cancelled) and the cancel rate within each market."""
    return rates_of_orders(cancellation_orders(lines, home_country))


def rates_of_orders(orders: DataFrame) -> DataFrame:
    """The two-by-two order counts and cancel rates of :func:`cancellation_orders` rows."""
    counts = orders.groupBy("is_home", "is_cancelled").agg(F.count(F.lit(1)).alias("orders"))
    # At most four rows.
    market = Window.partitionBy("is_home")
    return counts.select(
        "is_home",
        "is_cancelled",
        "orders",
        (F.sum(F.when(F.col("is_cancelled"), F.col("orders")).otherwise(0)).over(market) / F.sum("orders").over(market)).alias(
            "cancel_rate"
        ),
    )


# One pass for the order-level tests ---------------------------------------------


def order_month_parts(lines: DataFrame) -> DataFrame:
    """Lines with an invoice pre-aggregated to (order, month, country), sales and all lines side by side.

    Monthly sales revenue, the sales-order rollup and the cancellation orders
    all re-aggregate this grain (see :func:`monthly_revenue_of_parts`,
    :func:`invoice_rollup_of_parts` and :func:`cancellation_orders_of_parts`),
    so a job needing all three reads it once.  It is materialised.

    An order's first country needs the order of its lines only where it has
    several, which its parts tell.  Only these orders carry ``sale_first`` and ``any_first``,
    the place of the part's first line among sales and among all lines; so the lines of all
    others are added up by hash, without sorting them.
    """
    sale = is_sale()
    lines = lines.where(F.col("invoice").isNotNull())
    grain = ["order_key", "month", "country"]
    parts = freeze(
        lines.groupBy(*grain).agg(
            F.bool_or(sale).alias("has_sale"),
            F.sum(F.when(sale, F.col("amount"))).alias("sale_amount"),
            F.min(F.when(sale, F.col("invoice_date"))).alias("sale_first_ts"),
            F.bool_or("is_cancelled").alias("is_cancelled"),
        )
    )
    countries = parts.where(F.col("country").isNotNull()).groupBy("order_key", "country").agg(F.lit(1).alias("one"))
    several = freeze(countries.groupBy("order_key").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("order_key"))
    if several.count() <= FEW_ORDERS:
        several = F.broadcast(several)
    source = source_order()
    first = (
        null_safe_join(lines, several, ["order_key"], "left_semi")
        .groupBy(*grain)
        .agg(
            F.min(F.when(sale, F.struct("invoice_date", "invoice", "stock_code", *[c.alias(f"s{i}") for i, c in enumerate(source)]))).alias("sale_first"),
            F.min(F.struct(*[c.alias(f"s{i}") for i, c in enumerate(source)])).alias("any_first"),
        )
    )
    # All other parts are complete and join nothing.
    others = null_safe_join(parts, several, ["order_key"], "left_anti")
    placed = null_safe_join(null_safe_join(parts, several, ["order_key"], "left_semi"), first, grain, "left")
    return freeze(others.unionByName(placed, allowMissingColumns=True))


def _first_country(among: F.Column, place: str) -> F.Column:
    """Country of the part that comes first by ``place``, of those with a country ``among`` the parts."""
    return F.min(F.when(among & F.col("country").isNotNull(), F.struct(place, "country"))).getField("country")


def monthly_revenue_of_parts(parts: DataFrame) -> DataFrame:
    """Sales revenue per month with year, calendar month and the partial-month flag."""
    monthly = parts.where(F.col("has_sale")).groupBy("month").agg(_money("sale_amount").alias("revenue"))
    every_month = Window.partitionBy()
    m = F.col("month")
    return monthly.select(
        "month",
        F.year("month").alias("year"),
        F.month("month").alias("calendar_month"),
        "revenue",
        ((m == F.min(m).over(every_month)) | (m == F.max(m).over(every_month))).alias("is_partial"),
    )


def invoice_rollup_of_parts(
    parts: DataFrame, home_country: str = HOME_COUNTRY, partial_months: Sequence[date] | None = None
) -> DataFrame:
    """:func:`invoice_rollup` from :func:`order_month_parts`."""
    orders = parts.where(F.col("has_sale")).groupBy("order_key").agg(
        _money("sale_amount").alias("revenue"),
        F.min("sale_first_ts").alias("first_ts"),
        _first_country(F.col("has_sale"), "sale_first").alias("country"),
        F.max("month").alias("_last_line_month"),
    )
    return _rollup_orders(orders, home_country, partial_months)


def cancellation_orders_of_parts(parts: DataFrame, home_country: str = HOME_COUNTRY) -> DataFrame:
    """:func:`cancellation_orders` from :func:`order_month_parts`."""
    orders = parts.groupBy("order_key").agg(
        F.bool_or("is_cancelled").alias("is_cancelled"),
        _first_country(F.lit(True), "any_first").alias("country"),
    )
    return _market_of_orders(orders, home_country)
