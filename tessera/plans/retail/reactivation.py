"""Whom to contact again: valuable customers who stopped buying, with products to offer them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import row_positions
from tessera.plans.retail.baskets import counted_rules
from tessera.plans.retail.customers import rfm_segments
from tessera.plans.retail.lines import customer_lines
from tessera.session import freeze

#: Segments to contact again; the first one comes before the others.
SEGMENTS = ("Cannot Lose", "At Risk", "Hibernating High Value")

#: Products start with five digits, service codes don't.
PRODUCT_CODE = r"^[0-9]{5}"

#: So many customers reach every task, which spares their lines a shuffle; more are joined by one.
FEW_CUSTOMERS = 100_000


def offers(customers: DataFrame, lines: DataFrame, count: int = 3, one_in: int = 100) -> DataFrame:
    """Up to ``count`` stock codes for each of ``customers``, those with the surest rule first.

    A basket rule leads to an offer if the customer bought its whole antecedent and never its
    consequent, in upper or lower case.  Customers without an offer have no row.
    """
    # Confidence as a whole number: exact while no antecedent is in over a billion orders.
    confidence = F.expr("CAST(orders AS DECIMAL(18,0)) * 1000000000000000000BD div rest_orders")
    rules = freeze(counted_rules(lines, one_in).where(F.col("consequent").rlike(PRODUCT_CODE)).select("rest", F.col("rest")[0].alias("code"), "consequent", confidence.alias("confidence")))
    named = rules.select(F.explode(F.transform(F.array_append("rest", F.col("consequent")), F.upper)).alias("named")).distinct()
    wanted = customers.select("customer_id")
    if wanted.count() <= FEW_CUSTOMERS:
        wanted = F.broadcast(wanted)
    # Only products that some rule names matter, and a basket share bounds their number.
    bought = (
        customer_lines(lines)
        .join(wanted, "customer_id", "left_semi")
        .select("customer_id", "stock_code")
        .distinct()
        .join(named, F.upper("stock_code") == F.col("named"), "left_semi")
        .groupBy("customer_id")
        .agg(F.collect_set("stock_code").alias("bought"))
    )
    found = (
        bought.select("*", F.explode("bought").alias("code"))
        .join(rules, "code")
        .where((F.size(F.array_except("rest", "bought")) == 0) & ~F.array_contains(F.transform("bought", F.upper), F.upper("consequent")))
        .groupBy("customer_id", "consequent")
        .agg(F.max("confidence").alias("confidence"))
    )
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("confidence")).alias("k"), "consequent"))), 1, count)
    return found.groupBy("customer_id").agg(F.transform(best, lambda o: o["consequent"]).alias("offers"))


def reactivation_list(lines: DataFrame, count: int = 3, one_in: int = 100) -> DataFrame:
    """Customers of :data:`SEGMENTS` in the order to contact them, each with up to ``count`` offers.

    Within the first segment, and within the others together, the latest buyers come first,
    then those who spent most.  Nothing to offer gives an empty list.
    """
    customers = freeze(rfm_segments(lines).where(F.col("segment").isin(*SEGMENTS)).select("customer_id", "segment", "recency_days", "monetary"))
    order = [F.when(F.col("segment") == SEGMENTS[0], 0).otherwise(1), F.col("recency_days"), F.col("monetary").desc(), F.col("customer_id")]
    ranked = row_positions(customers, order, name="position").join(offers(customers, lines, count, one_in), "customer_id", "left")
    return ranked.select(
        F.col("position").cast("int").alias("position"), "customer_id", "segment", "recency_days", "monetary", F.coalesce("offers", F.array().cast("array<string>")).alias("offers")
    )
