"""Products that are bought together: association rules over the baskets of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import attach_row
from tessera.plans.retail.lines import sales_lines
from tessera.session import freeze


def frequent_sets(baskets: DataFrame, total: DataFrame, one_in: int) -> DataFrame:
    """``items`` (ascending) and ``orders`` of each set that at least one in ``one_in`` of ``total`` orders contains.

    Sets grow by one product at a time, and only frequent ones grow.  Copies of a set are
    counted where they are found, so few rows move however many orders there are.
    """

    def frequent(found: DataFrame) -> DataFrame:
        counted = attach_row(found.groupBy("items").agg(F.count("*").alias("orders")), total)
        return freeze(counted.where(F.col("orders") * one_in >= F.col("total")))

    single = frequent(baskets.select(F.explode("items").alias("item")).select(F.array("item").alias("items")))
    # No more products are frequent than ``one_in`` times those of an average order.
    kept = single.agg(F.flatten(F.collect_list("items")).alias("kept"))
    # ``later`` holds the products of the same order that may still join the set.
    found = attach_row(baskets, kept).select(F.array().cast("array<string>").alias("items"), F.array_sort(F.array_intersect("items", "kept")).alias("later"))
    sets, level = single, single
    while not level.isEmpty():
        grown = found.select("items", "later", F.posexplode("later").alias("at", "item")).select(
            F.array_append("items", F.col("item")).alias("items"), F.expr("slice(later, at + 2, size(later))").alias("later")
        )
        found = freeze(grown.join(F.broadcast(level.select("items")), "items", "left_semi").where(F.size("later") > 0))
        level = frequent(found.select(F.explode("later").alias("item"), "items").select(F.array_append("items", F.col("item")).alias("items")))
        sets = sets.unionByName(level)
    return sets


def counted_rules(lines: DataFrame, one_in: int = 100) -> DataFrame:
    """A rule for each product of each set that at least one in ``one_in`` orders contains.

    The product is the ``consequent``; ``rest`` lists the others of its set in ascending order.
    The columns ``orders``, ``rest_orders`` and ``consequent_orders`` count the orders with the
    set, the rest and the product, ``total`` all orders.
    """
    baskets = freeze(sales_lines(lines).groupBy("order_key").agg(F.collect_set("stock_code").alias("items")).select("items"))
    total = freeze(baskets.agg(F.count("*").alias("total")))
    sets = frequent_sets(baskets, total, one_in)
    rules = sets.where(F.size("items") > 1).select("*", F.explode("items").alias("consequent")).withColumn("rest", F.array_remove("items", F.col("consequent")))
    part = lambda name, orders: sets.select(F.col("items").alias(name), F.col("orders").alias(orders))
    return rules.join(part("rest", "rest_orders"), "rest").withColumn("one", F.array("consequent")).join(part("one", "consequent_orders"), "one").drop("one")


def basket_rules(lines: DataFrame, one_in: int = 100) -> DataFrame:
    """The rules of :func:`counted_rules` with support, confidence and lift.

    The ``antecedent`` joins its stock codes with ``|``.  Baskets are sets, so quantities and
    repeated lines don't matter.
    """
    rules = counted_rules(lines, one_in)
    confidence = F.col("orders") / F.col("rest_orders")
    return rules.select(
        F.array_join("rest", "|").alias("antecedent"),
        "consequent",
        F.size("items").alias("set_size"),
        "orders",
        (F.col("orders") / F.col("total")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("consequent_orders") / F.col("total"))).alias("lift"),
    )
