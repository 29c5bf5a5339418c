"""One brief per region: youth balance, reasons of move and the regions it gains from and loses to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.migration.flows import SNAPSHOT_YEAR, distinct_od, region_typology
from tessera.plans.migration.regions import NATIONAL, fail_unless


def _extremes(values: DataFrame, gain: str, loss: str) -> DataFrame:
    """Per region of (sido, name, value): the name of the largest gain and of the largest loss, with its value."""
    best = lambda value: F.min_by(F.struct("name", "value"), F.when(value > 0, F.struct(-value, F.col("name"))))
    found = values.groupBy("sido").agg(best(F.col("value")).alias("g"), best(-F.col("value")).alias("l"))
    return found.select("sido", *[F.col(f"{k}.{field}").alias(column) for k, out in (("g", gain), ("l", loss)) for field, column in (("name", out), ("value", f"{out}_value"))])


def region_balances(od_movers: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Movers from another region minus movers to it, for each region and each other region.

    The balance is null unless both directions are known.  Two different values for one
    direction fail the job.
    """
    to, since = F.col("destination"), F.col("origin")
    cells = distinct_od(od_movers).where((F.col("year") == year) & (F.col("gender") == "all") & (to != NATIONAL) & (since != NATIONAL))
    cells = cells.groupBy("destination", "origin").agg(F.count("*").alias("versions"), F.max("movers").alias("movers"))
    cells = fail_unless(cells, F.col("versions") == 1, "an origin-destination cell has two different values")
    pairs = cells.where(to != since).groupBy(F.least(to, since).alias("a"), F.greatest(to, since).alias("b"))
    balance = F.max(F.when(to < since, F.col("movers"))) - F.max(F.when(to > since, F.col("movers")))
    sides = F.array(F.struct(F.col("a").alias("sido"), F.col("b").alias("name"), F.col("v").alias("value")), F.struct(F.col("b").alias("sido"), F.col("a").alias("name"), (-F.col("v")).alias("value")))
    return pairs.agg(balance.cast("long").alias("v")).select(F.inline(sides))


def region_briefs(sido_age_net: DataFrame, reason_flows: DataFrame, od_movers: DataFrame, year: int = SNAPSHOT_YEAR) -> DataFrame:
    """Type and youth balance of every region, its main reasons of gain and loss, and its main partners.

    Null values are passed over and ties go to the first name; without any gain or loss, its
    name and value are null.
    """
    net = reason_flows.where((F.col("year") == year) & (F.col("flow") == "net") & (F.col("reason") != "total"))
    reasons = _extremes(net.select("sido", F.col("reason").alias("name"), F.col("value").cast("long").alias("value")), "gain_reason", "loss_reason")
    partners = _extremes(region_balances(od_movers, year), "gains_from", "loses_to")
    regions = region_typology(sido_age_net, year).select("sido", "type", "youth_net", "total_net")
    return regions.join(reasons, "sido", "left").join(partners, "sido", "left")
