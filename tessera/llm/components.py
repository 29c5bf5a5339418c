"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of the component of every linked id.

    ``links`` has the columns ``a`` and ``b``.  Returns ``id`` and ``component``, one row
    per id that has a link.  In each round every id points its neighbours to the
    smallest id it knows, which at least halves the depth of a component; the rounds
    end when nothing changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = store(both, "links")
    before = None
    while True:
        smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Larger neighbours go to the smallest, then smaller ones and the id itself.
        large = edges.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = large.where("a <> b").distinct()
        lowest = down.groupBy("a").agg(F.min("b").alias("m"))
        small = down.join(lowest, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        stars = store(small.where("a <> b").distinct(), "stars")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        edges = stars.union(stars.select("b", "a"))
    members = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return members.union(stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
