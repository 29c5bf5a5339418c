"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a number for a record from a hash of the record's key and the
shard's own number; the highest weighted draw wins.  Nothing but the key and the
shards decides, so adding a shard moves rows only into it, and removing one moves
only its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that are numbered together in one task.
ROWS_PER_BUCKET = 500_000


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """Shard number of a key, from 0; shard ``s`` gets a share of about ``weights[s]``.

    A shard of weight 0 gets nothing.  Null keys all go to one shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    key = F.col(key) if isinstance(key, str) else key
    #: A uniform draw in (0, 1) gives -weight / ln(draw), whose maximum is fair to the weights.
    draw = lambda shard: (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 0.5) / float(1 << 53)
    numbered = F.array(*[F.struct(F.lit(s).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in enumerate(weights) if w > 0])
    scores = F.transform(numbered, lambda x: F.struct((-x["weight"] / F.log(draw(x["shard"]))).alias("score"), x["shard"].alias("shard")))
    return F.array_max(scores)["shard"]


def number_within_shards(rows: DataFrame, key: str = "doc_id", shard: str = "shard") -> DataFrame:
    """Add ``slot``, a number from 0 without gaps inside every shard.

    Shards are cut in buckets of about ROWS_PER_BUCKET rows by a hash of the key;
    buckets are numbered on their own and moved up by the sizes of those before,
    so no task holds a whole shard.  ``rows`` is read twice.
    """
    from pyspark.sql import Window

    total = rows.count()
    bucket = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(max(1, total // ROWS_PER_BUCKET))).alias("_bucket")
    dealt = rows.select("*", bucket)
    before = Window.partitionBy(shard).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (
        dealt.groupBy(shard, "_bucket")
        .count()
        .select(F.col(shard).alias("_shard"), F.col("_bucket").alias("_own"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    )
    inside = F.row_number().over(Window.partitionBy(shard, "_bucket").orderBy(key)) - 1
    return (
        dealt.withColumn("_inside", inside)
        .join(sizes, (F.col(shard) == F.col("_shard")) & (F.col("_bucket") == F.col("_own")))
        .select(*[F.col(f"`{c}`") for c in rows.columns], (F.col("_inside") + F.col("_before")).cast("long").alias("slot"))
    )
