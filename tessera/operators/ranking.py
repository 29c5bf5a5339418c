"""Exact global order statistics without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` runs in one task.  Here the
rows are range-partitioned on the ordering key instead, the
partition assignment is frozen with a reliable checkpoint, each range is
totalled, the small table of per-range totals is prefix-summed, and the
offsets are added to a window that is partitioned by range.  Range boundaries only affect balance,
never results, so ranks are exact.  Because the key is the full ordering
(value plus tie-breaker), a value shared by a third of all rows is still
spread over many ranges.

Everything that needs a position in a sorted order (quintile scores, Lorenz
points, trimming, Gini, top shares, exact percentiles and mid-ranks) is built
on :func:`prefix_sums`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import freeze

_BUCKET = "_range_bucket"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row`` (exactly one row, such as a global aggregate) to every row of ``df``.

    The single row is broadcast (its size is one row by construction) and
    joined without keys, so ``df`` streams through once, keeps its
    partitioning and gains the row's columns; an empty ``one_row`` gives
    nulls.  Unlike a scalar subquery, the row's plan stays in the same query,
    so Spark reuses any shuffle it shares with ``df``.
    """
    return df.join(F.broadcast(one_row), how="left")


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating nulls as equal, keeping one copy of each key.

    Without keys, ``right`` must be one row (a global aggregate) and its
    columns are attached to every row of ``left``.
    """
    if not keys:
        return attach_row(left, right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def range_buckets(df: DataFrame) -> int:
    """Number of ranges used for a global order: the session's shuffle width."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def prefix_sums(
    df: DataFrame,
    order: Sequence[Column | str],
    sums: Mapping[str, Column | str],
    by: Sequence[str] = (),
    buckets: int | None = None,
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add inclusive running sums in ``order`` within each ``by`` group.

    ``sums`` maps an output column name to the expression to accumulate;
    ``F.lit(1)`` gives the 1-based row position.  ``order`` should be a total
    order (append a unique tie-breaker) when positions must be deterministic.

    Rows are dealt into ranges of the full order and materialised once; the
    running sums come from one window per range and the totals of the ranges
    before it.  ``totals`` maps a further output column to one of ``sums``, whose
    total over the whole group it holds; it travels with the range totals, so
    large groups are never joined or shuffled on the few values of ``by``.
    """
    n = buckets or range_buckets(df)
    by = list(by)
    order_cols = [_as_col(c) for c in order]
    keep = df.columns
    values = {name: _as_col(expr) for name, expr in sums.items()}
    ranged = freeze(
        df.select("*", *[v.alias(f"_v_{k}") for k, v in values.items()])
        .repartitionByRange(n, *[F.col(b) for b in by], *order_cols)
        .withColumn(_BUCKET, F.spark_partition_id())
    )
    totals = dict(totals or {})
    ranges = ranged.groupBy(*by, _BUCKET).agg(*[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in values])
    before = Window.partitionBy(*by).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select(
        *by,
        _BUCKET,
        *[F.sum(f"_t_{k}").over(Window.partitionBy(*by)).alias(f"_g_{name}") for name, k in totals.items()],
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}") for k in values],
    )
    if by:
        joined = null_safe_join(ranged, offsets, [*by, _BUCKET])
    else:
        # One row per range: bounded by the number of ranges.
        joined = ranged.join(F.broadcast(offsets), _BUCKET)
    running = Window.partitionBy(*by, _BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(
        *keep,
        *[(F.col(f"_o_{k}") + F.sum(f"_v_{k}").over(running)).alias(k) for k in values],
        *[F.col(f"_g_{name}").alias(name) for name in totals],
    )


def row_positions(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str] = (), name: str = "rank", size: str | None = None
) -> DataFrame:
    """Add a 1-based position in ``order`` within each ``by`` group, and in ``size`` the group's rows."""
    return prefix_sums(df, order, {name: F.lit(1).cast("long")}, by=by, totals={size: name} if size else None)


def value_counts(df: DataFrame, value: Column | str, by: Sequence[str] = (), weights: Mapping[str, Column] | None = None) -> DataFrame:
    """Distinct non-null values per group with their multiplicity ``_w``.

    Extra ``weights`` are summed per value as well.  The aggregation combines
    map-side, so a value held by a large share of rows costs one row per task.
    """
    v = _as_col(value)
    extra = [F.sum(w).alias(k) for k, w in (weights or {}).items()]
    return (
        df.where(v.isNotNull())
        .groupBy(*by, v.alias("_x"))
        .agg(F.count(F.lit(1)).alias("_w"), *extra)
    )


def cumulative_counts(vc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """From :func:`value_counts`, add ``_c``: rows with a value <= this one, and ``_n``: all rows of the group."""
    return prefix_sums(vc, [F.col("_x")], {"_c": F.col("_w")}, by=by, totals={"_n": "_c"})


def with_mid_ranks(vc: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mid-rank ``_r`` of each distinct value (ties share the average rank)."""
    cum = cumulative_counts(vc, by).drop("_n")
    return cum.withColumn("_r", F.col("_c").cast("double") - (F.col("_w").cast("double") - 1.0) / 2.0)


def exact_percentiles(
    df: DataFrame,
    value: Column | str,
    probs: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Exact linearly interpolated percentiles per group.

    Position ``p * (n - 1)`` (0-based) in ascending order, interpolating
    between the neighbouring order statistics, as pandas and NumPy's default
    do.  Works on value counts, so memory per task does not depend on group
    size.  Returns one row per group with one column per entry of ``probs``.
    """
    return percentiles_from_counts(value_counts(df, value, by), probs, by)


def percentiles_from_counts(vc: DataFrame, probs: Mapping[str, float], by: Sequence[str] = ()) -> DataFrame:
    """:func:`exact_percentiles` from a :func:`value_counts` table (``_x``, ``_w``)."""
    by = list(by)
    cum = cumulative_counts(vc, by)
    aggs = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        lo = F.floor(pos)
        hi = F.ceil(pos)
        start = F.col("_c") - F.col("_w")
        hit_lo = (start <= lo) & (lo < F.col("_c"))
        hit_hi = (start <= hi) & (hi < F.col("_c"))
        aggs += [
            F.max(F.when(hit_lo, F.col("_x").cast("double"))).alias(f"_lo_{name}"),
            F.max(F.when(hit_hi, F.col("_x").cast("double"))).alias(f"_hi_{name}"),
            F.first(pos - lo).alias(f"_fr_{name}"),
        ]
    per_group = cum.groupBy(*by).agg(*aggs)
    return per_group.select(
        *by,
        *[
            (F.col(f"_lo_{k}") + F.col(f"_fr_{k}") * (F.col(f"_hi_{k}") - F.col(f"_lo_{k}"))).alias(k)
            for k in probs
        ],
    )
