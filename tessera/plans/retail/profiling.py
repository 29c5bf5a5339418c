"""Profiling, reconciliation and gates over landed invoice lines.

Each profile is a single pass of combinable aggregates (counts, sums, min,
max) or a group-by with map-side combine; exact distinct counts and
percentiles are the only holistic parts, and percentiles go through the
distributed value-count ranks of :mod:`tessera.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tessera.operators.ranking import attach_row, percentiles_from_counts, value_counts
from tessera.plans.retail.lines import (
    BUSINESS_KEY,
    LINEAGE,
    customer_lines,
    is_sale,
    row_digest,
    sales_lines,
    sheet_rank,
    with_partial_flag,
)
from tessera.session import freeze

#: Business key without description and country.
CORE_KEY = ["invoice", "stock_code", "quantity", "invoice_date", "price", "customer_id"]


def normalized_transactions(lines: DataFrame) -> DataFrame:
    """The published columns of normalised lines."""
    return lines.select(
        *LINEAGE,
        "invoice",
        "stock_code",
        "description",
        "country",
        "customer_id",
        "is_cancelled",
        "is_negative_quantity",
        "is_flagged",
        "revenue",
        "order_key",
    )


def purpose_splits(lines: DataFrame, partial_months: Sequence[date] | None = None) -> DataFrame:
    """Population tags, month and partial-month flag of every line."""
    sale = is_sale()
    tagged = lines.select(
        *LINEAGE,
        sale.alias("is_sale"),
        (sale & F.col("customer_id").isNotNull()).alias("is_customer_sale"),
        F.col("is_flagged").alias("is_return"),
        "month",
    )
    return with_partial_flag(tagged, lines, "month", "is_partial_month", partial_months)


def drop_duplicate_extras(lines: DataFrame) -> DataFrame:
    """First line in source order of each group equal in the eight business columns.

    Group keys compare nulls as equal; the sheet is not part of the key.  The
    first row is a ``min`` of the source-order struct, which combines map-side
    however large a group is.
    """
    first = F.min(
        F.struct(
            F.col("source_file").alias("f"),
            sheet_rank(F.col("source_sheet")).alias("s"),
            F.col("source_sheet").alias("sheet"),
            F.col("source_row_number").alias("r"),
        )
    )
    groups = lines.groupBy(row_digest(BUSINESS_KEY).alias("_key")).agg(first.alias("first"), F.count(F.lit(1)).alias("group_rows"))
    return groups.select(
        F.col("first.f").alias("source_file"),
        F.col("first.sheet").alias("source_sheet"),
        F.col("first.r").alias("source_row_number"),
        "group_rows",
    )


def flag_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose cancellation and negative-quantity flags disagree."""
    return lines.where(F.col("is_cancelled") != F.col("is_negative_quantity")).select(
        *LINEAGE, "invoice", "quantity", "is_cancelled", "is_negative_quantity"
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Type, nulls, null percent and exact distinct count of every landed column."""

    def profile(field: StructField) -> DataFrame:
        # Reads one column; copies of a value meet before the shuffle.
        values = raw.groupBy(F.col(field.name).alias("v")).agg(F.count("*").alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
        return values.agg(total(F.col("n")).alias("rows"), total(F.when(F.col("v").isNull(), F.col("n"))).alias("null_count"), F.count("v").alias("distinct_count")).select(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            "rows",
            "null_count",
            F.when(F.col("rows") > 0, F.round(F.lit(100.0) * F.col("null_count") / F.col("rows"), 4)).alias("null_pct"),
            "distinct_count",
        )

    return reduce(DataFrame.unionByName, [profile(f) for f in raw.schema.fields])


def time_coverage(raw: DataFrame) -> DataFrame:
    """Rows, first and last timestamp per month, with table-wide counts on every row."""
    per_month = raw.groupBy(F.trunc("invoice_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
    )
    table = raw.agg(F.count(F.lit(1)).alias("total_rows"), F.countDistinct("country").alias("countries"))
    return attach_row(per_month, table).select(
        "month",
        "rows",
        "first_ts",
        "last_ts",
        "total_rows",
        F.lit(len(raw.columns)).alias("total_columns"),
        "countries",
    )


def key_presence(raw: DataFrame) -> DataFrame:
    """Rows, percent and distinct ids with and without a customer id (both rows always)."""
    has = F.col("customer_id").isNotNull()
    one = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has).alias("with_id"),
        F.countDistinct("customer_id").alias("ids"),
    )

    def pct(n: F.Column) -> F.Column:
        return F.when(F.col("rows") > 0, F.lit(100.0) * n / F.col("rows"))

    with_row = F.struct(
        F.lit(True).alias("has_customer"),
        F.col("with_id").alias("rows"),
        pct(F.col("with_id")).alias("pct"),
        F.col("ids").alias("distinct_customers"),
    )
    without_row = F.struct(
        F.lit(False).alias("has_customer"),
        (F.col("rows") - F.col("with_id")).alias("rows"),
        pct(F.col("rows") - F.col("with_id")).alias("pct"),
        F.lit(0).cast("long").alias("distinct_customers"),
    )
    return one.select(F.explode(F.array(with_row, without_row)).alias("r")).select("r.*")


def sign_profile(raw: DataFrame) -> DataFrame:
    """Negative, zero, positive and null counts and percents of quantity and price."""
    cases = []
    for measure in ("quantity", "price"):
        c = F.col(measure)
        for sign, cond in (("negative", c < 0), ("zero", c == 0), ("positive", c > 0), ("null", c.isNull())):
            cases.append((measure, sign, F.count_if(cond).alias(f"{measure}_{sign}")))
    one = raw.agg(F.count(F.lit(1)).alias("_rows"), *[a for _, _, a in cases])
    rows = [
        F.struct(
            F.lit(m).alias("measure"),
            F.lit(s).alias("sign"),
            F.col(f"{m}_{s}").alias("rows"),
            F.when(F.col("_rows") > 0, F.lit(100.0) * F.col(f"{m}_{s}") / F.col("_rows")).alias("pct"),
        )
        for m, s, _ in cases
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def flag_crosstab(raw: DataFrame) -> DataFrame:
    """Raw cancel prefix (no trimming) against negative quantity, null groups kept."""
    return raw.groupBy(
        F.col("invoice").startswith("C").alias("cancel_prefix"),
        (F.col("quantity") < 0).alias("negative"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def duplicate_profile(raw: DataFrame) -> DataFrame:
    """Duplicate groups, affected and extra rows for the full and the core business key."""

    def profile(name: str, key: list[str]) -> DataFrame:
        sizes = raw.groupBy(row_digest(key).alias("_key")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        return sizes.agg(
            F.lit(name).alias("key_name"),
            F.count(F.lit(1)).alias("duplicate_groups"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("affected_rows"),
        ).select(
            "key_name",
            "duplicate_groups",
            "affected_rows",
            (F.col("affected_rows") - F.col("duplicate_groups")).alias("extra_rows"),
        )

    return profile("full", BUSINESS_KEY).unionByName(profile("core", CORE_KEY))


def amount_reconciliation(raw: DataFrame) -> DataFrame:
    """Signed amount over all lines and its parts for positive and negative quantity."""
    amount = F.col("quantity") * F.col("price")
    return raw.agg(
        F.coalesce(F.sum(amount), F.lit(0)).cast("double").alias("net_amount"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, amount)), F.lit(0)).cast("double").alias("positive_qty_amount"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, amount)), F.lit(0)).cast("double").alias("negative_qty_amount"),
    )


#: Percentiles reported for line-level and customer-level series.
LINE_PERCENTILES = ("p1", "p25", "p50", "p75", "p99")
CUSTOMER_PERCENTILES = ("p25", "p50", "p75", "p90", "p95", "p99")
ALL_PERCENTILES = {"p1": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p95": 0.95, "p99": 0.99}


def distribution_summary(lines: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact percentiles of four series."""
    sales = sales_lines(lines)
    line_series = sales.select(
        F.explode(
            F.array(
                F.struct(F.lit("quantity").alias("series"), F.col("quantity").cast("double").alias("v")),
                F.struct(F.lit("price").alias("series"), F.col("price").cast("double").alias("v")),
                F.struct(F.lit("revenue").alias("series"), F.col("revenue").alias("v")),
            )
        ).alias("s")
    ).select("s.series", "s.v")
    customer = (
        customer_lines(lines)
        .groupBy("customer_id")
        .agg(F.sum("amount").cast("double").alias("v"))
        .select(F.lit("customer_revenue").alias("series"), "v")
    )
    series = line_series.unionByName(customer)
    # Everything below reads the distinct values of each series with their
    # multiplicity: one pass over the lines, and a table far smaller than them.
    vc = freeze(value_counts(series, "v", ["series"]))
    x, w = F.col("_x"), F.col("_w").cast("double")
    first = vc.groupBy("series").agg(
        F.sum("_w").alias("n"),
        (F.sum(x * w) / F.sum(w)).alias("mean"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
    )
    # Second pass for a numerically stable sample variance: sum of w (x - mean)^2.
    # One mean per series (four rows): broadcast, so the value counts are not
    # shuffled by a four-value key.
    spread = vc.join(F.broadcast(first.select("series", "mean")), "series").groupBy("series").agg(
        F.sum(w * (x - F.col("mean")) * (x - F.col("mean"))).alias("_ss")
    )
    moments = first.join(spread, "series").select(
        "series",
        F.col("n").cast("long").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.sqrt(F.col("_ss") / (F.col("n") - 1))).alias("std"),
        "min",
        "max",
    )
    pct = percentiles_from_counts(vc, ALL_PERCENTILES, by=["series"])
    joined = moments.join(pct, "series", "left")
    is_customer = F.col("series") == "customer_revenue"
    cols = []
    for name in ALL_PERCENTILES:
        keep_line = name in LINE_PERCENTILES
        keep_cust = name in CUSTOMER_PERCENTILES
        cond = (is_customer & F.lit(keep_cust)) | (~is_customer & F.lit(keep_line))
        cols.append(F.when(cond, F.col(name)).alias(name))
    return joined.select(
        "series",
        "n",
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        "max",
        *cols,
    )


def population_funnel(lines: DataFrame) -> DataFrame:
    """Rows, missing ids, duplicate extras and retained percent per population.

    Population membership depends only on the business columns, so one
    grouping by the business key serves all three populations.
    """
    sale = is_sale()
    groups = lines.groupBy(row_digest(BUSINESS_KEY).alias("_key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(sale).alias("is_sale"),
        F.max(F.col("customer_id").isNull()).alias("is_missing"),
    )
    missing = F.col("is_missing")
    cust = F.col("is_sale") & ~missing
    one = groups.agg(
        F.sum("n").alias("raw_rows"),
        F.count(F.lit(1)).alias("raw_groups"),
        F.sum(F.when(missing, F.col("n"))).alias("raw_missing"),
        F.sum(F.when(F.col("is_sale"), F.col("n"))).alias("sales_rows"),
        F.count_if(F.col("is_sale")).alias("sales_groups"),
        F.sum(F.when(F.col("is_sale") & missing, F.col("n"))).alias("sales_missing"),
        F.sum(F.when(cust, F.col("n"))).alias("customer_rows"),
        F.count_if(cust).alias("customer_groups"),
    )
    return _funnel_rows(one)


def population_funnel_of_totals(totals: DataFrame) -> DataFrame:
    """:func:`population_funnel` from the totals of the sensitivity scenarios, which count lines with and without repeats."""
    customers = totals.where(F.col("entity") == "customer")
    every, once = F.col("scenario") == "baseline", F.col("scenario") == "drop_duplicate_extras"
    missing = F.col("customer_id").isNull()

    def count(among: F.Column, column: str) -> F.Column:
        return F.sum(F.when(among, F.col(column)))

    one = customers.agg(
        count(every, "rows").alias("raw_rows"),
        F.coalesce(count(once, "rows"), F.lit(0)).alias("raw_groups"),
        count(every & missing, "rows").alias("raw_missing"),
        count(every, "sales").alias("sales_rows"),
        F.coalesce(count(once, "sales"), F.lit(0)).alias("sales_groups"),
        count(every & missing, "sales").alias("sales_missing"),
        count(every & ~missing, "sales").alias("customer_rows"),
        F.coalesce(count(once & ~missing, "sales"), F.lit(0)).alias("customer_groups"),
    )
    return _funnel_rows(one)


def _funnel_rows(one: DataFrame) -> DataFrame:
    def row(name: str, rows: str, grp: str, miss: str | None) -> F.Column:
        r = F.coalesce(F.col(rows), F.lit(0)).cast("long")
        return F.struct(
            F.lit(name).alias("population"),
            r.alias("rows"),
            (F.coalesce(F.col(miss), F.lit(0)) if miss else F.lit(0)).cast("long").alias("missing_customer"),
            (r - F.col(grp)).cast("long").alias("duplicate_extras"),
            F.when(F.col("raw_rows") > 0, F.lit(100.0) * r / F.col("raw_rows")).alias("retained_pct"),
        )

    return one.select(
        F.explode(
            F.array(
                row("raw", "raw_rows", "raw_groups", "raw_missing"),
                row("sales", "sales_rows", "sales_groups", "sales_missing"),
                row("customer", "customer_rows", "customer_groups", None),
            )
        ).alias("r")
    ).select("r.*")


def quality_gate_checks(lines: DataFrame) -> DataFrame:
    """Population invariants as (check_name, violations, passed) rows.

    A missing (null) result counts as failed.
    """
    sales = sales_lines(lines)
    sales_agg = sales.agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count_if(~((F.col("quantity") > 0) & (F.col("price") > 0))).alias("v_positive"),
        F.count_if(F.col("invoice_date").isNull()).alias("v_dated"),
        F.count_if(F.col("is_cancelled") | F.col("is_negative_quantity")).alias("v_unflagged"),
        F.count_if(F.col("customer_id").isNotNull()).alias("customer_rows"),
    )
    cust_agg = customer_lines(lines).agg(F.count_if(F.col("customer_id").isNull()).alias("v_identified"))
    one = attach_row(sales_agg, cust_agg)
    checks = [
        ("sales_positive", F.col("v_positive")),
        ("sales_dated", F.col("v_dated")),
        ("sales_unflagged", F.col("v_unflagged")),
        ("customer_identified", F.col("v_identified")),
        (
            "populations_nonempty",
            F.when((F.col("sales_rows") == 0) | (F.col("customer_rows") == 0), F.lit(1)).otherwise(F.lit(0)),
        ),
    ]
    rows = [
        F.struct(
            F.lit(name).alias("check_name"),
            v.cast("long").alias("violations"),
            F.coalesce(v == 0, F.lit(False)).alias("passed"),
        )
        for name, v in checks
    ]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


class GateFailed(RuntimeError):
    """Raised when a quality gate has failing checks; publication must stop."""


def enforce_gate(checks: DataFrame, name_col: str = "check_name") -> DataFrame:
    """Raise :class:`GateFailed` when any check has ``passed`` false or null.

    One action over the (small) check table; returns the checks when all pass.
    """
    failed = [r[name_col] for r in checks.where(~F.coalesce(F.col("passed"), F.lit(False))).select(name_col).collect()]
    if failed:
        raise GateFailed(f"quality gate failed: {', '.join(str(f) for f in failed)}")
    return checks
