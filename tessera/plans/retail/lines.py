"""Normalising landed invoice lines and splitting them into populations.

A landed line keeps its spreadsheet lineage (``source_file``,
``source_sheet``, ``source_row_number``); repeated rows are legal and kept.
Normalisation is one projection of built-in expressions, so it fuses into the
scan's code-generated stage and Catalyst prunes whatever a job does not use.

Populations:

* **sales** - invoice, stock code and date present, quantity > 0, price > 0,
  neither the cancellation nor the negative-quantity flag;
* **customer sales** - sales lines with a customer id;
* **returns** - lines with either flag.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import clean_text
from tessera.operators.ranking import attach_row

#: Home market of the retail business.
HOME_COUNTRY = "United Kingdom"

#: Order of the two yearly sheets of a sales extract.
SHEET_ORDER = ("Year 2020-2021", "Year 2021-2022")

LINEAGE = ["source_file", "source_sheet", "source_row_number"]

#: The eight business columns that identify a repeated spreadsheet row.
BUSINESS_KEY = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]


def sheet_rank(sheet: Column) -> Column:
    """Position of a sheet in extract order; unknown sheets sort after, by name."""
    rank = F.lit(len(SHEET_ORDER))
    for i, name in reversed(list(enumerate(SHEET_ORDER))):
        rank = F.when(sheet == name, F.lit(i)).otherwise(rank)
    return rank


def source_order(prefix: str = "") -> list[Column]:
    """Source order of lines: file, sheet in extract order, row number."""
    return [
        F.col(f"{prefix}source_file"),
        sheet_rank(F.col(f"{prefix}source_sheet")),
        F.col(f"{prefix}source_sheet"),
        F.col(f"{prefix}source_row_number"),
    ]


def normalize_lines(raw: DataFrame) -> DataFrame:
    """Typed, trimmed and flagged lines, one per landed row.

    Text columns lose leading and trailing Unicode white space and empty text
    becomes null; case is kept.  ``customer_id`` becomes its decimal text.
    ``amount`` is the exact decimal ``quantity * price`` used for sums;
    ``revenue`` is the same value as a double.
    """
    invoice = clean_text("invoice")
    cancelled = F.coalesce(F.upper(invoice).startswith("C"), F.lit(False))
    negative = F.coalesce(F.col("quantity") < 0, F.lit(False))
    amount = F.col("quantity") * F.col("price")
    return raw.select(
        *LINEAGE,
        invoice.alias("invoice"),
        clean_text("stock_code").alias("stock_code"),
        clean_text("description").alias("description"),
        F.col("quantity"),
        F.col("invoice_date"),
        F.col("price"),
        F.col("customer_id").cast("string").alias("customer_id"),
        F.col("customer_id").alias("customer_key"),
        clean_text("country").alias("country"),
        cancelled.alias("is_cancelled"),
        negative.alias("is_negative_quantity"),
        (cancelled | negative).alias("is_flagged"),
        amount.alias("amount"),
        amount.cast("double").alias("revenue"),
        F.concat(F.col("source_sheet"), F.lit("|"), invoice).alias("order_key"),
        F.trunc(F.col("invoice_date"), "month").alias("month"),
    )


def row_digest(columns: Sequence[str]) -> Column:
    """16 bytes that are equal for rows equal in ``columns``, nulls included.

    Grouping by them moves a fraction of what the columns themselves take.  They are half of
    a SHA-256, so that among a billion different rows two meet with a chance below 1e-20.
    """
    # The length before each value keeps neighbouring values apart.
    text = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]
    return F.unhex(F.substring(F.sha2(F.concat(*parts), 256), 1, 32))


def _sale_conditions() -> Column:
    return (
        F.col("invoice").isNotNull()
        & F.col("stock_code").isNotNull()
        & F.col("invoice_date").isNotNull()
        & (F.col("quantity") > 0)
        & (F.col("price") > 0)
        & ~F.col("is_flagged")
    )


def is_sale() -> Column:
    """Predicate of the sales population over normalised lines (never null)."""
    return F.coalesce(_sale_conditions(), F.lit(False))


def sales_lines(lines: DataFrame) -> DataFrame:
    # As a filter the bare conjunction is equivalent (null drops the row) and
    # its conditions on raw columns reach the Parquet scan.
    return lines.where(_sale_conditions())


def customer_lines(lines: DataFrame) -> DataFrame:
    return lines.where(_sale_conditions() & F.col("customer_id").isNotNull())


def sales_month_bounds(lines: DataFrame) -> DataFrame:
    """One row: first and last month with a sales line."""
    return sales_lines(lines).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month")
    )


def with_partial_flag(
    df: DataFrame,
    lines: DataFrame | None,
    month_col: str = "month",
    out: str = "is_partial",
    partial_months: Sequence[date] | None = None,
    bounds: DataFrame | None = None,
) -> DataFrame:
    """Flag rows whose month is partial.

    By default the partial months are the first and the last month among
    sales lines; an explicit list overrides that.  A row without a month is
    not partial.  ``bounds`` (one row: ``first_month``, ``last_month``) may be
    derived from an aggregate the caller already computes, so that Spark
    reuses that aggregate's shuffle instead of scanning the lines again.  The
    bounds are one row, joined by broadcast.
    """
    m = F.col(month_col)
    if partial_months is not None:
        values = [F.lit(d) for d in partial_months]
        flag = F.coalesce(m.isin(*values), F.lit(False)) if values else F.lit(False)
        return df.withColumn(out, flag)
    if bounds is None:
        bounds = sales_month_bounds(lines)
    joined = attach_row(df, bounds)
    flag = (m == F.col("first_month")) | (m == F.col("last_month"))
    return joined.withColumn(out, F.coalesce(flag, F.lit(False))).drop(
        "first_month", "last_month"
    )


def register_views(lines: DataFrame, prefix: str = "") -> list[str]:
    """Register the populations as temporary views for SQL users.

    Views: ``lines`` (every normalised line), ``sales_analysis`` (sales
    lines), ``customer_analysis`` (identified-customer sales) and ``returns``
    (flagged lines).  Returns the registered names.
    """
    views = {
        "lines": lines,
        "sales_analysis": sales_lines(lines),
        "customer_analysis": customer_lines(lines),
        "returns": lines.where(F.col("is_flagged")),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in views]
