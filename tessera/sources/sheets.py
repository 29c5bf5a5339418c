"""Combining sheet frames and strictly typing raw spreadsheet values.

``union_sources`` appends frames of differing columns by name, tagging each
row with its sheet.  ``typed_landing`` types raw text values into the landing
schema with ``try_cast`` and reports every value that does not fit, with its
sheet and row, instead of failing on the first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns every retail sheet must carry (extra columns are allowed).
REQUIRED_COLUMNS = ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")


class MissingColumns(ValueError):
    """Raised when a sheet frame lacks a required column."""


def union_sources(frames: Mapping[str, DataFrame], required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Append sheet frames by column name, tagging rows with ``source_sheet``; no de-duplication."""
    if not frames:
        raise ValueError("union_sources needs at least one frame")
    tagged = []
    for sheet, frame in frames.items():
        missing = [c for c in required if c not in frame.columns]
        if missing:
            raise MissingColumns(f"sheet {sheet!r} lacks required columns: {', '.join(missing)}")
        tagged.append(frame.withColumn("source_sheet", F.lit(sheet)))
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


#: Landing types of the raw sales columns.
LANDING_TYPES = {
    "invoice": "string",
    "stock_code": "string",
    "description": "string",
    "quantity": "int",
    "invoice_date": "timestamp_ntz",
    "price": "decimal(12,4)",
    "customer_id": "bigint",
    "country": "string",
}


def _strict(col: Column, type_name: str) -> tuple[Column, Column]:
    """(typed value, problem) of a raw text value; integers must have no fraction."""
    blank = col.isNull() | (col == "")
    if type_name == "string":
        return F.when(~blank, col), F.lit(None).cast("string")
    if type_name in ("int", "bigint"):
        as_dec = col.try_cast("decimal(38,10)")
        whole = as_dec == F.floor(as_dec)
        value = F.when(~blank & whole, as_dec.try_cast(type_name))
        problem = F.when(~blank & as_dec.isNull(), F.lit("not a number")).when(
            ~blank & ~whole, F.lit("fractional integer")
        ).when(~blank & value.isNull(), F.lit("out of range"))
        return value, problem
    value = F.when(~blank, col.try_cast(type_name))
    return value, F.when(~blank & value.isNull(), F.lit(f"not a {type_name}"))


def typed_landing(raw: DataFrame, types: Mapping[str, str] = LANDING_TYPES) -> tuple[DataFrame, DataFrame]:
    """Type the raw text columns of ``raw``; return (typed rows, violations).

    A typed row keeps its violations in ``problems`` and has null in their columns.

    Text is kept as given (empty text lands as null).  Integral values written
    with a ``.0`` fraction land as integers; any other fraction, a non-number
    or a non-date is a violation naming the sheet, the row and the column.
    """
    typed_cols = []
    problems = []
    for name, type_name in types.items():
        value, problem = _strict(F.col(name).cast("string"), type_name)
        typed_cols.append(value.alias(name))
        problems.append(
            F.when(problem.isNotNull(), F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("raw_value"), problem.alias("problem")))
        )
    lineage = [c for c in ("source_file", "source_sheet", "source_row_number") if c in raw.columns]
    typed = raw.select(*lineage, *typed_cols, F.filter(F.array(*problems), lambda p: p.isNotNull()).alias("problems"))
    violations = typed.select(*lineage, F.explode("problems").alias("p")).select(*lineage, "p.*")
    return typed, violations
