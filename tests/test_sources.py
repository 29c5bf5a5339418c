"""Sheet unions, strict typing and the summary/export publishers."""

from __future__ import annotations

import tempfile

import pytest
from tessera.sources import sheets


def test_union_sources_tags_sheets_and_keeps_repeats(spark):
    a = spark.createDataFrame([("1", "X", "d", 1, None, None, None, "UK", "extra")] * 2, ",".join(
        f"{c} string" for c in ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country", "note")
    ))
    b = spark.createDataFrame([("2", "Y", "e", 2, None, None, None, "FR")], ",".join(
        f"{c} string" for c in ("invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")
    ))
    out = sheets.union_sources({"S1": a, "S2": b})
    rows = out.collect()
    assert len(rows) == 3
    assert sorted(r["source_sheet"] for r in rows) == ["S1", "S1", "S2"]
    assert [r["note"] for r in rows if r["source_sheet"] == "S2"] == [None]
    with pytest.raises(sheets.MissingColumns):
        sheets.union_sources({"S3": b.drop("invoice")})


def test_typed_landing_reports_each_bad_value(spark):
    # Made-up raw sheet rows, including deliberately malformed values.
    cols = ("source_sheet", "source_row_number", "invoice", "stock_code", "description", "quantity", "invoice_date", "price", "customer_id", "country")
    rows = [
        ("S", 2, "1", "A", "ok", "3", "2021-01-02 10:00:00", "1.5", "12.0", "UK"),
        ("S", 3, "2", "B", "", "2.5", "not a date", "x", "12.5", "UK"),
    ]
    raw = spark.createDataFrame(rows, ",".join(f"{c} {'int' if c == 'source_row_number' else 'string'}" for c in cols))
    typed, bad = sheets.typed_landing(raw)
    good = typed.where("source_row_number = 2").collect()[0]
    assert good["quantity"] == 3 and good["customer_id"] == 12 and float(good["price"]) == 1.5
    problems = sorted((r["source_row_number"], r["column"], r["problem"]) for r in bad.collect())
    assert problems == [
        (3, "customer_id", "fractional integer"),
        (3, "invoice_date", "not a timestamp_ntz"),
        (3, "price", "not a decimal(12,4)"),
        (3, "quantity", "fractional integer"),
    ]
    assert typed.where("source_row_number = 3").collect()[0]["description"] is None
