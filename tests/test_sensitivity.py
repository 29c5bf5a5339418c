"""Each sensitivity scenario equals the metrics computed directly on that scenario's lines."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from tessera.plans.retail import statistics
from tessera.plans.retail.lines import  normalize_lines
from tessera.plans.retail.profiling import drop_duplicate_extras


def test_stored_rows_grow_with_customers_and_products_not_with_lines(spark, monkeypatch):
    # Made up for the test: one customer whose order comes again in the next sheet, and 300 further lines of another.
    row = lambda invoice, price, customer, sheet, at: (invoice, "12345", None, 1, datetime(2021, 5, 3), Decimal(price), customer, "France", "a.xlsx", sheet, at)
    rows = [row("7", 2, 1, sheet, at) for at, sheet in enumerate(("Year 2021-2022", "Year 2020-2021", "Year 2020-2021"))] + [row(str(k % 30), k, 2, "Year 2020-2021", 10 + k) for k in range(1, 301)]
    raw = spark.createDataFrame(rows, "invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, price decimal(12,4), customer_id long, country string, source_file string, source_sheet string, source_row_number int")
    stored = []
    freeze = statistics.freeze
    monkeypatch.setattr(statistics, "freeze", lambda df: stored.append(freeze(df)) or stored[-1])
    table = {r["scenario"]: r for r in statistics.sensitivity_table(normalize_lines(raw)).collect()}
    assert [table[s]["repeat_customer_rate"] for s in ("baseline", "drop_duplicate_extras", "exclude_flag_mismatch")] == [1.0, 0.5, 1.0]
    assert [table[s]["rows_sales"] for s in ("baseline", "drop_duplicate_extras")] == [303.0, 301.0]
    assert sum(df.count() for df in stored) < 20
