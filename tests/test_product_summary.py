"""Product totals on repeated, undescribed and incomplete lines, and what a task holds for them."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

from tessera.operators import ranking
from tessera.plans.retail import revenue
from tessera.plans.retail.lines import normalize_lines


def test_pairs_of_product_and_order_carry_no_totals(spark, monkeypatch):
    # Made up for the test: repeated lines, an invoice in both sheets, tied, missing and blank descriptions, incomplete lines.
    line = lambda invoice, code, text, quantity=1, sheet="Year 2020-2021": (invoice, code, text, quantity, datetime(2021, 5, 3), Decimal(2), None, None, "a.xlsx", sheet, 1)
    rows = [
        *[line("1", "A", "red")] * 2, line("1", "A", "blue", 3, "Year 2021-2022"), line("2", " A ", "blue "), line("3", "A", None, 5),
        line("3", "B", None), line("3", "B", " "), line("C4", "B", "cancelled"), line("4", None, "no code"), line(None, "B", "no invoice"), line("5", "B", "nothing", None),
    ]
    raw = spark.createDataFrame(rows, "invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, price decimal(12,4), customer_id long, country string, source_file string, source_sheet string, source_row_number int")
    plans = []
    freeze = ranking.freeze
    monkeypatch.setattr(ranking, "freeze", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or freeze(df))
    found = revenue.product_summary(normalize_lines(raw)).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [
        ("A", 22.0, 11, 4, 22 / 26, "blue", "blue [A]", 1),
        ("B", 4.0, 2, 1, 4 / 26, None, f"{revenue.NO_DESCRIPTION} [B]", 2),
    ]
    assert revenue.product_summary(normalize_lines(raw.limit(0))).collect() == []
    # The lines are read for the totals and for the orders; only the latter are told apart by order.
    assert plans[0].count("Scan ExistingRDD") == 2
    by_order = re.findall(r"Aggregate\(keys=\[[^\]]*order_key[^\]]*\], functions=\[(.*?)\]", plans[0])
    assert by_order and not any(by_order)
