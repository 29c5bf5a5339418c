"""The list of customers to contact again, and figures published by successive workbooks."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tables import data_dir
from tessera.plans.migration import jobs as migration
from tessera.plans.migration import series
from tessera.plans.retail import baskets, customers, jobs, reactivation
from tessera.plans.retail.lines import customer_lines


def test_offers_follow_the_surest_rules(spark):
    lines = jobs.lines(spark, data_dir("sf0.001")).withColumn("stock_code", F.when(F.col("stock_code") < "3", F.concat(F.substring("stock_code", 1, 5), F.lit("a"))).otherwise(F.col("stock_code")))
    one_in = 60
    found = reactivation.reactivation_list(lines, one_in=one_in).collect()
    rules = baskets.counted_rules(lines, one_in).collect()
    bought = {r[0]: set(r[1]) for r in customer_lines(lines).groupBy("customer_id").agg(F.collect_set("stock_code")).collect()}
    segments = {r["customer_id"]: r for r in customers.rfm_segments(lines).collect() if r["segment"] in reactivation.SEGMENTS}
    assert segments.keys() == {r["customer_id"] for r in found} and any(r["offers"] for r in found)
    key = lambda r: (r["segment"] != "Cannot Lose", r["recency_days"], -r["monetary"], r["customer_id"])
    assert [r["customer_id"] for r in sorted(found, key=lambda r: r["position"])] == [r["customer_id"] for r in sorted(segments.values(), key=key)]
    for r in found:
        own, best = bought[r["customer_id"]], {}
        for rule in rules:
            code = rule["consequent"]
            if code[:5].isdigit() and len(code) >= 5 and set(rule["rest"]) <= own and code.upper() not in {c.upper() for c in own}:
                best[code] = max(best.get(code, 0), Fraction(rule["orders"], rule["rest_orders"]))
        assert r["offers"] == sorted(best, key=lambda c: (-best[c], c))[:3]


def test_segments_read_the_lines_once(spark, monkeypatch):
    reads = []
    monkeypatch.setattr(customers, "customer_lines", lambda lines: reads.append(1) or customer_lines(lines))
    assert customers.rfm_segments(jobs.lines(spark, data_dir("sf0.001"))).count() and len(reads) == 1


def test_revisions_pass_over_workbooks_without_a_value(spark, monkeypatch, caplog):
    # Invented workbooks: the third has an error instead of the second column's value, the last is broken.
    values, files, cells = ["5", "5.0", "#REF!", "7", "5"], [], []
    for k, value in enumerate(values):
        files.append((f"{9 - k}.xlsx", bytearray(), datetime(2020, 1, 1 + k)))
        for sheet in series.YEARLY_SHEETS:
            cells += [(f"{9 - k}.xlsx", 0, sheet, 6, 0, "text", "1999년"), (f"{9 - k}.xlsx", 0, sheet, 6, 1, "number", "1"), (f"{9 - k}.xlsx", 0, sheet, 6, 2, "text", value)]
    files.append(("broken.xlsx", bytearray(), datetime(2021, 1, 1)))
    cells.append(("broken.xlsx", -1, None, -1, -1, "unreadable", "cut off"))
    table = spark.createDataFrame(cells, "source_file string, sheet_index int, source_sheet string, row int, col int, kind string, text string")
    monkeypatch.setattr(series, "workbook_table_cells", lambda files: table)
    found = series.published_series(spark.createDataFrame(files, "source_file string, content binary, modified_at timestamp")).collect()
    assert {(r["col"], r["value"], r["source_file"], r["first_value"], r["workbooks"], r["revisions"]) for r in found} == {(1, 1.0, "5.xlsx", 1.0, 5, 0), (2, 5.0, "5.xlsx", 5.0, 4, 2)}
    assert len(found) == 4 and "broken.xlsx: unreadable" in caplog.text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivered_workbooks_give_one_row_per_figure(spark, folder):
    found = migration.published_series(spark, data_dir(folder))
    assert found.count() == found.select("source_sheet", "year", "col").distinct().count() > 0
