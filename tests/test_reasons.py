"""Reasons of move and capital-area flows."""

from __future__ import annotations

import pytest

from tables import compare_with_sql, data_dir
from tessera.plans.migration import flows, jobs, reasons, sql

def test_capital_flows_and_reasons_match_sql(spark):
    folder = data_dir("sf0.001")
    compare_with_sql(jobs.capital_yearly(spark, folder), sql.CAPITAL_YEARLY_SQL, folder, key=["year"])
    compare_with_sql(jobs.reason_pivot(spark, folder), sql.REASON_PIVOT_SQL, folder, key=["sido"])


def test_two_values_for_one_capital_flow_fail(spark):
    rows = spark.createDataFrame([(2020, "all", "서울", "부산", 1), (2020, "all", "서울", "부산", 2)], "year int, gender string, destination string, origin string, movers long")
    with pytest.raises(Exception, match="two different values"):
        flows.capital_yearly(rows).collect()


def test_reason_sheet(spark):
    grid = [
        (2, 2, "전국"), (2, 3, " 서울 "), (2, 4, "비고"), (2, 5, "부산"),
        (3, 1, "직업"), (3, 3, "9"),
        (4, 0, "전입자\n(시도내+시도간)"), (4, 1, "계"), (4, 2, "1,234"), (4, 3, "-"), (4, 4, "7"),
        (5, 0, "(명)"), (5, 1, " 직업"), (5, 2, "12"), (5, 3, "3"), (5, 5, "4.0"),
        (6, 1, "미상"), (6, 2, "5"),
        (7, 0, "순이동"), (7, 1, "기타"), (7, 5, "-8"),
    ]
    cells = [("a", 0, reasons.REASON_SHEET, r, c, "text", t) for r, c, t in grid] + [("b", 0, "other", 2, 2, "text", "전국"), ("c", -1, None, -1, -1, "unreadable", "broken")]
    table = spark.createDataFrame(cells, "source_file string, sheet_index int, source_sheet string, row int, col int, kind string, text string")
    found = {tuple(r) for r in reasons.tidy_reasons(table).collect()}
    rows = {("in_all", "total", 5): (1234, None, None), ("in_all", "job", 6): (12, 3, 4), ("net", "other", 8): (None, None, -8)}
    assert found == {("a", flow, reason, sido, v, n) for (flow, reason, n), values in rows.items() for sido, v in zip(("전국", "서울", "부산"), values)}


def test_reason_sheets_of_delivered_workbooks(spark):
    found = jobs.reason_workbook_tidy(spark, data_dir("sf0.001"))
    assert found.count() == found.select("source_file", "flow", "reason", "sido").distinct().count() > 0
