"""Views re-aggregated from the shared (order, month) grain equal the jobs that read the lines."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tables import assert_frames_match, data_dir
from tessera.plans.retail import profiling, revenue, statistics
from tessera.plans.retail.lines import normalize_lines


def _lines(spark, folder):
    return normalize_lines(spark.read.parquet(f"{data_dir(folder)}/invoice_lines.parquet"))


def _same(a, b):
    cols = a.columns
    assert cols == b.columns
    assert_frames_match(a.collect(), b.collect(), cols)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_order_views_of_parts_match_line_jobs(spark, folder):
    lines = _lines(spark, folder)
    parts = revenue.order_month_parts(lines)
    _same(revenue.invoice_rollup_of_parts(parts), revenue.invoice_rollup(lines))
    _same(revenue.cancellation_orders_of_parts(parts), revenue.cancellation_orders(lines))
    monthly = revenue.monthly_sales(lines).select("month", "year", "calendar_month", "revenue", "is_partial")
    _same(revenue.monthly_revenue_of_parts(parts), monthly)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_hypothesis_rows_match_the_separate_tests(spark, folder):
    lines = _lines(spark, folder)
    rows = {r["hypothesis"]: r for r in statistics.retail_hypotheses(lines).collect()}
    separate = {
        "H1": (statistics.wilcoxon_signed_rank(lines), "w", "rank_biserial"),
        "H2": (statistics.kruskal_wallis(lines), "h", "epsilon_squared"),
        "H3": (statistics.mann_whitney(lines), "u", "delta"),
        "H4": (statistics.chi_square(lines), "chi2", "v"),
    }
    for h, (frame, stat, effect) in separate.items():
        r = frame.collect()[0]
        for got, want in ((rows[h]["statistic"], r[stat]), (rows[h]["p_value"], r["p_value"]), (rows[h]["effect"], r[effect])):
            assert (got is None and want is None) or got == pytest.approx(float(want), rel=1e-9, nan_ok=True), h


@pytest.mark.parametrize("few", [0, 10])
def test_first_country_without_sorting_all_lines(spark, monkeypatch, few):
    # Made up for the test: order 1 has two countries at the same time, order 2 one and a line without any.
    line = lambda invoice, code, country, at: (invoice, code, None, 1, datetime(2021, 5, 3), Decimal(2), 1, country, "a.xlsx", "Year 2020-2021", at)
    rows = [line("1", "30000", "France", 1), line("1", "20000", "Norway", 2), line("1", "10000", None, 3), line("2", "10000", None, 4), line("2", "20000", "Spain", 5)]
    raw = spark.createDataFrame(rows, "invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, price decimal(12,4), customer_id long, country string, source_file string, source_sheet string, source_row_number int")
    monkeypatch.setattr(revenue, "FEW_ORDERS", few)
    plans = []
    freeze = revenue.freeze
    monkeypatch.setattr(revenue, "freeze", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or freeze(df))
    lines = normalize_lines(raw)
    assert {r["order_key"][-1]: (r["country"], r["revenue"]) for r in revenue.invoice_rollup(lines).collect()} == {"1": ("Norway", 6.0), "2": ("Spain", 4.0)}
    # Only the lines of orders with several countries are sorted.
    assert plans[-1].count("SortAggregate") == 2
    # These orders are found without reading the lines again.
    assert [plan.count("ExistingRDD[invoice#") for plan in plans] == [1, 0, 1]
    assert {r["order_key"][-1]: r["is_home"] for r in revenue.cancellation_orders(lines, "France").collect()} == {"1": True, "2": False}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_funnel_of_scenario_totals_matches_the_line_job(spark, folder):
    lines = _lines(spark, folder)
    _same(profiling.population_funnel_of_totals(statistics.scenario_totals(lines)), profiling.population_funnel(lines))
