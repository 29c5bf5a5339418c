"""Each retail job against its reference SQL, on clean and on deliberately dirty tables."""

from __future__ import annotations

import pytest

from tables import compare_with_sql, data_dir
from tessera.plans.retail import jobs
from tessera.plans.retail import sql as ref

CASES = [
    ("normalize_transactions", ["source_file", "source_sheet", "source_row_number"]),
    ("purpose_splits", ["source_file", "source_sheet", "source_row_number"]),
    ("drop_duplicate_extras", ["source_file", "source_sheet", "source_row_number"]),
    ("flag_mismatches", ["source_file", "source_sheet", "source_row_number"]),
    ("column_profile", ["column_name"]),
    ("time_coverage", ["month"]),
    ("key_presence", ["has_customer"]),
    ("sign_profile", ["measure", "sign"]),
    ("flag_crosstab", ["cancel_prefix", "negative"]),
    ("duplicate_profile", ["key_name"]),
    ("amount_reconciliation", None),
    ("distribution_summary", ["series"]),
    ("population_funnel", ["population"]),
    ("quality_gate", ["check_name"]),
    ("monthly_sales", ["month"]),
    ("invoice_rollup", ["order_key"]),
    ("country_summary", ["country"]),
    ("product_summary", ["stock_code"]),
    ("yoy_pairs", ["calendar_month"]),
    ("revenue_bridge", ["view", "component"]),
    ("peak_month", ["year"]),
    ("retail_kpis", ["kpi"]),
    ("returns_overview", None),
    ("cancellation_rates", ["is_home", "is_cancelled"]),
    ("customer_summary", ["customer_id"]),
    ("quintile_score", ["customer_id"]),
    ("rfm_segments", ["customer_id"]),
    ("segment_summary", ["segment"]),
    ("action_summary", ["action"]),
    ("cohort_retention", ["cohort", "period"]),
    ("cohort_matrix", ["cohort"]),
    ("gini", None),
    ("top_share", None),
    ("herfindahl", ["entity"]),
    ("trim_top_fraction", ["customer_id"]),
    ("lorenz_curve", ["i"]),
    ("log_histogram", ["bin"]),
    ("return_concentration", ["metric"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_retail_job_matches_sql(spark, folder, name, key):
    d = data_dir(folder)
    df = getattr(jobs, name)(spark, d)
    compare_with_sql(df, getattr(ref, f"{name.upper()}_SQL"), d, key=key, rel=1e-7)


def test_segment_priority_matches_sql(spark):
    d = data_dir("odd")
    df = jobs.segment_priority(spark, d).drop("note")
    compare_with_sql(df, ref.SEGMENT_PRIORITY_SQL, d, key=["segment"], rel=1e-7)
