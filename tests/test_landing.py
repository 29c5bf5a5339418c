"""Delivery checks against reference SQL, and the behaviour of audited loads."""

from __future__ import annotations

import tempfile

import pytest

from tables import compare_with_sql, data_dir
from tessera.plans.retail import jobs
from tessera.sources import sql as ref

CASES = [
    ("source_fingerprint", ["source_file"]),
    ("latest_load_audit", ["source_file_name"]),
    ("row_count_reconciliation", ["level", "source_file", "source_sheet"]),
    ("retail_load_and_validate", ["source_file"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_delivery_check_matches_sql(spark, folder, name, key):
    d = data_dir(folder)
    compare_with_sql(getattr(jobs, name)(spark, d), getattr(ref, f"{name.upper()}_SQL"), d, key=key)


def _lines_and_blobs(spark):
    # Two small invented extract files; the blob bytes are made up for the test.
    rows = [
        ("a.xlsx", "Year 2020-2021", 2, "1"),
        ("a.xlsx", "Year 2020-2021", 3, "2"),
        ("a.xlsx", "Year 2021-2022", 2, "3"),
        ("b.xlsx", "Year 2020-2021", 2, "4"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, source_sheet string, source_row_number int, invoice string")
    blobs = spark.createDataFrame([("a.xlsx", bytearray(b"aaa")), ("b.xlsx", bytearray(b"bb"))], "source_file string, content binary")
    return lines, blobs


def test_population_views(spark):
    from tessera.plans.retail.lines import normalize_lines, register_views

    lines = normalize_lines(spark.read.parquet(f"{data_dir('sf0.001')}/invoice_lines.parquet"))
    names = register_views(lines, prefix="t_")
    assert names == ["t_lines", "t_sales_analysis", "t_customer_analysis", "t_returns"]
    n_sales = spark.sql("SELECT count(*) AS n FROM t_sales_analysis").collect()[0]["n"]
    assert n_sales == lines.where("quantity > 0").where("price > 0").where("NOT is_flagged").where(
        "invoice IS NOT NULL AND stock_code IS NOT NULL AND invoice_date IS NOT NULL"
    ).count()
