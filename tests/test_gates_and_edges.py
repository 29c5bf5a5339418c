"""Gates, negative inputs, missing codes and sheets, on hand-made rows."""

from __future__ import annotations

import io
import zipfile

import pytest
from pyspark.sql import functions as F
from tables import data_dir
from tessera.plans import runs
from tessera.plans.migration import jobs as migration
from tessera.plans.migration import tidy
from tessera.plans.retail import profiling, statistics
from tessera.plans.retail.lines import row_digest
from tessera.sources.workbooks import workbook_table_cells

CELLS = "source_file string, sheet_index int, source_sheet string, row int, col int, kind string, text string"


def test_returns_without_a_stock_code_are_no_product(spark):
    rows = [("1", None, -90.0), ("1", "A", -10.0), ("2", "B", -10.0)]  # equal but for the line without a code
    found = statistics.return_concentration(spark.createDataFrame(rows, "customer_id string, stock_code string, amount double"))
    assert {r[0]: r[1] for r in found.collect()}["product_gini"] == pytest.approx(0.0)


def test_a_cell_of_only_a_comma_is_text(spark):
    rows = [("f", 0, "s", k, 0, "text", text) for k, text in enumerate([",", "-", "1,234", " "])]
    found = tidy.clean_numeric_cells(spark.createDataFrame(rows, CELLS)).orderBy("row").collect()
    assert [r["status"] for r in found] == ["text", "null", "number", "null"]


def test_a_failing_check_stops_the_gate(spark):
    checks = spark.createDataFrame([("good", True), ("bad", False), ("unknown", None)], "check_name string, passed boolean")
    with pytest.raises(profiling.GateFailed, match="bad, unknown"):
        profiling.enforce_gate(checks)


def test_failed_reconciliation_publishes_nothing(spark, tmp_path):
    found = runs.migration_analysis_run(spark, data_dir("sf0.001"), f"{tmp_path}/out").collect()
    assert any(not r["passed"] for r in found)
    assert all(r["published_to"] is None for r in found) and not (tmp_path / "out").exists()


def test_a_workbook_without_one_sheet_keeps_the_others(spark, tmp_path):
    cells = spark.read.parquet(f"{data_dir('sf0.001')}/report_cells.parquet")
    name = cells.agg({"source_file": "min"}).first()[0]
    cells.where(f"NOT (source_file = '{name}' AND source_sheet LIKE '9.%')").write.parquet(f"{tmp_path}/report_cells.parquet")
    found = {r["table"]: r["path"] for r in runs.migration_tidy_run(spark, str(tmp_path), f"{tmp_path}/tidy").collect()}
    assert spark.read.parquet(found["national_movers_yearly"]).where(f"source_file = '{name}'").count() > 0
    assert spark.read.parquet(found["monthly_movers"]).where(f"source_file = '{name}'").count() == 0
    assert name in [r["source_file"] for r in spark.read.parquet(found["missing_sheets"]).collect()]


def test_period_sheets_are_joined_as_text_and_typed_strictly(spark, tmp_path):
    # Invented rows of both sheets; the first yearly count has thousands separators, one rate is a word.
    year, month = tidy.NATIONAL_SHEET, tidy.MONTHLY_SHEET
    rows = [
        ("f", 0, year, 6, 0, "text", "1995"), ("f", 0, year, 6, 1, "text", "1,234"), ("f", 0, year, 6, 2, "number", "50"),
        ("f", 1, month, 6, 0, "text", "1"), ("f", 1, month, 6, 1, "number", "7.5"), ("f", 1, month, 6, 4, "text", "none"),
        ("f", 1, month, 2, 0, "text", "heading"),
    ]
    spark.createDataFrame(rows, CELLS).write.parquet(f"{tmp_path}/report_cells.parquet")
    joined = {r["source_sheet"]: r for r in migration.union_sources(spark, str(tmp_path)).collect()}
    assert (joined[year]["period"], joined[year]["item_1"], joined[year]["item_2"]) == ("1995", "1,234", "50")
    assert (joined[month]["item_1"], joined[month]["item_4"], joined[month]["item_15"]) == ("7.5", "none", None)
    typed = migration.typed_landing(spark, str(tmp_path))
    assert {(r["source_sheet"], r["period"], r["item_1"], r["item_2"]) for r in typed.collect()} == {(year, "1995", None, 50), (month, "1", None, None)}
    bad = typed.select("source_sheet", "source_row_number", F.explode("problems").alias("p")).select("source_sheet", "source_row_number", "p.*")
    assert {tuple(r) for r in bad.collect()} == {
        (year, 7, "item_1", "1,234", "not a number"),
        (month, 7, "item_1", "7.5", "fractional integer"),
        (month, 7, "item_4", "none", "not a decimal(12,4)"),
    }


def test_nine_tables_are_exported_whole(spark, tmp_path):
    found = {r["table"]: r for r in runs.export_tables(spark, data_dir("sf0.001"), f"{tmp_path}/out").collect()}
    assert sorted(found) == [
        "capital_yearly_net", "flow_kpis", "inter_region_edges", "mobility_series", "quality_checks",
        "region_age_profile", "region_priority", "top_routes", "typology_summary",
    ]
    assert found["top_routes"]["rows"] == 10
    assert found["quality_checks"]["rows"] == runs.migration_reconcile_run(spark, data_dir("sf0.001")).count()


def test_a_broken_workbook_is_named_and_the_others_are_read(spark):
    # An invented workbook of one sheet with one number, and a file that was cut off.
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    link = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {main} {link}><sheets><sheet name="S" sheetId="1" r:id="a"/></sheets></workbook>')
        relation = '<Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{relation}</Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet {main}><sheetData><row r="2"><c r="B2"><v>7</v></c></row></sheetData></worksheet>')
    files = [("good.xlsx", data.getvalue()), ("cut.xlsx", data.getvalue()[:100]), ("text.xlsx", b"no workbook")]
    found = {r["source_file"]: r for r in workbook_table_cells(spark.createDataFrame(files, "source_file string, content binary")).collect()}
    assert tuple(found["good.xlsx"])[1:] == (0, "S", 1, 1, "number", "7")
    assert found["cut.xlsx"]["kind"] == found["text.xlsx"]["kind"] == "unreadable"


def test_row_digests_meet_for_equal_rows_only(spark):
    rows = [("ab", "c"), ("a", "bc"), ("ab", None), (None, "ab"), ("-", None), (None, None), ("", None), ("", ""), ("1:a", "b"), ("a", "1:b")]
    found = spark.createDataFrame(rows * 2, "a string, b string").select(row_digest(["a", "b"]).alias("d"), F.struct("a", "b").alias("row"))
    assert found.distinct().count() == found.select("d").distinct().count() == len(rows)
    assert {len(r["d"]) for r in found.collect()} == {16}
