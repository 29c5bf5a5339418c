"""Tidying report workbooks stored as a long table of cells.

The input holds one row per stored cell: ``source_file, sheet_index,
source_sheet, row, col, kind, text`` (0-based positions).  Every layout is
rebuilt with grouping and equi-joins on the cell coordinates, so workbooks are
processed in parallel and no sheet is ever parsed on the driver.  Fill-down of
block labels is a window partitioned by (file, sheet) and ordered by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import remove_space, strip_space
from tessera.plans.migration.checks import REQUIRED_SHEETS, STALE_SHEET
from tessera.plans.migration.regions import AGE_BANDS, GENDER_LABELS, NATIONAL, SIDOS, TOTAL_AGE, fail_unless

#: Sheet names of the layouts tidied here.
NATIONAL_SHEET = "1.이동자수"
CAPITAL_SHEET = "8.수도권 인구이동 추이"
AGE_SHEET = "2.연령별 이동자수"
OD_SHEET = "6.전입출지별(이동자)"
MONTHLY_SHEET = "9.월별"

#: First data row (0-based) of each layout, and the heading row.
FIRST_ROW = {NATIONAL_SHEET: 6, CAPITAL_SHEET: 6, AGE_SHEET: 5, OD_SHEET: 4, MONTHLY_SHEET: 6}
HEADING_ROW = 2

#: Cell texts that stand for a missing value: empty, hyphen, full-width hyphen, asterisk.
NULL_MARKERS = ("", "-", "－", "*")

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_YEAR = r"(19|20)[0-9]{2}"

CELL_KEY = ["source_file", "sheet_index", "row", "col"]


def cell_number(text: Column) -> tuple[Column, Column]:
    """(status, value) of a cell's text: ``null`` marker, ``number`` or ``text``."""
    stripped = strip_space(text)
    # Commas, spaces and no-break spaces are thousands separators.
    compact = F.regexp_replace(stripped, r"[,\u0020\u00a0]", "")
    is_null = stripped.isNull() | stripped.isin(*NULL_MARKERS)
    is_num = compact.rlike(_NUMBER)
    status = F.when(is_null, F.lit("null")).when(is_num, F.lit("number")).otherwise(F.lit("text"))
    value = F.when(~is_null & is_num, compact.cast("double"))
    return status, value


def _typed(cells: DataFrame) -> DataFrame:
    """Cells with their kind, text, status, value and year."""
    status, value = cell_number(F.col("text"))
    typed = cells.select(*CELL_KEY, "source_sheet", "kind", "text", status.alias("status"), value.alias("value"))
    found = F.regexp_extract(F.col("text"), _YEAR, 0)
    truncated = F.when(F.col("value") < 0, F.ceil("value")).otherwise(F.floor("value"))
    year = F.when(F.col("kind") == "number", F.when(F.col("value").isNotNull(), truncated)).otherwise(
        F.when(found != "", found)
    )
    return typed.withColumn("year", year.cast("int"))


def clean_numeric_cells(cells: DataFrame) -> DataFrame:
    """Every cell typed as a number, a null marker or text, with value, wholeness and year."""
    return _typed(cells).select(
        *CELL_KEY,
        "status",
        "value",
        F.when(F.col("status") == "number", F.abs(F.col("value") - F.round("value")) <= F.lit(1e-6)).alias("is_whole"),
        "year",
    )


def _typed_sheet(cells: DataFrame, sheet: str) -> DataFrame:
    """Typed cells of one sheet, in every workbook."""
    return _typed(cells.where(F.col("source_sheet") == sheet))


def conform_age(raw: Column) -> Column:
    """Canonical age band of a label: unify dashes, drop spaces, ``세이상`` to ``+``, drop ``세``."""
    t = F.translate(raw, "~－–—", "----")
    t = remove_space(t)
    t = F.regexp_replace(F.regexp_replace(t, "세이상", "+"), "세", "")
    t = F.when(t == "계", F.lit(TOTAL_AGE)).otherwise(t)
    return F.when(t.isin(TOTAL_AGE, *AGE_BANDS), t)


def conform_gender(raw: Column) -> Column:
    pairs = [x for k, v in GENDER_LABELS.items() for x in (F.lit(k), F.lit(v))]
    return F.create_map(*pairs)[strip_space(raw)]


def conform_labels(cells: DataFrame) -> DataFrame:
    """Distinct raw gender and age labels of the age sheet with their canonical value."""
    labels = cells.where(
        (F.col("source_sheet") == AGE_SHEET)
        & (F.col("row") >= FIRST_ROW[AGE_SHEET])
        & (F.col("kind") == "text")
        & F.col("col").isin(0, 1)
    )
    tagged = labels.select(
        F.when(F.col("col") == 0, F.lit("gender")).otherwise(F.lit("age")).alias("field"), F.col("text").alias("raw")
    )
    counted = tagged.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("occurrences"))
    conformed = F.when(F.col("field") == "gender", conform_gender(F.col("raw"))).otherwise(conform_age(F.col("raw")))
    return counted.select(
        "field", "raw", conformed.alias("conformed"), conformed.isNotNull().alias("known"), "occurrences"
    )


def _row_labels(cells: DataFrame, sheet: str) -> DataFrame:
    """Per data row of a sheet: trimmed column-0 and column-1 texts."""
    first = FIRST_ROW[sheet]
    sub = cells.where((F.col("source_sheet") == sheet) & (F.col("row") >= first) & F.col("col").isin(0, 1))
    text = strip_space(F.col("text"))
    nonblank = F.when(text != "", text)
    return sub.groupBy("source_file", "sheet_index", "row").agg(
        F.max(F.when(F.col("col") == 0, nonblank)).alias("label0"),
        F.max(F.when(F.col("col") == 1, nonblank)).alias("label1"),
    )


def _filled(rows: DataFrame) -> DataFrame:
    """Carry the last non-blank column-0 label down each (file, sheet)."""
    w = Window.partitionBy("source_file", "sheet_index").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn("gender_raw", F.last("label0", ignorenulls=True).over(w))


def fill_down_labels(cells: DataFrame) -> DataFrame:
    """Every data row of the age and origin-destination sheets with its block (gender) label."""
    parts = [_filled(_row_labels(cells, sheet)) for sheet in (AGE_SHEET, OD_SHEET)]
    rows = parts[0].unionByName(parts[1])
    return rows.where(F.col("label1").isNotNull()).select(
        "source_file", "sheet_index", "row", "gender_raw", F.col("label1").alias("label")
    )


def _row_values(typed: DataFrame) -> DataFrame:
    """Per row: a map from column to parsed value (a row has a bounded number of cells)."""
    return typed.groupBy("source_file", "sheet_index", "row").agg(
        F.map_from_entries(F.collect_list(F.struct("col", "value"))).alias("values")
    )


def raw_rows(cells: DataFrame, sheet: str, items: int) -> DataFrame:
    """The data rows of one sheet as delivered text: ``period``, and ``item_1`` to the last item."""
    text = lambda col: F.max(F.when(F.col("col") == col, F.col("text")))
    own = cells.where((F.col("source_sheet") == sheet) & (F.col("row") >= FIRST_ROW[sheet]))
    return own.groupBy("source_file", (F.col("row") + 1).alias("source_row_number")).agg(
        text(0).alias("period"), *[text(k).alias(f"item_{k}") for k in range(1, items + 1)]
    )


def tidy_record_rows(cells: DataFrame, measures: int = 15, sheet: str = NATIONAL_SHEET) -> DataFrame:
    """A sheet of yearly rows, by default the national one: one row per (file, year, measure column)."""
    typed = _typed_sheet(cells, sheet).where(F.col("row") >= FIRST_ROW[sheet])
    label = strip_space(F.col("text"))
    key = typed.where(F.col("col") == 0).select(
        "source_file", "sheet_index", "row", F.col("year").alias("row_year"), label.alias("label0")
    )
    values = _row_values(typed)
    rows = key.join(values, ["source_file", "sheet_index", "row"])
    kept = rows.where(
        ~F.coalesce(F.col("label0").startswith("*"), F.lit(False))
        & F.col("row_year").isNotNull()
        & F.col("values")[1].isNotNull()
    )
    years = kept.groupBy("source_file", "sheet_index", "row_year").agg(F.count(F.lit(1)).alias("_n"))
    kept = kept.join(years, ["source_file", "sheet_index", "row_year"])
    kept = fail_unless(kept, F.col("_n") == 1, f"a year appears twice in sheet {sheet}")
    out = kept.select(
        "source_file", "row_year", "row", "values", F.explode(F.sequence(F.lit(1), F.lit(measures))).alias("col")
    )
    return out.select(
        "source_file",
        F.col("row_year").alias("year"),
        F.col("col").cast("int").alias("col"),
        F.col("values")[F.col("col")].alias("value"),
        (F.col("row") + 1).cast("int").alias("source_row_number"),
    )


def _data_rows_with_gender(cells: DataFrame, sheet: str) -> DataFrame:
    rows = _filled(_row_labels(cells, sheet)).where(F.col("label1").isNotNull())
    gender = conform_gender(F.col("gender_raw"))
    rows = fail_unless(rows, gender.isNotNull(), f"unknown gender label in sheet {sheet}")
    return rows.withColumn("gender", gender)


def tidy_paired_columns(cells: DataFrame) -> DataFrame:
    """The age sheet: each year heading owns a count column and the rate column to its right."""
    sheet = AGE_SHEET
    typed = _typed_sheet(cells, sheet)
    headings = typed.where((F.col("row") == HEADING_ROW) & (F.col("col") >= 2) & F.col("year").isNotNull()).select(
        "source_file", "sheet_index", F.col("col").alias("hcol"), F.col("year").alias("year")
    )
    rows = _data_rows_with_gender(cells, sheet)
    age = conform_age(F.col("label1"))
    rows = fail_unless(rows, age.isNotNull(), "unknown age label in the age sheet").withColumn("age_group", age)
    values = _row_values(typed.where(F.col("row") >= FIRST_ROW[sheet]))
    data = rows.join(values, ["source_file", "sheet_index", "row"], "left")
    # Headings of a sheet times its rows: exactly the cells of the output.
    out = data.join(headings, ["source_file", "sheet_index"])
    movers = F.col("values")[F.col("hcol")]
    rate = F.col("values")[F.col("hcol") + 1]
    return out.select(
        "source_file",
        F.col("year").cast("int").alias("year"),
        "gender",
        "age_group",
        F.round(movers).cast("long").alias("movers"),
        rate.alias("mobility_rate"),
    )


def tidy_matrix(cells: DataFrame) -> DataFrame:
    """The origin-destination sheet melted to one row per (file, gender, destination, origin)."""
    sheet = OD_SHEET
    known = (NATIONAL, *SIDOS)
    typed = _typed_sheet(cells, sheet)
    origin = strip_space(F.col("text"))
    origins = typed.where((F.col("row") == HEADING_ROW) & (F.col("col") >= 2) & origin.isin(*known)).select(
        "source_file", "sheet_index", F.col("col").alias("ocol"), origin.alias("origin")
    )
    rows = _data_rows_with_gender(cells, sheet).where(F.col("label1").isin(*known))
    values = _row_values(typed.where(F.col("row") >= FIRST_ROW[sheet]))
    data = rows.join(values, ["source_file", "sheet_index", "row"], "left")
    out = data.join(origins, ["source_file", "sheet_index"])
    dest = F.col("label1")
    return out.select(
        "source_file",
        "gender",
        dest.alias("destination"),
        "origin",
        F.round(F.col("values")[F.col("ocol")]).cast("long").alias("movers"),
        ((dest == F.col("origin")) & (dest != NATIONAL)).alias("is_intra"),
    )


def tidy_period_rows(cells: DataFrame) -> DataFrame:
    """The monthly sheet: annual rows set the year, month rows inherit it."""
    sheet = MONTHLY_SHEET
    typed = _typed_sheet(cells, sheet).where(F.col("row") >= FIRST_ROW[sheet])
    label = strip_space(F.col("text"))
    labels = typed.where((F.col("col") == 0) & (label != "")).select(
        "source_file", "sheet_index", "row", label.alias("label")
    )
    labels = labels.where(~F.col("label").startswith("*"))
    found = F.regexp_extract("label", _YEAR, 0)
    year = F.when(found != "", found.cast("int"))
    month_text = F.regexp_extract("label", r"([0-9]{1,2})월", 1)
    annual = F.col("label").contains("년") & ~F.col("label").contains("월")
    monthly = ~annual & (month_text != "")
    sets = annual | (monthly & year.isNotNull() & F.col("label").contains("."))
    marked = labels.select(
        "source_file",
        "sheet_index",
        "row",
        annual.alias("annual"),
        monthly.alias("monthly"),
        F.when(monthly, month_text.cast("int")).alias("month"),
        F.when(sets, F.struct(year.alias("y"))).alias("_set"),
    ).where(F.col("annual") | F.col("monthly"))
    w = Window.partitionBy("source_file", "sheet_index").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    current = marked.withColumn("year", F.last("_set", ignorenulls=True).over(w)["y"]).where(F.col("year").isNotNull())
    values = _row_values(typed)
    joined = current.join(values, ["source_file", "sheet_index", "row"], "left")
    v = F.col("values")
    return joined.select(
        "source_file",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.when(F.col("annual"), F.lit("annual")).otherwise(F.lit("monthly")).alias("period_type"),
        F.round(v[1]).cast("long").alias("movers_total"),
        F.round(v[2]).cast("long").alias("intra_sido_movers"),
        F.round(v[3]).cast("long").alias("inter_sido_movers"),
    )


def source_contract(cells: DataFrame) -> DataFrame:
    """Per workbook: required sheets missing, extra sheets, stale sheet present."""
    sheets = cells.groupBy("source_file").agg(F.collect_set("source_sheet").alias("_sheets"))
    required = F.array(*[F.lit(s) for s in REQUIRED_SHEETS])
    known = F.array(*[F.lit(s) for s in (*REQUIRED_SHEETS, STALE_SHEET)])
    missing = F.array_sort(F.array_except(required, F.col("_sheets")))
    return sheets.select(
        "source_file",
        F.size("_sheets").cast("int").alias("sheet_count"),
        missing.alias("missing_sheets"),
        F.array_sort(F.array_except(F.col("_sheets"), known)).alias("extra_sheets"),
        F.array_contains(F.col("_sheets"), STALE_SHEET).alias("stale_present"),
        (F.size(missing) == 0).alias("passed"),
    )
