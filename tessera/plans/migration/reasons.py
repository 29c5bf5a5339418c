"""Why people move: the reason sheet of report workbooks, and net flows by reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import strip_space
from tessera.plans.migration.regions import NATIONAL, SIDOS, is_region
from tessera.plans.migration.tidy import HEADING_ROW, cell_number

REASON_SHEET = "10. 시도 및 전입사유별"
FIRST_REASON_ROW = 3
LAST_REGION_COLUMN = 20

#: Flow labels of the sheet without white space.
FLOWS = {
    "전입자(시도내+시도간)": "in_all",
    "전출자(시도내+시도간)": "out_all",
    "전입자(시도간)": "in_inter_sido",
    "전출자(시도간)": "out_inter_sido",
    "순이동": "net",
}
#: Reason labels of the sheet.
REASONS = {
    "계": "total",
    "직업": "job",
    "가족": "family",
    "주택": "housing",
    "교육": "education",
    "주거환경": "residential_environment",
    "자연환경": "natural_environment",
    "기타": "other",
}


def _named(labels: dict[str, str]):
    pairs = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])
    return lambda text: F.try_element_at(pairs, text)


def tidy_reasons(cells: DataFrame) -> DataFrame:
    """The reason sheet of every workbook as one row per file, flow, reason and region.

    A flow label holds until the next one.  Rows before any, or without a known reason, are
    skipped; a missing cell or one without a number gives a null value.  Files that are
    unreadable or lack the sheet have no rows.
    """
    sheet = cells.where(F.col("source_sheet") == REASON_SHEET)
    heading = strip_space(F.col("text"))
    regions = (
        sheet.where((F.col("row") == HEADING_ROW) & F.col("col").between(2, LAST_REGION_COLUMN) & heading.isin(NATIONAL, *SIDOS))
        .groupBy("source_file")
        .agg(F.collect_list(F.struct("col", heading.alias("sido"))).alias("regions"))
    )
    at = lambda column: F.max(F.when(F.col("col") == column, F.col("text")))
    number = F.struct("col", F.round(cell_number(F.col("text"))[1]).cast("long").alias("value"))
    rows = sheet.where(F.col("row") >= FIRST_REASON_ROW).groupBy("source_file", "row").agg(
        _named(FLOWS)(F.regexp_replace(at(0), r"(?U)\s", "")).alias("begins"),
        _named(REASONS)(strip_space(at(1))).alias("reason"),
        F.map_from_entries(F.collect_list(F.when(F.col("col") >= 2, number))).alias("values"),
    )
    # A window over the few rows of one sheet.
    above = Window.partitionBy("source_file").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    flows = rows.withColumn("flow", F.last("begins", ignorenulls=True).over(above)).where("flow IS NOT NULL AND reason IS NOT NULL")
    return flows.join(regions, "source_file").select("*", F.explode("regions").alias("r")).select(
        "source_file", "flow", "reason", F.col("r.sido").alias("sido"), F.try_element_at("values", F.col("r.col")).alias("value"), (F.col("row") + 1).cast("int").alias("source_row_number")
    )


def reason_pivot(reason_flows: DataFrame, year: int | None = None) -> DataFrame:
    """Net flow of every region by the seven reasons of move, without totals, in one year.

    The default is the latest year of the table.  Repeated rows count once.
    """
    net = reason_flows.where((F.col("flow") == "net") & is_region(F.col("sido")))
    year = year or net.agg(F.max("year")).first()[0]
    reasons = [r for r in REASONS.values() if r != "total"]
    return net.where(F.col("year") == F.lit(year)).groupBy("year", "sido").pivot("reason", reasons).agg(F.max("value").cast("long"))
