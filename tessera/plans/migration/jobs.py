"""Migration jobs: each reads the tidy tables of a folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.migration import briefs, checks, flows, reasons, regions, series, tidy
from tessera.sources import sheets
from tessera.sources.tables import read_table
from tessera.sources.workbooks import workbook_table_cells


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# Regional profiles -------------------------------------------------------------


def region_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    return flows.region_age_profile(_t(spark, folder, "sido_age_net"))


def region_typology(spark: SparkSession, folder: str) -> DataFrame:
    return flows.region_typology(_t(spark, folder, "sido_age_net"))


def typology_summary(spark: SparkSession, folder: str) -> DataFrame:
    return flows.typology_summary(flows.region_typology(_t(spark, folder, "sido_age_net")))


def region_priority(spark: SparkSession, folder: str) -> DataFrame:
    return flows.region_priority(flows.region_typology(_t(spark, folder, "sido_age_net")))


def inflow_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return flows.inflow_concentration(flows.region_typology(_t(spark, folder, "sido_age_net")))


def definition_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    profile = flows.region_age_profile(_t(spark, folder, "sido_age_net")).where(F.col("gender") == "all")
    return flows.definition_sensitivity(profile)


def spearman(spark: SparkSession, folder: str) -> DataFrame:
    return flows.spearman_total_vs_youth(flows.region_typology(_t(spark, folder, "sido_age_net")))


def conform_region_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return regions.conform_region_dimension(_t(spark, folder, "region_dim"))


def validated_region_join(spark: SparkSession, folder: str) -> DataFrame:
    measures = flows.region_typology(_t(spark, folder, "sido_age_net"))
    return regions.validated_region_join(_t(spark, folder, "region_dim"), measures)


def youth_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return flows.youth_cohorts(_t(spark, folder, "sido_age_net"))


def region_briefs(spark: SparkSession, folder: str) -> DataFrame:
    return briefs.region_briefs(_t(spark, folder, "sido_age_net"), _t(spark, folder, "reason_flows"), _t(spark, folder, "od_movers"))


# Flows ---------------------------------------------------------------------------


def inter_region_edges(spark: SparkSession, folder: str) -> DataFrame:
    return flows.inter_region_edges(_t(spark, folder, "od_movers"))


def flow_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return flows.flow_blocks(flows.inter_region_edges(_t(spark, folder, "od_movers")))


def top_routes(spark: SparkSession, folder: str) -> DataFrame:
    return flows.top_routes(flows.inter_region_edges(_t(spark, folder, "od_movers")))


def mobility_series(spark: SparkSession, folder: str) -> DataFrame:
    return flows.mobility_series(_t(spark, folder, "age_movers_yearly"))


def flow_hypotheses(spark: SparkSession, folder: str) -> DataFrame:
    return flows.flow_hypotheses(_t(spark, folder, "age_movers_yearly"), _t(spark, folder, "sido_age_net"))


def flow_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return flows.flow_kpis(
        _t(spark, folder, "age_movers_yearly"), _t(spark, folder, "sido_age_net"), _t(spark, folder, "od_movers")
    )


# Checks --------------------------------------------------------------------------


def additivity_checks(spark: SparkSession, folder: str) -> DataFrame:
    return checks.additivity_checks(_t(spark, folder, "sido_age_net"))


def cross_table_checks(spark: SparkSession, folder: str) -> DataFrame:
    return checks.cross_table_checks(_t(spark, folder, "od_movers"), _t(spark, folder, "age_movers_yearly"))


def od_checks(spark: SparkSession, folder: str) -> DataFrame:
    return checks.od_checks(_t(spark, folder, "od_movers"))


def expectation_checks(spark: SparkSession, folder: str) -> DataFrame:
    return checks.expectation_checks(
        _t(spark, folder, "sido_age_net"), _t(spark, folder, "age_movers_yearly"), _t(spark, folder, "report_cells")
    )


# Tidying report cells -------------------------------------------------------------


def clean_numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    return tidy.clean_numeric_cells(_t(spark, folder, "report_cells"))


def conform_labels(spark: SparkSession, folder: str) -> DataFrame:
    return tidy.conform_labels(_t(spark, folder, "report_cells"))


def fill_down_labels(spark: SparkSession, folder: str) -> DataFrame:
    return tidy.fill_down_labels(_t(spark, folder, "report_cells"))


def tidy_record_rows(spark: SparkSession, folder: str) -> DataFrame:
    return tidy.tidy_record_rows(_t(spark, folder, "report_cells"))


def tidy_paired_columns(spark: SparkSession, folder: str) -> DataFrame:
    return tidy.tidy_paired_columns(_t(spark, folder, "report_cells"))


def tidy_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return tidy.tidy_matrix(_t(spark, folder, "report_cells"))


def tidy_period_rows(spark: SparkSession, folder: str) -> DataFrame:
    return tidy.tidy_period_rows(_t(spark, folder, "report_cells"))


def source_contract(spark: SparkSession, folder: str) -> DataFrame:
    return tidy.source_contract(_t(spark, folder, "report_cells"))


def workbook_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of every delivered report workbook, with file, sheet and row; broken files are named."""
    return workbook_table_cells(read_table(spark, folder, "report_workbooks"))


def reason_workbook_tidy(spark: SparkSession, folder: str) -> DataFrame:
    """The reason-of-move sheet of every delivered workbook, one row per flow, reason and region."""
    return reasons.tidy_reasons(workbook_ingest(spark, folder))


def published_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.published_series(_t(spark, folder, "report_workbooks"))


def reason_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return reasons.reason_pivot(_t(spark, folder, "reason_flows"))


def capital_yearly(spark: SparkSession, folder: str) -> DataFrame:
    return flows.capital_yearly(_t(spark, folder, "od_movers"))


#: Sheets of periods: how many items each has, and how many of them count persons; the others are rates.
PERIOD_SHEETS = {tidy.NATIONAL_SHEET: (15, 6), tidy.MONTHLY_SHEET: (9, 3)}


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly and the monthly sheet of every workbook in one table, as delivered text."""
    cells = _t(spark, folder, "report_cells")
    frames = {sheet: tidy.raw_rows(cells, sheet, items) for sheet, (items, _) in PERIOD_SHEETS.items()}
    return sheets.union_sources(frames, required=("source_file", "source_row_number", "period", "item_1"))


def typed_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly and monthly sheets with typed values; ``problems`` lists those that are no such number."""
    cells = _t(spark, folder, "report_cells")
    typed = {}
    for sheet, (items, counts) in PERIOD_SHEETS.items():
        types = {"period": "string"} | {f"item_{k}": "bigint" if k <= counts else "decimal(12,4)" for k in range(1, items + 1)}
        typed[sheet] = sheets.typed_landing(tidy.raw_rows(cells, sheet, items), types)[0]
    return sheets.union_sources(typed, required=("source_file", "source_row_number", "period", "problems"))
