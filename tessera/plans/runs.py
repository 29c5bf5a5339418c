"""End-to-end runs: each reads a folder, checks, computes and publishes.

Every run puts its checks first and stops before publishing when a gate
fails.  Outputs go to a fresh folder (by default inside the session's
checkpoint folder, which is shared storage on a cluster); each run returns a
small DataFrame describing what it produced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ranking import attach_row
from tessera.plans import reports
from tessera.plans.migration import checks, flows, tidy
from tessera.plans.retail import customers, profiling, revenue, statistics
from tessera.plans.retail.lines import normalize_lines
from tessera.session import checkpoint_dir, freeze
from tessera.sources.tables import read_table

#: KPI cards of the public summary, per domain.
RETAIL_CARDS = ("gross_sales", "orders", "aov", "identified_customers")
MIGRATION_CARDS = ("total_movers", "youth_share", "inter_region_movers", "capital_net")

#: Top routes shown in the public summary.
PUBLIC_ROUTES = 6


def output_folder(spark: SparkSession, name: str, base: str | None = None) -> str:
    root = base or checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


# Retail ------------------------------------------------------------------------------


def retail_parts(lines: DataFrame) -> dict[str, DataFrame]:
    """The retail result tables a summary publishes; RFM scores and scenario totals are materialised once."""
    rfm = freeze(customers.rfm_segments(lines))
    totals = statistics.scenario_totals(lines)
    return {
        "kpis": revenue.retail_kpis(lines),
        "populations": profiling.population_funnel_of_totals(totals),
        "returns": statistics.return_concentration(lines),
        "concentration": statistics.customer_concentration(lines),
        "hypotheses": statistics.retail_hypotheses(lines),
        "sensitivity": statistics.sensitivity_table(lines, totals=totals),
        "segments": customers.segment_summary(rfm),
        "actions": customers.action_summary(rfm),
    }


def retail_documents(lines: DataFrame, parts: dict[str, DataFrame] | None = None) -> DataFrame:
    """The retail summary document: KPIs, populations, returns, concentration, tests, scenarios, segments."""
    return reports.document(parts or retail_parts(lines), "retail")


def retail_analysis_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Gate the populations, then publish the retail summary document as JSON."""
    lines = normalize_lines(read_table(spark, folder, "invoice_lines"))
    profiling.enforce_gate(profiling.quality_gate_checks(lines))
    doc = retail_documents(lines)
    path = out or output_folder(spark, "retail-summary")
    reports.write_documents(doc, path)
    return spark.read.text(path).select(F.lit("retail").alias("document"), F.lit(path).alias("path"), F.length("value").alias("bytes"))


# Migration -------------------------------------------------------------------------


def migration_result_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The migration result tables that the summary documents show."""
    san = read_table(spark, folder, "sido_age_net")
    od = read_table(spark, folder, "od_movers")
    age = read_table(spark, folder, "age_movers_yearly")
    typ = flows.region_typology(san)
    edges = flows.inter_region_edges(od)
    return {
        "region_age_profile": flows.region_age_profile(san),
        "region_typology": typ,
        "typology_summary": flows.typology_summary(typ),
        "region_priority": flows.region_priority(typ),
        "flow_blocks": flows.flow_blocks(edges),
        "top_routes": flows.top_routes(edges),
        "mobility_series": flows.mobility_series(age),
        "flow_hypotheses": flows.flow_hypotheses(age, san),
        "flow_kpis": flows.flow_kpis(age, san, od),
    }


def published_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """The nine tables published as files: six results, and the yearly capital net, the edges and the checks."""
    tables = tables or migration_result_tables(spark, folder)
    shown = ("region_age_profile", "typology_summary", "region_priority", "top_routes", "mobility_series", "flow_kpis")
    return {name: tables[name] for name in shown} | {
        "capital_yearly_net": flows.capital_yearly_net(read_table(spark, folder, "sido_age_net")),
        "inter_region_edges": flows.inter_region_edges(read_table(spark, folder, "od_movers")),
        "quality_checks": migration_reconcile_run(spark, folder).drop("publishable"),
    }


def export_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the nine published migration tables as CSV with a header row."""
    return reports.export_tables(published_tables(spark, folder), out or output_folder(spark, "migration-tables"))


def migration_documents(spark: SparkSession, folder: str, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    tables = tables or migration_result_tables(spark, folder)
    parts = {k: tables[k] for k in ("flow_kpis", "flow_hypotheses", "typology_summary", "region_priority", "flow_blocks", "top_routes")}
    parts["inflow_concentration"] = flows.inflow_concentration(tables["region_typology"])
    return reports.document(parts, "migration")


def public_document(
    spark: SparkSession,
    folder: str,
    retail: dict[str, DataFrame] | None = None,
    tables: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """The public subset: four cards per domain, segments, region profile, typology, six top routes."""
    if retail is None:
        lines = normalize_lines(read_table(spark, folder, "invoice_lines"))
        rfm = customers.rfm_segments(lines)
        retail = {"kpis": revenue.retail_kpis(lines), "segments": customers.segment_summary(rfm)}
    tables = tables or migration_result_tables(spark, folder)
    retail_cards = retail["kpis"].where(F.col("kpi").isin(*RETAIL_CARDS))
    migration_cards = tables["flow_kpis"].where(F.col("kpi").isin(*MIGRATION_CARDS)).drop("definition")
    segments = retail["segments"].select(
        "segment", "action", "customers", "revenue", "customer_share", "revenue_share", "order_rank"
    )
    profile = tables["region_age_profile"].where(F.col("gender") == "all").drop("gender")
    routes = tables["top_routes"].where(F.col("rank") <= PUBLIC_ROUTES)
    parts = {
        "retail_cards": retail_cards,
        "migration_cards": migration_cards,
        "segments": segments,
        "region_profile": profile,
        "typology": tables["typology_summary"],
        "top_routes": routes,
    }
    return reports.document(parts, "public")


def summary_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The retail, migration and public summary documents as ``(document, json)`` rows.

    Each result table is built once and shared by the documents that show it.
    """
    lines = normalize_lines(read_table(spark, folder, "invoice_lines"))
    retail = retail_parts(lines)
    tables = migration_result_tables(spark, folder)
    return (
        retail_documents(lines, retail)
        .unionByName(migration_documents(spark, folder, tables))
        .unionByName(public_document(spark, folder, retail, tables))
    )


def migration_tidy_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Tidy every sheet that the workbooks hold into Parquet tables.

    A workbook without a required sheet still gives its other sheets; the table
    ``missing_sheets`` names such workbooks and what they lack.
    """
    cells = read_table(spark, folder, "report_cells")
    tables = {
        "national_movers_yearly": tidy.tidy_record_rows(cells),
        "age_movers_yearly": tidy.tidy_paired_columns(cells),
        "od_movers": tidy.tidy_matrix(cells),
        "monthly_movers": tidy.tidy_period_rows(cells),
        "missing_sheets": tidy.source_contract(cells).where(~F.col("passed")).select("source_file", "missing_sheets"),
    }
    root = out or output_folder(spark, "tidy")
    rows = []
    for name, df in tables.items():
        path = f"{root}/{name}"
        df.write.mode("errorifexists").parquet(path)
        rows.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), F.lit(path).alias("path"), "rows"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


def migration_reconcile_run(spark: SparkSession, folder: str) -> DataFrame:
    """All reconciliation checks, with whether publication may go ahead (every check passed)."""
    checked = checks.reconcile(
        read_table(spark, folder, "sido_age_net"),
        read_table(spark, folder, "od_movers"),
        read_table(spark, folder, "age_movers_yearly"),
        read_table(spark, folder, "report_cells"),
    )
    gate = checked.agg(F.coalesce(F.bool_and("passed"), F.lit(False)).alias("publishable"))
    return attach_row(checked, gate)


def migration_analysis_run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Reconcile the tables; if every check passes, export the result tables and the summary.

    Returns the checks with ``published_to``, the output folder, which is null when a
    check failed and nothing was written.
    """
    checked = freeze(migration_reconcile_run(spark, folder))
    if checked.isEmpty() or not checked.where("NOT publishable").isEmpty():
        return checked.withColumn("published_to", F.lit(None).cast("string"))
    root = out or output_folder(spark, "migration-analysis")
    tables = migration_result_tables(spark, folder)
    reports.export_tables(published_tables(spark, folder, tables), f"{root}/tables")
    reports.write_documents(migration_documents(spark, folder, tables), f"{root}/summary")
    return checked.withColumn("published_to", F.lit(root))
