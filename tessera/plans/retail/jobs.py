"""Retail jobs: each reads the landed tables of a folder and returns a DataFrame.

These are the entry points a scheduler (or a notebook) calls with a session
and the folder holding ``invoice_lines.parquet`` and its companions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.retail import baskets, customers, profiling, reactivation, repurchase, returns, revenue, statistics
from tessera.plans.retail.lines import normalize_lines
from tessera.sources import landing
from tessera.sources.tables import read_table


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised invoice lines of ``folder``."""
    return normalize_lines(landed_lines(spark, folder))


# Customers -----------------------------------------------------------------


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_summary(lines(spark, folder))


def quintile_score(spark: SparkSession, folder: str) -> DataFrame:
    return customers.quintile_scores(lines(spark, folder))


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.rfm_segments(lines(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.segment_summary(customers.rfm_segments(lines(spark, folder)))


def segment_priority(spark: SparkSession, folder: str) -> DataFrame:
    summary = customers.segment_summary(customers.rfm_segments(lines(spark, folder)))
    return customers.segment_priority(summary)


def action_summary(spark: SparkSession, folder: str) -> DataFrame:
    return customers.action_summary(customers.rfm_segments(lines(spark, folder)))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(lines(spark, folder))


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_matrix(customers.cohort_retention(lines(spark, folder)))


def segment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return customers.segment_transitions(lines(spark, folder))


def repurchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase.repurchase_scores(lines(spark, folder))


def reactivation_list(spark: SparkSession, folder: str) -> DataFrame:
    return reactivation.reactivation_list(lines(spark, folder))


# Returns and baskets -----------------------------------------------------------


def return_matching(spark: SparkSession, folder: str) -> DataFrame:
    return returns.return_matching(landed_lines(spark, folder))


def refund_rates(spark: SparkSession, folder: str) -> DataFrame:
    return returns.refund_rates(landed_lines(spark, folder))


def basket_rules(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.basket_rules(lines(spark, folder))


# Preparation and profiling ---------------------------------------------------


def normalize_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.normalized_transactions(lines(spark, folder))


def purpose_splits(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.purpose_splits(lines(spark, folder))


def drop_duplicate_extras(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.drop_duplicate_extras(lines(spark, folder))


def flag_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.flag_mismatches(lines(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(landed_lines(spark, folder))


def time_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.time_coverage(landed_lines(spark, folder))


def key_presence(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.key_presence(landed_lines(spark, folder))


def sign_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.sign_profile(landed_lines(spark, folder))


def flag_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.flag_crosstab(landed_lines(spark, folder))


def duplicate_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.duplicate_profile(landed_lines(spark, folder))


def amount_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.amount_reconciliation(landed_lines(spark, folder))


def distribution_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.distribution_summary(lines(spark, folder))


def population_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.population_funnel(lines(spark, folder))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """The population checks; raises when one of them fails."""
    return profiling.enforce_gate(profiling.quality_gate_checks(lines(spark, folder)))


# Revenue ---------------------------------------------------------------------


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.monthly_sales(lines(spark, folder))


def invoice_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.invoice_rollup(lines(spark, folder))


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.country_summary(lines(spark, folder))


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.product_summary(lines(spark, folder))


def yoy_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.yoy_pairs(revenue.monthly_sales(lines(spark, folder)))


def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.revenue_bridge(lines(spark, folder))


def peak_month(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.peak_month(revenue.monthly_sales(lines(spark, folder)))


def retail_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.retail_kpis(lines(spark, folder))


def returns_overview(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.returns_overview(lines(spark, folder))


def cancellation_rates(spark: SparkSession, folder: str) -> DataFrame:
    return revenue.cancellation_rates(lines(spark, folder))


# Concentration and hypothesis tests ------------------------------------------


def gini(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.gini(lines(spark, folder))


def top_share(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.top_share(lines(spark, folder))


def herfindahl(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.herfindahl(lines(spark, folder))


def trim_top_fraction(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.trim_top_fraction(lines(spark, folder))


def lorenz_curve(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.lorenz_curve(lines(spark, folder))


def log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.log_histogram(lines(spark, folder))


def bootstrap_ci(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.bootstrap_ci(lines(spark, folder))


def concentration_report(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.concentration_report(lines(spark, folder))


def return_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.return_concentration(lines(spark, folder))


def wilcoxon_signed_rank(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.wilcoxon_signed_rank(lines(spark, folder))


def mann_whitney(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.mann_whitney(lines(spark, folder))


def kruskal_wallis(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.kruskal_wallis(lines(spark, folder))


def chi_square(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.chi_square(lines(spark, folder))


def retail_hypotheses(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.retail_hypotheses(lines(spark, folder))


def sensitivity_table(spark: SparkSession, folder: str) -> DataFrame:
    return statistics.sensitivity_table(lines(spark, folder))


# Delivery, loads and their audit ----------------------------------------------------


def source_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return landing.source_fingerprint(read_table(spark, folder, "source_manifest"), read_table(spark, folder, "source_blobs"))


def latest_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landing.latest_load_audit(
        read_table(spark, folder, "load_audit"), landed_lines(spark, folder), read_table(spark, folder, "source_blobs")
    )


def row_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return landing.row_count_reconciliation(landed_lines(spark, folder), read_table(spark, folder, "load_audit"))


def retail_load_and_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Land the extracts in a fresh target and check them; raises when a file fails."""
    return landing.load_and_validate(
        read_table(spark, folder, "source_manifest"),
        read_table(spark, folder, "source_blobs"),
        landed_lines(spark, folder),
        read_table(spark, folder, "load_audit"),
        landing.new_target(spark),
    )


def audited_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every extract file of ``folder`` into a fresh target in the checkpoint folder."""
    target = landing.new_target(spark)
    return landing.audited_load(landed_lines(spark, folder), read_table(spark, folder, "source_blobs"), target)
