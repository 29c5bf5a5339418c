"""Reading the landed tables of one folder.

Every table is one Parquet dataset named ``<folder>/<table>.parquet``.  Reads
are lazy: column pruning and filters written later in a job reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RETAIL_TABLES = ("invoice_lines", "load_audit", "source_blobs", "source_manifest")
MIGRATION_TABLES = (
    "report_cells",
    "region_dim",
    "sido_age_net",
    "od_movers",
    "age_movers_yearly",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))
