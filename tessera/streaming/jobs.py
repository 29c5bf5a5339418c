"""Streaming jobs over the landed invoice lines of a folder.

Each run uses fresh output and progress folders inside the session's
checkpoint folder and processes every file available now, then returns the
resulting table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import checkpoint_dir
from tessera.sources.tables import table_path
from tessera.streaming import ingest, monthly_sales


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    root = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    return f"{root}/table", f"{root}/progress"


def incremental_invoice_ingest(spark: SparkSession, folder: str) -> DataFrame:
    target, progress = _run_dirs(spark, "ingest")
    return ingest.ingest(spark, table_path(folder, "invoice_lines"), target, progress)


def streaming_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    target, progress = _run_dirs(spark, "monthly-sales")
    return monthly_sales.streaming_monthly_sales(spark, table_path(folder, "invoice_lines"), target, progress)
