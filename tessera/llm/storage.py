"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.session import checkpoint_dir


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: several later steps read the same rows, and a lost
    executor costs a re-read, not a recomputation.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Settings for batches of texts between Spark and Python workers.  Spark's default counts rows only.
TEXT_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def bound_batches(spark: SparkSession) -> None:
    """Keep batches of texts small in this session, so the memory of a worker stays bounded."""
    for name, value in TEXT_BATCHES.items():
        spark.conf.set(name, value)
