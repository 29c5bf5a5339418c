"""Spark session settings the jobs rely on, and lineage cutting.

The jobs assume the session time zone is UTC (landed timestamps are stored
without a zone) and that adaptive query execution is on, so that joins whose
small side proves small at run time become broadcast joins and skewed shuffle
partitions are split.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

#: Settings every session running these jobs should carry.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "tessera",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster the session normally comes from the platform; this helper is
    for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    The folder comes from ``spark.checkpoint.dir`` (or an earlier
    ``setCheckpointDir``) and must be storage every executor can reach.  Only
    a ``local`` master, where driver and executors share one machine, may fall
    back to a fresh temporary folder; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: configure a shared folder "
                "(for example on the cluster file system) before running jobs "
                "that cut lineage"
            )
        configured = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a reliable checkpoint and cut its lineage.

    Used where two branches of a plan must see exactly the same rows (for
    example a range-partition assignment that is counted in one branch and
    numbered in another), and where a lost executor must not trigger a
    recomputation that could change that assignment.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
