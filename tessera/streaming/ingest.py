"""Incremental landing of invoice lines from a stream of arriving files.

Each micro-batch is normalised with the same expressions as the batch jobs and
appended to the landed table under its ``batch_id``.  Nothing is ever
overwritten or deleted: a batch replayed after a failure is simply appended
again, and readers keep one row per lineage key (the newest batch wins), which
makes the table exactly-once in effect and safe across restarts.  Progress is
kept in the query's checkpoint folder, so a restarted query reads only files it
has not committed yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import clean_text
from tessera.plans.retail.lines import LINEAGE
from tessera.session import freeze

#: Columns of the landed table.
LANDED_COLUMNS = [
    *LINEAGE,
    "invoice",
    "stock_code",
    "country",
    "quantity",
    "price",
    "invoice_date",
    "customer_id",
    "is_cancelled",
    "is_negative_quantity",
    "revenue",
]

#: Those of them that follow from the others.
DERIVED = {
    "is_cancelled": "coalesce(startswith(upper(invoice), 'C'), false)",
    "is_negative_quantity": "coalesce(quantity < 0, false)",
    "revenue": "CAST(quantity * price AS DOUBLE)",
}

#: The rest of the columns, as each batch carries them.
CARRIED = [c for c in LANDED_COLUMNS if c not in LINEAGE and c not in DERIVED]

#: So many runs with repeated rows reach every task; with more, all rows are grouped.
FEW_RUNS = 100_000


def _with_derived(lines: DataFrame) -> DataFrame:
    return lines.withColumns({name: F.expr(value) for name, value in DERIVED.items()})


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def invoice_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of ``source`` as a stream, with the schema of the files present.

    ``source`` is a folder of Parquet files (new files are picked up as they
    arrive) or a single Parquet file, streamed from its folder by name.
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def normalize_stream(lines: DataFrame) -> DataFrame:
    """Trimmed text, flags and revenue of raw lines (works on batch and streaming frames)."""
    trimmed = lines.select(
        *LINEAGE,
        clean_text("invoice").alias("invoice"),
        clean_text("stock_code").alias("stock_code"),
        clean_text("country").alias("country"),
        "quantity",
        "price",
        "invoice_date",
        "customer_id",
    )
    return _with_derived(trimmed)


def _batches_path(target: str) -> str:
    return f"{target.rstrip('/')}/batches"


def start_ingest(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start upserting the normalised stream into ``target``; progress lives in ``checkpoint``."""
    path = _batches_path(target)

    def land(batch: DataFrame, batch_id: int) -> None:
        # Copies within a batch may stay, as readers keep one row per lineage key anyway.
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(path)

    writer = normalize_stream(stream).writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _newest(rows: DataFrame) -> DataFrame:
    """One row per lineage key, from the newest batch that carried it."""
    newest = rows.groupBy(*LINEAGE).agg(F.max_by(F.struct(*CARRIED), F.col("batch_id")).alias("r"))
    return newest.select(*LINEAGE, "r.*")


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """The landed table: one row per lineage key, from the newest batch that carried it.

    Only rows that may have been seen again are grouped whole.  Rows of a sheet are numbered
    one by one, so they are looked through in runs of 64, each row marking its bit of a long:
    a run with fewer marks than rows holds a row twice, or one without a number.
    """
    run = F.xxhash64("source_file", "source_sheet", F.floor(F.col("source_row_number") / 64))
    marks = F.bit_or(F.expr("shiftleft(1L, pmod(source_row_number, 64))"))
    rows = spark.read.parquet(_batches_path(target)).withColumn("_run", run)
    repeated = rows.groupBy("_run").agg(F.count("*").alias("n"), F.coalesce(F.bit_count(marks), F.lit(0)).alias("marked"))
    repeated = freeze(repeated.where(F.col("n") > F.col("marked")).select("_run"))
    if repeated.count() > FEW_RUNS:
        return _with_derived(_newest(rows)).select(*LANDED_COLUMNS)
    once = rows.join(F.broadcast(repeated), "_run", "left_anti").select(*LINEAGE, *CARRIED)
    again = rows.join(F.broadcast(repeated), "_run", "left_semi")
    return _with_derived(once.unionByName(_newest(again))).select(*LANDED_COLUMNS)


def ingest(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ingest until every file now under ``source`` is landed, then return the landed table."""
    query = start_ingest(invoice_stream(spark, source, max_files_per_trigger), target, checkpoint)
    query.awaitTermination()
    return read_landed(spark, target)
