"""Monthly sales totals maintained over a stream of invoice lines.

Revenue, units and line counts are additive, so each micro-batch contributes a
per-month delta.  Distinct orders and customers are not additive: a key table
partitioned by month holds every (month, key) pair once, under the batch that
saw it first.  Each batch adds and counts only its new pairs, and looks up
only the months that it touches.  A late row simply updates its
own month.  Every output is appended under its ``batch_id`` and read back with
duplicates removed, so a batch replayed after a failure changes nothing, and
the query's checkpoint lets a restart resume without double counting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.plans.retail.lines import is_sale, normalize_lines
from tessera.streaming.ingest import invoice_stream


def _paths(target: str) -> dict[str, str]:
    root = target.rstrip("/")
    return {
        "orders": f"{root}/keys/orders",
        "customers": f"{root}/keys/customers",
        "deltas": f"{root}/deltas",
        "updates": f"{root}/updates",
    }


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _new_keys(batch_keys: DataFrame, seen_path: str, key: str, batch_id: int, months: list) -> DataFrame:
    """Keys of this batch not seen by any earlier batch, for the months it touches."""
    spark = batch_keys.sparkSession
    if not months or not _exists(spark, seen_path):
        return batch_keys
    seen = spark.read.schema(f"{key} string, batch_id long, month date").parquet(seen_path).where(F.col("month").isin(*months) & (F.col("batch_id") < batch_id))
    return batch_keys.join(seen.select("month", key), ["month", key], "left_anti")


def _count_new_keys(sales: DataFrame, path: str, key: str, batch_id: int, months: list) -> DataFrame:
    """Store the keys that this batch brings first, and count them per month."""
    keys = sales.where(F.col(key).isNotNull()).select("month", key).distinct()
    new = _new_keys(keys, path, key, batch_id, months).withColumn("batch_id", F.lit(batch_id).cast("long"))
    new.write.mode("append").partitionBy("month").parquet(path)
    stored = sales.sparkSession.read.schema(new.schema).parquet(path).where(F.col("month").isin(*months) & (F.col("batch_id") == batch_id))
    # A batch that is replayed stores its keys again.
    return stored.distinct().groupBy("month").agg(F.count("*").alias(f"new_{key}"))


def start_monthly_sales(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start maintaining monthly totals of the sales lines of ``stream`` under ``target``."""
    paths = _paths(target)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sales = normalize_lines(batch).where(is_sale()).select("month", "order_key", "customer_id", "amount", "quantity")
        sales = sales.persist()
        # The months of one batch: a bounded calendar list used for partition pruning.
        months = [r["month"] for r in sales.select("month").distinct().collect()]
        if not months:
            sales.unpersist()
            return
        n_orders = _count_new_keys(sales, paths["orders"], "order_key", batch_id, months)
        n_custs = _count_new_keys(sales, paths["customers"], "customer_id", batch_id, months)
        sums = sales.groupBy("month").agg(
            F.sum("amount").alias("amount"), F.sum("quantity").cast("long").alias("units")
        )
        delta = (
            sums.join(n_orders, "month", "left")
            .join(n_custs, "month", "left")
            .select(
                "month",
                "amount",
                "units",
                F.coalesce(F.col("new_order_key"), F.lit(0)).cast("long").alias("new_orders"),
                F.coalesce(F.col("new_customer_id"), F.lit(0)).cast("long").alias("new_customers"),
                F.lit(batch_id).cast("long").alias("batch_id"),
            )
        )
        delta.write.mode("append").parquet(paths["deltas"])
        # Rows of the months this batch changed, as of this batch: the update stream.
        changed = monthly_totals(batch.sparkSession, target, upto=batch_id).where(F.col("month").isin(*months))
        changed.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(paths["updates"])
        sales.unpersist()

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def monthly_totals(spark: SparkSession, target: str, upto: int | None = None) -> DataFrame:
    """Current totals per month: the de-duplicated sum of all batch deltas."""
    deltas = spark.read.parquet(_paths(target)["deltas"]).distinct()
    if upto is not None:
        deltas = deltas.where(F.col("batch_id") <= upto)
    return deltas.groupBy("month").agg(
        F.sum("amount").cast("double").alias("revenue"),
        F.sum("new_orders").cast("long").alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("new_customers").cast("long").alias("customers"),
    )


def updated_rows(spark: SparkSession, target: str) -> DataFrame:
    """Every emitted update: the totals of each month changed by each batch."""
    return spark.read.parquet(_paths(target)["updates"]).distinct()


def streaming_monthly_sales(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every file now under ``source`` and return the monthly totals."""
    query = start_monthly_sales(invoice_stream(spark, source, max_files_per_trigger), target, checkpoint)
    query.awaitTermination()
    return monthly_totals(spark, target)
