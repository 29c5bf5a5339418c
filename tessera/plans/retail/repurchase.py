"""How likely each customer is to buy again soon, learnt from earlier periods only."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import attach_row
from tessera.plans.retail.lines import customer_lines
from tessera.session import freeze

HORIZON_DAYS = 90
#: Earlier cutoffs to learn from, each one horizon before the next.
TRAINING_PERIODS = 4


def _history(orders: DataFrame, cutoff: Column) -> DataFrame:
    """What is known of each customer before the cutoff, and whether an order follows within the horizon.

    ``orders`` has a row for each day and order of a customer, and the column that ``cutoff`` names.
    """
    age = F.expr("timestampdiff(SECOND, at, cutoff)") / 86400
    before = F.col("at") < F.col("cutoff")
    after = F.col("at") <= F.col("cutoff") + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    rows = orders.withColumn("cutoff", cutoff).where(after)
    history = rows.groupBy("customer_id", "cutoff").agg(
        F.count_distinct(F.when(before, F.col("order_key"))).alias("orders_before"),
        F.count_distinct(F.when(before & (age <= HORIZON_DAYS), F.col("order_key"))).alias("recent"),
        F.min(F.when(before, age)).alias("since_last"),
        F.max(F.when(before, age)).alias("since_first"),
        F.coalesce(F.bool_or(~before), F.lit(False)).alias("repurchased"),
    )
    log = lambda c: F.log1p(F.col(c).cast("double"))
    return history.where(F.col("orders_before") > 0).select(
        "*", log("orders_before").alias("x0"), log("recent").alias("x1"), log("since_last").alias("x2"), log("since_first").alias("x3"),
        (F.col("orders_before") / (F.col("since_first") + 30)).alias("x4"),
    )


def repurchase_scores(lines: DataFrame, cutoff: str | None = None) -> DataFrame:
    """Per customer known before the cutoff: orders until then, whether one followed within 90 days, and its predicted probability.

    The cutoff is a timestamp, by default 90 days before the latest purchase.  The model is
    fitted on periods that end before the cutoff, so later lines change no score.  If
    there is no such period with purchases, or all of its outcomes are equal, everyone gets
    the share seen there, or one half.
    """
    bought = freeze(customer_lines(lines).groupBy("customer_id", "order_key", F.col("invoice_date").alias("at")).agg(F.lit(1).alias("one")).drop("one"))
    end = F.lit(cutoff).cast("timestamp_ntz") if cutoff else F.max("at") - F.expr(f"INTERVAL {HORIZON_DAYS} DAYS")
    dated = attach_row(bought, bought.agg(end.alias("end")))
    # A period ends one second before the next begins, so none reaches the cutoff.
    starts = F.array(*[F.col("end") - F.expr(f"INTERVAL '{k * HORIZON_DAYS} 00:00:{k:02d}' DAY TO SECOND") for k in range(1, TRAINING_PERIODS + 1)])
    training = _history(dated.where("at < end").withColumn("start", F.explode(starts)), F.col("start"))
    columns = VectorAssembler(inputCols=[f"x{k}" for k in range(5)], outputCol="features")
    examples = freeze(columns.transform(training).select("features", F.col("repurchased").cast("double").alias("label")))
    now = columns.transform(_history(dated, F.col("end")))
    seen = examples.agg(F.min("label"), F.max("label")).first()
    if seen[0] == seen[1]:
        scored = now.withColumn("score", F.lit(0.5 if seen[0] is None else seen[0]))
    else:
        model = LogisticRegression(regParam=1e-3).fit(examples)
        scored = model.transform(now).withColumn("score", vector_to_array("probability")[1])
    return scored.select("customer_id", "orders_before", "repurchased", "score")
