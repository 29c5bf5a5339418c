"""Streaming jobs against their batch counterparts, across restarts and re-delivered files."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tables import assert_frames_match, data_dir
from tessera.plans.retail import revenue
from tessera.plans.retail.lines import LINEAGE, is_sale, normalize_lines
from tessera.streaming import ingest, monthly_sales


def _arrivals(spark):
    """Split the dirty table into files that arrive in two waves.

    Late rows (the oldest invoice dates) arrive last, and one file is
    delivered twice, so rows are seen again under the same lineage.
    """
    raw = spark.read.parquet(f"{data_dir('odd')}/invoice_lines.parquet")
    late_cut = raw.agg(F.expr("percentile(unix_micros(cast(invoice_date as timestamp)), 0.05)").alias("c")).collect()[0]["c"]
    late = F.coalesce(F.expr("unix_micros(cast(invoice_date as timestamp))") < F.lit(late_cut), F.lit(False))
    bucket = F.pmod(F.xxhash64(*LINEAGE), F.lit(4))
    src = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    parts = [raw.where(~late & (bucket == b)) for b in range(4)]
    return raw, src, parts, raw.where(late)


def _write(df, path):
    df.coalesce(1).write.mode("errorifexists").parquet(path)


def test_ingest_and_monthly_sales_survive_restarts(spark):
    raw, src, parts, late_rows = _arrivals(spark)
    out = tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")
    # First wave: two files, then the queries stop.
    _write(parts[0], f"{src}/f0")
    _write(parts[1], f"{src}/f1")
    stream_src = f"{src}/*"
    for run in range(2):
        if run == 1:
            # Second wave after a restart: the rest, a re-delivered file and the late rows.
            _write(parts[2], f"{src}/f2")
            _write(parts[3], f"{src}/f3")
            _write(parts[1], f"{src}/f1_again")
            _write(late_rows, f"{src}/late")
        q1 = ingest.start_ingest(
            spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", "1").parquet(stream_src),
            f"{out}/landed",
            f"{out}/landed_progress",
        )
        q1.awaitTermination()
        q2 = monthly_sales.start_monthly_sales(
            spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", "1").parquet(stream_src),
            f"{out}/monthly",
            f"{out}/monthly_progress",
        )
        q2.awaitTermination()

    landed = ingest.read_landed(spark, f"{out}/landed")
    expected = ingest.normalize_stream(raw).dropDuplicates(LINEAGE)
    assert landed.count() == expected.count() == raw.select(*LINEAGE).distinct().count()
    assert_frames_match(landed.collect(), expected.select(*landed.columns).collect(), landed.columns, key=LINEAGE)

    totals = monthly_sales.monthly_totals(spark, f"{out}/monthly")
    # The re-delivered file repeats rows, which count again in the stream exactly as
    # repeated rows would in a batch over the same arrivals.
    arrived = normalize_lines(raw.unionByName(parts[1]))
    batch = revenue.monthly_sales(arrived).select("month", "revenue", "orders", "units", "customers")
    assert_frames_match(totals.collect(), batch.collect(), totals.columns, key=["month"])
    updates = monthly_sales.updated_rows(spark, f"{out}/monthly")
    late_sales = normalize_lines(late_rows).where(is_sale())
    late_months = {r["month"] for r in late_sales.select("month").distinct().collect()}
    last_batch = updates.agg(F.max("batch_id")).collect()[0][0]
    touched = {r["month"] for r in updates.where(F.col("batch_id") == last_batch).select("month").collect()}
    assert late_months <= touched


def test_copies_land_unshuffled_and_are_read_once(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/invoice_lines.parquet").limit(50)
    src, out = (tempfile.mkdtemp(prefix="copies-", dir="/tmp") for _ in range(2))
    _write(raw.unionByName(raw), f"{src}/lines")
    landed = ingest.ingest(spark, f"{src}/lines", f"{out}/landed", f"{out}/progress")
    assert spark.read.parquet(f"{out}/landed/batches").count() == 100
    assert landed.count() == raw.select(*LINEAGE).distinct().count()
    assert_frames_match(landed.collect(), ingest.normalize_stream(raw).dropDuplicates(LINEAGE).collect(), landed.columns, key=LINEAGE)


@pytest.mark.parametrize("few", [0, 10])
def test_only_rows_seen_again_are_grouped(spark, monkeypatch, few):
    monkeypatch.setattr(ingest, "FEW_RUNS", few)
    # Made up for the test: (file, sheet, row number, invoice, batch), where the second batch brings two rows again.
    schema = "source_file string, source_sheet string, source_row_number int, invoice string, batch_id long"
    first = [("a", "s", n, "old", 0) for n in (-1, 0, 1, 62, 63, 64, 127, 128)] + [("a", "t", 1, "old", 0), ("b", "s", 1, "old", 0), (None, "s", 1, "old", 0), ("a", None, 1, "old", 0)]
    again = [("a", "s", 63, "new", 1), (None, "s", 1, "new", 1), ("a", "s", None, "new", 1), ("a", "s", None, "new", 1)]

    def landed(rows):
        out = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
        empty = [F.lit(None).cast(kind).alias(c) for c, kind in (("stock_code", "string"), ("country", "string"), ("quantity", "int"), ("price", "decimal(12,4)"), ("invoice_date", "timestamp_ntz"), ("customer_id", "long"))]
        spark.createDataFrame(rows, schema).select("*", *empty).write.partitionBy("batch_id").parquet(f"{out}/batches")
        table = ingest.read_landed(spark, out)
        found = {(r["source_file"], r["source_sheet"], r["source_row_number"]): r["invoice"] for r in table.collect()}
        assert table.count() == len(found)
        return found, table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]

    assert landed(first + again)[0] == {r[:3]: r[3] for r in first + again}
    found, plan = landed([r for r in first if r[2] >= 0])
    assert found == {r[:3]: r[3] for r in first if r[2] >= 0}
    assert "Aggregate" not in plan and "Exchange" not in plan
