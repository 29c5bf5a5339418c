"""Which purchase each returned unit came from.

Within a customer and product, a return takes units back from the newest purchases that
have units left.  Lines are dealt by customer and product and sorted, and each task then
streams through them, keeping only the purchases that are still open.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import clean_text
from tessera.plans.retail.lines import LINEAGE

_KEY = ["customer_id", "stock_code"]
#: Prices have four decimals, so values are added up as whole ten-thousandths.
_PARTS = 10_000


def purchases_and_returns(raw: DataFrame) -> DataFrame:
    """Identified lines that buy units at a price or bring some back.

    ``parts`` is the price in ten-thousandths.
    """
    invoice = clean_text("invoice")
    lines = raw.select(
        *LINEAGE, "customer_id", clean_text("stock_code").alias("stock_code"), "invoice_date", "quantity", (F.col("price") * _PARTS).cast("long").alias("parts"),
        (F.col("quantity") < 0).alias("is_return"), invoice.alias("invoice"),
    )
    known = F.col("invoice").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull() & F.col("customer_id").isNotNull()
    bought = (F.col("quantity") > 0) & (F.col("parts") > 0) & ~F.upper("invoice").startswith("C")
    return lines.where(known & (F.col("is_return") | bought)).drop("invoice")


def matched_returns(raw: DataFrame) -> DataFrame:
    """Every return with its ``taken`` units: date, number and value of each purchase taken from, newest first."""
    lines = purchases_and_returns(raw)
    returning = lines.where("is_return").select(*_KEY).distinct()
    order = [*_KEY, "invoice_date", "is_return", *LINEAGE]
    dealt = lines.join(returning, _KEY, "left_semi").repartition(*_KEY).sortWithinPartitions(*order)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, left = None, []  # the open purchases: date, units left, price
        for batch in batches:
            places, taken = [], []
            columns = (batch[c].to_pylist() for c in (*_KEY, "quantity", "parts", "is_return"))
            dates = batch["invoice_date"].cast(pa.int64()).to_pylist()
            for place, (customer, code, quantity, parts, is_return) in enumerate(zip(*columns)):
                if (customer, code) != key:
                    key, left = (customer, code), []
                if not is_return:
                    left.append([dates[place], quantity, parts])
                    continue
                wanted, own = -quantity, []
                while wanted and left:
                    date, units, price = left[-1]
                    now = min(units, wanted)
                    own.append({"purchased_at": date, "units": now, "value": now * price})
                    wanted -= now
                    left[-1][1] -= now
                    if now == units:
                        left.pop()
                places.append(place)
                taken.append(own)
            rows = batch.take(pa.array(places, pa.int64()))
            purchase = pa.struct([("purchased_at", pa.int64()), ("units", pa.int64()), ("value", pa.int64())])
            yield pa.RecordBatch.from_arrays([*(rows[c] for c in (*LINEAGE, *_KEY, "quantity")), pa.array(taken, pa.list_(purchase))], [*LINEAGE, *_KEY, "quantity", "taken"])

    schema = "source_file string, source_sheet string, source_row_number int, customer_id long, stock_code string, quantity int, taken array<struct<purchased_at:long,units:long,value:long>>"
    return dealt.select(*LINEAGE, *_KEY, "quantity", "parts", "is_return", "invoice_date").mapInArrow(match, schema)


def _date(micros: F.Column) -> F.Column:
    return F.timestamp_micros(micros).cast("timestamp_ntz")


def _value(parts: F.Column) -> F.Column:
    return parts.cast("double") / _PARTS


def return_matching(raw: DataFrame) -> DataFrame:
    """One row per return: its units, how many were bought before, and what they had cost.

    A return without an earlier purchase matches no units, has value 0 and no date.
    """
    add = lambda field: F.aggregate("taken", F.lit(0).cast("long"), lambda total, t: total + t[field])
    return matched_returns(raw).select(
        *LINEAGE,
        *_KEY,
        (-F.col("quantity").cast("long")).alias("returned_units"),
        add("units").alias("matched_units"),
        _value(add("value")).alias("matched_value"),
        _date(F.get("taken", F.lit(0))["purchased_at"]).alias("purchased_at"),
    )


def refund_rates(raw: DataFrame) -> DataFrame:
    """Per month of purchase: units and value sold, and how much of them came back later."""
    month = lambda date: F.trunc(date, "month").alias("month")
    sold = purchases_and_returns(raw).where("NOT is_return").groupBy(month("invoice_date")).agg(
        F.sum("quantity").alias("sold_units"), F.sum(F.col("quantity") * F.col("parts").cast("decimal(20,0)")).alias("sold")
    )
    back = matched_returns(raw).select(F.explode("taken").alias("t")).groupBy(month(_date(F.col("t.purchased_at")))).agg(
        F.sum("t.units").alias("units"), F.sum(F.col("t.value").cast("decimal(20,0)")).alias("value")
    )
    returned = F.coalesce(F.col("value"), F.lit(0))
    return sold.join(back, "month", "left").select(
        "month",
        "sold_units",
        _value(F.col("sold")).alias("sold_value"),
        F.coalesce("units", F.lit(0)).alias("returned_units"),
        _value(returned).alias("returned_value"),
        (returned.cast("double") / F.col("sold").cast("double")).alias("refund_rate"),
    )
