"""Returns, baskets, segments over time and repurchases, against direct computations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations

from pyspark.sql import functions as F

from tables import data_dir
from tessera.plans.retail import baskets, customers, jobs, repurchase, returns
from tessera.plans.retail.lines import normalize_lines

SCHEMA = (
    "invoice string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, price decimal(12,4), customer_id long, country string, "
    "source_file string, source_sheet string, source_row_number int"
)


def _lines(spark, rows):
    """Lines of (invoice, code, quantity, day, price, customer)."""
    start = datetime(2021, 1, 1)
    full = [(i, c, None, q, None if d is None else start + timedelta(days=d), None if p is None else Decimal(p), k, "X", "f", "Year 2020-2021", n) for n, (i, c, q, d, p, k) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def test_returns_take_from_the_newest_purchases(spark):
    example = [("1", "A", 5, 0, "2.00", 7), ("2", "A ", 3, 1, "1.00", 7), ("C3", "A", -4, 2, "0", 7)]
    row = returns.return_matching(_lines(spark, example)).first()
    assert (row["matched_units"], row["matched_value"], row["purchased_at"]) == (4, 5.0, datetime(2021, 1, 2))

    rng = random.Random(2)
    rows = [
        (rng.choice(["1", "c1", "A2", None, " "]) if rng.random() < 0.2 else "9", rng.choice(["A", "a", "B", None]), rng.choice([-7, -3, -1, 0, 1, 2, 5, None]), rng.choice([*range(12), None]), rng.choice(["1.25", "0.0001", "0", "-2", None]), rng.choice([1, 2, None]))
        for _ in range(600)
    ]
    expected, sold = {}, defaultdict(list)
    key = lambda k: (rows[k][3], (rows[k][2] or 0) < 0, k)
    for k in sorted((k for k in range(len(rows)) if rows[k][3] is not None), key=key):
        invoice, code, quantity, day, price, customer = rows[k]
        if not (invoice or "").strip() or code is None or customer is None or quantity is None:
            continue
        stack = sold[customer, code]
        if quantity > 0 and price is not None and Decimal(price) > 0 and not invoice.upper().startswith("C"):
            stack += [(day, Decimal(price))] * quantity
        elif quantity < 0:
            taken = [stack.pop() for _ in range(min(-quantity, len(stack)))]
            expected[k] = (-quantity, len(taken), float(sum(p for _, p in taken)), datetime(2021, 1, 1) + timedelta(days=taken[0][0]) if taken else None)
    table = _lines(spark, rows)
    found = {r["source_row_number"]: (r["returned_units"], r["matched_units"], r["matched_value"], r["purchased_at"]) for r in returns.return_matching(table).collect()}
    assert found == expected
    rates = returns.refund_rates(table).collect()
    assert sum(r["returned_units"] for r in rates) == sum(e[1] for e in expected.values())


def test_basket_rules_equal_enumeration(spark):
    rng = random.Random(6)
    orders = [{c for c in "ABCDEF" if rng.random() < 0.45} for _ in range(60)]
    rows = [(str(k), c, 1, 1, "1", None) for k, basket in enumerate(orders) for c in sorted(basket) for _ in range(rng.randint(1, 2))]
    orders = [o for o in orders if o]
    counts = Counter(s for o in orders for size in range(1, 7) for s in combinations(sorted(o), size))
    expected = {}
    for items, n in counts.items():
        if len(items) > 1 and n * 5 >= len(orders):
            for c in items:
                rest = tuple(i for i in items if i != c)
                expected["|".join(rest), c] = (len(items), n, n / len(orders), n / counts[rest], n / counts[rest] / (counts[(c,)] / len(orders)))
    found = {(r["antecedent"], r["consequent"]): tuple(r)[2:] for r in baskets.basket_rules(normalize_lines(_lines(spark, rows)), one_in=5).collect()}
    assert found.keys() == expected.keys()
    assert all(abs(a - b) < 1e-12 for k in found for a, b in zip(found[k], expected[k]))
    assert baskets.basket_rules(normalize_lines(_lines(spark, []))).count() == 0


def test_frequent_sets_grow_to_any_size_and_keep_rare_products_out(spark):
    orders = [list("ABCDE")] * 3 + [["A", "B"], ["C", "x1"], ["x2"]]
    table = spark.createDataFrame([(o,) for o in orders], "items array<string>")
    found = baskets.frequent_sets(table, table.agg(F.count("*").alias("total")), one_in=2)
    expected = {s: sum(set(s) <= set(o) for o in orders) for size in range(1, 6) for s in combinations("ABCDE", size)}
    assert {tuple(r["items"]): r["orders"] for r in found.collect()} == expected


def test_segments_at_a_months_end_are_those_of_the_lines_until_then(spark):
    lines = jobs.lines(spark, data_dir("sf0.001"))
    found = customers.segment_transitions(lines).collect()
    into, out = Counter(), Counter()
    for r in found:
        into[r["month"], r["to_segment"]] += r["customers"]
        if r["from_segment"] != customers.NEW_CUSTOMER:
            out[r["month"], r["from_segment"]] += r["customers"]
    months = sorted({m for m, _ in into})
    for before, month in zip(months, months[1:]):
        assert {s: n for (m, s), n in into.items() if m == before} == {s: n for (m, s), n in out.items() if m == month}
    month = months[-3]
    end = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
    known = customers.customer_summary(lines.where(F.col("invoice_date") < end))
    assert sum(n for (m, _), n in into.items() if m == month) == known.count()


def test_later_lines_change_no_repurchase_score(spark):
    rng = random.Random(9)
    rows = [(f"{c}-{k}", "A", 1, day, "2", c) for c in range(80) for k, day in enumerate(sorted(rng.sample(range(600), rng.randint(1, 1 + c // 4))))]
    lines, cutoff = normalize_lines(_lines(spark, rows)), "2022-04-01 00:00:00"
    scores = lambda table: {r["customer_id"]: r["score"] for r in repurchase.repurchase_scores(table, cutoff).collect()}
    whole, cut = scores(lines), scores(lines.where(F.col("invoice_date") < F.lit(cutoff).cast("timestamp_ntz")))
    assert whole.keys() == cut.keys() and all(abs(whole[c] - cut[c]) < 1e-6 for c in whole)
    assert all(0 <= s <= 1 for s in whole.values())
