"""Sales totals, shipping backlog and pairs of very large orders on hand-built rows."""

from __future__ import annotations

from datetime import date, datetime

from acctlens.operators import baskets, sales

LINES = ("order_line_id long, order_id long, product_id long, quantity int,"
         " unit_price decimal(10,2), shipped_date date, warehouse_id long")


def test_backlog_by_day(spark):
    orders = spark.createDataFrame([(1, datetime(2024, 3, 1, 23)), (2, datetime(2024, 3, 3))],
                                   "order_id long, order_date timestamp_ntz")
    rows = [(1, 1, 5, 2, None, date(2024, 3, 3), 9), (2, 1, 5, 3, None, None, 9),
            (3, 2, 5, 4, None, date(2024, 2, 1), None), (4, 7, 5, 9, None, None, 9)]
    lines = spark.createDataFrame(rows + rows[:1], LINES)
    got = {(r[0], r[1].day): tuple(r)[2:] for r in sales.shipping_backlog(orders, lines).collect()}
    assert got == {(9, 1): (2, 0, 2, 5), (9, 2): (0, 0, 2, 5), (9, 3): (0, 1, 1, 3),
                   (None, 1): (0, 0, 0, 0), (None, 2): (0, 0, 0, 0), (None, 3): (1, 1, 0, 0)}
    assert sales.shipping_backlog(orders, lines.limit(0)).count() == 0


def test_pairs_of_large_orders(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK_PRODUCTS", 4)
    orders = {1: range(19), 2: range(3, 12), 3: range(0, 19, 2), 4: [5], 5: range(4, 8)}
    lines = spark.createDataFrame([(o, p) for o, held in orders.items() for p in held],
                                  "order_id long, product_id long")
    want = {}
    for a in range(19):
        for b in range(a + 1, 19):
            n = sum(a in held and b in held for held in orders.values())
            if n >= 2:
                want[a, b] = n
    got = baskets.product_pairs(lines, min_orders=2).collect()
    assert len(got) == len(want) and {(r[0], r[1]): r[2] for r in got} == want
