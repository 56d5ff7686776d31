"""Purchases at the cost in force, and revenue as known at a date."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from spokes.operators.asof import join_as_of
from spokes.plans import feeds, restatement
from spokes.plans.purchases import load_settled

UTC = dt.timezone.utc


def test_latest_entry_on_or_before(spark):
    day = lambda n: dt.date(2024, 1, n)
    rows = [(1, 7, day(5)), (2, 7, day(5)), (3, 7, day(1)), (4, 7, day(9)), (5, 8, day(9)), (6, None, day(9)), (7, 7, None)]
    entries = [(7, day(2), "a"), (7, day(5), None), (7, day(20), "c"), (None, day(1), "d")]
    got = join_as_of(spark.createDataFrame(rows, "id int, key int, on date"),
                     spark.createDataFrame(entries, "key int, since date, value string"), "key", "on", "since")
    assert got.columns == ["id", "key", "on", "since", "value"]
    assert {r.id: (r.since, r.value) for r in got.collect()} == {
        1: (day(5), None), 2: (day(5), None), 3: (None, None), 4: (day(5), None), 5: (None, None), 6: (None, None), 7: (None, None)}
    assert got.count() == len(rows)


def test_margins_match_a_plain_search(spark, odd):
    entries = defaultdict(list)
    rows = feeds.load_feed(spark, odd).where("cast_errors = '' and list_price is not null and product_id <> 0")
    for r in rows.collect():
        on = dt.date.fromisoformat(r.feed_file.split("_")[1][:10])
        cost = (r.standard_cost is None, r.standard_cost or Decimal(0))
        entries[r.product_id].append((on, r.received_at, r.list_price, [not cost[0], -cost[1]], r.standard_cost))
    want = {}
    for p in load_settled(spark, odd).withColumn("us", F.unix_micros("purchased_at")).collect():
        if p.order_status != "Approved":
            continue
        on = dt.datetime.fromtimestamp(p.us // 1_000_000, UTC).date()
        best = max((e for e in entries[p.product_id] if e[0] <= on), default=(None,) * 5)
        amount = None if None in (p.quantity, p.unit_price) else p.quantity * p.unit_price
        cost = None if None in (p.quantity, best[4]) else p.quantity * best[4]
        want[p.purchase_id] = (on, p.product_id, best[0], best[2], best[4], amount, cost,
                               None if None in (amount, cost) else amount - cost)
    got = restatement.purchase_margins_as_of(spark, odd).collect()
    assert len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want
    assert sum(v[6] is not None for v in want.values()) > 1000


def test_restatement_counts_what_was_known(spark, scratch):
    # Made-up records: a late one, a correction after the close, one that moves the purchase, and copies.
    t = lambda *a: dt.datetime(2024, *a, tzinfo=UTC)
    rows = [(1, t(1, 5), t(1, 5), "Approved", 1, "10.00"), (1, t(1, 5), t(1, 5), "Approved", 1, "10.00"),
            (2, t(1, 31), t(2, 1), "Approved", 2, "5.00"),
            (3, t(1, 9), t(1, 9), "Approved", 1, "7.00"), (3, t(1, 9), t(2, 3), " cancelled", 1, "7.00"),
            (4, t(1, 9), t(1, 9), "Approved", 1, "3.00"), (4, t(2, 9), t(2, 9), "approved", 1, "4.00"),
            (5, t(3, 1), t(3, 1), "Approved", None, "4.00")]
    table = spark.createDataFrame(
        [(i, 1, 1, p, r, True, s, q, Decimal(u), None) for i, p, r, s, q, u in rows],
        "purchase_id long, product_id long, customer_id long, purchased_at timestamp, received_at timestamp, "
        "online_order boolean, order_status string, quantity int, unit_price decimal(10,2), note string")
    table.write.parquet(f"{scratch}/purchases.parquet")
    got = {r.month.month: tuple(r)[1:] for r in restatement.monthly_revenue_restatement(spark, scratch).collect()}
    assert got == {1: (3, 20, 2, 20, 0), 2: (1, 4, 1, 4, 0), 3: (1, 0, 1, 0, 0)}
