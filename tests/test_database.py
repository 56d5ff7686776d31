"""Loading the shop's tables into a database."""

import datetime as dt

from pyspark.sql import functions as F

from spokes.plans import database
from spokes.sources import tables


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_tables_hold_every_row_under_their_names(spark, odd, scratch):
    first = database.load_shop_database(spark, odd, "shop_odd", scratch).collect()
    again = database.load_shop_database(spark, odd, "shop_odd", scratch).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    assert same(spark.table("shop_odd.products"), tables.products(spark, odd))
    assert same(spark.table("shop_odd.brand_aliases"), tables.brand_aliases(spark, odd))
    assert same(spark.sql("SELECT * FROM shop_odd.purchases").drop("received_month"), tables.purchases(spark, odd))
    months = sorted((r for r in first if r.table_name == "purchases"), key=lambda r: r.received_month)
    sizes = dict(tables.purchases(spark, odd).groupBy(F.trunc("received_at", "month")).count().collect())
    total = 0
    for r in months:
        total += sizes.pop(r.received_month)
        assert r.total_rows == total
    assert not sizes and len(first) == len(months) + 2


def test_one_month_is_replaced_and_others_stay(spark, tiny, scratch):
    records = tables.purchases(spark, tiny)
    fewer = records.where("day(received_at) > 15")
    for name, rows in (("all", records), ("late", fewer)):
        rows.write.parquet(f"{scratch}/{name}/purchases.parquet")
        tables.products(spark, tiny).limit(0).write.parquet(f"{scratch}/{name}/products.parquet")
        tables.brand_aliases(spark, tiny).write.parquet(f"{scratch}/{name}/brand_aliases.parquet")
    before = database.load_shop_database(spark, f"{scratch}/all", "shop_months", f"{scratch}/db")
    before = {(r.table_name, r.received_month): r.loaded_rows for r in before.collect()}
    assert before["products", None] == 0
    # As in a new session, the catalog has to find the loaded months again.
    spark.sql("DROP TABLE shop_months.purchases")
    june = dt.date(2025, 6, 1)
    after = database.load_shop_database(spark, f"{scratch}/late", "shop_months", f"{scratch}/db", months=[june])
    after = {(r.table_name, r.received_month): r.loaded_rows for r in after.collect()}
    assert 0 < after.pop(("purchases", june)) < before.pop(("purchases", june)) and after == before
