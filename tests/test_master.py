"""The product master and the history of reused ids."""

import datetime as dt

from spokes.plans import catalog, catalog_sql, master
from spokes.plans.feeds import HEADER
from tests.helpers import duck_rows, rows_of


def test_master_matches_reference_and_covers_all_rows(spark, odd, scratch):
    got = master.build_product_master(spark, odd, out_dir=scratch)
    cols, expected = duck_rows(odd, catalog_sql.PRODUCT_MASTER_SQL)
    assert got.columns == ["product_key", *cols] and rows_of(got.drop("product_key")) == expected
    assert got.select("product_key").distinct().count() == got.count()
    ids = spark.read.parquet(f"{scratch}/product_ids")
    clean = catalog.clean_products(spark, odd)
    assert ids.select("product_id", "product_key").distinct().count() == ids.count()
    assert ids.count() == clean.drop("standard_cost").distinct().count()


def test_keys_depend_on_the_product_alone(spark, tiny, scratch):
    table = spark.read.parquet(f"{tiny}/products.parquet")
    aliases = spark.read.parquet(f"{tiny}/brand_aliases.parquet")
    for name, rows in {"part": table.where("product_id % 2 = 0"), "all": table.orderBy("list_price").repartition(3)}.items():
        rows.write.parquet(f"{scratch}/{name}/products.parquet")
        aliases.write.parquet(f"{scratch}/{name}/brand_aliases.parquet")
    few, many = (master.build_product_master(spark, f"{scratch}/{n}", out_dir=f"{scratch}/{n}_out").select(
        "product_key", *master.IDENTITY) for n in ("part", "all"))
    assert few.count() > 0 and few.exceptAll(many).isEmpty()


def test_values_do_not_run_together(spark):
    rows = [("a", "b,1:c"), ("a,1:b", "c"), (None, "a"), ("a", None), ("-", "a"), ("", "a"), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(master.content_key(["x", "y"])).distinct().count() == len(rows)


def test_periods_of_reused_ids(spark, tiny, scratch):
    # Made-up catalog files: id 5 changes back and forth, id 6 only in its spelling, id 7 has a gap.
    files = {"2024-01-01": ["5,Abc,Road,low,small,1,1", "6,Abc,Road,low,small,1,1", "7,Abc,Road,low,small,1,1"],
             "2024-02-01": ["5,Abc,Touring,low,small,1,1", "6, Abc,ROAD,Low,small,2,1", '7,Abc,"",low,small,1,1'],
             "2024-03-01": ["5,Abc,Road,low,small,x,1", "0,Abc,Road,low,small,1,1", "0,Abc,Road,high,small,1,1"]}
    rows = []
    for on, lines in files.items():
        for n, line in enumerate([",".join(HEADER), *lines, lines[0]], 1):
            rows.append((len(rows), f"catalog_{on}_x.csv", n, line, dt.datetime.fromisoformat(on) + dt.timedelta(days=2)))
    spark.createDataFrame(rows, "line_id long, feed_file string, line_no int, line string, received_at timestamp"
                          ).write.parquet(f"{scratch}/feed_lines.parquet")
    spark.read.parquet(f"{tiny}/brand_aliases.parquet").write.parquet(f"{scratch}/brand_aliases.parquet")
    got = {(r.product_id, r.product_line): (r.first_seen.month, r.last_seen.month)
           for r in master.product_id_reuse_timeline(spark, scratch).collect()}
    assert got == {(5, "Road"): (1, 3), (5, "Touring"): (2, 2)}


def test_timeline_over_delivered_files(spark, odd):
    got = master.product_id_reuse_timeline(spark, odd)
    per_id = got.groupBy("product_id").count()
    assert got.count() > 100 and per_id.where("count < 2").isEmpty() and got.where("first_seen > last_seen").isEmpty()
