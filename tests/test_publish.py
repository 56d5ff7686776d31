"""Rerunnable publishing: dated reports, backfill and the daily catalog run."""

import datetime as dt

from pyspark.sql import functions as F
from spokes.plans.purchases import  load_purchases
from spokes.sources import versions


def test_unfinished_version_is_ignored(spark, scratch):
    versions.publish(spark.range(3), scratch)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/version=2")
    assert versions.read(spark, scratch).count() == 3
    assert versions.publish(versions.read(spark, scratch).union(spark.range(1)), scratch).count() == 4
    assert versions.read(spark, scratch).count() == 4 and versions.read(spark, f"{scratch}/none") is None


def test_reloading_a_date_without_records_empties_it(spark, tiny, scratch):
    table, out = f"{scratch}/in/purchases.parquet", f"{scratch}/out"
    all_rows = spark.read.parquet(f"{tiny}/purchases.parquet")
    day = dt.date(2025, 6, 5)
    before = load_purchases(spark, tiny, out_dir=out)
    gone = before.where(F.col("purchase_date") == day).count()
    kept = before.count() - gone
    all_rows.where(F.to_date("purchased_at") != day).write.parquet(table)
    assert gone and load_purchases(spark, f"{scratch}/in", out_dir=out, dates=[day]).count() == 0
    assert spark.read.parquet(out).count() == kept


def test_sql_parameters_are_values(spark, tiny):
    from spokes.plans import sales
    assert sales.run_catalog_sql(spark, tiny, brand="x'); DROP TABLE t; --").count() == 0
