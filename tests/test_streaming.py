"""Streaming jobs fed out of order in several batches end where the batch jobs end."""

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from spokes.plans import feeds, purchases
from spokes.streaming import catalog as catalog_stream
from spokes.streaming import purchases as purchase_stream

NOON = dt.datetime(2025, 3, 1, 12, 0)


@pytest.fixture(scope="module")
def shuffled(spark, tiny):
    """The tiny tables cut into randomly assigned files, so rows arrive out of order."""
    root = tempfile.mkdtemp(prefix="run-")
    for table in ["purchases", "feed_lines"]:
        df = spark.read.parquet(f"{tiny}/{table}.parquet").withColumn(
            "__k", F.pmod(F.xxhash64(F.rand(3)), F.lit(5)))
        for i in range(5):
            df.where(F.col("__k") == i).drop("__k").coalesce(1).write.parquet(f"{root}/{table}/p{i}")
        os.makedirs(f"{root}/{table}_files")
        for j, f in enumerate(sorted(glob.glob(f"{root}/{table}/p*/*.parquet"))):
            shutil.copy(f, f"{root}/{table}_files/{j:03d}.parquet")
    return root


def test_upserts_equal_settled(spark, tiny, shuffled, scratch):
    got = purchase_stream.stream_purchase_upserts(spark, tiny, out_dir=scratch,
                                                  source=f"{shuffled}/purchases_files",
                                                  max_files_per_trigger=1)
    expected = purchases.load_settled(spark, tiny)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    again = purchase_stream.stream_purchase_upserts(spark, tiny, out_dir=scratch,
                                                    source=f"{shuffled}/purchases_files")
    assert again.count() == expected.count()


def test_catalog_stream_equals_batch_load(spark, tiny, shuffled, scratch):
    got = catalog_stream.stream_catalog_files(spark, tiny, out_dir=scratch,
                                              source=f"{shuffled}/feed_lines_files",
                                              max_files_per_trigger=1)
    expected = feeds.load_feed(spark, tiny)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    quarantine = spark.read.parquet(f"{scratch}/quarantine").drop("batch")
    bad = feeds.parse_catalog_lines(spark, tiny).where("status <> 'ok'").select(*feeds.QUARANTINE_COLUMNS)
    assert quarantine.exceptAll(bad).count() == 0 and bad.exceptAll(quarantine).count() == 0


def test_late_alerts_once_per_record(spark, tiny, shuffled, scratch):
    got = purchase_stream.stream_late_record_alerts(spark, tiny, out_dir=scratch,
                                                    source=f"{shuffled}/purchases_files",
                                                    max_files_per_trigger=1)
    p = spark.read.parquet(f"{tiny}/purchases.parquet")
    expected = (p.where((F.unix_micros("received_at") - F.unix_micros("purchased_at")) > 24 * 3600 * 10**6)
                .select("purchase_id", "received_at").distinct())
    assert got.count() == expected.count()
    assert got.select("purchase_id", "received_at").exceptAll(expected).count() == 0


def test_hourly_windows_in_any_order_and_after_a_restart(spark, tiny, shuffled, scratch):
    purchase_stream.stream_hourly_purchase_windows(spark, tiny, out_dir=scratch, source=f"{shuffled}/purchases_files",
                                                   max_files_per_trigger=1)
    got = purchase_stream.stream_hourly_purchase_windows(spark, tiny, out_dir=scratch, source=f"{shuffled}/purchases_files")
    p = spark.read.parquet(f"{tiny}/purchases.parquet").where(
        (F.unix_micros("received_at") - F.unix_micros("purchased_at")) <= 48 * 3600 * 10**6)
    r = p.dropDuplicates(["purchase_id", "received_at"])
    approved = F.lower(F.trim("order_status")) == "approved"
    expected = r.groupBy(F.window("purchased_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("purchase_id").alias("purchases"),
        F.sum(F.when(approved, F.col("quantity") * F.col("unit_price"))).cast("decimal(38,2)")
        .alias("approved_amount"))
    assert sorted(got.drop("window_end").collect()) == sorted(expected.collect())


def test_catalog_stream_reads_a_folder_of_files(spark, scratch):
    # Invented delivery: a header, a good line and one with too few fields.
    lines = [",".join(feeds.HEADER), "7,Norco,Road,low,small,10.50,5.25", "8,Norco"]
    spark.createDataFrame([(i, "a.csv", i, line, NOON) for i, line in enumerate(lines, 1)],
                          "line_id long, feed_file string, line_no int, line string, received_at timestamp"
                          ).repartition(3, "line_id").write.parquet(f"{scratch}/feed_lines.parquet")
    got = catalog_stream.stream_catalog_files(spark, scratch, out_dir=f"{scratch}/out")
    assert [(r.line_no, r.product_id) for r in got.collect()] == [(2, 7)]


def purchases_in_a_folder(spark, root):
    """Invented records in several files: purchase 1 with a correction an hour later, purchase 2 three days late."""
    rows = [(1, NOON, "Approved"), (1, NOON + dt.timedelta(hours=1), "Cancelled"), (2, NOON + dt.timedelta(days=3), "Approved")]
    spark.createDataFrame([(i, 5, 9, NOON, received, True, status, 2, None, None) for i, received, status in rows],
                          "purchase_id long, product_id long, customer_id long, purchased_at timestamp, received_at timestamp, "
                          "online_order boolean, order_status string, quantity int, unit_price decimal(10,2), note string"
                          ).repartition(3).write.parquet(f"{root}/purchases.parquet")


def test_hourly_windows_read_a_folder_of_files(spark, scratch):
    purchases_in_a_folder(spark, scratch)
    got = purchase_stream.stream_hourly_purchase_windows(spark, scratch, out_dir=f"{scratch}/out")
    assert [(r.window_start, r.records, r.purchases) for r in got.collect()] == [(NOON, 2, 1)]


def test_late_alerts_read_a_folder_of_files(spark, scratch):
    purchases_in_a_folder(spark, scratch)
    got = purchase_stream.stream_late_record_alerts(spark, scratch, out_dir=f"{scratch}/out")
    assert [(r.purchase_id, r.delay_hours) for r in got.collect()] == [(2, 72.0)]


def test_upserts_read_a_folder_of_files(spark, scratch):
    purchases_in_a_folder(spark, scratch)
    got = purchase_stream.stream_purchase_upserts(spark, scratch, out_dir=f"{scratch}/out")
    assert sorted((r.purchase_id, r.order_status) for r in got.collect()) == [(1, "Cancelled"), (2, "Approved")]
