"""Streaming jobs over purchase records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StructField, StructType, TimestampType

from spokes.functions.time import hours_between, month_start, utc_date
from spokes.operators.lineage import materialize
from spokes.plans.purchases import settled_frame
from spokes.session import output_dir
from spokes.sources import sinks, versions
from spokes.sources.tables import PURCHASE_COLUMNS
from spokes.streaming.common import read_batches, read_table_stream, run_until_caught_up, write_batch

HOUR_US = 3_600_000_000
WINDOW_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("records", LongType()), StructField("purchases", LongType()),
    StructField("approved_amount", DecimalType(38, 2))])


def _delay_us():
    return F.unix_micros("received_at") - F.unix_micros("purchased_at")


def stream_late_record_alerts(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                              source: str | None = None, late_hours: int = 24,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert once for every record received more than ``late_hours`` after its purchase.

    Only late records reach the de-duplication state (their keys), and each alert is
    written once: duplicates are dropped by the state, replays by the batch folders.
    """
    root = out_dir or output_dir(spark, sf_dir, "late_alerts")
    stream = read_table_stream(spark, source or sf_dir, None if source else "purchases",
                               max_files_per_trigger)
    alerts = (stream.where(_delay_us() > late_hours * HOUR_US)
              .select("purchase_id", "received_at", "product_id", "purchased_at",
                      hours_between(F.col("received_at"), F.col("purchased_at")).alias("delay_hours"))
              .dropDuplicates(["purchase_id", "received_at"]))
    query = (alerts.writeStream.foreachBatch(lambda df, bid: write_batch(df, f"{root}/alerts", bid))
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    return read_batches(spark, f"{root}/alerts", alerts.schema)


def hourly_windows_frame(records: DataFrame) -> DataFrame:
    """Records, distinct purchases and approved amount per UTC hour of purchase."""
    windows = records.groupBy(F.window("purchased_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("purchase_id").alias("purchases"),
        F.sum("approved_amount").cast("decimal(38,2)").alias("approved_amount"))
    return windows.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "records", "purchases", "approved_amount")


def stream_hourly_purchase_windows(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                                   source: str | None = None, lateness_hours: int = 48,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly windows of purchase records, counting each record once and dropping
    records received more than ``lateness_hours`` after purchase.

    Whether a record is too late depends on its own times only, so no watermark is set and the
    stream keeps no state.  Each micro-batch writes its records, by month of purchase, to a
    folder of its own, then counts the months that it touches anew from all their records and
    replaces them in the window table.  A batch that runs again after a stop does the same again.
    """
    root = out_dir or output_dir(spark, sf_dir, "hourly_windows")
    stream = read_table_stream(spark, source or sf_dir, None if source else "purchases",
                               max_files_per_trigger)
    approved = F.lower(F.trim("order_status")) == "approved"
    counted = (stream.where(_delay_us() <= lateness_hours * HOUR_US)
               .select("purchase_id", "received_at", "purchased_at",
                       F.when(approved, F.col("quantity") * F.col("unit_price")).alias("approved_amount"),
                       month_start(utc_date(F.col("purchased_at"))).alias("month")))

    def count_again(batch: DataFrame, batch_id: int) -> None:
        folder = f"{root}/records/batch={batch_id}"
        sinks.balanced(batch, ["month"]).write.mode("overwrite").partitionBy("month").parquet(folder)
        months = [r.month for r in batch.select("month").distinct().collect()]
        if months:
            records = (spark.read.schema(counted.schema).parquet(f"{root}/records")
                       .where(F.col("month").isin(months)).dropDuplicates(["purchase_id", "received_at"]))
            windows = hourly_windows_frame(records)
            sinks.replace_partitions(windows.withColumn("month", month_start(utc_date(F.col("window_start")))),
                                     f"{root}/windows", ["month"])

    query = (counted.writeStream.foreachBatch(count_again)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    if not sinks.exists(spark, f"{root}/windows"):  # no record in time so far
        return spark.createDataFrame([], WINDOW_SCHEMA)
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{root}/windows").select(*WINDOW_SCHEMA.fieldNames())


def stream_purchase_upserts(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                            source: str | None = None, buckets: int = 16,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current purchases table up to date as records stream in.

    The table is split into ``buckets`` by a hash of purchase_id, each a versioned table of its
    own: a micro-batch publishes a new version of the buckets it touches, so a stop at any
    moment leaves whole buckets.  Keeping the latest received record per purchase gives the
    same result in any order and when a batch runs again.
    """
    root = out_dir or output_dir(spark, sf_dir, "purchases_current")
    stream = read_table_stream(spark, source or sf_dir, None if source else "purchases",
                               max_files_per_trigger).select(*PURCHASE_COLUMNS)
    schema = stream.schema

    def current() -> dict[int, str]:
        """Folder of the newest finished version of each bucket."""
        found = {b: versions.finished(spark, f"{root}/bucket={b}") for b in range(buckets)}
        return {b: v[max(v)] for b, v in found.items() if v}

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.withColumn("bucket", F.pmod(F.xxhash64("purchase_id"), F.lit(buckets)).cast("int")))
        folders = current()
        for row in incoming.select("bucket").distinct().collect():
            rows = incoming.where(F.col("bucket") == row.bucket).drop("bucket")
            if row.bucket in folders:
                rows = spark.read.schema(schema).parquet(folders[row.bucket]).unionByName(rows)
            versions.publish(settled_frame(rows), f"{root}/bucket={row.bucket}")

    query = (stream.writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())
    run_until_caught_up(query)
    folders = current()
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)
