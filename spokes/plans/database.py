"""The shop's tables in a database, under fixed names, for analysts who write SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.time import month_start, utc_date
from spokes.session import output_dir
from spokes.sources import csv_files, tables

MONTH = "received_month"


def received_in(month: dt.date) -> Column:
    """True for records received in the month (UTC); the range reaches the Parquet scan."""
    start = dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc)
    end = (start + dt.timedelta(days=31)).replace(day=1)
    return (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end))


def load_purchase_month(records: DataFrame, table: str, month: dt.date) -> None:
    """Put the month's records into the database table; the other months stay as they are."""
    records.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {table} PARTITION ({MONTH} = DATE'{month}') SELECT * FROM {{loaded}}",
        loaded=records.where(received_in(month)))


def load_shop_database(spark: SparkSession, sf_dir: str, database: str | None = None, out_dir: str | None = None,
                       months: list[dt.date] | None = None) -> DataFrame:
    """Load products, brand_aliases and purchases into ``database`` and report what it holds.

    The catalog tables are replaced.  Purchase records are loaded month by month of their
    receipt, each month replacing what an earlier load of it left; ``months`` (first days)
    restricts the load to some, as a monthly schedule does, and by default all are loaded.
    The files lie under ``out_dir``.  A session whose catalog does not know the tables yet
    takes up what earlier sessions loaded there.  The default database is one for each
    ``sf_dir``.  Returned are the rows of each load and the table's rows up to it.
    """
    root = out_dir or output_dir(spark, sf_dir, "database")
    database = database or "shop_" + root.split("/")[-2].rpartition("-")[2]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root}'")
    for name in ("products", "brand_aliases"):
        csv_files.load_table(getattr(tables, name)(spark, sf_dir), f"`{database}`.{name}", f"{root}/{name}")

    records, table = tables.purchases(spark, sf_dir), f"`{database}`.purchases"
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}, {MONTH} DATE) USING parquet PARTITIONED BY ({MONTH}) "
                  f"LOCATION '{root}/purchases'")
    if months is None:
        found = records.select(month_start(utc_date(F.col("received_at"))).alias(MONTH)).distinct()
        months = sorted(r[0] for r in found.collect())  # some dozens
    for month in months:
        load_purchase_month(records, table, month)
    if months:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")  # months that another session loaded
    return loads(spark, database)


def loads(spark: SparkSession, database: str) -> DataFrame:
    """(table_name, received_month, loaded_rows, total_rows), counted in the database's tables."""
    def counted(name: str) -> DataFrame:
        return spark.table(f"`{database}`.{name}").agg(F.count(F.lit(1)).alias("loaded_rows")).select(
            F.lit(name).alias("table_name"), F.lit(None).cast("date").alias(MONTH), "loaded_rows",
            F.col("loaded_rows").alias("total_rows"))

    so_far = Window.orderBy(MONTH).rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row per month
    purchases = spark.table(f"`{database}`.purchases").groupBy(MONTH).agg(F.count(F.lit(1)).alias("loaded_rows"))
    return counted("products").unionByName(counted("brand_aliases")).unionByName(purchases.select(
        F.lit("purchases").alias("table_name"), MONTH, "loaded_rows", F.sum("loaded_rows").over(so_far).alias("total_rows")))
