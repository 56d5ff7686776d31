"""What purchases looked like at a date: costs in force then, and revenue known then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.text import normalized_status
from spokes.functions.time import month_start, utc_date
from spokes.operators.asof import join_as_of
from spokes.operators.dedupe import first_per_key
from spokes.operators.lineage import materialize
from spokes.plans.feeds import history_input, load_feed
from spokes.plans.purchases import load_settled
from spokes.sources import tables


def catalog_entries(rows: DataFrame) -> DataFrame:
    """The entry that counts per product id and catalog date: from the last file received,
    and of several there the one with the highest price, then the lowest cost."""
    order = [F.col("received_at").desc(), F.col("list_price").desc(), F.col("standard_cost").asc_nulls_last()]
    return first_per_key(rows, ["product_id", "catalog_date"], order).select(
        "product_id", "catalog_date", "list_price", "standard_cost")


def purchase_margins_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every approved purchase with its margin at the catalog cost in force that day.

    Catalog files count from the date in their name, also when they arrived late.  A
    purchase from before its product's first entry keeps its row, without a cost.
    """
    approved = materialize(load_settled(spark, sf_dir).where(F.col("order_status") == "Approved").select(
        "purchase_id", utc_date(F.col("purchased_at")).alias("purchase_date"), "product_id", "quantity", "unit_price"))
    priced = join_as_of(approved, catalog_entries(history_input(load_feed(spark, sf_dir))),
                        "product_id", "purchase_date", "catalog_date")
    amount, cost_amount = F.col("quantity") * F.col("unit_price"), F.col("quantity") * F.col("standard_cost")
    return priced.select(
        "purchase_id", "purchase_date", "product_id", "catalog_date", "list_price", "standard_cost",
        amount.alias("amount"), cost_amount.alias("cost_amount"), (amount - cost_amount).alias("margin"))


def monthly_revenue_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approved purchases and revenue per month, as known at its close and as known now.

    A record is what a purchase looked like from its receipt until the next record.  So one
    pass over the records of each purchase gives both views: a record counts at the close if
    it was the last one received by then, and now if it is the last one of all.
    """
    records = tables.purchases(spark, sf_dir).select(
        "purchase_id", "received_at", month_start(utc_date(F.col("purchased_at"))).alias("month"),
        normalized_status(F.col("order_status")).alias("status"),
        (F.col("quantity") * F.col("unit_price")).alias("amount"))
    # Of exact copies, all but the last are followed by a record of the same time, so one counts.
    next_receipt = F.lead("received_at").over(Window.partitionBy("purchase_id").orderBy("received_at"))
    closing = F.add_months("month", 1)
    followed = records.withColumn("next_receipt", next_receipt)
    now = F.col("next_receipt").isNull()
    closed = (utc_date(F.col("received_at")) < closing) & (now | (utc_date(F.col("next_receipt")) >= closing))
    views = followed.where(F.col("status") == "Approved").select(
        "month", "amount", closed.alias("closed"), now.alias("now")).where(F.col("closed") | F.col("now"))

    def revenue(view: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(view), F.col("amount"))), F.lit(0)).cast("decimal(38,2)")

    return views.groupBy("month").agg(
        F.count_if("closed").alias("closed_purchases"), revenue("closed").alias("closed_revenue"),
        F.count_if("now").alias("current_purchases"), revenue("now").alias("current_revenue")).withColumn(
        "restated_revenue", (F.col("current_revenue") - F.col("closed_revenue")).cast("decimal(38,2)"))
