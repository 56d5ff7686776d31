"""Purchase record jobs: loading, settling corrections, validation and the fact table.

Checkout delivers records more than once: exact re-deliveries (same purchase_id and
received_at) and later corrections (same purchase_id, later received_at, other status).
``settled_frame`` keeps the latest record per purchase; ``facts_frame`` joins approved
settled purchases to the deduplicated catalog.  Product 1 alone holds about a tenth of
all purchases; adaptive execution splits its part of the catalog join.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokes.functions.rules import violations
from spokes.functions.text import normalized_status
from spokes.functions.time import hours_between, utc_date
from spokes.operators.dedupe import distinct_records, latest_per_key
from spokes.operators.joins import lookup_join
from spokes.operators.lineage import materialize
from spokes.plans.catalog import load_deduped
from spokes.session import output_dir
from spokes.sources import sinks, tables, versions
from spokes.sources.tables import PURCHASE_COLUMNS

log = logging.getLogger(__name__)

RECORD_KEY = ["purchase_id", "received_at"]
FACT_COLUMNS = ["purchase_id", "purchase_date", "purchased_at", "customer_id", "product_id",
                "online_order", "quantity", "unit_price", "known_product", "brand",
                "product_line", "product_class", "product_size", "list_price",
                "standard_cost", "amount", "cost_amount", "margin"]


# ---------------------------------------------------------------- building blocks

def settled_frame(purchases: DataFrame) -> DataFrame:
    """One row per purchase_id: its latest received record, status normalised."""
    latest = latest_per_key(purchases.select(*PURCHASE_COLUMNS), ["purchase_id"], "received_at")
    return latest.withColumn("order_status", normalized_status(F.col("order_status")))


def upsert_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new records into a current table keyed by purchase_id; the newest wins.

    Idempotent and order-independent: merging the same records again changes nothing.
    """
    return settled_frame(current.select(*PURCHASE_COLUMNS).unionByName(
        incoming.select(*PURCHASE_COLUMNS)))


def facts_frame(settled: DataFrame, deduped: DataFrame) -> DataFrame:
    """Approved settled purchases with catalog attributes, amounts, costs and margins."""
    approved = settled.where(F.col("order_status") == "Approved").select(
        "purchase_id", utc_date(F.col("purchased_at")).alias("purchase_date"), "purchased_at",
        "customer_id", "product_id", "online_order", "quantity", "unit_price")
    catalog = deduped.select("product_id", F.lit(True).alias("known_product"), "brand",
                             "product_line", "product_class", "product_size", "list_price",
                             "standard_cost")
    joined = lookup_join(approved, catalog, ["product_id"], how="left")
    amount = F.col("quantity") * F.col("unit_price")
    cost_amount = F.col("quantity") * F.col("standard_cost")
    return (joined.withColumn("known_product", F.coalesce("known_product", F.lit(False)))
            .withColumn("amount", amount)
            .withColumn("cost_amount", cost_amount)
            .withColumn("margin", amount - cost_amount)
            .select(*FACT_COLUMNS))


def load_settled(spark: SparkSession, sf_dir: str) -> DataFrame:
    return settled_frame(tables.purchases(spark, sf_dir))


def load_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return facts_frame(load_settled(spark, sf_dir), load_deduped(spark, sf_dir))


def product_ids(products: DataFrame) -> DataFrame:
    """Distinct ids present in the raw catalog (id 0 included)."""
    return products.select("product_id").where(F.col("product_id").isNotNull()).distinct()


# ---------------------------------------------------------------- jobs

def settled_purchases(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the delivered records into the table of current purchases and return it.

    Each purchase keeps its latest received record, with its status normalised.
    """
    table = out_dir or output_dir(spark, sf_dir, "current_purchases")
    current, incoming = versions.read(spark, table), tables.purchases(spark, sf_dir)
    return versions.publish(settled_frame(incoming) if current is None else upsert_latest(current, incoming), table)


def build_purchase_facts(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the purchase fact table partitioned by purchase_date and read it back."""
    path = out_dir or output_dir(spark, sf_dir, "purchase_facts")
    facts = load_facts(spark, sf_dir)
    sinks.replace_table(facts, path, partition_by=["purchase_date"])
    schema = facts.drop("purchase_date").schema
    back = sinks.read_partitioned(spark, path, sinks.with_date_partition(schema, "purchase_date"))
    return back.select(*FACT_COLUMNS)


def load_purchases(spark: SparkSession, sf_dir: str, out_dir: str | None = None,
                   dates: list | None = None) -> DataFrame:
    """Load distinct purchase records into a table partitioned by purchase date.

    Exact re-deliveries are kept once; corrections are all kept.  ``dates`` restricts the load
    to those purchase dates: they are replaced, also where no record is left, and the others
    stay as they are.
    """
    path = out_dir or output_dir(spark, sf_dir, "purchases_loaded")
    read, written = Observation(), Observation()
    raw = tables.purchases(spark, sf_dir)
    schema = sinks.with_date_partition(raw.schema, "purchase_date")
    records = distinct_records(raw.observe(read, F.count(F.lit(1)).alias("rows")), RECORD_KEY).withColumn(
        "purchase_date", utc_date(F.col("purchased_at")))
    if dates is None:
        sinks.replace_table(records.observe(written, F.count(F.lit(1)).alias("rows")), path, ["purchase_date"])
    else:
        records = materialize(records.where(F.col("purchase_date").isin(list(dates)))
                              .observe(written, F.count(F.lit(1)).alias("rows")))
        sinks.replace_partitions(records, path, ["purchase_date"])
        found = {r.purchase_date for r in records.select("purchase_date").distinct().collect()}
        sinks.clear_dates(spark, path, "purchase_date", [day for day in dates if day not in found], raw.schema)
    log.info("load_purchases: rows read=%s rows written=%s", read.get["rows"], written.get["rows"])
    back = sinks.read_partitioned(spark, path, schema)
    return back if dates is None else back.where(F.col("purchase_date").isin(list(dates)))


def purchase_rules(known: str = "__known"):
    """The basic rules of a purchase record, in report order."""
    return [
        ("known_status", F.lower(F.trim("order_status")).isin("approved", "cancelled")),
        ("positive_quantity", F.col("quantity") >= 1),
        ("priced", F.col("unit_price") > 0),
        ("known_product", (F.col("product_id") != 0) & F.col(known).isNotNull()),
    ]


def validated_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    records = distinct_records(tables.purchases(spark, sf_dir), RECORD_KEY)
    ids = product_ids(tables.products(spark, sf_dir)).withColumn("__known", F.lit(True))
    flagged = lookup_join(records, ids, ["product_id"], how="left")
    return flagged.withColumn("violations", violations(purchase_rules())).drop("__known")


def validate_purchases(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag every distinct record; write all records and a quarantine of flagged ones."""
    root = out_dir or output_dir(spark, sf_dir, "purchases_validated")
    checked = validated_records(spark, sf_dir)
    sinks.replace_table(checked, f"{root}/records")
    back = spark.read.schema(checked.schema).parquet(f"{root}/records")
    sinks.replace_table(back.where(F.col("violations") != ""), f"{root}/quarantine")
    return spark.read.schema(checked.schema).parquet(f"{root}/records")


def duplicate_purchase_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Purchases delivered more than once: re-deliveries versus status corrections."""
    p = tables.purchases(spark, sf_dir).withColumn("__s", normalized_status(F.col("order_status")))
    s = F.col("__s")
    changed = (F.min(s) != F.max(s)) | ((F.count(s) > 0) & (F.count(s) < F.count(F.lit(1))))
    return (p.groupBy("purchase_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("received_at").alias("records"),
        F.coalesce(changed, F.lit(False)).alias("status_changed"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
        .where(F.col("rows") > 1))


def late_arrivals_by_day(spark: SparkSession, sf_dir: str, late_hours: float = 24.0) -> DataFrame:
    records = distinct_records(
        tables.purchases(spark, sf_dir).select("purchase_id", "received_at", "purchased_at"),
        RECORD_KEY)
    delay = hours_between(F.col("received_at"), F.col("purchased_at"))
    late = (F.unix_micros("received_at") - F.unix_micros("purchased_at")) > int(late_hours * 3_600_000_000)
    return records.groupBy(utc_date(F.col("purchased_at")).alias("purchase_date")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(late).alias("late_records"),
        F.max(delay).alias("max_delay_hours"))


def unknown_product_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Settled purchases whose product id is NULL, 0 or absent from the catalog.

    Purchases are first aggregated per product id (map-side combined), so the
    catalog lookup joins one row per id instead of every purchase.
    """
    per_id = load_settled(spark, sf_dir).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("purchases"), F.min("purchased_at").alias("first_purchased_at"),
        F.max("purchased_at").alias("last_purchased_at"))
    ids = product_ids(tables.products(spark, sf_dir)).where(F.col("product_id") != 0)
    return lookup_join(per_id, ids, ["product_id"], how="left_anti")
