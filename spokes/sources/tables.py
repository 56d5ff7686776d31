"""Read the shop's tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PRODUCT_COLUMNS = ["product_id", "brand", "product_line", "product_class", "product_size",
                   "list_price", "standard_cost"]
ATTRIBUTE_COLUMNS = PRODUCT_COLUMNS[1:]
PURCHASE_COLUMNS = ["purchase_id", "product_id", "customer_id", "purchased_at", "received_at",
                    "online_order", "order_status", "quantity", "unit_price", "note"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``.

    The scan is lazy: later projections and filters are pushed into it.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def products(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "products").select(*PRODUCT_COLUMNS)


def purchases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "purchases").select(*PURCHASE_COLUMNS)


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines").select(
        "line_id", "feed_file", "line_no", "line", "received_at")


def brand_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brand_aliases").select("alias", "brand")
