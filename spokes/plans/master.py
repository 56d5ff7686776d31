"""Products behind the catalog's reused ids: a product master, and what each id stood for when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.plans.catalog import TEXT_COLUMNS, clean_descriptions, load_clean
from spokes.plans.feeds import catalog_date, parsed_frame, typed_frame
from spokes.session import output_dir
from spokes.sources import sinks, tables

#: A product is one combination of these values, whatever ids it is listed under.
IDENTITY = [*TEXT_COLUMNS, "list_price"]


def content_key(columns: list[str]) -> Column:
    """A key made of the columns' values alone: equal for equal values, NULL equal to NULL.

    Each value is written with its length in front, so that different values never read alike.
    """
    written = [F.coalesce(F.concat(F.length(text), F.lit(":"), text), F.lit("-"))
               for text in (F.col(c).cast("string") for c in columns)]
    return F.sha2(F.concat_ws(",", *written), 256)


def build_product_master(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the product master: one row per product, under a stable key.

    ``{out_dir}/products`` is the master and ``{out_dir}/product_ids`` the cross-reference,
    each pair of catalog id (placeholder 0 included) and ``product_key`` once.  Products come
    from all cleaned catalog rows; a key does not change when rows are added or reordered.
    """
    root = out_dir or output_dir(spark, sf_dir, "product_master")
    # One row per id and product, so that a placeholder's many rows are counted before they move.
    listed = load_clean(spark, sf_dir).groupBy("product_id", *IDENTITY).agg(
        F.count(F.lit(1)).alias("rows"), F.min("standard_cost").alias("min_cost"),
        F.max("standard_cost").alias("max_cost")).withColumn("product_key", content_key(IDENTITY))
    sinks.replace_table(listed, f"{root}/product_ids")
    listed = spark.read.schema(listed.schema).parquet(f"{root}/product_ids")

    real = F.col("product_id") != 0
    master = listed.groupBy("product_key", *IDENTITY).agg(
        F.sum("rows").alias("catalog_rows"),
        F.coalesce(F.sum(F.when(F.col("product_id") == 0, F.col("rows"))), F.lit(0)).alias("placeholder_rows"),
        F.count_if(real).alias("real_ids"), F.min(F.when(real, F.col("product_id"))).alias("lowest_id"),
        F.min("min_cost").alias("min_cost"), F.max("max_cost").alias("max_cost"))
    sinks.replace_table(master, f"{root}/products")
    return spark.read.schema(master.schema).parquet(f"{root}/products")


def product_id_reuse_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each description of a reused catalog id first and last stood in the catalog files.

    A description is brand, line, class and size after cleaning; lines that lack one of them
    don't count, and neither do prices.  Periods of one id may overlap.
    """
    typed = typed_frame(parsed_frame(tables.feed_lines(spark, sf_dir)))
    dated = typed.select("product_id", *TEXT_COLUMNS, catalog_date(F.col("feed_file")).alias("seen"))
    clean = clean_descriptions(dated, tables.brand_aliases(spark, sf_dir))
    periods = clean.where(F.col("product_id") != 0).dropna(subset=TEXT_COLUMNS).groupBy("product_id", *TEXT_COLUMNS).agg(
        F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    described = F.count(F.lit(1)).over(Window.partitionBy("product_id"))  # one row per description
    return periods.withColumn("__n", described).where(F.col("__n") > 1).drop("__n")
