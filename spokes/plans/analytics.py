"""Approximate counting, sampling and basket analysis over purchases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.functions.time import month_start, utc_date
from spokes.operators.itemsets import frequent_pairs, frequent_triples, item_support
from spokes.operators.joins import lookup_join
from spokes.operators.lineage import materialize
from spokes.operators.sampling import stratified_sample
from spokes.plans.purchases import load_facts, load_settled

BASKET_KEY = ["customer_id", "purchase_date"]


def approx_distinct_customers_by_brand(spark: SparkSession, sf_dir: str,
                                       rsd: float = 0.01) -> DataFrame:
    """Buying customers per brand from a HyperLogLog++ sketch (1% standard error).

    Sketches merge map-side, so a brand with a third of all purchases costs no more
    than any other.
    """
    facts = load_facts(spark, sf_dir).where(F.col("customer_id").isNotNull())
    return facts.groupBy("brand").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))


def approx_heavy_hitter_products(spark: SparkSession, sf_dir: str,
                                 min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of current purchases, with their shares.

    Counts per product are combined map-side (one partial row per product and task),
    which makes the shares exact; the total is a single scalar.
    """
    settled = load_settled(spark, sf_dir).where(F.col("product_id").isNotNull())
    total = settled.count()
    counts = settled.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    share = (F.col("n") / F.lit(max(total, 1))).cast("double")
    return counts.select("product_id", share.alias("estimated_share")).where(
        F.col("estimated_share") >= min_share)


def sample_purchases_by_month(spark: SparkSession, sf_dir: str, fraction: float = 0.01,
                              seed: int = 42) -> DataFrame:
    """Exactly max(1, round(fraction * n)) random current purchases per month."""
    settled = load_settled(spark, sf_dir).withColumn(
        "month", month_start(utc_date(F.col("purchased_at"))))
    # round half up in exact decimal arithmetic
    exact = F.floor(F.col("n") * F.lit(Decimal(str(fraction))) + F.lit(Decimal("0.5")))
    sizes = materialize(settled.groupBy("month").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "k", F.greatest(F.lit(1), exact).cast("bigint")))
    drawn = stratified_sample(settled, "month", "purchase_id", sizes, seed)
    return drawn.select("month", "purchase_id", "product_id", "customer_id", "purchased_at",
                        "received_at", "online_order", "order_status", "quantity", "unit_price",
                        "note")


def baskets_frame(facts: DataFrame) -> DataFrame:
    """Distinct (customer, day, product) with a known customer and a real product id."""
    return (facts.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                        & (F.col("product_id") != 0))
            .select(*BASKET_KEY, F.col("product_id").alias("item")).distinct())


def co_purchased_product_pairs(spark: SparkSession, sf_dir: str, min_baskets: int = 3) -> DataFrame:
    baskets = materialize(baskets_frame(load_facts(spark, sf_dir)))
    singles = item_support(baskets)
    pairs, _ = frequent_pairs(baskets, BASKET_KEY, min_baskets,
                              singles.where(F.col("baskets") >= min_baskets))
    with_a = lookup_join(pairs, singles.select(F.col("item").alias("a"),
                                               F.col("baskets").alias("a_baskets")), ["a"])
    return with_a.select(F.col("a").alias("product_a"), F.col("b").alias("product_b"), "baskets",
                         (F.col("baskets") / F.col("a_baskets")).cast("double").alias("confidence"))


def frequent_product_sets(spark: SparkSession, sf_dir: str, min_baskets: int = 5) -> DataFrame:
    baskets = materialize(baskets_frame(load_facts(spark, sf_dir)))
    singles = item_support(baskets).where(F.col("baskets") >= min_baskets)
    pairs, pairs_in_baskets = frequent_pairs(baskets, BASKET_KEY, min_baskets, singles)
    pairs = materialize(pairs)
    triples = frequent_triples(pairs_in_baskets, pairs, BASKET_KEY, min_baskets)
    one = singles.select(F.array("item").alias("items"), F.lit(1).alias("size"), "baskets")
    two = pairs.select(F.array("a", "b").alias("items"), F.lit(2).alias("size"), "baskets")
    three = triples.select(F.array("a", "b", "c").alias("items"), F.lit(3).alias("size"), "baskets")
    return one.unionByName(two).unionByName(three)
