"""Frequent product sets in baskets, level by level (Apriori).

A basket is a set of items sharing a basket key.  Items below the support threshold
are removed before pairs are formed, and triples are extended only from frequent
pairs, so candidates stay close to the answer instead of every combination in every
basket.  Every level is a join on the basket key plus a map-side combined count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokes.operators.joins import lookup_join


def item_support(baskets: DataFrame, item: str = "item") -> DataFrame:
    return baskets.groupBy(item).agg(F.count(F.lit(1)).alias("baskets"))


def frequent_pairs(baskets: DataFrame, keys: list[str], min_support: int,
                   frequent_items: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(pair_support, basket_pairs) for pairs a < b in at least ``min_support`` baskets."""
    if frequent_items is None:
        frequent_items = item_support(baskets).where(F.col("baskets") >= min_support)
    kept = lookup_join(baskets, frequent_items.select("item"), ["item"], how="left_semi")
    left = kept.select(*keys, F.col("item").alias("a"))
    right = kept.select(*keys, F.col("item").alias("b"))
    pairs = left.join(right, keys).where(F.col("a") < F.col("b"))
    support = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).where(
        F.col("baskets") >= min_support)
    return support, pairs


def frequent_triples(pairs_in_baskets: DataFrame, pair_support: DataFrame, keys: list[str],
                     min_support: int) -> DataFrame:
    frequent = pair_support.select("a", "b")
    fp = lookup_join(pairs_in_baskets, frequent, ["a", "b"], how="left_semi")
    ab = fp.select(*keys, "a", "b")
    ac = fp.select(*keys, "a", F.col("b").alias("c"))
    triples = ab.join(ac, keys + ["a"]).where(F.col("b") < F.col("c"))
    bc = frequent.select(F.col("a").alias("b"), F.col("b").alias("c"))
    triples = lookup_join(triples, bc, ["b", "c"], how="left_semi")
    return triples.groupBy("a", "b", "c").agg(F.count(F.lit(1)).alias("baskets")).where(
        F.col("baskets") >= min_support)
