"""Catalog jobs: cleaning, deduplication, data-quality reports and catalog summaries.

The ``products`` table holds one row per catalog line: ids are reused, id 0 is a
placeholder for an unknown id, identical rows repeat and text is untidy.  Every report
here starts from ``clean_frame`` (normalised text, canonical brands) and most from
``dedupe_frame`` (one row per real id: the highest-priced row with a fixed tie rule).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.rules import ratio, violations
from spokes.functions.text import blank_to_null, first_upper_rest_lower
from spokes.operators.components import connected_components, star_edges
from spokes.operators.dedupe import first_per_key
from spokes.operators.joins import lookup_join
from spokes.operators.lineage import materialize
from spokes.operators.ranking import top_per_group, top_rows
from spokes.sources import tables
from spokes.sources.tables import ATTRIBUTE_COLUMNS, PRODUCT_COLUMNS

# Allowed category values of a catalog row.
ALLOWED_LINES = ["Standard", "Road", "Touring", "Mountain", "Gravel"]
ALLOWED_CLASSES = ["low", "medium", "high"]
ALLOWED_SIZES = ["small", "medium", "large"]
TEXT_COLUMNS = ["brand", "product_line", "product_class", "product_size"]


# ---------------------------------------------------------------- building blocks

def alias_map(aliases: DataFrame) -> DataFrame:
    """(alias_key, canonical_brand): trimmed alias spellings, one row per spelling."""
    return (aliases.select(F.trim("alias").alias("alias_key"), F.col("brand"))
            .groupBy("alias_key").agg(F.min("brand").alias("canonical_brand")))


def canonical_brand(df: DataFrame, aliases: DataFrame, col: str = "brand") -> DataFrame:
    """Replace ``col`` (already trimmed) by its canonical brand when an alias matches."""
    keyed = df.withColumn("alias_key", F.col(col))
    # The alias list is kept by hand (some dozens of spellings) and does not grow with the catalog.
    joined = lookup_join(keyed, F.broadcast(alias_map(aliases)), ["alias_key"], how="left")
    return (joined.withColumn(col, F.coalesce("canonical_brand", F.col(col)))
            .drop("alias_key", "canonical_brand"))


def clean_descriptions(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trim the four description columns, blanks to NULL, canonical brands, one case per category."""
    trimmed = rows.withColumns({
        "brand": blank_to_null(F.col("brand")),
        "product_line": first_upper_rest_lower(blank_to_null(F.col("product_line"))),
        "product_class": F.lower(blank_to_null(F.col("product_class"))),
        "product_size": F.lower(blank_to_null(F.col("product_size")))})
    return canonical_brand(trimmed, aliases)


def clean_frame(products: DataFrame, aliases: DataFrame) -> DataFrame:
    """Catalog rows with clean descriptions."""
    return clean_descriptions(products, aliases).select(*PRODUCT_COLUMNS)


def dedupe_frame(clean: DataFrame) -> DataFrame:
    """One row per real product id (not NULL, not 0): highest price, fixed tie rule."""
    real = clean.where(F.col("product_id").isNotNull() & (F.col("product_id") != 0))
    order = [F.col("list_price").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ["brand", "product_line", "product_class",
                                            "product_size", "standard_cost"]]
    return first_per_key(real, ["product_id"], order).select(*PRODUCT_COLUMNS)


def margin_frame(deduped: DataFrame) -> DataFrame:
    margin = F.col("list_price") - F.col("standard_cost")
    return deduped.select(
        *PRODUCT_COLUMNS, margin.alias("margin"),
        ratio(margin, F.col("list_price")).alias("margin_ratio"))


def catalog_rules(df: DataFrame):
    """The catalog's row rules, in report order."""
    return [
        ("required", F.col("product_id").isNotNull() & F.col("brand").isNotNull()
         & F.col("list_price").isNotNull()),
        ("known_id", F.col("product_id") != 0),
        ("allowed", F.lower("product_line").isin([v.lower() for v in ALLOWED_LINES])
         & F.lower("product_class").isin(ALLOWED_CLASSES)
         & F.lower("product_size").isin(ALLOWED_SIZES)),
        ("cost_below_price", F.col("standard_cost") < F.col("list_price")),
    ]


def exact_avg(col: str):
    """Exact decimal sum divided by the count of non-NULL values, as double."""
    return ratio(F.sum(col), F.count(col))


def load_clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_frame(tables.products(spark, sf_dir), tables.brand_aliases(spark, sf_dir))


def load_deduped(spark: SparkSession, sf_dir: str) -> DataFrame:
    return dedupe_frame(load_clean(spark, sf_dir))


# ---------------------------------------------------------------- jobs

def clean_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalised catalog rows, one per products row (repeats kept)."""
    return load_clean(spark, sf_dir)


def dedupe_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One catalog row per real product id."""
    return load_deduped(spark, sf_dir)


def validate_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every cleaned catalog row with the names of the rules it breaks."""
    clean = load_clean(spark, sf_dir)
    return clean.withColumn("violations", violations(catalog_rules(clean)))


def profile_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, nulls, distinct values, minimum and maximum of every raw catalog column.

    One aggregation computes all columns' statistics (Catalyst expands the distinct
    counts and combines them map-side); the result is unpivoted into one row per column.
    """
    raw = tables.products(spark, sf_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in PRODUCT_COLUMNS:
        aggs += [F.count(c).alias(f"{c}__n"), F.count_distinct(c).alias(f"{c}__d"),
                 F.min(c).cast("string").alias(f"{c}__min"),
                 F.max(c).cast("string").alias(f"{c}__max")]
    stats = raw.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col("rows").alias("row_count"),
        (F.col("rows") - F.col(f"{c}__n")).alias("null_count"),
        F.col(f"{c}__d").alias("distinct_count"),
        F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
        for c in PRODUCT_COLUMNS])
    return stats.select(F.inline(rows))


def duplicate_product_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Catalog ids (0 included) on more than one row, with their row counts."""
    return (tables.products(spark, sf_dir).groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1))


def resolve_placeholder_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each id-0 row with the real id it copies when exactly one real id matches it."""
    clean = load_clean(spark, sf_dir)
    real = clean.where(F.col("product_id").isNotNull() & (F.col("product_id") != 0))
    candidates = real.groupBy(*ATTRIBUTE_COLUMNS).agg(
        F.count_distinct("product_id").alias("candidates"), F.min("product_id").alias("only_id"))
    placeholders = clean.where(F.col("product_id") == 0).select(*ATTRIBUTE_COLUMNS)
    matched = lookup_join(placeholders, candidates, ATTRIBUTE_COLUMNS, how="left", null_safe=True)
    n = F.coalesce(F.col("candidates"), F.lit(0)).cast("int")
    return matched.select(
        *ATTRIBUTE_COLUMNS,
        F.when(n == 1, "resolved").when(n > 1, "ambiguous").otherwise("unmatched").alias("status"),
        n.alias("candidates"),
        F.when(n == 1, F.col("only_id")).alias("resolved_id"))


def product_alias_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identical descriptions held under several real ids."""
    real = load_clean(spark, sf_dir).where(
        F.col("product_id").isNotNull() & (F.col("product_id") != 0))
    return (real.groupBy(*ATTRIBUTE_COLUMNS)
            .agg(F.count_distinct("product_id").alias("id_count"), F.min("product_id").alias("min_id"))
            .where(F.col("id_count") >= 2))


def cost_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Descriptions (price included) carrying more than one distinct cost."""
    keys = ["brand", "product_line", "product_class", "product_size", "list_price"]
    return (load_clean(spark, sf_dir).groupBy(*keys)
            .agg(F.count_distinct("standard_cost").alias("cost_count"),
                 F.min("standard_cost").alias("min_cost"), F.max("standard_cost").alias("max_cost"))
            .where(F.col("cost_count") > 1))


def alias_id_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids linked through identical rows, directly or by chains, with one canonical id."""
    real = load_clean(spark, sf_dir).where(
        F.col("product_id").isNotNull() & (F.col("product_id") != 0))
    nodes = real.select(F.col("product_id").alias("node")).distinct()
    linked = connected_components(star_edges(real, ATTRIBUTE_COLUMNS, "product_id"))
    comp = materialize(lookup_join(nodes, linked, ["node"])
                       .select("node", F.coalesce("component", "node").alias("component")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (lookup_join(comp, sizes, ["component"], how="inner")
            .select(F.col("node").alias("product_id"), F.col("component").alias("component_id"),
                    "component_size"))


def filter_catalog(spark: SparkSession, sf_dir: str, lines=("Road", "Touring"),
                   low: Decimal = Decimal("500.00"), high: Decimal = Decimal("1500.00")) -> DataFrame:
    """Cleaned rows of the chosen product lines within an inclusive price range.

    The price condition reaches the Parquet scan as a pushed filter.
    """
    clean = load_clean(spark, sf_dir)
    return (clean.where(F.col("product_line").isin(list(lines))
                        & F.col("list_price").between(F.lit(low), F.lit(high)))
            .select("product_id", "brand", "product_line", "list_price"))


def product_margins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each deduplicated product with its margin and margin ratio."""
    return margin_frame(load_deduped(spark, sf_dir))


def summarize_by_brand_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("products")]
    for src, p in [("list_price", "price"), ("standard_cost", "cost")]:
        aggs += [F.sum(src).alias(f"{p}_sum"), exact_avg(src).alias(f"{p}_avg"),
                 F.min(src).alias(f"{p}_min"), F.max(src).alias(f"{p}_max")]
    return load_deduped(spark, sf_dir).groupBy("brand", "product_line").agg(*aggs)


def rollup_brand_line_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and totals with subtotals; ``level`` counts the rolled-up columns."""
    return (load_deduped(spark, sf_dir).rollup("brand", "product_line", "product_class")
            .agg(F.bit_count(F.grouping_id()).cast("int").alias("level"),
                 F.count(F.lit(1)).alias("products"),
                 F.sum("list_price").alias("total_price"),
                 F.sum("standard_cost").alias("total_cost"))
            .select("level", "brand", "product_line", "product_class", "products",
                    "total_price", "total_cost"))


def cube_brand_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    return (load_deduped(spark, sf_dir).cube("brand", "product_size")
            .agg(F.grouping("brand").cast("boolean").alias("brand_all"),
                 F.grouping("product_size").cast("boolean").alias("size_all"),
                 F.count(F.lit(1)).alias("products"), exact_avg("list_price").alias("avg_price"))
            .select("brand_all", "size_all", "brand", "product_size", "products", "avg_price"))


def pivot_line_by_size(spark: SparkSession, sf_dir: str) -> DataFrame:
    size = F.col("product_size")
    known = F.coalesce(size.isin(ALLOWED_SIZES), F.lit(False))
    return load_deduped(spark, sf_dir).groupBy("product_line").agg(
        *[F.count_if(size == s).alias(s) for s in ALLOWED_SIZES],
        F.count_if(~known).alias("other_size"))


def price_band_histogram(spark: SparkSession, sf_dir: str, width: int = 250) -> DataFrame:
    m = margin_frame(load_deduped(spark, sf_dir)).where(F.col("list_price").isNotNull())
    band = (F.floor(F.col("list_price") / width) * width).cast("decimal(10,2)")
    return (m.groupBy(band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("products"), F.avg("margin_ratio").alias("avg_margin_ratio")))


def top_priced_products(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    order = [F.col("list_price").desc_nulls_last(), F.col("product_id").asc()]
    top = top_rows(load_deduped(spark, sf_dir), order, k)
    return top.select(F.col("position").cast("int"), *PRODUCT_COLUMNS)


def top_priced_per_line(spark: SparkSession, sf_dir: str, n: int = 3) -> DataFrame:
    priced = load_deduped(spark, sf_dir).where(F.col("list_price").isNotNull())
    ranked = top_per_group(priced, ["product_line"], [F.col("list_price").desc()], n,
                           rank_col="price_rank", dense=True)
    return ranked.select("product_line", F.col("price_rank").cast("int"), "product_id",
                         "brand", "list_price")


def brand_margin_frame(deduped: DataFrame) -> DataFrame:
    known_cost = F.col("standard_cost").isNotNull()
    return deduped.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("list_price").alias("total_price"),
        F.sum("standard_cost").alias("total_cost"),
        F.sum(F.when(known_cost, F.col("list_price") - F.col("standard_cost")))
        .cast("decimal(20,2)").alias("total_margin"))


def brand_margin_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per brand, with one row per real id: products and total price, cost and margin."""
    return brand_margin_frame(load_deduped(spark, sf_dir))


def price_percentiles_by_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact median and 90th-percentile list price per brand.

    Prices are first counted per (brand, price), map-side combined, so the ordered
    window runs over distinct prices rather than over every product of a brand.
    """
    priced = load_deduped(spark, sf_dir).where(F.col("list_price").isNotNull())
    hist = priced.groupBy("brand", "list_price").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy("brand").orderBy("list_price").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    hist = (hist.withColumn("cum", F.sum("c").over(running))
            .withColumn("n", F.sum("c").over(Window.partitionBy("brand"))))
    k50 = F.expr("(n + 1) div 2")
    k90 = F.expr("(9 * n + 9) div 10")
    return hist.groupBy("brand").agg(
        F.first("n").alias("products"),
        F.min(F.when(F.col("cum") >= k50, F.col("list_price"))).alias("median_price"),
        F.min(F.when(F.col("cum") >= k90, F.col("list_price"))).alias("p90_price"))


def approx_price_quantiles_by_line(spark: SparkSession, sf_dir: str,
                                   accuracy: int = 10000) -> DataFrame:
    """Quartiles of list price per product line from a mergeable quantile sketch."""
    priced = load_deduped(spark, sf_dir).where(F.col("list_price").isNotNull())
    q = F.percentile_approx("list_price", [0.25, 0.5, 0.75], accuracy)
    return (priced.groupBy("product_line").agg(F.count(F.lit(1)).alias("products"), q.alias("q"))
            .select("product_line", "products", *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                                                   for i, n in enumerate(["p25", "p50", "p75"])]))


def margin_outliers_by_line(spark: SparkSession, sf_dir: str, z: float = 3.0) -> DataFrame:
    m = margin_frame(load_deduped(spark, sf_dir)).where(F.col("margin_ratio").isNotNull())
    stats = m.groupBy("product_line").agg(F.avg("margin_ratio").alias("line_mean"),
                                          F.stddev_pop("margin_ratio").alias("line_std"))
    joined = lookup_join(m, stats, ["product_line"], how="inner", null_safe=True)
    return (joined.where((F.col("line_std") > 0)
                         & (F.abs(F.col("margin_ratio") - F.col("line_mean")) > z * F.col("line_std")))
            .select("product_id", "product_line", "margin_ratio", "line_mean", "line_std"))
