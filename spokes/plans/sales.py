"""Revenue, margin and product-sales reports over the purchase facts.

All of these aggregate first (Spark combines partial aggregates map-side, so even a
brand or month holding a third of the purchases moves only one partial row per task),
and run windows only over the small aggregated results.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.rules import ratio
from spokes.functions.time import month_start, utc_hour
from spokes.operators.joins import lookup_join
from spokes.operators.ranking import top_per_group
from spokes.plans.catalog import load_deduped
from spokes.plans.purchases import load_facts, load_settled

MONEY = "decimal(38,2)"


def money_sum(col: str):
    return F.sum(col).cast(MONEY)


def daily_revenue_frame(facts: DataFrame) -> DataFrame:
    """(purchase_date, revenue) for every date with a purchase; all-NULL amounts give 0."""
    return facts.groupBy("purchase_date").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"))


def brand_month_frame(facts: DataFrame) -> DataFrame:
    return facts.groupBy(month_start(F.col("purchase_date")).alias("month"), "brand").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").cast("bigint").alias("units"),
        money_sum("amount").alias("revenue"), money_sum("margin").alias("margin"))


def revenue_by_brand_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    return brand_month_frame(load_facts(spark, sf_dir))


def brand_revenue_share_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    monthly = brand_month_frame(load_facts(spark, sf_dir))
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return monthly.select("month", "brand", "revenue",
                          ratio(F.col("revenue"), total).alias("share"))


def brand_revenue_year_over_year(spark: SparkSession, sf_dir: str,
                                 base_year: int = 2024, next_year: int = 2025) -> DataFrame:
    facts = load_facts(spark, sf_dir)
    year = F.year("purchase_date")
    zero = F.lit(0).cast(MONEY)

    def year_sum(y: int):
        return F.coalesce(F.sum(F.when(year == y, F.col("amount"))).cast(MONEY), zero)

    out = (facts.where(year.isin(base_year, next_year))
           .groupBy("brand", F.month("purchase_date").cast("int").alias("month_of_year"))
           .agg(year_sum(base_year).alias(f"revenue_{base_year}"),
                year_sum(next_year).alias(f"revenue_{next_year}")))
    growth = ratio(F.col(f"revenue_{next_year}"), F.col(f"revenue_{base_year}")) - 1
    return out.withColumn("growth", growth)


def cancellation_rate_by_brand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of settled purchases cancelled, per brand.

    Counted per product id first, then joined to the catalog: the join sees one row per
    id, so the best-selling product cannot skew it.
    """
    settled = load_settled(spark, sf_dir).where(F.col("order_status").isin("Approved", "Cancelled"))
    per_id = settled.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("order_status") == "Cancelled").alias("c"))
    brands = load_deduped(spark, sf_dir).select("product_id", "brand")
    joined = lookup_join(per_id, brands, ["product_id"], how="left")
    return (joined.groupBy("brand").agg(F.sum("n").cast("bigint").alias("purchases"),
                                        F.sum("c").cast("bigint").alias("cancelled"))
            .withColumn("cancel_rate", (F.col("cancelled") / F.col("purchases")).cast("double")))


def online_share_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    facts = load_facts(spark, sf_dir)
    online = F.col("online_order")
    total = F.sum("amount")
    online_amount = F.coalesce(F.sum(F.when(online, F.col("amount"))), F.lit(0))
    return facts.groupBy(month_start(F.col("purchase_date")).alias("month")).agg(
        F.count_if(online).alias("online"), F.count_if(~online).alias("in_shop"),
        F.count_if(online.isNull()).alias("unknown_channel"),
        ratio(online_amount, F.when(total != 0, total))
        .alias("online_revenue_share"))


def hourly_purchase_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    counts = load_facts(spark, sf_dir).groupBy(
        "online_order", utc_hour(F.col("purchased_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("purchases"))
    # At most 3 x 24 rows: the window is over the aggregate, not the purchases.
    total = F.sum("purchases").over(Window.partitionBy("online_order"))
    return counts.withColumn("share", (F.col("purchases") / total).cast("double"))


def margin_by_line_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    known = load_facts(spark, sf_dir).where(F.col("known_product"))
    out = known.groupBy("product_line", "product_class").agg(
        money_sum("amount").alias("revenue"), money_sum("margin").alias("margin"))
    return out.withColumn("margin_share",
                          ratio(F.col("margin"), F.col("revenue")))


def top_products_per_brand(spark: SparkSession, sf_dir: str, n: int = 5) -> DataFrame:
    known = load_facts(spark, sf_dir).where(F.col("known_product"))
    units = known.groupBy("brand", "product_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    ranked = top_per_group(units, ["brand"], [F.col("units").desc()], n, "sales_rank", dense=False)
    return ranked.select("brand", F.col("sales_rank").cast("int"), "product_id", "units")


def running_revenue_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    daily = daily_revenue_frame(load_facts(spark, sf_dir))
    ytd = Window.partitionBy(F.year("purchase_date")).orderBy("purchase_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast(MONEY))


def moving_avg_daily_revenue(spark: SparkSession, sf_dir: str, days: int = 7) -> DataFrame:
    """Trailing mean of daily revenue with missing dates counted as zero.

    Each day's revenue is sent to the ``days`` dates whose window contains it and
    summed there: no ordered window over the whole calendar is needed.
    """
    daily = daily_revenue_frame(load_facts(spark, sf_dir))
    bounds = daily.agg(F.min("purchase_date").alias("lo"), F.max("purchase_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("purchase_date"))
    spread = daily.select(
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)),
                              lambda k: F.date_add("purchase_date", k))).alias("purchase_date"),
        "revenue")
    window_sum = spread.groupBy("purchase_date").agg(F.sum("revenue").alias("window_sum"))
    out = (calendar.join(daily, "purchase_date", "left").join(window_sum, "purchase_date", "left"))
    return out.select(
        "purchase_date", F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        (F.coalesce("window_sum", F.lit(0)).cast("double") / days).alias("avg_7d"))


def products_never_sold(spark: SparkSession, sf_dir: str) -> DataFrame:
    sold = load_facts(spark, sf_dir).select("product_id").where(
        F.col("product_id").isNotNull()).distinct()
    deduped = load_deduped(spark, sf_dir).select("product_id", "brand", "product_line", "list_price")
    return lookup_join(deduped, sold, ["product_id"], how="left_anti")


def price_vs_list_deviation(spark: SparkSession, sf_dir: str, threshold: str = "0.2") -> DataFrame:
    f = load_facts(spark, sf_dir).where(
        F.col("known_product") & F.col("unit_price").isNotNull() & (F.col("list_price") > 0))
    diff = F.col("unit_price") - F.col("list_price")
    return (f.where(F.abs(diff) > F.lit(threshold).cast("decimal(3,2)") * F.col("list_price"))
            .select("purchase_id", "product_id", "unit_price", "list_price",
                    ratio(diff, F.col("list_price")).alias("deviation")))


def daily_brand_revenue_frame(facts: DataFrame) -> DataFrame:
    """Per purchase date and brand: purchases, units, revenue and margin."""
    return facts.groupBy("purchase_date", "brand").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("quantity").cast("bigint").alias("units"),
        money_sum("amount").alias("revenue"), money_sum("margin").alias("margin"))


RUN_CATALOG_SQL = """
SELECT product_line, count(*) AS purchases, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(38,2)) AS revenue
FROM purchase_facts
WHERE brand = :brand AND purchase_date BETWEEN :from_date AND :to_date
GROUP BY product_line
"""


def run_catalog_sql(spark: SparkSession, sf_dir: str, brand: str = "Ubrine & Sons, Ltd.",
                    from_date: dt.date = dt.date(2025, 1, 1),
                    to_date: dt.date = dt.date(2025, 3, 31),
                    sql: str = RUN_CATALOG_SQL) -> DataFrame:
    """Run parameterised SQL over the catalog and purchase tables registered by name.

    Parameters are bound as values (named markers), never pasted into the text.
    """
    from spokes.plans.catalog import load_clean
    from spokes.sources import tables
    load_facts(spark, sf_dir).createOrReplaceTempView("purchase_facts")
    load_deduped(spark, sf_dir).createOrReplaceTempView("catalog")
    load_clean(spark, sf_dir).createOrReplaceTempView("catalog_rows")
    tables.purchases(spark, sf_dir).createOrReplaceTempView("purchase_records")
    return spark.sql(sql, args={"brand": brand, "from_date": from_date, "to_date": to_date})
