"""Customer reports over the purchase facts (guests, with NULL customer_id, left out)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokes.functions.time import days_between, month_start, utc_date
from spokes.operators.joins import lookup_join
from spokes.operators.lineage import materialize
from spokes.operators.ranking import global_position, top_rows
from spokes.plans.purchases import load_facts

MONEY = "decimal(38,2)"


def customer_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_facts(spark, sf_dir).where(F.col("customer_id").isNotNull())


def summary_frame(facts: DataFrame) -> DataFrame:
    return facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("spend"),
        F.min("purchased_at").alias("first_purchased_at"),
        F.max("purchased_at").alias("last_purchased_at"))


def customer_purchase_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    return summary_frame(customer_facts(spark, sf_dir))


def new_and_returning_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    months = customer_facts(spark, sf_dir).select(
        "customer_id", month_start(F.col("purchase_date")).alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("first_month"))
    joined = lookup_join(months, first, ["customer_id"], how="inner")
    return joined.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
        F.count_if(F.col("month") > F.col("first_month")).alias("returning_customers"))


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of the customers who first bought in one month that bought again in each later month.

    Every cohort has a row for every later month in which anyone bought, also if none of its
    customers did.  These rows are made from the months alone.
    """
    active = customer_facts(spark, sf_dir).select(
        "customer_id", month_start(F.col("purchase_date")).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))  # a customer has one row per month
    counts = materialize(active.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("n")))
    # From here on one row per pair of months.
    months = F.collect_set("month").over(Window.partitionBy(F.lit(0)))
    cohorts = counts.withColumn("months", months).where("month = cohort_month").select(
        "cohort_month", F.col("n").alias("customers"),
        F.explode(F.filter("months", lambda m: m > F.col("cohort_month"))).alias("month"))
    retained = F.coalesce("n", F.lit(0)).cast("bigint")
    return lookup_join(cohorts, counts, ["cohort_month", "month"]).select(
        "cohort_month", "month", "customers", retained.alias("retained_customers"),
        (retained / F.col("customers")).alias("retention"))


def top_customers_by_spend(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    summary = summary_frame(customer_facts(spark, sf_dir))
    top = top_rows(summary, [F.col("spend").desc(), F.col("customer_id").asc()], k)
    return top.select(F.col("position").cast("int"), "customer_id", "spend", "purchases")


def customer_rfm_scores(spark: SparkSession, sf_dir: str,
                        as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and spend scores 1..5 by position in each ordering.

    Positions come from distributed sorts (``global_position``), never from a window
    over all customers in one task.
    """
    # Read by three orderings: written once instead of recomputed for each.
    summary = materialize(summary_frame(customer_facts(spark, sf_dir)).select(
        "customer_id", F.datediff(F.lit(as_of), utc_date(F.col("last_purchased_at")))
        .cast("int").alias("recency_days"), "purchases", "spend"))
    n = summary.count()

    def score(df: DataFrame, order, name: str) -> DataFrame:
        positioned = global_position(df.select("customer_id", *[c for c in df.columns
                                                                 if c != "customer_id"]),
                                     order + [F.col("customer_id").asc()], "__pos")
        return positioned.select("customer_id", F.ceil(5 * F.col("__pos") / F.lit(n))
                                 .cast("int").alias(name))

    r = score(summary.select("customer_id", "recency_days"), [F.col("recency_days").desc()],
              "recency_score")
    f = score(summary.select("customer_id", "purchases"), [F.col("purchases").asc()],
              "frequency_score")
    m = score(summary.select("customer_id", "spend"), [F.col("spend").asc()], "monetary_score")
    return (summary.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")
            .select("customer_id", "recency_days", "purchases", "spend", "recency_score",
                    "frequency_score", "monetary_score"))


def customer_purchase_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average and longest gap between consecutive purchases per repeat customer.

    The average telescopes to (last - first) / (n - 1).  The longest gap is found in
    two steps so that one very active customer never lands in a single task: gaps
    inside each (customer, day), then gaps between that customer's consecutive days.
    """
    facts = customer_facts(spark, sf_dir).select("customer_id", "purchase_date", "purchased_at")
    within = Window.partitionBy("customer_id", "purchase_date").orderBy("purchased_at")
    daily = (facts.withColumn("__gap", days_between(
        F.col("purchased_at"), F.lag("purchased_at").over(within)))
        .groupBy("customer_id", "purchase_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("purchased_at").alias("first_at"),
        F.max("purchased_at").alias("last_at"), F.max("__gap").alias("inner_gap")))
    across = Window.partitionBy("customer_id").orderBy("purchase_date")
    daily = daily.withColumn("__between", days_between(
        F.col("first_at"), F.lag("last_at").over(across)))
    return (daily.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("purchases"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"),
        F.greatest(F.max("inner_gap"), F.max("__between")).alias("max_gap_days"))
        .where(F.col("purchases") >= 2)
        .select("customer_id", "purchases",
                (days_between(F.col("last_at"), F.col("first_at")) / (F.col("purchases") - 1))
                .alias("avg_gap_days"), "max_gap_days"))


def brand_switching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Moves of customers from the brand of one purchase to the brand of their next one.

    Moves inside a customer's day and moves to the customer's next day are found apart, so that
    one very active customer never lands in a single task.
    """
    facts = customer_facts(spark, sf_dir).where(F.col("brand").isNotNull()).select(
        "customer_id", "purchase_date", "purchased_at", "purchase_id", "brand")
    order = F.struct("purchased_at", "purchase_id")
    day = Window.partitionBy("customer_id", "purchase_date").orderBy("purchased_at", "purchase_id")
    within = facts.select("customer_id", F.col("brand").alias("from_brand"), F.lead("brand").over(day).alias("to_brand"))
    daily = facts.groupBy("customer_id", "purchase_date").agg(
        F.min_by("brand", order).alias("first_brand"), F.max_by("brand", order).alias("last_brand"))
    next_day = Window.partitionBy("customer_id").orderBy("purchase_date")
    across = daily.select("customer_id", F.col("last_brand").alias("from_brand"),
                          F.lead("first_brand").over(next_day).alias("to_brand"))
    moves = (within.unionByName(across).where(F.col("to_brand").isNotNull())
             .groupBy("from_brand", "to_brand", "customer_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("from_brand", "to_brand").agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("customers")))
    # One row per pair of brands: a small table.
    return moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("from_brand")))
