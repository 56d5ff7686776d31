"""Every job that has reference SQL returns exactly what the SQL returns."""

import pytest

from spokes.plans import analytics, catalog, catalog_sql, customers, purchases, purchases_sql, restatement, sales
from tests.helpers import duck_rows, rows_of

PAIRS = {
    "clean_products": (catalog.clean_products, catalog_sql.CLEAN_PRODUCTS_SQL),
    "dedupe_products": (catalog.dedupe_products, catalog_sql.DEDUPE_PRODUCTS_SQL),
    "validate_products": (catalog.validate_products, catalog_sql.VALIDATE_PRODUCTS_SQL),
    "duplicate_product_ids": (catalog.duplicate_product_ids, catalog_sql.DUPLICATE_PRODUCT_IDS_SQL),
    "resolve_placeholder_products": (catalog.resolve_placeholder_products,
                                     catalog_sql.RESOLVE_PLACEHOLDER_PRODUCTS_SQL),
    "product_alias_groups": (catalog.product_alias_groups, catalog_sql.PRODUCT_ALIAS_GROUPS_SQL),
    "cost_conflicts": (catalog.cost_conflicts, catalog_sql.COST_CONFLICTS_SQL),
    "filter_catalog": (catalog.filter_catalog, catalog_sql.FILTER_CATALOG_SQL),
    "product_margins": (catalog.product_margins, catalog_sql.PRODUCT_MARGINS_SQL),
    "summarize_by_brand_line": (catalog.summarize_by_brand_line,
                                catalog_sql.SUMMARIZE_BY_BRAND_LINE_SQL),
    "rollup_brand_line_class": (catalog.rollup_brand_line_class,
                                catalog_sql.ROLLUP_BRAND_LINE_CLASS_SQL),
    "cube_brand_size": (catalog.cube_brand_size, catalog_sql.CUBE_BRAND_SIZE_SQL),
    "pivot_line_by_size": (catalog.pivot_line_by_size, catalog_sql.PIVOT_LINE_BY_SIZE_SQL),
    "price_band_histogram": (catalog.price_band_histogram, catalog_sql.PRICE_BAND_HISTOGRAM_SQL),
    "top_priced_products": (catalog.top_priced_products, catalog_sql.TOP_PRICED_PRODUCTS_SQL),
    "top_priced_per_line": (catalog.top_priced_per_line, catalog_sql.TOP_PRICED_PER_LINE_SQL),
    "brand_margin_summary": (catalog.brand_margin_summary, catalog_sql.BRAND_MARGIN_SUMMARY_SQL),
    "price_percentiles_by_brand": (catalog.price_percentiles_by_brand,
                                   catalog_sql.PRICE_PERCENTILES_BY_BRAND_SQL),
    "margin_outliers_by_line": (catalog.margin_outliers_by_line,
                                catalog_sql.MARGIN_OUTLIERS_BY_LINE_SQL),
    "settled_purchases": (purchases.settled_purchases, purchases_sql.SETTLED_PURCHASES_SQL),
    "duplicate_purchase_records": (purchases.duplicate_purchase_records,
                                   purchases_sql.DUPLICATE_PURCHASE_RECORDS_SQL),
    "late_arrivals_by_day": (purchases.late_arrivals_by_day, purchases_sql.LATE_ARRIVALS_BY_DAY_SQL),
    "unknown_product_purchases": (purchases.unknown_product_purchases,
                                  purchases_sql.UNKNOWN_PRODUCT_PURCHASES_SQL),
    "revenue_by_brand_month": (sales.revenue_by_brand_month, purchases_sql.REVENUE_BY_BRAND_MONTH_SQL),
    "brand_revenue_share_by_month": (sales.brand_revenue_share_by_month,
                                     purchases_sql.BRAND_REVENUE_SHARE_BY_MONTH_SQL),
    "brand_revenue_year_over_year": (sales.brand_revenue_year_over_year,
                                     purchases_sql.BRAND_REVENUE_YEAR_OVER_YEAR_SQL),
    "cancellation_rate_by_brand": (sales.cancellation_rate_by_brand,
                                   purchases_sql.CANCELLATION_RATE_BY_BRAND_SQL),
    "online_share_by_month": (sales.online_share_by_month, purchases_sql.ONLINE_SHARE_BY_MONTH_SQL),
    "hourly_purchase_profile": (sales.hourly_purchase_profile,
                                purchases_sql.HOURLY_PURCHASE_PROFILE_SQL),
    "margin_by_line_class": (sales.margin_by_line_class, purchases_sql.MARGIN_BY_LINE_CLASS_SQL),
    "top_products_per_brand": (sales.top_products_per_brand, purchases_sql.TOP_PRODUCTS_PER_BRAND_SQL),
    "running_revenue_by_day": (sales.running_revenue_by_day, purchases_sql.RUNNING_REVENUE_BY_DAY_SQL),
    "moving_avg_daily_revenue": (sales.moving_avg_daily_revenue,
                                 purchases_sql.MOVING_AVG_DAILY_REVENUE_SQL),
    "products_never_sold": (sales.products_never_sold, purchases_sql.PRODUCTS_NEVER_SOLD_SQL),
    "price_vs_list_deviation": (sales.price_vs_list_deviation,
                                purchases_sql.PRICE_VS_LIST_DEVIATION_SQL),
    "run_catalog_sql": (sales.run_catalog_sql, purchases_sql.RUN_CATALOG_SQL_SQL),
    "customer_purchase_summary": (customers.customer_purchase_summary,
                                  purchases_sql.CUSTOMER_PURCHASE_SUMMARY_SQL),
    "new_and_returning_customers": (customers.new_and_returning_customers,
                                    purchases_sql.NEW_AND_RETURNING_CUSTOMERS_SQL),
    "top_customers_by_spend": (customers.top_customers_by_spend,
                               purchases_sql.TOP_CUSTOMERS_BY_SPEND_SQL),
    "customer_rfm_scores": (customers.customer_rfm_scores, purchases_sql.CUSTOMER_RFM_SCORES_SQL),
    "customer_purchase_gaps": (customers.customer_purchase_gaps,
                               purchases_sql.CUSTOMER_PURCHASE_GAPS_SQL),
    "co_purchased_product_pairs": (analytics.co_purchased_product_pairs,
                                   purchases_sql.CO_PURCHASED_PRODUCT_PAIRS_SQL),
    "brand_switching": (customers.brand_switching, purchases_sql.BRAND_SWITCHING_SQL),
    "customer_cohort_retention": (customers.customer_cohort_retention,
                                  purchases_sql.CUSTOMER_COHORT_RETENTION_SQL),
    "monthly_revenue_restatement": (restatement.monthly_revenue_restatement,
                                    purchases_sql.MONTHLY_REVENUE_RESTATEMENT_SQL),
    "frequent_product_sets": (analytics.frequent_product_sets, purchases_sql.FREQUENT_PRODUCT_SETS_SQL),
}

WRITERS = {
    "build_purchase_facts": (purchases.build_purchase_facts, purchases_sql.BUILD_PURCHASE_FACTS_SQL),
    "load_purchases": (purchases.load_purchases, purchases_sql.LOAD_PURCHASES_SQL),
    "validate_purchases": (purchases.validate_purchases, purchases_sql.VALIDATE_PURCHASES_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_reference_on_odd_tables(spark, odd, name):
    job, sql = PAIRS[name]
    got = job(spark, odd)
    cols, expected = duck_rows(odd, sql)
    assert got.columns == cols
    assert rows_of(got) == expected


@pytest.mark.parametrize("name", ["brand_margin_summary", "build_purchase_facts", "customer_rfm_scores",
                                  "top_priced_per_line", "moving_avg_daily_revenue"])
def test_matches_reference_on_generated_tables(spark, tiny, name):
    job, sql = {**PAIRS, **WRITERS}[name]
    if name in WRITERS:
        import tempfile
        got = job(spark, tiny, out_dir=tempfile.mkdtemp(prefix="run-"))
    else:
        got = job(spark, tiny)
    cols, expected = duck_rows(tiny, sql)
    assert got.columns == cols
    assert rows_of(got) == expected


@pytest.mark.parametrize("name", sorted(WRITERS))
def test_writers_read_back_what_the_reference_returns(spark, odd, scratch, name):
    job, sql = WRITERS[name]
    got = job(spark, odd, out_dir=scratch)
    cols, expected = duck_rows(odd, sql)
    assert got.columns == cols
    assert rows_of(got) == expected
