"""Physical plans stay in the JVM, avoid cartesian products and push filters to scans."""

import pytest

from spokes.plans import catalog, customers, feeds, purchases, sales


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    catalog.brand_margin_summary, catalog.resolve_placeholder_products, catalog.top_priced_per_line,
    catalog.price_percentiles_by_brand, purchases.settled_purchases, sales.revenue_by_brand_month,
    sales.moving_avg_daily_revenue, customers.customer_purchase_gaps, feeds.load_feed,
    feeds.feed_delivery_report,
])
def test_no_python_or_cartesian(spark, tiny, job):
    plan = physical(job(spark, tiny))
    for banned in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                   "BroadcastNestedLoopJoin"]:
        assert banned not in plan


def test_filters_and_columns_reach_the_scan(spark, tiny):
    plan = physical(catalog.filter_catalog(spark, tiny))
    assert "PushedFilters: [IsNotNull(list_price), GreaterThanOrEqual(list_price,500.00)" in plan
    facts_plan = physical(sales.price_vs_list_deviation(spark, tiny))
    assert "note" not in facts_plan.split("ReadSchema")[1].split("\n")[0]


def test_rank_limit_runs_before_the_shuffle(spark, tiny):
    plan = physical(catalog.top_priced_per_line(spark, tiny))
    assert "WindowGroupLimit" in plan
