"""Reports and lookups agree with plain SQL over the same tables."""

import pytest

from bazaarflow import jobs
from bazaarflow.operators import analytics, lookups, reports, trends
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    (jobs.sales_by_category, reports.SALES_BY_CATEGORY_SQL),
    (jobs.orders_by_seller_country, reports.ORDERS_BY_SELLER_COUNTRY_SQL),
    (jobs.avg_rating_by_product, reports.AVG_RATING_BY_PRODUCT_SQL),
    (jobs.payment_type_distribution, reports.PAYMENT_TYPE_DISTRIBUTION_SQL),
    (jobs.user_order_history, reports.USER_ORDER_HISTORY_SQL),
    (jobs.table_counts, reports.TABLE_COUNTS_SQL),
    (jobs.product_average_rating, lookups.PRODUCT_AVERAGE_RATING_SQL),
    (jobs.user_full_name, lookups.USER_FULL_NAME_SQL),
    (jobs.cart_abandonment, analytics.CART_ABANDONMENT_SQL),
    (jobs.order_total_mismatches, analytics.ORDER_TOTAL_MISMATCHES_SQL),
    (jobs.review_verification_rate_by_seller, analytics.REVIEW_VERIFICATION_RATE_BY_SELLER_SQL),
    (jobs.seller_rating_from_reviews, analytics.SELLER_RATING_FROM_REVIEWS_SQL),
    (jobs.products_never_sold, analytics.PRODUCTS_NEVER_SOLD_SQL),
    (jobs.payment_latency_by_type, analytics.PAYMENT_LATENCY_BY_TYPE_SQL),
    (jobs.delivery_days_by_month, analytics.DELIVERY_DAYS_BY_MONTH_SQL),
    (jobs.category_rating_summary, analytics.CATEGORY_RATING_SUMMARY_SQL),
    (jobs.timeline_anomalies, analytics.TIMELINE_ANOMALIES_SQL),
    (jobs.duplicate_listings, analytics.DUPLICATE_LISTINGS_SQL),
    (jobs.monthly_sales_by_category, analytics.MONTHLY_SALES_BY_CATEGORY_SQL),
    (jobs.sales_rollup_by_period_category, analytics.SALES_ROLLUP_BY_PERIOD_CATEGORY_SQL),
    (jobs.seller_revenue_ranking, analytics.SELLER_REVENUE_RANKING_SQL),
    (jobs.top_products_by_revenue, analytics.TOP_PRODUCTS_BY_REVENUE_SQL),
    (jobs.top_products_per_category, analytics.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (jobs.daily_revenue_running_total, analytics.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    (jobs.order_fulfillment_funnel, analytics.ORDER_FULFILLMENT_FUNNEL_SQL),
    (jobs.shopper_lifetime_value, analytics.SHOPPER_LIFETIME_VALUE_SQL),
    (jobs.cohort_retention, analytics.COHORT_RETENTION_SQL),
    (jobs.rfm_scores, analytics.RFM_SCORES_SQL),
    (jobs.seller_dispatch_sla, analytics.SELLER_DISPATCH_SLA_SQL),
    (jobs.cart_conversion_by_category, analytics.CART_CONVERSION_BY_CATEGORY_SQL),
    (jobs.review_rating_drift, analytics.REVIEW_RATING_DRIFT_SQL),
    (jobs.repeat_purchase_gap, analytics.REPEAT_PURCHASE_GAP_SQL),
    (jobs.basket_size_distribution, trends.BASKET_SIZE_DISTRIBUTION_SQL),
    (jobs.seller_cohort_revenue, trends.SELLER_COHORT_REVENUE_SQL),
    (jobs.seller_monthly_settlement, trends.SELLER_MONTHLY_SETTLEMENT_SQL),
    (jobs.product_stockout_risk, trends.PRODUCT_STOCKOUT_RISK_SQL),
    (jobs.warehouse_monthly_scorecard, trends.WAREHOUSE_MONTHLY_SCORECARD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same_rows(rows_of_spark(job(spark, sf_dir)), rows_of_duck(duck, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same_rows(rows_of_spark(job(spark, odd_dir)), rows_of_duck(duck_odd, sql))


def test_history_sorted_newest_first(spark, sf_dir):
    rows = jobs.user_order_history(spark, sf_dir).collect()
    keys = [(r["order_date"], -r["order_id"]) for r in rows]
    assert keys == sorted(keys, reverse=True)
