"""The SQL surface: tables, reports and lookup functions callable by name.

Registers each operational table and the four standing reports as temporary
views, and the two lookups as SQL functions, so analysts can query them from
Spark SQL.  Registration replaces earlier definitions, so it can be repeated.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from bazaarflow.operators import reports
from bazaarflow.sources.reader import Tables
from bazaarflow.sources.schemas import OPERATIONAL

REPORT_VIEWS = {
    "v_sales_by_category": reports.sales_by_category,
    "v_orders_by_seller_country": reports.orders_by_seller_country,
    "v_avg_rating_by_product": reports.avg_rating_by_product,
    "v_payment_type_distribution": reports.payment_type_distribution,
}

# SQL functions over the registered views.  The rating function rounds the
# mean to four places and then to two; the name function treats a missing
# part as empty text and returns '' for an unknown shopper.
FUNCTION_DDL = (
    """
CREATE OR REPLACE TEMPORARY FUNCTION product_average_rating(pid BIGINT)
RETURNS DECIMAL(3,2)
RETURN SELECT CASE WHEN COUNT(*) = 0 THEN NULL ELSE CAST(
         CAST(((CAST((20000 * SUM(rating) + COUNT(*)) DIV (2 * COUNT(*)) AS BIGINT) + 50) DIV 100) AS DECIMAL(20,0)) / 100
         AS DECIMAL(3,2)) END
       FROM reviews WHERE product_id = pid
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION user_full_name(uid BIGINT)
RETURNS STRING
RETURN SELECT COALESCE(MAX(CONCAT(COALESCE(first_name, ''), ' ', COALESCE(last_name, ''))), '')
       FROM shoppers WHERE user_id = uid
""",
    """
CREATE OR REPLACE TEMPORARY FUNCTION user_orders(uid BIGINT)
RETURNS TABLE (order_id BIGINT, order_date TIMESTAMP_NTZ, order_status STRING,
               total_amount DECIMAL(12,2), product_id BIGINT, product_name STRING,
               unit_price DECIMAL(10,2), quantity INT)
RETURN SELECT o.order_id, o.order_date, o.order_status, o.total_amount,
              l.product_id, p.name, l.unit_price, l.quantity
       FROM shop_orders o
       LEFT JOIN order_lines l ON o.order_id = l.order_id
       LEFT JOIN products p ON l.product_id = p.product_id
       WHERE o.user_id = uid
""",
)


def register_sql_surface(spark: SparkSession, t: Tables) -> list[str]:
    """Register tables, report views and functions; returns the view names."""
    names = []
    for spec in OPERATIONAL:
        t[spec.name].createOrReplaceTempView(spec.name)
        names.append(spec.name)
    for view, report in REPORT_VIEWS.items():
        report(t).createOrReplaceTempView(view)
        names.append(view)
    for ddl in FUNCTION_DDL:
        spark.sql(ddl)
    return names
