"""Business reports over sales, shoppers, sellers, reviews and fulfilment.

Each report is one declarative plan.  Sales reports start from
:func:`bazaarflow.operators.sales.sales_rows`; anything grouped by product or
shopper relies on partial (map-side) aggregation, so a best-selling product or
a reseller account with a large share of rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.functions.columns import (
    days_between_dates,
    hours_between,
    lower_trim,
    month_start,
    stored_rating,
)
from bazaarflow.operators.sales import (
    order_line_totals,
    purchase_amounts,
    purchase_orders,
    purchases,
    sales_rows,
)
from bazaarflow.plans.identity import previous_in_group
from bazaarflow.plans.parts import num_parts
from bazaarflow.plans.ranking import rank_within_all
from bazaarflow.plans.storage import cut_lineage
from bazaarflow.sources.reader import Tables

# Reference date for recency: the day after the last day of order data.
RECENCY_AS_OF = "2026-01-01"


def cart_abandonment(t: Tables) -> DataFrame:
    """Per cart: lines, lines with products the shopper never bought, their value."""
    bought = purchases(t).withColumn("_bought", F.lit(True))
    prices = t.products.select("product_id", "price")
    lines = (
        t.cart_lines.select("cart_id", "product_id", "quantity")
        .join(t.carts.select("cart_id", "user_id"), "cart_id")
        .join(bought, ["user_id", "product_id"], "left")
        .join(prices, "product_id", "left")
    )
    per_cart = lines.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("cart_lines"),
        F.count(F.when(F.col("_bought").isNull(), 1)).alias("not_bought_lines"),
        F.sum(
            F.when(
                F.col("_bought").isNull(),
                F.coalesce(F.col("quantity") * F.col("price"), F.lit(0)),
            )
        ).alias("_value"),
    )
    return (
        t.carts.select("cart_id", "user_id")
        .join(per_cart, "cart_id", "left")
        .select(
            "cart_id",
            "user_id",
            F.coalesce(F.col("cart_lines"), F.lit(0)).cast("long").alias("cart_lines"),
            F.coalesce(F.col("not_bought_lines"), F.lit(0)).cast("long").alias("not_bought_lines"),
            F.coalesce(F.col("_value"), F.lit(0)).cast("decimal(38,2)").alias("not_bought_value"),
        )
    )


CART_ABANDONMENT_SQL = """
WITH bought AS (
  SELECT DISTINCT o.user_id, l.product_id FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_status IN ('Completed','Shipped','Delivered')),
lines AS (
  SELECT cl.cart_id, c.user_id, cl.quantity, p.price, b.user_id IS NULL AS nb
  FROM cart_lines cl JOIN carts c ON cl.cart_id = c.cart_id
  LEFT JOIN bought b ON b.user_id = c.user_id AND b.product_id = cl.product_id
  LEFT JOIN products p ON p.product_id = cl.product_id)
SELECT c.cart_id, c.user_id,
       COUNT(l.cart_id) AS cart_lines,
       COUNT(CASE WHEN l.nb THEN 1 END) AS not_bought_lines,
       CAST(COALESCE(SUM(CASE WHEN l.nb THEN COALESCE(l.quantity * l.price, 0) END), 0) AS DECIMAL(38,2)) AS not_bought_value
FROM carts c LEFT JOIN lines l ON c.cart_id = l.cart_id
GROUP BY c.cart_id, c.user_id
"""


def order_total_mismatches(t: Tables) -> DataFrame:
    """Orders with lines whose stored total differs from the sum of the lines."""
    totals = order_line_totals(t.order_lines)
    return (
        t.shop_orders.select("order_id", F.col("total_amount").alias("stored_total"))
        .join(totals, "order_id")
        .withColumn("computed_total", F.col("lines_total").cast("decimal(38,2)"))
        .filter(F.col("stored_total") != F.col("computed_total"))
        .select(
            "order_id",
            "stored_total",
            "computed_total",
            (F.col("computed_total") - F.col("stored_total")).cast("decimal(38,2)").alias("difference"),
        )
    )


ORDER_TOTAL_MISMATCHES_SQL = """
SELECT o.order_id, o.total_amount AS stored_total,
       CAST(s.t AS DECIMAL(38,2)) AS computed_total,
       CAST(s.t - o.total_amount AS DECIMAL(38,2)) AS difference
FROM shop_orders o
JOIN (SELECT order_id, SUM(unit_price * quantity) AS t FROM order_lines GROUP BY order_id) s
  ON o.order_id = s.order_id
WHERE o.total_amount <> s.t
"""


def review_verification_rate_by_seller(t: Tables) -> DataFrame:
    """Share of each seller's product reviews written by a verified buyer."""
    bought = purchases(t).withColumn("_verified", F.lit(1))
    return (
        t.reviews.select("user_id", "product_id")
        .join(t.products.select("product_id", "seller_id"), "product_id")
        .join(bought, ["user_id", "product_id"], "left")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("_verified").alias("verified"),
        )
        .withColumn("verified_share", F.col("verified") / F.col("reviews"))
    )


REVIEW_VERIFICATION_RATE_BY_SELLER_SQL = """
WITH bought AS (
  SELECT DISTINCT o.user_id, l.product_id FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_status IN ('Completed','Shipped','Delivered'))
SELECT p.seller_id, COUNT(*) AS reviews, COUNT(b.user_id) AS verified,
       COUNT(b.user_id) / COUNT(*) AS verified_share
FROM reviews r JOIN products p ON r.product_id = p.product_id
LEFT JOIN bought b ON b.user_id = r.user_id AND b.product_id = r.product_id
GROUP BY p.seller_id
"""


def seller_rating_from_reviews(t: Tables) -> DataFrame:
    """Mean review rating of each seller's products, rounded half up once."""
    return (
        t.reviews.select("product_id", "rating")
        .join(t.products.select("product_id", "seller_id"), "product_id")
        .groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("review_count"), F.sum("rating").alias("_s"))
        .select(
            "seller_id",
            "review_count",
            stored_rating(F.col("_s"), F.col("review_count")).alias("rating_avg"),
        )
    )


SELLER_RATING_FROM_REVIEWS_SQL = """
SELECT p.seller_id, COUNT(*) AS review_count,
       CAST(((200 * SUM(r.rating) + COUNT(*)) // (2 * COUNT(*))) / 100.0 AS DECIMAL(3,2)) AS rating_avg
FROM reviews r JOIN products p ON r.product_id = p.product_id
GROUP BY p.seller_id
"""


def products_never_sold(t: Tables) -> DataFrame:
    """Products that appear on no order line at all."""
    return t.products.select("product_id", "name", "seller_id", "stock_qty").join(
        t.order_lines.select("product_id"), "product_id", "left_anti"
    )


PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_id, name, seller_id, stock_qty FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""


def payment_latency_by_type(t: Tables) -> DataFrame:
    """Paid payments per type and the mean hours from order to payment."""
    return (
        t.payments.filter(F.col("paid_at").isNotNull())
        .select("order_id", "payment_type", "paid_at")
        .join(t.shop_orders.select("order_id", "order_date"), "order_id")
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.avg(hours_between(F.col("order_date"), F.col("paid_at"))).alias("avg_hours"),
        )
    )


PAYMENT_LATENCY_BY_TYPE_SQL = """
SELECT p.payment_type, COUNT(*) AS payments,
       AVG(epoch_us(p.paid_at) - epoch_us(o.order_date)) / 3600000000.0 AS avg_hours
FROM payments p JOIN shop_orders o ON p.order_id = o.order_id
WHERE p.paid_at IS NOT NULL
GROUP BY p.payment_type
"""


def delivery_days_by_month(t: Tables) -> DataFrame:
    """Dispatched shipments per month; mean and longest days from order."""
    return (
        t.shipments.filter(F.col("shipped_at").isNotNull())
        .select("order_id", "shipped_at")
        .join(t.shop_orders.select("order_id", "order_date"), "order_id")
        .withColumn("_days", days_between_dates(F.col("order_date"), F.col("shipped_at")))
        .groupBy(month_start(F.col("shipped_at")).alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.avg("_days").alias("avg_days"),
            F.max("_days").alias("max_days"),
        )
    )


DELIVERY_DAYS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', s.shipped_at) AS DATE) AS month_start, COUNT(*) AS shipments,
       AVG(CAST(s.shipped_at AS DATE) - CAST(o.order_date AS DATE)) AS avg_days,
       CAST(MAX(CAST(s.shipped_at AS DATE) - CAST(o.order_date AS DATE)) AS INTEGER) AS max_days
FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id
WHERE s.shipped_at IS NOT NULL
GROUP BY 1
"""


def category_rating_summary(t: Tables) -> DataFrame:
    """Review rows and mean rating per product category; NULL is a group."""
    return (
        t.reviews.select("product_id", "rating")
        .join(t.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg(F.col("rating").cast("double")).alias("avg_rating"),
        )
    )


CATEGORY_RATING_SUMMARY_SQL = """
SELECT p.category_id, COUNT(*) AS reviews, AVG(CAST(r.rating AS DOUBLE)) AS avg_rating
FROM reviews r JOIN products p ON r.product_id = p.product_id
GROUP BY p.category_id
"""


def timeline_anomalies(t: Tables) -> DataFrame:
    """Payments and shipments dated before their order."""
    parts = num_parts(t.shop_orders, t.payments, t.shipments)
    orders = t.shop_orders.select("order_id", "order_date").repartition(parts, "order_id")

    def early(df: DataFrame, kind: str, id_col: str, time_col: str) -> DataFrame:
        return (
            df.select(id_col, "order_id", time_col)
            .repartition(parts, "order_id")
            .join(orders, "order_id")
            .filter(F.col(time_col) < F.col("order_date"))
            .select(
                F.lit(kind).alias("kind"),
                F.col(id_col).alias("event_id"),
                "order_id",
                hours_between(F.col(time_col), F.col("order_date")).alias("hours_early"),
            )
        )

    return early(t.payments, "payment_before_order", "payment_id", "paid_at").unionByName(
        early(t.shipments, "shipment_before_order", "shipment_id", "shipped_at")
    )


TIMELINE_ANOMALIES_SQL = """
SELECT 'payment_before_order' AS kind, p.payment_id AS event_id, p.order_id,
       (epoch_us(o.order_date) - epoch_us(p.paid_at)) / 3600000000.0 AS hours_early
FROM payments p JOIN shop_orders o ON p.order_id = o.order_id WHERE p.paid_at < o.order_date
UNION ALL
SELECT 'shipment_before_order', s.shipment_id, s.order_id,
       (epoch_us(o.order_date) - epoch_us(s.shipped_at)) / 3600000000.0
FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id WHERE s.shipped_at < o.order_date
"""


def duplicate_listings(t: Tables) -> DataFrame:
    """Product names (case and outer blanks ignored) listed by several sellers."""
    # Two plain aggregations (per name and seller, then per name) count
    # distinct sellers without expanding rows for a distinct aggregate.
    per_seller = (
        t.products.withColumn("name_key", lower_trim(F.col("name")))
        .groupBy("name_key", "seller_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("price").alias("_lo"), F.max("price").alias("_hi"))
    )
    return (
        per_seller.groupBy("name_key")
        .agg(
            F.sum("_n").cast("long").alias("products"),
            F.count("seller_id").alias("sellers"),
            F.min("_lo").alias("min_price"),
            F.max("_hi").alias("max_price"),
        )
        .filter(F.col("sellers") >= 2)
    )


DUPLICATE_LISTINGS_SQL = """
SELECT trim(lower(name), ' ') AS name_key, COUNT(*) AS products, COUNT(DISTINCT seller_id) AS sellers,
       MIN(price) AS min_price, MAX(price) AS max_price
FROM products GROUP BY 1 HAVING COUNT(DISTINCT seller_id) >= 2
"""


def monthly_sales_by_category(t: Tables) -> DataFrame:
    """Revenue, units and distinct orders per month and category.

    Lines are first summed per (month, category, order), so the distinct
    order count is a plain count of those rows and no row is expanded for a
    distinct aggregate.
    """
    sales = sales_rows(t).select("order_id", "order_date", "category_id", "amount", "quantity")
    per_order = sales.repartition(num_parts(t.order_lines), "order_id").groupBy(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        "category_id",
        "order_id",
    ).agg(F.sum("amount").alias("_revenue"), F.sum("quantity").alias("_units"))
    return per_order.groupBy("year", "month", "category_id").agg(
        F.sum("_revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("_units").cast("long").alias("units"),
        F.count("order_id").alias("orders"),
    )


SALES_ROWS_SQL = """
WITH sales AS (
  SELECT l.order_id, l.product_id, l.unit_price, l.quantity, o.user_id, o.order_date,
         p.seller_id, p.category_id, l.unit_price * l.quantity AS amount
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  JOIN products p ON l.product_id = p.product_id)
"""

MONTHLY_SALES_BY_CATEGORY_SQL = SALES_ROWS_SQL + """
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month, category_id,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue, SUM(quantity) AS units,
       COUNT(DISTINCT order_id) AS orders
FROM sales GROUP BY 1, 2, 3
"""


def sales_rollup_by_period_category(t: Tables) -> DataFrame:
    """Revenue by (year, quarter, category) with rollup subtotals and total.

    level 0 = (year, quarter, category), 1 = (year, quarter), 2 = (year),
    3 = grand total; it tells a subtotal from a NULL category.
    """
    rolled = (
        sales_rows(t)
        .withColumn("year", F.year("order_date"))
        .withColumn("quarter", F.quarter("order_date"))
        .rollup("year", "quarter", "category_id")
        .agg(
            F.sum("amount").cast("decimal(38,2)").alias("revenue"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, 0)
        .when(F.col("_gid") == 1, 1)
        .when(F.col("_gid") == 3, 2)
        .otherwise(3)
    )
    return rolled.select(
        level.cast("int").alias("level"),
        F.col("year").cast("int"),
        F.col("quarter").cast("int"),
        "category_id",
        "revenue",
    )


SALES_ROLLUP_BY_PERIOD_CATEGORY_SQL = SALES_ROWS_SQL + """
SELECT CAST(CASE grouping(year(order_date), quarter(order_date), category_id)
            WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
       category_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM sales
GROUP BY ROLLUP (year(order_date), quarter(order_date), category_id)
"""


def seller_revenue_ranking(t: Tables) -> DataFrame:
    """Each seller's revenue and its rank within its country (ties share).

    The window sorts one short row for each seller, never their sales.
    """
    revenue = sales_rows(t).groupBy("seller_id").agg(
        F.sum("amount").cast("decimal(38,2)").alias("revenue")
    )
    ranked = revenue.join(t.sellers.select("seller_id", "country"), "seller_id")
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc())
    return ranked.select(
        "seller_id", "country", "revenue", F.rank().over(w).cast("int").alias("country_rank")
    )


SELLER_REVENUE_RANKING_SQL = SALES_ROWS_SQL + """
, rev AS (SELECT seller_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue FROM sales GROUP BY seller_id)
SELECT r.seller_id, s.country, r.revenue,
       CAST(RANK() OVER (PARTITION BY s.country ORDER BY r.revenue DESC) AS INTEGER) AS country_rank
FROM rev r JOIN sellers s ON r.seller_id = s.seller_id
"""


def top_products_by_revenue(t: Tables, limit: int = 100) -> DataFrame:
    """The products with the highest revenue, ranked (ties by smaller id)."""
    revenue = sales_rows(t).groupBy("product_id").agg(
        F.sum("amount").cast("decimal(38,2)").alias("revenue")
    )
    # Top-k: each partition keeps its best `limit` rows before one merge.
    top = revenue.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(limit)
    names = t.products.select("product_id", "name")
    w = Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return top.join(names, "product_id").select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "name", "revenue"
    )


TOP_PRODUCTS_BY_REVENUE_SQL = SALES_ROWS_SQL + """
, rev AS (SELECT product_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue FROM sales GROUP BY product_id),
ranked AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue FROM rev)
SELECT r.rank, r.product_id, p.name, r.revenue FROM ranked r JOIN products p ON r.product_id = p.product_id
WHERE r.rank <= 100
"""


def top_products_per_category(t: Tables, limit: int = 10) -> DataFrame:
    """The best-selling products by units within each category."""
    units = (
        sales_rows(t)
        .filter(F.col("category_id").isNotNull())
        .groupBy("category_id", "product_id")
        .agg(F.sum("quantity").cast("long").alias("units"))
    )
    w = Window.partitionBy("category_id").orderBy(F.col("units").desc(), F.col("product_id").asc())
    # A rank filter over a window is planned as a per-partition group limit
    # before the shuffle, so each category ships at most `limit` rows per task.
    return (
        units.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= limit)
        .select("category_id", "rank", "product_id", "units")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = SALES_ROWS_SQL + """
, u AS (SELECT category_id, product_id, SUM(quantity) AS units FROM sales
        WHERE category_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT category_id, CAST(ROW_NUMBER() OVER (PARTITION BY category_id ORDER BY units DESC, product_id) AS INTEGER) AS rank,
             product_id, units FROM u)
SELECT * FROM r WHERE rank <= 10
"""


def daily_revenue_running_total(t: Tables) -> DataFrame:
    """Revenue per order day and its running total from the first day.

    The running total is a window over one row per day, which is small
    whatever the size of the sales table.
    """
    daily = sales_rows(t).groupBy(F.to_date("order_date").alias("order_day")).agg(
        F.sum("amount").cast("decimal(38,2)").alias("revenue")
    )
    w = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn(
        "running_revenue", F.sum("revenue").over(w).cast("decimal(38,2)")
    )


DAILY_REVENUE_RUNNING_TOTAL_SQL = SALES_ROWS_SQL + """
, d AS (SELECT CAST(order_date AS DATE) AS order_day, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue FROM sales GROUP BY 1)
SELECT order_day, revenue,
       CAST(SUM(revenue) OVER (ORDER BY order_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_revenue
FROM d
"""


def order_fulfillment_funnel(t: Tables) -> DataFrame:
    """Distinct orders per (order, payment, shipment) status combination."""
    return (
        t.shop_orders.select("order_id", "order_status")
        .join(t.payments.select("order_id", "payment_status"), "order_id", "left")
        .join(t.shipments.select("order_id", "shipment_status"), "order_id", "left")
        .groupBy("order_status", "payment_status", "shipment_status")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


ORDER_FULFILLMENT_FUNNEL_SQL = """
SELECT o.order_status, p.payment_status, s.shipment_status, COUNT(DISTINCT o.order_id) AS orders
FROM shop_orders o
LEFT JOIN payments p ON o.order_id = p.order_id
LEFT JOIN shipments s ON o.order_id = s.order_id
GROUP BY 1, 2, 3
"""


def shopper_lifetime_value(t: Tables) -> DataFrame:
    """Per shopper: purchase orders, first and last purchase, total spent."""
    per_order = _per_purchase_order(t)
    return per_order.groupBy("user_id").agg(
        F.count("order_id").alias("purchase_orders"),
        F.min("_first").alias("first_purchase"),
        F.max("_last").alias("last_purchase"),
        F.sum("_amount").cast("decimal(38,2)").alias("spent"),
    )


def _per_purchase_order(t: Tables) -> DataFrame:
    """One row per (shopper, purchase order id): first and last order time
    and amount.  Per-shopper reports aggregate these rows, so a distinct
    order count is a plain count and needs no row expansion."""
    return purchase_amounts(t).groupBy("user_id", "order_id").agg(
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
        F.sum("amount").alias("_amount"),
    )


PURCHASE_AMOUNTS_SQL = """
WITH lt AS (SELECT order_id, SUM(unit_price * quantity) AS t FROM order_lines GROUP BY order_id),
po AS (
  SELECT o.order_id, o.user_id, o.order_date, COALESCE(lt.t, 0) AS amount
  FROM shop_orders o LEFT JOIN lt ON o.order_id = lt.order_id
  WHERE o.order_status IN ('Completed','Shipped','Delivered'))
"""

SHOPPER_LIFETIME_VALUE_SQL = PURCHASE_AMOUNTS_SQL + """
SELECT user_id, COUNT(DISTINCT order_id) AS purchase_orders, MIN(order_date) AS first_purchase,
       MAX(order_date) AS last_purchase, CAST(SUM(amount) AS DECIMAL(38,2)) AS spent
FROM po GROUP BY user_id
"""


def cohort_retention(t: Tables) -> DataFrame:
    """Shoppers by month of first purchase and how many buy in later months."""
    active = (
        purchase_orders(t)
        .select("user_id", month_start(F.col("order_date")).alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12
        + F.month("month")
        - F.month("cohort_month")
    ).cast("int")
    return (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_shoppers"))
        .join(sizes, "cohort_month")
    )


COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM shop_orders
  WHERE order_status IN ('Completed','Shipped','Delivered')),
c AS (SELECT user_id, MIN(month) AS cohort_month FROM a GROUP BY user_id),
sz AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       COUNT(DISTINCT a.user_id) AS active_shoppers, MAX(sz.cohort_size) AS cohort_size
FROM a JOIN c ON a.user_id = c.user_id JOIN sz ON sz.cohort_month = c.cohort_month
GROUP BY 1, 2
"""


def shopper_rfm(t: Tables, as_of: str = RECENCY_AS_OF) -> DataFrame:
    """Per buying shopper: recency_days, frequency and monetary value."""
    return _per_purchase_order(t).groupBy("user_id").agg(
        F.datediff(F.to_date(F.lit(as_of)), F.max(F.to_date("_last"))).alias("recency_days"),
        F.count("order_id").alias("frequency"),
        F.sum("_amount").cast("decimal(38,2)").alias("monetary"),
    )


def rfm_scores(t: Tables, as_of: str = RECENCY_AS_OF) -> DataFrame:
    """RFM values per shopper, each scored 1-5 by rank; ties share scores.

    score = 1 + floor(5 (r - 1) / n), where r is 1 + the number of shoppers
    strictly worse.  Ranks come from a histogram of distinct values with a
    chunked running count, not from one window over every shopper.  The
    per-shopper values are materialised once, so the three ranks read them
    instead of recomputing the purchase aggregate each time.
    """
    rfm = cut_lineage(shopper_rfm(t, as_of))
    scored = rank_within_all(
        rfm,
        {
            "_r": ("recency_days", True),
            "_f": ("frequency", False),
            "_m": ("monetary", False),
        },
    )

    def score(r: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(r) - 1) / F.col("_n"))).cast("int")

    return scored.select(
        "user_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        score("_r").alias("r_score"),
        score("_f").alias("f_score"),
        score("_m").alias("m_score"),
    )


RFM_SCORES_SQL = PURCHASE_AMOUNTS_SQL + """
, u AS (
  SELECT user_id, CAST(DATE '2026-01-01' - MAX(CAST(order_date AS DATE)) AS INTEGER) AS recency_days,
         COUNT(DISTINCT order_id) AS frequency, CAST(SUM(amount) AS DECIMAL(38,2)) AS monetary
  FROM po GROUP BY user_id),
r AS (
  SELECT *, RANK() OVER (ORDER BY recency_days DESC) AS rr, RANK() OVER (ORDER BY frequency) AS fr,
         RANK() OVER (ORDER BY monetary) AS mr, COUNT(*) OVER () AS n FROM u)
SELECT user_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS INTEGER) AS m_score
FROM r
"""


# Days from order to dispatch that still count as prompt.
PROMPT_DISPATCH_DAYS = 3


def seller_dispatch_sla(t: Tables, prompt_days: int = PROMPT_DISPATCH_DAYS) -> DataFrame:
    """Per seller: dispatched shipments of orders holding the seller's
    products, and how many left within ``prompt_days`` days of the order.

    A shipment counts once for every seller with a product on its order.
    Days run between calendar dates; a shipment dated before its order is
    not prompt.  Distinct (order, seller) pairs are formed first, so a
    seller's share of lines never reaches one task whole.
    """
    parts = num_parts(t.order_lines, t.shipments, t.shop_orders)
    order_sellers = (
        t.order_lines.select("order_id", "product_id")
        .join(t.products.select("product_id", "seller_id"), "product_id")
        .filter(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .repartition(parts, "order_id")
        .distinct()
    )
    dispatched = (
        t.shipments.filter(F.col("shipped_at").isNotNull())
        .select("order_id", "shipped_at")
        .repartition(parts, "order_id")
        .join(t.shop_orders.select("order_id", "order_date").repartition(parts, "order_id"), "order_id")
        .withColumn("_days", days_between_dates(F.col("order_date"), F.col("shipped_at")))
    )
    prompt = F.col("_days").between(0, prompt_days)
    return (
        dispatched.join(order_sellers, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("dispatched_shipments"),
            F.count(F.when(prompt, 1)).alias("prompt_shipments"),
        )
        .withColumn(
            "prompt_share", (F.col("prompt_shipments") / F.col("dispatched_shipments")).cast("double")
        )
    )


SELLER_DISPATCH_SLA_SQL = """
WITH os AS (
  SELECT DISTINCT l.order_id, p.seller_id FROM order_lines l JOIN products p ON l.product_id = p.product_id
  WHERE p.seller_id IS NOT NULL),
d AS (
  SELECT s.order_id, CAST(s.shipped_at AS DATE) - CAST(o.order_date AS DATE) AS days
  FROM shipments s JOIN shop_orders o ON s.order_id = o.order_id WHERE s.shipped_at IS NOT NULL)
SELECT os.seller_id, COUNT(*) AS dispatched_shipments,
       COUNT(CASE WHEN d.days BETWEEN 0 AND 3 THEN 1 END) AS prompt_shipments,
       CAST(COUNT(CASE WHEN d.days BETWEEN 0 AND 3 THEN 1 END) AS DOUBLE) / COUNT(*) AS prompt_share
FROM d JOIN os ON d.order_id = os.order_id
GROUP BY os.seller_id
"""


def cart_conversion_by_category(t: Tables) -> DataFrame:
    """Per category: cart lines, and those whose product the cart's owner
    bought on a purchase order dated after the cart was created.

    Each (shopper, product) first gets its latest purchase time, a partial
    aggregation; a cart line then needs one equi-join lookup, never a pair
    of every cart line with every order of the shopper.
    """
    last_bought = (
        t.order_lines.select("order_id", "product_id")
        .join(purchase_orders(t).select("order_id", "user_id", "order_date"), "order_id")
        .groupBy("user_id", "product_id")
        .agg(F.max("order_date").alias("_last_bought"))
    )
    lines = (
        t.cart_lines.select("cart_id", "product_id")
        .join(t.carts.select("cart_id", "user_id", "created_date"), "cart_id")
        .join(t.products.select("product_id", "category_id"), "product_id")
        .filter(F.col("category_id").isNotNull())
    )
    converted = F.col("_last_bought") > F.col("created_date")
    counts = (
        lines.join(last_bought, ["user_id", "product_id"], "left")
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("cart_lines"),
            F.count(F.when(converted, 1)).alias("converted_lines"),
        )
    )
    names = t.categories.select("category_id", F.col("name").alias("category_name"))
    return counts.join(names, "category_id", "left").select(
        "category_id",
        "category_name",
        "cart_lines",
        "converted_lines",
        (F.col("converted_lines") / F.col("cart_lines")).cast("double").alias("conversion_rate"),
    )


CART_CONVERSION_BY_CATEGORY_SQL = """
WITH lb AS (
  SELECT o.user_id, l.product_id, MAX(o.order_date) AS last_bought
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
  WHERE o.order_status IN ('Completed','Shipped','Delivered')
  GROUP BY o.user_id, l.product_id),
cl AS (
  SELECT c.user_id, c.created_date, p.category_id, cl.product_id
  FROM cart_lines cl JOIN carts c ON cl.cart_id = c.cart_id
  JOIN products p ON cl.product_id = p.product_id
  WHERE p.category_id IS NOT NULL),
n AS (
  SELECT cl.category_id, COUNT(*) AS cart_lines,
         COUNT(CASE WHEN lb.last_bought > cl.created_date THEN 1 END) AS converted_lines
  FROM cl LEFT JOIN lb ON cl.user_id = lb.user_id AND cl.product_id = lb.product_id
  GROUP BY cl.category_id)
SELECT n.category_id, k.name AS category_name, n.cart_lines, n.converted_lines,
       CAST(n.converted_lines AS DOUBLE) / n.cart_lines AS conversion_rate
FROM n LEFT JOIN categories k ON n.category_id = k.category_id
"""


def review_rating_drift(t: Tables) -> DataFrame:
    """Per product and calendar month of review: that month's mean rating
    against the mean of all the product's earlier reviews.

    Copies of a review (same review_id) count once.  Reviews are first
    summed per product and month (partial aggregation), and the running
    totals of earlier months are a window over those monthly rows, so a
    product's window holds one row per month however many reviews it has.
    ``earlier_mean`` and ``drift`` are NULL in a product's first month.
    """
    monthly = (
        t.reviews.dropDuplicates(["review_id"])
        .filter(F.col("rating").isNotNull())
        .groupBy("product_id", month_start(F.col("created_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("month_reviews"),
            F.sum("rating").cast("long").alias("_sum"),
        )
    )
    earlier = Window.partitionBy("product_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    with_before = monthly.withColumn(
        "earlier_reviews", F.coalesce(F.sum("month_reviews").over(earlier), F.lit(0))
    ).withColumn("_earlier_sum", F.sum("_sum").over(earlier))
    month_mean = (F.col("_sum") / F.col("month_reviews")).cast("double")
    earlier_mean = F.when(
        F.col("earlier_reviews") > 0, (F.col("_earlier_sum") / F.col("earlier_reviews")).cast("double")
    )
    return with_before.select(
        "product_id",
        "month",
        "month_reviews",
        month_mean.alias("month_mean"),
        F.col("earlier_reviews").cast("long").alias("earlier_reviews"),
        earlier_mean.alias("earlier_mean"),
        (month_mean - earlier_mean).alias("drift"),
    )


REVIEW_RATING_DRIFT_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) * FROM reviews),
m AS (
  SELECT product_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
         COUNT(*) AS month_reviews, SUM(rating) AS s
  FROM r WHERE rating IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT *, COALESCE(SUM(month_reviews) OVER (PARTITION BY product_id ORDER BY month
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier_reviews,
         SUM(s) OVER (PARTITION BY product_id ORDER BY month
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS es
  FROM m)
SELECT product_id, month, month_reviews, CAST(s AS DOUBLE) / month_reviews AS month_mean,
       CAST(earlier_reviews AS BIGINT) AS earlier_reviews,
       CASE WHEN earlier_reviews > 0 THEN CAST(es AS DOUBLE) / earlier_reviews END AS earlier_mean,
       CAST(s AS DOUBLE) / month_reviews
         - CASE WHEN earlier_reviews > 0 THEN CAST(es AS DOUBLE) / earlier_reviews END AS drift
FROM w
"""


def _nearest_rank(share: float) -> F.Column:
    """Smallest gap whose cumulative count reaches ceil(share x total)."""
    return F.min(F.when(F.col("_cum") >= F.ceil(F.col("_total") * F.lit(share)), F.col("gap_days")))


def repeat_purchase_gap(t: Tables) -> DataFrame:
    """Per month of first purchase: days between a shopper's consecutive
    purchase orders, with the exact median and 90th percentile.

    Orders follow (order_date, order_id); a gap is the calendar days from
    one purchase order to the shopper's next.  Percentiles are nearest-rank
    over all gaps of the cohort.  Each order finds its predecessor with a
    chunked look-back, so a shopper with a very large order history is split
    over many tasks, and the percentiles come from a histogram of (cohort,
    gap) counts rather than from sorting the gaps of a cohort in one task.
    """
    orders = purchase_orders(t).select("user_id", "order_id", "order_date")
    linked = previous_in_group(orders, ["user_id"], ["order_date", "order_id"], "order_date", "_prev_date")
    gaps = linked.filter(F.col("_prev_date").isNotNull()).select(
        "user_id", days_between_dates(F.col("_prev_date"), F.col("order_date")).alias("gap_days")
    )
    cohorts = orders.groupBy("user_id").agg(month_start(F.min("order_date")).alias("cohort_month"))
    hist = (
        gaps.join(cohorts, "user_id")
        .groupBy("cohort_month", "gap_days")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    upto = Window.partitionBy("cohort_month").orderBy("gap_days").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    whole = Window.partitionBy("cohort_month")
    cum = hist.withColumn("_cum", F.sum("_n").over(upto)).withColumn("_total", F.sum("_n").over(whole))
    return cum.groupBy("cohort_month").agg(
        F.sum("_n").cast("long").alias("gaps"),
        _nearest_rank(0.5).cast("int").alias("median_gap_days"),
        _nearest_rank(0.9).cast("int").alias("p90_gap_days"),
        (F.sum(F.col("gap_days") * F.col("_n")) / F.sum("_n")).cast("double").alias("mean_gap_days"),
    )


REPEAT_PURCHASE_GAP_SQL = """
WITH po AS (
  SELECT user_id, order_id, order_date FROM shop_orders
  WHERE order_status IN ('Completed','Shipped','Delivered')),
g AS (
  SELECT user_id, CAST(order_date AS DATE)
         - CAST(LAG(order_date) OVER (PARTITION BY user_id ORDER BY order_date, order_id) AS DATE) AS gap
  FROM po),
c AS (SELECT user_id, CAST(date_trunc('month', MIN(order_date)) AS DATE) AS cohort_month FROM po GROUP BY user_id),
h AS (
  SELECT c.cohort_month, g.gap, COUNT(*) AS n FROM g JOIN c ON g.user_id = c.user_id
  WHERE g.gap IS NOT NULL GROUP BY 1, 2),
cum AS (
  SELECT *, SUM(n) OVER (PARTITION BY cohort_month ORDER BY gap) AS cn,
         SUM(n) OVER (PARTITION BY cohort_month) AS tot FROM h)
SELECT cohort_month, CAST(SUM(n) AS BIGINT) AS gaps,
       CAST(MIN(CASE WHEN cn >= CEIL(0.5 * tot) THEN gap END) AS INTEGER) AS median_gap_days,
       CAST(MIN(CASE WHEN cn >= CEIL(0.9 * tot) THEN gap END) AS INTEGER) AS p90_gap_days,
       CAST(SUM(gap * n) AS DOUBLE) / SUM(n) AS mean_gap_days
FROM cum GROUP BY cohort_month
"""
