"""Monthly and forward-looking reports: baskets, seller cohorts, settlements, stock, and the warehouse's months.

Rows are summed per order, or per seller and month, before anything is counted
distinct, so a busy seller's rows are reduced before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarflow.functions.columns import line_amount, month_start
from bazaarflow.operators import warehouse
from bazaarflow.operators.sales import sales_rows
from bazaarflow.plans.parts import num_parts
from bazaarflow.sources.reader import Tables

VALUE_BANDS = (0, 25, 50, 100, 250, 500, 1000)


def basket_size_distribution(t: Tables) -> DataFrame:
    """Orders with lines per month, number of distinct products, and value band.

    A band is named by its lower bound; negative values fall in band 0.
    """
    parts = num_parts(t.order_lines, t.shop_orders)
    baskets = (
        t.order_lines.repartition(parts, "order_id")
        .groupBy("order_id", "product_id")
        .agg(F.sum(line_amount(F.col("unit_price"), F.col("quantity"))).alias("amount"))
        .groupBy("order_id")
        .agg(F.count("product_id").alias("products"), F.sum("amount").alias("amount"))
    )
    bands = [F.when(F.col("amount") >= bound, bound).otherwise(0) for bound in VALUE_BANDS]
    return (
        t.shop_orders.select("order_id", month_start(F.col("order_date")).alias("month_start"))
        .repartition(parts, "order_id")
        .join(baskets, "order_id")
        .groupBy("month_start", "products", F.greatest(*bands).alias("value_band"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


BASKET_SIZE_DISTRIBUTION_SQL = """
WITH b AS (
  SELECT order_id, COUNT(DISTINCT product_id) AS products, SUM(unit_price * quantity) AS amount
  FROM order_lines GROUP BY order_id)
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, b.products,
       CASE WHEN amount >= 1000 THEN 1000 WHEN amount >= 500 THEN 500 WHEN amount >= 250 THEN 250
            WHEN amount >= 100 THEN 100 WHEN amount >= 50 THEN 50 WHEN amount >= 25 THEN 25 ELSE 0 END AS value_band,
       COUNT(*) AS orders
FROM shop_orders o JOIN b USING (order_id) GROUP BY ALL
"""


def seller_cohort_revenue(t: Tables) -> DataFrame:
    """Revenue of sellers by month of their first sale, in that month and each later one."""
    monthly = (
        sales_rows(t)
        .groupBy("seller_id", month_start(F.col("order_date")).alias("month"))
        .agg(F.sum("amount").alias("amount"))
    )
    firsts = monthly.groupBy("seller_id").agg(F.min("month").alias("cohort_month"))
    cells = (
        monthly.join(firsts, "seller_id")
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_sellers"), F.sum("amount").cast("decimal(38,2)").alias("revenue"))
    )
    # Every seller of a cohort is active in its first month.
    in_first = F.when(F.col("months_since") == 0, F.col("active_sellers"))
    return cells.select(
        "cohort_month",
        "months_since",
        F.max(in_first).over(Window.partitionBy("cohort_month")).alias("cohort_sellers"),
        "active_sellers",
        "revenue",
    )


SELLER_COHORT_REVENUE_SQL = """
WITH s AS (
  SELECT p.seller_id, date_trunc('month', o.order_date) AS m, l.unit_price * l.quantity AS amount
  FROM order_lines l JOIN shop_orders o USING (order_id) JOIN products p USING (product_id)),
c AS (SELECT seller_id, MIN(m) AS first_m FROM s GROUP BY seller_id),
n AS (SELECT first_m, COUNT(*) AS sellers FROM c GROUP BY first_m)
SELECT CAST(first_m AS DATE) AS cohort_month, CAST(date_diff('month', first_m, m) AS INT) AS months_since,
       ANY_VALUE(sellers) AS cohort_sellers, COUNT(DISTINCT seller_id) AS active_sellers,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM s JOIN c USING (seller_id) JOIN n USING (first_m) GROUP BY first_m, m
"""


def seller_monthly_settlement(t: Tables) -> DataFrame:
    """What is owed to each seller per month: paid sales less those on returned orders.

    An order counts once, in the month of its first completed payment, unless
    it was cancelled.
    """
    parts = num_parts(t.order_lines, t.payments, t.shop_orders, t.shipments)
    kept = t.shop_orders.filter(~F.col("order_status").eqNullSafe("Cancelled")).select("order_id").repartition(parts, "order_id")
    settled = (
        t.payments.filter((F.col("payment_status") == "Completed") & F.col("paid_at").isNotNull())
        .select("order_id", "paid_at")
        .repartition(parts, "order_id")
        .groupBy("order_id")
        .agg(month_start(F.min("paid_at")).alias("month_start"))
        .join(kept, "order_id", "left_semi")
    )
    returned = (
        t.shipments.filter(F.col("shipment_status") == "Returned")
        .select("order_id")
        .repartition(parts, "order_id")
        .distinct()
        .withColumn("_returned", F.lit(True))
    )
    amount = F.col("amount")
    return (
        t.order_lines.join(t.products.select("product_id", "seller_id"), "product_id")
        .repartition(parts, "order_id")
        .join(settled, "order_id")
        .groupBy("seller_id", "month_start", "order_id")
        .agg(F.sum(line_amount(F.col("unit_price"), F.col("quantity"))).alias("amount"))
        .join(returned, "order_id", "left")
        .groupBy("seller_id", "month_start")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(amount).cast("decimal(38,2)").alias("sales"),
            F.sum(F.when(F.col("_returned"), amount).otherwise(0)).cast("decimal(38,2)").alias("returned"),
            F.sum(F.when(F.col("_returned"), 0).otherwise(amount)).cast("decimal(38,2)").alias("payable"),
        )
    )


SELLER_MONTHLY_SETTLEMENT_SQL = """
WITH s AS (
  SELECT order_id, CAST(date_trunc('month', MIN(paid_at)) AS DATE) AS month_start FROM payments
  WHERE payment_status = 'Completed' AND paid_at IS NOT NULL
    AND order_id IN (SELECT order_id FROM shop_orders WHERE order_status IS DISTINCT FROM 'Cancelled')
  GROUP BY order_id),
r AS (SELECT DISTINCT order_id, TRUE AS back FROM shipments WHERE shipment_status = 'Returned')
SELECT p.seller_id, s.month_start, COUNT(DISTINCT l.order_id) AS orders,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS sales,
       CAST(SUM(CASE WHEN back THEN l.unit_price * l.quantity ELSE 0 END) AS DECIMAL(38,2)) AS returned,
       CAST(SUM(CASE WHEN back THEN 0 ELSE l.unit_price * l.quantity END) AS DECIMAL(38,2)) AS payable
FROM order_lines l JOIN s USING (order_id) JOIN products p USING (product_id) LEFT JOIN r USING (order_id)
GROUP BY p.seller_id, s.month_start
"""

DEMAND_STATUSES = ("Pending", "Completed", "Shipped", "Delivered")


def product_stockout_risk(t: Tables, as_of: str = "2026-01-01") -> DataFrame:
    """Days until each product's stock runs out at the pace of the 30 days before ``as_of``.

    NULL without demand.  Negative stock counts as none.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    recent = t.shop_orders.filter(
        F.col("order_status").isin(*DEMAND_STATUSES)
        & (F.col("order_date") >= end - F.expr("INTERVAL 30 DAYS"))
        & (F.col("order_date") < end)
    ).select("order_id")
    demand = t.order_lines.join(recent, "order_id").groupBy("product_id").agg(F.sum("quantity").alias("units"))
    units = F.coalesce("units", F.lit(0)).cast("long")
    return t.products.join(demand, "product_id", "left").select(
        "product_id",
        "stock_qty",
        units.alias("units_30d"),
        F.when(units > 0, F.greatest("stock_qty", F.lit(0)) / (units / 30)).alias("days_left"),
    )


PRODUCT_STOCKOUT_RISK_SQL = """
WITH d AS (
  SELECT l.product_id, SUM(l.quantity) AS units FROM order_lines l JOIN shop_orders o USING (order_id)
  WHERE o.order_status IN ('Pending', 'Completed', 'Shipped', 'Delivered')
    AND o.order_date >= TIMESTAMP '2025-12-02' AND o.order_date < TIMESTAMP '2026-01-01'
  GROUP BY l.product_id)
SELECT p.product_id, p.stock_qty, CAST(COALESCE(units, 0) AS BIGINT) AS units_30d,
       CASE WHEN units > 0 THEN GREATEST(p.stock_qty, 0) / (CAST(units AS DOUBLE) / 30) END AS days_left
FROM products p LEFT JOIN d USING (product_id)
"""


def warehouse_monthly_scorecard(t: Tables) -> DataFrame:
    """Sales, buyers, payments and dispatch of every month that the warehouse's calendar has."""
    month = warehouse.month_of("date_id").alias("month")
    sales = (
        warehouse.fact_sales_rows(t)
        .groupBy(month, "order_id", "user_id")
        .agg(F.sum("total_amount").alias("amount"))
        .groupBy("month")
        .agg(F.sum("amount").alias("sales"), F.countDistinct("order_id").alias("orders"), F.countDistinct("user_id").alias("buyers"))
    )
    paid = warehouse.with_paid_amounts(t, t.payments).groupBy(month).agg(F.sum("paid_amount").alias("paid"))
    dispatched = (
        warehouse.with_delivery_days(t, t.shipments)
        .groupBy(month)
        .agg(F.count(F.lit(1)).alias("dispatched"), F.avg("delivery_days").alias("avg_delivery_days"))
    )
    months = warehouse.dim_date(t).select(month_start(F.col("full_date")).alias("month_start"), month).distinct()

    def filled(name: str, kind: str):
        return F.coalesce(name, F.lit(0)).cast(kind).alias(name)

    rows = months.join(sales, "month", "left").join(paid, "month", "left").join(dispatched, "month", "left")
    # One row a month and no gaps: a single small task, and twelve rows are a year.
    return rows.select(
        "month_start",
        filled("sales", "decimal(38,2)"),
        filled("orders", "long"),
        filled("buyers", "long"),
        filled("paid", "decimal(38,2)"),
        filled("dispatched", "long"),
        "avg_delivery_days",
    ).withColumn("sales_year_ago", F.lag("sales", 12).over(Window.orderBy("month_start")))


WAREHOUSE_MONTHLY_SCORECARD_SQL = f"""
WITH days AS ({warehouse.DIM_DATE_SQL}), pay AS ({warehouse.FACT_PAYMENT_SQL}), ship AS ({warehouse.FACT_SHIPMENT_SQL}),
m AS (SELECT DISTINCT CAST(date_trunc('month', full_date) AS DATE) AS month_start, date_id // 100 AS k FROM days),
s AS (
  SELECT CAST(strftime(o.order_date, '%Y%m') AS INT) AS k, SUM(l.unit_price * l.quantity) AS sales,
         COUNT(DISTINCT o.order_id) AS orders, COUNT(DISTINCT o.user_id) AS buyers
  FROM order_lines l JOIN shop_orders o USING (order_id) JOIN products p USING (product_id) GROUP BY 1),
p AS (SELECT date_id // 100 AS k, SUM(paid_amount) AS paid FROM pay GROUP BY 1),
d AS (SELECT date_id // 100 AS k, COUNT(*) AS dispatched, AVG(delivery_days) AS days FROM ship GROUP BY 1),
r AS (
  SELECT month_start, CAST(COALESCE(sales, 0) AS DECIMAL(38,2)) AS sales, COALESCE(orders, 0) AS orders,
         COALESCE(buyers, 0) AS buyers, CAST(COALESCE(paid, 0) AS DECIMAL(38,2)) AS paid,
         COALESCE(dispatched, 0) AS dispatched, days AS avg_delivery_days
  FROM m LEFT JOIN s USING (k) LEFT JOIN p USING (k) LEFT JOIN d USING (k))
SELECT r.*, y.sales AS sales_year_ago FROM r LEFT JOIN r y ON y.month_start = r.month_start - INTERVAL 1 YEAR
"""


def category_price_elasticity(t: Tables) -> DataFrame:
    """Units sold per category at each sale price, in percent of the product's mean sale price.

    ``price_band`` is the lower bound of a band ten points wide.  It is worked out
    in whole cents, so a price equal to the mean is always in band 100.
    """
    cents = (F.col("unit_price") * 100).cast("decimal(38,0)")
    sales = sales_rows(t).select("product_id", "category_id", "quantity", cents.alias("cents"))
    means = sales.groupBy("product_id").agg(F.sum("cents").cast("decimal(38,0)").alias("total"), F.count("cents").alias("n"))
    tenths = (F.col("cents") * F.col("n") * 10).cast("decimal(38,0)")
    # A whole multiple of the total, so the division is exact.
    band = ((tenths - F.pmod(tenths, F.col("total"))) / F.col("total")).cast("long") * 10
    banded = sales.join(means, "product_id").withColumn("price_band", F.when(F.col("total") > 0, band))
    return (
        banded.groupBy("category_id", "price_band")
        .agg(F.count(F.lit(1)).alias("sales_rows"), F.sum("quantity").alias("units"))
        .withColumn("units_per_row", F.col("units") / F.col("sales_rows"))
    )


CATEGORY_PRICE_ELASTICITY_SQL = """
WITH s AS (
  SELECT l.product_id, p.category_id, l.quantity, CAST(l.unit_price * 100 AS HUGEINT) AS cents
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id JOIN products p ON l.product_id = p.product_id),
m AS (SELECT product_id, SUM(cents) AS total, COUNT(*) AS n FROM s GROUP BY product_id)
SELECT category_id, CASE WHEN total > 0 THEN CAST((10 * cents * n) // total * 10 AS BIGINT) END AS price_band,
       COUNT(*) AS sales_rows, CAST(SUM(quantity) AS BIGINT) AS units, SUM(quantity) / COUNT(*) AS units_per_row
FROM s JOIN m USING (product_id) GROUP BY ALL
"""
