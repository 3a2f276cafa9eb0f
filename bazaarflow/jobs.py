"""Runnable jobs: each takes a SparkSession and a data folder.

A job reads the operational tables from ``data_dir`` (one Parquet dataset per
table), runs one operator and returns its result as a DataFrame.  Jobs that
change tables also write them, to ``out_dir`` when given, else to a fresh
folder under the session's checkpoint folder, and return what they wrote.

Run one from the command line with ``python -m bazaarflow JOB DATA_DIR``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaarflow.operators import (
    aftersales,
    analytics,
    approximate,
    baskets,
    models,
    catalog,
    deletes,
    harmonise,
    intake,
    integrity,
    loading,
    lookups,
    orders,
    privacy,
    reports,
    reviews,
    trends,
    warehouse,
)
from bazaarflow.plans.storage import cut_lineage, fresh_folder, is_written, publish, publish_parts, published_paths, write_table
from bazaarflow.sources.reader import read_tables, table_path
from bazaarflow.sources.schemas import OPERATIONAL
from bazaarflow.sources.warehouse_schemas import WAREHOUSE_SPECS
from bazaarflow.streaming import sources as stream_sources
from bazaarflow.streaming import streams


def _t(spark: SparkSession, data_dir: str):
    return read_tables(spark, data_dir)


def category_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.category_price_elasticity(_t(spark, data_dir))


# -- the source's reporting views and lookups --------------------------------


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sales_by_category(_t(spark, data_dir))


def orders_by_seller_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_by_seller_country(_t(spark, data_dir))


def avg_rating_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_rating_by_product(_t(spark, data_dir))


def payment_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_type_distribution(_t(spark, data_dir))


def user_order_history(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    return reports.user_order_history(_t(spark, data_dir), user_id)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_counts(_t(spark, data_dir))


def product_average_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.product_average_rating(_t(spark, data_dir))


def user_full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.user_full_name(_t(spark, data_dir))


# -- business reports ---------------------------------------------------------


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cart_abandonment(_t(spark, data_dir))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_total_mismatches(_t(spark, data_dir))


def review_verification_rate_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_verification_rate_by_seller(_t(spark, data_dir))


def seller_rating_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seller_rating_from_reviews(_t(spark, data_dir))


def products_never_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.products_never_sold(_t(spark, data_dir))


def payment_latency_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_latency_by_type(_t(spark, data_dir))


def delivery_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.delivery_days_by_month(_t(spark, data_dir))


def category_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_rating_summary(_t(spark, data_dir))


def timeline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.timeline_anomalies(_t(spark, data_dir))


def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.duplicate_listings(_t(spark, data_dir))


def monthly_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_sales_by_category(_t(spark, data_dir))


def sales_rollup_by_period_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_rollup_by_period_category(_t(spark, data_dir))


def seller_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seller_revenue_ranking(_t(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products_by_revenue(_t(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products_per_category(_t(spark, data_dir))


def daily_revenue_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_revenue_running_total(_t(spark, data_dir))


def order_fulfillment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_fulfillment_funnel(_t(spark, data_dir))


def shopper_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.shopper_lifetime_value(_t(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(_t(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rfm_scores(_t(spark, data_dir))


def seller_dispatch_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seller_dispatch_sla(_t(spark, data_dir))


def cart_conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cart_conversion_by_category(_t(spark, data_dir))


def review_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_rating_drift(_t(spark, data_dir))


def repeat_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.repeat_purchase_gap(_t(spark, data_dir))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.basket_size_distribution(_t(spark, data_dir))


def seller_cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.seller_cohort_revenue(_t(spark, data_dir))


def seller_monthly_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.seller_monthly_settlement(_t(spark, data_dir))


def product_stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.product_stockout_risk(_t(spark, data_dir))


def warehouse_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.warehouse_monthly_scorecard(_t(spark, data_dir))


# -- integrity audits and deletes ---------------------------------------------


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.null_violations(_t(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.primary_key_violations(_t(spark, data_dir))


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.unique_violations(_t(spark, data_dir))


def check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_violations(_t(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.foreign_key_violations(_t(spark, data_dir))


def type_bound_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.type_bound_violations(_t(spark, data_dir))


def duplicate_emails_ignoring_case(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.duplicate_emails_ignoring_case(_t(spark, data_dir))


def audit_integrity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the combined integrity report as a table and return it."""
    out_dir = out_dir or fresh_folder(spark, "audit_integrity")
    write_table(integrity.audit_integrity(_t(spark, data_dir)), out_dir)
    return spark.read.parquet(out_dir)


def delete_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and shipments that block deleting the cancelled orders."""
    t = _t(spark, data_dir)
    return deletes.delete_blockers(t, "shop_orders", deletes.cancelled_orders(t))


def delete_orders_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete unblocked cancelled orders and their lines; write both tables."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "delete_orders_cascade")
    changed, summary = deletes.delete_cascade(t, "shop_orders", deletes.unblocked_cancelled_orders(t))
    paths = publish(spark, out_dir, {**changed, "deleted_orders": summary.select("order_id", "lines_deleted")})
    return spark.read.parquet(paths["deleted_orders"])


def delete_carts_cascade(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete carts created before 2024 with their lines; write both tables."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "delete_carts_cascade")
    changed, summary = deletes.delete_cascade(t, "carts", deletes.carts_created_before(t))
    paths = publish(spark, out_dir, {**changed, "deleted_carts": summary.select("cart_id", "user_id", "lines_deleted")})
    return spark.read.parquet(paths["deleted_carts"])


def load_operational_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_folder(spark, "load_operational_tables")
    return loading.load_operational_tables(spark, data_dir, out_dir)


def load_valid_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every table row by row; how many rows were rejected, by table and key.

    Accepted rows are published under their table's name, rejected ones with
    their rules as ``rejected_<table>``."""
    out_dir = out_dir or fresh_folder(spark, "load_valid_rows")
    paths = intake.accept_tables(_t(spark, data_dir), f"{out_dir}/{uuid.uuid4().hex}")
    publish(spark, out_dir, {}, stored=paths)
    return intake.rejected_by_key({s.name: spark.read.parquet(paths[f"rejected_{s.name}"]) for s in OPERATIONAL})


BATCHES_FROM = "2025-01-01 00:00:00"


def append_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = BATCHES_FROM) -> DataFrame:
    """Append the shoppers registered from ``cutoff`` on to those before, in daily batches.

    The stored rows are published first, and then once more together with the
    appended ones, without being written again."""
    shoppers = _t(spark, data_dir).shoppers
    out_dir = out_dir or fresh_folder(spark, "append_rows")
    early = F.coalesce(F.col("registration_date") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    stored = publish(spark, out_dir, {"shoppers": shoppers.filter(early)})["shoppers"]
    appended = intake.append_daily_batches(spark.read.parquet(stored), shoppers.filter(~early))
    paths = publish(
        spark, out_dir, {"outcomes": appended.outcomes, "shoppers": appended.new_rows}, stored={"shoppers": stored}
    )
    return spark.read.parquet(paths["outcomes"])


def harmonise_text_codes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tables with one spelling per code; every stored spelling and what it became."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "harmonise_text_codes")
    codes = cut_lineage(harmonise.text_codes(t))
    paths = publish(spark, out_dir, {**harmonise.with_canonical_codes(t, codes), "codes": codes})
    return spark.read.parquet(paths["codes"])


def merge_duplicate_shoppers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge accounts with one email; each account merged away and what moved from it."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "merge_duplicate_shoppers")
    tables, report = harmonise.merge_accounts(t, cut_lineage(harmonise.duplicate_accounts(t)))
    return spark.read.parquet(publish(spark, out_dir, {**tables, "merged_accounts": report})["merged_accounts"])


def write_clustered_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the four indexed tables clustered by their lookup column."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "write_clustered_tables")
    frames = []
    for name, key in loading.CLUSTER_KEYS.items():
        path = f"{out_dir}/{name}"
        loading.write_clustered(t[name], path, key)
        frames.append(
            spark.read.parquet(path)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), F.lit(key).alias("cluster_key"), "row_count")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def register_sql_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL surface and query it by name: one row per report view
    with its row count, one for shopper 1's order lines, and one for each lookup
    function, with how many values it gives."""
    t = _t(spark, data_dir)
    catalog.register_sql_surface(spark, t)
    return spark.sql(
        """
        SELECT 'v_sales_by_category' AS name, COUNT(*) AS row_count FROM v_sales_by_category
        UNION ALL SELECT 'v_orders_by_seller_country', COUNT(*) FROM v_orders_by_seller_country
        UNION ALL SELECT 'v_avg_rating_by_product', COUNT(*) FROM v_avg_rating_by_product
        UNION ALL SELECT 'v_payment_type_distribution', COUNT(*) FROM v_payment_type_distribution
        UNION ALL SELECT 'user_orders(1)', COUNT(*) FROM user_orders(1)
        UNION ALL SELECT 'product_average_rating(1)', COUNT(product_average_rating(1))
        UNION ALL SELECT 'user_full_name(1)', COUNT(user_full_name(1))
        """
    )


# -- orders, stock and reviews ------------------------------------------------


def stock_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return orders.stock_shortfalls(t, orders.pending_order_lines(t))


def deduct_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write products with stock lowered by the lines of pending orders."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "deduct_stock")
    new_products = orders.deduct_stock(t, orders.pending_order_lines(t))
    write_table(new_products, f"{out_dir}/products")
    return spark.read.parquet(f"{out_dir}/products").select("product_id", "stock_qty")


def recompute_order_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "recompute_order_totals")
    write_table(orders.recompute_order_totals(t), f"{out_dir}/shop_orders")
    return spark.read.parquet(f"{out_dir}/shop_orders")


INTAKE_CUTOFF = "2025-12-01 00:00:00"


def split_lines_at(t, cutoff: str = INTAKE_CUTOFF):
    """(stored lines, batch lines): the batch holds lines of orders dated on
    or after ``cutoff``."""
    late = t.shop_orders.filter(F.col("order_date") >= F.lit(cutoff).cast("timestamp_ntz")).select("order_id")
    batch = t.order_lines.join(late, "order_id", "left_semi")
    stored = t.order_lines.join(late, "order_id", "left_anti")
    return stored, batch


def ingest_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take the lines of orders from December 2025 on as one arriving batch.

    If it is accepted, the earlier lines are published first, and the batch is
    added to them without writing them again.  If not, only the report is written."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "ingest_order_lines")
    earlier, batch = split_lines_at(t)
    result = orders.ingest_order_lines(t.replace(order_lines=earlier), batch)
    if not result.accepted:
        return spark.read.parquet(publish(spark, out_dir, {"report": result.report})["report"])
    stored = publish(spark, out_dir, {"order_lines": earlier})["order_lines"]
    tables = {"report": result.report, "order_lines": batch.select(*earlier.columns)}
    tables |= {"products": result.products, "shop_orders": result.shop_orders}
    return spark.read.parquet(publish(spark, out_dir, tables, stored={"order_lines": stored})["report"])


def validate_order_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _t(spark, data_dir)
    return orders.validate_order_requests(t, t.order_requests).select(
        "request_id", "unit_price", "reject_reason"
    )


def place_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deductions: int = 2
) -> DataFrame:
    """Place every checkout request; publish the changed tables together.

    The new orders, lines, payments and shipments are published with the rows
    that their tables already have."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "place_orders")
    placed = orders.place_orders(t, t.order_requests, deductions)
    grown = ("shop_orders", "order_lines", "payments", "shipments")
    paths = publish(
        spark,
        out_dir,
        {
            "outcomes": placed.outcomes,
            "shop_orders": placed.new_orders,
            "order_lines": placed.new_lines,
            "payments": placed.new_payments,
            "shipments": placed.new_shipments,
            "products": placed.products,
        },
        stored={name: table_path(data_dir, name) for name in grown},
    )
    return spark.read.parquet(paths["outcomes"])


def reserve_stock_for_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reserve stock for pending orders, oldest first; publish what is reserved and what is left."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "reserve_stock_for_orders")
    done = orders.reserve_stock(t)
    paths = publish(spark, out_dir, {"outcomes": done.outcomes, "reserved": done.reserved, "products": done.products})
    return spark.read.parquet(paths["outcomes"])


def refunds_due(spark: SparkSession, data_dir: str) -> DataFrame:
    return aftersales.refunds_due(_t(spark, data_dir))


def update_order_milestones(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = INTAKE_CUTOFF
) -> DataFrame:
    """Bring the stored milestones up to date with the rows dated from ``cutoff`` on.

    Where ``out_dir`` has none yet, they are first built from the earlier rows.
    The table is stored by month of order, and only months with changes are
    written again.  A rerun finds nothing to change."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "update_order_milestones")
    name, month = "order_milestones", F.date_format("order_date", "yyyyMM").cast("int").alias("month")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    dated = {"shop_orders": "order_date", "payments": "paid_at", "shipments": "shipped_at"}
    if not published_paths(spark, out_dir):
        early = t.replace(**{table: t[table].filter(F.col(at) < cut) for table, at in dated.items()})
        publish_parts(spark, out_dir, name, aftersales.order_milestones(early).select("*", month), "month")
    parts = {path.rsplit("=", 1)[1]: path for path in published_paths(spark, out_dir).get(name, [])}
    none_yet = aftersales.order_milestones(t).limit(0)
    stored = spark.read.parquet(*parts.values()) if parts else none_yet
    arrived = t.replace(**{table: t[table].filter(F.col(at) >= cut) for table, at in dated.items()})
    changes = cut_lineage(aftersales.milestone_changes(stored, t, arrived).select("*", month))
    months = [str(row.month) for row in changes.select("month").distinct().collect()]
    if months:
        held = [parts[m] for m in months if m in parts]
        same = (spark.read.parquet(*held) if held else none_yet).join(changes, "order_id", "left_anti")
        publish_parts(spark, out_dir, name, same.select("*", month).unionByName(changes.drop("change")), "month")
    return changes.drop("month")


def erase_inactive_shoppers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = "2025-07-01 00:00:00"
) -> DataFrame:
    """Write shoppers without the personal data of those inactive since ``cutoff``, and list these."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "erase_inactive_shoppers")
    inactive = cut_lineage(privacy.inactive_shoppers(t, cutoff))
    paths = publish(spark, out_dir, {"shoppers": privacy.erase_shoppers(t.shoppers, inactive), "erased": inactive})
    return spark.read.parquet(paths["erased"])


def order_request_outcomes_by_hour(
    spark: SparkSession, data_dir: str, deductions: int = 2
) -> DataFrame:
    """Work out every checkout request's outcome, and count them per hour of arrival."""
    t = _t(spark, data_dir)
    outcomes = orders.place_orders(t, t.order_requests, deductions).outcomes
    return orders.request_outcomes_by_hour(outcomes, t.order_requests)


def unverified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.unverified_reviews(_t(spark, data_dir))


def ingest_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Admit the review table as a submission batch; quarantine the rest."""
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "ingest_reviews")
    outcomes, accepted, rejected = reviews.ingest_reviews(t, t.reviews, "quarantine")
    paths = publish(spark, out_dir, {"outcomes": outcomes, "reviews": accepted, "quarantine": rejected})
    return spark.read.parquet(paths["outcomes"])


def refresh_product_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "refresh_product_ratings")
    write_table(reviews.refresh_product_ratings(t), f"{out_dir}/products")
    return spark.read.parquet(f"{out_dir}/products")


# -- warehouse ----------------------------------------------------------------


def _dimension(builder):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        out_dir = out_dir or fresh_folder(spark, builder.__name__)
        write_table(builder(_t(spark, data_dir)), out_dir)
        return spark.read.parquet(out_dir)

    job.__name__ = builder.__name__
    job.__doc__ = f"Overwrite the {builder.__name__} table and return it."
    return job


dim_user = _dimension(warehouse.dim_user)
dim_seller = _dimension(warehouse.dim_seller)
dim_category = _dimension(warehouse.dim_category)
dim_product = _dimension(warehouse.dim_product)
dim_date = _dimension(warehouse.dim_date)


def _lookup_and_fact(lookup_name: str):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        out_dir = out_dir or fresh_folder(spark, lookup_name)
        t = _t(spark, data_dir)
        lookup = getattr(warehouse, lookup_name)(t)
        if lookup_name == "dim_shipment_status":
            tables = {lookup_name: lookup, "fact_shipment": warehouse.fact_shipment(t, lookup)}
        else:
            types = lookup if lookup_name == "dim_payment_type" else warehouse.dim_payment_type(t)
            statuses = lookup if lookup_name == "dim_payment_status" else warehouse.dim_payment_status(t)
            tables = {lookup_name: lookup, "fact_payment": warehouse.fact_payment(t, types, statuses)}
        facts = [n for n in tables if n.startswith("fact_")]
        for n in facts:
            tables[n] = warehouse.for_writing(tables[n])
        paths = publish(spark, out_dir, tables, {n: [warehouse.FACT_PARTITION] for n in facts})
        return spark.read.parquet(paths[lookup_name])

    job.__name__ = lookup_name
    job.__doc__ = f"Rebuild {lookup_name} together with the facts that use its keys."
    return job


def load_warehouse_tables(
    spark: SparkSession, data_dir: str, out_dir: str, names: list[str] | None = None
) -> dict[str, str]:
    """Build and write the named tables (default: all eleven) together;
    facts partitioned by date."""
    tables = warehouse.build_warehouse(_t(spark, data_dir), names)
    facts = [name for name in tables if name in warehouse.FACTS]
    for name in facts:
        tables[name] = warehouse.for_writing(tables[name])
    return publish(
        spark,
        out_dir,
        tables,
        partition_by={name: [warehouse.FACT_PARTITION] for name in facts},
    )


def _fact_job(spark: SparkSession, data_dir: str, out_dir: str, fact: str) -> DataFrame:
    """Write ``fact`` with the dimensions it references, then audit them:
    ``_reference_audit`` under ``out_dir`` lists repeated keys and fact
    references missing from their dimension (empty when all hold)."""
    return _load_and_audit(spark, data_dir, out_dir, warehouse.with_referenced(fact))[fact]


def _load_and_audit(
    spark: SparkSession, data_dir: str, out_dir: str, names: list[str] | None = None
) -> dict[str, DataFrame]:
    paths = load_warehouse_tables(spark, data_dir, out_dir, names)
    written = {n: spark.read.parquet(p) for n, p in paths.items()}
    write_table(warehouse.warehouse_integrity(written), f"{out_dir}/_reference_audit")
    return written


dim_payment_type = _lookup_and_fact("dim_payment_type")
dim_payment_status = _lookup_and_fact("dim_payment_status")
dim_shipment_status = _lookup_and_fact("dim_shipment_status")


def fact_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_folder(spark, "fact_sales")
    return _fact_job(spark, data_dir, out_dir, "fact_sales").select(*warehouse.FACT_SALES_COLUMNS)


def fact_payment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_folder(spark, "fact_payment")
    return _fact_job(spark, data_dir, out_dir, "fact_payment").select(
        "payment_fact_id", "payment_id", "order_id", "payment_type_id", "payment_status_id", "date_id", "paid_amount"
    )


def fact_shipment(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or fresh_folder(spark, "fact_shipment")
    return _fact_job(spark, data_dir, out_dir, "fact_shipment").select(
        "shipment_fact_id", "shipment_id", "order_id", "shipment_status_id", "date_id", "delivery_days"
    )


def load_warehouse(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the whole warehouse; one row per table with its row count.

    ``_reference_audit`` under ``out_dir`` lists repeated keys, and fact
    references missing from their dimension."""
    out_dir = out_dir or fresh_folder(spark, "load_warehouse")
    written = _load_and_audit(spark, data_dir, out_dir)
    frames = [
        written[name]
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in warehouse.WAREHOUSE_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def warehouse_integrity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the warehouse, then audit its keys and references."""
    out_dir = out_dir or fresh_folder(spark, "warehouse_integrity")
    paths = load_warehouse_tables(spark, data_dir, out_dir)
    return warehouse.warehouse_integrity({n: spark.read.parquet(p) for n, p in paths.items()})


def warehouse_schema_check(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the warehouse, then check each written column against its declaration.

    Reading with the declared types fails if a table was written with others."""
    out_dir = out_dir or fresh_folder(spark, "warehouse_schema_check")
    paths = load_warehouse_tables(spark, data_dir, out_dir)
    return warehouse.schema_check({n: spark.read.schema(WAREHOUSE_SPECS[n].schema).parquet(p) for n, p in paths.items()})


def incremental_fact_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoff: str = INTAKE_CUTOFF
) -> DataFrame:
    """Append the sales of orders from ``cutoff`` on to the fact, with keys
    after its largest one.

    Where ``out_dir`` has no fact yet, it is first built from the orders
    before ``cutoff``.  A rerun finds all lines there and writes nothing.
    """
    t = _t(spark, data_dir)
    out_dir = out_dir or fresh_folder(spark, "incremental_fact_sales")
    fact_path = f"{out_dir}/fact_sales"
    cut = F.lit(cutoff).cast("timestamp_ntz")
    if not is_written(spark, fact_path):
        early = t.replace(shop_orders=t.shop_orders.filter(F.col("order_date") < cut))
        write_table(warehouse.for_writing(warehouse.fact_sales(early)), fact_path, [warehouse.FACT_PARTITION])
    late_orders = t.shop_orders.filter(F.col("order_date") >= cut)
    return append_fact_sales(spark, t.replace(shop_orders=late_orders), fact_path)


def append_fact_sales(spark: SparkSession, t, fact_path: str) -> DataFrame:
    """Append the sales of ``t`` that the fact at ``fact_path`` doesn't have.

    Lines are compared whole and as often as they come, so one that arrives
    after its order is added.  Only the dates of ``t`` are read for that.
    Returns the fact rows of the given orders as stored after the append.
    """
    existing = spark.read.parquet(fact_path)
    rows = cut_lineage(warehouse.fact_sales_rows(t))
    dates = [r[0] for r in rows.select("date_id").distinct().collect()]  # days of one increment
    months = {None if d is None else d // 100 for d in dates}
    same_days = existing.filter(F.col(warehouse.FACT_PARTITION).isin(*months) & F.col("date_id").isin(*dates)).select(rows.columns)
    fresh_rows = cut_lineage(rows.exceptAll(same_days))
    if not fresh_rows.isEmpty():
        top = existing.agg(F.max("sales_id")).first()[0] or 0
        keyed = warehouse.fact_sales(t, first_id=top + 1, rows=fresh_rows)
        warehouse.for_writing(keyed).write.mode("append").partitionBy(warehouse.FACT_PARTITION).parquet(fact_path)
    ids = t.shop_orders.select("order_id")
    return (
        spark.read.parquet(fact_path)
        .join(ids, "order_id", "left_semi")
        .select(*warehouse.FACT_SALES_COLUMNS)
    )


# -- basket mining, sketches and models ---------------------------------------


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.frequent_product_sets(_t(spark, data_dir).order_lines)


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.association_rules(_t(spark, data_dir).order_lines)


def product_co_purchase_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_co_purchase_pairs(_t(spark, data_dir).order_lines)


def product_copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_copurchase_components(_t(spark, data_dir).order_lines)


def approx_distinct_buyers_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_distinct_buyers_by_product(_t(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(_t(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.approx_top_products(_t(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approximate.stratified_review_sample(_t(spark, data_dir))


def shopper_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.shopper_segments(_t(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.product_recommendations(_t(spark, data_dir))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.product_demand_forecast(_t(spark, data_dir))


def review_rating_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train the rating model, save it, and score the held-out reviews."""
    out_dir = out_dir or fresh_folder(spark, "review_rating_model")
    scored = models.review_rating_model(_t(spark, data_dir), f"{out_dir}/model")
    write_table(scored, f"{out_dir}/predictions")
    return spark.read.parquet(f"{out_dir}/predictions")


# -- streams ------------------------------------------------------------------
#
# Each stream job runs its streaming query until the available input is
# consumed (an availableNow trigger), then returns the sink's content.  The
# same functions in bazaarflow.streaming.streams run continuously when
# started with once=False.


def _stream_dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    out_dir = out_dir or fresh_folder(spark, name)
    return out_dir, f"{out_dir}/_checkpoint"


def stream_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir, cp = _stream_dirs(spark, "stream_reviews", out_dir)
    src = stream_sources.stream_table(spark, data_dir, "reviews")
    streams.stream_reviews(src, _t(spark, data_dir), out_dir, cp).awaitTermination()
    return streams.judged_reviews(spark, out_dir)


def stream_dedup_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir, cp = _stream_dirs(spark, "stream_dedup_reviews", out_dir)
    src = stream_sources.stream_table(spark, data_dir, "reviews")
    streams.stream_dedup_reviews(src, f"{out_dir}/reviews", cp).awaitTermination()
    return spark.read.parquet(f"{out_dir}/reviews")


def stream_payment_type_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir, cp = _stream_dirs(spark, "stream_payment_type_counts", out_dir)
    src = stream_sources.stream_table(spark, data_dir, "payments")
    streams.stream_payment_type_counts(src, out_dir, cp).awaitTermination()
    return streams.latest_counts(spark, out_dir)


def stream_hourly_order_revenue(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir, cp = _stream_dirs(spark, "stream_hourly_order_revenue", out_dir)
    src = stream_sources.stream_table(spark, data_dir, "shop_orders")
    streams.stream_hourly_order_revenue(src, _t(spark, data_dir), out_dir, cp).awaitTermination()
    return streams.latest_hours(spark, out_dir)


def stream_product_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir, cp = _stream_dirs(spark, "stream_product_ratings", out_dir)
    t = _t(spark, data_dir)
    src = stream_sources.stream_table(spark, data_dir, "reviews")
    streams.stream_product_ratings(src, out_dir, cp).awaitTermination()
    return streams.latest_ratings(spark, t, out_dir)


def stream_order_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every product's stock after the order lines from December 2025 on have arrived.

    They arrive week by week; the stream stops after each week and goes on from
    its checkpoint.  The earlier lines are the stored table."""
    out_dir, cp = _stream_dirs(spark, "stream_order_lines", out_dir)
    t = _t(spark, data_dir)
    stored, _ = split_lines_at(t)
    week = F.floor((F.dayofmonth("order_date") - 1) / 7)
    late = t.shop_orders.filter(F.col("order_date") >= F.lit(INTAKE_CUTOFF).cast("timestamp_ntz")).select("order_id", week.alias("week"))
    arriving = cut_lineage(t.order_lines.join(late, "order_id"))
    for number in range(5):
        own = arriving.filter(F.col("week") == number).drop("week")
        own.write.mode("append").parquet(table_path(f"{out_dir}/landing", "order_lines"))
        src = stream_sources.stream_table(spark, f"{out_dir}/landing", "order_lines")
        streams.stream_order_lines(src, t.replace(order_lines=stored), f"{out_dir}/state", cp).awaitTermination()
    return streams.current_stock(spark, t, f"{out_dir}/state")


def stream_unpaid_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Orders due by the start of 2026 that were not paid within a day."""
    out_dir, cp = _stream_dirs(spark, "stream_unpaid_orders", out_dir)
    placed, paid = (stream_sources.stream_table(spark, data_dir, name) for name in ("shop_orders", "payments"))
    streams.stream_unpaid_orders(placed, paid, out_dir, cp).awaitTermination()
    return streams.unpaid_orders(spark, out_dir, as_of="2026-01-01 00:00:00")


def stream_order_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Place orders from the checkout request stream against remaining stock."""
    out_dir, cp = _stream_dirs(spark, "stream_order_requests", out_dir)
    t = _t(spark, data_dir)
    src = stream_sources.stream_table(spark, data_dir, "order_requests")
    streams.stream_order_requests(src, t, f"{out_dir}/state", cp).awaitTermination()
    return spark.read.parquet(f"{out_dir}/state/outcomes").select("request_id", "accepted", "reject_reason", "order_id")
