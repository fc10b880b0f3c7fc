"""Dashboard, sales, customer, store and courier reports.

Facts are aggregated to the report's grain first and only then joined to
names; every "revenue" uses exactly the status filter its report defines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.rules import customer_segment, half_up_mean
from larder.functions.sequences import global_positions, prior_max
from larder.functions.status import ACTIVE_STATUSES, folded


def _day_range(day: dt.date):
    """Rows whose ``placed_at`` falls on ``day``, as a range the Parquet reader can use."""
    start = dt.datetime.combine(day, dt.time())
    return (F.col("placed_at") >= F.lit(start)) & (F.col("placed_at") < F.lit(start + dt.timedelta(days=1)))


def dashboard_kpis(
    orders: DataFrame, inventory_alert: DataFrame, shopper: DataFrame, courier: DataFrame, as_of: dt.date
) -> DataFrame:
    """One row: orders and revenue on ``as_of``, active orders, open alerts, active shoppers, free couriers."""
    status = folded("order_status")
    today = _day_range(as_of)
    o = orders.agg(
        F.count_if(today).alias("orders_today"),
        F.coalesce(
            F.sum(F.when(today & (status != "cancelled"), F.col("total_amount"))), F.lit(0).cast("decimal(22,2)")
        ).alias("revenue_today"),
        F.count_if(status.isin([s.lower() for s in ACTIVE_STATUSES])).alias("active_orders"),
    )
    a = inventory_alert.agg(F.count_if(F.col("is_resolved") == F.lit(False)).alias("open_alerts"))
    s = shopper.agg(F.count_if(F.col("is_active")).alias("total_customers"))
    c = courier.agg(
        F.count_if(F.col("is_active") & (F.col("availability_status") == "Available")).alias("available_partners")
    )
    return o.crossJoin(a).crossJoin(s).crossJoin(c).select(
        F.col("orders_today").cast("bigint"),
        F.col("revenue_today").cast("decimal(22,2)"),
        F.col("active_orders").cast("bigint"),
        F.col("open_alerts").cast("bigint"),
        F.col("total_customers").cast("bigint"),
        F.col("available_partners").cast("bigint"),
    )


def daily_sales(orders: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Orders and revenue per day from ``as_of - days`` on, without cancelled and returned orders."""
    since = dt.datetime.combine(as_of - dt.timedelta(days=days), dt.time())
    return (
        orders.where((F.col("placed_at") >= F.lit(since)) & ~folded("order_status").isin("cancelled", "returned"))
        .groupBy(F.to_date("placed_at").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("num_orders"), F.sum("total_amount").cast("decimal(22,2)").alias("revenue"))
        .orderBy("sale_date")
    )


def product_sales(lines: DataFrame) -> DataFrame:
    """Per product id: units, pre-tax revenue and distinct orders over the given lines."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("total_qty"),
        F.sum(F.col("quantity") * F.col("price_at_time")).cast("decimal(22,2)").alias("total_revenue"),
        F.count_distinct("order_id").alias("order_count"),
    )


def top_products(lines: DataFrame, product: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` known products with the highest pre-tax line revenue (ties: smaller id)."""
    names = product.select("product_id", "name", "brand")
    order = [F.desc("total_revenue"), F.asc("product_id")]
    top = product_sales(lines).join(names, "product_id").orderBy(*order).limit(n)
    return global_positions(top, order, "position", partitions=1).select(
        F.col("position").cast("int").alias("position"),
        "product_id",
        "name",
        "brand",
        "total_qty",
        "total_revenue",
        "order_count",
    ).orderBy("position")


def catalog_sales_ranking(product: DataFrame, lines: DataFrame, n: int = 5) -> DataFrame:
    """The whole catalogue ranked by revenue (unsold products last with NULL sums); the first ``n``."""
    order = [F.desc_nulls_last("revenue"), F.asc("product_id")]
    ranked = (
        product.select("product_id", "name")
        .join(product_sales(lines), "product_id", "left")
        .select(
            "product_id",
            "name",
            F.coalesce(F.col("order_count"), F.lit(0)).alias("order_count"),
            F.col("total_qty").alias("units"),
            F.col("total_revenue").alias("revenue"),
        )
        .orderBy(*order)
        .limit(n)
    )
    return global_positions(ranked, order, "position", partitions=1).select(
        F.col("position").cast("int").alias("position"), "product_id", "name", "order_count", "units", "revenue"
    ).orderBy("position")


def product_performance(product: DataFrame, lines: DataFrame, feedback: DataFrame, fanout: bool = False) -> DataFrame:
    """Per active product: orders, units and revenue from lines; approved review mean and count.

    Lines and reviews are aggregated separately, so neither multiplies the
    other. ``fanout=True`` reproduces a single join of both instead (units and
    revenue times the review count, review count times the line count).
    """
    sales = lines.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("price_at_time")).cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).alias("_lines"),
    )
    reviews = (
        feedback.where(
            (F.col("kind") == "product_review") & F.col("is_approved") & F.col("rating").between(1, 5)
        )
        .groupBy("product_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
    )
    p = (
        product.where(F.col("is_active"))
        .select("product_id", "name", "category_name", "price")
        .join(sales, "product_id", "left")
        .join(reviews, "product_id", "left")
    )
    units, revenue, reviews_n = F.col("units"), F.col("revenue"), F.coalesce(F.col("review_count"), F.lit(0))
    if fanout:
        mult = F.greatest(reviews_n, F.lit(1))
        units, revenue = units * mult, (revenue * mult).cast("decimal(22,2)")
        reviews_n = reviews_n * F.greatest(F.coalesce(F.col("_lines"), F.lit(0)), F.lit(1))
    return p.select(
        "product_id",
        "name",
        "category_name",
        "price",
        F.coalesce(F.col("order_count"), F.lit(0)).alias("order_count"),
        units.cast("bigint").alias("units"),
        revenue.alias("revenue"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
        reviews_n.cast("bigint").alias("review_count"),
    )


def customer_segments(shopper: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Active shoppers with preferred store name and New / Premium / Regular / Occasional, by spend."""
    stores = warehouse.select(F.col("warehouse_id").alias("preferred_warehouse_id"), F.col("name").alias("warehouse_name"))
    return (
        shopper.where(F.col("is_active"))
        .join(stores, "preferred_warehouse_id", "left")
        .select(
            "customer_id",
            "name",
            "warehouse_name",
            "total_orders",
            "total_spent",
            customer_segment(F.col("total_orders"), F.col("total_spent")).alias("segment"),
        )
        .orderBy(F.desc("total_spent"), "customer_id")
    )


def segment_counts(shopper: DataFrame) -> DataFrame:
    """Active shoppers per segment and the segment's share of all active shoppers."""
    counts = (
        shopper.where(F.col("is_active"))
        .groupBy(customer_segment(F.col("total_orders"), F.col("total_spent")).alias("segment"))
        .agg(F.count(F.lit(1)).alias("customer_count"))
    )
    total = counts.agg(F.sum("customer_count").alias("_total"))
    return counts.crossJoin(total).select(
        "segment", "customer_count", (F.col("customer_count") / F.col("_total")).cast("double").alias("share")
    )


def top_customers(shopper: DataFrame, warehouse: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` active shoppers with the highest stored spend (ties: smaller id), with segment."""
    order = [F.desc("total_spent"), F.asc("customer_id")]
    top = customer_segments(shopper, warehouse).orderBy(*order).limit(n)
    return global_positions(top, order, "position", partitions=1).select(
        F.col("position").cast("int").alias("position"), "customer_id", "name", "total_orders", "total_spent", "segment"
    ).orderBy("position")


def _store_orders(orders: DataFrame) -> DataFrame:
    status = folded("order_status")
    minutes = F.col("actual_delivery_time_minutes")
    return orders.groupBy("warehouse_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == "delivered").alias("delivered"),
        F.count_if(status == "cancelled").alias("cancelled"),
        F.sum(minutes).alias("_min_sum"),
        F.count(minutes).alias("_min_n"),
        F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
    )


def warehouse_performance(warehouse: DataFrame, orders: DataFrame) -> DataFrame:
    """Every store: orders, delivered, cancelled, mean stored delivery minutes (1 place) and revenue."""
    return (
        warehouse.select("warehouse_id", F.col("name").alias("warehouse_name"))
        .join(_store_orders(orders), "warehouse_id", "left")
        .select(
            "warehouse_id",
            "warehouse_name",
            F.coalesce(F.col("total_orders"), F.lit(0)).alias("total_orders"),
            F.coalesce(F.col("delivered"), F.lit(0)).alias("delivered"),
            F.coalesce(F.col("cancelled"), F.lit(0)).alias("cancelled"),
            half_up_mean(F.col("_min_sum"), F.col("_min_n"), 1).cast("double").alias("avg_delivery_minutes"),
            "revenue",
        )
        .orderBy(F.desc_nulls_last("revenue"), "warehouse_id")
    )


def warehouse_revenue_share(warehouse: DataFrame, orders: DataFrame) -> DataFrame:
    """Each store's share of the revenue of all stores."""
    per = (
        warehouse.select("warehouse_id")
        .join(orders.groupBy("warehouse_id").agg(F.sum("total_amount").cast("decimal(22,2)").alias("revenue")),
              "warehouse_id", "left")
    )
    total = per.agg(F.sum("revenue").alias("_total"))
    return per.crossJoin(total).select(
        "warehouse_id",
        "revenue",
        F.when(F.col("_total") != 0, F.col("revenue").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def product_revenue_share(top: DataFrame) -> DataFrame:
    """Share of each of the top products' revenue within the top products."""
    total = top.agg(F.sum("total_revenue").alias("_total"))
    return top.crossJoin(total).select(
        "product_id",
        "name",
        "total_revenue",
        (F.col("total_revenue").cast("double") / F.col("_total").cast("double")).alias("share"),
    )


def warehouse_delivered_performance(warehouse: DataFrame, orders: DataFrame) -> DataFrame:
    """Delivered orders per known store: count, mean stored minutes, revenue; stores without any are left out."""
    delivered = (
        orders.where(folded("order_status") == "delivered")
        .groupBy("warehouse_id")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("actual_delivery_time_minutes").cast("double").alias("avg_delivery_minutes"),
            F.sum("total_amount").cast("decimal(22,2)").alias("revenue"),
        )
    )
    return warehouse.select("warehouse_id", F.col("name").alias("warehouse_name")).join(delivered, "warehouse_id")


def partner_roster(courier: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Active couriers with vehicle, rating, counters, availability and assigned store; best rated first."""
    stores = warehouse.select(F.col("warehouse_id").alias("assigned_warehouse_id"), F.col("name").alias("warehouse_name"))
    return (
        courier.where(F.col("is_active"))
        .join(stores, "assigned_warehouse_id", "left")
        .select(
            "partner_id",
            "name",
            "phone",
            "vehicle_type",
            "rating",
            "total_deliveries",
            "successful_deliveries",
            "availability_status",
            "warehouse_name",
        )
        .orderBy(F.desc("rating"), "partner_id")
    )


def partner_delivery_performance(courier: DataFrame, orders: DataFrame) -> DataFrame:
    """Active couriers with counters, rating and mean stored minutes over their delivered orders (kept if none)."""
    mins = (
        orders.where((folded("order_status") == "delivered") & F.col("delivery_partner_id").isNotNull())
        .groupBy(F.col("delivery_partner_id").alias("partner_id"))
        .agg(F.avg("actual_delivery_time_minutes").cast("double").alias("avg_delivery_minutes"))
    )
    return (
        courier.where(F.col("is_active"))
        .join(mins, "partner_id", "left")
        .select("partner_id", "name", "total_deliveries", "successful_deliveries", "rating", "avg_delivery_minutes")
        .orderBy(F.desc("rating"), "partner_id")
    )


def customer_counter_drift(shopper: DataFrame, orders: DataFrame) -> DataFrame:
    """Stored order count and spend against figures recomputed from delivered orders."""
    delivered = (
        orders.where(folded("order_status") == "delivered")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_spend"))
    )
    n = F.coalesce(F.col("_n"), F.lit(0))
    spend = F.coalesce(F.col("_spend"), F.lit(0)).cast("decimal(22,2)")
    return shopper.join(delivered, "customer_id", "left").select(
        "customer_id",
        n.alias("delivered_orders"),
        spend.alias("delivered_spend"),
        (F.col("total_orders") - n).cast("bigint").alias("orders_diff"),
        (F.col("total_spent") - spend).cast("decimal(23,2)").alias("spend_diff"),
    )


def approx_daily_shoppers(orders: DataFrame, sketch_rsd: float | None = None) -> DataFrame:
    """Per store and day: the number of orders and of distinct ordering shoppers.

    By default the shopper count is exact, from a two-level aggregation:
    (store, day, shopper) triples are combined map-side and then counted per
    (store, day). At this grain that is the same shuffle the order count needs
    anyway, and it is cheaper than a HyperLogLog sketch per group (about 12 KB
    of registers per group and task at 1% error), whose linear-counting range
    also misses small groups by more than 5% on a single register collision.
    ``sketch_rsd`` switches to ``approx_count_distinct`` for groupings with
    very many distinct shoppers per group.
    """
    day = F.to_date("placed_at").alias("order_date")
    if sketch_rsd is not None:
        return orders.groupBy("warehouse_id", day).agg(
            F.count(F.lit(1)).alias("order_count"),
            F.approx_count_distinct("customer_id", sketch_rsd).cast("double").alias("approx_shoppers"),
        )
    per_shopper = orders.groupBy("warehouse_id", day, "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_shopper.groupBy("warehouse_id", "order_date").agg(
        F.sum("_n").alias("order_count"), F.count(F.lit(1)).cast("double").alias("approx_shoppers")
    )


def delivery_time_percentiles(orders: DataFrame, warehouse: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per known store: delivered orders and approximate median and 90th percentile of delivery minutes."""
    minutes = F.timestamp_diff("MICROSECOND", F.col("placed_at"), F.col("delivered_at")) / F.lit(60_000_000.0)
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return (
        orders.where(F.col("delivered_at").isNotNull())
        .join(warehouse.select("warehouse_id"), "warehouse_id")
        .groupBy("warehouse_id")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), q.alias("_q"))
        .select(
            "warehouse_id",
            "delivered_orders",
            F.col("_q")[0].cast("double").alias("p50_minutes"),
            F.col("_q")[1].cast("double").alias("p90_minutes"),
        )
    )


def late_status_events(events: DataFrame) -> DataFrame:
    """Events that arrived after an event of the same order that happened later."""
    e = prior_max(events.select("event_id", "order_id", "seq", "event_time"), "order_id", "seq", "event_time",
                  "prior_max_time")
    return e.where(F.col("prior_max_time") > F.col("event_time")).select(
        "event_id", "order_id", "seq", "event_time", "prior_max_time"
    )

