"""Reports for planning: products bought together, delivery promises kept, courier time, and each store's lots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.rules import batch_status
from larder.functions.status import canonical_status

MICROS_PER_MINUTE = 60_000_000


def _micros(start: str | Column, end: str | Column) -> Column:
    """Microseconds from start to end, both without a zone."""
    first, last = (F.to_timestamp_ltz(F.col(x) if isinstance(x, str) else x) for x in (start, end))
    return F.unix_micros(last) - F.unix_micros(first)


def basket_affinity(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Product pairs bought together per store and month, with the lift over independent purchases.

    A basket is the set of an order's products with a positive quantity. The
    pairs of a basket come from joining its few rows with each other; counts of
    products and baskets are taken on baskets, before any pair is made.
    """
    placed = orders.select("order_id", "warehouse_id", F.trunc(F.to_date("placed_at"), "month").alias("month"))
    basket = lines.where(F.col("quantity") > 0).select("order_id", "product_id").distinct().join(placed, "order_id")
    period = ["warehouse_id", "month"]
    totals = basket.select("order_id", *period).distinct().groupBy(*period).agg(F.count(F.lit(1)).alias("_baskets"))
    single = basket.groupBy(*period, "product_id").agg(F.count(F.lit(1)).alias("_orders"))
    first = basket.select("order_id", *period, F.col("product_id").alias("product_a"))
    second = basket.select("order_id", F.col("product_id").alias("product_b"))
    pairs = (
        first.join(second, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy(*period, "product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        counts = single.withColumnRenamed("product_id", f"product_{side}").withColumnRenamed("_orders", f"orders_{side}")
        pairs = pairs.join(counts, [*period, f"product_{side}"])
    lift = F.col("orders_together").cast("double") * F.col("_baskets") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(totals, period).select(
        *period, "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )


def delivery_promise_report(orders: DataFrame) -> DataFrame:
    """Per store and day of ordering: deliveries, promises kept, and mean minutes of each step.

    ``orders`` carry current lifecycle stamps. A step counts where both its
    stamps are known and in order.
    """

    def mean_minutes(start: str, end: str) -> Column:
        return F.avg(F.when(F.col(end) >= F.col(start), _micros(start, end))) / MICROS_PER_MINUTE

    return (
        orders.where(F.col("delivered_at").isNotNull())
        .groupBy("warehouse_id", F.to_date("placed_at").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count("expected_delivery_time").alias("promised_orders"),
            F.count_if(F.col("delivered_at") <= F.col("expected_delivery_time")).alias("on_time_orders"),
            mean_minutes("placed_at", "packed_at").alias("packing_minutes"),
            mean_minutes("packed_at", "dispatched_at").alias("waiting_minutes"),
            mean_minutes("dispatched_at", "delivered_at").alias("riding_minutes"),
        )
    )


def courier_utilisation(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Per courier and day: deliveries, minutes with a trip under way, and the idle share of the day.

    A trip runs from the latest received dispatch event of an order to its
    latest delivery event, and is cut at midnight. Overlapping trips count once:
    in order of their starts, each adds only what lies behind all earlier ends.
    """
    status = canonical_status("new_status")
    latest = lambda s: F.max(F.when(status == s, F.struct("seq", "event_time")))["event_time"]
    trips = (
        events.groupBy("order_id")
        .agg(latest("Out for Delivery").alias("start"), latest("Delivered").alias("end"))
        .where(F.col("end") > F.col("start"))
        .join(orders.where(F.col("delivery_partner_id").isNotNull()).select("order_id", "delivery_partner_id"), "order_id")
    )
    last_day = F.to_date(F.col("end") - F.expr("INTERVAL '0.000001' SECOND"))  # midnight ends the day before it
    day = F.col("work_date").cast("timestamp_ntz")
    parts = trips.select(
        F.col("delivery_partner_id").alias("partner_id"),
        "start",
        "end",
        last_day.alias("_last"),
        F.explode(F.sequence(F.to_date("start"), last_day)).alias("work_date"),
    ).select(
        "partner_id",
        "work_date",
        F.greatest(_micros(day, "start"), F.lit(0)).alias("_from"),
        F.least(_micros(day, "end"), F.lit(1440 * MICROS_PER_MINUTE)).alias("_to"),
        (F.col("_last") == F.col("work_date")).alias("_delivered"),
    )
    before = Window.partitionBy("partner_id", "work_date").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("_to").over(before), F.lit(0))
    busy = F.greatest(F.col("_to") - F.greatest("_from", reached), F.lit(0))
    return (
        parts.withColumn("_busy", busy)
        .groupBy("partner_id", "work_date")
        .agg(F.count_if("_delivered").alias("deliveries"), (F.sum("_busy") / MICROS_PER_MINUTE).alias("busy_minutes"))
        .withColumn("idle_share", (1440 - F.col("busy_minutes")) / 1440)
    )


def store_lot_register(lots: DataFrame, product: DataFrame, warehouse: DataFrame, as_of: dt.date) -> DataFrame:
    """Every lot of a known store and product with place, state and value, and the order in which to pick live ones."""
    names = product.select("product_id", F.col("name").alias("product_name"))
    known = lots.join(names, "product_id").join(warehouse.select("warehouse_id"), "warehouse_id")
    live = (F.col("current_quantity") > 0) & (F.col("expiry_date") > F.lit(as_of))
    # A store holds few lots of one product, so each window is small.
    place = F.row_number().over(Window.partitionBy("warehouse_id", "product_id", live).orderBy("expiry_date", "batch_id"))
    return known.select(
        "warehouse_id",
        "batch_id",
        "product_id",
        "product_name",
        "supplier_id",
        "shelf_location",
        "expiry_date",
        "current_quantity",
        batch_status(F.col("expiry_date"), F.col("current_quantity"), F.col("reorder_level"), as_of).alias("batch_status"),
        (F.col("current_quantity") * F.col("cost_price")).cast("decimal(22,2)").alias("stock_value"),
        F.when(live, place).cast("int").alias("pick_order"),
    )


def stock_outlook(stock_batch: DataFrame, orders: DataFrame, lines: DataFrame, as_of: dt.date, since: dt.date) -> DataFrame:
    """Per store and product: sellable stock, recent sales, days of cover and units that will expire unsold.

    ``orders`` carry their latest status. Sales are those of orders placed from
    ``since`` until ``as_of`` that were neither cancelled nor returned; they
    give the daily demand. If that goes on and the lots that expire first are
    sold first, what is left over by an expiry date is the stock expiring until
    then minus the demand until then. The largest such value is lost: units
    that are left at one date can't be sold later, and later dates count them too.
    """
    pair = ["warehouse_id", "product_id"]
    days = (as_of - since).days
    undone = F.coalesce(canonical_status("order_status").isin("Cancelled", "Returned"), F.lit(False))
    recent = orders.where((F.col("placed_at") >= F.lit(since)) & (F.col("placed_at") < F.lit(as_of)) & ~undone)
    sold = (
        lines.where(F.col("quantity") > 0)
        .join(recent.select("order_id", "warehouse_id"), "order_id")
        .groupBy(*pair)
        .agg(F.sum("quantity").alias("units_sold"))
    )
    # One row per pair and expiry date from here on, however many lots there are.
    expiring = (
        stock_batch.where((F.col("current_quantity") > 0) & (F.col("expiry_date") > F.lit(as_of)))
        .groupBy(*pair, "expiry_date")
        .agg(F.sum("current_quantity").alias("units"))
    )
    until = Window.partitionBy(*pair).orderBy("expiry_date").rowsBetween(Window.unboundedPreceding, 0)
    supply = expiring.withColumn("_until", F.sum("units").over(until)).join(sold, pair, "left")
    # In units times days, so that it stays a whole number.
    left = F.col("_until") * days - F.coalesce("units_sold", F.lit(0)) * F.datediff("expiry_date", F.lit(as_of))
    live = supply.groupBy(*pair).agg(F.sum("units").alias("sellable_quantity"), F.max(left).alias("_left"))
    lost = F.greatest(F.coalesce("_left", F.lit(0)), F.lit(0)).cast("decimal(38,6)") / days
    return live.join(sold, pair, "full").select(
        *pair,
        F.coalesce("sellable_quantity", F.lit(0)).alias("sellable_quantity"),
        F.coalesce("units_sold", F.lit(0)).alias("units_sold"),
        (F.coalesce("sellable_quantity", F.lit(0)) * F.lit(float(days)) / F.col("units_sold")).alias("days_of_cover"),
        F.round(lost, 2).cast("decimal(22,2)").alias("unsold_at_expiry"),
    )
