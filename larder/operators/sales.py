"""Sales with all their subtotals, and the daily demand to expect next."""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.status import canonical_status
from larder.sources.staging import staged

PAIR = ["warehouse_id", "product_id"]
CATEGORY = ["category_level", "parent_category_name", "category_name"]


def sales_cube(orders: DataFrame, lines: DataFrame, product: DataFrame) -> DataFrame:
    """Units, revenue, orders and shoppers by store, month and category, with every subtotal.

    ``orders`` carry their latest status; cancelled and returned ones don't
    count. Columns that a row sums over are null, and ``category_level`` tells
    a total from the products without a parent category.

    An order has one store and one month, so orders are counted once per
    category level and then added up. Shoppers come back in other months and
    stores: they are counted from the distinct cells each of them bought in.
    """
    undone = F.coalesce(canonical_status("order_status").isin("Cancelled", "Returned"), F.lit(False))
    placed = orders.where(~undone).select(
        "order_id", "customer_id", "warehouse_id", F.trunc(F.to_date("placed_at"), "month").alias("month")
    )
    none = F.lit(None).cast("string")
    levels = F.array(
        *[
            F.struct(F.lit(level).alias(CATEGORY[0]), parent.alias(CATEGORY[1]), category.alias(CATEGORY[2]))
            for level, parent, category in (
                ("category", F.col("parent_category_name"), F.col("category_name")),
                ("parent", F.col("parent_category_name"), none),
                ("all", none, none),
            )
        ]
    )
    order = ["order_id", "customer_id", "warehouse_id", "month"]
    # Where the join shuffles by order, these two sums need no shuffle of their own.
    per_order = (
        lines.join(product.select("product_id", *CATEGORY[1:]), "product_id")
        .join(placed, "order_id")
        .groupBy(*order, *CATEGORY[1:])
        .agg(F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price_at_time")).alias("revenue"))
        .select(*order, "units", "revenue", F.inline(levels))
        .groupBy(*order, *CATEGORY)
        .agg(F.sum("units").alias("units"), F.sum("revenue").alias("revenue"))
    )
    per_order = staged(per_order, "order-categories")  # both the sums and the shoppers read it
    spans = F.array(
        *[
            F.struct(F.lit(stores).alias("all_stores"), F.lit(months).alias("all_months"))
            for stores, months in itertools.product((False, True), repeat=2)
        ]
    )

    def with_totals(df: DataFrame) -> DataFrame:
        rows = df.select("*", F.inline(spans))
        return rows.withColumns(
            {
                "warehouse_id": F.when(~F.col("all_stores"), F.col("warehouse_id")),
                "month": F.when(~F.col("all_months"), F.col("month")),
            }
        )

    cell = ["warehouse_id", "month", *CATEGORY]
    spanned = [*cell, "all_stores", "all_months"]
    sums = per_order.groupBy(*cell).agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )
    trip = ["customer_id", "warehouse_id", "month"]
    partitions = int(per_order.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Only the distinct finest cells are shuffled: with a shopper's cells in one partition, so are all their totals.
    bought = (
        per_order.where(F.col("customer_id").isNotNull() & (F.col("category_level") == "category"))
        .select(*trip, *CATEGORY[1:])
        .distinct()
        .repartition(partitions, "customer_id")
        .select(*trip, F.inline(levels))
        .distinct()
    )
    shoppers = with_totals(bought).distinct().groupBy(*spanned).agg(F.count(F.lit(1)).alias("shoppers"))
    return (
        with_totals(sums)
        .unionByName(shoppers, allowMissingColumns=True)
        .groupBy(*spanned)
        .agg(
            F.sum("units").alias("units"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.coalesce(F.sum("shoppers"), F.lit(0)).alias("shoppers"),
        )
        .drop("all_stores", "all_months")
    )


def demand_forecast(
    orders: DataFrame,
    lines: DataFrame,
    first_day: dt.date,
    days: int = 7,
    half_life: float = 42.0,
    history_days: int = 364,
    weekday_prior: float = 500.0,
) -> DataFrame:
    """Expected units of every product a store has sold, for each of ``days`` days from ``first_day``.

    The level is a mean of the daily units before ``first_day`` in which a day
    counts half as much as one ``half_life`` days later; days before the store's
    first order don't count. It is scaled by the store's weekday pattern over all
    products, which is pulled towards an even week as if ``weekday_prior`` more
    units had been sold evenly. Products last sold more than ``history_days`` ago
    are expected to sell nothing.
    """
    before = orders.where(F.col("placed_at") < F.lit(first_day)).select(
        "order_id", "warehouse_id", F.to_date("placed_at").alias("day")
    )
    age = F.datediff(F.lit(first_day), "day")
    weight = F.when(age <= history_days, F.pow(F.lit(2.0), -age / F.lit(half_life))).otherwise(0.0)
    sold = (
        lines.where(F.col("quantity") > 0)
        .join(before, "order_id")
        .groupBy(*PAIR, "day")
        .agg(F.sum("quantity").alias("units"))
        .withColumn("weighted", F.col("units") * weight)
    )
    # The weights of all days since the store opened, as the sum of their geometric series.
    ratio = 2.0 ** (-1.0 / half_life)
    open_days = F.least(F.max(age), F.lit(history_days))
    opened = before.groupBy("warehouse_id").agg(
        (F.lit(ratio) * (1 - F.pow(F.lit(ratio), open_days)) / (1 - ratio)).alias("all_weights")
    )
    weekday = F.weekday("day")
    week = sold.groupBy("warehouse_id").agg(
        F.sum("weighted").alias("total"), *[F.sum(F.when(weekday == d, F.col("weighted")).otherwise(0.0)).alias(f"d{d}") for d in range(7)]
    )
    coming = F.array(*[F.lit(first_day + dt.timedelta(n)) for n in range(days)])
    share = F.get(F.array(*[f"d{d}" for d in range(7)]), F.weekday("sale_date"))
    pattern = (
        week.join(opened, "warehouse_id")
        .withColumn("sale_date", F.explode(coming))
        .select(
            "warehouse_id",
            "sale_date",
            ((7 * share + weekday_prior) / (F.col("total") + weekday_prior) / F.col("all_weights")).alias("factor"),
        )
    )
    level = sold.groupBy(*PAIR).agg(F.sum("weighted").alias("weighted"))
    return level.join(pattern, "warehouse_id").select(
        *PAIR, "sale_date", (F.col("weighted") * F.col("factor")).alias("expected_units")
    )
