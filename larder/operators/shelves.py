"""What the shelves held at any time: when products could be bought, and whether the right lot was picked."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.sequences import ordered_totals
from larder.operators.inventory import lot_entries
from larder.sources.staging import staged

PAIR = ["warehouse_id", "product_id"]
MICROS_PER_MINUTE = 60_000_000


def stocked_spans(stock_batch: DataFrame, stock_movement: DataFrame, lines: DataFrame) -> DataFrame:
    """Every unbroken time in which a lot's stock was above 0, with the lot's store, product and dates.

    The stock is the initial quantity, changed by committed movements and sold
    lines at their times; those without a time are left out. ``stocked_from`` is
    null where a lot starts with stock, ``stocked_until`` where it still has some.
    """
    changes = (
        lot_entries(stock_movement, lines)
        .where(F.col("entry_time").isNotNull() & (F.col("moved") != 0))
        .select("batch_id", "entry_time", F.col("moved").cast("bigint").alias("moved"))
    )
    opening = stock_batch.select(
        "batch_id",
        F.lit(None).cast("timestamp_ntz").alias("entry_time"),
        F.coalesce("initial_quantity", F.lit(0)).cast("bigint").alias("moved"),
    )
    lots = stock_batch.select("batch_id", *PAIR, "created_at", "expiry_date")
    in_time = F.asc_nulls_first("entry_time")
    steps = ordered_totals(opening.unionByName(changes), "batch_id", [in_time], {"stock": "moved"}, per_key=lots)
    first = F.col("entry_time").isNull()
    had_stock = ~first & (F.col("stock") - F.col("moved") > 0)
    has_stock = F.col("stock") > 0
    # Only the few times at which a lot runs out or comes back are brought together. Changes at the same time
    # are one change: turns that they make on the way to its outcome cancel out, in whatever order they came.
    turned = F.sum(F.when(has_stock, 1).otherwise(-1))
    turns = (
        steps.where(has_stock != had_stock)
        .repartition("batch_id")
        .groupBy("batch_id", *PAIR, "created_at", "expiry_date", "entry_time")
        .agg(turned.alias("_turned"))
        .where(F.col("_turned") != 0)
    )
    until = F.lead("entry_time").over(Window.partitionBy("batch_id").orderBy(in_time))
    return (
        turns.withColumn("stocked_until", until)
        .where(F.col("_turned") > 0)
        .select("batch_id", *PAIR, "created_at", "expiry_date", F.col("entry_time").alias("stocked_from"), "stocked_until")
    )


def _at(day: dt.date) -> Column:
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


def _micros(time: Column) -> Column:
    return F.unix_micros(F.to_timestamp_ltz(time))


def shelf_availability(spans: DataFrame, stock_batch: DataFrame, since: dt.date, until: dt.date) -> DataFrame:
    """Per store, product and month from ``since`` to ``until``: minutes listed and available, and the outages.

    ``spans`` are those of ``stocked_spans``. A lot is on sale from its creation
    until its expiry date while it has stock, and a product is listed from the
    creation of its first lot. Both dates given are the first of a month.

    Spans are cut at month ends. In order of their starts, the time between a
    span and the furthest end before it is an outage; an empty span at each end
    of the listed time closes the month.
    """
    start, end = _at(since), _at(until)
    months = lambda first, last: F.explode(F.sequence(F.trunc(F.to_date(first), "month"), F.to_date(last), F.expr("INTERVAL 1 MONTH")))
    just_before = lambda time: time - F.expr("INTERVAL '0.000001' SECOND")
    month_start, month_end = F.col("month").cast("timestamp_ntz"), F.add_months("month", 1).cast("timestamp_ntz")

    listed = stock_batch.groupBy(*PAIR).agg(F.greatest(F.min(F.coalesce("created_at", start)), start).alias("_from")).where(F.col("_from") < end)
    edges = (
        listed.withColumn("month", months(F.col("_from"), just_before(end)))
        .withColumn("_from", F.explode(F.array(F.greatest("_from", month_start), month_end)))
        .withColumn("_to", F.col("_from"))
    )
    on_sale = (
        spans.withColumn("_from", F.greatest("stocked_from", "created_at", start))
        .withColumn("_to", F.least("stocked_until", F.col("expiry_date").cast("timestamp_ntz"), end))
        .where(F.col("_from") < F.col("_to"))
        .withColumn("month", months(F.col("_from"), just_before(F.col("_to"))))
        .withColumns({"_from": F.greatest("_from", month_start), "_to": F.least("_to", month_end)})
    )
    place = [*PAIR, "month"]
    parts = edges.select(*place, "_from", "_to").unionByName(on_sale.select(*place, "_from", "_to"))
    parts = parts.withColumns({"_from": _micros(F.col("_from")), "_to": _micros(F.col("_to"))})
    earlier = Window.partitionBy(*place).orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    gap = F.greatest(F.col("_from") - F.coalesce(F.max("_to").over(earlier), F.col("_from")), F.lit(0))
    total = F.max("_to") - F.min("_from")
    return (
        parts.withColumn("_gap", gap)
        .groupBy(*place)
        .agg(
            (total / MICROS_PER_MINUTE).alias("listed_minutes"),
            ((total - F.sum("_gap")) / MICROS_PER_MINUTE).alias("available_minutes"),
            F.count_if(F.col("_gap") > 0).alias("outages"),
            (F.max("_gap") / MICROS_PER_MINUTE).alias("longest_outage_minutes"),
        )
    )


def picking_audit(spans: DataFrame, stock_batch: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales from expired lots, and sales that passed over stock of the same product and store expiring sooner.

    ``spans`` are those of ``stocked_spans``. Which lot should have been picked
    depends on the time of a sale only, so the lots in stock are listed once per
    store, product and week, soonest expiry first, and each sale takes the first
    one that was there at its time. Sales never meet each other, and a list is as
    long as the lots that one store had of one product in a week.

    Only sales that can be an issue look at a shelf: those made before the last
    lot that expires sooner than the sold one was sold out or expired. Lots that
    expire last can't be better ones and aren't listed.
    """
    week = lambda day: F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 1))) / 7)
    at, pair = F.col("_sold_at"), Window.partitionBy(*PAIR)
    sooner = pair.orderBy(F.unix_date("expiry_date")).rangeBetween(Window.unboundedPreceding, -1)
    off_sale = F.least("stocked_until", F.col("expiry_date").cast("timestamp_ntz"))
    held = staged(  # both the sold lots and the shelves read it
        stock_batch.select("batch_id", *PAIR, "expiry_date")
        .unionByName(spans.where(F.col("expiry_date").isNotNull()).withColumn("_off_sale", off_sale), allowMissingColumns=True)
        .withColumns({"_sooner_until": F.max("_off_sale").over(sooner), "_last_expiry": F.max("expiry_date").over(pair)}),
        "held-lots",
    )
    lots = held.where(F.col("_off_sale").isNull()).select("batch_id", *PAIR, "expiry_date", "_sooner_until")
    expired = F.coalesce(F.col("expiry_date") <= F.to_date(at), F.lit(False))
    sales = (
        lines.where((F.col("quantity") > 0) & F.col("created_at").isNotNull())
        .select("order_item_id", "batch_id", F.col("created_at").alias("_sold_at"))
        .join(lots, "batch_id")
        .where(expired | (at <= F.col("_sooner_until")))
        .withColumn("week", week(F.to_date("_sold_at")))
    )
    sold = lines.agg(week(F.to_date(F.min("created_at"))).alias("_first"), week(F.to_date(F.max("created_at"))).alias("_last"))
    first = F.greatest(week(F.to_date(F.greatest("stocked_from", "created_at"))), "_first")
    last = F.least(week(F.to_date("stocked_until")), week(F.col("expiry_date")), "_last")
    shelf = (
        held.where(F.col("_off_sale").isNotNull() & (F.col("expiry_date") < F.col("_last_expiry")))
        .crossJoin(F.broadcast(sold))  # one row
        .withColumns({"_first": first, "_last": last})
        .where(F.col("_first") <= F.col("_last"))
        .withColumn("week", F.explode(F.sequence("_first", "_last")))
        .groupBy(*PAIR, "week")
        .agg(F.sort_array(F.collect_list(F.struct("expiry_date", "batch_id", "created_at", "stocked_from", "stocked_until"))).alias("_shelf"))
    )

    def there(lot: Column) -> Column:
        # A sale sees the stock just before it: a change at its very time comes later.
        return (
            (lot["expiry_date"] > F.to_date(at))
            & F.coalesce(lot["created_at"] <= at, F.lit(True))
            & F.coalesce(lot["stocked_from"] < at, F.lit(True))
            & F.coalesce(lot["stocked_until"] >= at, F.lit(True))
        )

    best = F.get(F.filter("_shelf", there), F.lit(0))
    found = sales.join(shelf, [*PAIR, "week"], "left").withColumn("_best", F.when(~expired, best))
    return found.where(expired | (F.col("_best.expiry_date") < F.col("expiry_date"))).select(
        "order_item_id",
        "batch_id",
        *PAIR,
        F.when(expired, "Expired").otherwise("Passed over").alias("issue"),
        F.col("_best.batch_id").alias("better_batch_id"),
        F.datediff("expiry_date", "_best.expiry_date").alias("days_sooner"),
    )
