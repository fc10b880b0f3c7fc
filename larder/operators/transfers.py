"""Transfers between stores: stock that would expire unsold goes to stores nearby that run short of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.geo import covering_cells, great_circle_km, point_cell
from larder.sources.staging import staged

PAIR = ["warehouse_id", "product_id"]


def spare_units(stock_batch: DataFrame, demand: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Lots with the whole units of each that will expire unsold (``spare``).

    ``demand`` has the units_sold of a store and product in ``days`` days. At that
    pace, and with the soonest expiry sold first, what is left when a lot
    expires is all stock up to it minus the demand until then. The largest such
    value so far is lost by then; what a lot adds to it is its own loss.
    """
    lots = stock_batch.where((F.col("current_quantity") > 0) & (F.col("expiry_date") > F.lit(as_of)))
    order = Window.partitionBy(*PAIR).orderBy("expiry_date", "batch_id")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    # In units times days, so that it stays a whole number.
    left = F.sum("current_quantity").over(until) * days - F.coalesce("units_sold", F.lit(0)) * F.datediff("expiry_date", F.lit(as_of))
    return (
        lots.join(demand.select(*PAIR, "units_sold"), PAIR, "left")
        .withColumn("_left", F.greatest(left, F.lit(0)))
        .withColumn("_lost", F.floor(F.max("_left").over(until) / days))
        .withColumn("spare", F.col("_lost") - F.coalesce(F.lag("_lost").over(order), F.lit(0)))
        .select("batch_id", *PAIR, "expiry_date", "spare")
        .where(F.col("spare") > 0)
    )


def missing_units(demand: DataFrame, days: int, horizon: int) -> DataFrame:
    """Stores and products whose stock doesn't last ``horizon`` days, with the whole units missing until then."""
    short = F.ceil(F.col("units_sold") * horizon / F.lit(days)) - F.col("sellable_quantity")
    return demand.select(*PAIR, short.alias("missing")).where(F.col("missing") > 0)


def stores_nearby(warehouse: DataFrame, radius_km: float) -> DataFrame:
    """(from_warehouse_id, to_warehouse_id, distance_km) of operational stores at most ``radius_km`` apart."""
    stores = warehouse.where("is_operational and latitude is not null and longitude is not null").select("warehouse_id", "latitude", "longitude")
    row, col = point_cell(F.col("latitude"), F.col("longitude"))
    here = covering_cells(stores.withColumn("_radius", F.lit(radius_km)), "latitude", "longitude", "_radius").alias("a")
    there = stores.withColumns({"cell_row": row, "cell_col": col}).alias("b")
    km = great_circle_km(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    return (
        here.join(there, ["cell_row", "cell_col"])
        .where("a.warehouse_id <> b.warehouse_id")
        .select(F.col("a.warehouse_id").alias("from_warehouse_id"), F.col("b.warehouse_id").alias("to_warehouse_id"), km.alias("distance_km"))
        .where(F.col("distance_km") <= radius_km)
    )


def rebalance_stock(
    stock_batch: DataFrame, demand: DataFrame, warehouse: DataFrame, as_of: dt.date, days: int, horizon: int = 7, radius_km: float = 50.0
) -> DataFrame:
    """Units of lots to move from one store to another.

    ``demand`` has sellable_quantity and the units_sold in ``days`` days of every
    store and product. Only lots that outlast ``horizon`` are moved: the receiver
    sells what it lacks within that time.

    Every short store asks the nearest store with spare units of the product,
    which serves the nearest ones first. Stores left short ask again, until no
    spare units lie within ``radius_km`` of a store that lacks them. In each round
    a store gets all it asks for or the store asked runs empty, so rounds end.
    """
    movable = F.col("expiry_date") > F.lit(as_of + dt.timedelta(horizon))
    lots = staged(spare_units(stock_batch, demand, as_of, days).where(movable), "spare-lots")
    giver, taker = ["from_warehouse_id", "product_id"], ["to_warehouse_id", "product_id"]
    spare = lots.groupBy(F.col("warehouse_id").alias(giver[0]), "product_id").agg(F.sum("spare").alias("spare"))
    missing = missing_units(demand, days, horizon).withColumnRenamed("warehouse_id", taker[0])
    # Who may serve whom: the only rows that later rounds look at.
    open_pairs = staged(missing.join(stores_nearby(warehouse, radius_km), taker[0]).join(spare, giver), "transfer-options")
    served = Window.partitionBy(*giver).orderBy("distance_km", taker[0])
    moves = None
    while not open_pairs.isEmpty():
        nearest = F.min(F.struct("distance_km", giver[0], "missing", "spare")).alias("_n")
        asked = open_pairs.groupBy(*taker).agg(nearest).select(*taker, "_n.*")
        before = F.coalesce(F.sum("missing").over(served.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        units = F.least(F.col("missing"), F.col("spare") - before)
        moved = staged(asked.withColumn("units", units).where("units > 0").select(*giver, taker[0], "distance_km", "units"), "transfers")
        moves = moved if moves is None else moves.unionByName(moved)
        given = moved.groupBy(*giver).agg(F.sum("units").alias("_given"))
        taken = moved.groupBy(*taker).agg(F.sum("units").alias("_taken"))
        left = open_pairs.join(given, giver, "left").join(taken, taker, "left").withColumns(
            {"spare": F.col("spare") - F.coalesce("_given", F.lit(0)), "missing": F.col("missing") - F.coalesce("_taken", F.lit(0))}
        )
        open_pairs = staged(left.where("spare > 0 and missing > 0").select(*open_pairs.columns), "transfer-options")
    if moves is None:
        moves = open_pairs.select(*giver, taker[0], "distance_km", F.col("missing").alias("units"))
    # A store's transfers and its lots, each laid end to end: where two overlap, the lot supplies the transfer.
    upto = lambda window, value: F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))
    ends = moves.withColumn("_end", upto(served, "units"))
    stock = lots.withColumnRenamed("warehouse_id", giver[0])
    stock = stock.withColumn("_until", upto(Window.partitionBy(*giver).orderBy("expiry_date", "batch_id"), "spare"))
    overlap = F.least("_end", "_until") - F.greatest(F.col("_end") - F.col("units"), F.col("_until") - F.col("spare"))
    return (
        ends.join(stock, giver)
        .withColumn("quantity", overlap)
        .where("quantity > 0")
        .select("batch_id", "product_id", giver[0], taker[0], "quantity", "expiry_date", F.round("distance_km", 2).alias("distance_km"))
    )
