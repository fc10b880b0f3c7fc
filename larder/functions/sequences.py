"""Ordered computations per key that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(...)`` puts every row of a key into
one task. A lot that sells a third of all lines, or an order with millions of
events, would then run on one core. The helpers here cut each key's rows into
chunks of at most ``width`` consecutive values of a unique, integral ordering
column, compute within chunks in parallel, and carry each chunk's summary
forward over the much smaller table of chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.staging import staged

DEFAULT_WIDTH = 1 << 16


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _chunk(order: str, width: int):
    # Never NULL: a row without an ordering value still belongs to a chunk of its key.
    return F.coalesce(F.floor(F.col(order) / F.lit(width)), F.lit(0))


def running_totals(
    df: DataFrame,
    key: str | list[str],
    order: str,
    values: dict[str, Column | str],
    width: int = DEFAULT_WIDTH,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """Add, for each name in ``values``, its value's sum over rows of the same key with ``order`` <= this row's.

    ``order`` must be an integral column, unique within a key; NULL values add
    nothing. The result is exact; only the per-chunk totals (one row per key and
    chunk) are windowed per key. ``per_key`` holds one row per key: its other
    columns are added, and rows of keys that it lacks are left out. It meets the
    chunk totals, not the rows, so a hot key's rows are never brought together
    for it.
    """
    keys = _keys(key)
    d = df.withColumn("_rt_chunk", _chunk(order, width)).withColumns(
        {f"_rt_v_{n}": (F.col(v) if isinstance(v, str) else v).cast("bigint") for n, v in values.items()}
    )
    totals = d.groupBy(*keys, "_rt_chunk").agg(*[F.sum(f"_rt_v_{n}").alias(f"_rt_t_{n}") for n in values])
    before = Window.partitionBy(*keys).orderBy("_rt_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_rt_chunk", *[F.coalesce(F.sum(f"_rt_t_{n}").over(before), F.lit(0)).alias(f"_rt_b_{n}") for n in values]
    )
    if per_key is not None:
        offsets = offsets.join(per_key, keys)
    within = Window.partitionBy(*keys, "_rt_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    sums = {n: F.col(f"_rt_b_{n}") + F.coalesce(F.sum(f"_rt_v_{n}").over(within), F.lit(0)) for n in values}
    helpers = [f"_rt_{part}_{n}" for part in "vb" for n in values]
    return d.join(offsets, [*keys, "_rt_chunk"]).withColumns(sums).drop("_rt_chunk", *helpers)


def ordered_totals(
    df: DataFrame,
    key: str,
    order: list,
    values: dict[str, Column | str],
    per_key: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """``running_totals`` for rows whose order takes several columns of any type.

    ``order`` must be a total order of the rows of a key (end it with a unique
    column). Rows are range-partitioned by key and order, so a hot key is spread
    over as many partitions as its size asks for. They are written with their
    partition before they are summed, because a second pass over the range
    exchange may draw other bounds.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    s = (
        df.repartitionByRange(n, F.col(key), *order)
        .sortWithinPartitions(F.col(key), *order)
        .withColumn("_ot_id", F.monotonically_increasing_id())
        .withColumn("_ot_part", F.shiftright("_ot_id", 33))
    )
    s = staged(s, "ordered")
    # Values are taken from the rows where they are summed, so that no copies of them are shuffled.
    added = {name: F.sum((F.col(v) if isinstance(v, str) else v).cast("bigint")) for name, v in values.items()}
    totals = s.groupBy(key, "_ot_part").agg(*[total.alias(f"_ot_t_{name}") for name, total in added.items()])
    before = Window.partitionBy(key).orderBy("_ot_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key, "_ot_part", *[F.coalesce(F.sum(f"_ot_t_{name}").over(before), F.lit(0)).alias(f"_ot_b_{name}") for name in values]
    )
    if per_key is not None:
        offsets = offsets.join(per_key, key)
    within = Window.partitionBy(key, "_ot_part").orderBy("_ot_id").rowsBetween(Window.unboundedPreceding, 0)
    sums = {name: F.col(f"_ot_b_{name}") + F.coalesce(total.over(within), F.lit(0)) for name, total in added.items()}
    helpers = [f"_ot_b_{name}" for name in values]
    return s.join(offsets, [key, "_ot_part"]).withColumns(sums).drop("_ot_id", "_ot_part", *helpers)


def running_total(
    df: DataFrame,
    key: str | list[str],
    order: str,
    value: Column | str,
    name: str,
    width: int = DEFAULT_WIDTH,
    per_key: DataFrame | None = None,
) -> DataFrame:
    """``running_totals`` of one value."""
    return running_totals(df, key, order, {name: value}, width, per_key)


def previous_value(
    df: DataFrame,
    key: str | list[str],
    order: str,
    value: str,
    name: str,
    first_flag: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``name`` = ``value`` of the row with the next smaller ``order`` of the same key.

    ``first_flag`` is True on the first row of a key (where ``name`` is NULL),
    so that a NULL previous value and "no previous row" stay distinguishable.
    """
    keys = _keys(key)
    d = df.withColumn("_pv_chunk", _chunk(order, width))
    last = d.groupBy(*keys, "_pv_chunk").agg(
        F.max(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))).alias("_pv_last")
    )
    chunks = Window.partitionBy(*keys).orderBy("_pv_chunk")
    carry = last.select(
        *keys,
        "_pv_chunk",
        F.lag(F.col("_pv_last.v")).over(chunks).alias("_pv_carry"),
        (F.row_number().over(chunks) == 1).alias("_pv_first_chunk"),
    )
    within = Window.partitionBy(*keys, "_pv_chunk").orderBy(order)
    first_in_chunk = F.row_number().over(within) == 1
    return (
        d.join(carry, [*keys, "_pv_chunk"])
        .withColumn(first_flag, first_in_chunk & F.col("_pv_first_chunk"))
        .withColumn(name, F.when(first_in_chunk, F.col("_pv_carry")).otherwise(F.lag(value).over(within)))
        .drop("_pv_chunk", "_pv_carry", "_pv_first_chunk")
    )


def global_positions(df: DataFrame, order: list, name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..n over the whole frame in ``order``, without gaps and without a one-task window.

    ``order`` must be a total order (end it with a unique column). Rows are
    range-partitioned and sorted on ``order``; each row's id encodes its
    partition and its place inside it. The rows are written with their ids
    before they are counted, because a second pass over the range exchange may
    draw other bounds. Partition sizes (one row per partition) are prefix-summed
    and broadcast back.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low_bits = (1 << 33) - 1
    s = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_gp_id", F.monotonically_increasing_id())
        .withColumn("_gp_part", F.shiftright(F.col("_gp_id"), 33))
    )
    if n == 1:
        return s.withColumn(name, F.col("_gp_id") + 1).drop("_gp_id", "_gp_part")
    s = staged(s, "positions")
    sizes = s.groupBy("_gp_part").agg(F.count(F.lit(1)).alias("_gp_size"))
    every = Window.orderBy("_gp_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_gp_part", F.coalesce(F.sum("_gp_size").over(every), F.lit(0)).alias("_gp_offset"))
    return (
        s.join(F.broadcast(offsets), "_gp_part")
        .withColumn(name, F.col("_gp_offset") + F.col("_gp_id").bitwiseAND(F.lit(low_bits)) + F.lit(1))
        .drop("_gp_id", "_gp_part", "_gp_offset")
    )


def prior_max(
    df: DataFrame,
    key: str | list[str],
    order: str,
    value: str,
    name: str,
    width: int = DEFAULT_WIDTH,
) -> DataFrame:
    """Add ``name`` = max of ``value`` over rows of the same key with a smaller ``order`` (NULL for the first).

    Chunked like ``running_total``: per-chunk maxima are carried forward over
    the table of chunks, rows only see their own chunk.
    """
    keys = _keys(key)
    d = df.withColumn("_pm_chunk", _chunk(order, width))
    tops = d.groupBy(*keys, "_pm_chunk").agg(F.max(value).alias("_pm_top"))
    before = Window.partitionBy(*keys).orderBy("_pm_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = tops.select(*keys, "_pm_chunk", F.max("_pm_top").over(before).alias("_pm_carry"))
    within = Window.partitionBy(*keys, "_pm_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        d.join(carry, [*keys, "_pm_chunk"])
        .withColumn(name, F.greatest(F.col("_pm_carry"), F.max(value).over(within)))
        .drop("_pm_chunk", "_pm_carry")
    )


def match_by_rank(
    demand: DataFrame, supply: DataFrame, key: str, demand_order: list, supply_order: list
) -> DataFrame:
    """Pair the k-th demand row of each key with the k-th supply row of that key (k = 1, 2, ...).

    Supply (couriers per store) is small and ranked in full. Demand is ranked
    with a literal cap equal to the largest supply of any key, so Spark
    applies the rank limit inside each map task before the shuffle: a store
    with a third of all orders still sends at most that many rows. Returns the
    matched demand rows joined to their supply rows, with ``_rank``.
    """
    s = supply.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*supply_order)))
    k = s.agg(F.max("_rank")).first()[0] or 0
    d = demand.withColumn("_rank", F.row_number().over(Window.partitionBy(key).orderBy(*demand_order)))
    return d.where(F.col("_rank") <= F.lit(k)).join(s, [key, "_rank"])


def append_with_ids(existing: DataFrame, new_rows: DataFrame, key: str, order: list) -> DataFrame:
    """``new_rows`` numbered after the largest ``key`` of ``existing``, in ``order``, without gaps.

    Returns only the new rows, with ``key`` filled in; union them with
    ``existing`` to append. Numbering uses ``global_positions``, so no single
    task orders all new rows.
    """
    base = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_base"))
    numbered = global_positions(new_rows, order, "_pos").crossJoin(base)
    cols = [c for c in new_rows.columns if c != key]
    return numbered.select((F.col("_base") + F.col("_pos")).alias(key), *cols)
