"""Data integrity: value rules, unique keys, foreign keys, cascading deletes, account merges, onboarding.

Parquet does not enforce the source schema's constraints, so these jobs find
what breaks them, each in one pass per table and without pairwise joins.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.graph import connected_groups
from larder.functions.status import ORDER_STATUSES, PAYMENT_STATUSES, folded
from larder.sources.schemas import KEYS, TABLES, schema

VEHICLE_TYPES = ("Bike", "Scooter", "Bicycle", "Car")
AVAILABILITY = ("Available", "Busy", "Offline", "On Break")


def _in(col: str, values) -> str:
    return f"{col} IN ({', '.join(repr(v) for v in values)})"


# Declared value rules per table: (rule name, SQL predicate that must not be false).
VALUE_RULES: dict[str, list[tuple[str, str]]] = {
    "product": [
        ("price_nonnegative", "price >= 0"),
        ("weight_positive", "weight_kg > 0"),
        ("min_quantity_positive", "min_order_quantity > 0"),
        ("max_not_below_min", "max_order_quantity >= min_order_quantity"),
    ],
    "stock_batch": [
        ("quantities_nonnegative", "initial_quantity >= 0 AND current_quantity >= 0 AND reserved_quantity >= 0"),
        ("expiry_after_manufacture", "expiry_date > manufacture_date"),
        ("current_within_initial", "current_quantity <= initial_quantity"),
        ("reserved_within_current", "reserved_quantity <= current_quantity"),
    ],
    "order_header": [
        ("status_value", _in("order_status", ORDER_STATUSES)),
        ("payment_status_value", _in("payment_status", PAYMENT_STATUSES)),
        (
            "amounts_nonnegative",
            "subtotal >= 0 AND tax_amount >= 0 AND delivery_fee >= 0 AND discount_amount >= 0 AND total_amount >= 0",
        ),
    ],
    "order_line": [("quantity_positive", "quantity > 0"), ("price_nonnegative", "price_at_time >= 0")],
    "courier": [
        ("vehicle_value", _in("vehicle_type", VEHICLE_TYPES)),
        ("availability_value", _in("availability_status", AVAILABILITY)),
        ("rating_range", "rating BETWEEN 0 AND 5"),
    ],
    "feedback": [("rating_range", "rating BETWEEN 1 AND 5")],
}

# Business keys that must be unique (compared ignoring case and accents).
UNIQUE_COLUMNS: list[tuple[str, str]] = [
    ("product", "sku"),
    ("product", "barcode"),
    ("shopper", "phone"),
    ("shopper", "email"),
    ("courier", "phone"),
    ("courier", "email"),
    ("stock_batch", "batch_number"),
    ("order_header", "order_number"),
]

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("shopper", "preferred_warehouse_id", "warehouse"),
    ("courier", "assigned_warehouse_id", "warehouse"),
    ("stock_batch", "warehouse_id", "warehouse"),
    ("order_header", "warehouse_id", "warehouse"),
    ("cart_event", "warehouse_id", "warehouse"),
    ("inventory_alert", "warehouse_id", "warehouse"),
    ("stock_batch", "product_id", "product"),
    ("order_line", "product_id", "product"),
    ("cart_event", "product_id", "product"),
    ("feedback", "product_id", "product"),
    ("inventory_alert", "product_id", "product"),
    ("order_header", "customer_id", "shopper"),
    ("cart_event", "customer_id", "shopper"),
    ("order_header", "delivery_partner_id", "courier"),
    ("feedback", "delivery_partner_id", "courier"),
    ("order_line", "batch_id", "stock_batch"),
    ("stock_movement", "batch_id", "stock_batch"),
    ("cart_event", "batch_id", "stock_batch"),
    ("inventory_alert", "batch_id", "stock_batch"),
    ("order_line", "order_id", "order_header"),
    ("status_event", "order_id", "order_header"),
    ("feedback", "order_id", "order_header"),
]

Rows = Callable[..., DataFrame]  # rows(table, *columns) -> distinct rows of the table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def rule_columns(table: str) -> list[str]:
    """The columns the value rules of ``table`` read, so the scan reads nothing else."""
    text = " ".join(sql for _, sql in VALUE_RULES[table])
    return [c for c in schema(table).names if re.search(rf"\b{c}\b", text)]


def check_violations(rows: Rows) -> DataFrame:
    """One row per (table, row id, rule) whose rule is false; a NULL test passes. One scan per table."""
    out = []
    for table, rules in VALUE_RULES.items():
        key = KEYS[table]
        failing = F.array_compact(F.array(*[F.when(~F.expr(sql), F.lit(name)) for name, sql in rules]))
        out.append(
            rows(table, *rule_columns(table))
            .select(F.col(key).alias("row_id"), F.explode(failing).alias("rule"))
            .select(F.lit(table).alias("table_name"), "row_id", "rule")
        )
    return _union(out)


def unique_key(col: Column) -> Column:
    """Key for uniqueness: case- and accent-insensitive, spaces significant."""
    return F.collate(col, "UNICODE_CI_AI")


def unique_violations(rows: Rows) -> DataFrame:
    """Rows whose business key value is shared by two or more distinct ids, with the group size.

    Group sizes come from one aggregation per column; members are found by
    joining back on the key, never by pairing rows.
    """
    out = []
    for table, col in UNIQUE_COLUMNS:
        key = KEYS[table]
        v = rows(table, col).where(F.col(col).isNotNull()).select(
            F.col(key).alias("row_id"), unique_key(F.col(col)).alias("_k")
        )
        groups = v.groupBy("_k").agg(F.count_distinct("row_id").alias("group_size")).where(F.col("group_size") > 1)
        out.append(
            v.join(groups, "_k").select(
                F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "row_id", "group_size"
            )
        )
    return _union(out)


def orphan_rows(rows: Rows, raw: Callable[[str], DataFrame]) -> DataFrame:
    """Non-NULL foreign key values with no parent row: one pass per child table against all its parents.

    Copies of a child row are removed from the orphans found, not from the whole table.
    """
    out = []
    for child in dict.fromkeys(child for child, _, _ in FOREIGN_KEYS):
        edges = [(col, parent) for c, col, parent in FOREIGN_KEYS if c == child]
        found = raw(child).select(F.col(KEYS[child]).alias("row_id"), *[col for col, _ in edges])
        for col, parent in edges:
            known = rows(parent, KEYS[parent]).select(F.col(KEYS[parent]).alias(f"_{col}"))
            found = found.join(known, F.col(col) == F.col(f"_{col}"), "left")
        missing = [
            F.when(F.col(col).isNotNull() & F.col(f"_{col}").isNull(), F.struct(F.lit(col).alias("column_name"), F.col(col).alias("missing_id")))
            for col, _ in edges
        ]
        out.append(
            found.select("row_id", F.explode(F.array_compact(F.array(*missing))).alias("_m"))
            .select(F.lit(child).alias("child_table"), "_m.column_name", "row_id", "_m.missing_id")
            .distinct()
        )
    return _union(out)


def table_counts(raw: Callable[[str], DataFrame]) -> DataFrame:
    """Rows as stored per table, copies included."""
    return _union(
        [raw(t).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in TABLES]
    )


def purge_plan(orders: DataFrame, lines: DataFrame, feedback: DataFrame, cutoff) -> dict[str, DataFrame]:
    """Cancelled orders placed before ``cutoff`` and, by cascade, their lines and feedback.

    Returns each table with a boolean ``_purged`` column; nothing restricts the delete.
    """
    purged = orders.where((F.col("placed_at") < F.lit(cutoff)) & (folded("order_status") == "cancelled")).select(
        "order_id", F.lit(True).alias("_purged")
    )

    def flag(df: DataFrame) -> DataFrame:
        return df.join(purged, "order_id", "left").withColumn("_purged", F.coalesce(F.col("_purged"), F.lit(False)))

    return {"order_header": flag(orders), "order_line": flag(lines), "feedback": flag(feedback)}


def purge_counts(plan: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            df.agg(
                F.count_if(F.col("_purged")).alias("rows_deleted"), F.count_if(~F.col("_purged")).alias("rows_kept")
            ).select(F.lit(name).alias("table_name"), "rows_deleted", "rows_kept")
            for name, df in plan.items()
        ]
    )


def purge_snapshots(plan: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The three tables without the purged rows, ready to be written as a new snapshot."""
    return {name: df.where(~F.col("_purged")).drop("_purged") for name, df in plan.items()}


def _phone_key(c: str = "phone") -> Column:
    return F.trim(F.col(c))


def _email_key(c: str = "email") -> Column:
    return F.lower(F.trim(F.col(c)))


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _taken_earlier(regs: DataFrame, id_col: str, key: Column, name: str) -> DataFrame:
    """Flag registrations whose key was used by a smaller id (NULL keys never collide)."""
    k = regs.select(id_col, key.alias("_k")).where(F.col("_k").isNotNull())
    first = k.groupBy("_k").agg(F.min(id_col).alias("_first"))
    return k.join(first, "_k").select(id_col, (F.col("_first") < F.col(id_col)).alias(name))


def onboard(regs: DataFrame, id_col: str, tests: list[tuple[str, Column]]) -> DataFrame:
    """Accept registrations failing none of ``tests``; the first failing test names the reason."""
    reason = None
    for name, cond in tests:
        c = F.coalesce(cond, F.lit(False))
        reason = F.when(c, F.lit(name)) if reason is None else reason.when(c, F.lit(name))
    return regs.select(id_col, reason.alias("reason")).select(
        id_col, F.col("reason").isNull().alias("accepted"), "reason"
    )


def onboard_shoppers(shopper: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Shopper registrations in id order: missing_field, unknown_warehouse, duplicate_phone, duplicate_email."""
    regs = (
        shopper.join(_taken_earlier(shopper, "customer_id", _phone_key(), "_dup_phone"), "customer_id", "left")
        .join(_taken_earlier(shopper, "customer_id", _email_key(), "_dup_email"), "customer_id", "left")
        .join(
            warehouse.select(F.col("warehouse_id").alias("preferred_warehouse_id"), F.lit(True).alias("_store")),
            "preferred_warehouse_id",
            "left",
        )
    )
    return onboard(
        regs,
        "customer_id",
        [
            ("missing_field", _blank("name") | _blank("phone") | _blank("email")),
            ("unknown_warehouse", F.col("preferred_warehouse_id").isNotNull() & F.col("_store").isNull()),
            ("duplicate_phone", F.col("_dup_phone")),
            ("duplicate_email", F.col("_dup_email")),
        ],
    )


def onboard_couriers(courier: DataFrame) -> DataFrame:
    """Courier registrations in id order: missing_field, duplicate_phone, duplicate_email (NULL email never collides)."""
    regs = courier.join(_taken_earlier(courier, "partner_id", _phone_key(), "_dup_phone"), "partner_id", "left").join(
        _taken_earlier(courier, "partner_id", _email_key(), "_dup_email"), "partner_id", "left"
    )
    return onboard(
        regs,
        "partner_id",
        [
            ("missing_field", _blank("name") | _blank("phone")),
            ("duplicate_phone", F.col("_dup_phone")),
            ("duplicate_email", F.col("_dup_email")),
        ],
    )


def admitted_shoppers(shopper: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accepted registrations as new shopper rows: active, with zero order count and spend."""
    ok = decisions.where(F.col("accepted")).select("customer_id")
    return shopper.join(ok, "customer_id", "left_semi").select(
        *[
            F.lit(True).alias("is_active")
            if c == "is_active"
            else F.lit(0).alias("total_orders")
            if c == "total_orders"
            else F.lit(0).cast("decimal(12,2)").alias("total_spent")
            if c == "total_spent"
            else F.col(c)
            for c in shopper.columns
        ]
    )


def admitted_couriers(courier: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accepted registrations as new courier rows: Available, rating 0.00, zero delivery counters."""
    ok = decisions.where(F.col("accepted")).select("partner_id")
    fixed = {
        "availability_status": F.lit("Available"),
        "rating": F.lit(0).cast("decimal(3,2)"),
        "total_deliveries": F.lit(0),
        "successful_deliveries": F.lit(0),
    }
    return courier.join(ok, "partner_id", "left_semi").select(
        *[fixed[c].alias(c) if c in fixed else F.col(c) for c in courier.columns]
    )


def shopper_groups(shopper: DataFrame, checkpoint: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Survivor per shopper: the smallest id among shoppers linked, directly or through others,
    by an equal trimmed phone or an equal trimmed, case-folded email (NULLs never link).
    Returns (customer_id, survivor_id) for every shopper.
    """
    keys = shopper.select("customer_id", F.concat(F.lit("p:"), _phone_key()).alias("_key")).unionByName(
        shopper.select("customer_id", F.concat(F.lit("e:"), _email_key()).alias("_key"))
    )
    groups = connected_groups(keys, "customer_id", "_key", checkpoint)
    return groups.select("customer_id", F.col("group").alias("survivor_id"))


def merge_duplicate_shoppers(groups: DataFrame) -> DataFrame:
    return groups.where(F.col("survivor_id") != F.col("customer_id"))


def repoint_customers(df: DataFrame, merged: DataFrame) -> DataFrame:
    """``df`` with customer_id replaced by its survivor where it was merged."""
    m = merged.select(F.col("customer_id").alias("_old"), "survivor_id")
    return (
        df.join(m, df["customer_id"] == m["_old"], "left")
        .withColumn("customer_id", F.coalesce(F.col("survivor_id"), F.col("customer_id")))
        .drop("_old", "survivor_id")
    )


def merged_snapshots(
    shopper: DataFrame, orders: DataFrame, cart_event: DataFrame, feedback: DataFrame, merged: DataFrame
) -> dict[str, DataFrame]:
    """New snapshots: merged shoppers removed, every reference repointed to the survivor."""
    return {
        "shopper": shopper.join(merged.select("customer_id"), "customer_id", "left_anti"),
        "order_header": repoint_customers(orders, merged),
        "cart_event": repoint_customers(cart_event, merged),
        "feedback": repoint_customers(feedback, merged),
    }


# What deleting a parent row does to each referencing column.
DELETE_RULES: dict[tuple[str, str], str] = {
    ("shopper", "preferred_warehouse_id"): "set_null",
    ("courier", "assigned_warehouse_id"): "set_null",
    ("stock_batch", "warehouse_id"): "restrict",
    ("order_header", "warehouse_id"): "restrict",
    ("cart_event", "warehouse_id"): "restrict",
    ("inventory_alert", "warehouse_id"): "cascade",
    ("stock_batch", "product_id"): "restrict",
    ("order_line", "product_id"): "restrict",
    ("cart_event", "product_id"): "restrict",
    ("feedback", "product_id"): "cascade",
    ("inventory_alert", "product_id"): "cascade",
    ("order_header", "customer_id"): "restrict",
    ("cart_event", "customer_id"): "restrict",
    ("order_header", "delivery_partner_id"): "set_null",
    ("feedback", "delivery_partner_id"): "cascade",
    ("order_line", "batch_id"): "restrict",
    ("stock_movement", "batch_id"): "restrict",
    ("cart_event", "batch_id"): "restrict",
    ("inventory_alert", "batch_id"): "cascade",
    ("order_line", "order_id"): "cascade",
    ("status_event", "order_id"): "cascade",
    ("feedback", "order_id"): "cascade",
}


def _children(parent: str) -> list[tuple[str, str, str]]:
    return [(c, col, DELETE_RULES[(c, col)]) for c, col, p in FOREIGN_KEYS if p == parent]


def _blocked(rows: Rows, table: str, ids: DataFrame) -> DataFrame:
    """Ids of ``table`` (one column ``id``) that a restricting row blocks, directly or through a cascade."""
    found = []
    for child, col, rule in _children(table):
        refs = rows(child, col).where(F.col(col).isNotNull()).join(ids, F.col(col) == F.col("id"), "left_semi")
        if rule == "restrict":
            found.append(refs.select(F.col(col).alias("id")))
        elif rule == "cascade" and _children(child):
            child_ids = refs.select(F.col(KEYS[child]).alias("id"))
            stuck = _blocked(rows, child, child_ids)
            found.append(
                refs.join(stuck, F.col(KEYS[child]) == F.col("id"), "left_semi").select(F.col(col).alias("id"))
            )
    if not found:
        return ids.limit(0)
    return _union(found).distinct()


def delete_rows(rows: Rows, table: str, ids: DataFrame) -> dict[str, dict[str, DataFrame]]:
    """Plan a bulk delete of ``table`` rows whose row id is in ``ids`` (column ``id``).

    A row referenced by a restricting row (also through cascades) is blocked
    and changes nothing; the others are deleted, cascading along cascade
    keys and setting set-NULL references to NULL. Returns per table the
    ``deleted`` ids and ``nulled`` (row id, column) pairs, plus ``blocked``
    ids of the root table.
    """
    blocked = _blocked(rows, table, ids)
    deleted = ids.join(blocked, "id", "left_anti")
    plan: dict[str, dict[str, DataFrame]] = {table: {"deleted": deleted, "blocked": blocked}}

    def follow(parent: str, gone: DataFrame) -> None:
        for child, col, rule in _children(parent):
            if rule == "restrict":
                continue
            refs = rows(child, col).join(gone, F.col(col) == F.col("id"), "left_semi")
            entry = plan.setdefault(child, {})
            if rule == "cascade":
                child_gone = refs.select(F.col(KEYS[child]).alias("id"))
                entry["deleted"] = child_gone if "deleted" not in entry else entry["deleted"].unionByName(child_gone)
                follow(child, child_gone)
            elif rule == "set_null":
                pairs = refs.select(F.col(KEYS[child]).alias("id"), F.lit(col).alias("column_name"))
                entry["nulled"] = pairs if "nulled" not in entry else entry["nulled"].unionByName(pairs)

    follow(table, deleted)
    return plan


def delete_report(plan: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Per table: distinct rows deleted, rows with a reference set to NULL, and blocked root rows."""
    out = []
    spark = next(iter(plan.values()))["deleted"].sparkSession
    for name, parts in plan.items():
        def n(part: str, alias: str) -> DataFrame:
            if part not in parts:
                return spark.createDataFrame([(0,)], f"{alias} bigint")
            return parts[part].select("id").distinct().agg(F.count(F.lit(1)).alias(alias))

        out.append(
            n("deleted", "rows_deleted")
            .crossJoin(n("nulled", "rows_set_null"))
            .crossJoin(n("blocked", "rows_blocked"))
            .select(F.lit(name).alias("table_name"), "rows_deleted", "rows_set_null", "rows_blocked")
        )
    return _union(out)


def apply_delete(rows: Rows, plan: dict[str, dict[str, DataFrame]]) -> dict[str, DataFrame]:
    """New versions of every table the delete touches: deleted rows gone, set-NULL references cleared."""
    out = {}
    for name, parts in plan.items():
        key = KEYS[name]
        df = rows(name)
        if "deleted" in parts:
            df = df.join(parts["deleted"].select(F.col("id").alias(key)).distinct(), key, "left_anti")
        if "nulled" in parts:
            for col in sorted({c for (t, c), rule in DELETE_RULES.items() if t == name and rule == "set_null"}):
                hit = (
                    parts["nulled"]
                    .where(F.col("column_name") == col)
                    .select(F.col("id").alias(key), F.lit(True).alias("_hit"))
                    .distinct()
                )
                df = (
                    df.join(hit, key, "left")
                    .withColumn(col, F.when(F.col("_hit"), F.lit(None).cast(df.schema[col].dataType)).otherwise(F.col(col)))
                    .drop("_hit")
                )
        out[name] = df
    return out


def remap_keys(rows: Rows, parent: str, mapping: DataFrame) -> dict[str, DataFrame]:
    """Every referencing column of ``parent`` moved from ``old_id`` to ``new_id``; mapped parents removed.

    ``mapping`` has columns (old_id, new_id). Returns new versions of the
    parent and of each child table, with a ``_remapped_<column>`` flag per
    changed column for reporting (drop it before writing).
    """
    key = KEYS[parent]
    out = {parent: rows(parent).join(mapping.select(F.col("old_id").alias(key)), key, "left_anti")}
    for child, col, p in FOREIGN_KEYS:
        if p != parent:
            continue
        df = out.get(child, rows(child))
        m = mapping.select(F.col("old_id").alias(col), F.col("new_id").alias("_new"))
        out[child] = (
            df.join(m, col, "left")
            .withColumn(f"_remapped_{col}", F.col("_new").isNotNull())
            .withColumn(col, F.coalesce(F.col("_new"), F.col(col)))
            .drop("_new")
        )
    return out


def remap_report(parent: str, before_parent: DataFrame, remapped: dict[str, DataFrame]) -> DataFrame:
    """Rows changed per (table, column): removed parents, and references moved per child column."""
    key = KEYS[parent]
    out = [
        before_parent.agg(F.count(F.lit(1)).alias("n"))
        .crossJoin(remapped[parent].agg(F.count(F.lit(1)).alias("m")))
        .select(F.lit(parent).alias("table_name"), F.lit(key).alias("column_name"), (F.col("n") - F.col("m")).alias("rows_changed"))
    ]
    for name, df in remapped.items():
        for flag in [c for c in df.columns if c.startswith("_remapped_")]:
            out.append(
                df.agg(F.count_if(F.col(flag)).alias("rows_changed")).select(
                    F.lit(name).alias("table_name"), F.lit(flag.removeprefix("_remapped_")).alias("column_name"),
                    "rows_changed",
                )
            )
    return _union(out)


def product_duplicates(product: DataFrame) -> DataFrame:
    """(old_id, new_id) for products sharing a name and brand (ignoring case and accents) with a smaller id."""
    k = product.select(
        "product_id",
        unique_key(F.col("name")).alias("_n"),
        unique_key(F.coalesce(F.col("brand"), F.lit(""))).alias("_b"),
    )
    first = k.groupBy("_n", "_b").agg(F.min("product_id").alias("new_id"))
    return (
        k.join(first, ["_n", "_b"])
        .where(F.col("product_id") != F.col("new_id"))
        .select(F.col("product_id").alias("old_id"), "new_id")
    )
