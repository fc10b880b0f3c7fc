"""Declared schemas of the twelve operational tables.

Every table is read with exactly these column names and types; a file that
differs is rejected before any work starts (see ``load.check_schema``).
Money is ``decimal(12,2)``, times are ``timestamp_ntz`` and every ``*_id`` is
``bigint``.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

_PAYMENT = (
    "STRUCT<payment_id: BIGINT, transaction_id: STRING, amount: DECIMAL(12,2), "
    "payment_method: STRING, payment_status: STRING, payment_gateway: STRING, "
    "paid_at: TIMESTAMP_NTZ, refund_amount: DECIMAL(12,2)>"
)

# Column lists in file order, as DDL.
TABLE_DDL: dict[str, str] = {
    "product": (
        "product_id BIGINT, name STRING, description STRING, brand STRING, category_id BIGINT, "
        "category_name STRING, parent_category_name STRING, price DECIMAL(12,2), "
        "weight_kg DECIMAL(10,2), sku STRING, barcode STRING, min_order_quantity INT, "
        "max_order_quantity INT, tax_rate DECIMAL(5,2), shelf_life_days INT, is_active BOOLEAN, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "warehouse": (
        "warehouse_id BIGINT, name STRING, location STRING, address STRING, capacity INT, "
        "latitude DECIMAL(10,8), longitude DECIMAL(11,8), serviceable_radius_km DECIMAL(6,2), "
        "is_operational BOOLEAN, operating_hours_start STRING, operating_hours_end STRING, "
        "contact_phone STRING, manager_name STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "shopper": (
        "customer_id BIGINT, name STRING, phone STRING, email STRING, address STRING, "
        "latitude DECIMAL(10,8), longitude DECIMAL(11,8), pincode STRING, is_active BOOLEAN, "
        "preferred_warehouse_id BIGINT, total_orders INT, total_spent DECIMAL(12,2), "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "courier": (
        "partner_id BIGINT, name STRING, phone STRING, email STRING, vehicle_type STRING, "
        "vehicle_number STRING, license_number STRING, address STRING, assigned_warehouse_id BIGINT, "
        "current_latitude DECIMAL(10,8), current_longitude DECIMAL(11,8), availability_status STRING, "
        "rating DECIMAL(3,2), total_deliveries INT, successful_deliveries INT, is_active BOOLEAN, "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "stock_batch": (
        "batch_id BIGINT, product_id BIGINT, warehouse_id BIGINT, supplier_id BIGINT, "
        "batch_number STRING, manufacture_date DATE, expiry_date DATE, initial_quantity INT, "
        "current_quantity INT, reserved_quantity INT, reorder_level INT, shelf_location STRING, "
        "cost_price DECIMAL(12,2), is_damaged BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "order_header": (
        "order_id BIGINT, order_number STRING, customer_id BIGINT, warehouse_id BIGINT, "
        "delivery_partner_id BIGINT, order_status STRING, payment_status STRING, "
        "placed_at TIMESTAMP_NTZ, confirmed_at TIMESTAMP_NTZ, packed_at TIMESTAMP_NTZ, "
        "dispatched_at TIMESTAMP_NTZ, delivered_at TIMESTAMP_NTZ, cancelled_at TIMESTAMP_NTZ, "
        "expected_delivery_time TIMESTAMP_NTZ, actual_delivery_time_minutes INT, "
        "subtotal DECIMAL(12,2), tax_amount DECIMAL(12,2), delivery_fee DECIMAL(12,2), "
        "discount_amount DECIMAL(12,2), total_amount DECIMAL(12,2), cancellation_reason STRING, "
        "delivery_instructions STRING, distance_km DECIMAL(8,2), payment " + _PAYMENT + ", "
        "created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "order_line": (
        "order_item_id BIGINT, order_id BIGINT, product_id BIGINT, batch_id BIGINT, quantity INT, "
        "price_at_time DECIMAL(12,2), tax_at_time DECIMAL(6,2), discount_at_time DECIMAL(12,2), "
        "created_at TIMESTAMP_NTZ"
    ),
    "status_event": (
        "event_id BIGINT, order_id BIGINT, seq BIGINT, new_status STRING, event_time TIMESTAMP_NTZ, "
        "source STRING"
    ),
    "stock_movement": (
        "movement_id BIGINT, batch_id BIGINT, seq BIGINT, event_time TIMESTAMP_NTZ, "
        "transaction_type STRING, quantity_change INT, reference_type STRING, reference_id BIGINT, "
        "performed_by STRING, notes STRING, status STRING"
    ),
    "cart_event": (
        "event_id BIGINT, cart_id BIGINT, seq BIGINT, event_time TIMESTAMP_NTZ, customer_id BIGINT, "
        "warehouse_id BIGINT, action STRING, product_id BIGINT, batch_id BIGINT, quantity INT, "
        "price DECIMAL(12,2), tax_rate DECIMAL(5,2), payment_method STRING"
    ),
    "feedback": (
        "feedback_id BIGINT, kind STRING, order_id BIGINT, customer_id BIGINT, product_id BIGINT, "
        "delivery_partner_id BIGINT, rating INT, title STRING, body STRING, "
        "is_verified_purchase BOOLEAN, is_approved BOOLEAN, helpful_count INT, created_at TIMESTAMP_NTZ"
    ),
    "inventory_alert": (
        "alert_id BIGINT, warehouse_id BIGINT, product_id BIGINT, batch_id BIGINT, alert_type STRING, "
        "alert_message STRING, severity STRING, is_resolved BOOLEAN, resolved_at TIMESTAMP_NTZ, "
        "created_at TIMESTAMP_NTZ"
    ),
}

TABLES: tuple[str, ...] = tuple(TABLE_DDL)

# First column of each table: its row id.
KEYS: dict[str, str] = {name: ddl.split(" ", 1)[0] for name, ddl in TABLE_DDL.items()}

# Fact tables may hold exact copies of a row; copies always share the row id, so
# dropping duplicates on the id alone equals a full-row distinct and only needs
# the id (plus the projected columns) in the shuffle.
COPY_PRONE: frozenset[str] = frozenset(
    {"order_header", "order_line", "status_event", "stock_movement", "cart_event", "feedback"}
)


def schema(name: str) -> StructType:
    """The declared StructType of a table."""
    return StructType.fromDDL(TABLE_DDL[name])
