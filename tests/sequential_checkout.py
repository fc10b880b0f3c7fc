"""A plain, one-cart-at-a-time model of the checkout, giving the expected results in tests."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd


def replay_carts(events: pd.DataFrame) -> dict[int, list[dict]]:
    """Final lines per cart, replaying each cart's actions in seq order."""
    out: dict[int, list[dict]] = {}
    ev = events.drop_duplicates("event_id").sort_values("seq")
    for cart_id, rows in ev.groupby("cart_id", sort=False):
        lines: dict[int, dict] = {}
        for r in rows.itertuples(index=False):
            a = r.action
            if a == "clear":
                lines = {}
            elif a == "checkout":
                continue
            elif pd.isna(r.batch_id):
                continue
            elif a == "remove":
                lines.pop(int(r.batch_id), None)
            elif pd.isna(r.quantity):
                continue
            elif a == "add":
                b = int(r.batch_id)
                if b in lines:
                    lines[b]["quantity"] += int(r.quantity)
                else:
                    lines[b] = dict(batch_id=b, product_id=r.product_id, quantity=int(r.quantity),
                                    price=r.price, tax_rate=r.tax_rate, created=int(r.seq))
            elif a == "set":
                b = int(r.batch_id)
                if b in lines:
                    lines[b]["quantity"] = int(r.quantity)
        final = sorted((l for l in lines.values() if l["quantity"] > 0), key=lambda l: (l["created"], l["batch_id"]))
        for i, l in enumerate(final, 1):
            l["line_no"] = i
        out[int(cart_id)] = final
    return out


def _known(x) -> bool:
    return x is not None and not (isinstance(x, float) and pd.isna(x))


def _round2(x: Decimal | None) -> Decimal | None:
    return None if x is None else x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def checkout(events: pd.DataFrame, lots: pd.DataFrame, orders: pd.DataFrame, couriers: pd.DataFrame,
             as_of: dt.date) -> pd.DataFrame:
    """Per checked-out cart with lines: decision, reason, new order id/number, prices and courier."""
    ev = events.drop_duplicates("event_id")
    checkouts = ev[ev.action == "checkout"].sort_values("seq").drop_duplicates("cart_id")
    lines = replay_carts(ev)
    lot = {int(r.batch_id): r for r in lots.itertuples(index=False)}
    stock = {b: int(r.current_quantity) for b, r in lot.items()}
    o = orders.drop_duplicates("order_id")
    next_id = int(o.order_id.max()) if len(o) else 0
    counter = o.order_id.nunique()
    active = couriers.is_active.fillna(False).astype(bool)
    free = couriers[active & (couriers.availability_status == "Available") & couriers.assigned_warehouse_id.notna()]
    queue = {w: list(g.sort_values(["rating", "partner_id"], ascending=[False, True]).partner_id)
             for w, g in free.groupby("assigned_warehouse_id")}
    rows = []
    decided = []
    for c in checkouts.itertuples(index=False):
        cart_lines = lines.get(int(c.cart_id), [])
        if not cart_lines:
            continue
        reason = None
        for l in sorted(cart_lines, key=lambda l: l["line_no"]):
            b = lot.get(l["batch_id"])
            if b is None or b.product_id != l["product_id"] or b.warehouse_id != c.warehouse_id:
                reason = "batch_not_found"
            elif b.expiry_date <= as_of:
                reason = "expired"
            elif b.current_quantity < l["quantity"]:
                reason = "insufficient_stock"
            if reason:
                break
        accepted = reason is None and all(stock[l["batch_id"]] >= l["quantity"] for l in cart_lines)
        if reason is None and not accepted:
            reason = "insufficient_stock"
        row = dict(cart_id=int(c.cart_id), accepted=accepted, reason=reason, order_id=None, order_number=None,
                   subtotal=None, tax_amount=None, total_amount=None, delivery_partner_id=None)
        if accepted:
            for l in cart_lines:
                stock[l["batch_id"]] -= l["quantity"]
            decided.append((c, row))
            # SQL sums: NULL terms are skipped, and a sum of nothing is NULL.
            subs = [Decimal(l["quantity"]) * l["price"] for l in cart_lines if _known(l["price"])]
            taxes = [Decimal(l["quantity"]) * l["price"] * l["tax_rate"] / 100 for l in cart_lines
                     if _known(l["price"]) and _known(l["tax_rate"])]
            sub = sum(subs) if subs else None
            tax = sum(taxes) if taxes else None
            row.update(subtotal=_round2(sub), tax_amount=_round2(tax),
                       total_amount=_round2(sub + tax) if sub is not None and tax is not None else None)
        rows.append(row)
    for r, (c, row) in enumerate(decided, 1):
        row["order_id"] = next_id + r
        row["order_number"] = f"ORD-{c.event_time.year}-{counter + r:05d}"
    by_store: dict = {}
    for c, row in sorted(decided, key=lambda x: x[1]["order_id"]):
        by_store.setdefault(c.warehouse_id, []).append(row)
    for w, store_rows in by_store.items():
        for row, partner in zip(store_rows, queue.get(w, [])):
            row["delivery_partner_id"] = int(partner)
    return pd.DataFrame(rows)
