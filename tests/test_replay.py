"""The replayed log against a replay one request at a time, and the dashboard that follows it."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from glowcart.operators.dashboards import seller_dashboard
from glowcart.plans import bookkeeping, dashboards
from glowcart.sources.store import VersionedStore
from glowcart.sources.tables import ShopTables

RATES = {"No Voucher": "1", "5% Off": "0.95", "10% Off": "0.90", "15% Off": "0.85", "20% Off": "0.80", "25% Off": "0.75"}


def one_by_one(t: ShopTables) -> tuple[dict, dict, set]:
    """Results by checkout, the carts that are left and the prizes used."""
    carts: dict = defaultdict(dict)
    for r in t.carts.collect():
        carts[r.customer_id][r.product_id] = (r.quantity, r.total_price)
    prizes, known = t.prizes.collect(), {r.customer_id for r in t.shoppers.select("customer_id").collect()}
    log = [((r.seq, 0, 0), r) for r in t.cart_adds.collect()] + [((r.after_seq, 1, r.checkout_id), r) for r in t.checkouts.collect()]
    results, used = {}, set()
    for (_, is_checkout, _), r in sorted(log, key=lambda x: x[0]):
        cart = carts[r.customer_id]
        if not is_checkout:
            quantity = cart.get(r.product_id, (0, 0))[0] + r.quantity
            cart[r.product_id] = (quantity, quantity * r.price)
            continue
        fitting = [p.prize_id for p in prizes if p.prize_id not in used and (p.customer_id, p.prize_description, p.gameplay_date) ==
                   (r.customer_id, r.voucher, r.placed_on)] if r.voucher != "No Voucher" else [None]
        result = "unknown customer" if r.customer_id not in known else "empty cart" if not cart else "ok" if fitting else "no voucher"
        if result != "ok":
            results[r.checkout_id] = (r.customer_id, result, *[None] * 5)
            continue
        prize = min(fitting) if fitting[0] is not None else None
        used.add(prize)
        amount = sum((total for _, total in cart.values()), Decimal(0))
        payment = (amount * Decimal(RATES[r.voucher])).quantize(Decimal("0.01"), "ROUND_HALF_UP") if r.voucher in RATES else None
        results[r.checkout_id] = (r.customer_id, result, len(cart), sum(q for q, _ in cart.values()), amount, payment, prize)
        carts[r.customer_id] = {}
    return results, {(c, p): x for c, cart in carts.items() for p, x in cart.items()}, used - {None}


def test_replay_equals_one_request_at_a_time(spark, tiny_dir, scratch):
    before = ShopTables(spark, tiny_dir)
    results, carts, used = one_by_one(before)
    rows = bookkeeping.replay_checkouts(spark, tiny_dir, scratch).collect()
    assert {r.checkout_id: tuple(r)[1:] for r in rows} == results and len(rows) == len(results)
    after = VersionedStore(spark, scratch).snapshot()
    assert {(r.customer_id, r.product_id): (r.quantity, r.total_price) for r in after.carts.collect()} == carts
    assert {r.prize_id for r in before.prizes.collect()} - {r.prize_id for r in after.prizes.collect()} == used
    taken = [r for r in rows if r.result == "ok"]
    new = after.added_since(VersionedStore(spark, scratch).snapshot(f"{1:014d}"), "shop_orders")
    assert new.count() == len(taken) > 0
    assert after.shop_orders.select("orders_id").distinct().count() == after.shop_orders.count()
    assert after.order_details.count() - before.order_details.count() == sum(r.lines for r in taken)
    stock = [t.products.agg({"product_stock": "sum"}).first()[0] for t in (before, after)]
    assert stock[0] - stock[1] <= sum(r.units for r in taken)


def test_dashboard_follows_new_orders_alone(spark, tiny_dir, scratch):
    shown = dashboards.refresh_seller_dashboard(spark, tiny_dir, scratch)
    store = VersionedStore(spark, scratch)
    now = store.snapshot()
    full = {r.seller_id: r for r in seller_dashboard(now.sellers, now.shop_orders, now.order_details, now.products).collect()}
    old = {r.seller_id: r for r in dashboards.seller_dashboard(spark, tiny_dir).collect()}
    rows = shown.collect()
    assert {r.seller_id: tuple(r)[:-1] for r in rows} == {i: tuple(r) for i, r in full.items()}
    assert {r.seller_id: r.changed for r in rows} == {i: full[i] != old[i] for i in full}
    assert any(r.changed for r in rows)
    new = now.added_since(store.snapshot(f"{1:014d}"), "shop_orders")
    assert all(scratch in path for path in new.inputFiles())
    assert not any(r.changed for r in dashboards.follow_seller_dashboard(store).collect())
    store.publish({"shop_orders": now.shop_orders.where("seller_id <> 1")})  # replaced: worked out afresh
    assert {r.seller_id: r.latest_month for r in dashboards.follow_seller_dashboard(store).collect()}[1] is None
