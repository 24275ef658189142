"""Bulk changes equal applying the same changes one at a time in seq order."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from glowcart.operators import changes as ch
from glowcart.sources.schemas import PRODUCTS

FIELDS = [f.name for f in PRODUCTS.fields]


def _product(pid, seller, price, stock, image="a.png", category="Foundation", brand="B"):
    return {"product_id": pid, "seller_id": seller, "product_code": f"P{pid}", "product_brand": brand,
            "product_name": "N", "product_shortname": "S", "product_shade": "red", "product_description": "d",
            "product_price": Decimal(price), "product_image": image, "product_category": category,
            "product_stock": stock}


def _valid(row) -> bool:
    required = ["product_code", "product_brand", "product_name", "product_shortname", "product_shade",
                "product_description", "product_price", "product_category", "product_stock"]
    if any(row[c] is None or row[c] == "" for c in required):
        return False
    return row["product_price"] >= 1 and 1 <= row["product_stock"] <= 9999 and row["product_category"] in (
        "Foundation", "Lipstick")


def _sequential(current: dict, changes: list[dict]) -> dict:
    table = {k: dict(v) for k, v in current.items()}
    for c in sorted(changes, key=lambda c: c["seq"]):
        pid, op = c["product_id"], c["op"]
        if op == "delete":
            table.pop(pid, None)
        elif not _valid(c):
            continue
        elif op == "insert":
            table[pid] = {f: c[f] for f in FIELDS}
        elif op == "edit" and pid in table:
            old = table[pid]
            new = {f: c[f] for f in FIELDS}
            new["seller_id"] = old["seller_id"]
            new["product_image"] = c["product_image"] if c["product_image"] is not None else old["product_image"]
            table[pid] = new
    return table


def test_product_changes_match_sequential_application(spark):
    rng = random.Random(5)
    for _ in range(4):
        current = {pid: _product(pid, pid % 3, "5.00", 10) for pid in range(1, 6)}
        log = []
        for seq in rng.sample(range(1, 1000), 40):
            pid = rng.randint(1, 8)
            op = rng.choice(["insert", "edit", "edit", "delete"])
            row = _product(pid, rng.randint(0, 9), rng.choice(["0.50", "3.00", "7.25"]), rng.choice([0, 4, 60]),
                           image=rng.choice([None, "b.png"]), category=rng.choice(["Foundation", "Lipstick", "lip"]))
            if op == "delete":
                row = {f: (pid if f == "product_id" else None) for f in FIELDS}
            log.append({"seq": seq, "op": op, **row})
        expected = _sequential(current, log)
        products = spark.createDataFrame([tuple(r[f] for f in FIELDS) for r in current.values()], PRODUCTS)
        changes = spark.createDataFrame([(c["seq"], c["op"], *[c[f] for f in FIELDS]) for c in log],
                                        "seq long, op string, " + ", ".join(
                                            f"{f.name} {f.dataType.simpleString()}" for f in PRODUCTS.fields))
        got = {r.product_id: r.asDict() for r in ch.apply_product_changes(products, changes).products.collect()}
        assert got == expected


def test_merge_cart_matches_sequential_adds(spark):
    rng = random.Random(9)
    cart = {(1, 1): (2, Decimal("20.00")), (1, 2): (1, Decimal("3.00")), (2, 1): (5, Decimal("1.00"))}
    adds = []
    for seq in rng.sample(range(1, 500), 30):
        adds.append((seq, rng.randint(1, 3), rng.randint(1, 3), Decimal(rng.choice(["1.25", "12.00", "0.99"])),
                     rng.randint(1, 4)))
    state = {k: [q, t] for k, (q, t) in cart.items()}
    for seq, cust, prod, price, qty in sorted(adds):
        q = state.get((cust, prod), [0, Decimal("0")])[0] + qty
        state[(cust, prod)] = [q, q * price]
    carts = spark.createDataFrame([(c, p, q, t) for (c, p), (q, t) in cart.items()],
                                  "customer_id long, product_id long, quantity int, total_price decimal(18,2)")
    add_df = spark.createDataFrame(adds, "seq long, customer_id long, product_id long, price decimal(18,2), "
                                         "quantity int")
    got = {(r.customer_id, r.product_id): [r.quantity, r.total_price]
           for r in ch.merge_cart(carts, add_df).collect()}
    assert got == state


def test_worked_merge_and_redeem(spark):
    import datetime as dt

    carts = spark.createDataFrame([(1, 1, 2, Decimal("20.00"))],
                                  "customer_id long, product_id long, quantity int, total_price decimal(18,2)")
    adds = spark.createDataFrame([(1, 1, 1, Decimal("12.00"), 1)],
                                 "seq long, customer_id long, product_id long, price decimal(18,2), quantity int")
    row = ch.merge_cart(carts, adds).first()
    assert (row.quantity, row.total_price) == (3, Decimal("36.00"))
    day = dt.date(2024, 12, 31)
    prizes = spark.createDataFrame([(7, "5% Off", 1, day, 4), (9, "5% Off", 1, day, 4)],
                                   "prize_id long, prize_description string, gameplay_id long, gameplay_date date, "
                                   "customer_id long")
    uses = spark.createDataFrame([(4, day, "5% Off", 1)],
                                 "customer_id long, gameplay_date date, prize_description string, uses int")
    assert [r.prize_id for r in ch.redeem_vouchers(prizes, uses).collect()] == [9]


def test_prize_zones(spark):
    spins = spark.createDataFrame([(1, 1, 0.0), (2, 1, 60.0), (3, 1, 61.0), (4, 1, 359.0), (5, 1, 420.0),
                                   (5, 1, 420.0)], "spin_id long, user_id long, degrees double")
    got = {r.spin_id: r.prize for r in ch.prize_for_angle(spins).collect()}
    assert got == {1: None, 2: "Thank You", 3: "5% Off", 4: "20% Off", 5: "Thank You"}


def test_status_changes_last_seq_wins(spark):
    orders = spark.createDataFrame([(1, "INV_1", "In Progress"), (2, "INV_1", "Shipped"), (3, "INV_3", "Shipped")],
                                   "orders_id long, orders_no string, orders_status string")
    changes = spark.createDataFrame([(5, "INV_1", "Completed"), (2, "INV_1", "Shipped"), (1, "INV_3", "In Progress")],
                                    "seq long, orders_no string, status string")
    got = {r.orders_id: r.orders_status for r in ch.update_order_status(orders, changes).collect()}
    assert got == {1: "Completed", 2: "Completed", 3: "In Progress"}
    assert ch.update_order_status(orders, changes).filter(F.col("orders_status").isNull()).count() == 0


def test_spin_day_is_utc_whatever_the_session_zone(spark):
    import datetime as dt

    spins = spark.createDataFrame([(1, 7, dt.datetime(2024, 12, 31, 23, 30, tzinfo=dt.timezone.utc), 10.0)],
                                  "spin_id long, user_id long, spin_ts timestamp, degrees double")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        day = ch.daily_play_ledger(spins).first().gameplay_date
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert day == dt.date(2024, 12, 31)
