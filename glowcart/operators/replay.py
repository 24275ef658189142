"""Replay of a shop's log: cart requests and checkouts in the order in which they were posted.

What a checkout finds depends on all that its customer did before, so each customer's events are
read in order, with only the current cart and the unused prizes in memory.  Money is whole cents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowcart.functions.expressions import voucher_payment
from glowcart.operators.sales import SUM_MONEY
from glowcart.session import ship_package

START = -(1 << 62)
COLUMNS = ("customer_id", "at", "turn", "tie", "product_id", "quantity", "cents", "label", "day", "known")
ITEMS = "items array<struct<product_id: long, quantity: long, cents: long>>"
PRIZE, LINE, ADD, CHECKOUT = range(4)

_item = pa.struct([("product_id", pa.int64()), ("quantity", pa.int64()), ("cents", pa.int64())])


def _cents(column: str) -> F.Column:
    return (F.col(column) * 100).cast("long")


def _events(carts: DataFrame, adds: DataFrame, checkouts: DataFrame, prizes: DataFrame, customers: DataFrame) -> DataFrame:
    """One table of all events; ``tie`` orders those that happen at the same place in the log."""
    def rows(df: DataFrame, turn: int, at, tie: str, **values) -> DataFrame:
        given = {"turn": F.lit(turn), "at": at, "tie": F.col(tie), **values}
        kinds = dict(zip(COLUMNS, ("long", "long", "int", "long", "long", "long", "long", "string", "date", "boolean")))
        return df.select("customer_id", *[given.get(c, F.lit(None)).cast(kinds[c]).alias(c) for c in COLUMNS[1:]])

    known = customers.select("customer_id").distinct().withColumn("known", F.lit(True))
    start = F.lit(START)
    return (rows(prizes, PRIZE, start, "prize_id", label=F.col("prize_description"), day=F.col("gameplay_date"))
            .union(rows(carts, LINE, start, "product_id", product_id=F.col("product_id"), quantity=F.col("quantity"), cents=_cents("total_price")))
            .union(rows(adds, ADD, F.col("seq"), "seq", product_id=F.col("product_id"), quantity=F.col("quantity"), cents=_cents("price")))
            .union(rows(checkouts.join(known, "customer_id", "left"), CHECKOUT, F.col("after_seq"), "checkout_id",
                        label=F.col("voucher"), day=F.col("placed_on"), known=F.col("known"))))


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per checkout with what it took, and per customer with what is left in the cart (no ``checkout_id``)."""
    customer, cart, unused = None, {}, {}

    def taken() -> list[dict]:
        return [{"product_id": p, "quantity": q, "cents": c} for p, (q, c) in cart.items()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.list_(_item))
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["customer_id", "checkout_id", "result", "prize_id", "items"])

    for batch in batches:
        out = []
        for who, _, turn, tie, product, quantity, cents, label, day, known in zip(*(batch.column(c).to_pylist() for c in COLUMNS)):
            if who != customer:
                if cart:
                    out.append((customer, None, None, None, taken()))
                customer, cart, unused = who, {}, {}
            if turn == PRIZE:
                unused.setdefault((day, label), []).append(tie)
            elif turn == LINE:
                cart[product] = quantity, cents
            elif turn == ADD:
                total = cart.get(product, (0, 0))[0] + quantity
                cart[product] = total, total * cents
            else:
                held = unused.get((day, label))
                result = ("unknown customer" if not known else "empty cart" if not cart
                          else "no voucher" if label != "No Voucher" and not held else "ok")
                if result != "ok":
                    out.append((who, tie, result, None, []))
                    continue
                out.append((who, tie, result, held.pop(0) if label != "No Voucher" else None, taken()))
                cart = {}
        yield batch_of(out)
    if cart:
        yield batch_of([(customer, None, None, None, taken())])


def replay_checkouts(carts: DataFrame, adds: DataFrame, checkouts: DataFrame, prizes: DataFrame, customers: DataFrame) -> DataFrame:
    """``customer_id``, ``checkout_id``, ``result``, ``prize_id`` and ``items`` of every checkout.

    A checkout follows the requests with ``seq`` up to its ``after_seq``; equal ones go by ``checkout_id``.
    Results are 'unknown customer', 'empty cart', 'no voucher' (no unused prize of that label and day) and
    'ok', which takes the whole cart and the lowest-numbered matching prize.  Rows without a ``checkout_id``
    hold the carts that are left at the end.
    """
    ship_package(carts.sparkSession)
    events = _events(carts, adds, checkouts, prizes, customers).where("customer_id is not null")
    return (events.repartition("customer_id").sortWithinPartitions("customer_id", "at", "turn", "tie")
            .mapInArrow(_replay, f"customer_id long, checkout_id long, result string, prize_id long, {ITEMS}"))


def checkout_results(replayed: DataFrame, checkouts: DataFrame) -> DataFrame:
    """One row per checkout: its result and, if 'ok', lines, units, amount, payment and the prize used."""
    done = replayed.where("checkout_id is not null").select("checkout_id", "result", "prize_id", F.when(F.col("result") == "ok", F.col("items")).alias("items"))
    rows = checkouts.select("checkout_id", "customer_id", "voucher").join(done, "checkout_id", "left")
    total = F.aggregate("items", F.lit(0).cast("long"), lambda s, i: s + i["cents"])
    rows = rows.withColumn("amount", (total.cast("decimal(20,0)") / 100).cast(SUM_MONEY))
    payment = voucher_payment(F.col("amount"), F.col("voucher")).try_cast("decimal(18,2)").cast(SUM_MONEY)
    return rows.select("checkout_id", "customer_id", F.coalesce("result", F.lit("unknown customer")).alias("result"), F.when(F.col("result") == "ok", F.size("items")).cast("long").alias("lines"),
                       F.aggregate("items", F.lit(0).cast("long"), lambda s, i: s + i["quantity"]).alias("units"),
                       "amount", payment.alias("payment"), "prize_id")
