"""Column expressions shared by the jobs.

All of these are native Spark expressions, so they stay inside whole-stage code
generation and need no Python worker.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Product categories of the three shop departments, as the shop's forms list them.
FACE_CATEGORIES = ("Foundation", "Concealer", "Moisturizer", "Bronzer")
EYE_CATEGORIES = ("Eyebrow", "Eyeshadow", "Eyeliner", "Eye Primer", "Mascara")
LIP_CATEGORIES = ("Lipstick", "Lip Balm", "Lip Gloss")
CATEGORIES = FACE_CATEGORIES + EYE_CATEGORIES + LIP_CATEGORIES

# Voucher labels and the share of the order amount that is paid under each.
VOUCHER_RATES = {
    "No Voucher": "1.00",
    "5% Off": "0.95",
    "10% Off": "0.90",
    "15% Off": "0.85",
    "20% Off": "0.80",
    "25% Off": "0.75",
}

# The shop's server charged 25% Off orders at 75 times the amount (the browser showed 0.75);
# compatibility mode reproduces that multiplier.
SERVER_25_OFF_MULTIPLIER = "75"

# Prize-wheel zones: zone = ceil((degrees mod 360) / 60), and the prize each zone shows.
WHEEL_PRIZES = {
    1: "Thank You",
    2: "5% Off",
    3: "15% Off",
    4: "10% Off",
    5: "25% Off",
    6: "20% Off",
}

# Labels for the absolute change between two RFM ranks.
CHANGE_LABELS = {
    0: "No Change",
    1: "Little Change",
    2: "Medium Change",
    3: "Large Change",
    4: "Very Large Change",
}

ORDER_STATUSES = ("In Progress", "Shipped", "Completed")
PENDING_STATUSES = ("In Progress", "Shipped")

DEFAULT_PROFILE_PICTURE = "default.png"


def _map_literal(mapping: dict, key_type: T.DataType, value_col) -> Column:
    parts = []
    for key, value in mapping.items():
        parts.append(F.lit(key).cast(key_type))
        parts.append(value_col(value))
    return F.create_map(*parts)


def department(category: Column) -> Column:
    """'face', 'eyes' or 'lips' for an exact category name, else NULL."""
    return (F.when(category.isin(*FACE_CATEGORIES), F.lit("face"))
            .when(category.isin(*EYE_CATEGORIES), F.lit("eyes"))
            .when(category.isin(*LIP_CATEGORIES), F.lit("lips")))


def voucher_rate(voucher: Column, compat: bool = False) -> Column:
    """Payable share of the amount for an exact voucher label, NULL when unknown.

    With ``compat`` 25% Off multiplies by 75, as the shop's server did.
    """
    rates = dict(VOUCHER_RATES)
    if compat:
        rates["25% Off"] = SERVER_25_OFF_MULTIPLIER
    mapping = _map_literal(rates, T.StringType(), lambda v: F.lit(Decimal(v)).cast(T.DecimalType(4, 2)))
    return F.try_element_at(mapping, voucher)


def voucher_payment(amount: Column, voucher: Column, scale_type: T.DecimalType | None = None,
                    compat: bool = False) -> Column:
    """Amount times the voucher rate, rounded half up to cents, in decimal arithmetic."""
    paid = F.round(amount * voucher_rate(voucher, compat), 2)
    return paid.cast(scale_type) if scale_type is not None else paid


def change_label(diff: Column) -> Column:
    """Label of |diff| between two ranks: 0..4 map to CHANGE_LABELS, anything else NULL."""
    labels = _map_literal(CHANGE_LABELS, T.IntegerType(), F.lit)
    return F.try_element_at(labels, F.abs(diff).cast("int"))


def wheel_zone(degrees: Column) -> Column:
    """Zone 0..6 of a logged wheel angle; 0 only for exact multiples of 360."""
    return F.ceil(F.pmod(degrees, F.lit(360.0)) / F.lit(60.0)).cast("int")


def prize_for_zone(zone: Column) -> Column:
    prizes = _map_literal(WHEEL_PRIZES, T.IntegerType(), F.lit)
    return F.try_element_at(prizes, zone)


def shipping_label(*parts: Column) -> Column:
    """Join address parts with single spaces, skipping NULLs."""
    return F.concat_ws(" ", *parts)


def invoice_number(orders_id: Column) -> Column:
    """'INV_' and orders_id + 100000: unique per order and at least six digits."""
    return F.concat(F.lit("INV_"), (orders_id + F.lit(100000)).cast("string"))


def order_date_parts(date: Column) -> list[Column]:
    """Day, month and year of an order date, named as the order table stores them."""
    return [F.dayofmonth(date).alias("orders_day"), F.month(date).alias("orders_month"),
            F.year(date).alias("orders_year")]


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def month_label(year: Column, month: Column) -> Column:
    """'M/YYYY' with the month unpadded, e.g. '3/2022'."""
    return F.concat_ws("/", month.cast("string"), year.cast("string"))


def labelled_series(label: Column, value: Column, order: list[Column] | None = None,
                    nulls_last: bool = True, where: Column | None = None) -> Column:
    """Aggregate expression folding rows into an ordered array of (label, value).

    With ``order`` the array follows those columns; otherwise it is sorted by label
    ascending with a NULL label last.  ``where`` keeps only matching rows (NULL when
    none match).  Use inside ``groupBy(...).agg``.
    """
    item = F.struct(label.alias("label"), value.alias("value")).alias("item")
    if order:
        keyed = F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)], item)
    else:
        rank = F.when(label.isNull(), F.lit(1)).otherwise(F.lit(0)) if nulls_last else F.lit(0)
        keyed = F.struct(rank.alias("k0"), label.alias("k1"), item)
    collected = F.collect_list(keyed if where is None else F.when(where, keyed))
    folded = F.transform(F.sort_array(collected), lambda s: s["item"])
    return folded if where is None else F.when(F.size(collected) > 0, folded)


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero in decimal arithmetic, returned as DOUBLE."""
    return F.round(value.cast(T.DecimalType(38, 10)), places).cast("double")
