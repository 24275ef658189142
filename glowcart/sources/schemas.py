"""Declared schemas of the shop tables.

Money is DECIMAL(18,2) so that sums never depend on partitioning; dates are DATE,
log timestamps TIMESTAMP (UTC).  Reading with a declared schema keeps a drifting
file from silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

_L, _I, _S, _D, _DT, _TS = (T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(),
                           T.DateType(), T.TimestampType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SELLERS = _struct(("seller_id", _L), ("user_id", _L), ("seller_name", _S), ("seller_email", _S),
                  ("seller_contact", _S), ("seller_gender", _S), ("seller_profile_picture", _S))

PRODUCTS = _struct(("product_id", _L), ("seller_id", _L), ("product_code", _S), ("product_brand", _S),
                   ("product_name", _S), ("product_shortname", _S), ("product_shade", _S),
                   ("product_description", _S), ("product_price", MONEY), ("product_image", _S),
                   ("product_category", _S), ("product_stock", _I))

SHOPPERS = _struct(("customer_id", _L), ("user_id", _L), ("customer_name", _S), ("customer_email", _S),
                   ("customer_contact", _S), ("customer_gender", _S), ("customer_profile_picture", _S),
                   ("customer_add1", _S), ("customer_add2", _S), ("customer_postal", _S),
                   ("customer_city", _S), ("customer_state", _S))

SHOP_ORDERS = _struct(("orders_id", _L), ("customer_id", _L), ("seller_id", _L), ("orders_no", _S),
                      ("orders_date", _DT), ("orders_day", _I), ("orders_month", _I), ("orders_year", _I),
                      ("orders_amount", MONEY), ("voucher_applied", _S), ("orders_payment", MONEY),
                      ("orders_status", _S), ("orders_shipping_details", _S), ("orders_rated", _I))

ORDER_DETAILS = _struct(("orders_id", _L), ("product_id", _L), ("orders_quantity", _I),
                        ("orders_total_amount", MONEY))

RATINGS = _struct(("customer_id", _L), ("orders_id", _L), ("product_id", _L), ("rating_score", _I),
                  ("rating_review", _S), ("rating_time", _DT))

CARTS = _struct(("customer_id", _L), ("product_id", _L), ("quantity", _I), ("total_price", MONEY))

CART_ADDS = _struct(("seq", _L), ("customer_id", _L), ("product_id", _L), ("price", MONEY),
                    ("quantity", _I), ("added_at", _TS))

SPINS = _struct(("spin_id", _L), ("user_id", _L), ("spin_ts", _TS), ("degrees", _D))

PRIZES = _struct(("prize_id", _L), ("prize_description", _S), ("gameplay_id", _L),
                 ("gameplay_date", _DT), ("customer_id", _L))

RFM_FEATURES = ("recency", "frequency", "monetary", "r_rank_norm", "f_rank_norm", "m_rank_norm",
                "rfm_score")

RFM_SNAPSHOTS = _struct(("customer_id", _L), ("record_date", _DT), ("recency", _I), ("frequency", _I),
                        ("monetary", _D), ("r_rank_norm", _D), ("f_rank_norm", _D), ("m_rank_norm", _D),
                        ("rfm_score", _D), ("rfm_rank", _I))

RFM_UPLOAD_FIELDS = ("customer_id", "record_date", "recency", "frequency", "monetary", "r_rank_norm",
                     "f_rank_norm", "m_rank_norm", "rfm_score")

RFM_UPLOADS = _struct(("upload_name", _S), ("line_no", _I),
                      *[(name, _S) for name in RFM_UPLOAD_FIELDS])

WISHLIST = _struct(("customer_id", _L), ("product_id", _L))

CHECKOUTS = _struct(("checkout_id", _L), ("after_seq", _L), ("customer_id", _L), ("seller_id", _L), ("voucher", _S),
                    ("placed_on", _DT),
                    ("shipping", _struct(*[(part, _S) for part in ("name", "phone", "add1", "add2", "postcode", "city", "state")])))

ACCOUNT_REQUESTS = _struct(("seq", _L), ("action", _S), ("user_id", _L), ("name", _S), ("email", _S), ("contact", _S),
                           ("gender", _S), ("role", _S), ("confirmed", T.BooleanType()))

RATING_SUBMISSIONS = _struct(("submission_id", _L), ("customer_id", _L), ("orders_id", _L), ("product_ids", T.ArrayType(_L)),
                             ("scores", T.ArrayType(_I)), ("reviews", T.ArrayType(_S)), ("submitted_on", _DT))

ACCOUNTS = _struct(("user_id", _L), ("user_email", _S), ("user_role", _S), ("created_seq", _L))

TABLES: dict[str, T.StructType] = {
    "sellers": SELLERS,
    "products": PRODUCTS,
    "shoppers": SHOPPERS,
    "shop_orders": SHOP_ORDERS,
    "order_details": ORDER_DETAILS,
    "ratings": RATINGS,
    "carts": CARTS,
    "wishlist": WISHLIST,
    "cart_adds": CART_ADDS,
    "spins": SPINS,
    "prizes": PRIZES,
    "rfm_snapshots": RFM_SNAPSHOTS,
    "rfm_uploads": RFM_UPLOADS,
    "checkouts": CHECKOUTS,
    "account_requests": ACCOUNT_REQUESTS,
    "rating_submissions": RATING_SUBMISSIONS,
}
