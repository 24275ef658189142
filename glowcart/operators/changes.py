"""Bulk table changes: (current tables, table of changes) -> next tables.

The shop applied one form post at a time.  Here each operator takes a whole batch
of changes, each carrying a unique positive ``seq``, and the result equals
applying them one at a time in ``seq`` order.  "Last change wins" becomes
``max_by(value, seq)`` - a partial aggregate, so a key with very many changes is
combined map-side - and "insert if absent" becomes a semi or anti join.  New ids
are the current maximum (a scalar subquery, one row) plus a per-batch number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glowcart.functions.expressions import (DEFAULT_PROFILE_PICTURE, invoice_number, order_date_parts,
                                            prize_for_zone, shipping_label, utc_date, voucher_payment,
                                            wheel_zone)
from glowcart.operators.catalog import product_reject_reason, validate_registrations
from glowcart.operators.ordinals import position_within
from glowcart.operators.sales import SUM_MONEY
from glowcart.session import checkpoint_root
from glowcart.sources.schemas import PRODUCTS


def _last_non_null(value: str, seq: str = "seq") -> Column:
    """Value of the highest-seq row among rows where ``value`` is not NULL."""
    return F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(seq)))


def _next_ids(current_max: Column, numbering: Column) -> Column:
    return F.coalesce(current_max, F.lit(0)).cast("long") + numbering.cast("long")


# ---------------------------------------------------------------- products

@dataclass
class ProductChangeResult:
    products: DataFrame
    rejected: DataFrame


PRODUCT_VALUE_COLUMNS = [f.name for f in PRODUCTS.fields if f.name not in ("product_id", "seller_id")]


def apply_product_changes(products: DataFrame, changes: DataFrame) -> ProductChangeResult:
    """Apply inserts, edits and deletes per product in ``seq`` order.

    ``changes`` has seq, op ('insert', 'edit', 'delete') and the product columns.
    Inserts and edits must pass the product form's rules, otherwise they are
    quarantined with their reason and change nothing.  An edit keeps the seller
    and, when its image is NULL, the image; an edit of a product that does not
    exist at that point (never inserted, or deleted earlier) has no effect.
    """
    reason = F.when(F.col("op") == "delete", F.lit(None).cast("string")).otherwise(product_reject_reason())
    checked = changes.withColumn("reject_reason", reason)
    rejected = checked.filter(F.col("reject_reason").isNotNull()).select("seq", "op", "product_id", "reject_reason")
    valid = checked.filter(F.col("reject_reason").isNull())

    row = F.struct(*[F.col(c) for c in ["seller_id", *PRODUCT_VALUE_COLUMNS]])
    is_insert = F.col("op") == "insert"
    per_key = (valid.groupBy("product_id").agg(
        F.max(F.when(F.col("op") == "delete", F.col("seq"))).alias("_del_seq"),
        F.max(F.when(is_insert, F.col("seq"))).alias("_ins_seq"),
        F.max_by(row, F.when(is_insert, F.col("seq"))).alias("_ins")))
    current = products.select("product_id", row.alias("_cur"))
    merged = current.join(per_key, "product_id", "full_outer")
    # The last insert or delete decides existence; with neither, the current row stands.
    deleted_last = F.col("_del_seq").isNotNull() & (F.coalesce(F.col("_ins_seq"), F.lit(-1)) < F.col("_del_seq"))
    base = (F.when(F.col("_ins_seq").isNotNull() & ~deleted_last, F.col("_ins"))
            .when(F.col("_ins_seq").isNull() & F.col("_del_seq").isNull(), F.col("_cur")))
    base_seq = F.greatest(F.coalesce("_del_seq", F.lit(-1)), F.coalesce("_ins_seq", F.lit(-1)))
    merged = merged.select("product_id", base.alias("_base"), base_seq.alias("_base_seq"))
    # Edits count only after the change that created the row being edited.
    edits = (valid.filter(F.col("op") == "edit")
             .join(merged.select("product_id", "_base_seq"), "product_id", "inner")
             .filter(F.col("seq") > F.col("_base_seq"))
             .groupBy("product_id")
             .agg(F.max_by(row, F.col("seq")).alias("_edit"), _last_non_null("product_image").alias("_image")))
    final = merged.filter(F.col("_base").isNotNull()).join(edits, "product_id", "left")
    has_edit = F.col("_edit").isNotNull()
    cols = [F.col("product_id"), F.col("_base")["seller_id"].alias("seller_id")]
    for c in PRODUCT_VALUE_COLUMNS:
        if c == "product_image":
            cols.append(F.coalesce(F.col("_image"), F.col("_base")["product_image"]).alias(c))
        else:
            cols.append(F.when(has_edit, F.col("_edit")[c]).otherwise(F.col("_base")[c]).alias(c))
    result = final.select(*cols)
    return ProductChangeResult(result, rejected)


def decrement_stock(products: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Stock minus units on new order lines; may go negative.  Lines of unknown products are ignored."""
    units = new_lines.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("units_ordered"))
    joined = products.join(units, "product_id", "left")
    ordered = F.coalesce(F.col("units_ordered"), F.lit(0)).cast("bigint")
    return joined.select(*[c for c in products.columns if c != "product_stock"],
                         (F.col("product_stock") - ordered).cast("int").alias("product_stock"),
                         ordered.alias("units_ordered"))


# ---------------------------------------------------------------- carts, wishlists

def merge_cart(carts: DataFrame, adds: DataFrame) -> DataFrame:
    """Upsert adds into carts: quantities add; the whole line is repriced at the latest add's price."""
    per_line = (adds.groupBy("customer_id", "product_id")
                .agg(F.sum("quantity").cast("bigint").alias("_added"),
                     F.max_by("price", "seq").alias("_price")))
    joined = carts.join(per_line, ["customer_id", "product_id"], "full_outer")
    qty = F.coalesce(F.col("quantity").cast("bigint"), F.lit(0).cast("bigint")) + F.coalesce("_added", F.lit(0))
    total = F.when(F.col("_added").isNull(), F.col("total_price").cast(T.DecimalType(38, 2))) \
             .otherwise((qty.cast(T.DecimalType(20, 0)) * F.col("_price")).cast(T.DecimalType(38, 2)))
    return joined.select("customer_id", "product_id",
                         F.when(F.col("_added").isNull(), F.col("quantity").cast("bigint")).otherwise(qty)
                         .alias("quantity"),
                         total.alias("total_price"))


def remove_items(table: DataFrame, line_keys: DataFrame | None = None,
                 whole_keys: DataFrame | None = None) -> DataFrame:
    """Drop single lines by (customer_id, product_id) and whole carts or lists by customer_id."""
    out = table
    if line_keys is not None:
        out = out.join(line_keys.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
    if whole_keys is not None:
        out = out.join(whole_keys.select("customer_id"), "customer_id", "left_anti")
    return out


def add_to_wishlist(wishlist: DataFrame, adds: DataFrame) -> DataFrame:
    """Current entries plus new ones; ``is_new`` marks pairs that were absent.  Never repeats a pair."""
    cur = wishlist.select("customer_id", "product_id").distinct().withColumn("is_new", F.lit(False))
    new = (adds.select("customer_id", "product_id").distinct()
           .join(cur.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti")
           .withColumn("is_new", F.lit(True)))
    return cur.unionByName(new)


# ---------------------------------------------------------------- orders

def update_order_status(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Set the status of every order carrying each changed invoice number; last seq wins."""
    last = changes.groupBy("orders_no").agg(F.max_by("status", "seq").alias("_status"))
    return (orders.join(last, "orders_no", "left")
            .withColumn("orders_status", F.coalesce(F.col("_status"), F.col("orders_status")))
            .drop("_status"))


def redeem_vouchers(prizes: DataFrame, uses: DataFrame) -> DataFrame:
    """Each use removes the lowest-numbered prize with that customer, day and label.

    ``uses`` has customer_id, gameplay_date, prize_description and ``uses`` (a count).
    Prizes of groups without uses pass through untouched; only the groups that are
    used are numbered by prize_id, with skew-safe positions, so even a customer
    holding a very large share of the prizes is numbered by many tasks.
    """
    keys = ["customer_id", "gameplay_date", "prize_description"]
    counts = uses.groupBy(*keys).agg(F.sum("uses").alias("_uses"))
    untouched = prizes.join(counts.select(*keys), keys, "left_anti")
    touched = position_within(prizes.join(counts, keys, "inner"), keys, [F.col("prize_id").asc()], name="_n")
    kept = touched.filter(F.col("_n") > F.col("_uses")).select(*prizes.columns)
    return untouched.select(*prizes.columns).unionByName(kept)


@dataclass
class RatingSubmissionResult:
    ratings: DataFrame
    orders: DataFrame
    rejected: DataFrame


def submit_ratings(orders: DataFrame, submissions: DataFrame) -> RatingSubmissionResult:
    """Unzip (product_ids, scores, reviews) arrays into rating rows and mark the orders rated.

    Submissions whose three arrays differ in length, are missing or hold a NULL are rejected whole.
    """
    lists = ("product_ids", "scores", "reviews")
    same = (F.size("product_ids") == F.size("scores")) & (F.size("scores") == F.size("reviews"))
    gap = F.lit(False)
    for name in lists:
        gap = gap | F.col(name).isNull() | F.exists(name, lambda x: x.isNull())
    reason = F.when(~same, "arrays differ in length").when(gap, "missing value")
    ok = submissions.filter(reason.isNull())
    rejected = submissions.select("seq", "orders_id", reason.alias("reject_reason")).filter("reject_reason is not null")
    rows = (ok.select("customer_id", "orders_id", "rating_time",
                      F.explode(F.arrays_zip("product_ids", "scores", "reviews")).alias("z"))
            .select("customer_id", "orders_id", F.col("z.product_ids").alias("product_id"),
                    F.col("z.scores").cast("int").alias("rating_score"),
                    F.col("z.reviews").alias("rating_review"), "rating_time"))
    rated = ok.select("orders_id").distinct().withColumn("_rated", F.lit(1))
    updated = (orders.join(rated, "orders_id", "left")
               .withColumn("orders_rated", F.coalesce(F.col("_rated"), F.col("orders_rated")).cast("int"))
               .drop("_rated"))
    return RatingSubmissionResult(rows, updated, rejected)


@dataclass
class CheckoutResult:
    headers: DataFrame
    lines: DataFrame
    carts: DataFrame
    prizes: DataFrame
    products: DataFrame
    rejected: DataFrame


def place_orders(orders: DataFrame, carts: DataFrame, customers: DataFrame, prizes: DataFrame,
                 products: DataFrame, checkouts: DataFrame) -> CheckoutResult:
    """Check out every cart in ``checkouts`` at once.

    ``checkouts``: seq, customer_id, seller_id, voucher, order_date.  A checkout is
    rejected when the cart is empty or the voucher (other than 'No Voucher') is not
    held on the order date; at most one checkout per customer is taken (lowest seq).
    Accepted checkouts become an In Progress, unrated header with
    ``orders_id = max(orders_id) + seq`` and one line per cart row; the voucher's
    lowest-numbered prize is redeemed, the carts are emptied and stock is reduced.
    """
    first = checkouts.groupBy("customer_id").agg(F.min("seq").alias("seq"))
    chosen = checkouts.join(first, ["customer_id", "seq"], "inner")
    totals = carts.groupBy("customer_id").agg(F.sum("total_price").cast(SUM_MONEY).alias("_amount"))
    held = prizes.select("customer_id", F.col("gameplay_date").alias("order_date"),
                         F.col("prize_description").alias("voucher")).distinct().withColumn("_held", F.lit(True))
    checked = (chosen.join(totals, "customer_id", "left")
               .join(held, ["customer_id", "order_date", "voucher"], "left"))
    reason = (F.when(F.col("_amount").isNull(), F.lit("empty cart"))
              .when((F.col("voucher") != "No Voucher") & F.col("_held").isNull(), F.lit("voucher not held")))
    # Six results follow from these few rows, so they are worked out once.
    checkpoint_root(checkouts.sparkSession)
    checked = checked.withColumn("reject_reason", reason).checkpoint()
    rejected = (checkouts.join(first, ["customer_id", "seq"], "left_anti")
                .select("seq", "customer_id", F.lit("repeated checkout").alias("reject_reason"))
                .unionByName(checked.filter(F.col("reject_reason").isNotNull())
                             .select("seq", "customer_id", "reject_reason")))
    ok = checked.filter(F.col("reject_reason").isNull())

    max_id = orders.select(F.max("orders_id")).scalar()
    addr = customers.select("customer_id", shipping_label(
        F.col("customer_name"), F.col("customer_contact"), F.col("customer_add1"), F.col("customer_add2"),
        F.col("customer_postal"), F.col("customer_city"), F.col("customer_state")).alias("_ship"))
    heads = ok.join(addr, "customer_id", "left").withColumn("orders_id", _next_ids(max_id, F.col("seq")))
    headers = heads.select(
        "orders_id", "customer_id", F.coalesce(F.col("seller_id"), F.lit(1)).cast("long").alias("seller_id"),
        invoice_number(F.col("orders_id")).alias("orders_no"), F.col("order_date").alias("orders_date"),
        *order_date_parts(F.col("order_date")), F.col("_amount").alias("orders_amount"),
        F.col("voucher").alias("voucher_applied"),
        voucher_payment(F.col("_amount"), F.col("voucher")).cast(SUM_MONEY).alias("orders_payment"),
        F.lit("In Progress").alias("orders_status"), F.col("_ship").alias("orders_shipping_details"),
        F.lit(0).alias("orders_rated"))
    lines = (carts.join(headers.select("customer_id", "orders_id"), "customer_id", "inner")
             .select("orders_id", "product_id", F.col("quantity").cast("bigint").alias("orders_quantity"),
                     F.col("total_price").cast(SUM_MONEY).alias("orders_total_amount")))
    uses = (ok.filter(F.col("voucher") != "No Voucher")
            .select("customer_id", F.col("order_date").alias("gameplay_date"),
                    F.col("voucher").alias("prize_description"), F.lit(1).alias("uses")))
    next_prizes = redeem_vouchers(prizes, uses)
    next_carts = remove_items(carts, whole_keys=ok.select("customer_id"))
    next_products = decrement_stock(products, carts.join(ok.select("customer_id"), "customer_id", "left_semi")
                                    .select("product_id", "quantity")).drop("units_ordered")
    return CheckoutResult(headers, lines, next_carts, next_prizes, next_products, rejected)


def order_headers(checkouts: DataFrame, max_id: Column) -> DataFrame:
    """Headers of new orders, with their ``checkout_id``; ids follow ``max_id`` in the checkouts' order.

    ``checkouts``: checkout_id, customer_id, seller_id, voucher, placed_on, shipping, amount, payment.
    """
    number = _next_ids(max_id, F.col("checkout_id"))
    parts = [F.col("shipping")[part] for part in ("name", "phone", "add1", "add2", "postcode", "city", "state")]
    return checkouts.select(
        "checkout_id", number.alias("orders_id"), "customer_id", "seller_id", invoice_number(number).alias("orders_no"),
        F.col("placed_on").alias("orders_date"), *order_date_parts(F.col("placed_on")), F.col("amount").alias("orders_amount"),
        F.col("voucher").alias("voucher_applied"), F.col("payment").alias("orders_payment"), F.lit("In Progress").alias("orders_status"),
        shipping_label(*parts).alias("orders_shipping_details"), F.lit(0).alias("orders_rated"))


# ---------------------------------------------------------------- accounts

@dataclass
class RegistrationResult:
    accounts: DataFrame
    customers: DataFrame
    sellers: DataFrame
    rejected: DataFrame


def register_accounts(signups: DataFrame, accounts: DataFrame, max_user_id: Column) -> RegistrationResult:
    """Accepted sign-ups get ``user_id = max_user_id + seq`` and a customer or seller profile.

    ``max_user_id`` is a scalar column (e.g. ``df.select(max(...)).scalar()``).
    """
    checked = validate_registrations(signups, accounts)
    ok = checked.filter("accepted").withColumn("user_id", _next_ids(max_user_id, F.col("seq")))
    party = F.when(F.col("role") == "Customer", F.lit("customer")).when(F.col("role") == "Seller", F.lit("seller"))
    new_accounts = ok.select("seq", "user_id", F.col("email").alias("user_email"), F.col("role").alias("user_role"),
                             party.alias("party"), "name")
    customers = ok.filter(F.col("role") == "Customer").select(
        "user_id", F.col("name").alias("customer_name"), F.col("email").alias("customer_email"),
        F.col("contact").alias("customer_contact"), F.col("gender").alias("customer_gender"),
        F.lit(DEFAULT_PROFILE_PICTURE).alias("customer_profile_picture"))
    sellers = ok.filter(F.col("role") == "Seller").select(
        "user_id", F.col("name").alias("seller_name"), F.col("email").alias("seller_email"),
        F.col("contact").alias("seller_contact"), F.col("gender").alias("seller_gender"),
        F.lit(DEFAULT_PROFILE_PICTURE).alias("seller_profile_picture"))
    rejected = checked.filter(~F.col("accepted")).select("seq", "email", "reject_reason")
    return RegistrationResult(new_accounts, customers, sellers, rejected)


@dataclass
class ProfileChangeResult:
    profiles: DataFrame
    account_emails: DataFrame


def update_profiles(profiles: DataFrame, changes: DataFrame, prefix: str = "customer_") -> ProfileChangeResult:
    """Field by field, the non-NULL value of the highest-seq change wins; NULL keeps the field.

    ``changes`` has seq, user_id and any of name, email, contact, gender, picture and
    the address fields, named without ``prefix``.  Changed emails are returned as
    (user_id, user_email) rows for the account table.
    """
    fields = [c for c in changes.columns if c not in ("seq", "user_id")]
    per_user = changes.groupBy("user_id").agg(*[_last_non_null(f).alias(f"_new_{f}") for f in fields])
    joined = profiles.join(per_user, "user_id", "left")
    target = {f: (f"{prefix}profile_picture" if f == "picture" else f"{prefix}{f}") for f in fields}
    out_cols = []
    for c in profiles.columns:
        src = next((f for f, t in target.items() if t == c), None)
        out_cols.append(F.coalesce(F.col(f"_new_{src}"), F.col(c)).alias(c) if src else F.col(c))
    updated = joined.select(*out_cols)
    emails = (per_user.filter(F.col("_new_email").isNotNull()).select("user_id", F.col("_new_email").alias("user_email"))
              if "email" in fields else per_user.limit(0).select("user_id", F.lit(None).cast("string").alias("user_email")))
    return ProfileChangeResult(updated, emails)


def delete_accounts(table: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Rows whose user_id is not deleted; nothing cascades to orders or other history."""
    return table.join(user_ids.select("user_id").distinct(), "user_id", "left_anti")


# ---------------------------------------------------------------- prize wheel

def distinct_spins(spins: DataFrame) -> DataFrame:
    """One row per spin_id; a spin logged twice is an identical copy."""
    return spins.dropDuplicates(["spin_id"])


def prize_for_angle(spins: DataFrame) -> DataFrame:
    zone = wheel_zone(F.col("degrees"))
    return distinct_spins(spins).select("spin_id", "degrees", zone.alias("zone"), prize_for_zone(zone).alias("prize"))


def daily_play_ledger(spins: DataFrame, allowance: int = 3) -> DataFrame:
    """Spins used per user and UTC day, chances left of ``allowance`` and whether play is over."""
    per_day = (distinct_spins(spins).groupBy("user_id", utc_date(F.col("spin_ts")).alias("gameplay_date"))
               .agg(F.count(F.lit(1)).alias("spins")))
    return ledger_from_counts(per_day, allowance)


def ledger_from_counts(per_day: DataFrame, allowance: int = 3) -> DataFrame:
    left = F.greatest(F.lit(allowance) - F.col("spins"), F.lit(0)).cast("int")
    return per_day.select("user_id", "gameplay_date", F.col("spins").cast("bigint").alias("spins"),
                          left.alias("chances_left"),
                          F.when(left == 0, F.lit(1)).otherwise(F.lit(0)).alias("isplayed"))


def issue_prizes(spins: DataFrame, customers: DataFrame, allowance: int = 3) -> DataFrame:
    """Each user's first ``allowance`` spins of a day that land on a voucher become prize rows."""
    day = utc_date(F.col("spin_ts"))
    w = Window.partitionBy("user_id", "gameplay_date").orderBy("spin_ts", "spin_id")
    allowed = (distinct_spins(spins).withColumn("gameplay_date", day)
               .withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= allowance))
    prize = prize_for_zone(wheel_zone(F.col("degrees")))
    won = allowed.withColumn("prize_description", prize).filter(
        F.col("prize_description").isNotNull() & (F.col("prize_description") != "Thank You"))
    return (won.join(customers.select("user_id", "customer_id"), "user_id", "inner")
            .select("spin_id", "customer_id", "user_id", "gameplay_date", "prize_description"))


def number_new_prizes(won: DataFrame, prizes: DataFrame) -> DataFrame:
    """Give issued prizes ids after the current maximum, in spin order, and one gameplay id per
    (customer, day) after the current maximum gameplay id."""
    max_prize = prizes.select(F.max("prize_id")).scalar()
    max_game = prizes.select(F.max("gameplay_id")).scalar()
    numbered = position_within(won, [], [F.col("spin_id").asc()], name="_n")
    games = position_within(won.select("customer_id", "gameplay_date").distinct(), [],
                            [F.col("customer_id").asc(), F.col("gameplay_date").asc()], name="_g")
    return (numbered.join(games, ["customer_id", "gameplay_date"], "inner")
            .select(_next_ids(max_prize, F.col("_n")).alias("prize_id"), "prize_description",
                    _next_ids(max_game, F.col("_g")).alias("gameplay_id"), "gameplay_date", "customer_id"))
