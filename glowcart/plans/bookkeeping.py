"""Bookkeeping jobs: apply a batch of changes and publish the changed tables as one version.

Each job runs an operator on the current tables and a batch of changes, writes every changed
table plus a quarantine of rejected changes to a ``VersionedStore`` and returns the main result
read back from the published version.  New rows join the tables they belong to; changed tables
replace their last version.  Checkouts, ratings and prizes work on the live tables: they are
worked out again if another job publishes first, so ids never repeat and no change is lost.
A ``batch`` name makes a job safe to repeat: the store takes each name once.  The jobs over the
prize-wheel log and cart requests read their input tables directly.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glowcart.operators import accounts as ac
from glowcart.operators import changes as ch
from glowcart.operators import customers as cu
from glowcart.operators import replay as rp
from glowcart.operators.sales import SUM_MONEY
from glowcart.plans.common import store_for, tables
from glowcart.session import fresh_path
from glowcart.sources.schemas import ACCOUNTS
from glowcart.sources.store import Snapshot, Tables, VersionedStore, materialize
from glowcart.sources.tables import ShopTables


def _store(spark: SparkSession, store_root: str | None, purpose: str) -> VersionedStore:
    return VersionedStore(spark, store_root or fresh_path(spark, purpose))


def publish_product_changes(spark: SparkSession, products: DataFrame, changes: DataFrame,
                            store_root: str | None = None) -> DataFrame:
    """Validate and apply product changes; publish products and the quarantine together."""
    result = ch.apply_product_changes(products, changes)
    store = _store(spark, store_root, "products")
    store.publish({"products": result.products, "product_change_rejects": result.rejected})
    return store.read("products", products.schema)


def publish_registrations(spark: SparkSession, signups: DataFrame, accounts: DataFrame, max_user_id,
                          store_root: str | None = None, batch: str | None = None) -> DataFrame:
    """Register accepted sign-ups; publish accounts, profiles and rejected sign-ups together."""
    result = ch.register_accounts(signups, accounts, max_user_id)
    store = _store(spark, store_root, "accounts")
    version = store.publish({}, {"new_accounts": result.accounts, "new_customers": result.customers,
                                 "new_sellers": result.sellers, "signup_rejects": result.rejected}, batch)
    return store.read("new_accounts", version=version)


def publish_profile_changes(spark: SparkSession, profiles: DataFrame, changes: DataFrame,
                            store_root: str | None = None) -> DataFrame:
    """Apply profile edits; publish the profiles and the account email changes together."""
    result = ch.update_profiles(profiles, changes)
    store = _store(spark, store_root, "profiles")
    store.publish({"customer": result.profiles, "account_email_changes": result.account_emails})
    return store.read("customer", profiles.schema)


def publish_checkouts(spark: SparkSession, root: str, checkouts: Callable[[DataFrame, DataFrame], DataFrame],
                      store_root: str | None = None, batch: str | None = None) -> DataFrame:
    """Place orders for a batch of checkouts and publish every changed table as one version.

    ``checkouts`` makes the batch from the carts and prizes as they stand when it is applied.  New orders and
    their lines join the order tables, so the next batch's ids follow theirs.  Returns the new orders.
    """
    store = store_for(spark, root, store_root, "checkout")

    def check_out(now: Snapshot) -> tuple[Tables, Tables]:
        result = ch.place_orders(now.shop_orders, now.carts, now.shoppers, now.prizes, now.products,
                                 checkouts(now.carts, now.prizes))
        return ({"carts": result.carts, "prizes": result.prizes, "products": result.products},
                {"shop_orders": result.headers, "order_details": result.lines, "checkout_rejects": result.rejected})

    orders = store.read("shop_orders", version=store.update(check_out, batch))
    return orders.withColumns({c: F.col(c).cast(SUM_MONEY) for c in ("orders_amount", "orders_payment")})


def run_checkout_rounds(spark: SparkSession, root: str, checkouts: Callable[[DataFrame, DataFrame], DataFrame],
                        rounds: int = 2, store_root: str | None = None) -> DataFrame:
    """Check out several times in a row, refilling the carts with all cart requests in between.

    ``checkouts`` makes each round's checkouts from the carts and prizes as they then stand.  Every
    round works on what the one before published.  Returned is the order table after the last round
    with each order's round (0 if it was there before), its number of lines and their total.
    """
    columns = ["orders_id", "customer_id", "orders_amount", "voucher_applied", "orders_payment"]
    store = store_for(spark, root, store_root, "checkout-rounds")
    orders = store.snapshot().shop_orders.select(*columns, F.lit(0).alias("round"))
    for number in range(1, rounds + 1):
        if number > 1:
            store.update(lambda now: ({"carts": ch.merge_cart(now.carts, now.cart_adds)}, {}))
        placed = publish_checkouts(spark, store.root, checkouts)
        orders = orders.union(placed.select(*columns, F.lit(number).alias("round")))
    lines = (store.read("order_details").groupBy("orders_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("orders_total_amount").alias("line_total")))
    return orders.join(lines, "orders_id", "left").select(
        "orders_id", "round", "customer_id", F.col("orders_amount").cast(SUM_MONEY).alias("orders_amount"), "voucher_applied",
        F.col("orders_payment").cast(SUM_MONEY).alias("orders_payment"), F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("line_total", F.lit(0)).cast(SUM_MONEY).alias("line_total"))


def replay_checkouts(spark: SparkSession, root: str, store_root: str | None = None, batch: str | None = None) -> DataFrame:
    """Replay the log of cart requests and checkouts on the live tables, as one version.

    Every successful checkout becomes an order with its lines, shipped to the address it names; the prizes
    it used are deleted, stock is reduced and the carts that are left are stored.  Returns every checkout's result.
    """
    store = store_for(spark, root, store_root, "replay")

    def replay(now: Snapshot) -> tuple[Tables, Tables]:
        found = rp.replay_checkouts(now.carts, now.cart_adds, now.checkouts, now.prizes, now.shoppers)
        found = materialize(spark, found, fresh_path(spark, "replayed"))
        results = materialize(spark, rp.checkout_results(found, now.checkouts), fresh_path(spark, "checkout-results"))
        money = (F.col("item.cents").cast("decimal(20,0)") / 100).cast(SUM_MONEY)
        items = found.select("checkout_id", "customer_id", F.explode("items").alias("item")).select(
            "checkout_id", "customer_id", "item.product_id", "item.quantity", money.alias("total_price"))
        headers = ch.order_headers(results.where("result = 'ok'").drop("customer_id").join(now.checkouts, "checkout_id"),
                                   now.shop_orders.select(F.max("orders_id")).scalar())
        lines = items.join(headers.select("checkout_id", "orders_id"), "checkout_id").select(
            "orders_id", "product_id", F.col("quantity").alias("orders_quantity"), F.col("total_price").alias("orders_total_amount"))
        used = results.where("prize_id is not null").select("prize_id")
        return ({"carts": items.where("checkout_id is null"), "prizes": now.prizes.join(used, "prize_id", "left_anti"),
                 "products": ch.decrement_stock(now.products, items.where("checkout_id is not null"))},
                {"shop_orders": headers, "order_details": lines, "checkout_results": results})

    return store.read("checkout_results", version=store.update(replay, batch))


def replay_account_requests(spark: SparkSession, root: str, store_root: str | None = None, batch: str | None = None) -> DataFrame:
    """Bring the live account table up to the end of the log of sign-ups, edits and deletions.

    New accounts get a customer or seller profile, edits reach the profile of their account, and refused
    sign-ups are kept with their reason.  The first run starts from the profiles, later ones from the account
    table and the requests that came since.  Profiles outlive deleted accounts, since orders name them.
    """
    store = store_for(spark, root, store_root, "accounts")

    def replay(now: Snapshot) -> tuple[Tables, Tables]:
        requests, started = now.account_requests, "accounts" in now.paths
        accounts = now.get("accounts", ACCOUNTS) if started else ac.accounts_of_profiles(now.sellers, now.shoppers)
        if started:
            requests = requests.where(F.col("seq") > F.coalesce(now.get("account_log_ends").select(F.max("seq")).scalar(), F.lit(0)))
        log = ac.replay_account_requests(accounts, requests)
        tables = {"accounts": log.accounts}
        for party, name in (("customer", "shoppers"), ("seller", "sellers")):
            profiles = now.get(name)
            edits = log.edits.where((F.col("role") == party.capitalize()) & (F.col("birth") == 0)).select("seq", "user_id", *ac.FIELDS)
            added = ac.new_profiles(log, party, profiles.select(F.max(f"{party}_id")).scalar())
            tables[name] = ch.update_profiles(profiles, edits, f"{party}_").profiles.unionByName(added, allowMissingColumns=True)
        return tables, {"signup_rejects": log.refused, "account_log_ends": requests.agg(F.max("seq").alias("seq"))}

    return store.read("accounts", ACCOUNTS, version=store.update(replay, batch))


def publish_ratings(spark: SparkSession, root: str, submissions: Callable[[ShopTables], DataFrame],
                    store_root: str | None = None, batch: str | None = None) -> DataFrame:
    """Append rating rows to the rating table, set the rated flag and quarantine malformed forms, as one version.

    ``submissions`` makes the forms from the tables as they stand when they are applied.
    """
    store = store_for(spark, root, store_root, "ratings")

    def submit(now: Snapshot) -> tuple[Tables, Tables]:
        result = ch.submit_ratings(now.shop_orders, submissions(now))
        return {"shop_orders": result.orders}, {"ratings": result.ratings, "rating_rejects": result.rejected}

    return store.read("ratings", version=store.update(submit, batch))


MERGE_DUPLICATE_CUSTOMERS_SQL = """
WITH k AS (SELECT customer_id, lower(trim(customer_email)) AS address FROM shoppers),
p AS (SELECT customer_id, CASE WHEN coalesce(address, '') = '' THEN customer_id
                               ELSE min(customer_id) OVER (PARTITION BY address) END AS person FROM k),
c AS (SELECT person, product_id, sum(total_price) AS total FROM carts JOIN p USING (customer_id) GROUP BY ALL),
w AS (SELECT DISTINCT person, product_id FROM wishlist JOIN p USING (customer_id)),
o AS (SELECT person, count(*) AS n FROM shop_orders JOIN p USING (customer_id) GROUP BY person),
r AS (SELECT person, count(*) AS n FROM ratings JOIN p USING (customer_id) GROUP BY person),
z AS (SELECT person, count(*) AS n FROM prizes JOIN p USING (customer_id) GROUP BY person),
ct AS (SELECT person, count(*) AS n, sum(total) AS total FROM c GROUP BY person),
wt AS (SELECT person, count(*) AS n FROM w GROUP BY person),
g AS (SELECT person, coalesce(list(customer_id ORDER BY customer_id) FILTER (WHERE customer_id <> person), []) AS merged_ids
      FROM p GROUP BY person)
SELECT g.person AS customer_id, merged_ids, coalesce(o.n, 0) AS orders, coalesce(r.n, 0) AS ratings, coalesce(z.n, 0) AS prizes,
       coalesce(ct.n, 0) AS cart_lines, CAST(coalesce(ct.total, 0) AS DECIMAL(28,2)) AS cart_total, coalesce(wt.n, 0) AS wishlist_items
FROM g LEFT JOIN o USING (person) LEFT JOIN r USING (person) LEFT JOIN z USING (person)
LEFT JOIN ct USING (person) LEFT JOIN wt USING (person)
"""


def merge_duplicate_customers(spark: SparkSession, root: str, store_root: str | None = None, batch: str | None = None) -> DataFrame:
    """Merge customers with the same e-mail address and move all they have to the profile that stays.

    All six tables change in one version.  Returns every person with the merged ids and what the person now has.
    """
    store = store_for(spark, root, store_root, "merged-customers")

    def merge(now: Snapshot) -> tuple[Tables, Tables]:
        people = materialize(spark, cu.same_person(now.shoppers), fresh_path(spark, "people"))
        moved = {name: cu.move_rows(now.get(name), people) for name in ("shop_orders", "ratings", "prizes")}
        lists = {name: cu.merge_lists(now.get(name), people) for name in ("carts", "wishlist")}
        kept = now.shoppers.join(people.where("person <> customer_id"), "customer_id", "left_anti")
        return {"shoppers": kept, "merged_customers": cu.merged_people(people)} | moved | lists, {}

    after = store.snapshot(store.update(merge, batch))
    return cu.holdings(after.get("merged_customers"), after.shop_orders, after.ratings, after.prizes, after.carts, after.wishlist)


def take_rating_forms(store: VersionedStore, batch: str | None = None) -> str:
    """Add the ratings of all forms not taken yet to the live ratings; a refused form is kept with its reason."""
    def take(now: Snapshot) -> tuple[Tables, Tables]:
        forms = now.rating_submissions.withColumnsRenamed({"submission_id": "seq", "submitted_on": "rating_time"})
        if "rating_forms_taken" in now.paths:
            forms = forms.join(now.get("rating_forms_taken"), "seq", "left_anti")
        result = ch.submit_ratings(now.shop_orders, forms)
        return {"shop_orders": result.orders}, {"ratings": result.ratings, "rating_rejects": result.rejected,
                                                "rating_forms_taken": forms.select("seq")}

    return store.update(take, batch)


MERGE_CART_SQL = """
WITH a AS (SELECT customer_id, product_id, sum(quantity) AS added, arg_max(price, seq) AS price
           FROM cart_adds GROUP BY customer_id, product_id)
SELECT coalesce(c.customer_id, a.customer_id) AS customer_id, coalesce(c.product_id, a.product_id) AS product_id,
       CAST(CASE WHEN a.added IS NULL THEN c.quantity ELSE coalesce(c.quantity, 0) + a.added END AS BIGINT)
           AS quantity,
       CAST(CASE WHEN a.added IS NULL THEN c.total_price
                 ELSE (coalesce(c.quantity, 0) + a.added) * a.price END AS DECIMAL(38,2)) AS total_price
FROM carts c FULL OUTER JOIN a ON a.customer_id = c.customer_id AND a.product_id = c.product_id
"""


def merge_cart(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge all add-to-cart requests into the carts and publish the merged cart table."""
    t = tables(spark, root)
    merged = ch.merge_cart(t.carts, t.cart_adds)
    store = _store(spark, store_root, "carts")
    store.publish({"carts": merged})
    return store.read("carts", merged.schema)


PRIZE_FOR_ANGLE_SQL = """
WITH s AS (SELECT DISTINCT ON (spin_id) spin_id, degrees FROM spins),
z AS (SELECT spin_id, degrees, CAST(ceil((((degrees % 360) + 360) % 360) / 60) AS INTEGER) AS zone FROM s)
SELECT spin_id, degrees, zone,
       CASE zone WHEN 1 THEN 'Thank You' WHEN 2 THEN '5% Off' WHEN 3 THEN '15% Off' WHEN 4 THEN '10% Off'
                 WHEN 5 THEN '25% Off' WHEN 6 THEN '20% Off' END AS prize
FROM z
"""


def prize_for_angle(spark: SparkSession, root: str) -> DataFrame:
    """The prize each distinct logged spin lands on."""
    return ch.prize_for_angle(tables(spark, root).spins)


DAILY_PLAY_LEDGER_SQL = """
WITH d AS (SELECT user_id, CAST(spin_ts AS DATE) AS gameplay_date, count(DISTINCT spin_id) AS spins
           FROM spins GROUP BY user_id, CAST(spin_ts AS DATE))
SELECT user_id, gameplay_date, CAST(spins AS BIGINT) AS spins,
       CAST(greatest(3 - spins, 0) AS INTEGER) AS chances_left,
       CASE WHEN greatest(3 - spins, 0) = 0 THEN 1 ELSE 0 END AS isplayed
FROM d
"""


def daily_play_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Per user and day: spins used, chances left of three, and whether play is over."""
    return ch.daily_play_ledger(tables(spark, root).spins)


ISSUE_PRIZES_SQL = """
WITH s AS (SELECT DISTINCT ON (spin_id) * FROM spins),
a AS (SELECT *, CAST(spin_ts AS DATE) AS gameplay_date,
             row_number() OVER (PARTITION BY user_id, CAST(spin_ts AS DATE) ORDER BY spin_ts, spin_id) AS n
      FROM s),
z AS (SELECT *, CASE CAST(ceil((((degrees % 360) + 360) % 360) / 60) AS INTEGER)
                  WHEN 2 THEN '5% Off' WHEN 3 THEN '15% Off' WHEN 4 THEN '10% Off' WHEN 5 THEN '25% Off'
                  WHEN 6 THEN '20% Off' END AS prize_description
      FROM a WHERE n <= 3)
SELECT z.spin_id, c.customer_id, z.user_id, z.gameplay_date, z.prize_description
FROM z JOIN shoppers c ON c.user_id = z.user_id
WHERE z.prize_description IS NOT NULL
"""


def issue_prizes(spark: SparkSession, root: str, store_root: str | None = None,
                 batch: str | None = None) -> DataFrame:
    """Issue prizes for the allowed spins of each user and day; publish prizes and the ledger.

    New prize rows are appended to the prize table with ids after its current maximum, and the daily
    ledger is written in the same version.  A spin is rewarded once, however often the job runs on the
    same live tables.  Returns the spins that this run rewarded.
    """
    store = store_for(spark, root, store_root, "prizes")

    def issue(now: Snapshot) -> tuple[Tables, Tables]:
        won = ch.issue_prizes(now.spins, now.shoppers)
        if "issued_prizes" in now.paths:
            won = won.join(now.get("issued_prizes").select("spin_id"), "spin_id", "left_anti")
        return ({"gameplay": ch.daily_play_ledger(now.spins)},
                {"issued_prizes": won, "prizes": ch.number_new_prizes(won, now.prizes)})

    return store.read("issued_prizes", version=store.update(issue, batch))
