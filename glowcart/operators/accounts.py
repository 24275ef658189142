"""Accounts from the log of sign-ups, profile edits and deletions, as if applied one request at a time.

Whether a sign-up succeeds depends on who holds its address and its user id at that moment, and so on
earlier sign-ups.  What ends a hold does not: an account keeps its address until its next edit of the
address or its deletion, and lives until its deletion.  So both ends are found once for every request.
After that an address is taken exactly if the greatest end among its earlier holds is still to come.

Sign-ups are decided in passes over the whole log.  Each pass uses the decisions of the one before
for other keys and works through every address in order.  A decision only rests on earlier requests, so
passes that change nothing have reached the one result that a replay in order gives.

A key with very many requests is cut into blocks of ``block`` sequence numbers.  Only one value per
block passes on to the later ones, so no task holds all requests of a key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from glowcart.functions.expressions import DEFAULT_PROFILE_PICTURE
from glowcart.operators.catalog import signup_form_reason
from glowcart.session import fresh_path
from glowcart.sources.store import materialize

NEVER = 2**63 - 1
FIELDS = ["name", "email", "contact", "gender"]


@dataclass
class AccountLog:
    """``accounts`` as they stand after the log, its accepted ``signups``, the ``edits`` that met an account, ``refused`` sign-ups.

    Sign-ups and edits carry ``birth``, the seq of the sign-up that made their account, or 0 if it was there before.
    """
    accounts: DataFrame
    signups: DataFrame
    edits: DataFrame
    refused: DataFrame


def accounts_of_profiles(sellers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """One account per user_id of a profile: the lowest seller's, else the lowest customer's."""
    def named(profiles: DataFrame, order: int, party: str, role: str) -> DataFrame:
        return profiles.select("user_id", F.struct(F.lit(order).alias("order"), F.col(f"{party}_id").alias("id"),
                                                   F.col(f"{party}_email").alias("email"), F.lit(role).alias("role")).alias("profile"))
    both = named(sellers, 0, "seller", "Seller").union(named(shoppers, 1, "customer", "Customer"))
    return (both.where("user_id is not null").groupBy("user_id").agg(F.min("profile").alias("profile"))
            .select("user_id", F.col("profile.email").alias("user_email"), F.col("profile.role").alias("user_role"),
                    F.lit(None).cast("long").alias("created_seq")))


def carried(rows: DataFrame, key: str, later: bool = False, **values: Column) -> DataFrame:
    """The greatest of each value in earlier blocks of a key, or the least in later ones, per ``key`` and ``block``."""
    fold = F.min if later else F.max
    order = F.desc("block") if later else F.asc("block")
    before = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.where(F.col(key).isNotNull()).groupBy(key, "block").agg(*[fold(v).alias(n) for n, v in values.items()])
            .select(key, "block", *[fold(n).over(before).alias(f"carried_{n}") for n in values]))


def running(rows: DataFrame, key: str, later: bool = False, **values: Column) -> DataFrame:
    """``rows`` with the greatest of each value among the key's earlier rows, or the least among its later ones."""
    fold, best = (F.min, F.least) if later else (F.max, F.greatest)
    order = F.desc("seq") if later else F.asc("seq")
    near = Window.partitionBy(key, "block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = rows.select("*", *[fold(v).over(near).alias(f"near_{n}") for n, v in values.items()])
    out = inner.join(carried(rows, key, later, **values), [key, "block"], "left")
    return (out.withColumns({n: best(f"near_{n}", f"carried_{n}") for n in values})
            .drop(*[f"{place}_{n}" for n in values for place in ("near", "carried")]))


def _free_signups(holds: DataFrame) -> DataFrame:
    """``seq`` of the sign-ups that find their address free, each address worked through in order.

    ``holds``: key, block, seq, release, attempt (a sign-up that still has to find the address free) and
    held (what the last pass took for a hold).
    """
    items = F.array_sort(F.collect_list(F.struct("seq", "release", "attempt"))).alias("items")
    groups = (holds.groupBy("key", "block").agg(items)
              .join(carried(holds, "key", reach=F.when(F.col("held"), F.col("release"))), ["key", "block"]))
    start = F.struct(F.coalesce("carried_reach", F.lit(0).cast("long")).alias("reach"), F.array().cast("array<bigint>").alias("free"))

    def step(state: Column, item: Column) -> Column:
        free = item["attempt"] & (state["reach"] <= item["seq"])
        return F.struct(F.when(free | ~item["attempt"], F.greatest(state["reach"], item["release"])).otherwise(state["reach"]).alias("reach"),
                        F.when(free, F.array_append(state["free"], item["seq"])).otherwise(state["free"]).alias("free"))

    return groups.select(F.explode(F.aggregate("items", start, step)["free"]).alias("seq"))


def _decide(events: DataFrame) -> DataFrame:
    """One pass: ``events`` with their account's ``life``, and ``accepted`` decided anew; ``changed`` marks new decisions."""
    born = F.col("start") | F.col("accepted")
    life = F.struct("dead", F.col("seq").alias("birth"), "role", "created")
    lived = running(events.drop("life", "changed"), "user_id", life=F.when(born, life))
    exists = F.coalesce(F.col("life.dead") > F.col("seq"), F.lit(False))
    lived = lived.withColumn("exists", exists)
    attempt = (F.col("action") == "register") & ~F.col("exists")
    holds = lived.where(F.col("key").isNotNull() & (F.col("start") | attempt | ((F.col("action") == "edit") & F.col("exists")))).select(
        "key", "block", "seq", "release", attempt.alias("attempt"), (~attempt | F.col("accepted")).alias("held"))
    free = _free_signups(holds).withColumn("free", F.lit(True))
    now = F.coalesce("free", F.lit(False))
    return (lived.join(free, "seq", "left").withColumn("changed", now != F.col("accepted"))
            .withColumn("accepted", now).drop("free"))


def replay_account_requests(accounts: DataFrame, requests: DataFrame, block: int = 1 << 14) -> AccountLog:
    """Apply ``requests`` to ``accounts`` in the order of their unique, positive ``seq``.

    A sign-up is refused for a missing field, a bad name or address, passwords that differ, or a user id or
    address that an account has at that moment.  Addresses compare in lower case.  Edits and deletions of
    missing accounts, requests without a user id and unknown actions change nothing.
    """
    spark = requests.sparkSession
    reason = F.when(F.col("action") == "register", signup_form_reason("role", "user_id"))
    log = materialize(spark, requests.withColumn("reason", reason), fresh_path(spark, "account-requests"))
    form = ["seq", "action", "user_id", *FIELDS, "role"]
    known = accounts.where("user_id is not null").select(
        F.lit(0).cast("long").alias("seq"), F.lit("start").alias("action"), "user_id", F.lit(None).cast("string").alias("name"),
        F.col("user_email").alias("email"), *[F.lit(None).cast("string").alias(c) for c in ("contact", "gender")],
        F.col("user_role").alias("role"), F.col("created_seq").alias("created"))
    usable = log.where("reason is null and user_id is not null and action in ('register', 'edit', 'delete')")
    events = (known.unionByName(usable.select(*form, F.col("seq").alias("created")))
              .withColumn("block", F.floor(F.col("seq") / block)).withColumn("key", F.lower("email")))
    gone = F.when(F.col("action") == "delete", F.col("seq"))
    moved = F.when((F.col("action") == "edit") & F.col("email").isNotNull(), F.col("seq"))
    events = running(events, "user_id", later=True, dead=gone, release=F.coalesce(gone, moved)).where("action <> 'delete'")
    events = events.withColumns({"dead": F.coalesce("dead", F.lit(NEVER)), "release": F.coalesce("release", F.lit(NEVER)),
                                 "start": F.col("action") == "start", "accepted": F.col("action") == "register"})
    events = materialize(spark, events, fresh_path(spark, "account-events"))
    while True:
        events = materialize(spark, _decide(events), fresh_path(spark, "account-decisions"))
        if events.where("changed").isEmpty():
            break
    born = F.col("start") | F.col("accepted")
    met = events.where("action = 'edit' and exists").withColumn("birth", F.col("life.birth"))
    named = [events.where(born & (F.col("release") == NEVER)).select("user_id", "email", "role", "created"),
             met.where(F.col("email").isNotNull() & (F.col("release") == NEVER)).select("user_id", "email", "life.role", "life.created")]
    taken = events.where("action = 'register' and not accepted").select(
        "seq", "email", F.when(F.col("exists"), "user id taken").otherwise("email taken").alias("reject_reason"))
    return AccountLog(named[0].union(named[1]).toDF("user_id", "user_email", "user_role", "created_seq"),
                      events.where("accepted").select(*form, F.col("seq").alias("birth")),
                      met.select(*form[:-1], F.col("life.role").alias("role"), "birth"),
                      log.where("reason is not null").select("seq", "email", F.col("reason").alias("reject_reason")).union(taken))


def new_profiles(log: AccountLog, party: str, max_id: Column) -> DataFrame:
    """Profiles of the accounts that the log created for a ``party`` (customer or seller), with their later edits.

    Ids follow ``max_id`` in the order of the sign-ups.
    """
    last = [F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"{party}_{c}") for c in FIELDS]
    return (log.signups.unionByName(log.edits).where((F.col("role") == party.capitalize()) & (F.col("birth") > 0))
            .groupBy("user_id", "birth").agg(*last)
            .select((F.coalesce(max_id, F.lit(0)) + F.col("birth")).alias(f"{party}_id"), "user_id", *[f"{party}_{c}" for c in FIELDS],
                    F.lit(DEFAULT_PROFILE_PICTURE).alias(f"{party}_profile_picture")))
