"""The account log against a replay of one request at a time."""

from __future__ import annotations

import random
import re

import pytest

from glowcart.operators import accounts as ac
from glowcart.plans import bookkeeping
from glowcart.sources.schemas import ACCOUNT_REQUESTS, ACCOUNTS
from glowcart.sources.store import VersionedStore
from glowcart.sources.tables import ShopTables


def one_by_one(accounts: list, requests: list) -> tuple[dict, set]:
    """Accounts by user id after the log, and the refused sign-ups."""
    now, refused = {a[0]: tuple(a)[1:] for a in accounts}, set()
    for r in sorted(requests, key=lambda r: r.seq):
        if r.action == "register":
            fields = (r.user_id, r.name, r.email, r.contact, r.gender, r.role)
            fine = (all(f not in (None, "") for f in fields) and re.match("[A-Za-z0-9]", r.name) and r.confirmed
                    and re.match(r"[^@]+@[^@]+\.[^@]+", r.email) and r.user_id not in now
                    and r.email.lower() not in {(a[0] or "").lower() for a in now.values()})
            if fine:
                now[r.user_id] = (r.email, r.role, r.seq)
            else:
                refused.add(r.seq)
        elif r.action == "edit" and r.user_id in now and r.email is not None:
            now[r.user_id] = (r.email, *now[r.user_id][1:])
        elif r.action == "delete":
            now.pop(r.user_id, None)
    return now, refused


@pytest.mark.parametrize("seed, block", [(1, 16), (2, 1 << 14)])
def test_log_equals_one_request_at_a_time(spark, seed, block):
    # Made-up requests: few addresses and users, so that nearly all of them depend on earlier ones.
    draw = random.Random(seed)
    rows = []
    for seq in range(1, 301):
        action = draw.choices(["register", "edit", "delete", "visit"], [5, 3, 3, 1])[0]
        email = draw.choice(["a@x.org", "A@x.org", "b@x.org", "c@x.org", "d@x.org", " a@x.org", "none", None])
        rows.append((seq, action, draw.choice([*range(12), None]), draw.choice(["Ann", "Bo", "Cy", "*"]), email, "1", "f",
                     draw.choice(["Customer", "Seller"]), draw.random() < 0.9))
    requests = spark.createDataFrame(rows, ACCOUNT_REQUESTS)
    known = [(0, "A@X.org", "Seller", None), (1, "a@x.org", "Customer", None), (2, None, "Customer", None)]
    log = ac.replay_account_requests(spark.createDataFrame(known, ACCOUNTS), requests, block)
    accounts, refused = one_by_one(known, requests.collect())
    got = log.accounts.collect()
    assert {r.user_id: tuple(r)[1:] for r in got} == accounts and len(got) == len(accounts)
    rejects = log.refused.collect()
    assert {r.seq for r in rejects} == refused and len(rejects) == len(refused)
    assert all(r.reject_reason for r in rejects)


def test_live_accounts_follow_the_log(spark, tiny_dir, scratch):
    before = ShopTables(spark, tiny_dir)
    start = ac.accounts_of_profiles(before.sellers, before.shoppers).collect()
    requests = before.account_requests.collect()
    accounts, _ = one_by_one(start, requests)
    rows = bookkeeping.replay_account_requests(spark, tiny_dir, scratch).collect()
    assert {r.user_id: tuple(r)[1:] for r in rows} == accounts and len(rows) == len(accounts)
    now = VersionedStore(spark, scratch).snapshot()
    for role, party, profiles in (("Customer", "customer", now.shoppers), ("Seller", "seller", now.sellers)):
        emails = {r.user_id: r[f"{party}_email"] for r in profiles.orderBy(f"{party}_id").collect()}
        assert all(emails[u] == email for u, (email, r, created) in accounts.items() if r == role and created)
        assert profiles.select(f"{party}_id").distinct().count() == profiles.count()

    last = max(r.seq for r in requests)
    gone = next(iter(accounts))
    later = spark.createDataFrame([(last + 1, "delete", gone, *[None] * 6),
                                   (last + 2, "register", gone, "New", "new@x.org", "1", "f", "Customer", True)], ACCOUNT_REQUESTS)
    VersionedStore(spark, scratch).publish({}, {"account_requests": later})
    again = {r.user_id: tuple(r)[1:] for r in bookkeeping.replay_account_requests(spark, scratch).collect()}
    assert again == accounts | {gone: ("new@x.org", "Customer", last + 2)}
