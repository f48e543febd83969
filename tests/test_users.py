"""Queries about users, on the test tables and on small made-up rows."""

import base64
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, sf_dir
from tokenpulse.jobs import users
from tokenpulse.jobs.inputs import stored_registrations
from tokenpulse.operators import accounts
from tokenpulse.plans import journeys


@pytest.mark.parametrize("base", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(users.attribute_purchases, journeys.ATTRIBUTE_PURCHASES_SQL),
                                     (users.signup_cohort_retention, journeys.SIGNUP_COHORT_RETENTION_SQL),
                                     (users.landing_delay, journeys.LANDING_DELAY_SQL)], ids=["attribution", "retention", "delay"])
def test_user_queries_equal_reference_sql(spark, job, sql, base):
    assert assert_same_rows(job(spark, sf_dir(base)), sql, sf_dir(base)) > 0


def groups_by_search(rows):
    """Union of all users that share a value, by plain repetition."""
    shared = {}
    for user, email, wallet in rows:
        values = ["e" + email.strip(" ").lower()] if email and "@" in email else []
        if wallet and wallet.lower().startswith("0x") and len(wallet) > 2 and set(wallet.lower()[2:]) <= set("0123456789abcdef"):
            values.append("w" + wallet.lower())
        for value in values if user else []:
            shared.setdefault(value, set()).add(user)
    groups = []
    for members in shared.values():
        merged = set(members).union(*(g for g in groups if g & members))
        groups = [g for g in groups if not g & members] + [merged]
    return {(u, min(g), len(g)) for g in groups if len(g) > 1 for u in g}


def test_linked_accounts_equal_search(spark):
    """A chain of 40 users, an email that 60 share, random links, and values that link nobody."""
    rng = random.Random(2)
    rows = [(f"c{i:02}", f"m{i // 2}@x.example", f"0x{(i + 1) // 2 + 500:X}") for i in range(40)]
    rows += [(f"p{i}", " Office@x.example ", None) for i in range(60)]
    rows += [(f"r{i}", f"r{rng.randrange(60)}@x.example", f"0x{rng.randrange(60):x}") for i in range(40)]
    rows += [("n1", "none", "0x"), ("n2", "none", "0x"), ("n3", None, "0xg"), ("n4", "", "0xg"), (None, "r1@x.example", None), ("", "r2@x.example", None)]
    reg = spark.createDataFrame(rows + rows[:9], "user_id string, email string, wallet_address string")
    assert {tuple(r) for r in accounts.linked_accounts(reg).collect()} == groups_by_search(rows)
    assert accounts.linked_accounts(reg.limit(0)).count() == 0


def test_encrypted_copies_decrypt_and_reuse_no_nonce(spark):
    plain = stored_registrations(spark, sf_dir("odd")).select("user_id", "email", "ip_address", "country")
    shared = users.encrypt_personal_data(spark, sf_dir("odd")).select("user_id", "email", "ip_address", "country")
    opened = lambda c: F.aes_decrypt(F.unbase64(c), F.lit(users.SAMPLE_KEY), F.lit("GCM")).cast("string").alias(c)
    assert sorted(map(repr, shared.select("user_id", opened("email"), opened("ip_address"), "country").collect())) == sorted(map(repr, plain.collect()))
    hidden = [v for r in shared.collect() for v in (r.email, r.ip_address) if v is not None]
    assert len({base64.b64decode(v)[:12] for v in hidden}) == len(hidden) > 0 and not any("\n" in v for v in hidden)
