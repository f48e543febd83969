"""Accounts that belong together, and copies of personal data that may be shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenpulse.operators.components import connected_components


def linked_accounts(reg: DataFrame) -> DataFrame:
    """Users who share an email or a wallet, directly or through others: ``(user_id, group_id, group_size)``.

    All sign-ups of a user count, also repeated ones. Emails need an '@' and are
    compared without surrounding blanks and case; wallets are '0x' and hex digits.
    A shared value links its users to the smallest of them, so a value that very
    many users give adds one link for each.
    """
    email = F.lower(F.trim("email"))
    wallet = F.lower("wallet_address")
    given = (reg.filter(F.col("user_id") != "")
             .select("user_id", F.explode(F.array(
                 F.when(F.contains(email, F.lit("@")), F.concat(F.lit("email "), email)),
                 F.when(wallet.rlike(r"\A0x[0-9a-f]+\z"), F.concat(F.lit("wallet "), wallet)))).alias("value"))
             .filter("value IS NOT NULL").distinct())
    least = given.groupBy("value").agg(F.min("user_id").alias("least"))
    groups = connected_components(given.join(least, "value").select("user_id", "least")).withColumnRenamed("component_id", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("id").alias("user_id"), "group_id", "group_size")


def encrypt(text: Column, key: bytes) -> Column:
    """AES-256-GCM of the UTF-8 text under a fresh random nonce: base64 of nonce, ciphertext and tag. Null stays null."""
    return F.translate(F.base64(F.aes_encrypt(text, F.unhex(F.lit(key.hex())), F.lit("GCM"))), "\r\n", "")


def encrypt_columns(rows: DataFrame, columns: list[str], key: bytes) -> DataFrame:
    """``rows`` with ``columns`` encrypted and all others unchanged.

    Store the result before using it twice: each evaluation draws new nonces.
    """
    if len(key) != 32:
        raise ValueError("the key must have 32 bytes")
    return rows.withColumns({c: encrypt(F.col(c), key) for c in columns})
