"""The whole account call log in one run: an outcome per call, and the tables after it.

:mod:`acctlens.operators.history` works out who lives when and which codes are redeemed;
here each call gets its outcome from that, and the accounts, codes and log follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.functions import hash_password
from acctlens.functions.columns import key_time, order_key
from acctlens.operators.accounts import (RESET_TTL_HOURS, Change, calls_of, checked_sign_ups)
from acctlens.operators.history import Timeline, always, apply_calls, never
from acctlens.sources.schemas import SCHEMAS


def _outcomes(calls: DataFrame, told: Timeline, shop_orders: DataFrame) -> DataFrame:
    """``call_id, proc, outcome, user_id`` of every call."""
    at = order_key("called_at", "call_id")
    alive = (F.col("born") < at) & (at < F.col("died"))

    def found(proc: str, matched: DataFrame, outcome: Column) -> DataFrame:
        """Outcome of the calls of one kind, from rows by call or by account."""
        key = "call_id" if "call_id" in matched.columns else "user_id"
        mine = calls_of(calls, proc).select("call_id", "proc", "called_at", *(
            ["user_id"] if key == "user_id" else []))
        return mine.join(matched, key, "left").select(
            "call_id", "proc", outcome.alias("outcome"), "user_id")

    people = told.accounts.select("user_id", "born", "died")
    buyers = shop_orders.select("user_id", F.lit(True).alias("buyer")).distinct()
    sign_ups = (checked_sign_ups(calls).select("call_id", "_invalid").join(
        told.accounts.select(F.col("sign_up").alias("call_id"), "user_id"), "call_id", "left"))
    parts = [
        found("add_user", sign_ups, F.when(F.col("_invalid"), "INVALID").when(
            F.col("user_id").isNotNull(), "ADDED").otherwise("EMAIL_TAKEN")),
        found("forgot_password", told.codes.select(F.col("code_call_id").alias("call_id"),
                                                   "user_id"),
              F.when(F.col("user_id").isNotNull(), "ISSUED").otherwise("NOT_FOUND")),
        found("set_password", told.resets.select("call_id", "outcome", "user_id"),
              F.coalesce("outcome", F.lit("BAD_TOKEN"))),
        found("disable_user", people, F.when(alive, "DISABLED").otherwise("NOT_FOUND")),
        found("delete_user", people.join(buyers, "user_id", "left"),
              F.when(at == F.col("died"), "DELETED").when(alive & F.col("buyer"), "REFUSED")
              .otherwise("NOT_FOUND"))]
    changed = F.col("outcome").isin("ADDED", "ISSUED", "ACCEPTED", "DISABLED", "DELETED")
    return reduce(DataFrame.unionByName, parts).withColumn(
        "user_id", F.when(changed, F.col("user_id")))


def _users(users: DataFrame, calls: DataFrame, told: Timeline) -> DataFrame:
    """Living accounts with their last password and flag; new ones get a fresh salt."""
    names = SCHEMAS["users"].fieldNames()
    living = told.accounts.where(F.col("died") == never()).select("user_id", "born", "sign_up")
    new = (living.join(checked_sign_ups(calls).drop("user_id"),
                       F.col("sign_up") == F.col("call_id"))
           .withColumn("salt", F.upper(F.expr("uuid()")))
           .withColumn("pwd_hash", hash_password("password", "salt"))
           .withColumn("street_number", F.col("street_number").cast("smallint"))
           .withColumn("is_active", F.coalesce("is_active", F.lit(True))).select(*names))
    old = users.distinct().join(living.where(F.col("born") == always()), "user_id", "left_semi")
    last = (told.resets.where(F.col("outcome") == "ACCEPTED").groupBy("user_id")
            .agg(F.max("at").alias("at")).join(told.resets.select("at", F.col("password").alias(
                "_password")), "at").select("user_id", F.lit(True).alias("_reset"), "_password"))
    off = told.disabled.select("user_id", F.lit(True).alias("_off"))
    # Salts are drawn once: what is saved is read again for the hashes of later passwords.
    rows = old.select(*names).unionByName(new).checkpoint()
    return (rows.join(last, "user_id", "left").join(off, "user_id", "left")
            .withColumn("pwd_hash", F.when(F.col("_reset"), hash_password("_password", "salt"))
                        .otherwise(F.col("pwd_hash")))
            .withColumn("is_active", F.when(F.col("_off"), False).otherwise(F.col("is_active")))
            .select(*names))


def account_calls_apply(users: DataFrame, account_calls: DataFrame,
                        shop_orders: DataFrame, sys_log: DataFrame) -> Change:
    """One outcome per call, in (called_at, call_id) order, and the tables afterwards.

    The log keeps deleted accounts' rows without their ``user_id``; their codes go.
    """
    calls = account_calls.distinct()
    told = apply_calls(users, calls, shop_orders)
    used = told.resets.where(F.col("outcome") == "ACCEPTED").select(
        "code_call_id", key_time("at").alias("used_at"))
    codes = (told.codes.where(F.col("died") == never()).join(used, "code_call_id", "left")
             .select(F.col("code_call_id").alias("call_id"), "reset_code", "user_id", "email",
                     "valid_from", (F.col("valid_from") + F.expr(
                         f"INTERVAL {RESET_TTL_HOURS} HOURS")).alias("valid_to"), "used_at"))
    gone = told.accounts.where(F.col("died") < never()).select(
        "user_id", F.lit(True).alias("_gone"))
    log = sys_log.join(gone, "user_id", "left").withColumn(
        "user_id", F.when(F.col("_gone").isNull(), F.col("user_id")))
    return Change(_outcomes(calls, told, shop_orders), {
        "users": _users(users, calls, told), "reset_codes": codes,
        "sys_log": log.select(*SCHEMAS["sys_log"].fieldNames())})
