"""Bulk account changes: sign-ups, disables, deletes and password resets.

Each procedure that changed one account per call becomes an operator
over a table of calls. Tables are immutable snapshots: an operator
returns the outcome of every call plus the new snapshot, and the caller
writes it to a new path (never over the one being read).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions import email_key, hash_password, utf16_length
from acctlens.operators.keys import keep, to_all_tasks
from acctlens.operators.ordered import global_position
from acctlens.sources.schemas import SCHEMAS

RESET_TTL_HOURS = 24

# Column limits of the accounts table, in UTF-16 code units.
USER_LIMITS = {"email": 255, "first_name": 255, "last_name": 255,
               "street_name": 255, "city": 255, "postal_code": 30,
               "country": 60}
USER_REQUIRED = ["email", "password", "first_name", "last_name", "street_name",
                 "street_number", "postal_code", "city", "country"]
USER_TYPES = ["A", "C"]  # admin, customer
SMALLINT_MIN, SMALLINT_MAX = -32768, 32767


@dataclass
class Change:
    """Outcome of a bulk change: one row per call plus new snapshots."""

    outcomes: DataFrame
    tables: dict[str, DataFrame]


def calls_of(account_calls: DataFrame, proc: str) -> DataFrame:
    return account_calls.where(F.col("proc") == proc)


def max_id(df: DataFrame, col: str) -> int:
    """Greatest id of a table, 0 when empty (a single number)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def identity_assign(existing: DataFrame, rows: DataFrame, id_col: str,
                    order_by: list[str], new_col: str | None = None) -> DataFrame:
    """Number new rows after the greatest existing id, like an identity column.

    Ids are consecutive in ``order_by`` order (which must end with a unique
    column). Positions come from a range-partitioned sort, not from a
    window over the whole table.
    """
    start = max_id(existing, id_col)
    ranked = global_position(rows, order_by, name="_rank")
    return ranked.withColumn(new_col or id_col,
                             (F.lit(start) + F.col("_rank")).cast("bigint")
                             ).drop("_rank")


def users_resolve(users: DataFrame, calls: DataFrame) -> DataFrame:
    """Resolve each call to an account by id, or by email when no id is given.

    A given id that matches no account resolves to NULL; the email is not
    tried then. By email, the lowest matching user_id wins.
    """
    ids = users.select(F.col("user_id").alias("_id")).distinct()
    by_email = (users.groupBy(email_key("email").alias("_ek"))
                .agg(F.min("user_id").alias("_eid")))
    out = (calls.join(ids, calls["user_id"] == ids["_id"], "left")
           .join(by_email, email_key(calls["email"]) == by_email["_ek"], "left"))
    resolved = F.when(F.col("user_id").isNotNull(), F.col("_id")).otherwise(
        F.col("_eid"))
    matched = (F.when(F.col("user_id").isNotNull() & F.col("_id").isNotNull(),
                      F.lit("id"))
               .when(F.col("user_id").isNull() & F.col("_eid").isNotNull(),
                     F.lit("email")))
    return out.select(*calls.columns, resolved.alias("resolved_user_id"),
                      matched.alias("matched_by"))


def _user_type(c):
    t = F.upper(F.trim(F.col(c)))
    return F.when(t.isNull() | (t == ""), F.lit("C")).otherwise(t)


def checked_sign_ups(account_calls: DataFrame) -> DataFrame:
    """Sign-up calls with their user type cleaned, and ``_invalid`` by the table's rules."""
    calls = calls_of(account_calls, "add_user").withColumn(
        "user_type", _user_type("user_type"))
    invalid = F.lit(False)
    for c in USER_REQUIRED:
        invalid = invalid | F.col(c).isNull()
    for c, limit in USER_LIMITS.items():
        invalid = invalid | (utf16_length(c) > limit)
    invalid = (invalid | ~F.col("street_number").between(SMALLINT_MIN, SMALLINT_MAX)
               | ~F.col("user_type").isin(*USER_TYPES))
    return calls.withColumn("_invalid", F.coalesce(invalid, F.lit(True)))


def users_add(users: DataFrame, account_calls: DataFrame,
              ids_used: DataFrame | None = None) -> Change:
    """Apply sign-up calls: validate, reject taken emails, hash, number.

    Outcomes are INVALID (a required value missing, too long or out of
    range, or a bad user type), EMAIL_TAKEN (an existing account has the
    email, ignoring case and trailing spaces), DUPLICATE (an earlier call
    in the batch signs up the same email) or ADDED. Added accounts get a
    fresh salt, the hash of password and salt, ids after the greatest
    existing id in call order (or after those of ``ids_used``, if some were
    deleted), and ``is_active`` true unless stated. The plaintext password
    is not stored.
    """
    calls = checked_sign_ups(account_calls)
    calls = calls.withColumn("email_key", email_key("email"))
    taken = users.select(email_key("email").alias("email_key")).distinct() \
        .withColumn("_taken", F.lit(True))
    calls = calls.join(taken, "email_key", "left")
    first = (calls.where(~F.col("_invalid") & F.col("_taken").isNull())
             .groupBy("email_key").agg(F.min("call_id").alias("_first")))
    calls = calls.join(first, "email_key", "left")
    outcome = (F.when(F.col("_invalid"), F.lit("INVALID"))
               .when(F.col("_taken").isNotNull(), F.lit("EMAIL_TAKEN"))
               .when(F.col("call_id") == F.col("_first"), F.lit("ADDED"))
               .otherwise(F.lit("DUPLICATE")))
    calls = calls.withColumn("outcome", outcome)
    added = identity_assign(users if ids_used is None else ids_used,
                            calls.where(F.col("outcome") == "ADDED"),
                            "user_id", ["call_id"], new_col="new_user_id")
    outcomes = (calls.select("call_id", "outcome")
                .join(added.select("call_id", F.col("new_user_id").alias("user_id")),
                      "call_id", "left"))
    # The salt is drawn once per row; the hash reads that same value
    # because Spark does not copy a non-deterministic expression.
    salted = added.withColumn("salt", F.upper(F.expr("uuid()")))
    new_rows = salted.select(
        F.col("new_user_id").alias("user_id"), "email",
        hash_password("password", "salt").alias("pwd_hash"), "first_name",
        "last_name", "street_name", F.col("street_number").cast("smallint"),
        "postal_code", "city", "country", "user_type", "salt",
        F.coalesce("is_active", F.lit(True)).alias("is_active"))
    snapshot = users.select(*SCHEMAS["users"].fieldNames()).unionByName(new_rows)
    mails = new_rows.select("user_id", "email", F.lit("VERIFY").alias("kind"))
    return Change(outcomes, {"users": snapshot, "mails": mails})


def users_disable(users: DataFrame, account_calls: DataFrame) -> Change:
    """Mark accounts named by disable calls inactive; unknown ids do nothing.

    Applying the same calls twice gives the same snapshot.
    """
    ids = (calls_of(account_calls, "disable_user")
           .where(F.col("user_id").isNotNull())
           .select("user_id").distinct().withColumn("_off", F.lit(True)))
    snap = users.distinct().join(ids, "user_id", "left")
    snap = snap.withColumn(
        "is_active", F.when(F.col("_off"), F.lit(False)).otherwise(F.col("is_active"))
    ).select(*SCHEMAS["users"].fieldNames())
    outcomes = ids.join(users.select("user_id").distinct()
                        .withColumn("_known", F.lit(True)), "user_id", "left") \
        .select("user_id", F.when(F.col("_known"), F.lit("DISABLED"))
                .otherwise(F.lit("NOT_FOUND")).alias("outcome"))
    return Change(outcomes, {"users": snap})


def users_delete(users: DataFrame, account_calls: DataFrame,
                 shop_orders: DataFrame, sys_log: DataFrame) -> Change:
    """Delete accounts without orphaning orders; detach their log rows.

    NOT_FOUND for unknown ids, REFUSED when an order belongs to the
    account, DELETED otherwise. The new log snapshot keeps the deleted
    accounts' rows with ``user_id`` NULL. Both snapshots belong together
    and must be published as one change.
    """
    ids = (calls_of(account_calls, "delete_user")
           .where(F.col("user_id").isNotNull()).select("user_id").distinct())
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    buyers = (shop_orders.where(F.col("user_id").isNotNull())
              .select("user_id").distinct().withColumn("_buyer", F.lit(True)))
    out = ids.join(known, "user_id", "left").join(buyers, "user_id", "left")
    outcome = (F.when(F.col("_known").isNull(), F.lit("NOT_FOUND"))
               .when(F.col("_buyer"), F.lit("REFUSED"))
               .otherwise(F.lit("DELETED")))
    outcomes = keep(out.select("user_id", outcome.alias("outcome")), "delete_outcomes")
    gone = to_all_tasks(outcomes.where(F.col("outcome") == "DELETED").select(
        F.col("user_id").alias("_gone")))
    users_snap = users.join(gone, users["user_id"] == gone["_gone"], "left_anti")
    log = sys_log.join(gone, sys_log["user_id"] == gone["_gone"], "left")
    log_snap = log.withColumn(
        "user_id", F.when(F.col("_gone").isNull(), F.col("user_id"))
    ).select(*SCHEMAS["sys_log"].fieldNames())
    return Change(outcomes, {"users": users_snap, "sys_log": log_snap})


RESET_CODE_COLUMNS = ["call_id", "outcome", "user_id", "email", "reset_code",
                      "valid_from", "valid_to"]


def reset_codes_issue(users: DataFrame, account_calls: DataFrame,
                      ttl_hours: int = RESET_TTL_HOURS) -> Change:
    """Issue the caller's reset code to each forgot-password call's account.

    The account is found by id, or by email when no id is given. Found:
    ISSUED with the account's id and stored email, valid from the call
    for ``ttl_hours``; else NOT_FOUND. One mail row per issued code.
    """
    calls = calls_of(account_calls, "forgot_password")
    resolved = users_resolve(users, calls)
    emails = users.select("user_id", "email").distinct().select(
        F.col("user_id").alias("resolved_user_id"),
        F.col("email").alias("_stored"))
    out = resolved.join(emails, "resolved_user_id", "left")
    found = F.col("resolved_user_id").isNotNull()
    issued = out.select(
        "call_id",
        F.when(found, F.lit("ISSUED")).otherwise(F.lit("NOT_FOUND")).alias("outcome"),
        F.col("resolved_user_id").alias("user_id"),
        F.when(found, F.col("_stored")).alias("email"),
        F.when(found, F.col("token")).alias("reset_code"),
        F.when(found, F.col("called_at")).alias("valid_from"),
        F.when(found, F.col("called_at") + F.expr(f"INTERVAL {ttl_hours} HOURS"))
        .alias("valid_to"))
    codes = issued.where(F.col("outcome") == "ISSUED").select(
        "call_id", "reset_code", "user_id", "email", "valid_from", "valid_to",
        F.lit(None).cast("timestamp_ntz").alias("used_at"))
    mails = codes.select("user_id", "email", F.lit("RESET").alias("kind"),
                         "reset_code")
    return Change(issued, {"reset_codes": codes, "mails": mails})


def reset_codes_list(codes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Reset codes valid at ``as_of`` (both bounds inclusive); all with none."""
    cols = ["call_id", "reset_code", "user_id", "valid_from", "valid_to"]
    if as_of is None:
        return codes.select(*cols)
    at = F.lit(as_of).cast("timestamp_ntz")
    return codes.where(at.between(F.col("valid_from"), F.col("valid_to"))).select(*cols)


def password_resets_apply(users: DataFrame, codes: DataFrame,
                          account_calls: DataFrame) -> Change:
    """Apply set-password calls that carry a valid reset code.

    Calls are taken in (called_at, call_id) order. The code is the issued
    code equal to the token ignoring case and trailing spaces, the one
    issued first if several are equal. Outcomes:
    BAD_TOKEN (no such code), WRONG_EMAIL (not the code owner's email, or none),
    OUT_OF_WINDOW (outside the code's validity, bounds inclusive), USED
    (an earlier call was accepted with the code) or ACCEPTED. Each owner's
    last accepted call sets the new hash, keeping the salt; redeemed codes
    get ``used_at``.
    """
    calls = calls_of(account_calls, "set_password").select(
        "call_id", "called_at", "email", "password",
        email_key("token").alias("_code"))
    owner = (codes.groupBy(email_key("reset_code").alias("_code"))
             .agg(F.min(F.struct("valid_from", "call_id", "user_id", "email",
                                 "valid_to")).alias("c")))
    out = calls.join(owner, "_code", "left")
    owned = F.coalesce(email_key("email") == email_key("c.email"), F.lit(False))
    eligible = (F.col("c").isNotNull() & owned
                & F.col("called_at").between(F.col("c.valid_from"),
                                             F.col("c.valid_to")))
    out = out.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    order = F.struct("called_at", "call_id")
    first = (out.where(F.col("_eligible")).groupBy("_code")
             .agg(F.min(order).alias("_first")))
    out = out.join(first, "_code", "left")
    outcome = (F.when(F.col("c").isNull(), F.lit("BAD_TOKEN"))
               .when(~owned, F.lit("WRONG_EMAIL"))
               .when(~F.col("_eligible"), F.lit("OUT_OF_WINDOW"))
               .when(order == F.col("_first"), F.lit("ACCEPTED"))
               .otherwise(F.lit("USED")))
    out = out.withColumn("outcome", outcome).withColumn(
        "user_id", F.when(F.col("outcome") == "ACCEPTED", F.col("c.user_id")))
    last = (out.where(F.col("outcome") == "ACCEPTED").groupBy("user_id")
            .agg(F.max(order).alias("_last")))
    out = out.join(last, "user_id", "left").withColumn(
        "applied", F.coalesce(order == F.col("_last"), F.lit(False)))
    outcomes = out.select("call_id", "outcome", "user_id", "applied",
                          F.col("c.call_id").alias("code_call_id"), "called_at",
                          "password")
    applied = outcomes.where(F.col("applied")).select(
        F.col("user_id").alias("_uid"), F.col("password").alias("_pw"))
    users_snap = users.join(applied, users["user_id"] == applied["_uid"], "left")
    users_snap = users_snap.withColumn(
        "pwd_hash", F.when(F.col("_uid").isNotNull(),
                           hash_password("_pw", "salt")).otherwise(F.col("pwd_hash"))
    ).select(*SCHEMAS["users"].fieldNames())
    used = (outcomes.where(F.col("outcome") == "ACCEPTED")
            .select(F.col("code_call_id").alias("call_id"),
                    F.col("called_at").alias("_used_at")))
    codes_snap = codes.join(used, "call_id", "left").withColumn(
        "used_at", F.coalesce("used_at", "_used_at")).drop("_used_at")
    return Change(outcomes.drop("password"),
                  {"users": users_snap, "reset_codes": codes_snap})


def reset_code_status(codes: DataFrame, redemptions: DataFrame,
                      account_calls: DataFrame) -> DataFrame:
    """What became of every issued code: USED (with when) or EXPIRED.

    ``attempts`` counts the set-password calls whose token matched the
    code, whatever their outcome.
    """
    tokens = (calls_of(account_calls, "set_password")
              .groupBy(email_key("token").alias("_code"))
              .agg(F.count(F.lit(1)).alias("attempts")))
    used = (redemptions.where(F.col("outcome") == "ACCEPTED")
            .select(F.col("code_call_id").alias("call_id"),
                    F.col("called_at").alias("used_at")))
    out = (codes.drop("used_at").withColumn("_code", email_key("reset_code"))
           .join(tokens, "_code", "left").join(used, "call_id", "left"))
    return out.select(
        "call_id", "reset_code", "user_id",
        F.when(F.col("used_at").isNotNull(), F.lit("USED"))
        .otherwise(F.lit("EXPIRED")).alias("status"),
        "used_at", F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))


def syslog_append(sys_log: DataFrame, replay: DataFrame,
                  login_attempts: DataFrame) -> Change:
    """Record judged attempts as new log rows numbered after the last id.

    Ids follow (attempted_at, attempt_id) order. A row is authenticated
    exactly when its outcome is SUCCESS. Existing rows are untouched; the
    new snapshot is the old log plus the new rows.
    """
    att = login_attempts.select("attempt_id", "ip_address", "email").distinct()
    rows = replay.select("attempt_id", "user_id", "attempted_at",
                         (F.col("outcome") == "SUCCESS").alias("is_authenticated")
                         ).join(att, "attempt_id")
    numbered = identity_assign(sys_log, rows, "sys_log_id",
                               ["attempted_at", "attempt_id"])
    new_rows = numbered.select("sys_log_id", "attempt_id", "user_id",
                               "ip_address", "email", "attempted_at",
                               "is_authenticated")
    snapshot = sys_log.unionByName(new_rows.drop("attempt_id"))
    return Change(new_rows, {"sys_log": snapshot})
