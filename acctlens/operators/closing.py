"""What follows from a batch of logins: the log grows, and overviews with it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions import email_key
from acctlens.functions.columns import order_key
from acctlens.operators.replay import account_status_as_of
from acctlens.session import checkpoint_root
from acctlens.sources.tables import unique_rows


def account_overview(users: DataFrame, sys_log: DataFrame, replay: DataFrame,
                     at: datetime | None) -> DataFrame:
    """One row per account: its logins in the log, its lock and its status at ``at``.

    The log is read once. ``locked_until`` is that of the account's last judged
    attempt, NULL if it has none; with no ``at`` no lock counts.
    """
    ok = F.col("is_authenticated")
    logged = (unique_rows(sys_log, "sys_log_id", "user_id", "attempted_at", "is_authenticated")
              .where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
                  F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"),
                  F.count_if(~ok).alias("failures"),
                  F.max(F.when(ok, F.col("attempted_at"))).alias("last_success_at"),
                  F.max(F.when(~ok, F.col("attempted_at"))).alias("last_failure_at")))
    locks = (replay.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.max_by("locked_until", order_key("attempted_at", "attempt_id")).alias("locked_until")))
    status = account_status_as_of(users, replay, None if at is None else str(at))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("attempts", "successes", "failures")]
    return (unique_rows(users, "user_id", "email").join(logged, "user_id", "left")
            .join(locks, "user_id", "left").join(status, "user_id", "left")
            .select("user_id", "email", *counts,
                    (100.0 * F.try_divide("successes", "attempts")).alias("success_pct"),
                    "last_success_at", "last_failure_at", "locked_until", "effective_active"))


def first_logins(signed_up: DataFrame, attempts: DataFrame) -> DataFrame:
    """The first right password of each new account, whatever its address.

    ``signed_up`` has an account per row: ``user_id, signed_up_at, email, password,
    is_active`` (NULL is active). Attempts from before the sign-up do not count, nor
    does a disabled account's right password. ``wrong_passwords`` counts the wrong
    ones before the first login, or all of them without one. ``email`` is the text
    typed at the first login.
    """
    checkpoint_root(attempts.sparkSession)
    accounts = signed_up.select(
        "user_id", "signed_up_at", email_key("email").alias("email_key"),
        F.col("password").alias("_right"), F.coalesce("is_active", F.lit(True)).alias("_active"))
    made = (attempts.distinct().withColumn("email_key", email_key("email"))
            .join(accounts, "email_key").where(F.col("attempted_at") >= F.col("signed_up_at"))
            .select("user_id", "attempt_id", "attempted_at", "ip_address", "email",
                    order_key("attempted_at", "attempt_id").alias("_order"),
                    F.coalesce(F.col("password") == F.col("_right"), F.lit(False)).alias("_ok"),
                    "_active"))
    # Numbers only, so that the attempts of an account under attack are reduced where they lie.
    first = (made.where(F.col("_ok") & F.col("_active")).groupBy("user_id")
             .agg(F.min("_order").alias("_first")).checkpoint())
    marked = made.join(first, "user_id", "left")
    wrong = (marked.where(~F.col("_ok") & (F.col("_first").isNull()
                                           | (F.col("_order") < F.col("_first"))))
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("wrong_passwords")))
    entered = marked.where(F.col("_order") == F.col("_first")).select(
        "user_id", "attempt_id", F.col("attempted_at").alias("first_login_at"), "ip_address",
        "email")
    return (signed_up.select("user_id", "signed_up_at").join(entered, "user_id", "left")
            .join(wrong, "user_id", "left")
            .select("user_id", "signed_up_at", "attempt_id", "first_login_at", "ip_address",
                    F.coalesce("wrong_passwords", F.lit(0)).cast("long").alias("wrong_passwords"),
                    "email"))
