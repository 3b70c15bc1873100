"""Signs of misuse: weak passwords, reset-code guessing, attacks by user type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.functions import email_key
from acctlens.operators.accounts import calls_of
from acctlens.operators.logins import accounts_by_email


def weak_passwords(account_calls: DataFrame, sign_ups: DataFrame, redemptions: DataFrame,
                   min_length: int = 12, min_variety: int = 10) -> DataFrame:
    """Sign-up and reset passwords that are too short or too uniform.

    ``sign_ups`` and ``redemptions`` are the outcomes of these calls; they
    name the account that now uses the password. The password itself is not
    passed on.
    """
    owners = (sign_ups.where(F.col("outcome") == "ADDED").select("call_id", "user_id")
              .unionByName(redemptions.where(F.col("applied")).select("call_id", "user_id")))
    characters = F.size(F.array_distinct(F.split("password", "")))
    return (account_calls.where(F.col("proc").isin("add_user", "set_password")
                                & F.col("password").isNotNull())
            .select("call_id", "proc", (F.length("password") < min_length).alias("too_short"),
                    (characters < min_variety).alias("too_uniform"))
            .where(F.col("too_short") | F.col("too_uniform"))
            .join(owners, "call_id", "left")
            .select("call_id", "proc", "user_id", "too_short", "too_uniform"))


def reset_code_abuse(users: DataFrame, account_calls: DataFrame, redemptions: DataFrame,
                     call_sources: DataFrame, min_failures: int = 3) -> DataFrame:
    """Accounts and addresses that redeem many wrong or expired reset codes."""
    accounts = accounts_by_email(users).select("email_key",
                                               F.col("user_id").cast("string").alias("account"))
    sources = call_sources.select("call_id", F.col("ip_address").alias("address")).distinct()
    rows = (calls_of(account_calls, "set_password")
            .select("call_id", "called_at", email_key("email").alias("email_key"))
            .join(redemptions.select("call_id", "outcome"), "call_id")
            .join(accounts, "email_key", "left").join(sources, "call_id", "left"))
    subjects = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("subject_type"), F.col(kind).alias("subject"))
        for kind in ("account", "address")]))
    failed_at = F.when(F.col("outcome") != "ACCEPTED", F.col("called_at"))
    return (rows.select("outcome", "called_at", subjects.alias("s"))
            .where(F.col("s.subject").isNotNull())
            .groupBy("s.subject_type", "s.subject").agg(
                F.count(F.lit(1)).alias("redemptions"),
                F.count_if(F.col("outcome").isin("BAD_TOKEN", "WRONG_EMAIL"))
                .alias("wrong_codes"),
                F.count_if(F.col("outcome").isin("OUT_OF_WINDOW", "USED")).alias("expired_codes"),
                F.min(failed_at).alias("first_failure_at"),
                F.max(failed_at).alias("last_failure_at"))
            .where(F.col("wrong_codes") + F.col("expired_codes") >= min_failures))


def attacks_by_user_type(users: DataFrame, verified: DataFrame, bursts: DataFrame,
                         locks: DataFrame) -> DataFrame:
    """Attacks and locks per user type, for admins beside customers.

    ``verified`` are the checked attempts, ``bursts`` the repeated wrong
    passwords and ``locks`` the locks of the replay.
    """
    kind = F.upper(F.regexp_replace("user_type", r"^\s+|\s+$", ""))
    accounts = users.select("user_id", F.when(kind == "", "C").otherwise(kind)
                            .alias("user_type")).distinct()
    attacked = bursts.select("user_id", F.lit(1).alias("attacked")).distinct()
    wrong = (verified.where(~F.col("password_ok")).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("wrong")))
    locked = locks.groupBy("user_id").agg(F.count(F.lit(1)).alias("locks"),
                                          F.sum("blocked_attempts").alias("blocked"))

    def total(column: str):
        return F.coalesce(F.sum(column), F.lit(0))

    return (accounts.join(attacked, "user_id", "left").join(wrong, "user_id", "left")
            .join(locked, "user_id", "left").groupBy("user_type").agg(
                F.count(F.lit(1)).alias("accounts"), F.count("attacked").alias("attacked_accounts"),
                total("wrong").alias("wrong_passwords"), F.count("locks").alias("locked_accounts"),
                total("locks").alias("locks"), total("blocked").alias("blocked_attempts")))
