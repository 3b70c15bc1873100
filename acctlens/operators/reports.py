"""Reports over accounts and the login log.

The log is aggregated before it is joined to accounts, so the join sees
at most one row per account. Copies of a log row share ``sys_log_id``
and are collapsed first wherever rows are counted; maxima and minima
ignore copies and skip that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.functions import email_key
from acctlens.functions.columns import key_id, key_time, order_key
from acctlens.sources.tables import unique_rows

def _ok():
    """The log row's success flag."""
    return F.col("is_authenticated")


def _log_rows(sys_log: DataFrame, *cols: str) -> DataFrame:
    return unique_rows(sys_log, "sys_log_id", *cols)


def _accounts(users: DataFrame, *cols: str) -> DataFrame:
    return unique_rows(users, "user_id", *cols)


def user_login_counts(users: DataFrame, sys_log: DataFrame) -> DataFrame:
    """Attempts, successes, failures and success rate of every account.

    Accounts with no log rows get zero counts and a NULL rate; log rows
    without an account id are ignored.
    """
    counts = (_log_rows(sys_log, "user_id", "is_authenticated")
              .where(F.col("user_id").isNotNull())
              .groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("attempts"),
                   F.count_if(_ok()).alias("successes"),
                   F.count_if(~_ok()).alias("failures")))
    out = _accounts(users, "email").join(counts, "user_id", "left")
    out = out.select(
        "user_id", "email",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("attempts", "successes", "failures")])
    return out.withColumn(
        "success_pct",
        F.when(F.col("attempts") > 0,
               F.col("successes") * 100.0 / F.col("attempts")).cast("double"))


def user_last_logins(users: DataFrame, sys_log: DataFrame) -> DataFrame:
    """Latest successful and latest failed login time of every account."""
    last = (sys_log.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max(F.when(_ok(), F.col("attempted_at"))).alias("last_success_at"),
                 F.max(F.when(~_ok(), F.col("attempted_at"))).alias("last_failure_at")))
    return (_accounts(users, "email").join(last, "user_id", "left")
            .select("user_id", "email", "last_success_at", "last_failure_at"))


def login_failure_counters(sys_log: DataFrame) -> DataFrame:
    """Failed logins per email since that email's last successful login.

    The last success per email is found by an aggregate and joined back
    to the failures, so no email's history has to sit in one window.
    """
    log = _log_rows(sys_log, "email", "attempted_at", "is_authenticated") \
        .withColumn("email_key", email_key("email"))
    order = order_key("attempted_at", "sys_log_id")
    last_ok = (log.where(_ok()).groupBy("email_key")
               .agg(F.max(order).alias("last_ok")))
    fails = log.where(~_ok()).join(last_ok, "email_key", "left")
    fails = fails.where(F.col("last_ok").isNull() | (order > F.col("last_ok")))
    return (fails.groupBy(F.col("email_key").alias("email"))
            .agg(F.count(F.lit(1)).alias("failed_attempts"),
                 F.max("attempted_at").alias("last_failed_at")))


def last_failed_login(sys_log: DataFrame) -> DataFrame:
    """The latest failed row of the whole log; the higher id wins a tie.

    Planned as a top-1 (``TakeOrderedAndProject``): each partition keeps
    its best row and no full sort happens.
    """
    return (sys_log.where(~_ok())
            .orderBy(F.col("attempted_at").desc(), F.col("sys_log_id").desc())
            .limit(1)
            .select("sys_log_id", "user_id", "ip_address", "email",
                    "attempted_at", "is_authenticated"))


def daily_login_stats(sys_log: DataFrame) -> DataFrame:
    """Attempts, outcomes and distinct users, addresses and emails per day."""
    log = _log_rows(sys_log, "attempted_at", "is_authenticated", "user_id",
                    "ip_address", "email")
    return (log.groupBy(F.to_date("attempted_at").alias("attempt_date"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(_ok()).alias("successes"),
                 F.count_if(~_ok()).alias("failures"),
                 F.countDistinct("user_id").alias("distinct_users"),
                 F.countDistinct("ip_address").alias("distinct_ips"),
                 F.countDistinct(email_key("email")).alias("distinct_emails")))


def ip_failure_report(sys_log: DataFrame) -> DataFrame:
    """Profile of every source address: volume, failures, targets, period."""
    log = _log_rows(sys_log, "ip_address", "is_authenticated", "email", "user_id",
                    "attempted_at").where(F.col("ip_address").isNotNull())
    return (log.groupBy("ip_address")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count_if(~_ok()).alias("failures"),
                 F.countDistinct(email_key("email")).alias("distinct_emails"),
                 F.countDistinct("user_id").alias("distinct_users"),
                 F.min("attempted_at").alias("first_seen"),
                 F.max("attempted_at").alias("last_seen")))


def top_attacked_accounts(sys_log: DataFrame, users: DataFrame,
                          k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most failed logins, ranked."""
    fails = (_log_rows(sys_log, "user_id", "is_authenticated", "ip_address")
             .where(~_ok() & F.col("user_id").isNotNull())
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("failures"),
                  F.countDistinct("ip_address").alias("distinct_ips")))
    top = fails.orderBy(F.col("failures").desc(), "user_id").limit(k)
    # At most k rows: a window over them and a broadcast are both bounded.
    top = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("failures").desc(), "user_id")).cast("int"))
    named = _accounts(users.join(F.broadcast(top.select("user_id")), "user_id", "left_semi"),
                      "email")
    return top.join(F.broadcast(named), "user_id", "left").select(
        "rank", "user_id", "email", "failures", "distinct_ips")


def new_ip_successes(sys_log: DataFrame) -> DataFrame:
    """First successful login of each account from each address."""
    log = sys_log.where(_ok() & F.col("user_id").isNotNull()
                        & F.col("ip_address").isNotNull())
    first = (log.groupBy("user_id", "ip_address")
             .agg(F.min(order_key("attempted_at", "sys_log_id")).alias("f")))
    overall = (first.groupBy("user_id")
               .agg(F.min("f").alias("first_overall")))
    return (first.join(overall, "user_id")
            .select("user_id", "ip_address",
                    key_id("f").alias("sys_log_id"),
                    key_time("f").alias("first_success_at"),
                    (F.col("f") == F.col("first_overall")).alias("is_first_address")))


def dormant_users(users: DataFrame, sys_log: DataFrame, as_of: str,
                  days: int = 90) -> DataFrame:
    """Active accounts whose last successful login is older than ``days``."""
    last = (sys_log.where(_ok() & F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.max("attempted_at").alias("last_success_at")))
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS")
    accounts = (_accounts(users, "email", "is_active")
                .where(F.col("is_active").isNull() | F.col("is_active"))
                .select("user_id", "email"))
    out = accounts.join(last, "user_id", "left")
    return out.where(F.col("last_success_at").isNull()
                     | (F.col("last_success_at") < cutoff))


def log_email_mismatch(sys_log: DataFrame, users: DataFrame) -> DataFrame:
    """Log rows whose account id does not belong to the typed email."""
    log = _log_rows(sys_log, "user_id", "email").where(F.col("user_id").isNotNull())
    acc = _accounts(users, "email").withColumnRenamed("email", "account_email")
    out = log.join(acc, "user_id", "left")
    bad = (F.col("account_email").isNull()
           | (email_key("email") != email_key("account_email")))
    return out.where(bad).select("sys_log_id", "user_id",
                                 F.col("email").alias("log_email"),
                                 "account_email")


def email_collisions(users: DataFrame) -> DataFrame:
    """Accounts whose emails are equal apart from case or trailing spaces."""
    acc = _accounts(users, "email").withColumn("email_key", email_key("email"))
    shared = (acc.groupBy("email_key").agg(F.count(F.lit(1)).alias("accounts"))
              .where(F.col("accounts") > 1))
    return acc.join(shared, "email_key").select("user_id", "email", "email_key",
                                                "accounts")


def unknown_email_attempts(users: DataFrame,
                           login_attempts: DataFrame) -> DataFrame:
    """Login attempts on emails that belong to no account, per email."""
    att = (unique_rows(login_attempts, "attempt_id", "email", "ip_address",
                       "attempted_at")
           .withColumn("email_key", email_key("email")))
    known = users.select(email_key("email").alias("email_key")).distinct()
    return (att.join(known, "email_key", "left_anti").groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.countDistinct("ip_address").alias("distinct_ips"),
                 F.min("attempted_at").alias("first_at"),
                 F.max("attempted_at").alias("last_at")))


USER_LISTING = ["user_id", "email", "first_name", "last_name", "street_name",
                "postal_code", "city"]


def _match_ci(column: str, value: str) -> F.Column:
    return email_key(column) == email_key(F.lit(value))


def users_by_last_name(users: DataFrame, value: str | None = None) -> DataFrame:
    """Users whose last name equals ``value`` ignoring case and trailing spaces.

    With no value, all users sorted by last name, then by id.
    """
    return _lookup(users, "last_name", value)


def users_by_street_name(users: DataFrame,
                         value: str | None = None) -> DataFrame:
    """Users whose street name equals ``value`` ignoring case and trailing spaces."""
    return _lookup(users, "street_name", value)


def _lookup(users: DataFrame, column: str, value: str | None) -> DataFrame:
    acc = _accounts(users, *USER_LISTING[1:])
    if value is None:
        return acc.orderBy(column, "user_id").select(*USER_LISTING)
    return acc.where(_match_ci(column, value)).select(*USER_LISTING)


def users_by_postal_code(users: DataFrame, lo: str | None = None,
                         hi: str | None = None) -> DataFrame:
    """Users whose trimmed postal code lies in ``[lo, hi)`` in code-point order."""
    acc = _accounts(users, *USER_LISTING[1:])
    if lo is None and hi is None:
        return acc.orderBy("postal_code", "user_id").select(*USER_LISTING)
    code = F.regexp_replace(F.col("postal_code"), r"^\s+|\s+$", "")
    cond = F.col("postal_code").isNotNull()
    if lo is not None:
        cond = cond & (code >= F.lit(lo))
    if hi is not None:
        cond = cond & (code < F.lit(hi))
    return acc.where(cond).select(*USER_LISTING)


def syslog_by_email(sys_log: DataFrame, value: str | None = None) -> DataFrame:
    """Every log row for one email, whether or not the email has an account."""
    cols = ["sys_log_id", "user_id", "ip_address", "email", "attempted_at",
            "is_authenticated"]
    log = _log_rows(sys_log, *cols)
    if value is None:
        return log.orderBy(email_key("email"), "sys_log_id").select(*cols)
    return log.where(_match_ci("email", value)).select(*cols)


def syslog_by_email_key(clustered: DataFrame, value: str) -> DataFrame:
    """Log rows of one email from the email-clustered log table.

    The table written by ``table_write_clustered`` stores the normalized
    key, so the comparison is on a plain column: Spark pushes it into the
    Parquet scan, and the files' min/max statistics skip every file and
    row group whose key range does not contain the value.
    """
    key = email_key(F.lit(value))  # folded to a literal by the optimizer
    return clustered.where(F.col("email_key") == key).select(
        "sys_log_id", "user_id", "ip_address", "email", "attempted_at",
        "is_authenticated")


def user_activity_summary(users: DataFrame, sys_log: DataFrame,
                          shop_orders: DataFrame,
                          order_lines: DataFrame) -> DataFrame:
    """One profile row per account: login activity and purchases."""
    log = (_log_rows(sys_log, "user_id", "is_authenticated", "attempted_at")
           .where(F.col("user_id").isNotNull())
           .groupBy("user_id")
           .agg(F.count_if(_ok()).alias("successes"),
                F.count_if(~_ok()).alias("failures"),
                F.max(F.when(_ok(), F.col("attempted_at"))).alias("last_success_at")))
    from acctlens.operators.orders import order_spend
    buys = order_spend(shop_orders, order_lines)
    acc = _accounts(users, "email")
    out = acc.join(log, "user_id", "left").join(buys, "user_id", "left")
    return out.select(
        "user_id", "email",
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures"),
        "last_success_at",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("spend"),
        "last_order_at")
