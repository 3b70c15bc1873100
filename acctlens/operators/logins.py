"""Login checks: account lookup, password and address checks, bursts.

Attempts are matched to accounts by normalized email. One account can
receive a large share of all attempts (an attack), so nothing here
groups a single account's attempts into one task: joins rely on
adaptive skew handling, and windows run per account and stretch of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.functions import email_key, hash_password
from acctlens.functions.columns import ntz_micros


def _ok():
    """The log row's success flag."""
    return F.col("is_authenticated")


def accounts_by_email(users: DataFrame) -> DataFrame:
    """One account per normalized email: the lowest user_id wins.

    A hash aggregate picks the id and a join on the id brings back the
    account's columns (a minimum over a struct of strings would sort).
    """
    acc = users.select("user_id", "pwd_hash", "salt", "is_active", "email").distinct()
    best = (acc.groupBy(email_key("email").alias("email_key"))
            .agg(F.min("user_id").alias("user_id")))
    return best.join(acc, "user_id").select("email_key", "user_id", "pwd_hash",
                                            "salt", "is_active", "email")


def distinct_attempts(login_attempts: DataFrame) -> DataFrame:
    """Attempts with redelivered copies collapsed (copies share the id)."""
    return login_attempts.distinct()


def login_verify_credentials(users: DataFrame,
                             login_attempts: DataFrame) -> DataFrame:
    """Each attempt with its account, password verdict and active flag.

    Adds ``user_id`` (NULL with no account), ``password_ok`` (the
    password hashes to the stored hash; a NULL password is wrong) and
    ``is_active`` as stored. Keeps the attempt's own columns.
    """
    att = (distinct_attempts(login_attempts)
           .withColumn("email_key", email_key("email")))
    acc = accounts_by_email(users).select(
        "email_key", "user_id", "pwd_hash", F.col("salt").alias("_salt"),
        "is_active")
    out = att.join(acc, "email_key", "left")
    ok = (F.col("user_id").isNotNull() & F.col("password").isNotNull()
          & (hash_password("password", "_salt") == F.col("pwd_hash")))
    return (out.withColumn("password_ok", F.coalesce(ok, F.lit(False)))
            .drop("pwd_hash", "_salt"))


def known_addresses(sys_log: DataFrame) -> DataFrame:
    """Distinct (user_id, ip_address) pairs of successful log rows."""
    return (sys_log.where(_ok() & F.col("user_id").isNotNull()
                          & F.col("ip_address").isNotNull())
            .select("user_id", "ip_address").distinct())


def with_known_ip(attempts: DataFrame, sys_log: DataFrame) -> DataFrame:
    """Add ``ip_ok`` to attempts that already carry ``user_id``."""
    return among_known(attempts, known_addresses(sys_log))


def among_known(attempts: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``ip_ok``: whether ``known`` has the attempt's ``user_id`` and ``ip_address``."""
    out = attempts.join(known.withColumn("_known", F.lit(True)), ["user_id", "ip_address"],
                        "left")
    return (out.withColumn("ip_ok", F.coalesce(F.col("_known"), F.lit(False)))
            .drop("_known"))


def login_known_ip(users: DataFrame, sys_log: DataFrame,
                   login_attempts: DataFrame) -> DataFrame:
    """Whether each attempt comes from an address the account used before.

    The log's times do not matter: any successful row of the account
    from the same address makes the address known.
    """
    att = (distinct_attempts(login_attempts)
           .withColumn("email_key", email_key("email")))
    acc = accounts_by_email(users).select("email_key", "user_id")
    out = with_known_ip(att.join(acc, "email_key", "left"), sys_log)
    return out.select("attempt_id", "user_id", "ip_ok")


def login_failure_bursts(verified: DataFrame, n: int = 3,
                         minutes: int = 15) -> DataFrame:
    """Wrong passwords that are at least the account's ``n``-th in the window.

    A strike is an attempt with an account and a wrong password. For a
    strike at ``t`` the window is ``(t - minutes, t]``, strikes at the same
    instant all counting. Time is cut into periods as long as the window.
    Each strike is counted in its own period and in the next, so a window
    function per account and period sees all it needs, and an account under
    attack is spread over its periods.
    """
    width = minutes * 60_000_000
    strikes = (verified.where(F.col("user_id").isNotNull() & ~F.col("password_ok"))
               .select("attempt_id", "user_id", "attempted_at",
                       ntz_micros("attempted_at").alias("_t")))
    own = F.floor(F.col("_t") / width)
    window = (Window.partitionBy("user_id", "_period").orderBy("_t")
              .rangeBetween(1 - width, Window.currentRow))
    return (strikes.withColumn("_period", F.explode(F.array(own, own + 1)))
            .withColumn("failures_in_window", F.count(F.lit(1)).over(window))
            .where((F.col("_period") == own) & (F.col("failures_in_window") >= n))
            .select("attempt_id", "user_id", "attempted_at", "failures_in_window"))


def sessions_of(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Log rows with an account, each once, with their ``_day`` and ``session_start``.

    A session ends when the account's next row comes more than
    ``gap_minutes`` later. Rows are followed within an account's day, so an
    account under a long attack is spread over its days. Only days with rows
    close to midnight are compared with the days around them. The result
    stays partitioned by account and day.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    # Copies share account and day, and the windows' order puts them side by side: one
    # exchange and one sort serve to drop them and to follow the others.
    order = ["user_id", "_day", "attempted_at", "sys_log_id"]
    copies = Window.partitionBy(*order, *[c for c in log.columns if c not in order])
    rows = (log.withColumn("_day", F.to_date("attempted_at"))
            .where(F.col("user_id").isNotNull() & F.col("_day").isNotNull())
            .repartition("user_id", "_day")
            .withColumn("_copy", F.row_number().over(copies.orderBy("sys_log_id")))
            .where(F.col("_copy") == 1).drop("_copy"))
    day = Window.partitionBy("user_id", "_day").orderBy("attempted_at", "sys_log_id")
    opens = F.col("attempted_at") > F.lag("attempted_at").over(day) + gap
    rows = rows.withColumn("_opened", F.when(opens, F.col("attempted_at")))
    days = Window.partitionBy("user_id").orderBy("_day")
    reaches_out = ((F.to_date(F.col("_first") - gap) < F.col("_day"))
                   | (F.to_date(F.col("_last") + gap) > F.col("_day")))
    daily = (rows.groupBy("user_id", "_day").agg(
        F.min("attempted_at").alias("_first"), F.max("attempted_at").alias("_last"),
        F.max("_opened").alias("_newest"))
        .where(reaches_out)
        .withColumn("_before", F.lag("_last").over(days))
        .withColumn("_fresh", F.when(F.col("_before").isNull()
                                     | (F.col("_first") > F.col("_before") + gap),
                                     F.col("_first"))))
    # What a day's first rows belong to if they go on with the last session before.
    carried = F.last(F.coalesce("_newest", "_fresh"), ignorenulls=True).over(
        days.rowsBetween(Window.unboundedPreceding, -1))
    continued = (daily.withColumn("_start", carried).where(F.col("_fresh").isNull())
                 .select("user_id", "_day", "_start"))
    return (rows.withColumn("_opened", F.max("_opened").over(day))
            .withColumn("_first", F.min("attempted_at").over(day))
            .join(continued, ["user_id", "_day"], "left")
            .withColumn("session_start", F.coalesce("_opened", "_start", "_first"))
            .drop("_opened", "_start", "_first"))


def login_sessions(sys_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each account's log rows into sessions split by inactivity."""
    rows = sessions_of(sys_log.select("sys_log_id", "user_id", "attempted_at", "ip_address",
                                      "is_authenticated"), gap_minutes)
    return (rows.groupBy("user_id", "session_start")
            .agg(F.max("attempted_at").alias("session_end"),
                 F.count(F.lit(1)).alias("attempts"),
                 F.count_if(~_ok()).alias("failures"),
                 F.max(_ok()).alias("succeeded"),
                 F.countDistinct("ip_address").alias("distinct_ips")))


def session_address_changes(sys_log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions whose address changes midway, a sign of a taken-over account.

    A change is a row from another address than the session's row before it,
    rows without an address aside. Reports the first change, the number of
    changes, and whether a login succeeded from then on.
    """
    rows = sessions_of(sys_log.select("sys_log_id", "user_id", "attempted_at", "ip_address",
                                      "is_authenticated"), gap_minutes)
    session = ["user_id", "session_start"]
    moment = F.struct("attempted_at", "sys_log_id")
    located = F.struct("attempted_at", "sys_log_id", "ip_address")
    change = F.struct("attempted_at", "sys_log_id", "_from", "ip_address")
    has_address = F.col("ip_address").isNotNull()
    changed = F.col("_from") != F.col("ip_address")
    earlier = (Window.partitionBy("user_id", "_day", "session_start")
               .orderBy("attempted_at", "sys_log_id").rowsBetween(Window.unboundedPreceding, -1))
    parts = (rows.withColumn("_from", F.last("ip_address", ignorenulls=True).over(earlier))
             .groupBy("user_id", "_day", "session_start").agg(
                 F.max("attempted_at").alias("_end"),
                 F.max(F.when(_ok(), moment)).alias("_success"),
                 F.count_if(changed).alias("_changes"),
                 F.min(F.when(changed, change)).alias("_change"),
                 F.min(F.when(has_address, located)).alias("_head"),
                 F.max(F.when(has_address, located)).alias("_tail")))
    # A session's part of one day is complete, and of no interest without a change, unless
    # the session may have begun earlier or go on after midnight.
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    parts = parts.where((F.col("_changes") > 0) | (F.to_date("session_start") < F.col("_day"))
                        | (F.to_date(F.col("_end") + gap) > F.col("_day")))
    days = (Window.partitionBy(*session).orderBy("_day")
            .rowsBetween(Window.unboundedPreceding, -1))
    overnight = F.when(F.col("_from") != F.col("_head.ip_address"), F.struct(
        "_head.attempted_at", "_head.sys_log_id", "_from", "_head.ip_address"))
    return (parts.withColumn("_from", F.last("_tail.ip_address", ignorenulls=True).over(days))
            .withColumn("_overnight", overnight)
            .groupBy(*session).agg(
                F.max("_end").alias("session_end"), F.max("_success").alias("_success"),
                (F.sum("_changes") + F.count("_overnight")).alias("changes"),
                F.min(F.coalesce("_overnight", "_change")).alias("_first"))
            .where(F.col("changes") > 0)
            .select(*session, "session_end", "changes",
                    F.col("_first.attempted_at").alias("changed_at"),
                    F.col("_first._from").alias("from_address"),
                    F.col("_first.ip_address").alias("to_address"),
                    F.coalesce(F.col("_success") >= F.struct("_first.attempted_at",
                                                             "_first.sys_log_id"),
                               F.lit(False)).alias("success_after")))


def credential_stuffing_ips(sys_log: DataFrame, min_emails: int = 5,
                            window_minutes: int = 60) -> DataFrame:
    """Addresses whose failures hit many distinct emails within the window.

    For a failure at ``t`` from an address, ``n(t)`` is the number of
    distinct normalized emails among that address's failures in
    ``(t - window, t]``. Each failure covers its email until the window has
    passed or the same email fails again, so ``n(t)`` is a running sum of
    starts and ends. Time is cut into periods as long as the window, and a
    cover that reaches into the next period starts there anew: sums run per
    address and period, and a busy address is spread over its periods.
    """
    width = window_minutes * 60_000_000
    fails = (sys_log.select("sys_log_id", "ip_address", "attempted_at", "email",
                            "is_authenticated").distinct()
             .where(~_ok() & F.col("ip_address").isNotNull())
             .select("sys_log_id", "ip_address", "attempted_at",
                     email_key("email").alias("email_key"), ntz_micros("attempted_at").alias("_t")))
    own = F.floor(F.col("_t") / width)
    again = F.lead("_t").over(Window.partitionBy("ip_address", "email_key", "_period")
                              .orderBy("_t", "sys_log_id"))
    # A failure also stands in the period before, for the rows there to see it coming.
    covers = (fails.withColumn("_period", F.explode(F.array(own - 1, own)))
              .withColumn("_end", F.least(F.col("_t") + width, again))
              .where(F.col("_period") == own))
    border = (F.col("_period") + 1) * width

    def event(period, time, change, failed):
        return F.struct(period.alias("_period"), time.alias("_t"), F.lit(change).alias("_change"),
                        F.lit(failed).alias("_failed"))

    beyond = F.col("_end") > border
    events = covers.select("ip_address", "attempted_at", F.explode(F.array_compact(F.array(
        event(F.col("_period"), F.col("_t"), 1, True),
        F.when(~beyond, event(F.col("_period"), F.col("_end"), -1, False)),
        F.when(beyond, event(F.col("_period") + 1, border, 1, False)),
        F.when(beyond, event(F.col("_period") + 1, F.col("_end"), -1, False))))).alias("e"))
    running = F.sum("e._change").over(
        Window.partitionBy("ip_address", "e._period").orderBy("e._t")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("_n", running).where("e._failed")
            .groupBy("ip_address").agg(
                F.max("_n").alias("max_distinct_emails"),
                F.min(F.when(F.col("_n") >= min_emails, F.col("attempted_at")))
                .alias("first_flagged_at"))
            .where(F.col("max_distinct_emails") >= min_emails))


def passwords_hash(df: DataFrame, password: str = "password",
                   salt: str = "salt") -> DataFrame:
    """Replace a plaintext password column by its stored-hash form.

    Compatible with the stored hashes, including their cut of the input
    to 128 UTF-16 code units (see :func:`acctlens.functions.hash_password`).
    """
    return df.withColumn("pwd_hash", hash_password(password, salt)).drop(password)


def attempt_hashes(users: DataFrame, login_attempts: DataFrame) -> DataFrame:
    """Hash of each attempt's password with its account's salt.

    The salt is that of the account matched by normalized email (lowest
    user_id); an attempt with no account is hashed with an empty salt.
    """
    att = (distinct_attempts(login_attempts)
           .withColumn("email_key", email_key("email")))
    acc = accounts_by_email(users).select("email_key", "salt")
    return passwords_hash(att.join(acc, "email_key", "left")).select(
        "attempt_id", "pwd_hash")
