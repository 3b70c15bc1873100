"""What follows a lock or a lost password: how accounts come back, and how fast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acctlens.functions.columns import ntz_micros
from acctlens.operators.ordered import global_scan
from acctlens.sources.tables import unique_rows

SECOND = 1_000_000


def lock_recovery(locks: DataFrame, replay: DataFrame, redemptions: DataFrame) -> DataFrame:
    """What each account does after a lock: LOGIN, RESET, FAILED or AWAY.

    ``redemptions`` are the outcomes of set-password calls. A login or an accepted reset
    counts for the lock that ended last before it, unless the next one has begun; the
    earlier of both decides, a login at equal times. With neither, the lock is FAILED if
    the account tried again at all after its end.

    No right password passes during a lock, so all that counts lies between the end of a
    lock and the start of the next. These moments are put in one order with the logins and
    resets and numbered by a running sum, so an account that is locked all the time is
    spread over tasks.
    """
    ended = locks.select("user_id", F.col("locked_until").alias("at"), F.lit(0).alias("kind"),
                         F.col("lock_attempt_id").alias("id"), "lock_attempt_id")
    none = F.lit(None).cast("bigint").alias("lock_attempt_id")
    begun = locks.select("user_id", F.col("locked_at").alias("at"), F.lit(1).alias("kind"),
                         F.col("lock_attempt_id").alias("id"), none)
    logins = (replay.where((F.col("outcome") == "SUCCESS") & F.col("user_id").isNotNull())
              .select("user_id", F.col("attempted_at").alias("at"), F.lit(2).alias("kind"),
                      F.col("attempt_id").alias("id"), none))
    resets = (redemptions.where(F.col("outcome") == "ACCEPTED")
              .select("user_id", F.col("called_at").alias("at"), F.lit(3).alias("kind"),
                      F.col("call_id").alias("id"), none))
    # At equal times a lock ends before attempts are judged, and resets come last.
    attempt = F.when(F.col("kind").isin(1, 2), 1).otherwise(F.col("kind"))
    numbered = global_scan(
        ended.unionByName(begun).unionByName(logins).unionByName(resets)
        .withColumn("_turn", attempt),
        ["user_id", "at", "_turn", "id", "kind"],
        {"_span": ("sum", (F.col("kind") < 2).cast("long"), True)})
    spans = (numbered.groupBy("user_id", "_span").agg(
        F.max("lock_attempt_id").alias("lock_attempt_id"),
        F.min(F.when(F.col("kind") == 0, F.col("at"))).alias("locked_until"),
        F.min(F.when(F.col("kind") == 2, F.col("at"))).alias("_login"),
        F.min(F.when(F.col("kind") == 3, F.col("at"))).alias("_reset"))
        .where(F.col("lock_attempt_id").isNotNull()))
    last = (replay.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.max("attempted_at").alias("_last")))
    recovered = F.least("_login", "_reset")
    step = (F.when(F.col("_login") == recovered, "LOGIN").when(recovered.isNotNull(), "RESET")
            .when(F.col("_last") >= F.col("locked_until"), "FAILED").otherwise("AWAY"))
    return spans.join(last, "user_id", "left").select(
        "lock_attempt_id", "user_id", "locked_until", step.alias("next_step"),
        recovered.alias("recovered_at"))


def reset_code_latency(users: DataFrame, codes: DataFrame, status: DataFrame) -> DataFrame:
    """How long after their issue reset codes are redeemed, by the account's user type.

    Quantiles are exact and none is interpolated: the least latency that enough codes do
    not exceed. They are found by counting codes per second first and then, in the one
    second that holds the quantile, per microsecond. Codes live a day, so both counts are
    small whatever the number of codes.
    """
    kind = F.upper(F.regexp_replace("user_type", r"^\s+|\s+$", ""))
    types = unique_rows(users, "user_id", "user_type").select(
        "user_id", F.when(kind == "", "C").otherwise(F.coalesce(kind, F.lit("C")))
        .alias("user_type"))
    micros = ntz_micros("used_at") - ntz_micros("valid_from")
    redeemed = (status.select("call_id", "user_id", "used_at")
                .join(codes.select("call_id", "valid_from"), "call_id")
                .join(types, "user_id", "left")
                .select(F.coalesce("user_type", F.lit("C")).alias("user_type"),
                        micros.alias("micros"), F.floor(micros / SECOND).alias("second")))
    totals = redeemed.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("issued"), F.count("micros").alias("redeemed"),
        (F.min("micros") / SECOND).alias("min_seconds"),
        (F.max("micros") / SECOND).alias("max_seconds"))
    redeemed = redeemed.where(F.col("micros").isNotNull())

    def running(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
        counts = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
        upto = F.sum("n").over(Window.partitionBy(*keys).orderBy(value))
        return counts.withColumn("upto", upto)

    wanted = F.explode(F.array(*[
        F.struct(F.lit(percent).alias("percent"),
                 F.ceil(F.col("redeemed") * percent / 100).alias("place"))
        for percent in (50, 90)]))
    seconds = (running(redeemed, ["user_type"], "second")
               .join(totals.select("user_type", wanted.alias("w")), "user_type")
               .where((F.col("w.place") <= F.col("upto"))
                      & (F.col("w.place") > F.col("upto") - F.col("n")))
               .select("user_type", "second", "w.percent",
                       (F.col("w.place") - F.col("upto") + F.col("n")).alias("place")))
    exact = (running(redeemed.join(seconds, ["user_type", "second"]),
                     ["user_type", "percent", "place"], "micros")
             .where(F.col("upto") >= F.col("place")).groupBy("user_type").agg(
                 *[(F.min(F.when(F.col("percent") == percent, F.col("micros"))) / SECOND)
                   .alias(name) for percent, name in ((50, "median_seconds"),
                                                      (90, "p90_seconds"))]))
    return totals.join(exact, "user_type", "left").select(
        "user_type", "issued", "redeemed", "min_seconds", "median_seconds", "p90_seconds",
        "max_seconds")
