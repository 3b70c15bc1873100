"""Stream jobs over the login log, login attempts and order lines.

Each job is a class whose :meth:`process` runs as Structured Streaming's
``foreachBatch`` function and writes through a :class:`BatchStore`, so a
stop and restart from the checkpoint neither loses nor repeats rows.

Streams that ignore late rows use an exact lateness rule that does not
depend on how rows are cut into batches: a row is late when its event
time is more than ``delay`` before the greatest event time among rows
with a smaller id. Each batch computes that with a range-partitioned
prefix maximum (:func:`global_scan`) started from the maximum carried
over from earlier batches. The watermark ``carried maximum - delay``
then tells which windows, sessions or attempts no later row can change,
and only those are emitted; the rest stays in per-key state tables.
:meth:`finish` emits what is still open once the input has ended.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DecimalType,
                               IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from acctlens.functions import line_amount
from acctlens.functions.columns import group_time_key, key_group, key_group_time, order_key
from acctlens.operators import logins, replay
from acctlens.operators.ordered import global_scan
from acctlens.sources.growing import GrowingTables, UpsertedTable
from acctlens.sources.ingest import CLEAN_LOG_COLUMNS, clean_sys_log
from acctlens.sources.schemas import SCHEMAS
from acctlens.streaming.batches import FINAL_BATCH, BatchStore, run_available


def _ts(value: datetime) -> F.Column:
    """A timestamp_ntz literal; written as text so no time zone applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class OrderedStream:
    """Common work of id-ordered streams: drop repeats, mark late rows."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType,
                 id_col: str, time_col: str, delay: timedelta | None):
        self.spark, self.store = spark, BatchStore(spark, root)
        self.schema, self.id_col, self.time_col = schema, id_col, time_col
        self.delay = delay
        self.rows_schema = StructType(
            list(schema.fields) + [StructField("_date", DateType()),
                                   StructField("_late", BooleanType())])

    def arrivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """This batch's rows that no earlier batch delivered, with ``_late``.

        Rows are kept in a ``rows`` table (by batch, then event date) that
        also serves to recognize redelivered copies: copies share id and
        event time, so the lookup only touches the dates in the batch.
        """
        fresh = (batch.distinct()
                 .withColumn("_date", F.to_date(self.time_col)))
        seen = self.store.near("rows", self.rows_schema, batch_id, fresh, "_date")
        fresh = fresh.join(seen.select(self.id_col, "_date"),
                           [self.id_col, "_date"], "left_anti")
        carried = self.store.latest_value("max_time", batch_id)
        if self.delay is None:
            marked = fresh.withColumn("_late", F.lit(False))
        else:
            scanned = global_scan(fresh, [self.id_col], {
                "_prev": ("max", F.col(self.time_col), False)})
            ref = F.col("_prev") if carried is None else F.greatest(
                F.col("_prev"), _ts(carried))
            late = F.coalesce(F.col(self.time_col) < ref - F.lit(self.delay),
                              F.lit(False))
            marked = scanned.withColumn("_late", late).drop("_prev")
        # Partitioned by event date, so the lookup above reads few folders.
        self.store.write(marked.select(*self.rows_schema.fieldNames()), "rows",
                         batch_id, partition="_date")
        rows = self.store.read("rows", self.rows_schema, only=batch_id)
        top = rows.agg(F.max(self.time_col)).first()[0]
        if carried is not None and (top is None or top < carried):
            top = carried
        if top is not None:
            self.store.write_value(top, "max_time", batch_id, "timestamp_ntz")
        self.watermark = None if top is None or self.delay is None else top - self.delay
        return rows.drop("_date")


# Ingest ---------------------------------------------------------------------

class SysLogIngestStream:
    """Stream the raw log into the clean log table, partitioned by date.

    The clean table itself tells which ids arrived before, so a repeated
    id in a later batch adds nothing; late rows are kept.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, BatchStore(spark, root)
        self.clean_schema = StructType([
            StructField(c, dict((f.name, f.dataType) for f in SCHEMAS["sys_log"].fields)
                        .get(c, StringType() if c == "email_key" else DateType()))
            for c in CLEAN_LOG_COLUMNS])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        clean, bad = clean_sys_log(batch)
        known = self.store.near("sys_log", self.clean_schema, batch_id, clean, "attempt_date")
        new = clean.join(known.select("sys_log_id", "attempt_date"),
                         ["sys_log_id", "attempt_date"], "left_anti")
        self.store.write(new, "sys_log", batch_id, partition="attempt_date")
        self.store.write(bad, "quarantine", batch_id)

    def finish(self) -> None:
        pass

    def result(self) -> DataFrame:
        return self.store.read("sys_log", self.clean_schema).select(*CLEAN_LOG_COLUMNS)


# Upserted per-key tables ----------------------------------------------------------

class UserLastLoginStream:
    """Latest success and failure per account, upserted as the log streams.

    Spark's streaming aggregation keeps one row per account in its state store
    and emits only accounts a batch changed ("update" mode); those rows go to an
    upserted table. No row is dropped for lateness: a late row wins only if it is
    newer.
    """

    OUT = StructType([StructField("user_id", LongType()),
                      StructField("last_success_at", TimestampNTZType()),
                      StructField("last_failure_at", TimestampNTZType())])

    def __init__(self, spark: SparkSession, root: str):
        self.table = UpsertedTable(GrowingTables(spark, root), "last_logins", self.OUT,
                                   self._newest)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("user_id").agg(F.max("last_success_at").alias("last_success_at"),
                                           F.max("last_failure_at").alias("last_failure_at"))

    @staticmethod
    def transform(stream: DataFrame) -> DataFrame:
        ok = F.col("is_authenticated")
        return (stream.where(F.col("user_id").isNotNull()).groupBy("user_id")
                .agg(F.max(F.when(ok, F.col("attempted_at"))).alias("last_success_at"),
                     F.max(F.when(~ok, F.col("attempted_at"))).alias("last_failure_at")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_id, batch)

    def finish(self) -> None:
        pass

    def result(self) -> DataFrame:
        return self.table.read()


class OrderRevenueStream:
    """Daily orders, units and revenue kept up to date as lines stream in.

    Lines join the static orders table; a repeated line id counts once
    and no line is dropped for lateness. Each batch adds its new lines'
    units and revenue and its newly seen (day, order) pairs to the daily
    table, written as a new version per batch.
    """

    DAILY = StructType([StructField("order_day", DateType()),
                        StructField("orders", LongType()),
                        StructField("units", LongType()),
                        StructField("revenue", DecimalType(38, 2))])
    PAIRS = StructType([StructField("order_day", DateType()),
                        StructField("order_id", LongType())])

    def __init__(self, spark: SparkSession, root: str, shop_orders: DataFrame):
        self.spark, self.store = spark, BatchStore(spark, root)
        self.orders = shop_orders.select(
            "order_id", F.to_date("order_date").alias("order_day")).distinct()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lines = batch.distinct().join(self.orders, "order_id")
        seen_schema = StructType([StructField("order_line_id", LongType()),
                                  StructField("order_day", DateType())])
        seen = self.store.near("lines", seen_schema, batch_id, lines, "order_day")
        new = lines.join(seen, ["order_line_id", "order_day"], "left_anti")
        self.store.write(new.select("order_line_id", "order_day", "order_id",
                                    "quantity", "unit_price"), "lines", batch_id,
                         partition="order_day")
        new = self.store.read("lines", StructType(
            seen_schema.fields + [StructField("order_id", LongType()),
                                  StructField("quantity", IntegerType()),
                                  StructField("unit_price", DecimalType(10, 2))]),
            only=batch_id)
        pairs = self.store.near("pairs", self.PAIRS, batch_id, new, "order_day")
        new_pairs = (new.select("order_day", "order_id").distinct()
                     .join(pairs, ["order_day", "order_id"], "left_anti"))
        self.store.write(new_pairs, "pairs", batch_id, partition="order_day")
        delta = new.groupBy("order_day").agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(line_amount()).cast("decimal(38,2)").alias("revenue"))
        dorders = self.store.read("pairs", self.PAIRS, only=batch_id).groupBy(
            "order_day").agg(F.count(F.lit(1)).alias("orders"))
        prev = self.store.latest("daily", self.DAILY, batch_id)
        merged = (prev.unionByName(delta.withColumn("orders", F.lit(0).cast("bigint")))
                  .unionByName(dorders.withColumn("units", F.lit(0).cast("bigint"))
                               .withColumn("revenue", F.lit(0).cast("decimal(38,2)")))
                  .groupBy("order_day")
                  .agg(F.sum("orders").cast("bigint").alias("orders"),
                       F.sum("units").cast("bigint").alias("units"),
                       F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
        self.store.write(merged, "daily", batch_id)

    def finish(self) -> None:
        pass

    def result(self) -> DataFrame:
        done = self.store.committed_batches("daily")
        if not done:
            return self.spark.createDataFrame([], self.DAILY)
        return self.store.read("daily", self.DAILY, only=done[-1])


# Windowed counts, alerts and sessions ---------------------------------------------

class LoginCountsStream(OrderedStream):
    """Hourly attempts, successes and failures of the non-late log rows.

    An hour is emitted once the watermark (greatest event time so far
    minus one day) has passed its end, when no non-late row can still
    fall into it; open hours wait in a state table.
    """

    HOURS = StructType([StructField("window_start", TimestampNTZType()),
                        StructField("attempts", LongType()),
                        StructField("successes", LongType()),
                        StructField("failures", LongType())])

    def __init__(self, spark, root, delay=timedelta(days=1)):
        super().__init__(spark, root, SCHEMAS["sys_log"], "sys_log_id",
                         "attempted_at", delay)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.arrivals(batch, batch_id).where(~F.col("_late"))
        ok = F.col("is_authenticated")
        part = rows.groupBy(F.date_trunc("hour", "attempted_at").cast("timestamp_ntz")
                            .alias("window_start")).agg(
            F.count(F.lit(1)).alias("attempts"), F.count_if(ok).alias("successes"),
            F.count_if(~ok).alias("failures"))
        prev = self.store.latest("open", self.HOURS, batch_id)
        hours = (prev.unionByName(part).groupBy("window_start")
                 .agg(*[F.sum(c).cast("bigint").alias(c)
                        for c in ("attempts", "successes", "failures")]))
        closed = F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= _ts(self.watermark) \
            if self.watermark is not None else F.lit(False)
        self.store.write(hours.where(closed), "hours", batch_id)
        self.store.write(hours.where(~closed), "open", batch_id)

    def finish(self) -> None:
        done = self.store.committed_batches("open")
        if done:
            rest = self.store.read("open", self.HOURS, only=done[-1])
            self.store.write(rest, "hours", FINAL_BATCH)

    def result(self) -> DataFrame:
        return self.store.read("hours", self.HOURS)


class FailedLoginAlertsStream(OrderedStream):
    """Alert on every wrong password that is an account's third in 15 minutes.

    A strike is judged once the watermark (greatest attempt time so far
    minus the delay) has passed it: every strike of its window has then
    arrived. Strikes newer than the watermark minus 15 minutes stay in
    the state table as pending strikes or as window context.
    """

    STRIKES = StructType([StructField("attempt_id", LongType()),
                          StructField("user_id", LongType()),
                          StructField("attempted_at", TimestampNTZType()),
                          StructField("pending", BooleanType())])
    ALERTS = StructType([StructField("attempt_id", LongType()),
                         StructField("user_id", LongType()),
                         StructField("attempted_at", TimestampNTZType()),
                         StructField("failures_in_window", LongType())])

    def __init__(self, spark, root, users: DataFrame, delay=timedelta(hours=2),
                 n: int = 3, minutes: int = 15):
        super().__init__(spark, root, SCHEMAS["login_attempts"], "attempt_id",
                         "attempted_at", delay)
        self.users, self.n, self.minutes = users, n, minutes

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.arrivals(batch, batch_id).where(~F.col("_late")).drop("_late")
        verified = logins.login_verify_credentials(self.users, rows)
        new = verified.where(F.col("user_id").isNotNull() & ~F.col("password_ok")) \
            .select("attempt_id", "user_id", "attempted_at",
                    F.lit(True).alias("pending"))
        pool = self.store.latest("strikes", self.STRIKES, batch_id).unionByName(new)
        self._emit(pool, self.watermark, batch_id)

    def _emit(self, pool: DataFrame, watermark, batch_id: int) -> None:
        judged = pool.withColumn("password_ok", F.lit(False))
        bursts = logins.login_failure_bursts(judged, self.n, self.minutes)
        if batch_id == FINAL_BATCH:
            due = pool.where(F.col("pending"))
        elif watermark is None:
            due = pool.where(F.lit(False))
        else:
            due = pool.where(F.col("pending") & (F.col("attempted_at") <= _ts(watermark)))
        alerts = bursts.join(due.select("attempt_id"), "attempt_id")
        self.store.write(alerts, "alerts", batch_id)
        if batch_id == FINAL_BATCH:
            return
        if watermark is None:
            keep = pool
        else:
            keep = pool.where(F.col("attempted_at") > _ts(watermark)
                              - F.expr(f"INTERVAL {self.minutes} MINUTES"))
            keep = keep.withColumn("pending", F.col("pending")
                                   & (F.col("attempted_at") > _ts(watermark)))
        self.store.write(keep, "strikes", batch_id)

    def finish(self) -> None:
        done = self.store.committed_batches("strikes")
        if done:
            pool = self.store.read("strikes", self.STRIKES, only=done[-1])
            self._emit(pool, None, FINAL_BATCH)

    def result(self) -> DataFrame:
        return self.store.read("alerts", self.ALERTS)


class LoginSessionsStream(OrderedStream):
    """Close per-account sessions (30 minutes of inactivity) from the log stream.

    Open sessions are kept as fragments (start, end, counts, addresses).
    Each batch merges its non-late rows into them; a session is emitted
    once the watermark (greatest time so far minus one day) is more than
    the gap past its end, because no non-late row can reach it then.
    """

    FRAGS = StructType([StructField("user_id", LongType()),
                        StructField("session_start", TimestampNTZType()),
                        StructField("session_end", TimestampNTZType()),
                        StructField("attempts", LongType()),
                        StructField("failures", LongType()),
                        StructField("succeeded", BooleanType()),
                        StructField("ips", ArrayType(StringType()))])
    OUT = StructType(FRAGS.fields[:-1] + [StructField("distinct_ips", LongType())])

    def __init__(self, spark, root, delay=timedelta(days=1), gap_minutes: int = 30):
        super().__init__(spark, root, SCHEMAS["sys_log"], "sys_log_id",
                         "attempted_at", delay)
        self.gap = gap_minutes

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = (self.arrivals(batch, batch_id)
                .where(~F.col("_late") & F.col("user_id").isNotNull()))
        frags = rows.select(
            "user_id", F.col("attempted_at").alias("session_start"),
            F.col("attempted_at").alias("session_end"),
            F.lit(1).cast("bigint").alias("attempts"),
            F.when(~F.col("is_authenticated"), 1).otherwise(0).cast("bigint")
            .alias("failures"),
            F.col("is_authenticated").alias("succeeded"),
            F.when(F.col("ip_address").isNotNull(), F.array("ip_address"))
            .otherwise(F.array().cast("array<string>")).alias("ips"))
        pool = self.store.latest("open", self.FRAGS, batch_id).unionByName(frags)
        self._settle(pool, self.watermark, batch_id)

    def _settle(self, pool: DataFrame, watermark, batch_id: int) -> None:
        pool = pool.withColumn("_fid", F.monotonically_increasing_id())
        order = ["user_id", "session_start", "session_end", "_fid"]
        prev = global_scan(pool, order, {
            "_prev": ("max", group_time_key("user_id", "session_end"), False)})
        gap = F.expr(f"INTERVAL {self.gap} MINUTES")
        new = (F.col("_prev").isNull() | (key_group("_prev") != F.col("user_id"))
               | (F.col("session_start") > key_group_time("_prev") + gap))
        flagged = prev.withColumn("_new", new).drop("_prev")
        sess = global_scan(flagged, order, {
            "_sid": ("max", F.when(F.col("_new"),
                                   group_time_key("user_id", "session_start")), True)})
        merged = sess.groupBy("user_id", key_group_time("_sid").alias("session_start")) \
            .agg(F.max("session_end").alias("session_end"),
                 F.sum("attempts").cast("bigint").alias("attempts"),
                 F.sum("failures").cast("bigint").alias("failures"),
                 F.max("succeeded").alias("succeeded"),
                 F.array_distinct(F.flatten(F.collect_set("ips"))).alias("ips"))
        if watermark is None:
            closed = F.lit(True) if batch_id == FINAL_BATCH else F.lit(False)
        else:
            closed = F.col("session_end") + gap < _ts(watermark)
        out = merged.where(closed).select(*self.FRAGS.fieldNames()[:-1],
                                          F.size("ips").cast("bigint").alias("distinct_ips"))
        self.store.write(out, "sessions", batch_id)
        if batch_id != FINAL_BATCH:
            self.store.write(merged.where(~closed), "open", batch_id)

    def finish(self) -> None:
        done = self.store.committed_batches("open")
        if done:
            self._settle(self.store.read("open", self.FRAGS, only=done[-1]), None,
                         FINAL_BATCH)

    def result(self) -> DataFrame:
        return self.store.read("sessions", self.OUT)


# The lockout replay as a stream ------------------------------------------------------

class LoginReplayStream(OrderedStream):
    """Judge login attempts as they arrive with the batch lockout rule.

    Late attempts get LATE at once and change nothing. Other attempts
    wait in a pending table until the watermark passes them; then every
    attempt whose order can no longer change is folded per account from
    that account's stored state (strikes and lock deadline), exactly as
    the batch replay would. Account state is dropped once the account has
    been idle for the 15-minute window, since it can no longer matter.
    """

    PENDING = StructType([StructField("attempt_id", LongType()),
                          StructField("user_id", LongType()),
                          StructField("attempted_at", TimestampNTZType()),
                          StructField("password_ok", BooleanType()),
                          StructField("ip_ok", BooleanType()),
                          StructField("is_active", BooleanType())])

    def __init__(self, spark, root, users: DataFrame, sys_log: DataFrame,
                 delay=timedelta(hours=2)):
        super().__init__(spark, root, SCHEMAS["login_attempts"], "attempt_id",
                         "attempted_at", delay)
        self.users, self.sys_log = users, sys_log

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.arrivals(batch, batch_id)
        late = rows.where(F.col("_late")).select(
            "attempt_id", F.lit(None).cast("bigint").alias("user_id"), "attempted_at",
            F.lit("LATE").alias("outcome"),
            F.lit(None).cast("timestamp_ntz").alias("locked_until"))
        self.store.write(late, "late", batch_id)
        judged = logins.among_known(logins.login_verify_credentials(
            self.users, rows.where(~F.col("_late")).drop("_late")), self._known())
        pool = self.store.latest("pending", self.PENDING, batch_id).unionByName(
            judged.select(*self.PENDING.fieldNames()))
        self._settle(pool, self.watermark, batch_id)

    def _known(self) -> DataFrame:
        """Known addresses, taken from the log once and looked up by every batch."""
        pairs = StructType([SCHEMAS["sys_log"]["user_id"], SCHEMAS["sys_log"]["ip_address"]])
        if not self.store.done("known", 0):
            self.store.write(logins.known_addresses(self.sys_log), "known", 0)
        return self.store.read("known", pairs, only=0)

    def _settle(self, pool: DataFrame, watermark, batch_id: int) -> None:
        if watermark is None:
            due_cond = F.lit(batch_id == FINAL_BATCH)
        else:
            due_cond = F.col("attempted_at") <= _ts(watermark)
        due = pool.where(due_cond)
        states = self.store.latest("state", replay.STATE_SCHEMA, batch_id
                                   if batch_id != FINAL_BATCH else self._last_batch())
        active = F.col("user_id").isNotNull() & F.coalesce(F.col("is_active"), F.lit(False))
        folded = replay.fold_judged(due.where(active), states)
        self.store.write(folded, "folded", batch_id)
        folded = self.store.read("folded", replay.FOLDED_SCHEMA, only=batch_id)
        out = folded.select(*replay.REPLAY_SCHEMA.fieldNames()).unionByName(
            replay.inactive_outcomes(due))
        self.store.write(out, "outcomes", batch_id)
        if batch_id == FINAL_BATCH:
            return
        self.store.write(pool.where(~due_cond), "pending", batch_id)
        last = folded.groupBy("user_id").agg(F.max_by(
            F.struct("s1", "s2", "s3", "lu", "attempted_at"),
            F.struct("attempted_at", "attempt_id")).alias("x"))
        updated = last.select("user_id", "x.s1", "x.s2", "x.s3", "x.lu",
                              F.col("x.attempted_at").alias("last_t"))
        kept = states.join(updated.select("user_id"), "user_id", "left_anti") \
            .unionByName(updated)
        if watermark is not None:
            # Idle for the whole window: strikes expired, any lock ended.
            kept = kept.where(F.col("last_t") > _ts(watermark)
                              - F.expr("INTERVAL 15 MINUTES"))
        self.store.write(kept, "state", batch_id)

    def _last_batch(self) -> int:
        done = self.store.committed_batches("pending")
        return (done[-1] + 1) if done else 0

    def finish(self) -> None:
        done = self.store.committed_batches("pending")
        if done:
            pool = self.store.read("pending", self.PENDING, only=done[-1])
            self._settle(pool, None, FINAL_BATCH)

    def result(self) -> DataFrame:
        schema = replay.REPLAY_SCHEMA
        return self.store.read("outcomes", schema).unionByName(
            self.store.read("late", schema))


class LockoutStatusStream(LoginReplayStream):
    """Each account's lock deadline after its latest attempt, for an online login check.

    Attempts that may still be joined by earlier ones are judged too, on top of what is
    settled, so the table is never behind the input; a later batch corrects them. What a
    batch says of its accounts streams on into an aggregation that keeps one row per
    account in Spark's state store. The accounts that it changes are upserted into a
    table that stays readable meanwhile.
    """

    STATUS = StructType([StructField("user_id", LongType()),
                         StructField("locked_until", TimestampNTZType()),
                         StructField("last_attempt_id", LongType()),
                         StructField("last_attempted_at", TimestampNTZType()),
                         StructField("revision", LongType())])

    def __init__(self, spark, root, users: DataFrame, sys_log: DataFrame,
                 delay=timedelta(hours=2)):
        super().__init__(spark, root, users, sys_log, delay)
        self.table = UpsertedTable(GrowingTables(spark, f"{root}/table"), "lockout_status",
                                   self.STATUS, self._newest)

    @staticmethod
    def _newest(rows: DataFrame) -> DataFrame:
        """The last revision of every account."""
        said = F.struct("locked_until", "last_attempt_id", "last_attempted_at", "revision")
        return rows.groupBy("user_id").agg(F.max_by(said, "revision").alias("s")).select(
            "user_id", "s.*")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        waiting = self.store.read("pending", self.PENDING, only=batch_id)
        active = F.col("user_id").isNotNull() & F.coalesce("is_active", F.lit(False))
        so_far = replay.fold_judged(waiting.where(active), self.store.read(
            "state", replay.STATE_SCHEMA, only=batch_id))
        judged = (self.store.read("outcomes", replay.REPLAY_SCHEMA, only=batch_id)
                  .unionByName(so_far.select(*replay.REPLAY_SCHEMA.fieldNames()))
                  .unionByName(replay.inactive_outcomes(waiting))
                  .where(F.col("user_id").isNotNull()))
        last = judged.groupBy("user_id").agg(F.max_by(
            F.struct("locked_until", F.col("attempt_id").alias("last_attempt_id"),
                     F.col("attempted_at").alias("last_attempted_at")),
            order_key("attempted_at", "attempt_id")).alias("s"))
        self.store.write(last.select("user_id", "s.*", F.lit(batch_id).cast("long")
                                     .alias("revision")), "said", batch_id)

    def finish(self) -> None:
        """Bring the table up to date with all batches so far."""
        if self.store.committed_batches("said"):
            said = self.spark.readStream.schema(self.STATUS).parquet(
                f"{self.store.root}/said/*/part-*.parquet")
            run_available(self._newest(said), lambda rows, batch_id:
                          self.table.upsert(batch_id, rows),
                          f"{self.store.root}/_status_checkpoint", "update")

    def result(self) -> DataFrame:
        return self.table.read().drop("revision")
