"""Replay of login attempts against the timed three-strike lockout rule.

Per account, in (attempted_at, attempt_id) order, with W = 15 minutes,
the first matching rule decides each attempt:

==================  ==============  =====================================
condition           outcome         change to the account's state
==================  ==============  =====================================
no account          UNKNOWN_USER    none
not active          DISABLED        none
t < locked_until    LOCKED          if password or address is wrong,
                                    locked_until = t + W
both right          SUCCESS         clear strikes and lock
address unknown     BAD_IP          update strikes, then lock
otherwise           BAD_PASSWORD    update strikes; lock with three
                                    strikes, else clear the lock
==================  ==============  =====================================

Updating the strikes drops those at or before t - W and adds t when the
password is wrong; locking sets locked_until to the oldest strike + W,
or t + W with no strike. ``locked_until`` in the output is the value
after the row.

Whether a correct password clears the strikes depends on the lock that
earlier rows produced, so the rule is a sequential fold and no window
frame expresses it. The state is small (at most three strikes and one
deadline), which makes a parallel fold cheap:

1. Attempts are range-partitioned on (user_id, attempted_at, attempt_id)
   and frozen in the checkpoint folder. An attacked account with a large
   share of the rows is cut across many partitions.
2. Each partition folds its slice in order with ``mapInPandas``. The
   first account of a partition may continue from the previous
   partition; its starting state is first guessed as empty.
3. The first pass keeps its outcomes and, per partition, a summary: the
   final state of its last account, and the one it would have had with
   the first account locked at the start. A wrong attempt during a lock
   replaces the lock whatever it was, so the second guess holds for every
   lock that lasts until the first wrong attempt. Chaining the summaries
   gives the true starting states. Only a partition that fits neither
   guess is folded again, until every partition's start is known.
4. Only the partitions that continue an account from the previous one
   are folded once more with their settled starting state; all others
   keep the first pass's outcomes.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from acctlens.functions.columns import order_key
from acctlens.operators.logins import login_verify_credentials, with_known_ip
from acctlens.operators.ordered import _freeze

# The fold runs in Python workers; ship this module's code with the task
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_US = 15 * 60 * 1_000_000
NO_LOCK = np.iinfo(np.int64).min
EMPTY_STATE = ((), NO_LOCK)

OUTCOMES = ("UNKNOWN_USER", "DISABLED", "LOCKED", "SUCCESS", "BAD_IP",
            "BAD_PASSWORD")

REPLAY_SCHEMA = StructType([
    StructField("attempt_id", LongType()),
    StructField("user_id", LongType()),
    StructField("attempted_at", TimestampNTZType()),
    StructField("outcome", StringType()),
    StructField("locked_until", TimestampNTZType()),
])

FOLDED_SCHEMA = StructType([
    StructField("attempt_id", LongType()),
    StructField("user_id", LongType()),
    StructField("attempted_at", TimestampNTZType()),
    StructField("outcome", StringType()),
    StructField("locked_until", TimestampNTZType()),
    StructField("s1", LongType()), StructField("s2", LongType()),
    StructField("s3", LongType()), StructField("lu", LongType()),
])

_TAGGED_SCHEMA = StructType(FOLDED_SCHEMA.fields + [
    StructField("_pid", LongType()), StructField("_summary", StringType())])

# State carried per account between runs (stream batches): up to three
# strike times and the lock deadline, in microseconds.
STATE_SCHEMA = StructType([
    StructField("user_id", LongType()),
    StructField("s1", LongType()), StructField("s2", LongType()),
    StructField("s3", LongType()), StructField("lu", LongType()),
    StructField("last_t", TimestampNTZType()),
])

_SUMMARY_SCHEMA = StructType([StructField("_pid", LongType()),
                              StructField("_summary", StringType())])

# Longer than any real lock: the second guess of a partition's start.
LOCKED_STATE = ((), np.iinfo(np.int64).max)


def step(state, t, pw_ok, ip_ok, window=WINDOW_US):
    """Apply one attempt to ``state``; return (outcome, new state).

    ``state`` is (strikes, locked_until) with times in microseconds,
    ``NO_LOCK`` meaning no lock.
    """
    strikes, lock = state
    if lock != NO_LOCK and t < lock:
        if pw_ok and ip_ok:
            return "LOCKED", state
        # Strikes are all older than this lock, so they will have expired
        # by the time it ends; dropping them keeps states comparable.
        return "LOCKED", ((), t + window)
    if pw_ok and ip_ok:
        return "SUCCESS", EMPTY_STATE
    kept = tuple(s for s in strikes if s > t - window)
    if not pw_ok:
        kept = kept + (t,)
    if not ip_ok:
        return "BAD_IP", (kept, (kept[0] if kept else t) + window)
    if len(kept) >= 3:
        return "BAD_PASSWORD", (kept, kept[0] + window)
    return "BAD_PASSWORD", (kept, NO_LOCK)


def fold(rows: pd.DataFrame, state=EMPTY_STATE):
    """Fold one account's attempts (already ordered); return outcomes."""
    outcomes, locks = [], []
    for t, pw, ip in zip(rows["t"], rows["password_ok"], rows["ip_ok"]):
        outcome, state = step(state, int(t), bool(pw), bool(ip))
        outcomes.append(outcome)
        locks.append(state[1])
    return outcomes, locks, state


def _pack(user, state):
    strikes, lock = state
    s = list(strikes) + [None] * (3 - len(strikes))
    return (user, s[0], s[1], s[2], None if lock == NO_LOCK else lock)


def _unpack(s1, s2, s3, lu):
    strikes = tuple(int(x) for x in (s1, s2, s3) if x is not None and not pd.isna(x))
    return (strikes, NO_LOCK if lu is None or pd.isna(lu) else int(lu))


@dataclass
class _Slice:
    """What a pass learned of one partition; states are those of :func:`step`."""

    first_user: int
    last_user: int
    first_t: int
    start: tuple          # state that the first account started from
    final: tuple          # state of the last account
    first_wrong: int | None = None      # first account's first wrong attempt
    locked_final: tuple | None = None   # final state if it was locked until then

    def dump(self) -> str:
        return json.dumps(vars(self))

    @staticmethod
    def load(text: str) -> _Slice:
        found = _Slice(**json.loads(text))
        for name in ("start", "final", "locked_final"):
            state = getattr(found, name)
            if state is not None:
                setattr(found, name, (tuple(state[0]), state[1]))
        return found

    def after(self, start: tuple) -> tuple | None:
        """Final state when the first account starts from ``start``; None if not known."""
        if self.first_user != self.last_user:
            return self.final
        if _still_matters(start, self.first_t) == _still_matters(self.start, self.first_t):
            return self.final
        if self.first_wrong is not None and start[1] > self.first_wrong:
            return self.locked_final
        return None


def _still_matters(state, t):
    """The part of a state that can affect an attempt at ``t`` or later."""
    strikes, lock = state
    return tuple(s for s in strikes if s > t - WINDOW_US), lock if lock > t else NO_LOCK


def _fold_partitions(starts: dict[int, tuple], rows: bool, summary: bool):
    """Build the ``mapInPandas`` function for one pass.

    ``starts`` maps a partition id to (user_id, state): the state its
    first account continues from, when that account spans partitions.
    ``rows`` asks for the outcomes, ``summary`` for one row per partition
    with its :class:`_Slice`.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        user, state, pid, found = None, EMPTY_STATE, None, None
        locked = LOCKED_STATE if summary else None
        for pdf in batches:
            if pdf.empty:
                continue
            t = pdf["attempted_at"].values.astype("datetime64[us]").astype(np.int64)
            users = pdf["user_id"].values
            pw = pdf["password_ok"].values
            ip = pdf["ip_ok"].values
            has_init = "_i_lu" in pdf.columns
            if has_init:
                init = pdf[["_i_s1", "_i_s2", "_i_s3", "_i_lu"]].astype(object).values
            if pid is None:
                pid, user = int(pdf["_pid"].iloc[0]), int(users[0])
                start = starts.get(pid)
                if start is not None and start[0] == user:
                    state = start[1]
                elif has_init:
                    state = _unpack(*init[0])
                found = _Slice(user, user, int(t[0]), state, state)
            outcomes = np.empty(len(pdf), dtype=object)
            locks = np.empty(len(pdf), dtype=np.int64)
            after = [None] * len(pdf)
            for i in range(len(pdf)):
                u = int(users[i])
                if u != user:
                    user, locked = u, None
                    state = _unpack(*init[i]) if has_init else EMPTY_STATE
                right = bool(pw[i]), bool(ip[i])
                outcome, state = step(state, int(t[i]), *right)
                if locked is not None:
                    locked = step(locked, int(t[i]), *right)[1]
                    if found.first_wrong is None and not all(right):
                        found.first_wrong = int(t[i])
                outcomes[i] = outcome
                locks[i] = state[1]
                after[i] = _pack(u, state)
            if rows:
                # NO_LOCK is numpy's NaT value, so the view needs no masking.
                lock_ts = pd.Series(locks.view("datetime64[us]"))
                packed = pd.DataFrame(after, columns=["u", "s1", "s2", "s3", "lu"])
                out = pd.DataFrame({"attempt_id": pdf["attempt_id"].values,
                                    "user_id": pdf["user_id"].values,
                                    "attempted_at": pdf["attempted_at"].values,
                                    "outcome": outcomes,
                                    "locked_until": lock_ts.values})
                for name in ("s1", "s2", "s3", "lu"):
                    out[name] = packed[name].astype("Int64").values
                yield out.assign(_pid=pid, _summary=None) if summary else out
        if summary and pid is not None:
            found.last_user, found.final, found.locked_final = user, state, locked
            told = {"_pid": [pid], "_summary": [found.dump()]}
            if rows:
                told = {name: pd.array([None], dtype="Int64") for name in
                        ("attempt_id", "user_id", "s1", "s2", "s3", "lu")} | {
                    "attempted_at": pd.Series([pd.NaT], dtype="datetime64[us]"),
                    "locked_until": pd.Series([pd.NaT], dtype="datetime64[us]"),
                    "outcome": [None]} | told
            yield pd.DataFrame(told)

    return run


def _settle_starts(frozen: DataFrame, slices: dict[int, _Slice]) -> dict[int, tuple]:
    """The true starting state of every partition that continues an account.

    ``slices`` come from a first pass with no starting states. Every round
    settles at least the first partition that is still open.
    """
    while True:
        starts: dict[int, tuple] = {}
        open_: dict[int, tuple] = {}
        before = None
        for pid in sorted(slices):
            part = slices[pid]
            final = part.final
            if before is not None and before[0] == part.first_user:
                starts[pid] = before
                final = part.after(before[1])
                if final is None:
                    open_[pid], final = before, part.final
            before = (part.last_user, final)
        if not open_:
            return starts
        again = frozen.where(F.col("_pid").isin(sorted(open_))).mapInPandas(
            _fold_partitions(open_, rows=False, summary=True), _SUMMARY_SCHEMA)
        slices |= {r["_pid"]: _Slice.load(r["_summary"]) for r in again.collect()}


def fold_judged(judged: DataFrame, init_states: DataFrame | None = None,
                partitions: int | None = None) -> DataFrame:
    """Fold the attempts of active accounts; keep the state after each row.

    ``judged`` rows must belong to accounts that are active. With
    ``init_states`` (``STATE_SCHEMA``), an account starts from its stored
    state instead of an empty one. Returns ``attempt_id, user_id,
    attempted_at, outcome, locked_until, s1, s2, s3, lu``.
    """
    spark = judged.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("user_id"), F.col("attempted_at"), F.col("attempt_id")]
    rows = judged.select("attempt_id", "user_id", "attempted_at", "password_ok",
                         "ip_ok")
    if init_states is not None:
        init = init_states.select(
            "user_id", *[F.col(c).alias(f"_i_{c}") for c in ("s1", "s2", "s3", "lu")])
        rows = rows.join(init, "user_id", "left")
    ranged = (rows.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id().cast("long")))
    frozen = _freeze(ranged)
    # First pass: outcomes and per-partition summaries together, kept in
    # the checkpoint folder so that only partitions whose starting state
    # turns out different are folded again.
    first = _freeze(frozen.mapInPandas(_fold_partitions({}, rows=True, summary=True),
                                       _TAGGED_SCHEMA))
    told = first.where(F.col("_summary").isNotNull()).select("_pid", "_summary")
    starts = _settle_starts(frozen, {r["_pid"]: _Slice.load(r["_summary"])
                                     for r in told.collect()})
    cols = FOLDED_SCHEMA.fieldNames()
    refold = sorted(starts)
    kept = first.where(F.col("_summary").isNull() & ~F.col("_pid").isin(refold)).select(*cols)
    if not refold:
        return kept
    redo = frozen.where(F.col("_pid").isin(refold)).mapInPandas(
        _fold_partitions(starts, rows=True, summary=False), FOLDED_SCHEMA)
    return kept.unionByName(redo)


def _is_active():
    return F.col("user_id").isNotNull() & F.coalesce(F.col("is_active"), F.lit(False))


def inactive_outcomes(judged: DataFrame) -> DataFrame:
    """UNKNOWN_USER and DISABLED rows: they never touch account state."""
    others = judged.where(~_is_active())
    return others.select(
        "attempt_id", "user_id", "attempted_at",
        F.when(F.col("user_id").isNull(), F.lit("UNKNOWN_USER"))
        .otherwise(F.lit("DISABLED")).alias("outcome"),
        F.lit(None).cast("timestamp_ntz").alias("locked_until"))


def replay_judged(judged: DataFrame, partitions: int | None = None) -> DataFrame:
    """Apply the lockout rule to attempts that carry their checks.

    ``judged`` has ``attempt_id, user_id, attempted_at, password_ok,
    ip_ok, is_active``. Returns ``REPLAY_SCHEMA`` rows.
    """
    # The checks join large tables: keep their few columns instead of joining
    # again for the range sort's samples and for the inactive accounts.
    judged = _freeze(judged.select("attempt_id", "user_id", "attempted_at", "password_ok",
                                   "ip_ok", "is_active"))
    folded = fold_judged(judged.where(_is_active()), partitions=partitions)
    return (folded.select(*REPLAY_SCHEMA.fieldNames())
            .unionByName(inactive_outcomes(judged)))


def judge_attempts(users: DataFrame, sys_log: DataFrame, login_attempts: DataFrame,
                   verified: DataFrame | None = None) -> DataFrame:
    """Attempts with account, password, address and active-flag checks.

    ``verified`` is what :func:`login_verify_credentials` found, if it is at hand.
    """
    if verified is None:
        verified = login_verify_credentials(users, login_attempts)
    return with_known_ip(verified, sys_log)


def login_replay(users: DataFrame, sys_log: DataFrame, login_attempts: DataFrame,
                 verified: DataFrame | None = None) -> DataFrame:
    """Judge every attempt against accounts, known addresses and lockouts.

    Known addresses come from the supplied log and stay fixed for the
    whole run; the outcomes do not write back into the log. ``verified`` is
    that of :func:`judge_attempts`.
    """
    return replay_judged(judge_attempts(users, sys_log, login_attempts, verified))


def lockout_intervals(replay: DataFrame) -> DataFrame:
    """One row per lock: its start, last deadline and blocked attempts.

    A lock starts at a BAD_IP or BAD_PASSWORD row with a deadline and
    takes the LOCKED rows that follow it until the account's next other
    row. Rows that leave the account unlocked are never followed by a
    LOCKED one, so they are set aside first. A running count of the starts
    (a global scan, so an attacked account is not one task) numbers the
    locks. An account's first row is never LOCKED, so no lock mixes accounts.
    """
    from acctlens.operators.ordered import global_scan
    is_start = (F.col("outcome").isin("BAD_IP", "BAD_PASSWORD")
                & F.col("locked_until").isNotNull())
    rows = replay.where(F.col("user_id").isNotNull()
                        & (is_start | (F.col("outcome") == "LOCKED")))
    scanned = global_scan(rows, ["user_id", "attempted_at", "attempt_id"],
                          {"_lock": ("sum", is_start.cast("long"), True)})
    locks = (scanned.groupBy("_lock")
             .agg(F.max(F.when(is_start, F.col("attempt_id"))).alias("lock_attempt_id"),
                  F.min("user_id").alias("user_id"),
                  F.min(F.when(is_start, F.col("attempted_at"))).alias("locked_at"),
                  F.max_by("locked_until", order_key("attempted_at", "attempt_id"))
                  .alias("locked_until"),
                  F.count_if(F.col("outcome") == "LOCKED").alias("blocked_attempts")))
    return (locks.where(F.col("lock_attempt_id").isNotNull())
            .select("lock_attempt_id", "user_id", "locked_at", "locked_until",
                    "blocked_attempts"))


def account_status_as_of(users: DataFrame, replay: DataFrame, at: str) -> DataFrame:
    """Each account's effective active status at the moment ``at``.

    False when the account is disabled. Otherwise the account's latest
    replay row up to ``at`` that is a SUCCESS or carries a deadline
    decides: a lock makes it false until the next success, even after
    the deadline passed. An as-of lookup written as an aggregate.
    """
    cut = F.lit(at).cast("timestamp_ntz")
    deciding = replay.where((F.col("attempted_at") <= cut)
                            & F.col("user_id").isNotNull()
                            & ((F.col("outcome") == "SUCCESS")
                               | F.col("locked_until").isNotNull()))
    latest = deciding.groupBy("user_id").agg(
        F.max_by(F.col("outcome") == "SUCCESS",
                 order_key("attempted_at", "attempt_id")).alias("_last_ok"))
    acc = users.select("user_id", "is_active").distinct()
    out = acc.join(latest, "user_id", "left")
    active = (F.coalesce(F.col("is_active"), F.lit(False))
              & F.coalesce(F.col("_last_ok"), F.lit(True)))
    return out.select("user_id", active.alias("effective_active"))


def login_outcome_daily(replay: DataFrame) -> DataFrame:
    """Per day and outcome: attempts, distinct accounts and new locks."""
    lock = (F.col("outcome").isin("BAD_IP", "BAD_PASSWORD")
            & F.col("locked_until").isNotNull())
    return (replay.groupBy(F.to_date("attempted_at").alias("attempt_date"),
                           "outcome")
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.countDistinct("user_id").alias("accounts"),
                 F.count_if(lock).alias("locks")))
