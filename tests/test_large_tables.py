"""Jobs that must read their large tables without shuffling or re-reading them."""

import itertools
import random
from datetime import datetime, timedelta

import pytest

from acctlens.operators import accounts, keys, logins, models, ordered, pseudonyms, quality, replay
from acctlens.sources.schemas import SCHEMAS

NOON = datetime(2024, 1, 1, 12)


def _log(spark, rows):
    """Log rows made up from (id, account, address, email, success)."""
    return spark.createDataFrame([(*row[:4], NOON, row[4]) for row in rows], SCHEMAS["sys_log"])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_risk_training_repeats_no_shuffle(spark, monkeypatch):
    seen, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, df: seen.append(df) or fit(self, df))
    rows = [(i, i % 3 or None, f"10.0.0.{i % 4}", f"u{i % 3}@x.org", i % 4 > 1) for i in range(40)]
    model = models.train_risk_model(_log(spark, rows + rows[:5]))
    assert "Exchange" not in _plan(seen[0])
    new = spark.createDataFrame([(1, "10.0.0.2", "U1@x.org "), (None, None, "new@x.org")],
                                "user_id long, ip_address string, email string")
    found = {r.email: r for r in model.transform(models._attempt_features(
        new, _log(spark, rows + rows[:5]), loo=False)).collect()}
    known, unknown = found["U1@x.org "], found["new@x.org"]
    assert known.known_address == 1 and known.ip_fail_rate == pytest.approx(0.5 / 11)
    failed = sum(not r[4] for r in rows if r[3] == "u1@x.org")
    of_email = sum(r[3] == "u1@x.org" for r in rows)
    assert known.email_fail_rate == pytest.approx((failed + 0.5) / (of_email + 1))
    assert (unknown.known_address, unknown.no_address, unknown.ip_fail_rate) == (0, 1, 0.5)


@pytest.mark.parametrize("few", [keys.BROADCAST_KEYS, 0])
def test_audit_of_broken_rows(spark, monkeypatch, few):
    monkeypatch.setattr(keys, "BROADCAST_KEYS", few)
    orders = [(1, 7), (1, 7), (1, 8), (2, 9), (None, 7), (None, 7), (3, None), (4, 8)]
    tables = {"shop_orders": spark.createDataFrame(orders, "order_id long, user_id long"),
              "users": spark.createDataFrame([(7, "a"), (8, "b")], "user_id long, email string")}
    duplicates = keys.keep(quality.key_duplicates(tables), "duplicates")
    orphans = keys.keep(quality.fk_orphans(tables), "orphans")
    bad = quality.quarantine_rows(tables, "shop_orders", duplicates, orphans)
    if few:
        assert "hashpartitioning" not in _plan(bad)
    assert sorted((r[0] or 0, r[1], tuple(r[2])) for r in bad.collect()) == [
        (0, 7, ("NULL_KEY",)), (0, 7, ("NULL_KEY",)), (1, 7, ("REPEATED_KEY",)),
        (1, 7, ("REPEATED_KEY",)), (1, 8, ("REPEATED_KEY",)), (2, 9, ("ORPHAN",))]
    report = {r[0]: tuple(r[1:]) for r in quality.table_report(tables).collect()}
    assert report == {"shop_orders": (8, 2, 1, 2, 1), "users": (2, 0, 0, 0, 0)}


def test_deleting_accounts_does_not_sort_the_log(spark):
    users = spark.createDataFrame([(1,), (2,)], "user_id long")
    calls = spark.createDataFrame([("delete_user", 1), ("delete_user", 2), ("delete_user", 3)],
                                  "proc string, user_id long")
    orders = spark.createDataFrame([(2,)], "user_id long")
    log = _log(spark, [(i, user, None, "a", True) for i, user in enumerate((1, 2, None, 1))])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        change = accounts.users_delete(users, calls, orders, log)
        assert "SortMergeJoin" not in _plan(change.tables["sys_log"])
        assert [r.user_id for r in change.tables["sys_log"].orderBy("sys_log_id").collect()] == [
            None, 2, None, None]
        assert [r.user_id for r in change.tables["users"].collect()] == [2]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_exported_log_keeps_rows_of_an_email_together(spark):
    log = _log(spark, [(i, None, None, f"u{i % 20}@x.org", True) for i in range(400)])
    users = spark.createDataFrame([], SCHEMAS["users"])
    out = pseudonyms.export_tables(users, log.union(log), spark.createDataFrame(
        [], SCHEMAS["shop_orders"]), pseudonyms.Pseudonyms(spark, "made up"))["sys_log"]
    emails = [r.email_key for r in out.collect()]
    assert len(emails) == 400 and len(list(itertools.groupby(emails))) == 20


def test_attempts_are_checked_once(spark):
    # Accounts and attempts are made up.
    users = spark.createDataFrame(
        [(1, "a@x.org", "-", "s", True), (2, "b@x.org", "-", "s", False),
         (3, "c@x.org", "-", "s", None)],
        "user_id long, email string, pwd_hash string, salt string, is_active boolean")
    rows = [(1, "A@x.org ", "guess"), (1, "A@x.org ", "guess"), (2, "b@x.org", None),
            (3, "none@x.org", "guess"), (4, "c@x.org", "guess"), (5, "a@x.org", None),
            (5, "a@x.org", "other")]
    attempts = spark.createDataFrame(
        rows, "attempt_id long, email string, password string").selectExpr(
        "*", "CAST(NULL AS STRING) ip_address", "TIMESTAMP_NTZ'2024-01-01 12:00:00' attempted_at")
    judged = replay.login_replay(users, _log(spark, [(1, 1, "10.0.0.1", "a@x.org", True)]), attempts)
    assert "Exchange" not in _plan(judged)
    assert sorted((r.attempt_id, r.user_id, r.outcome) for r in judged.collect()) == [
        (1, 1, "BAD_IP"), (2, 2, "DISABLED"), (3, None, "UNKNOWN_USER"), (4, 3, "DISABLED"),
        (5, 1, "LOCKED"), (5, 1, "LOCKED")]


def test_only_locks_are_put_in_order(spark, monkeypatch):
    seen, scan = [], ordered.global_scan
    monkeypatch.setattr(ordered, "global_scan", lambda df, *args: seen.append(df) or scan(df, *args))
    late = NOON + timedelta(minutes=15)
    rows = [(1, 7, NOON, "SUCCESS", None), (2, 7, NOON, "BAD_PASSWORD", None),
            (3, 7, NOON, "BAD_IP", late), (4, 7, NOON, "LOCKED", late),
            (5, 7, late, "SUCCESS", None), (6, 7, late, "BAD_PASSWORD", late),
            (7, 8, NOON, "BAD_IP", late), (8, 8, NOON, "LOCKED", late),
            (9, None, NOON, "UNKNOWN_USER", None), (10, 9, NOON, "DISABLED", None)]
    locks = replay.lockout_intervals(spark.createDataFrame(rows, replay.REPLAY_SCHEMA))
    assert sorted(map(tuple, locks.collect())) == [
        (3, 7, NOON, late, 1), (6, 7, late, late, 0), (7, 8, NOON, late, 1)]
    assert seen[0].count() == 5


def _sessions(rows):
    """Sessions of log rows, found one row after the other."""
    found = {}
    for row in sorted({r for r in rows if r[1] is not None and r[4] is not None},
                      key=lambda r: (r[1], r[4], r[0])):
        of_account = found.setdefault(row[1], [])
        if not of_account or row[4] - of_account[-1][-1][4] > timedelta(minutes=30):
            of_account.append([])
        of_account[-1].append(row)
    return [session for of_account in found.values() for session in of_account]


def test_sessions_shuffle_the_log_once(spark):
    # A made-up log: sessions that last for days, copies, rows without account, address or time.
    dice, rows = random.Random(5), []
    for user in (1, 2, 3, None):
        at = NOON
        for _ in range(250):
            at += timedelta(minutes=dice.choice([0, 5, 20, 29, 30, 30] * 15 + [31]
                                                + [400] * 15 * (user == 3)))
            rows.append((len(rows), user, dice.choice([None, "10.0.0.1", "10.0.0.1", "10.0.0.2"]),
                         "u@x.org", at, dice.choice([True, False, False, None])))
    rows += rows[::3] + [(5000, 1, "10.0.0.1", "u@x.org", None, True)]
    log = spark.createDataFrame(rows, SCHEMAS["sys_log"])
    changes, sessions = {}, {}
    for session in _sessions(rows):
        key = session[0][1], session[0][4]
        sessions[key] = (session[-1][4], len(session))
        located = [r for r in session if r[2]]
        moves = [(a, b) for a, b in itertools.pairwise(located) if a[2] != b[2]]
        if moves:
            (a, b), since = moves[0], session.index(moves[0][1])
            changes[key] = (session[-1][4], len(moves), b[4], a[2], b[2],
                            any(r[5] for r in session[since:]))
    assert any(end.date() - start.date() > timedelta(days=1)
               for (_, start), (end, *_) in changes.items())
    found = logins.session_address_changes(log)
    assert {tuple(r[:2]): tuple(r[2:]) for r in found.collect()} == changes
    assert {tuple(r[:2]): tuple(r[2:4]) for r in logins.login_sessions(log).collect()} == sessions
    plan = logins.session_address_changes(log)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Scan ExistingRDD") == 2  # both by account and day, so shuffled once
    assert "hashpartitioning(sys_log_id" not in _plan(logins.session_address_changes(log))
