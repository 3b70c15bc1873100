"""Recovery after locks, redeemed codes, archiving, pseudonyms and forecasts."""

from __future__ import annotations

import hashlib
import hmac
from datetime import date, datetime, timedelta

import pandas as pd

from acctlens.operators import forecast, logins, recovery, reports
from acctlens.operators.pseudonyms import Pseudonyms, export_tables
from acctlens.plans import jobs
from acctlens.sources.growing import GrowingTables
from acctlens.sources.schemas import SCHEMAS
from tests.conftest import data_dir

DAY = datetime(2024, 12, 1)


def at(minutes: float) -> datetime:
    return DAY + timedelta(minutes=minutes)


def test_next_step_after_each_lock(spark):
    locks = spark.createDataFrame(
        [(1, 7, at(0), at(15)), (5, 7, at(15), at(30)), (6, 7, at(60), at(75)),
         (20, 8, at(0), at(15)), (30, 9, at(0), at(15)), (40, 10, at(0), at(15))],
        "lock_attempt_id long, user_id long, locked_at timestamp_ntz, locked_until timestamp_ntz")
    replay = spark.createDataFrame(
        [(1, 7, at(0), "BAD_IP"), (5, 7, at(15), "BAD_IP"), (6, 7, at(60), "BAD_IP"),
         (7, 7, at(75), "SUCCESS"), (20, 8, at(0), "BAD_IP"), (21, 8, at(14), "LOCKED"),
         (30, 9, at(0), "BAD_IP"), (31, 9, at(90), "SUCCESS"), (40, 10, at(0), "BAD_IP"),
         (41, 10, at(16), "DISABLED"), (3, 11, at(1), "SUCCESS"), (4, None, at(1), "UNKNOWN_USER")],
        "attempt_id long, user_id long, attempted_at timestamp_ntz, outcome string")
    resets = spark.createDataFrame(
        [(1, 7, at(15), "ACCEPTED"), (2, 7, at(40), "ACCEPTED"), (3, 7, at(75), "ACCEPTED"),
         (4, 9, at(80), "ACCEPTED"), (5, 8, at(14), "ACCEPTED"), (6, None, at(20), "BAD_TOKEN")],
        "call_id long, user_id long, called_at timestamp_ntz, outcome string")
    got = {r[0]: (r["next_step"], r["recovered_at"])
           for r in recovery.lock_recovery(locks, replay, resets).collect()}
    assert got == {1: ("FAILED", None), 5: ("RESET", at(40)), 6: ("LOGIN", at(75)),
                   20: ("AWAY", None), 30: ("RESET", at(80)), 40: ("FAILED", None)}


def test_every_lock_has_one_next_step(spark):
    root = data_dir("sf0.01")
    got = jobs.lock_recovery(spark, root).toPandas()
    locks = jobs.lockout_intervals(spark, root).toPandas().sort_values(["user_id", "locked_at"])
    replay = jobs.login_replay(spark, root).toPandas()
    locks["next_at"] = locks.groupby("user_id").locked_at.shift(-1)
    locks["next_id"] = locks.groupby("user_id").lock_attempt_id.shift(-1)
    steps = got.set_index("lock_attempt_id")
    assert len(steps) == len(locks) and steps.index.is_unique
    logged_in = replay[replay.outcome == "SUCCESS"]
    of = {user: rows for user, rows in logged_in.groupby("user_id")}
    for lock in locks.itertuples():
        rows = of.get(lock.user_id, logged_in[:0])
        after = (rows.attempted_at > lock.locked_at) | (
            (rows.attempted_at == lock.locked_at) & (rows.attempt_id > lock.lock_attempt_id))
        if not pd.isna(lock.next_at):
            after &= (rows.attempted_at < lock.next_at) | (
                (rows.attempted_at == lock.next_at) & (rows.attempt_id < lock.next_id))
        first, step = rows[after].attempted_at.min(), steps.loc[lock.lock_attempt_id]
        if step.next_step == "LOGIN":
            assert step.recovered_at == first
        else:
            assert pd.isna(first) or step.recovered_at < first
    assert {"LOGIN", "RESET"} <= set(got.next_step)


def test_latency_of_redeemed_codes(spark):
    users = spark.createDataFrame([(1, " c"), (2, ""), (3, "A"), (3, "A"), (4, "X")],
                                  "user_id long, user_type string")
    taken = [(1, 1.0), (1, 1.25), (2, 1.5), (2, 9.0), (1, None), (3, 0.0), (4, None)]
    codes = spark.createDataFrame([(i, DAY) for i in range(len(taken))],
                                  "call_id long, valid_from timestamp_ntz")
    status = spark.createDataFrame(
        [(i, user, None if s is None else DAY + timedelta(seconds=s))
         for i, (user, s) in enumerate(taken)],
        "call_id long, user_id long, used_at timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in recovery.reset_code_latency(users, codes, status).collect()}
    assert got == {"C": (5, 4, 1.0, 1.25, 9.0, 9.0), "A": (1, 1, 0.0, 0.0, 0.0, 0.0),
                   "X": (1, 0, None, None, None, None)}


def test_archive_in_steps_equals_one_step(spark, tmp_path):
    root = data_dir("sf0.001")
    steps, once = str(tmp_path / "steps"), str(tmp_path / "once")
    jobs.sys_log_archive(spark, root, steps, "2024-05-01 00:00:00")
    log = jobs.Tables(spark, root).sys_log
    # Rows from before the first date are delivered again, and one comes late.
    late = spark.createDataFrame([(10 ** 9, 1, None, "a@b.c", datetime(2024, 2, 1), True)],
                                 SCHEMAS["sys_log"])
    books = GrowingTables(spark, steps)
    again = log.where("attempted_at < '2024-04-01'").unionByName(late)
    books.publish("again", added={"sys_log": books.write("sys_log", again)})
    in_steps = jobs.sys_log_archive(spark, root, steps, "2024-09-01 00:00:00")
    first = GrowingTables(spark, once, sys_log=f"{root}/sys_log.parquet")
    first.publish("late", added={"sys_log": first.write("sys_log", late)})
    at_once = jobs.sys_log_archive(spark, root, once)
    rerun = jobs.sys_log_archive(spark, root, once)
    assert sorted(map(str, in_steps.collect())) == sorted(map(str, at_once.collect()))
    assert sorted(map(str, rerun.collect())) == sorted(map(str, at_once.collect()))
    kept = {}
    for folder in (steps, once):
        tables = GrowingTables(spark, folder)
        kept[folder] = [sorted(r[0] for r in tables.read(name, schema, partitioned=name == "archive")
                               .select("sys_log_id").collect())
                        for name, schema in (("archive", jobs.ARCHIVED),
                                             ("sys_log", SCHEMAS["sys_log"]))]
    assert kept[steps] == kept[once]
    ids = sorted(r[0] for r in log.unionByName(late).select("sys_log_id").distinct().collect())
    assert sorted(sum(kept[once], [])) == ids


def test_reports_from_summary_and_remaining_log(spark, tmp_path):
    root, folder = data_dir("sf0.001"), str(tmp_path / "log")
    summary = jobs.sys_log_archive(spark, root, folder)
    left = GrowingTables(spark, folder).read("sys_log", SCHEMAS["sys_log"])
    t = jobs.Tables(spark, root)
    known = summary.where("successes > 0 and user_id is not null and ip_address is not null")
    assert (set(known.select("user_id", "ip_address").union(logins.known_addresses(left)).collect())
            == set(logins.known_addresses(t.sys_log).collect()))
    moved = summary.toPandas().groupby("user_id")[["successes", "failures"]].sum()
    counts = reports.user_login_counts(t.users, left).toPandas().set_index("user_id")
    want = reports.user_login_counts(t.users, t.sys_log).toPandas().set_index("user_id")
    total = counts[["successes", "failures"]].add(moved.reindex(counts.index, fill_value=0))
    assert total.astype(int).sort_index().equals(
        want[["successes", "failures"]].astype(int).sort_index())


def test_pseudonyms(spark):
    names = Pseudonyms(spark, "one")
    rows = spark.createDataFrame([("Ann@x.org ",), ("ann@X.org",), (" ann@x.org",), (None,)],
                                 "email string").select(names.email())
    got = [row[0] for row in rows.collect()]
    key = hashlib.sha256(b"one").digest()
    want = hmac.new(key, b"email:ann@x.org", "sha256").hexdigest()
    assert got[0] == got[1] == want and got[2] not in (want, None) and got[3] is None
    plan = rows._jdf.queryExecution().toString()
    for pad in (0x36, 0x5C):
        assert bytes(b ^ pad for b in key).hex() not in plan.lower()


def test_exported_tables_join(spark):
    t = jobs.Tables(spark, data_dir("sf0.001"))
    out = export_tables(t.users, t.sys_log, t.shop_orders, Pseudonyms(spark, "two"))
    assert out["users"].columns == ["user_key", "email_key", "country", "user_type", "is_active"]
    assert "user_id" not in out["shop_orders"].columns
    for name, child in (("sys_log", t.sys_log), ("shop_orders", t.shop_orders)):
        want = child.distinct().join(t.users.select("user_id").distinct(), "user_id").count()
        assert out[name].join(out["users"].select("user_key"), "user_key").count() == want


def test_forecast_of_steady_and_new_products(spark):
    months = [datetime(2023, 7 + m, 5) if m < 6 else datetime(2024, m - 5, 5) for m in range(12)]
    orders = spark.createDataFrame(list(enumerate(months)), "order_id long, order_date timestamp_ntz")
    lines = [(m, m, 1, 10) for m in range(12)] + [(100, 11, 2, 6), (101, 99, 3, 5)]
    lines = spark.createDataFrame(lines + lines[:3],
                                  "order_line_id long, order_id long, product_id long, quantity int")
    got = {(r[0], r[1]): (round(r[2], 6), r[3])
           for r in forecast.demand_forecast(orders, lines).collect()}
    steady = {(1, date(2024, m, 1)): (10.0, 10 if m < 7 else None) for m in range(4, 10)}
    assert {key: value for key, value in got.items() if key[0] == 1} == steady
    assert [got[2, date(2024, m, 1)] for m in (4, 5, 6)] == [(0, 0), (0, 0), (0, 6)]
    assert 0 < got[2, date(2024, 7, 1)][0] <= 6 and len(got) == 12
    assert forecast.demand_forecast(orders, lines.limit(0)).count() == 0


def test_forecast_beats_repeating_the_last_month(spark):
    for scale in ("sf0.001", "sf0.01"):
        t = jobs.Tables(spark, data_dir(scale))
        got = jobs.demand_forecast(spark, data_dir(scale)).where("actual_units is not null")
        got = got.toPandas()
        before = pd.Timestamp(min(got.month)) - pd.DateOffset(months=1)
        units = (t.order_lines.distinct().join(t.shop_orders, "order_id")
                 .where(f"trunc(order_date, 'month') = date'{before.date()}'")
                 .groupBy("product_id").sum("quantity").toPandas().set_index("product_id"))
        repeated = got.product_id.map(units["sum(quantity)"]).fillna(0)
        assert ((got.forecast_units - got.actual_units).abs().sum()
                < (repeated - got.actual_units).abs().sum())
