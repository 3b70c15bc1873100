"""Closing a batch of logins, also after stops, and first logins of new accounts."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest

from acctlens.operators import closing
from acctlens.operators.replay import account_status_as_of
from acctlens.plans import jobs
from acctlens.sources.growing import GrowingTables
from acctlens.sources.schemas import SCHEMAS
from acctlens.sources.tables import read_raw
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_dir

T = datetime(2026, 3, 1, 9, 0)


def _log(spark, root, folder):
    tables = GrowingTables(spark, folder, sys_log=f"{root}/sys_log.parquet")
    return tables.read("sys_log", SCHEMAS["sys_log"])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overview_covers_the_extended_log(spark, tmp_path, scale):
    root, folder = data_dir(scale), str(tmp_path / "books")
    got = jobs.login_log_close(spark, root, folder).toPandas()
    users = read_raw(spark, root, "users")
    log = _log(spark, root, folder)
    logins = jobs.reports.user_login_counts(users, log).join(
        jobs.reports.user_last_logins(users, log).drop("email"), "user_id").toPandas()
    assert_same(got[logins.columns], logins)
    outcomes = GrowingTables(spark, folder).read("outcomes", jobs.replay.REPLAY_SCHEMA)
    rows = outcomes.toPandas().dropna(subset=["user_id"]).sort_values(
        ["attempted_at", "attempt_id"]).groupby("user_id")["locked_until"].apply(
        lambda s: s.iloc[-1])
    last = got.set_index("user_id")["locked_until"].dropna()
    assert last.to_dict() == rows.dropna().to_dict()
    at = duckdb_result(root, "SELECT max(attempted_at) AS t, count(DISTINCT attempt_id) AS n"
                             " FROM login_attempts")
    status = account_status_as_of(users, outcomes, str(at["t"][0])).toPandas()
    assert_same(got[["user_id", "effective_active"]], status)
    assert outcomes.count() == at["n"][0] == log.count() - read_raw(spark, root, "sys_log").count()


class Stopped(Exception):
    """Stands for a job that ends midway."""


def test_rerun_after_a_stop_at_any_step(spark, tmp_path, monkeypatch):
    root = data_dir("sf0.001")
    want = jobs.login_log_close(spark, root, str(tmp_path / "whole")).toPandas()
    new_log = _log(spark, root, str(tmp_path / "whole")).count()
    write, publish = GrowingTables.write, GrowingTables.publish
    for step in range(4):
        folder, seen = str(tmp_path / f"stop-{step}"), []

        def stopping(self, *args, plain=write, seen=seen, step=step, **more):
            seen.append(1)
            if len(seen) > step:
                raise Stopped
            return plain(self, *args, **more)

        monkeypatch.setattr(GrowingTables, "write", stopping)
        monkeypatch.setattr(GrowingTables, "publish",
                            lambda self, *args, plain=publish, f=stopping, **more:
                            f(self, *args, plain=plain, **more))
        with pytest.raises(Stopped):
            jobs.login_log_close(spark, root, folder)
        monkeypatch.undo()
        assert _log(spark, root, folder).count() == read_raw(spark, root, "sys_log").count()
        for _ in range(2):
            assert_same(jobs.login_log_close(spark, root, folder).toPandas(), want)
            assert _log(spark, root, folder).count() == new_log


def test_append_writes_only_new_rows(spark, tmp_path):
    root, folder = data_dir("sf0.001"), str(tmp_path / "log")
    first = jobs.syslog_append(spark, root, folder).toPandas()
    again = jobs.syslog_append(spark, root, folder).toPandas()
    assert_same(again, first)
    old = read_raw(spark, root, "sys_log")
    assert _log(spark, root, folder).count() == old.count() + len(first)
    parts = GrowingTables(spark, folder).parts()
    assert [p[2].startswith(folder) for p in parts] == [False, True]
    assert sorted(first["sys_log_id"]) == list(range(
        old.agg({"sys_log_id": "max"}).first()[0] + 1, first["sys_log_id"].max() + 1))


def test_readers_keep_the_list_they_have(spark, tmp_path):
    tables = GrowingTables(spark, str(tmp_path))
    schema = spark.range(0).schema
    tables.publish("a", added={"x": tables.write("x", spark.range(3))})
    before = tables.read("x", schema)
    part = tables.write("x", spark.range(5))
    assert tables.read("x", schema).count() == 3
    tables.publish("b", replaced={"x": part})
    assert (before.count(), tables.read("x", schema).count()) == (3, 5)
    assert tables.read("x", schema, "a").count() == 0 and not tables.done("a")


def test_first_login_by_hand(spark):
    # Made-up people and passwords.
    people = spark.createDataFrame(
        [(1, T, "Ann@x.org ", "right", None), (2, T, "bob@x.org", "right", False),
         (3, T, "cy@x.org", "right", True), (4, T, "di@x.org", "right", True)],
        "user_id long, signed_up_at timestamp_ntz, email string, password string,"
        " is_active boolean")
    tries = [(1, "ann@x.org", "right", "9.9.9.9", -1), (2, "ann@X.org", "Right", "1.1.1.1", 3),
             (3, "ann@x.org", None, None, 4), (5, "ann@x.org  ", "right", None, 5),
             (4, "ann@x.org", "right ", "1.1.1.1", 5), (6, "ann@x.org", "wrong", "1.1.1.1", 6),
             (7, "bob@x.org", "right", "2.2.2.2", 1), (8, "bob@x.org", "wrong", "2.2.2.2", 2),
             (9, "cy@x.org", "right", "3.3.3.3", 0), (10, "eve@x.org", "right", "4.4.4.4", 1)]
    rows = [(i, e, p, a, T + timedelta(minutes=m)) for i, e, p, a, m in tries]
    attempts = spark.createDataFrame(rows + rows[:5], SCHEMAS["login_attempts"])
    got = closing.first_logins(people, attempts).drop("signed_up_at", "email").orderBy("user_id")
    assert [tuple(r) for r in got.collect()] == [
        (1, 5, T + timedelta(minutes=5), None, 3), (2, None, None, None, 1),
        (3, 9, T, "3.3.3.3", 0), (4, None, None, None, 0)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_first_logins_reach_the_log(spark, tmp_path, scale):
    root, folder = data_dir(scale), str(tmp_path / "log")
    got = jobs.first_logins(spark, root, folder).toPandas()
    calls = read_raw(spark, root, "account_calls").toPandas()
    added = jobs.users_add(spark, root).where("outcome = 'ADDED'").toPandas().merge(
        calls[["call_id", "called_at", "email", "password", "is_active"]], on="call_id")
    tries = pd.read_parquet(f"{root}/signup_logins.parquet").drop_duplicates()
    tries["key"] = tries["email"].str.rstrip().str.lower()
    tries = tries.sort_values(["attempted_at", "attempt_id"])
    want = {}
    for person in added.itertuples():
        mine = tries[(tries["key"] == person.email.rstrip().lower())
                     & (tries["attempted_at"] >= person.called_at)]
        right = mine["password"] == person.password
        ok = mine[right & (person.is_active is not False)]
        wrong = mine[~right]
        if len(ok):
            wrong = wrong.loc[[i for i in wrong.index
                               if mine.index.get_loc(i) < mine.index.get_loc(ok.index[0])]]
        want[person.user_id] = (ok["attempt_id"].iloc[0] if len(ok) else None, len(wrong))
    assert {r.user_id: (None if pd.isna(r.attempt_id) else r.attempt_id, r.wrong_passwords)
            for r in got.itertuples()} == want
    log = _log(spark, root, folder)
    new = log.join(read_raw(spark, root, "sys_log").select("sys_log_id"), "sys_log_id",
                   "left_anti").toPandas()
    assert new["is_authenticated"].all() and len(new) == got["attempt_id"].notna().sum() > 0
    jobs.first_logins(spark, root, folder)
    assert _log(spark, root, folder).count() == log.count()
