"""Two customers over one evening on hand-built tables, and the SQL surface.

People, passwords and addresses are made up for the test. Omar forgets his
password and gets locked out; Ida renews hers by a reset code; later both ask
for their accounts to be deleted.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from acctlens.functions import hash_password
from acctlens.operators import accounts, logins, replay, reports
from acctlens.plans import catalog
from acctlens.sources.schemas import SCHEMAS
from tests.conftest import data_dir

SALT = "0A1B2C3D-0000-4000-8000-00000000ABCD"
T = datetime(2026, 3, 5, 18, 40)
PEOPLE = {40: ("ida@example.org", "Blue-Kettle"), 41: ("omar@example.org", "seven lamps"),
          42: ("wen@example.org", "quiet/harbour")}


def _users(spark):
    rows = [(i, email, password, "First", "Last", "Mill Lane", 3, "4001", "Basel",
             "Switzerland", "C", SALT, True) for i, (email, password) in PEOPLE.items()]
    return spark.createDataFrame(rows, SCHEMAS["users"]).withColumn(
        "pwd_hash", hash_password("pwd_hash", "salt"))


def _calls(spark, rows):
    base = {f: None for f in SCHEMAS["account_calls"].fieldNames()}
    return spark.createDataFrame([{**base, **r} for r in rows], SCHEMAS["account_calls"])


def _at(minutes):
    return T + timedelta(minutes=minutes)


def test_an_evening_with_two_customers(spark):
    users = _users(spark)
    home = "203.0.113.8"
    log = spark.createDataFrame(
        [(i, user, home, PEOPLE[user][0], _at(-600 + i), True) for i, user in
         enumerate([40, 41, 42], 70)], SCHEMAS["sys_log"])

    # Omar tries three wrong passwords, then remembers, and waits too short a time once.
    typed = [(0, "six lamps"), (2, "Seven Lamps"), (4, "seven lamp"), (9, "seven lamps"),
             (16, "seven lamps")]
    attempts = spark.createDataFrame(
        [(i, "Omar@example.org", password, home, _at(minute))
         for i, (minute, password) in enumerate(typed)], SCHEMAS["login_attempts"])
    judged = replay.login_replay(users, log, attempts)
    assert [r.outcome for r in judged.orderBy("attempt_id").collect()] == [
        "BAD_PASSWORD", "BAD_PASSWORD", "BAD_PASSWORD", "LOCKED", "SUCCESS"]
    assert replay.lockout_intervals(judged).first().blocked_attempts == 1

    # The log continues after its last id and knows of no failure since his success.
    appended = accounts.syslog_append(log, judged, attempts)
    assert sorted(r.sys_log_id for r in appended.outcomes.collect()) == [73, 74, 75, 76, 77]
    log = spark.createDataFrame(appended.tables["sys_log"].collect(), SCHEMAS["sys_log"])
    assert reports.login_failure_counters(log).where("email = 'omar@example.org'").count() == 0

    # Ida asks for two codes. Omar cannot use hers; each of them works once for her.
    asked = _calls(spark, [
        dict(call_id=1, proc="forgot_password", user_id=40, called_at=_at(20), token="K7"),
        dict(call_id=2, proc="forgot_password", email="IDA@example.org ", called_at=_at(21),
             token="M9")])
    codes = accounts.reset_codes_issue(users, asked).tables["reset_codes"]
    used = [(3, "omar@example.org", "k7", "mine now"), (4, "ida@example.org", "m9 ", "Red-Kettle"),
            (5, "ida@example.org", "M9", "again"), (6, "ida@example.org", "K7", "Green-Kettle")]
    redeemed = accounts.password_resets_apply(users, codes, _calls(spark, [
        dict(call_id=i, proc="set_password", email=email, token=token, password=password,
             called_at=_at(20 + i)) for i, email, token, password in used]))
    assert [r.outcome for r in redeemed.outcomes.orderBy("call_id").collect()] == [
        "WRONG_EMAIL", "ACCEPTED", "USED", "ACCEPTED"]
    users = redeemed.tables["users"]
    tries = spark.createDataFrame(
        [(i, "ida@example.org", password, home, _at(40)) for i, password in
         enumerate(["Blue-Kettle", "Red-Kettle", "Green-Kettle"])], SCHEMAS["login_attempts"])
    assert [r.password_ok for r in logins.login_verify_credentials(users, tries)
            .orderBy("attempt_id").collect()] == [False, False, True]

    # Ida has an order, so only Omar's account can go; his log rows stay, detached.
    orders = spark.createDataFrame([(900, 40, 25, 1, _at(-90), True, 1)], SCHEMAS["shop_orders"])
    left = accounts.users_delete(users, _calls(spark, [
        dict(call_id=7 + i, proc="delete_user", user_id=user, called_at=_at(60))
        for i, user in enumerate([40, 41, 99])]), orders, log)
    assert {r.user_id: r.outcome for r in left.outcomes.collect()} == {
        40: "REFUSED", 41: "DELETED", 99: "NOT_FOUND"}
    assert sorted(r.user_id for r in left.tables["users"].collect()) == [40, 42]
    detached = left.tables["sys_log"].where("user_id is null")
    assert {r.email.lower() for r in detached.collect()} == {"omar@example.org"}
    assert detached.count() == 6


def test_sql_surface(spark):
    catalog.register(spark, data_dir("sf0.001"))
    n = spark.sql("SELECT count(*) FROM login_counts").first()[0]
    assert n == spark.sql("SELECT count(DISTINCT user_id) FROM users").first()[0]
    got = spark.sql("SELECT hash_password('hello', '" + SALT.lower() + "')").first()[0]
    assert got.startswith("56A126541DCF68EA52A296A2BE1D7A89")


def test_identity_on_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMAS["users"])
    calls = _calls(spark, [dict(call_id=i, proc="add_user", called_at=T - timedelta(minutes=i))
                           for i in (5, 3, 9)])
    got = accounts.identity_assign(empty, calls, "user_id", ["called_at", "call_id"],
                                   new_col="new_user_id")
    assert {r.call_id: r.new_user_id for r in got.collect()} == {9: 1, 5: 2, 3: 3}


def test_reset_request_with_both_or_neither(spark):
    users = _users(spark)
    calls = _calls(spark, [
        dict(call_id=1, proc="forgot_password", user_id=41, email="wen@example.org",
             called_at=T, token="A"),
        dict(call_id=2, proc="forgot_password", called_at=T, token="B"),
        dict(call_id=3, proc="forgot_password", user_id=99, email="wen@example.org",
             called_at=T, token="C")])
    out = {r.call_id: (r.outcome, r.user_id)
           for r in accounts.reset_codes_issue(users, calls).outcomes.collect()}
    assert out == {1: ("ISSUED", 41), 2: ("NOT_FOUND", None), 3: ("NOT_FOUND", None)}


def test_failure_counter_past_one_byte(spark):
    # More failures than a one-byte counter holds, with a trailing-space
    # email variant and a success in the middle that resets the count.
    from acctlens.operators.reports import login_failure_counters
    rows = [(i, 1, "10.0.0.1", "a@x.com" if i % 2 else "A@X.com ",
             T + timedelta(seconds=i), i == 100) for i in range(1, 402)]
    log = spark.createDataFrame(rows, SCHEMAS["sys_log"])
    got = login_failure_counters(log).collect()
    assert [(r.email, r.failed_attempts) for r in got] == [("a@x.com", 301)]
    assert got[0].last_failed_at == T + timedelta(seconds=401)
