"""The account call log applied in call order, on made-up accounts and passwords."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from acctlens.functions import hash_password
from acctlens.operators.calls import account_calls_apply
from acctlens.sources.schemas import SCHEMAS

T = datetime(2026, 4, 2, 8, 0)
SALT = "5F1B0D3A-1111-4222-8333-0000000000FF"


def _tables(spark, calls):
    users = spark.createDataFrame(
        [(i, f"{name}@example.org", "old secret", "A", "B", "Quay", 1, "8000", "Zug", "CH", "C",
          SALT, True) for i, name in [(5, "kim"), (6, "lou"), (7, "max")]],
        SCHEMAS["users"]).withColumn("pwd_hash", hash_password("pwd_hash", "salt"))
    base = dict.fromkeys(SCHEMAS["account_calls"].fieldNames())
    rows = [{**base, "call_id": i, "called_at": T + timedelta(minutes=i), **call}
            for i, call in enumerate(calls, 1)]
    return (users, spark.createDataFrame(rows, SCHEMAS["account_calls"]),
            spark.createDataFrame([(1, 7, 10, 1, T, True, 1)], SCHEMAS["shop_orders"]),
            spark.createDataFrame([(1, 5, "10.0.0.1", "kim@example.org", T, True)],
                                  SCHEMAS["sys_log"]))


def _sign_up(email):
    return dict(proc="add_user", email=email, password="new secret", first_name="N",
                last_name="O", street_name="Quay", street_number=2, postal_code="8001",
                city="Zug", country="CH")


def test_calls_find_only_living_accounts(spark):
    users, calls, orders, log = _tables(spark, [
        dict(proc="forgot_password", user_id=5, token="C1"),
        dict(proc="delete_user", user_id=5),
        dict(proc="set_password", email="kim@example.org", token="C1", password="x"),
        dict(proc="forgot_password", user_id=5, token="C2"),
        _sign_up("KIM@example.org"),
        dict(proc="forgot_password", email="kim@example.org", token="C3"),
        dict(proc="set_password", email="kim@example.org", token="C3", password="y"),
        dict(proc="delete_user", user_id=5),
        dict(proc="delete_user", user_id=7),
        dict(proc="delete_user", user_id=8),
        _sign_up("kim@example.org"),
        _sign_up("lou@example.org"),
    ])
    result = account_calls_apply(users, calls, orders, log)
    got = {r.call_id: (r.outcome, r.user_id) for r in result.outcomes.collect()}
    assert got == {1: ("ISSUED", 5), 2: ("DELETED", 5), 3: ("BAD_TOKEN", None),
                   4: ("NOT_FOUND", None), 5: ("ADDED", 8), 6: ("ISSUED", 8),
                   7: ("ACCEPTED", 8), 8: ("NOT_FOUND", None), 9: ("REFUSED", None),
                   10: ("DELETED", 8), 11: ("ADDED", 9), 12: ("EMAIL_TAKEN", None)}
    assert sorted(r.user_id for r in result.tables["users"].collect()) == [6, 7, 9]
    assert result.tables["sys_log"].first().user_id is None


def test_disable_between_two_resets(spark):
    users, calls, orders, log = _tables(spark, [
        dict(proc="forgot_password", user_id=6, token="D1"),
        dict(proc="set_password", email="lou@example.org", token="D1", password="first"),
        dict(proc="disable_user", user_id=6),
        dict(proc="forgot_password", user_id=6, token="D2"),
        dict(proc="set_password", email="lou@example.org", token="D2", password="second"),
        dict(proc="disable_user", user_id=99),
    ])
    result = account_calls_apply(users, calls, orders, log)
    assert [r.outcome for r in result.outcomes.orderBy("call_id").collect()] == [
        "ISSUED", "ACCEPTED", "DISABLED", "ISSUED", "ACCEPTED", "NOT_FOUND"]
    lou = result.tables["users"].where("user_id = 6")
    assert lou.first().is_active is False
    want = spark.createDataFrame([("second", SALT)], "p string, s string")
    assert lou.first().pwd_hash == want.select(hash_password("p", "s")).first()[0]


def test_equal_times_follow_call_ids(spark):
    users, calls, orders, log = _tables(spark, [
        _sign_up("new@example.org"), dict(proc="delete_user", user_id=8),
        _sign_up("new@example.org"), dict(proc="disable_user", user_id=9)])
    result = account_calls_apply(users, calls.withColumn("called_at", F.lit(T)), orders, log)
    assert [(r.outcome, r.user_id) for r in result.outcomes.orderBy("call_id").collect()] == [
        ("ADDED", 8), ("DELETED", 8), ("ADDED", 9), ("DISABLED", 9)]
    new = result.tables["users"].where("user_id = 9").withColumn(
        "right", hash_password(F.lit("new secret"), "salt") == F.col("pwd_hash"))
    assert [(r.is_active, r.right) for r in new.collect()] == [(False, True)]
