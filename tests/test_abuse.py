"""Weak passwords, reset-code guessing and attacks by user type on hand-built rows.

All passwords, codes and addresses are made up for the test.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from acctlens.operators import abuse
from acctlens.plans import jobs
from tests.conftest import data_dir

T = datetime(2026, 2, 1, 9, 0)


def test_weak_passwords(spark):
    passwords = ["abcdefghijkl", "aaaaaaaaaaaaaaaa", "Short1!", "😀😁😂😃😄😅😆😇😈😉😊😋", None, ""]
    calls = spark.createDataFrame(
        [(i, "set_password" if i % 2 else "add_user", p) for i, p in enumerate(passwords)]
        + [(50, "delete_user", "x")], "call_id long, proc string, password string")
    added = spark.createDataFrame([(2, "ADDED", 7), (0, "ADDED", 8)],
                                  "call_id long, outcome string, user_id long")
    redeemed = spark.createDataFrame([(1, 5, True), (5, 6, False)],
                                     "call_id long, user_id long, applied boolean")
    got = abuse.weak_passwords(calls, added, redeemed)
    assert "password" not in got.columns
    assert {tuple(r) for r in got.collect()} == {
        (1, "set_password", 5, False, True), (2, "add_user", 7, True, True),
        (5, "set_password", None, True, True)}


def test_reset_code_abuse(spark):
    users = spark.createDataFrame(
        [(3, "a@example.org", None, None, True), (4, "b@example.org", None, None, True)],
        "user_id long, email string, pwd_hash string, salt string, is_active boolean")
    outcomes = ["BAD_TOKEN", "USED", "ACCEPTED", "WRONG_EMAIL", "OUT_OF_WINDOW", "BAD_TOKEN"]
    emails = ["A@example.org "] * 4 + ["b@example.org", "none@example.org"]
    calls = spark.createDataFrame(
        [(i, "set_password", e, T + timedelta(minutes=i)) for i, e in enumerate(emails)],
        "call_id long, proc string, email string, called_at timestamp_ntz")
    redeemed = spark.createDataFrame(list(enumerate(outcomes)), "call_id long, outcome string")
    sources = spark.createDataFrame(
        [(0, "10.1.1.1"), (0, "10.1.1.1"), (3, None), (4, "10.1.1.1"), (5, "10.1.1.1")],
        "call_id long, ip_address string")
    got = abuse.reset_code_abuse(users, calls, redeemed, sources)
    assert {tuple(r) for r in got.collect()} == {
        ("account", "3", 4, 2, 1, T, T + timedelta(minutes=3)),
        ("address", "10.1.1.1", 3, 2, 1, T, T + timedelta(minutes=5))}


def test_attacks_add_up(spark):
    root = data_dir("sf0.001")
    got = jobs.attacks_by_user_type(spark, root).toPandas()
    assert got.accounts.sum() == jobs.Tables(spark, root).users.select("user_id").distinct().count()
    assert got.locks.sum() == jobs.lockout_intervals(spark, root).count() > 0
    assert (got.attacked_accounts <= got.accounts).all() and got.wrong_passwords.sum() > 0
