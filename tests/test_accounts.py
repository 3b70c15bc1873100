"""Small hand-worked cases of account changes, on made-up people and codes."""

from __future__ import annotations

from datetime import datetime, timedelta

from acctlens.operators import accounts, sketches
from acctlens.sources.schemas import SCHEMAS

T = datetime(2026, 2, 1)


def test_reset_without_an_email_is_the_wrong_email(spark):
    blank = dict.fromkeys(SCHEMAS["users"].fieldNames())
    users = spark.createDataFrame([blank | {"user_id": 1, "email": "a@x"}], SCHEMAS["users"])
    base = dict.fromkeys(SCHEMAS["account_calls"].fieldNames())
    rows = [{"proc": "forgot_password", "email": "a@x", "token": "K"}] + [
        {"proc": "set_password", "email": email, "token": "k", "password": "p"}
        for email in (None, "b@x", "A@X ")]
    calls = spark.createDataFrame(
        [base | row | {"call_id": i, "called_at": T + timedelta(hours=i)}
         for i, row in enumerate(rows)], SCHEMAS["account_calls"])
    codes = accounts.reset_codes_issue(users, calls).tables["reset_codes"]
    got = accounts.password_resets_apply(users, codes, calls).outcomes
    assert {r.call_id: r.outcome for r in got.collect()} == {
        1: "WRONG_EMAIL", 2: "WRONG_EMAIL", 3: "ACCEPTED"}


def test_logins_delivered_again_count_once(spark):
    rows = [(i, 1, "9.9.9.9" if i < 2 else f"1.1.1.{i}", "a@x", T, False) for i in range(100)]
    log = spark.createDataFrame(rows + rows[:1] * 50 + rows[2:3] * 50, SCHEMAS["sys_log"])
    got = sketches.heavy_hitter_ips(log, share=0.02)
    assert [(r.ip_address, r.est_failures) for r in got.collect()] == [("9.9.9.9", 2)]
