"""Account history against a version that applies calls one at a time."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest
from acctlens.plans import jobs
from acctlens.sources.tables import read_raw
from tests.conftest import data_dir

T = datetime(2026, 1, 1)
REQUIRED = ["email", "password", "first_name", "last_name", "street_name", "street_number",
            "postal_code", "city", "country"]
LIMITS = {"email": 255, "first_name": 255, "last_name": 255, "street_name": 255, "city": 255,
          "postal_code": 30, "country": 60}


def _key(text):
    return None if text is None else text.rstrip().lower()


def _valid(call):
    kind = (call["user_type"] or "").strip(" ").upper() or "C"
    return (all(call[c] is not None for c in REQUIRED) and kind in "AC"
            and all(len(call[c].encode("utf-16-le")) <= 2 * n for c, n in LIMITS.items())
            and -32768 <= call["street_number"] <= 32767)


def _one_by_one(users, calls, buyers):
    people = {u["user_id"]: {**u, "password": None} for u in users}
    versions = {i: [[u["email"], u["is_active"], None, None, None, None]]
                for i, u in people.items()}
    codes, greatest = [], max(people, default=0)

    def owner(email):
        return min((i for i, p in people.items() if _key(p["email"]) == _key(email)),
                   default=None) if email is not None else None

    def change(i, call):
        versions[i][-1][5] = call["called_at"]
        versions[i].append([people[i]["email"], people[i]["is_active"], people[i]["password"],
                            call["call_id"], call["called_at"], None])

    for call in sorted(calls, key=lambda c: (c["called_at"], c["call_id"])):
        proc, i = call["proc"], call["user_id"]
        if proc == "add_user" and _valid(call) and owner(call["email"]) is None:
            greatest += 1
            people[greatest] = {"email": call["email"], "password": call["call_id"],
                                "is_active": call["is_active"] is not False}
            versions[greatest] = [[]]
            versions[greatest][-1] = [None] * 6
            change(greatest, call)
            del versions[greatest][0]
        elif proc == "disable_user" and i in people and people[i]["is_active"] is not False:
            people[i]["is_active"] = False
            change(i, call)
        elif proc == "delete_user" and i in people and i not in buyers:
            versions[i][-1][5] = call["called_at"]
            del people[i]
            codes = [c for c in codes if c["owner"] != i]
        elif proc == "forgot_password":
            i = (i if i in people else None) if i is not None else owner(call["email"])
            if i is not None:
                codes.append({"owner": i, "code": _key(call["token"]), "at": call["called_at"]})
        elif proc == "set_password" and call["token"] is not None:
            code = next((c for c in codes if c["code"] == _key(call["token"])), None)
            if (code and _key(people[code["owner"]]["email"]) == _key(call["email"])
                    and call["called_at"] <= code["at"] + timedelta(hours=24)
                    and "used" not in code):
                code["used"] = True
                people[code["owner"]]["password"] = call["call_id"]
                change(code["owner"], call)
    return sorted((i, n, *v) for i, vs in versions.items() for n, v in enumerate(vs, 1))


def _rows(df):
    def plain(value):
        return None if value is None or value is pd.NaT else value
    return sorted(tuple(plain(v) for v in row) for row in df.select(
        "user_id", "version", "email", "is_active", "password_call_id", "call_id", "valid_from",
        "valid_to").collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_on_tables(spark, scale):
    root = data_dir(scale)
    users, calls, orders = (read_raw(spark, root, name) for name in
                            ("users", "account_calls", "shop_orders"))
    want = _one_by_one([r.asDict() for r in users.select("user_id", "email", "is_active")
                        .distinct().collect()], [r.asDict() for r in calls.collect()],
                       {r[0] for r in orders.select("user_id").distinct().collect()})
    assert _rows(jobs.account_history(spark, root)) == want
