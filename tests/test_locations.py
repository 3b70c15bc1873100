"""Countries of addresses against a scan of all ranges, and the login decisions."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from acctlens.operators.locations import address_countries, login_location_check
from acctlens.plans import jobs
from acctlens.sources.schemas import SCHEMAS
from tests.compare import duckdb_result
from tests.conftest import data_dir

RANGES = "range_id long, first_ip long, last_ip long, country_code string"


def _text(n):
    return ".".join(str(n >> s & 255) for s in (24, 16, 8, 0))


def test_narrowest_range_wins(spark):
    rng = random.Random(5)
    top = (1 << 32) - 1
    ranges = [(0, 0, top, "XX"), (1, top, top, " se "), (2, 0, 0, None)]
    for i in range(3, 300):
        first = rng.randrange(4000)
        ranges.append((i, first, first + rng.choice([0, 1, 7, 60, 900]), rng.choice(["no", "DK"])))
    rng.shuffle(ranges)
    numbers = [*range(0, 5000, 3), top, top - 1]
    other = ["1.2.3", "1.2.3.256", "01.2.3.4", "1.2.3.4 ", "1.2.3.4\n", "::1", "", None]
    got = {r.ip_address: r.country_code for r in address_countries(
        spark.createDataFrame([(_text(n),) for n in numbers] + [(t,) for t in other],
                              "ip_address string"),
        spark.createDataFrame(ranges, RANGES)).collect()}
    assert got == {_text(n): (lambda c: c and c.strip().upper())(min(
        (last - first, i, c) for i, first, last, c in ranges if first <= n <= last)[2])
        for n in numbers}


def test_addresses_outside_all_ranges(spark):
    addresses = spark.createDataFrame([("0.0.0.9",), ("0.0.0.11",)], "ip_address string")
    ranges = spark.createDataFrame([(1, 10, 10, "SE"), (2, 12, 11, "NO")], RANGES)
    assert address_countries(addresses, ranges).count() == 0


def test_decisions(spark):
    at = datetime(2026, 5, 1)
    log = spark.createDataFrame(
        [(1, 1, "0.0.0.1", "a", at, True), (2, 2, None, "b", at, True),
         (3, 3, "0.0.0.2", "c", at, False), (4, 4, "nowhere", "d", at, True)], SCHEMAS["sys_log"])
    ranges = spark.createDataFrame([(1, 0, 9, "SE"), (2, 10, 19, None)], RANGES)
    rows = [(1, 1, "0.0.0.1", True, True), (2, 1, "0.0.0.5", True, True),
            (3, 1, "0.0.0.12", True, True), (4, 1, None, True, True),
            (5, 2, "0.0.0.1", True, True), (6, 3, "0.0.0.2", True, True),
            (7, 4, "elsewhere", True, True), (8, 4, "nowhere", True, True),
            (9, 1, "0.0.0.1", False, True), (10, 1, "0.0.0.1", True, None)]
    verified = spark.createDataFrame(rows, "attempt_id long, user_id long, ip_address string,"
                                           " password_ok boolean, is_active boolean")
    replay = spark.createDataFrame([(i, "SUCCESS") for i in range(1, 9)],
                                   "attempt_id long, outcome string")
    found = login_location_check(verified, log, ranges, replay)
    assert {r.attempt_id: (r.decision, r.country_code) for r in found.collect()} == {
        1: ("KNOWN_ADDRESS", "SE"), 2: ("KNOWN_COUNTRY", "SE"), 3: ("MFA", None),
        4: ("MFA", None), 5: ("FIRST_LOGIN", "SE"), 6: ("FIRST_LOGIN", "SE"), 7: ("MFA", None),
        8: ("KNOWN_ADDRESS", None)}
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_on_tables(spark, scale):
    root = data_dir(scale)
    got = jobs.login_location_check(spark, root).toPandas()
    assert got["attempt_id"].is_unique and set(got["decision"]) >= {"KNOWN_ADDRESS", "MFA"}
    # A known address is the lockout rule's too, so it never refuses one as unknown.
    known = got[got["decision"] == "KNOWN_ADDRESS"]
    assert set(known["outcome"]) <= {"SUCCESS", "LOCKED"}
    assert not (got[got["decision"] != "KNOWN_ADDRESS"]["outcome"] == "SUCCESS").any()
    number = " * 256 + ".join(["(" * 3 + "CAST(split_part(ip_address, '.', 1) AS BIGINT)"] + [
        f"CAST(split_part(ip_address, '.', {i}) AS BIGINT))" for i in (2, 3, 4)])
    want = duckdb_result(root, f"""
        SELECT attempt_id, first(upper(trim(country_code)) ORDER BY last_ip - first_ip, range_id)
               AS country_code
        FROM (SELECT DISTINCT attempt_id, {number} AS n
              FROM login_attempts WHERE ip_address IS NOT NULL)
        JOIN read_parquet('{root}/ip_ranges.parquet') ON n BETWEEN first_ip AND last_ip
        GROUP BY attempt_id HAVING country_code IS NOT NULL""")
    located = got.dropna(subset=["country_code"])
    want = want[want["attempt_id"].isin(got["attempt_id"])]
    assert dict(zip(located["attempt_id"], located["country_code"])) == dict(
        zip(want["attempt_id"], want["country_code"]))


def test_password_checks_and_log_are_used_once(spark):
    found = jobs.login_location_check(spark, data_dir("sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "email_key" not in plan and "is_authenticated" not in plan
    replay = jobs.login_replay(spark, data_dir("sf0.001")).select("attempt_id", "outcome")
    assert found.select("attempt_id", "outcome").exceptAll(replay).count() == 0 < found.count()
