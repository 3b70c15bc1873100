"""The lockout rule on hand-built attempt histories, and the hash function."""

from __future__ import annotations

import hashlib
import random
from datetime import datetime, timedelta

import pytest

from acctlens.functions import hash_password
from acctlens.operators import replay
from acctlens.operators.logins import login_failure_bursts

T0 = datetime(2024, 12, 1, 12, 0, 0)
SALT = "0a1b2c3d-0000-4000-8000-00000000abcd"

# One active account. G: right password from a known address; P: wrong
# password; I: right password from an unknown address. Number: minute.
# Expected outcome and lock deadline (minute) after each attempt.
CASES = {
    "two strikes do not lock": ("P0 P1 G2", "BAD_PASSWORD BAD_PASSWORD SUCCESS", "- - -"),
    "lock runs from first failure": ("P0 P5 P10 G14 G15",
                                     "BAD_PASSWORD BAD_PASSWORD BAD_PASSWORD LOCKED SUCCESS",
                                     "- - 15 15 -"),
    "failure while locked restarts it": (
        "P0 P1 P2 P14 G20 G29",
        "BAD_PASSWORD BAD_PASSWORD BAD_PASSWORD LOCKED LOCKED SUCCESS", "- - 15 29 29 -"),
    "strike 15 minutes old has expired": ("P0 P5 P15", "BAD_PASSWORD BAD_PASSWORD BAD_PASSWORD",
                                          "- - -"),
    "success clears strikes": ("P0 P1 G2 P3",
                               "BAD_PASSWORD BAD_PASSWORD SUCCESS BAD_PASSWORD", "- - - -"),
    "unknown address locks at once": ("I0 G5 G15", "BAD_IP LOCKED SUCCESS", "15 15 -"),
    "unknown address after a strike": ("P0 I5 G15", "BAD_PASSWORD BAD_IP SUCCESS", "- 15 -"),
    "strikes outlive a short lock": ("P0 P10 P12 G13 P16",
                                     "BAD_PASSWORD BAD_PASSWORD BAD_PASSWORD LOCKED BAD_PASSWORD",
                                     "- - 15 15 25"),
}


def _judged(spark, history: str, user_id: int = 7, is_active=True, start_id=1):
    rows = []
    for i, token in enumerate(history.split()):
        kind, minute = token[0], int(token[1:])
        rows.append((start_id + i, user_id, T0 + timedelta(minutes=minute),
                     kind != "P", kind != "I", is_active))
    return spark.createDataFrame(
        rows, "attempt_id long, user_id long, attempted_at timestamp_ntz, "
              "password_ok boolean, ip_ok boolean, is_active boolean")


@pytest.mark.parametrize("case", sorted(CASES))
@pytest.mark.parametrize("partitions", [1, 3])
def test_lockout_cases(spark, case, partitions):
    history, outcomes, locks = CASES[case]
    got = (replay.replay_judged(_judged(spark, history), partitions=partitions)
           .orderBy("attempt_id").collect())
    assert [r.outcome for r in got] == outcomes.split()
    want = [None if x == "-" else T0 + timedelta(minutes=int(x)) for x in locks.split()]
    assert [r.locked_until for r in got] == want


def test_unknown_and_disabled_accounts(spark):
    rows = [(1, None, T0, False, False, None), (2, 5, T0, True, True, False),
            (3, 6, T0, True, True, None)]
    judged = spark.createDataFrame(
        rows, "attempt_id long, user_id long, attempted_at timestamp_ntz, "
              "password_ok boolean, ip_ok boolean, is_active boolean")
    got = {r.attempt_id: r.outcome for r in replay.replay_judged(judged).collect()}
    assert got == {1: "UNKNOWN_USER", 2: "DISABLED", 3: "DISABLED"}


def test_long_attack_split_across_partitions(spark):
    # A made-up sustained attack: a wrong password every 20 seconds for
    # many hours, with a correct login now and then. Cut into many
    # partitions, it must fold exactly like one sequential pass.
    tokens = []
    for i in range(3000):
        tokens.append(("G" if i % 97 == 0 else ("I" if i % 89 == 0 else "P"), i))
    rows = [(i + 1, 9, T0 + timedelta(seconds=20 * m), k != "P", k != "I", True)
            for i, (k, m) in enumerate(tokens)]
    judged = spark.createDataFrame(
        rows, "attempt_id long, user_id long, attempted_at timestamp_ntz, "
              "password_ok boolean, ip_ok boolean, is_active boolean")
    got = replay.replay_judged(judged, partitions=16).orderBy("attempt_id").collect()
    state = replay.EMPTY_STATE
    for r, (k, m) in zip(got, tokens):
        t = int((T0 + timedelta(seconds=20 * m) - datetime(1970, 1, 1)).total_seconds()
                * 1_000_000)
        outcome, state = replay.step(state, t, k != "P", k != "I")
        assert r.outcome == outcome


def test_account_that_stays_locked_over_many_partitions(spark):
    # A made-up history: locked once, then two wrong passwords and a right one,
    # a minute apart each. The lock never ends, but no slice of it starts one.
    history = ["I", *(["P", "P", "G"] * 120)]
    judged = _judged(spark, " ".join(f"{kind}{i}" for i, kind in enumerate(history)))
    got = replay.replay_judged(judged, partitions=90).orderBy("attempt_id").collect()
    state = replay.EMPTY_STATE
    for r, kind in zip(got, history, strict=True):
        t = int((r.attempted_at - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        outcome, state = replay.step(state, t, kind != "P", kind != "I")
        assert r.outcome == outcome
    assert {r.outcome for r in got[1:]} == {"LOCKED"}


@pytest.mark.parametrize("seed", range(3))
def test_random_histories_in_small_slices(spark, seed):
    rng = random.Random(seed)
    minutes = sorted(rng.randrange(900) for _ in range(250))
    history = [rng.choices("PGI", [5, 3, 1])[0] for _ in minutes]
    judged = _judged(spark, " ".join(f"{k}{m}" for k, m in zip(history, minutes)))
    got = replay.replay_judged(judged, partitions=60).orderBy("attempt_id").collect()
    state = replay.EMPTY_STATE
    for r, kind in zip(got, history, strict=True):
        t = int((r.attempted_at - datetime(1970, 1, 1)).total_seconds() * 1_000_000)
        outcome, state = replay.step(state, t, kind != "P", kind != "I")
        assert r.outcome == outcome


def _reference_hash(password, salt):
    text = (password or "") + ((salt or "").upper())
    return hashlib.sha512(text.encode("utf-16-le")[:256]).hexdigest().upper()


@pytest.mark.parametrize("password,salt,prefix", [
    ("testpassword", SALT, "EF8E6C7114CD9C3C39688A5D8D38C8F9"),
    ("hello", SALT, "56A126541DCF68EA52A296A2BE1D7A89"),
    ("pässwörd", SALT, "AC93586A511DA640B9DBA8AB0E1472FE"),
    ("", SALT, "1BDD49FF6BCBD9980A226461CE00457A"),
    (None, SALT, "1BDD49FF6BCBD9980A226461CE00457A"),
    ("hello", None, "5165D592A6AFE59F80D07436E35BD513"),
    ("x" * 92, SALT, "4592008E3E9B55599373238B34453F93"),
    ("x" * 93, SALT, "2EA97AA8E11A25ACF6E58FEF7CF4DFD6"),
    ("x" * 128, SALT, "5492169E92FAA2F2223B035CB4F26620"),
    ("x" * 200, "anything", "5492169E92FAA2F2223B035CB4F26620"),
])
def test_hash_vectors(spark, password, salt, prefix):
    df = spark.createDataFrame([(password, salt)], "password string, salt string")
    got = df.select(hash_password("password", "salt").alias("h")).first().h
    assert got.startswith(prefix)
    assert got == _reference_hash(password, salt)
    assert len(got) == 128


def test_hash_matches_stored_hashes(spark):
    # Non-BMP text is cut by UTF-16 code units, like the stored column.
    df = spark.createDataFrame([("😀" * 70, SALT)], "password string, salt string")
    got = df.select(hash_password("password", "salt").alias("h")).first().h
    assert got == _reference_hash("😀" * 70, SALT)


def test_failure_bursts_brute_force(spark):
    # Strikes of two accounts, with same-instant ties and a strike exactly
    # 15 minutes before another (outside its window).
    minutes = {1: [0, 0, 1, 5, 15, 15, 16, 40, 41, 41.5], 2: [0, 14.99, 15, 29]}
    rows, aid = [], 0
    for user, ms in minutes.items():
        for m in ms:
            aid += 1
            rows.append((aid, user, T0 + timedelta(minutes=m), False))
    rows.append((aid + 1, 1, T0 + timedelta(minutes=2), True))
    df = spark.createDataFrame(
        rows, "attempt_id long, user_id long, attempted_at timestamp_ntz, password_ok boolean")
    got = {r.attempt_id: r.failures_in_window
           for r in login_failure_bursts(df).collect()}
    want = {}
    strikes = [r for r in rows if not r[3]]
    for a, u, t, _ok in strikes:
        n = sum(1 for b, v, s, _o in strikes
                if v == u and t - timedelta(minutes=15) < s <= t)
        if n >= 3:
            want[a] = n
    assert got == want
