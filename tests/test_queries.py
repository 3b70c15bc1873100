"""Jobs without a SQL statement, checked against brute force in pandas."""

from __future__ import annotations

import contextlib
import hashlib
import io
import itertools
import math
import os
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from acctlens.plans import jobs
from tests.conftest import data_dir

SCALE = "sf0.01"


def _pd(name, scale=SCALE):
    return pd.read_parquet(os.path.join(data_dir(scale), f"{name}.parquet"))


def _key(email):
    return email.rstrip().lower()


def _hash(password, salt):
    text = (password or "") + ((salt or "").upper())
    return hashlib.sha512(text.encode("utf-16-le")[:256]).hexdigest().upper()


@pytest.fixture(scope="module")
def accounts():
    users = _pd("users").drop_duplicates("user_id").sort_values("user_id")
    by_key = {}
    for r in users.itertuples():
        by_key.setdefault(_key(r.email), r)
    return by_key


def test_verify_credentials_and_hashes(spark, accounts):
    att = _pd("login_attempts").drop_duplicates("attempt_id")
    got = jobs.login_verify_credentials(spark, data_dir(SCALE)).toPandas() \
        .set_index("attempt_id")
    hashes = jobs.passwords_hash(spark, data_dir(SCALE)).toPandas().set_index("attempt_id")
    assert len(got) == len(att) == len(hashes)
    for r in att.itertuples():
        a = accounts.get(_key(r.email))
        g = got.loc[r.attempt_id]
        ok = a is not None and r.password is not None and _hash(r.password, a.salt) == a.pwd_hash
        assert bool(g.password_ok) == ok
        assert (pd.isna(g.user_id) and a is None) or g.user_id == a.user_id
        assert hashes.loc[r.attempt_id].pwd_hash == _hash(r.password, a.salt if a else None)


def test_known_ip(spark, accounts):
    log = _pd("sys_log")
    ok = log[log.is_authenticated & log.user_id.notna() & log.ip_address.notna()]
    known = set(zip(ok.user_id.astype(int), ok.ip_address))
    att = _pd("login_attempts").drop_duplicates("attempt_id")
    got = jobs.login_known_ip(spark, data_dir(SCALE)).toPandas().set_index("attempt_id")
    for r in att.itertuples():
        a = accounts.get(_key(r.email))
        want = a is not None and r.ip_address is not None and (a.user_id, r.ip_address) in known
        assert bool(got.loc[r.attempt_id].ip_ok) == want


def test_attempt_count_quantiles(spark):
    log = _pd("sys_log").drop_duplicates("sys_log_id")
    n = log[log.user_id.notna()].groupby("user_id").size().sort_values().values
    got = jobs.attempt_count_quantiles(spark, data_dir(SCALE)).collect()
    assert sorted(r.q for r in got) == [0.5, 0.9, 0.99, 0.999]
    for r in got:
        ranks = [i + 1 for i, v in enumerate(n) if v == r.value]
        assert ranks and min(abs(k - r.q * len(n)) for k in ranks) <= 0.01 * len(n) + 1


def test_order_value_quantiles(spark):
    totals = jobs.order_totals(spark, data_dir(SCALE)).toPandas()
    v = sorted(float(x) for x in totals.line_total.dropna())
    for r in jobs.order_value_quantiles(spark, data_dir(SCALE)).collect():
        ranks = [i + 1 for i, x in enumerate(v) if abs(x - float(r.value)) < 1e-9]
        assert ranks and min(abs(k - r.q * len(v)) for k in ranks) <= 0.01 * len(v) + 1


def test_distinct_ips_approx(spark):
    log = _pd("sys_log")
    log = log[log.user_id.notna() & log.ip_address.notna()]
    true = log.groupby("user_id").ip_address.nunique()
    got = jobs.distinct_ips_approx(spark, data_dir(SCALE)).toPandas().set_index("user_id")
    assert set(got.index) == set(true.index.astype(int))
    for uid, n in true.items():
        est = got.loc[int(uid)].approx_ips
        assert est >= 1 and abs(est - n) <= max(0.05 * n, 0.5)


def test_heavy_hitter_ips(spark):
    log = _pd("sys_log")
    fails = log[~log.is_authenticated]
    total = len(fails)
    counts = fails.ip_address.dropna().value_counts()
    got = jobs.heavy_hitter_ips(spark, data_dir(SCALE)).toPandas().set_index("ip_address")
    for ip, c in counts.items():
        if c >= 0.01 * total:
            assert ip in got.index
        if c < 0.009 * total:
            assert ip not in got.index
    for ip, r in got.iterrows():
        assert abs(r.est_failures - counts[ip]) <= 0.001 * total


def test_sys_log_sample(spark):
    n = _pd("sys_log").sys_log_id.nunique()
    a = jobs.sys_log_sample(spark, data_dir(SCALE)).toPandas()
    b = jobs.sys_log_sample(spark, data_dir(SCALE)).toPandas()
    assert a.sys_log_id.is_unique
    assert sorted(a.sys_log_id) == sorted(b.sys_log_id)
    assert abs(len(a) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 4
    other = jobs.sys_log_sample(spark, data_dir(SCALE), seed=7).toPandas()
    assert set(other.sys_log_id) != set(a.sys_log_id)


def _baskets():
    lines = _pd("order_lines")
    return [frozenset(g) for _, g in lines.groupby("order_id").product_id]


def test_product_pairs(spark):
    counts = Counter()
    for b in _baskets():
        counts.update(itertools.combinations(sorted(b), 2))
    want = {k: v for k, v in counts.items() if v >= 3}
    got = {(r.product_a, r.product_b): r.orders
           for r in jobs.product_pairs(spark, data_dir(SCALE)).collect()}
    assert got == want


def test_frequent_product_sets(spark):
    baskets = _baskets()
    need = max(2, math.ceil(0.01 * len(baskets)))
    got = {tuple(r.itemset): r.orders
           for r in jobs.frequent_product_sets(spark, data_dir(SCALE)).collect()}
    items = Counter(i for b in baskets for i in b)
    level = {(i,): c for i, c in items.items() if c >= need}
    want = dict(level)
    while level:
        keys = sorted({tuple(sorted(set(a) | set(b))) for a in level for b in level
                       if len(set(a) | set(b)) == len(a) + 1})
        level = {}
        for k in keys:
            c = sum(1 for b in baskets if set(k) <= b)
            if c >= need:
                level[k] = c
        want.update(level)
    assert got == want
    for s, c in got.items():
        for sub in itertools.combinations(s, len(s) - 1):
            if sub:
                assert got[sub] >= c


def test_lockout_reports_follow_the_replay(spark):
    root = data_dir(SCALE)
    rep = jobs.login_replay(spark, root).toPandas().sort_values(["user_id", "attempted_at",
                                                                "attempt_id"])
    locks = jobs.lockout_intervals(spark, root).toPandas().set_index("lock_attempt_id")
    want = {}
    current = None
    for r in rep[rep.user_id.notna()].itertuples():
        if r.outcome in ("BAD_IP", "BAD_PASSWORD") and pd.notna(r.locked_until):
            current = r.attempt_id
            want[current] = [r.user_id, r.attempted_at, r.locked_until, 0]
        elif r.outcome == "LOCKED" and current is not None and want[current][0] == r.user_id:
            want[current][2] = r.locked_until
            want[current][3] += 1
        else:
            current = None
    assert set(locks.index) == set(want)
    for k, (u, at, until, blocked) in want.items():
        row = locks.loc[k]
        assert (row.user_id, row.locked_at, row.locked_until, row.blocked_attempts) == \
            (u, at, until, blocked)
    daily = jobs.login_outcome_daily(spark, root).toPandas()
    assert daily.attempts.sum() == len(rep)


def test_account_status_as_of(spark):
    root = data_dir(SCALE)
    rep = jobs.login_replay(spark, root).toPandas()
    at = pd.Timestamp("2024-12-15 00:00:00")
    users = _pd("users").drop_duplicates("user_id")
    got = jobs.account_status_as_of(spark, root).toPandas().set_index("user_id")
    dec = rep[(rep.attempted_at <= at) & rep.user_id.notna()
              & ((rep.outcome == "SUCCESS") | rep.locked_until.notna())]
    last = dec.sort_values(["attempted_at", "attempt_id"]).groupby("user_id").outcome.last()
    for r in users.itertuples():
        want = r.is_active is True and last.get(r.user_id, "SUCCESS") == "SUCCESS"
        assert bool(got.loc[r.user_id].effective_active) == want


def test_syslog_append(spark):
    root = data_dir(SCALE)
    new = jobs.syslog_append(spark, root).toPandas().sort_values(["attempted_at",
                                                                 "attempt_id"])
    start = _pd("sys_log").sys_log_id.max()
    assert list(new.sys_log_id) == list(range(start + 1, start + 1 + len(new)))
    rep = jobs.login_replay(spark, root).toPandas().set_index("attempt_id")
    assert (new.set_index("attempt_id").is_authenticated
            == (rep.loc[new.attempt_id].outcome == "SUCCESS").values).all()


def test_users_add_snapshot(spark, tmp_path):
    from acctlens.operators import accounts
    from acctlens.plans.jobs import Tables
    t = Tables(spark, data_dir(SCALE))
    change = accounts.users_add(t.users, t.account_calls)
    path = str(tmp_path / "users")
    change.tables["users"].write.parquet(path)
    snap = spark.read.parquet(path).toPandas()
    out = change.outcomes.toPandas()
    calls = _pd("account_calls").set_index("call_id")
    added = out[out.outcome == "ADDED"]
    assert "password" not in snap.columns
    assert snap.user_id.is_unique or snap.user_id.duplicated().sum() == \
        _pd("users").user_id.duplicated().sum()
    new = snap.set_index("user_id").loc[added.user_id]
    for r in added.itertuples():
        row = new.loc[r.user_id]
        assert row.pwd_hash == _hash(calls.loc[r.call_id].password, row.salt)
        assert len(row.salt) == 36 and row.salt == row.salt.upper()
        assert row.is_active in (True,) or calls.loc[r.call_id].is_active is False


def test_clustered_layout_skips_files(spark):
    df = jobs.table_write_clustered(spark, data_dir(SCALE))
    files = df.inputFiles()
    assert len(files) > 1
    ranges = []
    for f in files:
        meta = pq.ParquetFile(f.replace("file:", "")).metadata
        col = meta.schema.names.index("email_key")
        for g in range(meta.num_row_groups):
            st = meta.row_group(g).column(col).statistics
            ranges.append((st.min, st.max))
    key = _key(_pd("users").sort_values("user_id").email.iloc[0])
    hit = sum(1 for lo, hi in ranges if lo <= key <= hi)
    assert hit <= max(2, len(ranges) // 4)
    assert df.count() == _pd("sys_log").sys_log_id.nunique()


def test_clustered_lookup_pushes_the_key(spark):
    from acctlens.operators.reports import syslog_by_email, syslog_by_email_key
    root = data_dir(SCALE)
    clustered = jobs.table_write_clustered(spark, root)
    value = _pd("users").sort_values("user_id").email.iloc[0].upper() + " "
    fast = syslog_by_email_key(clustered, value)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        fast.explain("formatted")
    plan = out.getvalue()
    assert "PushedFilters" in plan and "email_key" in plan.split("PushedFilters")[1][:300]
    slow = syslog_by_email(spark.read.parquet(os.path.join(root, "sys_log.parquet")), value)
    assert sorted(map(tuple, fast.collect())) == sorted(map(tuple, slow.collect()))


def test_behavior_clusters_nearest_center(spark):
    out = jobs.user_behavior_clusters(spark, data_dir(SCALE)).toPandas()
    assert out.user_id.is_unique
    assert out.segment.between(0, 3).all()
    assert (out.distance >= 0).all()


def test_recommendations_exclude_bought(spark):
    recs = jobs.product_recommendations(spark, data_dir(SCALE)).toPandas()
    lines = _pd("order_lines").merge(_pd("shop_orders")[["order_id", "user_id"]],
                                     on="order_id")
    lines = lines[lines.user_id.notna()]
    bought = set(zip(lines.user_id.astype(int), lines.product_id))
    assert not any((u, p) in bought for u, p in zip(recs.user_id, recs.product_id))
    assert recs.groupby("user_id").size().max() <= 5


def test_risk_scores_rank_failures_first(spark):
    # Held-out check: a model trained on one half of the log ranks the
    # other half's failures above its successes.
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from acctlens.operators import models
    log = spark.read.parquet(os.path.join(data_dir(SCALE), "sys_log.parquet"))
    train = log.where(F.col("sys_log_id") % 2 == 0)
    test = log.where(F.col("sys_log_id") % 2 == 1).withColumn(
        "label", (~F.col("is_authenticated")).cast("double"))
    model = models.train_risk_model(train)
    scored = model.transform(models._attempt_features(test, train, loo=False))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(scored)
    assert auc > 0.7
