"""Stream jobs equal their batch counterparts, across batches and restarts.

The input table is cut into files by id range and delivered one file at
a time; after each file the job reports the end of input, is stopped and
started again from its checkpoint. Redelivered copies of earlier rows arrive with the last file.
The expected result applies the batch operator to the rows that are not
late by the stream's rule.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from acctlens.operators import logins, orders, replay, reports
from acctlens.plans import streams
from acctlens.plans.streams import run_stream, table_stream
from acctlens.sources.ingest import clean_sys_log
from acctlens.sources.schemas import SCHEMAS
from acctlens.sources.tables import read_raw
from acctlens.streaming import jobs as sj
from tests.compare import assert_same
from tests.conftest import data_dir

ROOT = "sf0.001"


def _chunks(pdf: pd.DataFrame, id_col: str, parts: int = 3):
    """Row positions of each delivered file: id ranges, then the copies."""
    first = pdf.drop_duplicates(id_col).sort_values(id_col)
    copies = pdf[pdf.duplicated(id_col)]
    size = -(-len(first) // parts)
    out = [first.index[i * size:(i + 1) * size] for i in range(parts)]
    out.append(copies.index)
    return out


def _deliver(spark, tmp_path, name, make_job, mode="append", transform=None,
             scale=ROOT):
    """Feed ``name`` file by file, restarting the job each time."""
    table = pq.read_table(os.path.join(data_dir(scale), f"{name}.parquet"))
    pdf = table.to_pandas()
    key = SCHEMAS[name].fieldNames()[0]
    landing, folder = tmp_path / "landing", str(tmp_path / "job")
    (landing / f"{name}.parquet").mkdir(parents=True)
    parts = _chunks(pdf, key)
    for i, part in enumerate(parts):
        pq.write_table(table.take(list(part)), landing / f"{name}.parquet" / f"part-{i:03d}.parquet")
        stream = table_stream(spark, str(landing), name)
        if transform is not None:
            stream = transform(stream)
        job = make_job(folder)
        result = run_stream(job, stream, folder, output_mode=mode)
    return pdf, result


def _frame(spark, pdf, name):
    """Spark rows of ``pdf`` with the table's declared types."""
    schema = SCHEMAS[name]
    if not len(pdf):
        return spark.createDataFrame([], schema)
    df = spark.createDataFrame(pdf[schema.fieldNames()])
    return df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])


def _non_late(pdf, id_col, time_col, delay):
    rows = pdf.drop_duplicates(id_col).sort_values(id_col)
    prev = rows[time_col].cummax().shift(1)
    late = rows[time_col] < prev - delay
    return rows[~late.fillna(False)], rows[late.fillna(False)]


def test_sys_log_ingest_stream(spark, tmp_path):
    _, got = _deliver(spark, tmp_path, "sys_log",
                      lambda f: sj.SysLogIngestStream(spark, f))
    want, _bad = clean_sys_log(read_raw(spark, data_dir(ROOT), "sys_log"))
    assert_same(got.toPandas(), want.toPandas())


def test_user_last_login_stream(spark, tmp_path):
    _, got = _deliver(spark, tmp_path, "sys_log",
                      lambda f: sj.UserLastLoginStream(spark, f), mode="update",
                      transform=sj.UserLastLoginStream.transform)
    log = read_raw(spark, data_dir(ROOT), "sys_log")
    users = log.select("user_id").where(F.col("user_id").isNotNull()).distinct() \
        .withColumn("email", F.lit(None).cast("string"))
    want = reports.user_last_logins(users, log).drop("email")
    assert_same(got.toPandas(), want.toPandas())


def test_order_revenue_stream(spark, tmp_path):
    root = data_dir(ROOT)
    shop = read_raw(spark, root, "shop_orders")
    _, got = _deliver(spark, tmp_path, "order_lines",
                      lambda f: sj.OrderRevenueStream(spark, f, shop))
    want = orders.revenue_by_day(shop, read_raw(spark, root, "order_lines"))
    assert_same(got.toPandas(), want.toPandas())


def test_login_counts_stream(spark, tmp_path):
    pdf, got = _deliver(spark, tmp_path, "sys_log",
                        lambda f: sj.LoginCountsStream(spark, f))
    ok, _late = _non_late(pdf, "sys_log_id", "attempted_at", timedelta(days=1))
    ok = ok.assign(window_start=ok.attempted_at.dt.floor("h"))
    want = ok.groupby("window_start").agg(
        attempts=("sys_log_id", "size"),
        successes=("is_authenticated", "sum"),
        failures=("is_authenticated", lambda s: (~s).sum())).reset_index()
    assert_same(got.toPandas(), want[["window_start", "attempts", "successes",
                                      "failures"]])


def test_login_sessions_stream(spark, tmp_path):
    pdf, got = _deliver(spark, tmp_path, "sys_log",
                        lambda f: sj.LoginSessionsStream(spark, f))
    ok, _late = _non_late(pdf, "sys_log_id", "attempted_at", timedelta(days=1))
    want = logins.login_sessions(_frame(spark, ok, "sys_log"))
    assert_same(got.toPandas(), want.toPandas())


def test_failed_login_alerts_stream(spark, tmp_path):
    root = data_dir(ROOT)
    users = read_raw(spark, root, "users")
    pdf, got = _deliver(spark, tmp_path, "login_attempts",
                        lambda f: sj.FailedLoginAlertsStream(spark, f, users))
    ok, _late = _non_late(pdf, "attempt_id", "attempted_at", timedelta(hours=2))
    att = _frame(spark, ok, "login_attempts")
    want = logins.login_failure_bursts(logins.login_verify_credentials(users, att))
    assert_same(got.toPandas(), want.toPandas())


def test_login_replay_stream(spark, tmp_path):
    # The larger tables hold attempts that arrive hours or days late.
    root = data_dir("sf0.01")
    users, log = read_raw(spark, root, "users"), read_raw(spark, root, "sys_log")
    pdf, got = _deliver(spark, tmp_path, "login_attempts",
                        lambda f: sj.LoginReplayStream(spark, f, users, log),
                        scale="sf0.01")
    ok, late = _non_late(pdf, "attempt_id", "attempted_at", timedelta(hours=2))
    want = replay.login_replay(users, log,
                               _frame(spark, ok, "login_attempts")).toPandas()
    late_rows = pd.DataFrame({"attempt_id": late.attempt_id, "user_id": None,
                              "attempted_at": late.attempted_at, "outcome": "LATE",
                              "locked_until": pd.NaT})
    assert len(late_rows) > 0
    if len(late_rows):
        want = pd.concat([want, late_rows[want.columns]], ignore_index=True)
    assert_same(got.toPandas(), want)


def test_lockout_status_stream(spark, tmp_path):
    root = data_dir("sf0.01")
    users, log = read_raw(spark, root, "users"), read_raw(spark, root, "sys_log")
    pdf, got = _deliver(spark, tmp_path, "login_attempts",
                        lambda f: sj.LockoutStatusStream(spark, f, users, log),
                        scale="sf0.01")
    ok, _late = _non_late(pdf, "attempt_id", "attempted_at", timedelta(hours=2))
    rows = replay.login_replay(users, log, _frame(spark, ok, "login_attempts")).toPandas()
    want = (rows.dropna(subset=["user_id"]).sort_values(["attempted_at", "attempt_id"])
            .drop_duplicates("user_id", keep="last")
            .rename(columns={"attempt_id": "last_attempt_id",
                             "attempted_at": "last_attempted_at"}))
    assert_same(got.toPandas(), want[["user_id", "locked_until", "last_attempt_id",
                                      "last_attempted_at"]])


def test_upserted_table_merges_its_parts(spark, tmp_path):
    job = sj.UserLastLoginStream(spark, str(tmp_path))
    job.table.most_parts = 3
    for batch in range(9):
        rows = spark.createDataFrame([(batch % 2, datetime(2026, 1, batch + 1), None)], job.OUT)
        job.process(rows, batch)
        job.process(rows, batch)
        assert len(job.table.tables.parts()) <= 3
    assert sorted((r.user_id, r.last_success_at.day) for r in job.result().collect()) == [
        (0, 9), (1, 8)]


@pytest.mark.parametrize("name", ["sys_log_ingest_stream", "user_last_login_stream",
                                  "order_revenue_stream", "login_counts_stream",
                                  "login_sessions_stream", "failed_login_alerts_stream",
                                  "login_replay_stream", "lockout_status_stream"])
def test_tables_stored_as_folders(spark, tmp_path, name):
    """A table may be one file or, as Spark writes it, a folder of parts."""
    root = data_dir(ROOT)
    for table in SCHEMAS:
        whole = pq.read_table(os.path.join(root, f"{table}.parquet"))
        os.makedirs(tmp_path / f"{table}.parquet")
        half = len(whole) // 2
        pq.write_table(whole.slice(0, half), tmp_path / f"{table}.parquet" / "part-0.parquet")
        pq.write_table(whole.slice(half), tmp_path / f"{table}.parquet" / "part-1.parquet")
    job = getattr(streams, name)
    assert_same(job(spark, str(tmp_path)).toPandas(), job(spark, root).toPandas())
