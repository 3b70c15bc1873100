"""Stream jobs over a folder of shop tables.

Each job reads one table as a file stream (``readStream`` with the
declared schema), runs its micro-batches until the input is used up,
emits what is still open at the end of input, and returns its output
table read back. The job's checkpoint and tables live in a fresh folder
below ``spark.checkpoint.dir``; calling :func:`run_stream` again with the
same folder resumes from the checkpoint, also after an end of input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctlens.session import work_dir
from acctlens.sources.schemas import SCHEMAS
from acctlens.sources.tables import read_raw
from acctlens.streaming import jobs as sj
from acctlens.streaming.batches import run_available


def table_stream(spark: SparkSession, root: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``<root>/<name>.parquet``: one file or a folder of parts."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Written as a pattern, because a stream takes a single file only from a pattern.
    return reader.parquet(f"{root}/{name}[.]parquet")


def run_stream(job, stream: DataFrame, folder: str, finish: bool = True,
               output_mode: str = "append") -> DataFrame:
    """Run ``job`` over everything available in ``stream``; return its table."""
    run_available(stream, job.process, f"{folder}/_checkpoint", output_mode)
    if finish:
        job.finish()
    return job.result()


def sys_log_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "sys_log_ingest_stream")
    job = sj.SysLogIngestStream(spark, folder)
    return run_stream(job, table_stream(spark, root, "sys_log"), folder)


def user_last_login_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "user_last_login_stream")
    job = sj.UserLastLoginStream(spark, folder)
    stream = sj.UserLastLoginStream.transform(table_stream(spark, root, "sys_log"))
    return run_stream(job, stream, folder, output_mode="update")


def order_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "order_revenue_stream")
    job = sj.OrderRevenueStream(spark, folder, read_raw(spark, root, "shop_orders"))
    return run_stream(job, table_stream(spark, root, "order_lines"), folder)


def login_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "login_counts_stream")
    job = sj.LoginCountsStream(spark, folder)
    return run_stream(job, table_stream(spark, root, "sys_log"), folder)


def login_sessions_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "login_sessions_stream")
    job = sj.LoginSessionsStream(spark, folder)
    return run_stream(job, table_stream(spark, root, "sys_log"), folder)


def failed_login_alerts_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "failed_login_alerts_stream")
    job = sj.FailedLoginAlertsStream(spark, folder, read_raw(spark, root, "users"))
    return run_stream(job, table_stream(spark, root, "login_attempts"), folder)


def login_replay_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "login_replay_stream")
    job = sj.LoginReplayStream(spark, folder, read_raw(spark, root, "users"),
                               read_raw(spark, root, "sys_log"))
    return run_stream(job, table_stream(spark, root, "login_attempts"), folder)


def lockout_status_stream(spark: SparkSession, root: str) -> DataFrame:
    folder = work_dir(spark, "lockout_status_stream")
    job = sj.LockoutStatusStream(spark, folder, read_raw(spark, root, "users"),
                                 read_raw(spark, root, "sys_log"))
    return run_stream(job, table_stream(spark, root, "login_attempts"), folder)
