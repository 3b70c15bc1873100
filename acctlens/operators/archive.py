"""Moving old login-log rows out of the log, with a summary left in their place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY = ("user_id bigint, ip_address string, successes bigint, failures bigint,"
           " last_success_at timestamp_ntz, last_failure_at timestamp_ntz")


def log_summary(rows: DataFrame) -> DataFrame:
    """Successes and failures per account and address, and when each came last.

    Known addresses, login counts and last logins can be told from it. ``rows`` hold each
    log row once; a NULL account or address is a value of its own.
    """
    ok = F.col("is_authenticated")
    return rows.groupBy("user_id", "ip_address").agg(
        F.count_if(ok).alias("successes"), F.count_if(~ok).alias("failures"),
        F.max(F.when(ok, F.col("attempted_at"))).alias("last_success_at"),
        F.max(F.when(~ok, F.col("attempted_at"))).alias("last_failure_at"))


def merged_summaries(one: DataFrame, other: DataFrame) -> DataFrame:
    """The summary of two sets of rows that have none in common."""
    return one.unionByName(other).groupBy("user_id", "ip_address").agg(
        *[F.sum(name).alias(name) for name in ("successes", "failures")],
        *[F.max(name).alias(name) for name in ("last_success_at", "last_failure_at")])


def not_archived(old: DataFrame, archive: DataFrame) -> DataFrame:
    """The rows of ``old`` that the archive lacks; both have a ``month``.

    A row that is delivered again has the month it had before, so only the months of
    ``old`` are read from the archive.
    """
    months = [row["month"] for row in old.select("month").distinct().collect()]
    known = archive.where(F.col("month").isin(months)).select("sys_log_id")
    return old.join(known, "sys_log_id", "left_anti")
