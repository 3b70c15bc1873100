"""Keys that pick rows of a large table, found once and kept.

A join of a large table with keys whose number is unknown shuffles every row of
it. Keys that were written and counted first go to all tasks if they are few, so
the large table is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.session import work_dir

BROADCAST_KEYS = 2_000_000


def to_all_tasks(keys: DataFrame) -> DataFrame:
    """``keys``, to be joined without a shuffle unless they are many."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a folder of its own and read back."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
