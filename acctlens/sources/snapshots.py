"""Versions of tables that belong together and change at the same moment.

A version is a new folder that nothing reads until a row naming it is appended
to the list of published versions. A job that stops half-way leaves the last
published version in force, and running it again adds a whole new version, so
repeated runs neither fail nor repeat rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Files hold at most this many rows so one hot key never makes one huge file.
MAX_RECORDS_PER_FILE = 5_000_000


def write_table(df: DataFrame, path: str, partition: str | None = None) -> None:
    writer = df.write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def publish(spark: SparkSession, folder: str,
            tables: dict[str, DataFrame | tuple[DataFrame, str]]) -> None:
    """Write ``tables`` (each with a partition column or not) as the next version."""
    version = uuid.uuid4().hex
    for name, table in tables.items():
        df, partition = table if isinstance(table, tuple) else (table, None)
        write_table(df, f"{folder}/versions/{version}/{name}", partition)
    spark.range(1).select(F.current_timestamp().alias("published_at"),
                          F.lit(version).alias("version")).coalesce(1).write.mode(
        "append").parquet(f"{folder}/published")


def published(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the version published last."""
    newest = (spark.read.parquet(f"{folder}/published")
              .agg(F.max_by("version", "published_at")).first()[0])
    return spark.read.parquet(f"{folder}/versions/{newest}/{name}")
