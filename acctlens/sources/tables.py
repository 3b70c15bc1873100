"""Typed reads of the shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from acctlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table's file with its declared schema, rows as stored."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def table_scan(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read one table with its declared names and types, collapsing repeats.

    Exported repeats of a row are exact copies, so a ``distinct`` collapses
    them to one row per key. It is planned as a hash aggregate with a
    map-side partial step that drops most copies before the shuffle; a
    dedup on the key alone would keep a ``first()`` of every string column,
    which Spark can only do by sorting.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return df.distinct()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``table_scan`` of ``name`` under the folder ``root``."""
    return table_scan(spark, name, table_path(root, name))


def unique_rows(df: DataFrame, key: str, *cols: str) -> DataFrame:
    """One row per ``key`` with the columns ``cols``.

    Rows that share the key are identical copies, so a ``distinct`` over
    the needed columns collapses them; projecting first lets the scan read
    only those columns, and the hash aggregate never sorts.
    """
    return df.select(*dict.fromkeys([key, *cols])).distinct()
