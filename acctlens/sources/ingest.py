"""Ingestion: raw extracts to clean, typed, deduplicated tables.

Every job reads with the declared schema, drops redelivered copies,
sends invalid rows to a quarantine folder with the rule they broke, and
writes the clean table partitioned by date so later reads prune by day.
Jobs publish versions below a folder the caller chooses and never delete
anything; a rerun, also after a stop, yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.functions import email_key
from acctlens.sources.schemas import SCHEMAS
from acctlens.sources.snapshots import publish, published, write_table


def _rules(checks: list[tuple[str, Column]]) -> Column:
    """Names of the broken rules of a row, as an array (empty when valid)."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name))
                                     for name, bad in checks]))


def split_valid(df: DataFrame, checks: list[tuple[str, Column]]):
    """(valid rows, quarantined rows with a ``broken_rules`` column)."""
    flagged = df.withColumn("broken_rules", _rules(checks))
    valid = flagged.where(F.size("broken_rules") == 0).drop("broken_rules")
    bad = flagged.where(F.size("broken_rules") > 0)
    return valid, bad


def sys_log_checks() -> list[tuple[str, Column]]:
    """Rules of a valid log row: required fields and length limits."""
    return [
        ("email_missing", F.col("email").isNull()),
        ("attempted_at_missing", F.col("attempted_at").isNull()),
        ("is_authenticated_missing", F.col("is_authenticated").isNull()),
        ("email_too_long", F.length("email") > 255),
        ("ip_address_too_long", F.length("ip_address") > 128),
    ]

CLEAN_LOG_COLUMNS = ["sys_log_id", "user_id", "ip_address", "email", "email_key",
                     "attempted_at", "is_authenticated", "attempt_date"]


def clean_sys_log(raw: DataFrame):
    """Validate and normalize raw log rows: (clean rows, quarantined rows)."""
    rows = raw.distinct()
    valid, bad = split_valid(rows, sys_log_checks())
    clean = (valid.withColumn("email_key", email_key("email"))
             .withColumn("attempt_date", F.to_date("attempted_at"))
             .select(*CLEAN_LOG_COLUMNS))
    return clean, bad


def sys_log_ingest(spark: SparkSession, raw_path: str, out_dir: str) -> DataFrame:
    """Load the raw login log into a table partitioned by date.

    Publishes ``sys_log`` and ``quarantine``, the invalid rows with the rules
    they broke, as a new version below ``out_dir``. Returns the clean table as
    read back.
    """
    raw = spark.read.schema(SCHEMAS["sys_log"]).parquet(raw_path)
    clean, bad = clean_sys_log(raw)
    # Cluster by date so each task writes few partitions, and by id so
    # one busy day is still spread over several files.
    publish(spark, out_dir, {
        "sys_log": (clean.repartitionByRange("attempt_date", "sys_log_id"), "attempt_date"),
        "quarantine": bad})
    return published(spark, out_dir, "sys_log").select(*CLEAN_LOG_COLUMNS)


def attempt_checks() -> list[tuple[str, Column]]:
    """Rules of a valid login attempt."""
    return [
        ("email_missing", F.col("email").isNull()),
        ("attempted_at_missing", F.col("attempted_at").isNull()),
        ("email_too_long", F.length("email") > 255),
    ]
CLEAN_ATTEMPT_COLUMNS = ["attempt_id", "email", "email_key", "password",
                         "ip_address", "attempted_at", "attempt_date"]


def login_attempts_ingest(spark: SparkSession, raw_path: str,
                          out_dir: str) -> DataFrame:
    """Load incoming login requests into a clean attempts table."""
    raw = spark.read.schema(SCHEMAS["login_attempts"]).parquet(raw_path)
    valid, bad = split_valid(raw.distinct(), attempt_checks())
    clean = (valid.withColumn("email_key", email_key("email"))
             .withColumn("attempt_date", F.to_date("attempted_at"))
             .select(*CLEAN_ATTEMPT_COLUMNS))
    publish(spark, out_dir, {
        "login_attempts": (clean.repartitionByRange("attempt_date", "attempt_id"),
                           "attempt_date"),
        "quarantine": bad})
    return published(spark, out_dir, "login_attempts").select(*CLEAN_ATTEMPT_COLUMNS)


CLEAN_LINE_COLUMNS = ["order_line_id", "order_id", "order_month", "product_id",
                      "product_name", "quantity", "unit_price", "shipped_date",
                      "warehouse_id", "notes"]


def orders_ingest(spark: SparkSession, orders_path: str, lines_path: str,
                  out_dir: str) -> DataFrame:
    """Load orders and lines partitioned by order month; quarantine bad lines.

    Lines whose order is missing or whose quantity is not positive go to
    the quarantine folder. Notes are kept whole.
    """
    orders = (spark.read.schema(SCHEMAS["shop_orders"]).parquet(orders_path)
              .distinct()
              .withColumn("order_month", F.trunc("order_date", "month")))
    lines = (spark.read.schema(SCHEMAS["order_lines"]).parquet(lines_path)
             .distinct())
    months = orders.select("order_id", "order_month",
                           F.lit(True).alias("_has_order"))
    joined = lines.join(months, "order_id", "left")
    valid, bad = split_valid(joined, [
        ("order_missing", F.col("_has_order").isNull()),
        ("quantity_not_positive", F.coalesce(F.col("quantity") <= 0, F.lit(True))),
    ])
    clean = valid.select(*CLEAN_LINE_COLUMNS)
    publish(spark, out_dir, {
        "shop_orders": (orders.repartitionByRange("order_month", "order_id"), "order_month"),
        "order_lines": (clean.repartitionByRange("order_month", "order_line_id"),
                        "order_month"),
        "quarantine": bad.drop("_has_order", "order_month")})
    return published(spark, out_dir, "order_lines").select(*CLEAN_LINE_COLUMNS)


CLUSTERED_LOG_COLUMNS = ["sys_log_id", "user_id", "ip_address", "email",
                         "email_key", "attempted_at", "is_authenticated"]


def table_write_clustered(sys_log: DataFrame, path: str,
                          files: int | None = None) -> DataFrame:
    """Write the log ordered and range-split by ``email_key`` for lookups.

    Each file covers a narrow, sorted range of keys, so Parquet min/max
    statistics let a lookup of one key skip almost every file and row
    group. The id is a second range key so that one very busy email is
    split over several files instead of one. Returns the table read back.
    """
    spark = sys_log.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (sys_log.distinct()
            .withColumn("email_key", email_key("email")))
    laid = (rows.repartitionByRange(n, "email_key", "sys_log_id")
            .sortWithinPartitions("email_key", "sys_log_id")
            .select(*CLUSTERED_LOG_COLUMNS))
    write_table(laid, path)
    return spark.read.parquet(path)
