"""Pseudonyms that still join but cannot be traced back without a secret."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.functions import email_key

BLOCK = 64  # bytes that SHA-256 takes in at a time


class Pseudonyms:
    """Keyed hashes (HMAC-SHA-256) of ids, emails and addresses.

    The key reaches the hashes through a one-row subquery. As a literal it would stand in
    every printed plan, and so in Spark's event logs.
    """

    def __init__(self, spark: SparkSession, secret: str):
        key = hashlib.sha256(secret.encode()).digest().ljust(BLOCK, b"\0")
        pads = [bytearray(byte ^ pad for byte in key) for pad in (0x36, 0x5C)]
        self._pads = spark.createDataFrame([tuple(pads)], "inner_pad binary, outer_pad binary")

    def of(self, kind: str, value: Column) -> Column:
        """Pseudonym of a value; NULL stays NULL, and equal texts of two kinds differ."""
        inner, outer = (self._pads.select(name).scalar() for name in self._pads.columns)
        text = F.encode(F.concat(F.lit(f"{kind}:"), value.cast("string")), "UTF-8")
        return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text), 256))), 256)

    def user(self) -> Column:
        return self.of("user", F.col("user_id")).alias("user_key")

    def email(self) -> Column:
        return self.of("email", email_key("email")).alias("email_key")

    def address(self) -> Column:
        return self.of("address", F.col("ip_address")).alias("ip_key")


def export_tables(users: DataFrame, sys_log: DataFrame, shop_orders: DataFrame,
                  names: Pseudonyms) -> dict[str, DataFrame]:
    """Copies of accounts, log and orders without anything that tells who a person is.

    Pseudonyms are long and cannot be compressed, except where they repeat. So the log
    rows of an email are put next to each other.
    """
    log = (sys_log.repartitionByRange("email", "sys_log_id").distinct()
           .sortWithinPartitions("email", "ip_address"))
    orders = [names.user() if name == "user_id" else F.col(name) for name in shop_orders.columns]
    return {
        "users": users.distinct().select(names.user(), names.email(), "country", "user_type",
                                         "is_active"),
        "sys_log": log.select("sys_log_id", names.user(), names.email(), names.address(),
                              "attempted_at", "is_authenticated"),
        "shop_orders": shop_orders.distinct().select(*orders)}
