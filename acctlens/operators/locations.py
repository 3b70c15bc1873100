"""Where addresses are located, and what that says about a login.

Address ranges overlap: narrow ones lie inside wider ones, and the narrowest
counts. A range is cut into aligned blocks, each the size of a power of two, at
most two of each size. An address lies in one block of every size, so blocks are
found by equality on size and number: no range comparison and no nested loop,
whatever the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acctlens.operators.logins import known_addresses
from acctlens.operators.ordered import _freeze

ADDRESS_BITS = 32
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_ADDRESS = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def address_number(address: Column | str) -> Column:
    """An address a.b.c.d as a number of 32 bits; NULL for any other text."""
    text = F.col(address) if isinstance(address, str) else address
    parts = F.split(F.when(text.rlike(_ADDRESS), text), r"\.")
    return F.aggregate(parts, F.lit(0).cast("long"), lambda n, part: n * 256 + part.cast("long"))


def _sizes() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_BITS)))


def range_blocks(ip_ranges: DataFrame) -> DataFrame:
    """Aligned blocks of all ranges, each with its narrowest range, ties to the lowest id.

    Columns: ``size`` (its power of two), ``block`` (the block's number among
    those of that size) and ``place`` (width, range id and country).
    """
    # Blocks of a size are needed only at the ends of what larger ones cover.
    first = F.expr("(first_ip + shiftleft(1L, size) - 1) div shiftleft(1L, size)")
    end = F.expr("(last_ip + 1) div shiftleft(1L, size)")
    blocks = F.array_compact(F.array(F.when(first % 2 == 1, first), F.when(end % 2 == 1, end - 1)))
    place = F.struct((F.col("last_ip") - F.col("first_ip")).alias("width"), "range_id",
                     F.upper(F.trim("country_code")).alias("country_code"))
    return (ip_ranges.withColumn("size", _sizes()).where(first < end)
            .select("size", F.explode(blocks).alias("block"), place.alias("place"))
            .groupBy("size", "block").agg(F.min("place").alias("place")))


def address_countries(addresses: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """The country of each distinct ``ip_address`` that lies in a range.

    Addresses in no range, NULL and other text have no row.
    """
    placed = (addresses.select("ip_address").distinct()
              .withColumn("number", address_number("ip_address"))
              .where(F.col("number").isNotNull()).withColumn("size", _sizes())
              .withColumn("block", F.expr("shiftright(number, size)"))
              .join(range_blocks(ip_ranges), ["size", "block"]))
    return (placed.groupBy("ip_address").agg(F.min("place").alias("place"))
            .select("ip_address", "place.country_code"))


def login_location_check(verified: DataFrame, sys_log: DataFrame, ip_ranges: DataFrame,
                         replay: DataFrame) -> DataFrame:
    """What each right-password login of an active account needs, by its address.

    The first that holds: KNOWN_ADDRESS (the account has logged in from it),
    FIRST_LOGIN (it has no recorded address), KNOWN_COUNTRY (it has logged in from
    that country), else MFA, a second factor. ``outcome`` is the lockout rule's.
    """
    logins = verified.where(F.col("password_ok") & F.col("is_active")).select(
        "attempt_id", "user_id", "ip_address")
    known = _freeze(known_addresses(sys_log))  # four joins use it; the log is read once
    countries = address_countries(
        logins.select("ip_address").unionByName(known.select("ip_address")), ip_ranges)
    seen = F.lit(True)
    at_home = (known.join(countries, "ip_address").where(F.col("country_code").isNotNull())
               .select("user_id", "country_code", seen.alias("_country")).distinct())
    decision = (F.when(F.col("_address"), "KNOWN_ADDRESS")
                .when(F.col("_any").isNull(), "FIRST_LOGIN")
                .when(F.col("_country"), "KNOWN_COUNTRY").otherwise("MFA"))
    return (logins.join(countries, "ip_address", "left")
            .join(known.withColumn("_address", seen), ["user_id", "ip_address"], "left")
            .join(known.select("user_id", seen.alias("_any")).distinct(), "user_id", "left")
            .join(at_home, ["user_id", "country_code"], "left")
            .join(replay.select("attempt_id", "outcome"), "attempt_id", "left")
            .select("attempt_id", "user_id", "country_code", decision.alias("decision"), "outcome"))
