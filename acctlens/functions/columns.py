"""Column expressions: email normalization, password hashing, amounts.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and never cross to a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Passwords are hashed as at most this many UTF-16 code units of
# password + upper-cased salt; the stored hash column holds 128 characters.
HASH_INPUT_UNITS = 128


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_key(c: Column | str) -> Column:
    """Lookup key of an email: lower case, trailing white space removed.

    Emails are compared this way everywhere (``A@x.com `` equals
    ``a@x.com``); leading spaces and inner characters still count.
    """
    return F.lower(F.regexp_replace(_col(c), r"\s+$", ""))


def hash_password(password: Column | str, salt: Column | str) -> Column:
    """Stored password hash of ``password`` with ``salt``.

    The text is the password followed by the upper-cased salt, a NULL of
    either counting as empty. Only its first 128 UTF-16 code units are
    hashed (256 bytes of UTF-16LE), with SHA-512, written as 128
    upper-case hex digits. The cut is kept so existing hashes verify: a
    password longer than 92 characters loses part of the salt.
    """
    text = F.concat_ws("", _col(password), F.upper(_col(salt)))
    data = F.substring(F.encode(text, "UTF-16LE"), 1, 2 * HASH_INPUT_UNITS)
    return F.upper(F.sha2(data, 512))


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units, the unit that column limits count."""
    return (F.octet_length(F.encode(_col(c), "UTF-16LE")) / 2).cast("int")


def line_amount(quantity: Column | str = "quantity",
                unit_price: Column | str = "unit_price") -> Column:
    """Exact amount of an order line: quantity times the charged price."""
    return (_col(quantity).cast(DecimalType(10, 0))
            * _col(unit_price)).cast(DecimalType(38, 2))


# An (event time, id) pair packed into one decimal that sorts like the
# pair, so "latest row by time, then id" is a plain min/max that Spark
# computes with a hash aggregate (a struct would force a sort).
_ID_SHIFT = 1 << 63          # ids become non-negative
_ID_SPAN = 10 ** 20          # room for any shifted 64-bit id
KEY_TYPE = DecimalType(38, 0)


def _dec(value: int) -> Column:
    return F.lit(str(value)).cast(KEY_TYPE)


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp_ntz, free of time zones."""
    t = _col(c)
    days = F.unix_date(F.to_date(t)).cast("long")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (days * 86_400_000_000 + F.hour(t).cast("long") * 3_600_000_000
            + F.minute(t).cast("long") * 60_000_000
            + (seconds * 1_000_000).cast("long"))


def micros_ntz(c: Column | str) -> Column:
    """Inverse of :func:`ntz_micros`."""
    return F.timestamp_add("MICROSECOND", _col(c),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def order_key(time: Column | str, row_id: Column | str) -> Column:
    """Sortable decimal of (time, id)."""
    shifted = _col(row_id).cast(KEY_TYPE) + _dec(_ID_SHIFT)
    return (ntz_micros(time).cast(KEY_TYPE) * _dec(_ID_SPAN)
            + shifted).cast(KEY_TYPE)


def key_id(key: Column | str) -> Column:
    """The id packed in an :func:`order_key`."""
    k = _col(key)
    return (F.pmod(k, _dec(_ID_SPAN))
            - _dec(_ID_SHIFT)).cast("long")


def key_time(key: Column | str) -> Column:
    """The time packed in an :func:`order_key`."""
    k = _col(key)
    micros = F.floor(k / _dec(_ID_SPAN)).cast("long")
    return micros_ntz(micros)


# A (group id, event time) pair packed into one decimal that sorts like
# the pair: the shifted id above 17 digits of shifted microseconds.
_TIME_SHIFT = 5 * 10 ** 16   # times from 1811 to 2128 become non-negative
_TIME_SPAN = 10 ** 17


def group_time_key(group_id: Column | str, time: Column | str) -> Column:
    """Sortable decimal of (group id, time), for running maxima per group."""
    group = _col(group_id).cast(KEY_TYPE) + _dec(_ID_SHIFT)
    micros = ntz_micros(time).cast(KEY_TYPE) + _dec(_TIME_SHIFT)
    return (group * _dec(_TIME_SPAN) + micros).cast(KEY_TYPE)


def key_group(key: Column | str) -> Column:
    """The group id packed in a :func:`group_time_key`."""
    k = _col(key)
    return (F.floor(k / _dec(_TIME_SPAN)) - _dec(_ID_SHIFT)).cast("long")


def key_group_time(key: Column | str) -> Column:
    """The time packed in a :func:`group_time_key`."""
    k = _col(key)
    return micros_ntz((F.pmod(k, _dec(_TIME_SPAN)) - _dec(_TIME_SHIFT)).cast("long"))
