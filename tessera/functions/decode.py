"""Decoders for values carried as text in change messages, and encoders for the reverse.

Change payloads are parsed into ``map<string,string>``, so every scalar arrives as text:
times as epoch microseconds (or occasionally as ISO text), dates as days since 1970,
decimals as base64 of a big-endian two's-complement unscaled integer.  Every decoder is
total: undecodable input gives NULL instead of failing the batch.

Decoders take the source as a SQL expression (for example ``body['order_date']``) and
build one SQL expression per field, so a wide table costs one call into the JVM per
column rather than one per operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# YYYY-MM-DD, optionally followed by a space or T and hh:mm:ss[.fraction], optionally Z.
TIME_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?)?Z?$"
NUMBER_TEXT = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]{1,2})?$"

# Encodings of decimals in change messages; each source table declares its own.
BASE64, NUMBER = "base64", "number"
# Milliseconds from 1970 to the year 10000; times beyond are no times.
_LAST_MILLIS = 253402300800000


def _sql(source: Column | str) -> str:
    if isinstance(source, str):
        return source
    raise TypeError("decoders take the source as a SQL expression string")


def micros_to_ntz(micros: Column) -> Column:
    """Epoch microseconds to UTC wall time, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def millis_to_ntz(millis: Column) -> Column:
    """Epoch milliseconds to UTC wall time; NULL outside the years 1 to 9999 or so."""
    return micros_to_ntz(F.when(millis.between(-62135596800000, _LAST_MILLIS - 1), millis) * F.lit(1000))


def instant_to_ntz(ts: Column) -> Column:
    """A timestamp with time zone to its UTC wall time."""
    return micros_to_ntz(F.unix_micros(ts))


def timestamp_sql(s: str) -> str:
    """Integer epoch microseconds, or ISO text read as wall time; anything else NULL."""
    return (f"coalesce(timestampadd(MICROSECOND, try_cast({s} AS BIGINT), {_EPOCH}), "
            f"CASE WHEN {s} RLIKE '{TIME_TEXT}' THEN try_cast({s} AS TIMESTAMP_NTZ) END)")


def date_sql(s: str) -> str:
    """Integer days since 1970-01-01, negative allowed; anything else NULL."""
    return f"date_from_unix_date(try_cast({s} AS INT))"


def decimal_sql(s: str, precision: int, scale: int, encoding: str = BASE64) -> str:
    """A decimal in the encoding that its source declares; anything else NULL.

    ``number`` is plain number text.  ``base64`` is a big-endian two's-complement unscaled
    integer; text with a point or a minus sign, which base64 never has, is a plain number
    there too (:func:`pointed_numbers` gives bare JSON numbers one).  Sign bytes beyond 8 are dropped, and the rest is read as a signed 64-bit
    integer, typed ``DECIMAL(19,0)`` so that dividing by ``10^scale`` keeps every digit (a
    wider operand would make Spark cut the quotient to 6 decimals).
    """
    target = f"DECIMAL({precision},{scale})"
    as_text = (f"CASE WHEN {s} RLIKE '{NUMBER_TEXT}' "
               f"THEN try_cast(try_cast({s} AS DECIMAL(38,18)) AS {target}) END")
    if encoding == NUMBER:
        return as_text
    if encoding != BASE64:
        raise ValueError(f"unknown encoding of decimals: {encoding}")
    h = (f"regexp_replace(hex(try_to_binary({s}, 'base64')), "
         f"'^((00)+(?=[0-7].{{15}}$)|(FF)+(?=[89A-F].{{15}}$))', '')")
    sign = f"IF(substring({h}, 1, 1) < '8', '0', 'F')"
    unscaled = (f"CASE WHEN length({h}) BETWEEN 1 AND 16 THEN "
                f"try_cast(conv(lpad({h}, 16, {sign}), 16, -10) AS DECIMAL(19,0)) END")
    return (f"CASE WHEN {s} RLIKE '[-.]' THEN {as_text} "
            f"ELSE try_cast({unscaled} / {10 ** scale}BD AS {target}) END")


def pointed_numbers(json: Column, fields: list[str]) -> Column:
    """JSON text in which bare whole numbers of the named fields have a decimal point.

    Once a payload is a map of texts, ``12`` and ``"12"`` look alike, but the first is a number
    and the second may be base64.  Inside quoted text the quotes around a name are escaped, so
    only real fields match.
    """
    return F.regexp_replace(json, rf'"({"|".join(fields)})"(\s*:\s*-?[0-9]+)(?=[\s,}}eE])', '"$1"$2.0')


def value_sql(s: str, dtype: T.DataType, decimals: str = BASE64) -> str:
    """SQL decoding message text ``s`` to ``dtype``; NULL where the text does not decode."""
    if isinstance(dtype, T.StringType):
        return s
    if isinstance(dtype, T.TimestampNTZType):
        return timestamp_sql(s)
    if isinstance(dtype, T.DateType):
        return date_sql(s)
    if isinstance(dtype, T.DecimalType):
        return decimal_sql(s, dtype.precision, dtype.scale, decimals)
    return f"try_cast({s} AS {dtype.simpleString().upper()})"


def decode_value(source: Column | str, dtype: T.DataType, decimals: str = BASE64) -> Column:
    """Column decoding the SQL expression ``source`` (message text) to ``dtype``."""
    return F.expr(value_sql(_sql(source), dtype, decimals))


def decode_timestamp(source: str) -> Column:
    return F.expr(timestamp_sql(_sql(source)))


def decode_date(source: str) -> Column:
    return F.expr(date_sql(_sql(source)))


def decode_decimal(source: str, precision: int, scale: int, encoding: str = BASE64) -> Column:
    return F.expr(decimal_sql(_sql(source), precision, scale, encoding))


# ----------------------------------------------------------------------------- encoders


def encode_decimal(d: Column, scale: int) -> Column:
    """Decimal to base64 of its unscaled value as minimal big-endian two's complement."""
    unscaled = (d * F.lit(10**scale)).cast("long")
    h = F.hex(unscaled)  # negative longs come out as 16 digits of two's complement
    positive = F.when(F.length(h) % 2 == 1, F.concat(F.lit("0"), h)).otherwise(h)
    positive = F.when(F.substring(positive, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F"),
                      F.concat(F.lit("00"), positive)).otherwise(positive)
    negative = F.regexp_replace(h, "^(FF)+(?=[89A-F])", "")
    return F.base64(F.unhex(F.when(unscaled < 0, negative).otherwise(positive)))


def encode_value(c: Column, dtype: T.DataType) -> Column:
    """Column to the JSON-ready form used in change messages."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, T.DecimalType):
        return encode_decimal(c, dtype.scale)
    return c
