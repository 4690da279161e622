"""Hash keys of the vault and numeric ids of the marts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the non-null parts joined by ``|``.

    No trimming, case folding or escaping: keys are compared exactly.  NULL parts are
    skipped, so ``hash_key(k, NULL, s)`` equals ``hash_key(k, s)``.
    """
    return F.md5(F.concat_ws("|", *[F.col(p) if isinstance(p, str) else p for p in parts]))


def mart_id(text: Column | str) -> Column:
    """Numeric mart id: the first 8 hex digits of MD5(text) read as a signed 32-bit
    integer, made absolute.  Typed as long because ``abs(-2**31)`` does not fit an int.
    """
    c = F.col(text) if isinstance(text, str) else text
    unsigned = F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("long")
    return F.least(unsigned, F.lit(2**32) - unsigned)


def non_empty(c: Column) -> Column:
    """NULL for NULL or the empty string, the value otherwise."""
    return F.when(c != "", c)
