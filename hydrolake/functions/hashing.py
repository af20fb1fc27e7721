"""Deterministic hashing used for repeatable sampling and splits."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296.0


def md5_fraction(c) -> Column:
    """First 8 hex digits of MD5 over the UTF-8 text, as an unsigned integer / 2^32.

    The value depends on the text only, so a threshold on it gives the same
    sample whatever the partitioning or row order.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("double") / F.lit(_TWO_POW_32)


def row_key(*cols) -> Column:
    """Lower-case hex MD5 of the values joined by `|`, NULL taken as empty text."""
    return F.md5(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in cols]))
