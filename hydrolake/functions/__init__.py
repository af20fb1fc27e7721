"""Column expressions: lenient number parsing, strict calendar parsing, hashing."""

from hydrolake.functions.numbers import (
    DECIMAL_PATTERN,
    censor_sign,
    is_decimal,
    result_clean,
    strip_ws,
    to_double,
    to_float,
    unsigned_value,
)
from hydrolake.functions.dates import (
    DMY_PATTERN,
    MOMENT_PATTERN,
    strict_dmy_date,
    strict_moment,
    year_from_text,
    year_month,
)
from hydrolake.functions.hashing import md5_fraction, row_key

__all__ = [
    "DECIMAL_PATTERN", "censor_sign", "is_decimal", "result_clean", "strip_ws",
    "to_double", "to_float", "unsigned_value", "DMY_PATTERN", "MOMENT_PATTERN",
    "strict_dmy_date", "strict_moment", "year_from_text", "year_month",
    "md5_fraction", "row_key",
]
