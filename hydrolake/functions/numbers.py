"""Reading numbers out of raw text.

Raw files keep every value as text, so a measure may be padded, censored
(`<0.5`), coded (`No flow/discharge ...`) or junk. These helpers turn such text
into numbers with JVM-side expressions only; anything that is not a plain
decimal number becomes NULL instead of failing the job.

A plain decimal number is an optional sign, digits with at most one '.', and
an optional exponent. The check is a character-set test (`translate`) plus a
lenient cast, which accepts exactly that set once letters other than the
exponent mark are excluded; it avoids running a regular expression per value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The same set of accepted texts, as a pattern (used by reports and tests).
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Characters a plain decimal number may contain.
_NUMBER_CHARS = "0123456789+-.eE"
# White space removed around values: space, tab, line feed, carriage return,
# form feed and vertical tab.
_WHITESPACE = " \t\n\r\f\u000b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(_WHITESPACE))


def _number_shaped(s: Column) -> Column:
    return (F.length(s) > 0) & (F.translate(s, _NUMBER_CHARS, "") == "")


def _cast_number(s: Column, type_name: str) -> Column:
    return F.when(_number_shaped(s), s.try_cast(type_name))


def is_decimal(c) -> Column:
    """TRUE when the text, without surrounding white space, is a decimal number."""
    return F.coalesce(_cast_number(strip_ws(c), "double").isNotNull(), F.lit(False)) & _col(c).isNotNull()


def _parse(c, type_name: str, nan_text: bool) -> Column:
    s = strip_ws(c)
    parsed = _cast_number(s, type_name)
    if nan_text:
        parsed = F.when(s == "NaN", F.lit(float("nan")).cast(type_name)).otherwise(parsed)
    return parsed


def to_float(c, nan_text: bool = True) -> Column:
    """Text read as a decimal number and rounded to 32-bit float.

    `NaN` gives NaN when `nan_text` is set; empty text, `NA`, `null`, `n/a` and
    any other non-number give NULL.
    """
    return _parse(c, "float", nan_text)


def to_double(c, nan_text: bool = False) -> Column:
    """Text read as a 64-bit decimal number; NULL when it is not a number."""
    return _parse(c, "double", nan_text)


def result_clean(c) -> Column:
    """Observation result as a float, keeping a detection limit as the value.

    Surrounding white space is removed and every `<` and `>` deleted, so `<0.5`
    gives 0.5, ` >100 ` gives 100 and `1<2` gives 12; `<=5` and coded text give
    NULL.
    """
    return _cast_number(strip_ws(F.translate(strip_ws(c), "<>", "")), "float")


def censor_sign(c) -> Column:
    """`<` or `>` when the trimmed result starts with that sign, else NULL."""
    s = strip_ws(c)
    return F.when(s.startswith("<"), F.lit("<")).when(s.startswith(">"), F.lit(">"))


def unsigned_value(c) -> Column:
    """Result read as double after dropping one leading `<` or `>` (profiling form)."""
    s = strip_ws(c)
    s = F.when(s.startswith("<") | s.startswith(">"), F.substring(s, 2, 1 << 30)).otherwise(s)
    return _cast_number(strip_ws(s), "double")
