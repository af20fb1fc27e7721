"""Strict calendar parsing of raw date and time text.

Shape is checked with a pattern first; the calendar check then rejects
impossible days such as 31 February. Times are built without a time zone, so
no local clock change can shift or drop a reading.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DMY_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
MOMENT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_dmy_date(c) -> Column:
    """`dd-MM-yyyy` text naming a real Gregorian day, as a date; else NULL."""
    c = _col(c)
    return F.when(c.rlike(DMY_PATTERN), F.try_to_date(c, "dd-MM-yyyy"))


def strict_moment(c) -> Column:
    """`yyyy-MM-dd HH:mm:ss` text naming a real moment, as timestamp_ntz; else NULL."""
    c = _col(c)

    def part(pos, length):
        return F.substring(c, pos, length).cast("int")

    return F.when(
        c.rlike(MOMENT_PATTERN),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
            F.substring(c, 18, 2).cast("decimal(16,6)"),
        ),
    )


def year_from_text(c, pos: int) -> Column:
    """Four characters from 1-based `pos` read as an integer; NULL unless four digits."""
    s = F.substring(_col(c), pos, 4)
    return F.when(s.rlike("^[0-9]{4}$"), s.cast("int"))


def year_month(d) -> Column:
    """`yyyy-MM` of a date or timestamp."""
    return F.date_format(_col(d), "yyyy-MM")
