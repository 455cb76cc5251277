"""Scalar column functions.

Every function returns a ``Column`` built from Spark's own expressions, so
whole-stage code generation covers them and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times arrive as text; only these two layouts are accepted.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """Text time -> TIMESTAMP_NTZ, or NULL when it is not
    'YYYY-MM-DD HH:MM:SS' / 'YYYY-MM-DD' or names an impossible date."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def event_month(ts: str | Column) -> Column:
    """First day of the month of a timestamp, as DATE."""
    return F.trunc(_col(ts), "month")


def weekday(ts: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(ts))


def decode_amount(c: str | Column, base: float = 5.0, offset: float = 1.0) -> Column:
    """Undo the log encoding of money columns: base^x - offset (NULL stays NULL)."""
    return F.pow(F.lit(float(base)), _col(c)) - F.lit(float(offset))


def log_target(c: str | Column, base: float = 5.0) -> Column:
    """Encode an amount for modelling: 0 when x <= 0, else log_base(x + 1)."""
    c = _col(c)
    return F.when(c <= 0, F.lit(0.0)).otherwise(F.log(float(base), c + 1.0))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, and 0 where the denominator is 0 or missing."""
    return F.coalesce(F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(0.0))


def months_from(start: str | Column, end: str | Column) -> Column:
    """Whole calendar months from the month of ``start`` to that of ``end``,
    ignoring the day: (year(end) - year(start)) * 12 + month(end) - month(start)."""
    start, end = _col(start), _col(end)
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")
