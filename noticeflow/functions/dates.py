"""Strict request timestamps and calendar months.

Request dates are text in the form ``YYYY-MM-DDTHH:MM:SSZ``.  A value is valid
only if it has exactly that shape (zero-padded, no fraction, nothing around it)
and names a real calendar date and a time from 00:00:00 to 23:59:59.  The
trailing ``Z`` is part of the format, so parsed values are zone-less
(``timestamp_ntz``): the same wall-clock time in every session time zone.

Everything here is a native Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a strict request date; the calendar check is done by
# ``try_make_timestamp_ntz`` (which rejects 30 February and the like).
STRICT_DATE_SHAPE = r"^\d{4}-(0[1-9]|1[0-2])-\d{2}T([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"

# The same format for Spark's datetime parser, used when writing values back.
STRICT_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).cast("int")


def parse_strict_ts(c: Column | str) -> Column:
    """Parse a strict request date into ``timestamp_ntz``; null if invalid."""
    c = _as_col(c)
    year = _field(c, 1, 4)
    ts = F.try_make_timestamp_ntz(
        year,
        _field(c, 6, 2),
        _field(c, 9, 2),
        _field(c, 12, 2),
        _field(c, 15, 2),
        _field(c, 18, 2),
    )
    return F.when(c.rlike(STRICT_DATE_SHAPE) & (year >= 1), ts)


def is_invalid_date(c: Column | str) -> Column:
    """True for a non-null date that fails the strict format (empty included)."""
    c = _as_col(c)
    return c.isNotNull() & parse_strict_ts(c).isNull()


def month_start(ts: Column | str) -> Column:
    """First instant of the calendar month of a ``timestamp_ntz``.

    Goes through ``date``, which is zone-free, rather than ``date_trunc``,
    which consults the session time zone.
    """
    ts = _as_col(ts)
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def request_month(date_text: Column | str) -> Column:
    """Month of a raw request date; null when the date is null or invalid."""
    return month_start(parse_strict_ts(date_text))


def _seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts).cast("double")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds from 1970 to a ``timestamp_ntz``, the same in every session time zone."""
    ts = _as_col(ts)
    return F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + _seconds_of_day(ts).cast("bigint")


def strict_text(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` of whole seconds, written as a strict request date."""
    return F.concat(F.replace(_as_col(ts).cast("string"), F.lit(" "), F.lit("T")), F.lit("Z"))


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in days (with fraction) for two ``timestamp_ntz`` values.

    Built from whole days between the dates plus the difference of the times
    of day, which are zone-free, so the session time zone plays no part.
    """
    start, end = _as_col(start), _as_col(end)
    days = F.datediff(end.cast("date"), start.cast("date")).cast("double")
    return days + (_seconds_of_day(end) - _seconds_of_day(start)) / 86400.0
