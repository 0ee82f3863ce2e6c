"""Calendar and elapsed-time expressions on ``date`` and ``timestamp_ntz``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(c: Column | str) -> Column:
    """The Monday on or before the date of ``c``, as a date."""
    return F.trunc(F.to_date(_col(c)), "week")


def month_start(c: Column | str) -> Column:
    """The first day of the month of ``c``, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def iso_weekday(c: Column | str) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(F.to_date(_col(c))) + F.lit(1)


def weekday_name(c: Column | str) -> Column:
    """English weekday name with an initial capital, ``'Monday'``..``'Sunday'``,
    of the wall-clock date of ``c``."""
    return F.date_format(F.to_date(_col(c)), "EEEE")


def hour_start(c: Column | str) -> Column:
    """The start of the wall-clock hour of a ``timestamp_ntz``, as
    ``timestamp_ntz``. Built from the time's fields, so unlike
    ``date_trunc`` it never passes through the session time zone."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def wall_clock_text(c: Column | str) -> Column:
    """A ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss`` text, without time-zone
    conversion."""
    return F.substring(_col(c).cast("string"), 1, 19)


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero, hours
    counted in full (75 minutes is 75).

    Computed from the ``end - start`` interval, which for ``timestamp_ntz``
    is pure wall-clock arithmetic; ``timestamp_diff`` would instead apply the
    session time zone and be an hour off across a daylight-saving change.
    """
    return (_col(end) - _col(start)).cast("interval minute").cast("bigint")


def minute_field(start: Column | str, end: Column | str) -> Column:
    """The minute field of the interval ``end - start``: whole minutes modulo
    60 with hours and seconds dropped (75 minutes 30 seconds gives 15)."""
    return F.extract(F.lit("MINUTE"), _col(end) - _col(start)).cast("bigint")


def anchored_period(c: Column | str, anchor: Column) -> Column:
    """Seven-day period counted from ``anchor``: the anchor's own week is 1 and
    earlier dates give 0 or less."""
    days = F.datediff(F.to_date(_col(c)), anchor)
    return (F.floor(days / F.lit(7)) + F.lit(1)).cast("int")

