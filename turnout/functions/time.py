"""Time expressions that give the same result in every session time zone.

Instants (``timestamp``) are turned into UTC wall time through their epoch
microseconds, and zone-less values (``timestamp_ntz``) through their fields,
so no expression here consults ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c, n: int) -> Column:
    """Integer division rounding towards minus infinity (``c`` is a long)."""
    c = _col(c)
    return ((c - F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def epoch_ntz() -> Column:
    return F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def utc_wall_time(ts) -> Column:
    """An instant as UTC wall-clock time without zone, full precision."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), epoch_ntz())


def utc_minute(ts) -> Column:
    """An instant as UTC wall-clock time truncated down to the minute."""
    return F.timestamp_add("MINUTE", floor_div(F.unix_micros(_col(ts)), MICROS_PER_MINUTE), epoch_ntz())


def ntz_minute(ts) -> Column:
    """A zone-less timestamp truncated down to the minute, still zone-less."""
    ts = _col(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0)
    )


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_month_start(ts) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def ntz_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), _col(ts))


def instant_from_ntz(ts) -> Column:
    """Read a zone-less timestamp as a UTC instant."""
    return F.timestamp_micros(ntz_micros(ts))


def micros_between(later, earlier) -> Column:
    """Microseconds from ``earlier`` to ``later`` (both instants)."""
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))


def whole_minutes_between(later, earlier) -> Column:
    """Whole minutes from ``earlier`` to ``later``, rounded down."""
    return floor_div(micros_between(later, earlier), MICROS_PER_MINUTE)


def whole_seconds_between(later, earlier) -> Column:
    return floor_div(micros_between(later, earlier), MICROS_PER_SECOND)


def whole_days_between(later, earlier) -> Column:
    return floor_div(micros_between(later, earlier), MICROS_PER_DAY)


UNITS = ("minute", "hour", "day", "month", "year")


def truncate_instant(ts, unit: str) -> Column:
    """Truncate an instant down to the start of ``unit`` in UTC wall time.

    The result is again an instant (``timestamp``), so the column keeps its type.
    """
    ts = _col(ts)
    micros = F.unix_micros(ts)
    if unit == "minute":
        return F.timestamp_micros(floor_div(micros, MICROS_PER_MINUTE) * MICROS_PER_MINUTE)
    if unit == "hour":
        return F.timestamp_micros(floor_div(micros, MICROS_PER_HOUR) * MICROS_PER_HOUR)
    if unit == "day":
        return F.timestamp_micros(floor_div(micros, MICROS_PER_DAY) * MICROS_PER_DAY)
    if unit in ("month", "year"):
        start = F.trunc(utc_date(ts), unit)
        return F.timestamp_micros(F.unix_date(start).cast("long") * MICROS_PER_DAY)
    raise ValueError(f"unknown unit {unit!r}; expected one of {UNITS}")


def truncate_ntz(ts, unit: str) -> Column:
    """Truncate a zone-less timestamp down to the start of ``unit``."""
    ts = _col(ts)
    zero = F.lit(0)
    if unit == "minute":
        return ntz_minute(ts)
    if unit == "hour":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), zero, zero)
    if unit == "day":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), zero, zero, zero)
    if unit == "month":
        return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), zero, zero, zero)
    if unit == "year":
        return F.make_timestamp_ntz(F.year(ts), F.lit(1), F.lit(1), zero, zero, zero)
    raise ValueError(f"unknown unit {unit!r}; expected one of {UNITS}")
