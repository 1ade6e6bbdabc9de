"""Log time parsing and clock alignment as native column expressions.

Logs carry text such as ``2026-03-27 10:00:05.123``; some writers use ``/`` in
the date, a comma before the fraction, six fraction digits or none.  Rows are
compared on one clock: the local wall time, read as if it were UTC, in whole
seconds (``sec``) or milliseconds (``ms``).  Bands are applied to floored values,
never to differences of full-precision times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playlog.settings import DEFAULT, Settings

# Accepted shapes of a log time: dash or slash date, a space, the time, then an
# optional dot or comma and one to six fraction digits.
LOG_TIME_PATTERN = (r"^[0-9]{4}(-[0-9]{2}-[0-9]{2}|/[0-9]{2}/[0-9]{2}) "
                    r"[0-9]{2}:[0-9]{2}:[0-9]{2}([.,][0-9]{1,6})?\z")


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_log_time(text: Column | str) -> Column:
    """Wall time written in the log, as ``timestamp_ntz``; null unless an accepted shape."""
    t = _c(text)
    return F.when(t.rlike(LOG_TIME_PATTERN), F.translate(t, "/,", "-.").try_cast("timestamp_ntz"))


def to_local(ts: Column, clock: str, settings: Settings = DEFAULT) -> Column:
    """Local wall time of a parsed log time stamped on ``clock`` ('utc' or 'local')."""
    if clock == "local":
        return ts
    if clock == "utc":
        return F.convert_timezone(F.lit(settings.source_zone), F.lit(settings.local_zone), ts)
    raise ValueError(f"unknown clock {clock!r}")


def local_time(text: Column | str, clock: str, settings: Settings = DEFAULT) -> Column:
    """Parse a log time and bring it to the local wall clock."""
    return to_local(parse_log_time(text), clock, settings)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970 of a wall time read as UTC."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ts)


def _floor_div(us: Column, unit: int) -> Column:
    return ((us - F.pmod(us, F.lit(unit))) / F.lit(unit)).cast("long")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970 of a wall time read as UTC, floored."""
    return _floor_div(epoch_micros(ts), 1_000_000)


def epoch_millis(ts: Column) -> Column:
    """Whole milliseconds since 1970 of a wall time read as UTC, floored."""
    return _floor_div(epoch_micros(ts), 1_000)


def from_epoch_seconds(sec: Column) -> Column:
    """Wall time (``timestamp_ntz``) of whole seconds since 1970."""
    return F.timestamp_add("SECOND", sec, _epoch())


def floor_seconds(ts: Column) -> Column:
    """A wall time with its fraction of a second dropped."""
    return from_epoch_seconds(epoch_seconds(ts))


def sec(text: Column | str, clock: str, settings: Settings = DEFAULT) -> Column:
    """Floored local epoch second of a log time; the join clock of every band."""
    return epoch_seconds(local_time(text, clock, settings))


def ms(text: Column | str, clock: str, settings: Settings = DEFAULT) -> Column:
    """Floored local epoch millisecond of a log time."""
    return epoch_millis(local_time(text, clock, settings))


def format_seconds(ts: Column) -> Column:
    """Wall time as ``yyyy-MM-dd HH:mm:ss`` text, the report's date text form."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def raw_day(text: Column | str) -> Column:
    """Calendar day written in a log time (its first ten characters), as ``yyyy-MM-dd`` text."""
    return F.translate(F.substring(_c(text), 1, 10), "/", "-")


def wall_day(text: Column | str) -> Column:
    """Calendar day of the parsed, unshifted log time; null when the time does not parse."""
    return F.to_date(parse_log_time(text))


def local_day(text: Column | str, clock: str, settings: Settings = DEFAULT) -> Column:
    """Local calendar day of a log time."""
    return F.to_date(local_time(text, clock, settings))
