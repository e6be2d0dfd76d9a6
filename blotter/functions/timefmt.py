"""Parsing of the feed's wall-clock time text.

The feed writes times as ``MM/dd/yyyy hh:mm:ss AM`` on a 12-hour clock with no
zone. They are parsed to ``timestamp_ntz`` so that no session time zone can
shift them (a zoned parse moves 02:30 on a spring-forward day to 03:30).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed time text, 12-hour clock with an AM/PM marker.
FEED_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
# Run-log time text, 24-hour clock.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_FEED_TIME_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AP]M)$"
_LOG_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(t: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime, built from its text so
    that neither the Python process's zone nor the session zone shifts it."""
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_feed_time(c: Column | str) -> Column:
    """Strict parse of feed time text; an unparseable value fails the query.

    Use it where the data promises valid times, so that a broken value is an
    error rather than a silent null.
    """
    return F.to_timestamp_ntz(_col(c), F.lit(FEED_TIME_FORMAT))


def parse_feed_time_ignoring_marker(c: Column | str) -> Column:
    """A legacy reading of feed time: the first 19 characters on a 24-hour
    clock, the AM/PM marker ignored (01:30 PM gives hour 1, 12:05 AM hour
    12). Offered only to compare with tables loaded that way."""
    return F.to_timestamp_ntz(F.substring(_col(c), 1, 19), F.lit("MM/dd/yyyy HH:mm:ss"))


def _digits(c: Column, pos: int, n: int) -> Column:
    return F.substring(c, pos, n).try_cast("int")


def parse_feed_time_lenient(c: Column | str) -> Column:
    """Parse feed time text, giving null for any other form.

    Only ``MM/dd/yyyy hh:mm:ss AM|PM`` with an hour of 01-12 and a real calendar
    date is accepted; ISO text, 24-hour text without a marker, all-zero dates
    and impossible days give null instead of an error. The text is fixed
    width once the pattern matches, so its parts are cut by position.
    """
    c = _col(c)
    ok = c.rlike(_FEED_TIME_PATTERN)
    hour12 = _digits(c, 12, 2)
    pm = F.substring(c, 21, 2) == F.lit("PM")
    hour24 = F.when(hour12 == 12, F.lit(0)).otherwise(hour12) + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    valid_hour = (hour12 >= 1) & (hour12 <= 12)
    ts = F.try_make_timestamp_ntz(
        years=_digits(c, 7, 4),
        months=_digits(c, 1, 2),
        days=_digits(c, 4, 2),
        hours=hour24,
        mins=_digits(c, 15, 2),
        secs=_digits(c, 18, 2).cast("decimal(16,6)"),
    )
    return F.when(ok & valid_hour, ts)


def parse_log_time(c: Column | str) -> Column:
    """Parse run-log time text ``yyyy-MM-dd HH:mm:ss``; other forms give null."""
    c = _col(c)
    ts = F.try_make_timestamp_ntz(
        years=_digits(c, 1, 4),
        months=_digits(c, 6, 2),
        days=_digits(c, 9, 2),
        hours=_digits(c, 12, 2),
        mins=_digits(c, 15, 2),
        secs=_digits(c, 18, 2).cast("decimal(16,6)"),
    )
    return F.when(c.rlike(_LOG_TIME_PATTERN), ts)


def hour_start(ts: Column) -> Column:
    """The wall-clock hour a ``timestamp_ntz`` falls in, as ``timestamp_ntz``.

    Built from the value's own fields: ``date_trunc`` returns a zoned
    timestamp, which shifts wall times in a session zone's daylight-saving
    gap.
    """
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hours_between(later: Column, earlier: Column) -> Column:
    """Fractional hours from ``earlier`` to ``later``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(3_600_000_000.0)


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from ``earlier`` to ``later``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(86_400_000_000.0)
