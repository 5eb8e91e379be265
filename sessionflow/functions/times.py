"""Event times: millisecond truncation, zoneless ISO-8601 text and nanosecond instants.

Every function here is independent of the session time zone: zoneless text is read
and printed as UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NANOS_PER_MILLI = 1_000_000
NANOS_PER_SECOND = 1_000_000_000

# yyyy-MM-ddTHH:mm, optionally :ss, optionally '.' and 1 to 9 fraction digits.
LOCAL_DATE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]{1,9}))?)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _floor_div_long(col: Column, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exact on longs."""
    d = F.lit(divisor).cast("long")
    return F.call_function("div", col.cast("long") - F.pmod(col.cast("long"), d), d)


def event_millis(ts: Column | str) -> Column:
    """A timestamp as epoch milliseconds, truncated to the whole millisecond."""
    return _floor_div_long(F.unix_micros(_c(ts)), 1000)


def millis_to_timestamp(ms: Column | str) -> Column:
    return F.timestamp_millis(_c(ms))


def nanos_to_timestamp(ns: Column | str) -> Column:
    """Epoch nanoseconds as a timestamp, truncated to the microsecond."""
    return F.timestamp_micros(_floor_div_long(_c(ns), 1000))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = _floor_div_long(F.unix_micros(_c(ts)), 86_400_000_000)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))


def local_date_time_nanos(text: Column | str) -> Column:
    """Epoch nanoseconds of a zoneless local date-time read as UTC, or null.

    The text must be exactly ``yyyy-MM-ddTHH:mm``, optionally ``:ss``, optionally
    ``.`` and 1 to 9 digits, on a real calendar date and time of day. Anything
    around it (spaces, ``Z``, an offset, a line end) or a bare date gives null, and so
    does a date too far away for 64 bits (before 1677 or after 2262). One regular
    expression checks the form, Spark's strict date parser checks the calendar
    date, and the time fields sit at fixed positions.
    """
    t = _c(text)
    matched = t.rlike(LOCAL_DATE_TIME)

    def field(pos: int, size: int) -> Column:
        # try_cast: text that does not match must not raise under ANSI mode.
        return F.substring(t, pos, size).try_cast("long")

    epoch_day = F.unix_date(F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")).cast("long")
    hour, minute = field(12, 2), field(15, 2)
    second = F.when(F.length(t) >= 19, field(18, 2)).otherwise(F.lit(0).cast("long"))
    fraction = F.when(F.length(t) > 20, F.rpad(F.substring(t, 21, 9), 9, "0").try_cast("long")).otherwise(
        F.lit(0).cast("long"))
    valid = matched & epoch_day.isNotNull() & (hour <= 23) & (minute <= 59) & (second <= 59)
    seconds = epoch_day * 86_400 + hour * 3_600 + minute * 60 + second
    nanos = F.try_add(F.try_multiply(seconds, F.lit(NANOS_PER_SECOND)), fraction)
    return F.when(valid, nanos)


def print_local_date_time(ns: Column | str) -> Column:
    """Epoch nanoseconds printed as ``yyyy-MM-ddTHH:mm[:ss[.fff|.ffffff|.fffffffff]]``.

    The fraction has 3, 6 or 9 digits, the fewest that are exact; seconds are left
    out when they and the fraction are zero.
    """
    n = _c(ns)
    secs = _floor_div_long(n, NANOS_PER_SECOND)
    frac = F.pmod(n, F.lit(NANOS_PER_SECOND).cast("long"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), _floor_div_long(secs, 86_400).cast("int"))
    in_day = F.pmod(secs, F.lit(86_400).cast("long"))
    hh = F.lpad(_floor_div_long(in_day, 3_600).cast("string"), 2, "0")
    mm = F.lpad(_floor_div_long(F.pmod(in_day, F.lit(3_600).cast("long")), 60).cast("string"), 2, "0")
    ss_val = F.pmod(in_day, F.lit(60).cast("long"))
    ss = F.lpad(ss_val.cast("string"), 2, "0")
    suffix = (
        F.when((frac == 0) & (ss_val == 0), F.lit(""))
        .when(frac == 0, F.concat(F.lit(":"), ss))
        .when(F.pmod(frac, F.lit(1_000_000).cast("long")) == 0,
              F.concat(F.lit(":"), ss, F.lit("."), F.lpad(_floor_div_long(frac, 1_000_000).cast("string"), 3, "0")))
        .when(F.pmod(frac, F.lit(1_000).cast("long")) == 0,
              F.concat(F.lit(":"), ss, F.lit("."), F.lpad(_floor_div_long(frac, 1_000).cast("string"), 6, "0")))
        .otherwise(F.concat(F.lit(":"), ss, F.lit("."), F.lpad(frac.cast("string"), 9, "0")))
    )
    return F.concat(day.cast("string"), F.lit("T"), hh, F.lit(":"), mm, suffix)
