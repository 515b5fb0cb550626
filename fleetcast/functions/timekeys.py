"""Zone-less time arithmetic on TIMESTAMP_NTZ columns.

Everything works on microseconds since 1970-01-01 00:00 computed from the
calendar fields, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Text layout of zone-less times: yyyy-MM-dd HH:mm:ss, with a valid hour,
# minute and second; the calendar date is checked when the value is built.
_TIME_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ value (BIGINT).

    Built from the calendar day and the time-of-day fields, which are
    zone-free for TIMESTAMP_NTZ; ``timestamp_diff`` would first convert to a
    zoned timestamp and shift across daylight-saving changes.
    """
    ts = _col(ts)
    day = F.unix_date(ts.cast("date")).cast("long")
    sec = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return (day * F.lit(MICROS_PER_DAY) + F.hour(ts).cast("long") * F.lit(MICROS_PER_HOUR)
            + F.minute(ts).cast("long") * F.lit(60_000_000) + sec)


def from_micros(us) -> Column:
    """TIMESTAMP_NTZ at ``us`` microseconds after the epoch."""
    return F.timestamp_add("MICROSECOND", _col(us), F.expr(EPOCH))


def bucket_floor(ts, hours: int = 3) -> Column:
    """Start of the ``hours``-wide bucket holding ``ts`` (buckets align to midnight)."""
    step = hours * MICROS_PER_HOUR
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(step)))


def bucket_end(ts, hours: int = 3) -> Column:
    """End label t of the bucket [t - hours, t) holding ``ts``."""
    step = hours * MICROS_PER_HOUR
    us = micros(ts)
    return from_micros(us - F.pmod(us, F.lit(step)) + F.lit(step))


def bucket_index(ts, hours: int = 3) -> Column:
    """Integer index of the bucket that ends at or holds ``ts``'s grid point.

    For a grid instant t (a bucket end) this is t / hours; consecutive
    buckets differ by exactly one, so range frames count buckets.
    """
    step = hours * MICROS_PER_HOUR
    us = micros(ts)
    return ((us - F.pmod(us, F.lit(step))) / F.lit(step)).cast("long")


def elapsed_days(later, earlier) -> Column:
    """(later - earlier) in fractional days; one hour is 1/24."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_DAY))


def next_month_start(ts) -> Column:
    """First day of the month after ``ts``'s month, keeping its time of day."""
    ts = _col(ts)
    first_of_month = F.timestamp_add("DAY", F.lit(1) - F.dayofmonth(ts), ts)
    return F.timestamp_add("MONTH", F.lit(1), first_of_month)


def parse_ntz(text) -> Column:
    """Parses ``yyyy-MM-dd HH:mm:ss`` text, surrounding white space removed.

    Returns a TIMESTAMP_NTZ, or null for null, empty or malformed text,
    other layouts, offsets and impossible dates. The value is built from
    its fields, so no session time zone can shift it.
    """
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    ok = t.rlike(_TIME_TEXT)

    def part(i: int) -> Column:
        return F.regexp_extract(t, _TIME_TEXT, i).cast("int")

    built = F.try_make_timestamp_ntz(
        years=part(1), months=part(2), days=part(3),
        hours=part(4), mins=part(5), secs=part(6).cast("decimal(16,6)"))
    return F.when(ok, built)


def fold_version(index, end) -> Column:
    """Version name such as ``v_1_20150731`` from a fold number and its train end."""
    return F.concat_ws("_", F.lit("v"), _col(index).cast("string"), F.date_format(_col(end), "yyyyMMdd"))
