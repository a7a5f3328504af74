"""Pickup-time column functions.

Pickup times arrive as text. They are read as wall-clock ``yyyy-MM-dd HH:mm:ss``
with no time zone, so a time that does not exist in local time (the spring
daylight-saving gap) is still a valid reading and keeps its written hour.
Anything else, including impossible dates such as February 30 or hour 24,
reads as NULL instead of failing the job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text layout accepted for a pickup time, after trimming blanks.
WALL_CLOCK_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock_time(text) -> Column:
    """Parse trimmed text as a zone-less timestamp; unreadable text gives NULL."""
    t = F.trim(_col(text))

    def part(start, length):
        return F.substring(t, start, length).cast("int")

    return F.when(
        t.rlike(WALL_CLOCK_PATTERN),
        F.try_make_timestamp_ntz(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
            part(18, 2).cast("decimal(16,6)"),
        ),
    )


def pickup_hour(ts) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts))


def pickup_dayofweek(ts) -> Column:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(_col(ts))


def pickup_date(ts) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(_col(ts))


_US_PER_DAY = 86_400_000_000
_US_PER_HOUR = 3_600_000_000
_US_PER_MINUTE = 60_000_000


def wall_clock_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp.

    Built from the calendar date and the time-of-day fields, none of which
    consults the session time zone, so daylight-saving rules never apply."""
    ts = _col(ts)
    return (
        F.unix_date(F.to_date(ts)).cast("long") * _US_PER_DAY
        + F.hour(ts).cast("long") * _US_PER_HOUR
        + F.minute(ts).cast("long") * _US_PER_MINUTE
        + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    )


def as_instant(ts) -> Column:
    """A zone-less timestamp as the instant with the same UTC wall-clock reading.

    Event-time watermarks need instants; this mapping is monotone and does not
    depend on the session time zone, so daylight-saving changes cannot reorder
    events or shift windows."""
    return F.timestamp_micros(wall_clock_micros(ts))


def as_wall_clock(instant) -> Column:
    """Inverse of :func:`as_instant`: the UTC wall-clock reading of an instant."""
    us = F.unix_micros(_col(instant))
    days = F.floor(us / F.lit(_US_PER_DAY)).cast("long")
    rest = us - days * _US_PER_DAY
    d = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.floor(rest / F.lit(_US_PER_HOUR)).cast("int"),
        F.floor((rest % _US_PER_HOUR) / F.lit(_US_PER_MINUTE)).cast("int"),
        ((rest % _US_PER_MINUTE).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(16,6)"),
    )


def pickup_timestamp(text="pickup_datetime") -> Column:
    """The pickup time of a trip: its text read by :func:`wall_clock_time`."""
    return wall_clock_time(text)


def week_start(ts) -> Column:
    """Monday of the week of a zone-less timestamp, as a date."""
    d = F.to_date(_col(ts))
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def hour_start(ts) -> Column:
    """A zone-less timestamp truncated to the start of its hour."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
