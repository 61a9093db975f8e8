"""Calendar expressions on zone-less (timestamp_ntz) wall-clock values.

None of these depend on the session time zone: dates are taken from the
wall-clock value itself, so a trip across a daylight-saving change keeps its
metered minutes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A timestamp_ntz literal from 'YYYY-MM-DD HH:MM:SS' text (no zone applied)."""
    return F.lit(text).cast("timestamp_ntz")


# Weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

_EPOCH = "1970-01-01 00:00:00"


def _epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 of a zone-less value, with no zone applied.

    ``unix_timestamp`` of a timestamp_ntz is plain arithmetic on the stored
    wall-clock value; it rounds towards zero, so it is a floor only from 1970 on.
    """
    return F.unix_timestamp(ts)


def _calendar_minute_boundaries(start: Column, end: Column) -> Column:
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    hours = (F.hour(end) - F.hour(start)).cast("long")
    minutes = (F.minute(end) - F.minute(start)).cast("long")
    return days * 1440 + hours * 60 + minutes


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from start to end, as a long.

    Both times are truncated to the minute before subtracting, so
    08:00:59 -> 08:01:01 is 1 and 08:00:01 -> 08:00:59 is 0.  No zone
    conversion is involved: whole minutes of the wall-clock values are
    compared.  Values before 1970 take an equivalent calendar-field path.
    """
    fast = F.floor(_epoch_seconds(end) / 60) - F.floor(_epoch_seconds(start) / 60)
    modern = (start >= ntz(_EPOCH)) & (end >= ntz(_EPOCH))
    return F.when(modern, fast).otherwise(_calendar_minute_boundaries(start, end))


def pickup_hour(ts: Column) -> Column:
    """Hour of day 0-23 as a long."""
    fast = F.floor(F.pmod(_epoch_seconds(ts), F.lit(86400)) / 3600)
    return F.when(ts >= ntz(_EPOCH), fast).otherwise(F.hour(ts).cast("long"))


def day_name(ts: Column) -> Column:
    """Full English weekday name, e.g. 'Sunday' (1970-01-01 was a Thursday)."""
    days = F.floor(_epoch_seconds(ts) / 86400)
    index = (F.pmod(days + 4, F.lit(7)) + 1).cast("int")
    fast = F.element_at(F.array(*[F.lit(d) for d in WEEKDAYS]), index)
    return F.when(ts >= ntz(_EPOCH), fast).otherwise(F.date_format(ts, "EEEE"))


def month_start(ts: Column) -> Column:
    """Midnight on the first day of the value's month, as timestamp_ntz."""
    return F.trunc(F.to_date(ts), "month").cast("timestamp_ntz")


def fee_era(ts: Column, fee_start: str) -> Column:
    """'after' when ts is at or after fee_start, else 'before'."""
    return F.when(ts >= ntz(fee_start), F.lit("after")).otherwise(F.lit("before"))


def _calendar_instant(ts: Column) -> Column:
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    micros = (
        days * F.lit(86_400_000_000)
        + F.hour(ts).cast("long") * F.lit(3_600_000_000)
        + F.minute(ts).cast("long") * F.lit(60_000_000)
        + (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    )
    return F.timestamp_micros(micros)


def utc_instant(ts: Column) -> Column:
    """The instant whose UTC wall clock equals the zone-less value (for event-time watermarks).

    It does not depend on the session time zone: only the fraction of a second
    is taken from the value in that zone, and zones differ by whole seconds.
    """
    fraction = F.pmod(F.unix_micros(ts.cast("timestamp")), F.lit(1_000_000))
    fast = F.timestamp_micros(_epoch_seconds(ts) * 1_000_000 + fraction)
    return F.when(ts >= ntz(_EPOCH), fast).otherwise(_calendar_instant(ts))


def hour_start(ts: Column) -> Column:
    """The zone-less value truncated to the hour, still timestamp_ntz."""
    fast = ntz(_EPOCH) + F.expr("INTERVAL '1' HOUR") * F.floor(_epoch_seconds(ts) / 3600)
    calendar = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return F.when(ts >= ntz(_EPOCH), fast).otherwise(calendar)
