"""Event-time parsing, wall clocks, windows and ISO rendering.

All expressions are native Spark column expressions and do not depend on the
session time zone: instants come from text that always carries an explicit
offset, and wall clocks are handled as ``TIMESTAMP_NTZ`` or as text.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatehouse.config import SITE_OFFSET, SITE_OFFSET_SECONDS, WINDOW_SECONDS

# Accepted event-time shape: date, 'T' or one space, HH:MM, optional :SS with
# an optional fraction, then an optional 'Z' or +HH:MM / -HH:MM offset.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"
)

# The usual form, with seconds and an offset, which Spark's cast reads as it is.
COMPLETE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})\z"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def event_instant(c: Column, default_offset: str = SITE_OFFSET) -> Column:
    """The instant that an event time names, at ``default_offset`` unless it has an offset of its own.

    Null unless the text has the accepted shape and names a real calendar time, which Spark's own
    cast checks. Most texts are complete and are cast as they are. The others are completed with
    missing seconds and a missing offset (Spark's cast rejects a minute-only time that carries an
    offset): once they have the shape, date and HH:MM end at position 16, ':SS' starts at 17 and
    the text ends in 'Z' or '±HH:MM' if it has an offset.
    """
    seconds = F.when(F.substring(c, 17, 1) == ":", F.lit("")).otherwise(F.lit(":00"))
    offset = F.when((F.substring(c, -1, 1) == "Z") | F.substring(c, -6, 1).isin("+", "-"), F.lit("")).otherwise(F.lit(default_offset))
    text = F.concat(F.substring(c, 1, 16), seconds, F.substring(c, 17, 1 << 30), offset)
    return (F.when(c.rlike(COMPLETE_TIME_PATTERN), c.try_cast("timestamp"))
            .when(c.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp")))


def written_clock(c: Column) -> Column:
    """Date and time as written in a readable event time, with the fraction cut and the offset ignored."""
    length = F.when(F.substring(c, 17, 1) == ":", F.lit(19)).otherwise(F.lit(16))
    return F.substring(c, F.lit(1), length).try_cast("timestamp_ntz")


def logtime_text(wall_clock: Column) -> Column:
    """Wall clock (whole seconds) as 'yyyy-MM-dd HH:mm:ss' text."""
    return F.substring(wall_clock.cast("string"), 1, 19)


def wall_seconds(wall_clock: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 on the wall clock, as a long."""
    return (F.unix_date(wall_clock.cast("date")).cast("long") * 86400
            + F.hour(wall_clock) * 3600 + F.minute(wall_clock) * 60 + F.second(wall_clock))


def window_floor(ts: Column, seconds: int = WINDOW_SECONDS) -> Column:
    """Instant floored to a multiple of ``seconds`` since the epoch."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def add_seconds(ts: Column, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(seconds * 1_000_000))


def local_date(ts: Column, offset_seconds: int = SITE_OFFSET_SECONDS) -> Column:
    """Calendar date of an instant at the site offset."""
    return F.date_from_unix_date(
        F.floor((F.unix_micros(ts) + F.lit(offset_seconds * 1_000_000)) / 86_400_000_000).cast("int"))


def local_wall_clock(ts: Column, offset_seconds: int = SITE_OFFSET_SECONDS) -> Column:
    """Instant as a ``TIMESTAMP_NTZ`` wall clock at the site offset."""
    micros = F.unix_micros(ts) + F.lit(offset_seconds * 1_000_000)
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def iso_text(ts: Column, offset: str = SITE_OFFSET,
             offset_seconds: int = SITE_OFFSET_SECONDS) -> Column:
    """Instant as 'yyyy-MM-ddTHH:mm:ss' at the site offset, plus the offset."""
    wall = F.substring(local_wall_clock(ts, offset_seconds).cast("string"), 1, 19)
    return F.concat(F.overlay(wall, F.lit("T"), 11), F.lit(offset))


def parse_instant(text: Column, offset: str = SITE_OFFSET) -> Column:
    """Instant of a date or date and time as text, read at ``offset`` unless it names one; null if unreadable."""
    trimmed = F.trim(text)
    return event_instant(F.when(F.length(trimmed) == 10, F.concat(trimmed, F.lit("T00:00"))).otherwise(trimmed), offset)


def instant(value: str | date, offset: str = SITE_OFFSET) -> Column:
    """A time parameter as an instant: text, a date, or a datetime, at the site's offset unless it names one.

    Text that cannot be read stops the job instead of selecting nothing.
    """
    text = value.isoformat() if isinstance(value, date) else value
    return F.coalesce(parse_instant(F.lit(text), offset), F.raise_error(F.lit(f"not a time: {text!r}")).cast("timestamp"))
