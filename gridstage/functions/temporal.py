"""Date and clock parsing for the event log.

Clocks arrive as 'H:mm:ss.SSS' with irregularities: one-digit hours, ':' before the
milliseconds and trailing no-break spaces. Instants are carried as integer
milliseconds since the epoch (no zone), which keeps differences and buckets exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridstage.functions.text import strip_space

MS_PER_DAY = 86_400_000
_CLOCK = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.:][0-9]{3}$"
_DATE = r"^([0-9]{2})/([0-9]{2})/([0-9]{2})$"


def parse_event_date(c: Column | str) -> Column:
    """'dd/MM/yy' with the year read as 2000 + yy; NULL when it does not exist."""
    return date_from_text(strip_space(F.col(c) if isinstance(c, str) else c))


def date_from_text(t: Column) -> Column:
    """The date of a stripped 'dd/MM/yy' text, put in ISO order, which Spark casts fastest."""
    iso = F.concat(F.lit("20"), t.substr(7, 2), F.lit("-"), t.substr(4, 2), F.lit("-"), t.substr(1, 2))
    return F.when(t.rlike(_DATE), iso.try_cast("date"))


def clock_millis(c: Column | str) -> Column:
    """Milliseconds since midnight of a clock text, NULL when it does not parse.

    A trailing '*' (previous-day marker) must be removed by the caller first.
    """
    return clock_from_text(strip_space(F.col(c) if isinstance(c, str) else c))


def clock_from_text(t: Column) -> Column:
    """Clock milliseconds of a stripped clock text, read as one number HHmmssSSS."""
    digits = F.translate(t, ":.", "").try_cast("long")
    hours, minutes = F.floor(digits / 10_000_000), F.floor(digits / 100_000) % 100
    return F.when(t.rlike(_CLOCK), (hours * 60 + minutes) * 60_000 + digits % 100_000)


def local_clock_parts(c: Column | str) -> tuple[Column, Column]:
    """Split a local clock into (milliseconds, starred): '21:58:14.250*' means the
    previous day."""
    t = strip_space(F.col(c) if isinstance(c, str) else c)
    starred = t.endswith("*")
    bare = F.regexp_replace(t, r"\*$", "")
    return clock_from_text(bare), starred


def epoch_millis(date_col: Column, clock_ms: Column) -> Column:
    """Instant as milliseconds since 1970-01-01 00:00 of a wall-clock date and time."""
    return F.unix_date(date_col).cast("long") * MS_PER_DAY + clock_ms


def millis_to_timestamp_ntz(ms: Column) -> Column:
    """Zone-free timestamp of an epoch-millisecond value."""
    day = F.floor(ms / MS_PER_DAY)
    rest = ms - day * MS_PER_DAY
    date = F.date_from_unix_date(day.cast("int"))
    secs = (rest / F.lit(1000)).cast("decimal(18,6)")
    return date.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)
