"""Time parsing and bucketing.

Trip times are wall-clock values: the meter's local reading, never shifted by a
session time zone. They are kept as ``timestamp_ntz``. Monitoring events carry
real instants (``timestamp``) and are bucketed on UTC hours, independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

# Accepted trip time text: a year-month-day date (four-digit year, one- or
# two-digit month and day), optionally followed by a space or 'T' and
# hour:minute[:second[.fraction]], with surrounding white space allowed.
WALLCLOCK_TEXT = (
    r"^\s*(\d{4}-\d{1,2}-\d{1,2}(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?)\s*\z"
)

MICROS_PER_HOUR = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wallclock(text: Column | str) -> Column:
    """Parse trip time text to ``timestamp_ntz``; null for anything that is not a real date and time.

    The regular expression fixes the accepted shapes (Spark's cast alone would
    also take '2024-03' or a zone suffix); ``try_cast`` then rejects impossible
    calendar dates and clock times such as 2024-02-30 or 24:00.
    """
    core = F.regexp_extract(_col(text), WALLCLOCK_TEXT, 1)
    return F.when(core != "", core.try_cast("timestamp_ntz"))


def year_first(text: Column | str) -> Column:
    """Rewrite a leading month/day/year date as year-month-day; any other text stays as it is."""
    return F.regexp_replace(_col(text), r"^(\s*)(\d{1,2})/(\d{1,2})/(\d{4})(?!\d)", "$1$4-$2-$3")


def as_wallclock(c: Column | str, data_type: DataType) -> Column:
    """Turn a time column of any stored type into a wall-clock ``timestamp_ntz``."""
    c = _col(c)
    if isinstance(data_type, StringType):
        return wallclock(c)
    if isinstance(data_type, (TimestampNTZType, TimestampType, DateType)):
        return c.cast("timestamp_ntz")
    raise TypeError(f"cannot read a trip time from a {data_type.simpleString()} column")


def format_wallclock(c: Column | str) -> Column:
    """Render a wall-clock time to whole seconds as ``yyyy-MM-dd HH:mm:ss``; null stays null.

    The cast, unlike ``date_format``, does not pass through the session time zone.
    """
    return F.substring(_col(c).cast("timestamp_ntz").cast("string"), 1, 19)


def utc_hour(ts: Column | str) -> Column:
    """Cut an instant down to its whole UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
