"""Event-time expressions.

Event times travel as ISO-8601 text.  A value counts as a time only when it
starts with a calendar date (``YYYY-MM-DD``) followed by a clock time; ``Z`` or
no zone means UTC and an explicit offset is applied.  The daily counters use
the date as written, in the text's own offset, while hours use UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T' or space, hh:mm, optional :ss and fraction, optional zone.
ISO_DATETIME = (r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
                r"(Z|[+-]\d{2}(:?\d{2})?)?$")

SECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
MICRO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text to a TIMESTAMP instant; null for anything else.

    The guard keeps Spark's lenient cast from turning a bare clock time into
    today, or a year into January 1.
    """
    return F.when(text.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def local_date(text: Column) -> Column:
    """The calendar date written at the start of the text, not converted to UTC."""
    return F.when(text.rlike(ISO_DATETIME), F.substring(text, 1, 10).try_cast("date"))


def floor_hour(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts`` (session zone is UTC)."""
    return F.date_trunc("hour", ts)


def hour_text(ts: Column) -> Column:
    """An hour bound written ``YYYY-MM-DDTHH:MM:SS``."""
    return F.date_format(ts, SECOND_FORMAT)


def lookup_time_text(ts: Column) -> Column:
    """Time of a stored row as a lookup prints it.

    The stored value keeps milliseconds; the text has six fraction digits only
    when the fraction is non-zero.
    """
    ms = F.date_trunc("millisecond", ts)
    return (F.when(ms.isNull(), F.lit(None).cast("string"))
            .when(F.unix_micros(ms) % 1_000_000 == 0, F.date_format(ms, SECOND_FORMAT))
            .otherwise(F.date_format(ms, MICRO_FORMAT)))


def as_timestamp(value) -> Column:
    """A literal instant from a datetime or ISO text (UTC when no zone)."""
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")


def as_date(value) -> Column:
    """A literal date from a date or ``YYYY-MM-DD`` text."""
    return F.lit(str(value)).cast("date")
