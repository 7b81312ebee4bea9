"""Timestamp bucketing, formatting and parsing in UTC.

Everything is derived from epoch seconds, so results are the same in any session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.arguments import DATE_PATTERN

MINUTE, HOUR, DAY = 60, 3_600, 86_400
MICROS_PER_SECOND = 1_000_000

CLOCK_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def time_bucket(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing ``time``, counted from the epoch."""
    return F.floor(F.unix_seconds(time) / bucket_seconds)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return F.date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    """Return the UTC hour of ``time``, from 0 to 23."""
    return F.pmod(time_bucket(time, HOUR), F.lit(24)).cast("int")


def date_key(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM-dd`` in UTC."""
    return utc_day(time).cast("string")


def year_month_key(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM`` in UTC."""
    return F.substring(date_key(time), 1, 7)


def start_of_day(day: date, offset_days: int = 0) -> Column:
    """Return midnight UTC as a constant, so filters on it can use Parquet statistics."""
    return F.timestamp_seconds(
        F.lit(((day - date(1970, 1, 1)).days + offset_days) * DAY)
    )


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Truncate ``time`` to whole seconds and add ``seconds``."""
    return F.timestamp_seconds(F.unix_seconds(time) + seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.call_function(
        "div",
        micros - F.pmod(micros, F.lit(MICROS_PER_SECOND)),
        F.lit(MICROS_PER_SECOND),
    )


def iso_time(time: Column | str) -> Column:
    """Format ``time`` as ``yyyy-MM-ddTHH:mm:ssZ`` in UTC, dropping fractional seconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timestamp_str = F.timestamp_add("SECOND", F.unix_seconds(time), epoch).cast(
        "string"
    )
    return F.concat(F.replace(timestamp_str, F.lit(" "), F.lit("T")), F.lit("Z"))


def timeframe_label(start: Column | str, end: Column | str) -> Column:
    """Format a time range as two ISO timestamps joined by a hyphen."""
    return F.concat(iso_time(start), F.lit("-"), iso_time(end))


def parse_published_at(text: Column | str) -> Column:
    """Parse the first 19 characters of an ISO timestamp as UTC, returning null if invalid.

    A space is accepted in place of the ``T``. Fractional seconds and the UTC offset are ignored:
    feed timestamps keep the publisher's wall-clock time.
    """
    timestamp_str = F.regexp_extract(text, rf"\A{DATE_PATTERN}[T ]{CLOCK_PATTERN}", 0)
    return F.when(
        timestamp_str != "", F.concat(timestamp_str, F.lit("Z")).try_cast("timestamp")
    )


def is_date(text: Column) -> Column:
    """Return whether ``text`` is a valid date in strict ``yyyy-MM-dd`` format; false for null."""
    return text.try_cast("date").isNotNull() & text.rlike(rf"\A{DATE_PATTERN}\z")
