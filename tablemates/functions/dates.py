"""Date and time parsing and formatting for the calendar, survey, API and ticket titles.

Column parsers are strict and return null for any other format. None depends on the session time zone.
"""

import datetime
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablemates.functions.text import as_column

# Examples, in order: 2023-12-17 or 2023-1-2; 9/3/2017 8:05:00 (month first); 2024-01-03T08:15:00-07:00.
DATE_PATTERN = r"(?!0000)([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
SURVEY_TIME_PATTERN = (
    r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4}) ([0-9]{1,2}:[0-9]{2}:[0-9]{2})"
)
ISO_TIME_PATTERN = r"(?!0000)(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)"

# English ordinal suffixes by day of month; all other days use TH.
DAY_SUFFIXES = {"ST": (1, 21, 31), "ND": (2, 22), "RD": (3, 23)}


def parse_date(value: str | datetime.date) -> datetime.date:
    """Check a date argument, which must be a real day written year-month-day."""
    if isinstance(value, datetime.date):
        return value
    date_match = re.fullmatch(DATE_PATTERN, str(value))
    if not date_match:
        raise ValueError(f"{value!r} is not written as year-month-day")
    try:
        return datetime.date(*map(int, date_match.groups()))
    except ValueError as error:
        raise ValueError(f"{value!r} is not a real year-month-day: {error}") from error


def parse_calendar_date(text: Column | str) -> Column:
    """Read a year-month-day date whose month and day need no leading zero."""
    text = as_column(text)
    return F.when(_is_full_match(text, DATE_PATTERN), text.try_cast("date"))


def date_label(date: Column | str) -> Column:
    """Format a date as it appears in ticket titles, without the year: ``SUN, DEC 17TH``."""
    day_of_month = F.dayofmonth(date)
    suffix_cases = [
        F.when(day_of_month.isin(*days), suffix)
        for suffix, days in DAY_SUFFIXES.items()
    ]
    return F.concat(
        F.upper(F.date_format(date, "EEE, MMM d")),
        F.coalesce(*suffix_cases, F.lit("TH")),
    )


def survey_time(text: Column | str) -> Column:
    """Parse a survey timestamp in ``month/day/year hour:minute:second`` format."""
    text = as_column(text)
    reordered = F.regexp_replace(text, SURVEY_TIME_PATTERN, "$3-$1-$2 $4")
    return F.when(
        _is_full_match(text, SURVEY_TIME_PATTERN), reordered.try_cast("timestamp_ntz")
    )


def to_survey_time_format(text: Column | str, pattern: str) -> Column:
    """Convert a timestamp string from the given Spark datetime ``pattern`` to the survey format."""
    timestamp = to_utc_timestamp_ntz(
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    )
    return F.regexp_replace(
        timestamp.cast("string"), r"(\d+)-(\d+)-(\d+) ([\d:]+).*", "$2/$3/$1 $4"
    )


def parse_iso_time_utc(text: Column | str) -> Column:
    """Parse an ISO 8601 timestamp with an offset into a ``timestamp_ntz`` in UTC."""
    text = as_column(text)
    normalized = F.replace(
        F.regexp_replace(text, ISO_TIME_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"),
        F.lit(":."),
        F.lit(":00."),
    )
    return to_utc_timestamp_ntz(
        F.when(
            _is_full_match(text, ISO_TIME_PATTERN), normalized.try_cast("timestamp_ltz")
        )
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds between two wall-clock timestamps, rounded down."""
    return F.floor((as_column(end) - as_column(start)).cast("decimal(24, 6)")).cast(
        "long"
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
