"""Date tags in file names, and the ISO weeks used to organize output.

These functions do not depend on the current time or the session time zone.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    extract,
    floor,
    lit,
    lpad,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    substring,
    trunc,
    unix_seconds,
    weekofyear,
    when,
)

from quayside.functions.text import column
from quayside.settings import DEFAULTS, Settings

SECONDS_PER_DAY = 86_400

# Two-digit years at or above this value map to the 1900s.
_CENTURY_PIVOT = "69"


def is_extract_name(file_name: Column | str, settings: Settings = DEFAULTS) -> Column:
    """Check whether a file name has the prefix and suffix of a supplier extract."""
    name = column(file_name)
    return name.startswith(settings.file_prefix) & name.endswith(settings.file_suffix)


def date_tag(file_name: Column | str) -> Column:
    """Extract the six digits just before the extension, or null. The date is not validated."""
    return nullif(regexp_extract(file_name, r"([0-9]{6})\.[\p{L}0-9_]+\z", 1), lit(""))


def parse_tag_date(tag: Column | str) -> Column:
    """Parse a ``YYMMDD`` tag, returning null for an invalid date."""
    tag = column(tag)
    century = when(tag >= _CENTURY_PIVOT, "19").otherwise("20")
    return concat(century, regexp_replace(tag, "(..)(..)(..)", "$1-$2-$3")).try_cast(
        "date"
    )


def name_date(file_name: Column | str) -> Column:
    """Parse the first six consecutive digits anywhere in a file name as a date.

    The freshness check uses this date. It can differ from the date tag: ``x_20260623.csv`` has
    the tag 260623, but its first six digits, 202606, are not a valid date.
    """
    return parse_tag_date(regexp_substr(file_name, lit("[0-9]{6}")))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's ISO week."""
    return trunc(day, "week")


def is_same_iso_week(day: Column | str, other_day: Column | str) -> Column:
    """Check whether two dates fall in the same ISO year and week."""
    return week_start(day) == week_start(other_day)


def week_tag(day: Column | str) -> Column:
    """Format the ISO week before ``day`` as ``Y<yy>W<ww>``, since extracts cover the prior week."""
    reporting_date = date_sub(day, 7)
    year = extract(lit("YEAROFWEEK"), reporting_date).cast("string")
    week = weekofyear(reporting_date).cast("string")
    return concat(lit("Y"), substring(year, -2, 2), lit("W"), lpad(week, 2, "0"))


def week_tag_of(day: date) -> str:
    """Return the :func:`week_tag` of a Python date, used to name a run's folder."""
    year, week, _ = (day - timedelta(days=7)).isocalendar()
    return f"Y{year % 100:02d}W{week:02d}"


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
