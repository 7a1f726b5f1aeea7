"""Date expressions. Weeks run from Monday (1) to Sunday (7)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
UNKNOWN_MONTH = "unknown"


def parse_date(column: Column, fmt: str | None = None) -> Column:
    """Parse a string column as a date.

    Dates and nulls pass through. Malformed strings raise an error, even with ANSI mode disabled.
    """
    parsed = F.try_to_date(column, fmt)
    parse_error = F.raise_error(
        F.concat(F.lit("Malformed date: "), column.cast("string"))
    )
    return F.when(column.isNotNull() & parsed.isNull(), parse_error).otherwise(parsed)


def weekday_no(date: Column | str) -> Column:
    """Return the ISO day of the week, from 1 for Monday to 7 for Sunday."""
    # Day 0 of the Unix epoch was a Thursday.
    return F.pmod(F.unix_date(date) + 3, F.lit(7)) + 1


def weekday_name(weekday: Column) -> Column:
    """Return the English name for an ISO weekday number."""
    # On a constant array, ``element_at`` would return the last element for a null index.
    return F.get(F.lit(list(WEEKDAYS)), weekday - 1)


def day_name(date: Column | str) -> Column:
    """Return the English name of the date's weekday."""
    return weekday_name(weekday_no(date))


def week_start(date: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return F.date_sub(date, weekday_no(date) - 1)


def iso_year(date: Column | str) -> Column:
    """Return the ISO 8601 week-numbering year, which is the year of the week's Thursday."""
    return F.year(F.date_add(week_start(date), 3))


def month_label(date: Column | str) -> Column:
    """Format the date as ``yyyy-MM``, or return ``unknown`` for a null date."""
    # Avoid ``date_format``, which needs a timestamp and time zone conversion for every row.
    label = F.concat(
        F.lpad(F.year(date), 4, "0"), F.lit("-"), F.lpad(F.month(date), 2, "0")
    )
    return F.coalesce(label, F.lit(UNKNOWN_MONTH))


def date_spine(start: Column | str, end: Column | str) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))
