"""Date and time helpers. All timestamps are in the shop's local time and independent of the session time zone."""

import calendar
from datetime import date, datetime, timedelta
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    lit,
    substring,
    substring_index,
    translate,
    trunc,
)

from marketlens.functions.text import null_unless_matches

PERIODS = ("day", "week", "month", "year")

DASHED_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
DOTTED_DATE_PATTERN = r"(?!0000)[0-9]{4}\.[0-9]{2}\.[0-9]{2}"
TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
PAGE_TIMESTAMP_PATTERN = rf"(?:{DASHED_DATE_PATTERN}|{DOTTED_DATE_PATTERN})(?: [0-9]{{2}}:[0-9]{{2}}| {TIME_PATTERN})?"

Moment = TypeVar("Moment", date, datetime)


def parse_timestamp(text: Column, pattern: str = PAGE_TIMESTAMP_PATTERN) -> Column:
    """Parse a timestamp matching the regex `pattern`. Seller pages use dashed or dotted dates with an optional time."""
    return translate(null_unless_matches(text, pattern), ".", "-").try_cast(
        "timestamp_ntz"
    )


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return null_unless_matches(text, DASHED_DATE_PATTERN).try_cast("date")


def iso_date(text: Column) -> Column:
    """The day an ISO timestamp names, whatever its offset: '2023-02-01T00:30:00+09:00' is 1 February."""
    return parse_date(substring(text, 1, 10))


def truncate_to_month(column: str) -> Column:
    """Truncate to the first day of the month. Group by this before formatting so each month is formatted only once."""
    return trunc(col(column).cast("date"), "month")


def format_month(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return date_format(date_col, "yyyy-MM")


def time_text(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss. `date_format` would shift times in the session time zone's DST gap."""
    return substring_index(moment.cast("string"), ".", 1)


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def epoch_micros(moment: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01. Every day counts as 24 hours, in any session time zone."""
    seconds = (moment - timestamp_ntz_literal(date(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def subtract_months(moment: Moment, months: int) -> Moment:
    """Subtract calendar months, clamping the day to the end of the resulting month."""
    year, month = divmod(moment.year * 12 + moment.month - 1 - months, 12)
    return moment.replace(
        year=year,
        month=month + 1,
        day=min(moment.day, calendar.monthrange(year, month + 1)[1]),
    )


def period_start(period: str, as_of: datetime) -> datetime:
    """Return the start of the trailing day, week, month or year that ends at `as_of`."""
    if period not in PERIODS:
        raise ValueError(f"unknown period {period!r}; choose from {', '.join(PERIODS)}")
    if period in ("day", "week"):
        return as_of - timedelta(days=1 if period == "day" else 7)
    return subtract_months(as_of, 1 if period == "month" else 12)
