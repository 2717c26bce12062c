"""Plain Python helpers for parsing report dates and computing month ends."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

DateLike = date | str

ONE_DAY = timedelta(days=1)

# Hard-coded so that folder names are in English regardless of the system locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_YEAR_FIRST_PATTERN = re.compile(r"(\d{4})([-/])(\d{1,2})\2(\d{1,2})", re.ASCII)


def to_date(value: DateLike) -> date:
    """Convert a date or a year-first string such as ``2022-03-31`` or ``2022/3/31`` to a date."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    match = (
        _YEAR_FIRST_PATTERN.fullmatch(value.strip()) if isinstance(value, str) else None
    )
    if match is None:
        raise ValueError(
            f"expected a date or year-first text such as 2022-03-31, got {value!r}"
        )
    year, _, month, day = match.groups()
    try:
        return date(int(year), int(month), int(day))
    except ValueError as error:
        raise ValueError(f"{value!r} is not a calendar date: {error}") from None


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month ``month_offset`` months from ``day``."""
    year, month = divmod(day.year * 12 + day.month + month_offset, 12)
    if month == 0:
        return date(year - 1, 12, 31)
    return date(year, month + 1, 1) - ONE_DAY


def month_ends(start: date, end: date) -> list[date]:
    """Return the last day of each month from ``start``'s month to ``end``'s, inclusive."""
    month_diff = (end.year - start.year) * 12 + end.month - start.month
    if month_diff < 0:
        raise ValueError(
            f"the first month, {start:%Y-%m}, lies after the last, {end:%Y-%m}"
        )
    return [month_end(start, offset) for offset in range(month_diff + 1)]


def month_folder(day: date) -> str:
    """Return the folder name for a month's exports, such as ``March-2022``."""
    return f"{MONTH_NAMES[day.month - 1]}-{day.year}"
