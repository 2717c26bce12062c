"""Column expressions for calendar dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted spellings of a date: the shape of the text, and the pattern that reads it.
DATE_FORMATS_BY_PATTERN = {
    r"\A\d{4}-\d{1,2}-\d{1,2}\z": "yyyy-M-d",
    r"\A\d{4}/\d{1,2}/\d{1,2}\z": "yyyy/M/d",
    r"\A\d{1,2}/\d{1,2}/\d{4}\z": "M/d/yyyy",
}

# How reports, folders and files name a period.
PERIOD_STYLES = {
    "month": "MMMM y",
    "long": "MMMM d, y",
    "numeric": "M/d/y",
    "folder": "MMMM-y",
    "file": "MMMMd",
}


def date_literal(day: date) -> Column:
    """A date constant that doesn't depend on the time zone of the machine or the session."""
    return F.expr(f"DATE '{day.isoformat()}'")


def parse_date(text: Column) -> Column:
    """Read ``2022-03-06``, ``2022/3/7`` or month-first ``3/8/2022``; anything else gives null."""
    return F.coalesce(
        *(
            F.when(text.rlike(shape), F.try_to_date(text, pattern))
            for shape, pattern in DATE_FORMATS_BY_PATTERN.items()
        )
    )


def month_start(day: Column | str) -> Column:
    """The first day of the date's month."""
    return F.trunc(day, "month")


def previous_month_end(day: Column | str) -> Column:
    """The last day of the month before the date's."""
    return F.date_sub(month_start(day), 1)


def year_of(day: Column | str) -> Column:
    """The calendar year as a long."""
    return F.year(day).cast("long")


def date_parts(day: Column | str) -> Column:
    """A struct of ``year``, ``month``, ``day`` and the English ``month_name``."""
    return F.struct(
        year_of(day).alias("year"),
        F.month(day).cast("long").alias("month"),
        F.dayofmonth(day).cast("long").alias("day"),
        F.date_format(day, "MMMM").alias("month_name"),
    )


def period_label(day: Column | str, style: str) -> Column:
    """Name a date in one of the ``PERIOD_STYLES``, in English and without leading zeros."""
    if style not in PERIOD_STYLES:
        raise ValueError(
            f"unknown period style {style!r}; choose from {list(PERIOD_STYLES)}"
        )
    return F.date_format(day, PERIOD_STYLES[style])


def days_between(earlier: Column | str, later: Column | str) -> Column:
    """The days from ``earlier`` to ``later`` as a long."""
    return F.datediff(later, earlier).cast("long")


def age_years(born: Column | str, day: Column | str) -> Column:
    """Completed years, truncated toward zero; in common years 29 February counts as 1 March."""

    def as_number(value: Column | str) -> Column:
        return year_of(value) * 10_000 + F.month(value) * 100 + F.dayofmonth(value)

    return ((as_number(day) - as_number(born)) / 10_000).cast("long")


def latest_first(day: Column | str) -> Column:
    """An ascending sort key that puts null first and then the dates from latest to earliest."""
    return -F.unix_date(day)
