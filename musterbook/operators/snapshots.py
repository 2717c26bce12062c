"""Point-in-time snapshots of effective-dated tables.

A row is active on ``as_of`` if ``start <= as_of < end``. A row with a null start is never active.
A null end is treated as ``today`` rather than infinity, so no open-ended row is active on or after
``today``; pass ``date.max`` as ``today`` to keep open-ended rows active indefinitely.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions import date_literal

AS_OF = "as_of"


def close_intervals(df: DataFrame, end: str, today: date) -> DataFrame:
    """Fill null end dates with ``today``."""
    return df.withColumn(end, F.coalesce(end, date_literal(today)))


def active_at(
    df: DataFrame, start: str, end: str, as_of: date, today: date
) -> DataFrame:
    """Return the rows that are active on ``as_of``."""
    return df.filter(active_between(start, end, as_of, as_of, today))


def active_on(
    df: DataFrame, start: str, end: str, dates: Sequence[date], today: date
) -> DataFrame:
    """Snapshot multiple dates in one scan, emitting each row once per ``as_of`` it is active on."""
    candidates = df.filter(active_between(start, end, min(dates), max(dates), today))
    with_as_of = for_each_date(candidates, dates)
    if len(dates) == 1:
        return with_as_of
    as_of = F.col(AS_OF)
    return with_as_of.filter(
        (F.col(start) <= as_of) & (F.coalesce(end, date_literal(today)) > as_of)
    )


def for_each_date(df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Replicate each row once per distinct date, with the date in the ``as_of`` column.

    A single date becomes a literal, which the optimizer then drops from join and grouping keys.
    """
    literals = [date_literal(day) for day in sorted(set(dates))]
    return df.withColumn(
        AS_OF, literals[0] if len(literals) == 1 else F.explode(F.array(*literals))
    )


def join_active_at(
    base: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    as_of: date,
    today: date,
) -> DataFrame:
    """Left-join the history rows that are active on ``as_of``, keeping all rows of ``base``."""
    return base.join(active_at(history, start, end, as_of, today), list(keys), "left")


def filter_dates(
    df: DataFrame,
    date_col: str,
    first: date | None = None,
    last: date | None = None,
    inclusive: Literal["both", "first", "last", "neither"] = "both",
) -> DataFrame:
    """Keep the rows whose date is within the given bounds; null dates are always dropped."""
    if inclusive not in ("both", "first", "last", "neither"):
        raise ValueError(
            f"inclusive must be both, first, last or neither, got {inclusive!r}"
        )
    day = F.col(date_col)
    condition = day.isNotNull()
    if first is not None:
        bound = date_literal(first)
        condition &= day >= bound if inclusive in ("both", "first") else day > bound
    if last is not None:
        bound = date_literal(last)
        condition &= day <= bound if inclusive in ("both", "last") else day < bound
    return df.filter(condition)


def active_between(
    start: str, end: str, first: date, last: date, today: date
) -> Column:
    """Return a predicate for rows active on any day from ``first`` through ``last``.

    The predicate is written to allow pushdown: ``coalesce(end, today) > first`` is equivalent but
    isn't pushed down to Parquet or a database.
    """
    not_ended = F.col(end) > date_literal(first)
    if today > first:
        not_ended |= F.col(end).isNull()
    return (F.col(start) <= date_literal(last)) & not_ended
