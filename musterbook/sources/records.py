"""Access to a source's schema-validated tables by name, along with its snapshot date."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from datetime import date
from functools import cache
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from musterbook.dates import DateLike, month_end, to_date
from musterbook.sources.folders import Extract, Landed
from musterbook.sources.schemas import (
    SCHEMAS,
    MissingTable,
    SourceError,
    conform,
    get_declared_columns,
)

# First date of the database's history, and the default start date for time series.
HISTORY_START = date(2012, 1, 1)

# Environment variable that holds the snapshot date of an extract passed as a plain path.
TODAY_VARIABLE = "MUSTERBOOK_TODAY"


class Connector(Protocol):
    """Interface for reading source tables, implemented by e.g. ``Extract`` and ``Database``."""

    today: DateLike

    def reader(self, spark: SparkSession) -> Callable[[str], DataFrame]:
        """Return a function that reads a source table by name."""


class Records:
    """The source tables as lazy DataFrames: ``records["ofndr"]``.

    A table is opened and validated against its declared schema on first use. ``today`` is the
    snapshot date of the records, and therefore the end date of their open intervals.
    ``landed_in`` is the root path of the landed tables, if the records are exactly those tables.
    """

    def __init__(
        self,
        read_table: Callable[[str], DataFrame],
        today: DateLike,
        landed_in: str | None = None,
    ) -> None:
        self.today = to_date(today)
        self.landed_in = landed_in
        self._read = cache(read_table)
        self._table = cache(lambda name: conform(self._read(name), name))

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame], today: DateLike) -> Records:
        """Create records from existing DataFrames, keyed by table name."""

        def read_table(name: str) -> DataFrame:
            if name not in tables:
                raise MissingTable(f"source table {name} is missing")
            return tables[name]

        return cls(read_table, today)

    def __getitem__(self, name: str) -> DataFrame:
        get_declared_columns(name)
        return self._table(name)

    def with_all_columns(self, name: str) -> DataFrame:
        """Return any source table, declared or not, including its undeclared columns."""
        if not name.isidentifier():
            raise SourceError(f"{name!r} can't be the name of a source table")
        raw_df = self._read(name)
        return conform(raw_df, name, keep_others=True) if name in SCHEMAS else raw_df

    def current_on(self, today: DateLike) -> Records:
        """Return the same tables with a different snapshot date."""
        return Records(self._read, today, self.landed_in)

    def transform(self, func: Callable[[str, DataFrame], DataFrame]) -> Records:
        """Return new records with ``func(name, df)`` applied to each table."""
        return Records(lambda name: func(name, self[name]), self.today)

    def report_date(self, as_of: DateLike | None = None) -> date:
        """Return ``as_of`` as a date, defaulting to the last day of the month before ``today``."""
        return month_end(self.today, -1) if as_of is None else to_date(as_of)


Source = Records | Connector | str | os.PathLike


def open_records(
    spark: SparkSession, source: Source, today: DateLike | None = None
) -> Records:
    """Open a source; ``today`` overrides its snapshot date.

    A plain path is read as an extract and requires ``today`` or the ``MUSTERBOOK_TODAY`` env var.
    """
    if isinstance(source, Records):
        return source if today is None else source.current_on(today)
    if isinstance(source, (str, os.PathLike)):
        today = today or os.environ.get(TODAY_VARIABLE)
        if not today:
            raise SourceError(
                f"{source} needs a date: use an Extract or set {TODAY_VARIABLE}"
            )
        source = Extract(os.fspath(source), today)
    landed_in = source.root if isinstance(source, Landed) else None
    return Records(
        source.reader(spark), source.today if today is None else today, landed_in
    )
