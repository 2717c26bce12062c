"""Reference SQL definitions of the results, for DuckDB to run over an extract's files.

Each package stores them in its ``sql`` folder, named after the corresponding function. They favor
clarity, often evaluating every day or pair explicitly, and share no logic with the Spark plans, so
they serve as both a precise specification and an independent test oracle for each result.

In a SQL file, the ``{today}`` and ``{as_of}`` placeholders expand to those dates, ``{roster}`` to
that definition as a subquery, and ``{roster: day}`` to the same with ``day`` as the report date.
"""

from __future__ import annotations

import re
from pathlib import Path

from musterbook.dates import DateLike, month_end, to_date
from musterbook.sources import PACKED_FILES, SCHEMAS

_PLACEHOLDER_PATTERN = re.compile(r"\{(\w+)(?:: ([^}]+))?\}")

_UNPACKED_TABLE_CTES = ",\n".join(
    f"{table} AS (SELECT {', '.join(SCHEMAS[table])} FROM {packed_file} WHERE rec_type = '{table}')"
    for packed_file, tables in PACKED_FILES.items()
    for table in tables
)


class SqlDefinitions:
    """Registry of the ``.sql`` files in this package and any extra folders with the same layout."""

    def __init__(self, today: DateLike, *folders: Path) -> None:
        self._today = to_date(today)
        roots = (Path(__file__).parent, *folders)
        self._files = {
            path.stem: path for root in roots for path in root.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str, as_of: str | None = None) -> str:
        """Render a self-contained SQL statement. ``as_of`` defaults to the previous month end."""
        as_of_literal = f"DATE '{as_of or month_end(self._today, -1)}'"
        return f"WITH {_UNPACKED_TABLE_CTES}\nSELECT * FROM {self._expand(name, as_of_literal)}"

    def _expand(self, name: str, as_of: str) -> str:
        if name == "today":
            return f"DATE '{self._today}'"
        if name == "as_of":
            return as_of
        template = self._files[name].read_text(encoding="utf-8")
        return f"(\n{_PLACEHOLDER_PATTERN.sub(lambda match: self._expand(match[1], match[2] or as_of), template)})"
