"""Column expressions that map codes, numbers and flags to labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Prefix:
    """A pattern in a recoding rule that matches any code starting with ``text``."""

    text: str


Rules = Mapping[str, Sequence[str | Prefix]]


def _matches_code(code: Column, patterns: Sequence[str | Prefix]) -> Column:
    """Return whether ``code`` matches any exact code or prefix; null if ``code`` is null."""
    is_match = code.isin(
        [pattern for pattern in patterns if not isinstance(pattern, Prefix)]
    )
    for pattern in patterns:
        if isinstance(pattern, Prefix):
            is_match |= code.startswith(pattern.text)
    return is_match


def recode(code: Column, rules: Rules, default: Column | str | None) -> Column:
    """Map a code to the first matching label in ``rules``, or ``default`` if null or unmatched."""
    return first_that_applies(
        {label: _matches_code(code, patterns) for label, patterns in rules.items()},
        default,
    )


def band(
    value: Column,
    edges: Sequence[int],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Bin a numeric column into labeled half-open intervals.

    The first label covers values below the first edge, and the last covers values at or above the
    last edge.
    """
    if not edges or list(edges) != sorted(set(edges)):
        raise ValueError(f"edges must be strictly ascending, got {list(edges)}")
    if len(labels) != len(edges) + 1 or len(set(labels)) != len(labels):
        raise ValueError(f"{len(edges)} edges need {len(edges) + 1} different labels")
    conditions = {label: value < edge for label, edge in zip(labels, edges)}
    return first_that_applies(
        {**conditions, labels[-1]: value >= edges[-1]}, null_label
    )


def flag_label(
    flag: Column, true_label: str = "Yes", false_label: str = "No"
) -> Column:
    """Map a boolean to a label, preserving nulls."""
    return F.when(flag, true_label).when(~flag, false_label)


def first_that_applies(
    conditions: Mapping[str, Column], default: Column | str | None = None
) -> Column:
    """Build a CASE WHEN that returns the first label whose condition is true, else ``default``."""
    expr = None
    for label, condition in conditions.items():
        expr = F.when(condition, label) if expr is None else expr.when(condition, label)
    return F.lit(default) if expr is None else expr.otherwise(default)
