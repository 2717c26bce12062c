"""Column expressions that use only built-in Spark functions, with no Python UDFs."""

from musterbook.functions.dates import (
    PERIOD_STYLES,
    age_years,
    date_literal,
    date_parts,
    days_between,
    latest_first,
    month_start,
    parse_date,
    period_label,
    previous_month_end,
    year_of,
)
from musterbook.functions.labels import (
    Prefix,
    Rules,
    band,
    first_that_applies,
    flag_label,
    recode,
)
from musterbook.functions.text import (
    hmac_sha256,
    join_text,
    title_case,
    trim_whitespace,
)

__all__ = [
    "PERIOD_STYLES",
    "Prefix",
    "Rules",
    "age_years",
    "band",
    "date_literal",
    "date_parts",
    "days_between",
    "first_that_applies",
    "flag_label",
    "hmac_sha256",
    "join_text",
    "latest_first",
    "month_start",
    "parse_date",
    "period_label",
    "previous_month_end",
    "recode",
    "title_case",
    "trim_whitespace",
    "year_of",
]
