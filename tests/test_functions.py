"""Tests for column expressions, report dates and code mappings."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from musterbook import functions
from musterbook.dates import month_end, month_ends, month_folder, to_date
from musterbook.functions import Prefix
from musterbook.plans.codes import LEGAL_STATUS, RACE, SEX, STANDARD_LABELS, age_group
from tests.support import day, make_df, settings


def assert_function_outputs(spark, data_type, function, expected):
    """Assert that ``function`` maps each ``expected`` key, typed as ``data_type``, to its value."""
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    actual = [row[0] for row in input_df.select(function(F.col("value"))).collect()]
    assert dict(zip(expected, actual)) == expected


@pytest.mark.parametrize(
    "value",
    [
        "2022-03-05",
        "2022/3/5",
        " 2022-3-5 ",
        day("2022-03-05"),
        datetime(2022, 3, 5, 23),
    ],
)
def test_to_date_accepts_dates_and_year_first_strings(value):
    assert to_date(value) == day("2022-03-05")


@pytest.mark.parametrize(
    "value", ["3/5/2022", "2022-02-30", "2022-03/05", "", "today", 20220305]
)
def test_to_date_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        to_date(value)


def test_month_ends_handle_year_boundaries_and_leap_days():
    assert month_end(day("2022-01-15"), -1) == day("2021-12-31")
    assert month_end(day("2021-12-31"), 26) == day("2024-02-29")
    assert month_ends(day("2021-12-20"), day("2022-02-01")) == [
        day("2021-12-31"),
        day("2022-01-31"),
        day("2022-02-28"),
    ]
    assert month_folder(day("2022-03-31")) == "March-2022"
    with pytest.raises(ValueError, match="lies after"):
        month_ends(day("2022-02-01"), day("2022-01-31"))


def test_parse_date_accepts_only_valid_dates_in_three_formats(spark):
    accepted = {
        "2022-03-06": "2022-03-06",
        "2022/3/7": "2022-03-07",
        "2/29/2020": "2020-02-29",
    }
    rejected = [
        "13/3/2022",
        "2/29/2022",
        "2022-03-06x",
        "2022-03-06\n",
        "3/8/22",
        "2022",
        "",
        None,
    ]
    expected = {text: day(value) for text, value in accepted.items()} | dict.fromkeys(
        rejected
    )
    assert_function_outputs(spark, "string", functions.parse_date, expected)


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "Pacific/Honolulu"])
def test_period_labels_and_date_parts_ignore_session_time_zone(spark, zone):
    def build_date_struct(date_col):
        return F.struct(
            F.array(
                *(
                    functions.period_label(date_col, style)
                    for style in functions.PERIOD_STYLES
                )
            ),
            functions.date_parts(date_col),
            functions.month_start(date_col),
            functions.previous_month_end(date_col),
            date_col == functions.date_literal(day("2022-03-05")),
        )

    labels = ["March 2022", "March 5, 2022", "3/5/2022", "March-2022", "March5"]
    expected = (
        labels,
        (2022, 3, 5, "March"),
        day("2022-03-01"),
        day("2022-02-28"),
        True,
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert_function_outputs(
            spark, "date", build_date_struct, {"2022-03-05": expected}
        )


@pytest.mark.parametrize(
    "as_of, ages",
    [
        ("2022-03-31", {"1980-03-31": 42, "1980-04-01": 41, None: None}),
        ("2022-03-31", {"2022-09-01": 0, "2023-03-30": 0, "2023-03-31": -1}),
        ("2022-02-28", {"2000-02-29": 21}),
        ("2022-03-01", {"2000-02-29": 22}),
        ("2024-02-29", {"2000-02-29": 24, "2001-03-01": 22}),
    ],
)
def test_age_is_in_completed_years_truncated_toward_zero(spark, as_of, ages):
    as_of_col = functions.date_literal(day(as_of))
    assert_function_outputs(
        spark, "date", lambda dob: functions.age_years(dob, as_of_col), ages
    )


def test_trim_whitespace_strips_only_leading_and_trailing_unicode_whitespace(spark):
    padded = "\t\N{NO-BREAK SPACE} A  B\N{IDEOGRAPHIC SPACE}\n"
    assert_function_outputs(
        spark,
        "string",
        functions.trim_whitespace,
        {padded: "A  B", " ": "", None: None},
    )


def test_title_case_follows_word_boundaries(spark):
    expected = {
        "O'DRANE-EAST CC": "O'drane-East Cc",
        "élan/TWO, ST. X": "Élan/Two, St. X",
    }
    assert_function_outputs(spark, "string", functions.title_case, expected)
    assert (
        spark.range(1).select(functions.title_case(F.lit("a"))).dtypes[0][1] == "string"
    )


def test_join_text_replaces_nulls_and_keeps_empty_strings(spark):
    def join(middle):
        return functions.join_text([F.lit("a"), middle, F.lit("c")], " ", "NA")

    assert_function_outputs(
        spark, "string", join, {"b": "a b c", "": "a  c", None: "a NA c"}
    )


def test_recode_applies_first_matching_rule(spark):
    rules = {"exact": ["AB"], "prefixed": [Prefix("A"), "Z"]}
    expected = {
        "AB": "exact",
        "ABC": "prefixed",
        "Z": "prefixed",
        "Ba": "ba",
        None: None,
    }
    assert_function_outputs(
        spark, "string", lambda c: functions.recode(c, rules, F.lower(c)), expected
    )
    assert_function_outputs(
        spark, "string", lambda c: functions.recode(c, {}, "other"), {"A": "other"}
    )


def test_flag_label_preserves_null(spark):
    expected = {1: "Yes", 0: "No", None: None}
    assert_function_outputs(
        spark, "int", lambda number: functions.flag_label(number > 0), expected
    )


@pytest.mark.parametrize(
    "edges, labels", [([2, 1], "abc"), ([1], "abc"), ([1], "aa"), ([], "a")]
)
def test_band_rejects_invalid_edges_and_labels(spark, edges, labels):
    with pytest.raises(ValueError):
        functions.band(F.lit(1), edges, labels)


def test_age_group_boundaries(spark):
    expected = {-1: "16-19", 19: "16-19", 80: "80+", 122: "80+", None: "error"}
    for min_age in range(20, 80, 5):
        expected |= dict.fromkeys([min_age, min_age + 4], f"{min_age}-{min_age + 4}")
    assert_function_outputs(spark, "int", age_group, expected)


def test_facility_labels(spark):
    expected = {
        "ANCHORAGE JAIL   ": "Anchorage Jail",
        "\tCOOK INLET PRETRIAL": "Anchorage Jail",
        "WILDWOOD CC": "Wildwood CC",
        "WILDWOOD TRANSITIONAL": "Wildwood CC",
        "WILDWOOD PRETRIAL": "Wildwood Pretrial",
        "PALMER MINIMUM": "Palmer CC",
        "ANVIL MTN CC": "Anvil Mtn",
        "FAIRBANKS CC": "Fairbanks CC",
        "GOOSE CREEK CC": "Goose Creek CC",
        "HILAND MTN CC": "Hiland Mtn CC",
        "KETCHIKAN CC": "Ketchikan CC",
        "LEMON CREEK CC": "Lemon Creek CC",
        "MATSU PRETRIAL": "Mat-Su Pretrial",
        "PT. MACKENZIE CF": "Pt. Mackenzie",
        "SPRING CREEK CC": "Spring Creek CC",
        "YUKON-KUSKOKWIM CC": "Yukon-Kuskokwim CC",
        "EAST PALMER CC": "East Palmer Cc",
        "fairbanks cc": "Fairbanks Cc",
        None: None,
    }
    assert_function_outputs(spark, "string", STANDARD_LABELS.facility, expected)


def test_code_mappings_match_exactly_or_fall_back_to_default(spark):
    unmapped = [None, "", "m", "c", "M ", "C ", "Z"]
    sexes = {"F": "Female", "M": "Male"} | dict.fromkeys(unmapped, "Transgender")
    statuses = {"C": "Sentenced", "1": "Non-Criminal", "X": "Federal Inmate"}
    races = (
        dict.fromkeys("CDEFGIJKLNOQ", "Alaska Native")
        | dict.fromkeys("APR", "Asian Pacific Islander")
        | {"B": "Black", "H": "Hispanic", "W": "White"}
        | dict.fromkeys(["U", "S", "M", *unmapped], "Unknown")
    )
    assert_function_outputs(spark, "string", SEX.label, sexes)
    assert_function_outputs(spark, "string", LEGAL_STATUS.label, statuses)
    assert_function_outputs(
        spark, "string", LEGAL_STATUS.label, dict.fromkeys(unmapped, "Unsentenced")
    )
    assert_function_outputs(spark, "string", RACE.label, races)
