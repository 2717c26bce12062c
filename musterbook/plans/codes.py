"""Mappings from database codes to report labels."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column

from musterbook.functions import (
    Prefix,
    Rules,
    band,
    recode,
    title_case,
    trim_whitespace,
)

# The location type of a correctional facility, as opposed to a halfway house or an office.
FACILITY_TYPE = "C"

# Maps each facility label to its raw location names.
FACILITY_RULES: Rules = {
    "Anchorage Jail": ["ANCHORAGE JAIL", "COOK INLET PRETRIAL"],
    "Wildwood CC": ["WILDWOOD CC", "WILDWOOD TRANSITIONAL"],
    "Wildwood Pretrial": ["WILDWOOD PRETRIAL"],
    "Palmer CC": [Prefix("PALMER")],
    "Anvil Mtn": ["ANVIL MTN CC"],
    "Fairbanks CC": ["FAIRBANKS CC"],
    "Goose Creek CC": ["GOOSE CREEK CC"],
    "Hiland Mtn CC": ["HILAND MTN CC"],
    "Ketchikan CC": ["KETCHIKAN CC"],
    "Lemon Creek CC": ["LEMON CREEK CC"],
    "Mat-Su Pretrial": ["MATSU PRETRIAL"],
    "Pt. Mackenzie": ["PT. MACKENZIE CF"],
    "Spring Creek CC": ["SPRING CREEK CC"],
    "Yukon-Kuskokwim CC": ["YUKON-KUSKOKWIM CC"],
}


@dataclass(frozen=True)
class CodeMap:
    """A mapping between labels and codes, with a default label for null or unmapped codes."""

    rules: Rules
    default: str

    def label(self, code: Column) -> Column:
        """Map a code to its label by exact match."""
        return recode(code, self.rules, self.default)

    def lists(self, code: Column) -> Column:
        """Return whether a code matches a rule rather than falling back to the default."""
        return recode(code, self.rules, None).isNotNull()


# Map each report label to its source codes.
SEX = CodeMap({"Female": ["F"], "Male": ["M"]}, default="Transgender")
LEGAL_STATUS = CodeMap(
    {"Sentenced": ["C"], "Non-Criminal": ["1"], "Federal Inmate": ["X"]},
    default="Unsentenced",
)
RACE = CodeMap(
    {
        "Alaska Native": ["K", "L", "I", "N", "C", "D", "E", "F", "G", "J", "O", "Q"],
        "Asian Pacific Islander": ["A", "P", "R"],
        "Black": ["B"],
        "Hispanic": ["H"],
        "White": ["W"],
        "Unknown": ["U", "S"],
    },
    default="Unknown",
)

AGE_EDGES = range(20, 81, 5)
AGE_GROUPS = ["16-19", *(f"{edge}-{edge + 4}" for edge in AGE_EDGES[:-1]), "80+"]


@dataclass(frozen=True)
class Labels:
    """The code mappings used by a report.

    The standard mappings give a missing sex or legal status a label that looks like real data.
    To avoid that, pass for example ``Labels(sex=CodeMap(SEX.rules, default="Not recorded"))``.
    """

    facilities: Rules = field(default_factory=FACILITY_RULES.copy)
    sex: CodeMap = SEX
    legal_status: CodeMap = LEGAL_STATUS
    race: CodeMap = RACE

    def facility(self, name: Column) -> Column:
        """Map a raw location name to its label, falling back to the name in title case."""
        trimmed = trim_whitespace(name)
        return recode(trimmed, self.facilities, title_case(trimmed))


STANDARD_LABELS = Labels()


def age_group(age: Column) -> Column:
    """Bucket an age into five-year bands; the lowest band includes all ages under 20."""
    return band(age, AGE_EDGES, AGE_GROUPS, null_label="error")
