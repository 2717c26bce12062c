"""Export de-identified custody history for external researchers.

Person IDs are pseudonymized, dates are generalized and rare quasi-identifiers are masked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from musterbook.functions import hmac_sha256
from musterbook.operators import START, count_per_key, join_summary, span_days
from musterbook.plans.history import get_stay_spans
from musterbook.plans.movements import is_ongoing, get_custody_spells
from musterbook.plans.rosters import select_birth_dates
from musterbook.sources import PERSON, Records, Source, open_records
from musterbook.storage import StoredTable, files, fresh_folder

# For demos only: this secret is public, so anyone can reverse the pseudonyms it generates.
DEMO_SECRET = "study-2022"


def research_extract(
    spark: SparkSession,
    source: Source,
    secret: str,
    path: str | None = None,
    min_group: int = 5,
) -> DataFrame:
    """Write and return one row per custody spell, without person IDs or exact dates.

    ``person_key`` is the HMAC-SHA-256 of the person ID keyed with ``secret``, so extracts can be
    linked only if they use the same secret. Sex, race and birth decade are ``masked`` when fewer
    than ``min_group`` people in the extract, including the person, share all three values.
    ``days`` is null for an ongoing spell.

    The secret isn't written to the output, but it can be recovered from the job's Spark plan. Treat
    the event log as being as sensitive as the secret.

    ``path`` must be new or empty. Otherwise, recipients of the folder would also get an earlier
    extract, possibly with less masking, and could link the two.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    path = path or fresh_folder(spark, "research")
    if files.list_names(spark, path):
        raise FileExistsError(
            f"{path} isn't empty; each research extract needs its own folder"
        )
    records = open_records(spark, source)
    spell_number = F.row_number().over(Window.partitionBy(PERSON).orderBy(START))
    extract_df = (
        get_custody_spells(records)
        .join(_mask_quasi_identifiers(records, min_group), PERSON)
        .select(
            hmac_sha256(secret, F.col(PERSON).cast("string")).alias("person_key"),
            spell_number.cast("long").alias("spell_number"),
            F.year(START).cast("long").alias("admission_year"),
            F.when(~is_ongoing(records), span_days()).alias("days"),
            "traits.*",
            "masked",
        )
    )
    table = StoredTable(spark, path, extract_df.schema)
    # Sort by pseudonym, because rows ordered by person ID would allow approximate re-identification.
    table.overwrite(
        extract_df.repartition("person_key").sortWithinPartitions("person_key")
    )
    return table.read()


def trial_research_extract(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``research_extract`` with the public ``DEMO_SECRET`` to preview its output."""
    return research_extract(spark, source, DEMO_SECRET)


def _mask_quasi_identifiers(records: Records, min_group: int) -> DataFrame:
    """Return a ``traits`` struct for each person with a spell, set to null when ``masked``."""
    demographics_df = (
        records["ofndr"]
        .groupBy(PERSON)
        .agg(*(F.min(c).alias(c) for c in ("sex", "race_cd")))
    )
    quasi_identifiers = F.struct(
        "sex", "race_cd", (F.floor(F.year("dob") / 10) * 10).alias("birth_decade")
    )
    people_df = (
        get_stay_spans(records)
        .select(PERSON)
        .distinct()
        .join(demographics_df, PERSON, "left")
        .join(select_birth_dates(records), PERSON, "left")
        .select(PERSON, quasi_identifiers.alias("traits"))
    )
    is_masked = F.col("alike") < min_group
    return join_summary(
        people_df, count_per_key(people_df, ["traits"], "alike"), ["traits"]
    ).select(
        PERSON,
        F.when(~is_masked, F.col("traits")).alias("traits"),
        is_masked.alias("masked"),
    )
