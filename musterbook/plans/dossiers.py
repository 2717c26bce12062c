"""Date-independent, per-person datasets (dossiers) from which the report is built.

The 21 source tables are joined on name, episode, calculation, bed and code keys. None of these
joins depends on the report date, so they can be precomputed. The results are keyed by person only:

- ``facts`` has one row per person: birth, release, parole and furlough dates, codes and filings.
- ``spans`` has one row per stay, legal status, segregation type, bed, custody level and job.

When both are bucketed identically, the report for any date can be built without shuffling either.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.operators import (
    active_between,
    count_per_key,
    decode,
    max_per_key,
    roughly_restrict,
)
from musterbook.plans import attributes
from musterbook.plans.history import (
    LOCATION,
    count_daily_filings,
    facilities,
    drop_null_person_ids,
)
from musterbook.plans.rosters import get_birth_date_candidates
from musterbook.session import (
    estimate_partition_count,
    run_concurrently,
    get_shuffle_partitions,
)
from musterbook.sources import (
    INTERVAL_TABLES,
    PERSON,
    SCHEMAS,
    Landed,
    Records,
    open_records,
)
from musterbook.storage import BucketedFolder, Scratch, files, materialize

# Span kinds, named after their source tables.
STAY = "ofndr_loc_hist"
STATUS = "ofndr_lgl_stat"
SEGREGATION = "ad_seg"
BED = "dio_ofndr_bed"
LEVEL = "ofndr_clfn"
JOB = "wrk_prog_assign"

# Skew threshold: a person with more spans is not bucketed, since one task would process them all.
MAX_SPANS_TOGETHER = 10_000

# Spark's upper limit on the number of buckets.
MAX_BUCKETS = 100_000

_FOLDER = "dossiers"

# Sizes the approximate membership filter for about ten million person IDs.
_FILTER_SLOTS = 2**20

_Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Dossiers:
    """Per-person ``facts`` and spans. All of a person's spans are in one of two DataFrames.

    ``bucketed_spans`` is co-partitioned with the facts and contains no skewed keys.
    ``loose_spans`` has no partitioning or skew guarantees. Either is ``None`` if known to be empty.
    Dossiers shared across many dates include ``facilities``, so each facility is labelled once.
    """

    facts: DataFrame
    bucketed_spans: DataFrame | None
    loose_spans: DataFrame | None
    facilities: DataFrame | None = None

    def with_spans(self, bucketed: _Transform, loose: _Transform) -> Dossiers:
        """Return a copy with separate transforms applied to the bucketed and unbucketed spans."""
        return Dossiers(
            self.facts,
            None if self.bucketed_spans is None else bucketed(self.bucketed_spans),
            None if self.loose_spans is None else loose(self.loose_spans),
            self.facilities,
        )


def load_dossiers(
    spark: SparkSession,
    records: Records,
    dates: Sequence[date],
    needed: DataFrame | None = None,
) -> Dossiers:
    """Return a landed source's stored dossiers if up to date, otherwise a view for ``dates``.

    The view prunes the facts of most people not in ``needed``, which defaults to those with an
    active location record in the date range. Passing ``needed`` implies per-person date lookups,
    so the view is then partitioned by person, like stored dossiers.
    """
    if records.landed_in and (stored := read_stored_dossiers(spark, records.landed_in)):
        return stored
    period = min(dates), max(dates), records.today
    active_locations = records[STAY].filter(
        active_between(*INTERVAL_TABLES[STAY][1:], *period)
    )
    spans = build_person_history(records).filter(
        active_between("start", "end", *period)
    )
    if needed is None:
        return Dossiers(build_person_facts(records, active_locations), None, spans)
    buckets = estimate_partition_count(*(records[kind] for kind in INTERVAL_TABLES))
    non_skewed, skewed = _split_skewed_spans(spans, materialize)
    facts = build_person_facts(records, needed, buckets)
    return Dossiers(
        facts, non_skewed.repartition(buckets, PERSON), skewed, facilities(records)
    )


def stage_dossiers(
    spark: SparkSession, records: Records, scratch: Scratch, day: date
) -> Dossiers:
    """Return dossiers for a single report date, computing the spans only once.

    A report reads its spans several times: to identify people in custody, to aggregate per person,
    and to size and join the beds. Unless stored dossiers are available, the active spans are
    written to ``scratch``. Their stays then pre-filter the fact inputs before joins and counts.
    """
    view = load_dossiers(spark, records, [day])
    if view.bucketed_spans is not None:
        return view
    spans = scratch.table(view.loose_spans)
    active_stays = spans.filter(F.col("kind") == STAY)

    def prefilter_in_custody(table_name: str, df: DataFrame) -> DataFrame:
        if PERSON not in SCHEMAS[table_name]:
            return df
        return roughly_restrict(df, active_stays, [PERSON], _FILTER_SLOTS)

    return Dossiers(
        build_person_facts(records.transform(prefilter_in_custody)), None, spans
    )


def prepare_shared_dossiers(
    spark: SparkSession,
    records: Records,
    scratch: Scratch,
    dates: Sequence[date],
    one_pass: bool = False,
) -> Dossiers:
    """Return dossiers that the reports for all ``dates`` can share without another shuffle.

    Unless stored dossiers are available, the data for these dates is written to ``scratch``. With
    ``one_pass``, the partitioned data feeds a single query directly instead of bucketed files.
    """
    view = replace(load_dossiers(spark, records, dates), facilities=facilities(records))
    if view.bucketed_spans is not None:
        return view
    if one_pass:
        spans = scratch.table(view.loose_spans)
        non_skewed, skewed = _split_skewed_spans(spans, scratch.table)
        buckets = estimate_partition_count(spans)
        facts = build_person_facts(
            records, spans.filter(F.col("kind") == STAY), buckets
        )
        return Dossiers(
            facts, non_skewed.repartition(buckets, PERSON), skewed, view.facilities
        )
    write_bucketed = partial(
        scratch.sorted_table, key=PERSON, buckets=_default_bucket_count(spark)
    )

    def write_spans() -> tuple[DataFrame, DataFrame | None]:
        non_skewed, skewed = _materialize_and_split_skewed(scratch, view.loose_spans)
        return write_bucketed(non_skewed), skewed

    facts, spans = _run_actions_concurrently(
        spark, lambda: write_bucketed(view.facts), write_spans
    )
    return Dossiers(facts, *spans, view.facilities)


def store_dossiers(spark: SparkSession, root: str, buckets: int | None = None) -> None:
    """Write dossiers for the tables landed under ``root``, unless they are already up to date.

    Publishing is atomic. If a source table changes later, the dossiers are ignored until this is
    called again. ``buckets`` defaults to the number of shuffle partitions.
    """
    log_path = f"{root}/{_FOLDER}/log"
    versions = _get_table_versions(spark, root)
    log_version, entry = files.read_latest_entry(spark, log_path)
    if (
        entry
        and entry["versions"] == versions
        and buckets in (None, entry["facts"]["buckets"])
    ):
        return
    records = open_records(spark, Landed(root, date.max))
    buckets = buckets or _default_bucket_count(spark)
    new_folder = partial(files.UniqueFolder, spark, f"{root}/{_FOLDER}/data")

    def write_bucketed(df: DataFrame, *sort_cols: str) -> dict[str, object]:
        return BucketedFolder.write(
            df, new_folder().path, PERSON, buckets, sort_cols
        ).describe()

    def write_spans() -> dict[str, object]:
        with Scratch(spark) as scratch:
            non_skewed, skewed = _materialize_and_split_skewed(
                scratch, build_person_history(records)
            )
            # Sort each bucket by end date so reports for recent dates can skip expired spans.
            metadata = {"spans": write_bucketed(non_skewed, "end"), "loose": None}
            if skewed is not None:
                folder = new_folder()
                skewed.write.parquet(folder.path, "append", compression="zstd")
                metadata["loose"] = folder.name
        return metadata

    facts, spans = _run_actions_concurrently(
        spark, lambda: write_bucketed(build_person_facts(records)), write_spans
    )
    files.publish_entry(
        spark,
        log_path,
        log_version + 1,
        {"versions": versions, "facts": facts, **spans},
    )


def read_stored_dossiers(spark: SparkSession, root: str) -> Dossiers | None:
    """Read the dossiers under ``root``, or return ``None`` if they are missing or stale."""
    _, entry = files.read_latest_entry(spark, f"{root}/{_FOLDER}/log")
    if not entry or entry["versions"] != _get_table_versions(spark, root):
        return None
    data_dir = files.absolute(spark, f"{root}/{_FOLDER}/data")
    facts, spans = (
        BucketedFolder.described(entry[name], data_dir) for name in ("facts", "spans")
    )
    if skewed := entry["loose"]:
        skewed = spark.read.schema(spans.columns).parquet(f"{data_dir}/{skewed}")
    return Dossiers(facts.read(spark), spans.read(spark), skewed)


def list_outdated_dossier_folders(spark: SparkSession, root: str) -> list[str]:
    """List the dossier folders under ``root`` that reports no longer read."""
    _, entry = files.read_latest_entry(spark, f"{root}/{_FOLDER}/log")
    folder_names = set(files.list_names(spark, f"{root}/{_FOLDER}/data"))
    if entry and entry["versions"] == _get_table_versions(spark, root):
        folder_names -= {entry["facts"]["path"], entry["spans"]["path"], entry["loose"]}
    return [f"{root}/{_FOLDER}/data/{name}" for name in sorted(folder_names)]


def build_person_facts(
    records: Records, needed: DataFrame | None = None, buckets: int | None = None
) -> DataFrame:
    """Build one row per person who has the person and birth records that the report requires.

    A union and one shuffle replace five joins. ``codes`` holds distinct race and sex pairs and
    ``filings`` one entry per day, so both arrays are bounded in size. People not in ``needed``
    may be filtered out. ``buckets`` sets the partition count of the shuffle.
    """
    birth = F.struct(~F.col("preferred").eqNullSafe(True), "name_id", "dob")
    fact_dfs = [
        get_birth_date_candidates(records).select(PERSON, birth.alias("birth")),
        drop_null_person_ids(records["ofndr"]).select(
            PERSON, F.struct("race_cd", "sex").alias("code")
        ),
        attributes.get_scheduled_releases(records),
        attributes.get_parole_calculations(records),
        records["ofndr_clfn"]
        .select(PERSON, "furlgh_elgb_dt")
        .filter("furlgh_elgb_dt IS NOT NULL"),
        count_daily_filings(records["dcpln_case"]).selectExpr(
            PERSON, "(filing_dt, filings) AS filed"
        ),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), fact_dfs
    )
    if needed is not None:
        combined = roughly_restrict(combined, needed, [PERSON], _FILTER_SLOTS)
    if buckets is not None:
        combined = combined.repartition(buckets, PERSON)
    return (
        combined.groupBy(PERSON)
        .agg(
            F.min("birth").alias("birth"),
            F.collect_set("code").alias("codes"),
            F.max("rlse_dt").alias("release"),
            F.max_by("parole_date", attributes.PAROLE_CALCULATION_ID).alias(
                "parole_date"
            ),
            F.max("furlgh_elgb_dt").alias("last_furlough"),
            F.collect_list("filed").alias("filings"),
        )
        .filter("birth IS NOT NULL AND size(codes) > 0")
        .selectExpr("* EXCEPT (birth)", "birth.dob")
    )


def build_person_history(records: Records) -> DataFrame:
    """Union the interval tables into spans with ``kind``, ``start``, ``end`` and decoded ``text``.

    A segregation episode has one span per type, where ``since`` is that type's latest start date.
    For bed spans, ``copies`` is the number of times the bed appears in the lookup table.
    """
    seg_types = attributes.get_segregation_types(records)
    seg_types = max_per_key(seg_types, ["ad_seg_id", "ad_seg"], "begin_dt", "since")
    beds = count_per_key(
        attributes.get_bed_names(records), ["bed_id", "bed_assign"], "copies"
    )
    custody_lookup = (attributes.get_custody_titles(records), "base_cstdy_lvl_cd")

    def to_spans(
        kind: str,
        df: DataFrame,
        text: str,
        since: str = "date(NULL)",
        copies: str = "1L",
    ) -> DataFrame:
        _, start_col, end_col = INTERVAL_TABLES[kind]
        return drop_null_person_ids(df).selectExpr(
            PERSON, f"'{kind}'", start_col, end_col, text, since, copies
        )

    span_dfs = [
        to_spans(
            STAY,
            decode(records[STAY], (facilities(records), LOCATION)),
            "body_loc_desc",
        ),
        to_spans(STATUS, records[STATUS], "lgl_stat_cd"),
        to_spans(
            SEGREGATION,
            records[SEGREGATION].join(seg_types, "ad_seg_id"),
            "ad_seg",
            since="since",
        ),
        to_spans(BED, records[BED].join(beds, "bed_id"), "bed_assign", copies="copies"),
        to_spans(LEVEL, decode(records[LEVEL], custody_lookup), "custody_level"),
        to_spans(
            JOB, attributes.join_job_details(records, records[JOB]), "string(NULL)"
        ),
    ]
    output_cols = [PERSON, "kind", "start", "end", "text", "since", "copies"]
    return reduce(DataFrame.union, span_dfs).toDF(*output_cols)


def _materialize_and_split_skewed(
    scratch: Scratch, spans: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Materialize ``spans`` to avoid recomputation, then apply ``_split_skewed_spans``."""
    return _split_skewed_spans(scratch.table(spans), scratch.table)


def _split_skewed_spans(
    spans: DataFrame, keep: _Transform
) -> tuple[DataFrame, DataFrame | None]:
    """Split spans by person into (non-skewed, skewed); the latter is ``None`` if there is no skew."""
    span_counts = count_per_key(spans, [PERSON], "spans")
    skewed_keys = keep(span_counts.filter(F.col("spans") > MAX_SPANS_TOGETHER))
    if skewed_keys.isEmpty():
        return spans, None
    return spans.join(skewed_keys, PERSON, "left_anti"), spans.join(
        skewed_keys, PERSON, "left_semi"
    )


def _run_actions_concurrently(
    spark: SparkSession, *actions: Callable[[], object]
) -> list:
    return run_concurrently(spark, lambda action: action(), actions)


def _default_bucket_count(spark: SparkSession) -> int:
    return min(get_shuffle_partitions(spark), MAX_BUCKETS)


def _get_table_versions(spark: SparkSession, root: str) -> dict[str, int]:
    return {
        name: files.read_latest_entry(spark, f"{root}/{name}/log")[0]
        for name in SCHEMAS
    }
