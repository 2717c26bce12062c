"""Command-line interface. See ``python -m musterbook --help``."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from musterbook import jobs, models, plans, streaming
from musterbook.dates import to_date
from musterbook.plans.lookups import report_for_people
from musterbook.session import build_session
from musterbook.sources import (
    PERSON,
    Catalog,
    Database,
    Extract,
    Landed,
    read_query,
    read_table,
)
from musterbook.sources.records import Connector
from musterbook.storage import EXPORT_FORMATS, Buckets

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, models)
    for name in package.__all__
}

FEED_JOBS = [
    "stays",
    "census",
    "latest-location",
    "monthly-writeups",
    "bursts",
    "stay-writeups",
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. An invalid source or date exits with an error message, not a traceback."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("musterbook").setLevel(logging.INFO)
    try:
        options.command(build_session(), options)
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    except jobs.IncompletePurge as purge_error:
        purge_error.counts.show(truncate=False)
        parser.exit(3, f"{parser.prog}: {purge_error}\n")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser("musterbook", description="Custody reporting on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    report = add_command(
        "report", _run_report, _add_source_options, _add_export_options
    )
    report.add_argument(
        "--as-of", type=to_date, help="default: the end of the previous month"
    )

    add_command(
        "backfill",
        _run_backfill,
        _add_source_options,
        _add_export_options,
        _add_month_options,
    )

    audit = add_command(
        "audit",
        _run_audit,
        _add_source_options,
        _add_export_options,
        _add_month_options,
    )
    audit.add_argument(
        "--restate-to", metavar="FOLDER", help="a new folder for corrected outputs"
    )
    _add_result_options(audit)

    lookup = add_command(
        "lookup", _run_lookup, _add_source_options, _add_result_options
    )
    lookup.add_argument(
        "requests", help="the Parquet file or folder of ofndr_num and as_of"
    )

    run = add_command("run", _run_analysis, _add_source_options, _add_result_options)
    run.add_argument(
        "analysis", choices=sorted(ANALYSES), metavar="ANALYSIS", help="%(choices)s"
    )
    run.add_argument(
        "--as-of", type=to_date, help="for the analyses that have a report date"
    )

    table = add_command("table", _table, _add_source_options, _add_result_options)
    table.add_argument("name", help="the source table")

    sql = add_command("sql", _run_sql, _add_source_options, _add_result_options)
    sql.add_argument("statement", help="Spark SQL with :name markers")
    sql.add_argument(
        "--value", nargs=2, action="append", default=[], metavar=("NAME", "TEXT")
    )

    land = add_command("land", _run_landing, _add_source_options, _add_root_option)
    land.add_argument(
        "--resume", action="store_true", help="skip tables already copied"
    )
    land.add_argument(
        "--buckets", type=int, help="of people; default: the shuffle partitions"
    )

    add_command("repair", _run_repair, _add_source_options, _add_root_option)

    add_command("close-stale", _run_close_stale, _add_source_options, _add_root_option)

    add_command(
        "history",
        _run_history,
        _add_source_options,
        _add_root_option,
        _add_month_options,
    )

    store = add_command(
        "store-report", _run_store_report, _add_source_options, _add_root_option
    )
    store.add_argument(
        "--as-of", type=to_date, help="default: the end of the previous month"
    )

    merge_late = add_command(
        "merge-late", _run_merge_late, _add_source_options, _add_root_option
    )
    merge_late.add_argument(
        "--late",
        nargs=2,
        action="append",
        required=True,
        metavar=("TABLE", "PARQUET_PATH"),
    )

    filings = add_command("load-filings", _run_load_filings, _add_root_option)
    filings.add_argument("lines", help="the text file or folder")
    filings.add_argument("--delimiter", default=",")

    assignments = add_command(
        "assignments", _run_assignments, _add_root_option, _add_size_option
    )
    assignments.add_argument(
        "batch", help="the Parquet file or folder of edited assignments"
    )

    research = add_command(
        "research", _run_research, _add_source_options, _add_root_option
    )
    research.add_argument(
        "--secret-file", type=Path, required=True, help="the key for pseudonyms"
    )
    research.add_argument("--min-group", type=int, default=5, help="mask rarer traits")

    purge = add_command("purge", _run_purge, _add_root_option)
    purge.add_argument(
        "--cutoff", type=to_date, required=True, help="remove people gone before"
    )

    sync = add_command("sync", _run_sync, _add_source_options, _add_root_option)
    sync.add_argument(
        "--previous", metavar="FOLDER", help="the extract that was synced last"
    )

    follow = add_command(
        "follow", _run_follow, _add_source_options, _add_root_option, _add_size_option
    )
    follow.add_argument("job", choices=FEED_JOBS)
    follow.add_argument(
        "feeds", help="a folder with a folder of arriving files per source table"
    )
    follow.add_argument(
        "--every", help="such as '5 minutes'; default: catch up and end"
    )
    return parser


def _add_source_options(parser: ArgumentParser) -> None:
    group = parser.add_mutually_exclusive_group(required=True)
    group.add_argument(
        "--extract", metavar="FOLDER", help="read a folder of Parquet extracts"
    )
    group.add_argument(
        "--landed", metavar="ROOT", help="read the copies made by the land command"
    )
    group.add_argument(
        "--catalog", metavar="NAMESPACE", help="read tables of Spark's catalog"
    )
    group.add_argument("--database", metavar="URL", help="read a database over JDBC")
    parser.add_argument(
        "--properties", type=Path, help="JSON file of JDBC connection properties"
    )
    parser.add_argument(
        "--today", type=to_date, help="the day on which the source was current"
    )


def _add_root_option(parser: ArgumentParser) -> None:
    parser.add_argument("root", help="the folder that the job writes to")


def _add_size_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--expected-rows", type=int, help="the size to lay a new table out for"
    )


def _add_export_options(parser: ArgumentParser) -> None:
    _add_root_option(parser)
    parser.add_argument("--format", choices=EXPORT_FORMATS, default="parquet")
    parser.add_argument(
        "--no-fan-out",
        dest="fan_out",
        action="store_false",
        help="don't multiply rows and counts",
    )


def _add_month_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first-month", type=to_date, help="any day of the first month"
    )
    parser.add_argument("--last-month", type=to_date, help="any day of the last month")


def _add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the result; default: show some rows"
    )


def _create_connector(options: Namespace) -> Connector:
    today = options.today or date.today()
    if options.database:
        properties = (
            json.loads(options.properties.read_text()) if options.properties else {}
        )
        return Database(options.database, properties, today)
    if options.catalog:
        return Catalog(options.catalog, today)
    if options.today is None:
        raise ValueError(
            "--today must say when the extract or the landed copies were taken"
        )
    return (
        Extract(options.extract, today)
        if options.extract
        else Landed(options.landed, today)
    )


def _resolve_buckets(options: Namespace, *history_dfs: DataFrame) -> Buckets:
    """Size buckets for ``--expected-rows``, defaulting to twice the tables' current row count."""
    expected_rows = options.expected_rows or 2 * sum(df.count() for df in history_dfs)
    return Buckets.for_rows(PERSON, expected_rows)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Export the institutional report, one output per facility."""
    kwargs = {"fan_out": options.fan_out, "file_format": options.format}
    jobs.export_report(
        spark, _create_connector(options), options.root, options.as_of, **kwargs
    )


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Export the month-end reports of a range of months, skipping complete ones."""
    kwargs = {"fan_out": options.fan_out, "file_format": options.format}
    month_range = (options.first_month, options.last_month)
    jobs.report_backfill(
        spark, _create_connector(options), options.root, *month_range, **kwargs
    )


def _run_audit(spark: SparkSession, options: Namespace) -> None:
    """List the exported outputs that no longer agree with the source, and perhaps restate them."""
    kwargs = {"fan_out": options.fan_out, "file_format": options.format}
    export_args = (options.root, options.first_month, options.last_month)
    audit_df = jobs.audit_exports(
        spark,
        _create_connector(options),
        *export_args,
        restate_to=options.restate_to,
        **kwargs,
    )
    _write_or_show(audit_df.filter("status != 'current'"), options)


def _run_lookup(spark: SparkSession, options: Namespace) -> None:
    """Give the report rows of some people, each on a date of their own."""
    requests_df = spark.read.parquet(options.requests)
    _write_or_show(
        report_for_people(spark, _create_connector(options), requests_df), options
    )


def _run_analysis(spark: SparkSession, options: Namespace) -> None:
    """Run an analysis."""
    analysis = ANALYSES[options.analysis]
    kwargs = {} if options.as_of is None else {"as_of": options.as_of}
    if kwargs and "as_of" not in inspect.signature(analysis).parameters:
        raise ValueError(f"{options.analysis} has no report date")
    _write_or_show(analysis(spark, _create_connector(options), **kwargs), options)


def _table(spark: SparkSession, options: Namespace) -> None:
    """Read one source table."""
    _write_or_show(read_table(spark, _create_connector(options), options.name), options)


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run your own SQL over the source tables."""
    _write_or_show(
        read_query(
            spark, _create_connector(options), options.statement, dict(options.value)
        ),
        options,
    )


def _run_landing(spark: SparkSession, options: Namespace) -> None:
    """Copy all source tables for later reports, and show their profile."""
    kwargs = {"resume": options.resume, "buckets": options.buckets}
    profile_df = jobs.profile_source(
        spark, jobs.land(spark, _create_connector(options), options.root, **kwargs)
    )
    profile_df.orderBy("source_table", "column_name").show(100, truncate=False)


def _run_repair(spark: SparkSession, options: Namespace) -> None:
    """Store a location history without overlaps."""
    jobs.repair_stay_history(spark, _create_connector(options), options.root)


def _run_close_stale(spark: SparkSession, options: Namespace) -> None:
    """Store bed, segregation and job records that end with their spell, and count the changes."""
    corrections_df = jobs.close_stale_records(
        spark, _create_connector(options), options.root
    )
    corrections_df.groupBy("source_table", "revived").count().show()


def _run_history(spark: SparkSession, options: Namespace) -> None:
    """Merge the month-end rosters into a stored history."""
    month_range = (options.first_month, options.last_month)
    jobs.roster_history_merge(
        spark, _create_connector(options), options.root, *month_range
    )


def _run_store_report(spark: SparkSession, options: Namespace) -> None:
    """Store the report as a table that can take late records."""
    jobs.store_report(spark, _create_connector(options), options.root, options.as_of)


def _run_merge_late(spark: SparkSession, options: Namespace) -> None:
    """Update a stored report for the people with late records, and show who changed."""
    late_dfs = {table: spark.read.parquet(path) for table, path in options.late}
    jobs.merge_late_records(
        spark, _create_connector(options), options.root, late_dfs
    ).show()


def _run_load_filings(spark: SparkSession, options: Namespace) -> None:
    """Load filings from delimited text, and show how many lines have each status."""
    lines_df = jobs.load_filing_extract(
        spark, options.lines, options.root, options.delimiter
    )
    lines_df.groupBy("status").count().show()


def _run_assignments(spark: SparkSession, options: Namespace) -> None:
    """Apply a batch of edits to the stored job assignments."""
    batch_df = spark.read.parquet(options.batch)
    buckets = _resolve_buckets(options)
    jobs.upsert_work_assignments(batch_df, options.batch, options.root, buckets)


def _run_research(spark: SparkSession, options: Namespace) -> None:
    """Store the custody spells under pseudonyms, for outside researchers."""
    secret = options.secret_file.read_text().strip()
    jobs.research_extract(
        spark, _create_connector(options), secret, options.root, options.min_group
    )


def _run_purge(spark: SparkSession, options: Namespace) -> None:
    """Remove people long gone from the landed tables; exits with 3 while old files remain."""
    jobs.purge_landed(spark, options.root, options.cutoff).show(truncate=False)


def _run_sync(spark: SparkSession, options: Namespace) -> None:
    """Store the history tables, or update them by what has changed since the previous extract."""
    source = _create_connector(options)
    if options.previous is None:
        jobs.store_histories(spark, source, options.root)
        return
    log_root = f"{options.root}/changes/{source.today}"
    changes_df = jobs.log_changes(
        spark, Extract(options.previous, source.today), source, log_root
    )
    jobs.apply_changes(spark, log_root, options.root)
    changes_df.groupBy("source_table", "change").count().show()


def _run_follow(spark: SparkSession, options: Namespace) -> None:
    """Keep a stored table current from feeds of records."""
    source = _create_connector(options)
    path = f"{options.root}/{options.job}"
    trigger_interval = options.every

    def read_stream(table: str) -> DataFrame:
        return streaming.read_feed(spark, f"{options.feeds}/{table}", table)

    def size_buckets(*tables: str) -> Buckets:
        return _resolve_buckets(
            options, *(read_table(spark, source, table) for table in tables)
        )

    match options.job:
        case "stays":
            quarantine_path = f"{path}-quarantine"
            query = streaming.ingest_stays(
                read_stream("ofndr_loc_hist"),
                source,
                path,
                quarantine_path,
                trigger_interval,
            )
        case "census":
            query = streaming.track_facility_census(
                read_stream("ofndr_loc_hist"), source, path, trigger_interval
            )
        case "latest-location":
            query = streaming.track_latest_location(
                read_stream("ofndr_loc_hist"), path, trigger_interval
            )
        case "monthly-writeups":
            query = streaming.track_monthly_writeups(
                read_stream("dcpln_case"), path, trigger_interval
            )
        case "bursts":
            buckets = size_buckets("dcpln_case")
            query = streaming.track_filing_runs(
                read_stream("dcpln_case"), path, trigger_interval, buckets
            )
        case "stay-writeups":
            tables = ("ofndr_loc_hist", "dcpln_case")
            streams = map(read_stream, tables)
            buckets = size_buckets(*tables)
            query = streaming.track_writeups_in_stay(
                *streams, path, trigger_interval, buckets
            )
    query.awaitTermination()
