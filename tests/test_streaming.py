"""Tests for streaming jobs with late data, duplicate records and mid-batch failures."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from musterbook import streaming
from musterbook.sources import SCHEMAS
from musterbook.storage import StoredTable
from tests.extracts import make_arrow_table
from tests.support import day, make_records, collect_rows, stopping_at

LOCATION_TABLES = {
    "body_loc_cd": [(1, "JAIL", "C"), (1, "JAIL", "C"), (2, "OFFICE", "P")]
}


class FileFeed:
    """A streaming input directory where tests write Parquet files for one source table."""

    def __init__(self, spark, folder: Path, table_name: str) -> None:
        folder.mkdir()
        self.folder, self.table = folder, table_name
        self.stream = streaming.read_feed(spark, str(folder), table_name)

    def deliver(self, *rows: tuple) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(SCHEMAS[self.table], rows), self.folder / file_name
        )


@pytest.fixture
def locations(spark, tmp_path) -> FileFeed:
    return FileFeed(spark, tmp_path / "locations", "ofndr_loc_hist")


@pytest.fixture
def filings(spark, tmp_path) -> FileFeed:
    return FileFeed(spark, tmp_path / "filings", "dcpln_case")


@pytest.fixture
def path(tmp_path) -> str:
    return str(tmp_path / "table")


def run_with_restarts(start) -> None:
    """Run a job's next micro-batch three times, simulating two crashes and restarts.

    The first crash occurs just before the table commit. The second occurs just after it, before
    Spark records the batch as complete in its checkpoint.
    """
    for after_commit in (False, True):
        with stopping_at("publish_text", "/table/log/", after=after_commit):
            start().awaitTermination()
    start().awaitTermination()


def march_date(day_of_month: int):
    return day(f"2022-03-{day_of_month:02}")


def test_ingest_appends_each_valid_record_once(spark, locations, path):
    def start_query():
        source = make_records(spark, LOCATION_TABLES)
        return streaming.ingest_stays(
            locations.stream, source, path, f"{path}-rejected"
        )

    open_stay = (1, 1, march_date(1), None)
    zero_length_stay = (1, 2, march_date(1), march_date(1))
    closed_stay = (1, 1, march_date(1), march_date(9))
    late_stay = (2, 1, day("2012-01-01"), None)
    unknown_location_stay = (1, 9, march_date(1), None)
    locations.deliver(
        open_stay,
        open_stay,
        zero_length_stay,
        unknown_location_stay,
        (None, 1),
        (1, 1, None),
    )
    start_query().awaitTermination()
    locations.deliver(
        open_stay,
        closed_stay,
        late_stay,
        unknown_location_stay,
        (1, 1, march_date(2), march_date(1)),
    )
    run_with_restarts(start_query)
    assert collect_rows(StoredTable(spark, path).read()) == [
        open_stay,
        closed_stay,
        zero_length_stay,
        late_stay,
    ]
    assert collect_rows(
        StoredTable(spark, f"{path}-rejected").read(), "reason", "copies"
    ) == [
        ("no_person", 1),
        ("no_start", 1),
        ("reversed", 1),
        ("unknown_location", 2),
    ]


def test_deduplicates_without_streaming_state(spark, locations, path):
    source = make_records(spark, LOCATION_TABLES)
    census_path = f"{path}-census"
    for person_ids in (range(30), range(20, 50)):
        locations.deliver(
            *((person_id, 1, march_date(1), None) for person_id in person_ids)
        )
        for query in (
            streaming.ingest_stays(locations.stream, source, path, f"{path}-rejected"),
            streaming.track_facility_census(locations.stream, source, census_path),
        ):
            query.awaitTermination()
            assert query.lastProgress.stateOperators == []
    assert collect_rows(StoredTable(spark, path).read()) == [
        (n, 1, march_date(1), None) for n in range(50)
    ]
    assert collect_rows(streaming.read_census(spark, census_path, march_date(2))) == [
        (1, march_date(1), 50, 0, 50)
    ]


def test_ingest_rejects_reusing_quarantine_of_another_table(spark, locations, path):
    source = make_records(spark, LOCATION_TABLES)
    quarantine_path = f"{path}-rejected"
    locations.deliver((None, 1))
    streaming.ingest_stays(
        locations.stream, source, path, quarantine_path
    ).awaitTermination()
    with pytest.raises(RuntimeError, match="rejected has rows but no checkpoint"):
        streaming.ingest_stays(locations.stream, source, f"{path}-new", quarantine_path)


def test_late_stay_updates_historical_census(spark, locations, path):
    def start_query():
        return streaming.track_facility_census(
            locations.stream, make_records(spark, LOCATION_TABLES), path
        )

    stay = (1, 1, march_date(5), march_date(9))
    locations.deliver(
        stay,
        (2, 1, march_date(9), "2199-12-31"),
        (3, 2, march_date(1)),
        (None, 1, march_date(1)),
    )
    start_query().awaitTermination()
    locations.deliver(stay, (4, 1, march_date(1)), (5, 1, march_date(7), march_date(7)))
    run_with_restarts(start_query)
    assert collect_rows(streaming.read_census(spark, path, "2022-04-15")) == [
        (1, march_date(1), 1, 0, 1),
        (1, march_date(5), 1, 0, 2),
        (1, march_date(9), 1, 1, 2),
    ]


def test_census_retains_movements_on_or_after_job_start_date(spark, locations, path):
    locations.deliver((1, 1, march_date(15), march_date(18)))
    source = make_records(spark, LOCATION_TABLES, today="2022-03-15")
    streaming.track_facility_census(locations.stream, source, path).awaitTermination()
    assert collect_rows(streaming.read_census(spark, path, march_date(15))) == []
    later_rows = collect_rows(streaming.read_census(spark, path, march_date(30)))
    assert later_rows == [(1, march_date(15), 1, 0, 1), (1, march_date(18), 0, 1, 0)]


def test_older_record_does_not_overwrite_latest_location(spark, locations, path):
    def start_query():
        return streaming.track_latest_location(locations.stream, path)

    locations.deliver(
        (1, 5, march_date(9), march_date(10)),
        (2, 5, march_date(1), march_date(3)),
        (3, 5, march_date(1)),
    )
    start_query().awaitTermination()
    locations.deliver(
        (1, 4, march_date(1)),
        (1, None, march_date(20)),
        (2, 6, march_date(1)),
        (3, 4, march_date(1)),
    )
    run_with_restarts(start_query)
    assert collect_rows(StoredTable(spark, path).read()) == [
        (1, 5, march_date(9), march_date(10)),
        (2, 6, march_date(1), None),
        (3, 4, march_date(1), None),
    ]


def test_late_filings_are_counted_by_event_month(spark, filings, path):
    def start_query():
        return streaming.track_monthly_writeups(filings.stream, path)

    filings.deliver(
        (1, march_date(9)),
        (1, march_date(9)),
        (2, march_date(1)),
        (None, march_date(1)),
        (1, None),
    )
    start_query().awaitTermination()
    filings.deliver((1, march_date(2)), (1, "2012-01-31"))
    run_with_restarts(start_query)
    filings.deliver((1, march_date(3)))
    start_query().awaitTermination()
    assert collect_rows(StoredTable(spark, path).read()) == [
        (1, day("2012-01-01"), 1, day("2012-01-31")),
        (1, march_date(1), 4, march_date(9)),
        (2, march_date(1), 1, march_date(1)),
    ]


def test_late_filing_merges_two_bursts(spark, filings, path):
    def start_query():
        return streaming.track_filing_runs(filings.stream, path)

    filings.deliver(
        *[(1, march_date(1)), (1, march_date(29))] * 3,
        (2, march_date(1)),
        (2, march_date(1)),
    )
    start_query().awaitTermination()
    assert collect_rows(streaming.read_bursts(spark, path)) == [
        (1, march_date(1), march_date(1), 3),
        (1, march_date(29), march_date(29), 3),
    ]
    filings.deliver((1, march_date(15)), (2, march_date(16)), (None, march_date(2)))
    run_with_restarts(start_query)
    assert collect_rows(streaming.read_bursts(spark, path)) == [
        (1, march_date(1), march_date(29), 7)
    ]


def test_stays_and_filings_join_regardless_of_arrival_order(
    spark, locations, filings, path
):
    def start_query():
        streams = (locations.stream, filings.stream)
        return streaming.track_writeups_in_stay(*streams, path)

    first_stay = (1, 1, march_date(1), march_date(9))
    overlapping_stay = (1, None, march_date(5), None)
    late_stay = (2, 1, march_date(1), None)
    locations.deliver(first_stay, overlapping_stay, (3, 1, march_date(1)))
    filings.deliver(
        (1, march_date(1)), (2, march_date(2)), (2, march_date(2)), (2, "2022-04-15")
    )
    start_query().awaitTermination()
    locations.deliver(first_stay, late_stay)
    filings.deliver((1, march_date(8)), (1, march_date(9)), (1, None))
    run_with_restarts(start_query)
    assert collect_rows(streaming.read_writeups_in_stay(spark, path, "2022-04-15")) == [
        (*overlapping_stay, 2, march_date(9)),
        (*first_stay, 2, march_date(8)),
        (*late_stay, 2, march_date(2)),
    ]
    next_day_rows = collect_rows(
        streaming.read_writeups_in_stay(spark, path, "2022-04-16")
    )
    assert next_day_rows[-1] == (*late_stay, 3, day("2022-04-15"))


def test_stays_and_filings_are_read_once_despite_invalid_or_empty_input(
    spark, locations, filings, path
):
    stay = (1, 1, march_date(1), march_date(9))
    null_location_stay = (2, None, march_date(1), None)
    invalid_stays = [
        (None, 1, march_date(1)),
        (1, 1, None),
        (1, 1, march_date(9), march_date(1)),
    ]
    for stay_rows, filing_rows in [
        (
            [stay, stay, *invalid_stays],
            [(2, march_date(2)), (2, march_date(2)), (None, march_date(2)), (1, None)],
        ),
        ([], [(1, march_date(3)), (1, march_date(3))]),
        ([null_location_stay, null_location_stay], []),
    ]:
        locations.deliver(*stay_rows)
        filings.deliver(*filing_rows)
        query = streaming.track_writeups_in_stay(locations.stream, filings.stream, path)
        query.awaitTermination()
        assert sum(batch.numInputRows for batch in query.recentProgress) <= len(
            stay_rows
        ) + len(filing_rows)
    assert collect_rows(streaming.read_writeups_in_stay(spark, path, "2022-04-15")) == [
        (*stay, 2, march_date(3)),
        (*null_location_stay, 2, march_date(2)),
    ]


def test_job_rejects_populated_table_without_checkpoint(spark, filings, path):
    filings.deliver((1, march_date(1)))
    streaming.track_filing_runs(filings.stream, path).awaitTermination()
    df = StoredTable(spark, path).read()
    StoredTable(spark, f"{path}-copy", df.schema, ["ofndr_num"]).overwrite(
        df, progress=0
    )
    with pytest.raises(RuntimeError, match="no checkpoint"):
        streaming.track_filing_runs(filings.stream, f"{path}-copy")
