"""Tests for contact tracing against hand-computed contact chains."""

from __future__ import annotations

from datetime import timedelta

from musterbook import plans
from tests.support import day, make_df, make_records, collect_rows


def test_exposure_propagates_in_chronological_order(spark):
    # Each pair shares a separate cell for one day in March.
    contacts = [
        (1, 2, 1),  # Too early: same day as the initial exposure.
        (1, 3, 2),
        (3, 4, 2),  # Too early: same day that person 3 is exposed.
        (3, 5, 3),
        (5, 6, 4),
        (1, 6, 20),  # The direct path reaches person 6 later than the indirect one.
        (6, 7, 10),  # Only the indirect path exposes person 6 before this contact.
        (7, 8, 26),  # After the tracing window ends.
    ]
    tables = {
        "dio_bed": [(bed, "ASH", str(bed)) for bed in range(len(contacts))],
        "dio_ofndr_bed": [
            (
                person,
                bed,
                f"2022-03-{day_of_month:02}",
                f"2022-03-{day_of_month + 1:02}",
            )
            for bed, (*pair, day_of_month) in enumerate(contacts)
            for person in pair
        ],
    }
    exposed = make_df(spark, "ofndr_num bigint", [(1,), (1,), (None,)])
    records = make_records(spark, tables)
    assert collect_rows(
        plans.contact_tracing(spark, records, "2022-03-01", "2022-03-25", exposed)
    ) == [
        (1, day("2022-03-01"), True),
        (3, day("2022-03-02"), False),
        (5, day("2022-03-03"), False),
        (6, day("2022-03-04"), False),
        (7, day("2022-03-10"), False),
    ]


def test_traces_full_chain_of_fifty_contacts(spark):
    days = [day("2022-01-01") + timedelta(n) for n in range(52)]
    tables = {
        "dio_bed": [(bed, "ASH", str(bed)) for bed in range(1, 51)],
        "dio_ofndr_bed": [
            (person, n, days[n], days[n + 1])
            for n in range(1, 51)
            for person in (n - 1, n)
        ],
    }
    records = make_records(spark, tables)
    exposed = make_df(spark, "ofndr_num bigint", [(0,)])
    traced = plans.contact_tracing(spark, records, days[0], exposed=exposed)
    assert collect_rows(traced) == [(n, days[n], n == 0) for n in range(51)]
    networks = collect_rows(plans.cellmate_networks(spark, records))
    assert networks == [(n, 0, 51, 1 if n in (0, 50) else 2) for n in range(51)]
