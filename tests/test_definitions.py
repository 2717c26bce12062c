"""Check every exact result against its reference SQL definition on sample, messy and empty data."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, nullcontext

import pytest

from musterbook import jobs, models, plans, sources
from musterbook.operators import joins
from tests.support import (
    DEFINITIONS,
    CLUSTER_LIKE_SETTINGS,
    assert_same_result,
    collect_result,
    run_sql,
    settings,
)

FUNCTIONS_WITH_DEFINITIONS = {
    name: getattr(package, name)
    for package in (jobs, plans, models, sources)
    for name in package.__all__
    if name in DEFINITIONS
}


@contextmanager
def like_large_data(spark) -> Iterator[None]:
    """Force shuffle joins, key salting and chunked row replication on small test data."""
    with settings(spark, CLUSTER_LIKE_SETTINGS), pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SALT", 2)
        patch.setattr(joins, "HEAVY_ROWS", 20)
        patch.setattr(joins, "COPIES_PER_CHUNK", 3)
        yield


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def extract(request, kind) -> str:
    return request.getfixturevalue(f"{kind}_extract")


@pytest.fixture(scope="module")
def results(spark, kind, extract) -> dict[str, Future]:
    """Compute all results concurrently, since one query on small data can't saturate the cores."""

    def compute_actual_and_expected(name: str):
        actual = collect_result(FUNCTIONS_WITH_DEFINITIONS[name](spark, extract))
        return actual, run_sql(extract, DEFINITIONS.statement(name))

    context = like_large_data(spark) if kind == "messy" else nullcontext()
    with context, ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compute_actual_and_expected, name)
            for name in FUNCTIONS_WITH_DEFINITIONS
        }


def test_every_plan_has_sql_definition():
    assert set(plans.__all__) <= set(FUNCTIONS_WITH_DEFINITIONS)


@pytest.mark.parametrize("name", FUNCTIONS_WITH_DEFINITIONS)
def test_result_matches_sql_definition(results, kind, name):
    actual, expected = results[name].result()
    assert expected[1] or kind == "empty"
    assert_same_result(actual, expected)
