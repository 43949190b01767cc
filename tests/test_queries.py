"""Test every named query against its SQL definition on realistic, edge-case and empty tables.

The queries are small and mostly wait on Spark's scheduler, so each test class submits its
queries concurrently and each test case collects its own result.
"""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from reelstats.catalog import QUERIES
from reelstats.definitions import SQL
from tests.awkward import write_tables
from tests.comparing import assert_matches_sql
from tests.conftest import NO_BROADCAST, settings


@contextmanager
def started(request, check: Callable[[str], None]) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for each selected case in the requesting class; yield futures by query name."""
    cases = (item for item in request.session.items if item.cls is request.cls)
    names = [case.callspec.params["name"] for case in cases]
    pool = ThreadPoolExecutor(4)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def assert_query_matches_sql(spark, data_dir) -> Callable[[str], None]:
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, str(data_dir)), SQL[name], data_dir
    )


@pytest.fixture(scope="class")
def on_realistic_tables(request, spark, data_root):
    with started(
        request, assert_query_matches_sql(spark, data_root / "sf0.001")
    ) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_awkward_tables(request, spark, awkward):
    non_utc_conf = {**NO_BROADCAST, "spark.sql.session.timeZone": "Pacific/Chatham"}
    check = assert_query_matches_sql(spark, awkward.folder)
    with settings(spark, non_utc_conf), started(request, check) as futures:
        yield futures


@pytest.fixture(scope="class")
def on_empty_tables(request, spark, tmp_path_factory):
    data_dir = str(write_tables(tmp_path_factory.mktemp("empty")))
    with started(
        request, lambda name: QUERIES[name](spark, data_dir).collect()
    ) as futures:
        yield futures


class TestRealisticTables:
    @pytest.mark.parametrize("name", SQL)
    def test_query_matches_sql(self, on_realistic_tables, name):
        on_realistic_tables[name].result()


class TestAwkwardTables:
    @pytest.mark.parametrize("name", SQL)
    def test_query_matches_sql_without_broadcast_in_non_utc_timezone(
        self, on_awkward_tables, name
    ):
        on_awkward_tables[name].result()


class TestEmptyTables:
    @pytest.mark.parametrize("name", QUERIES)
    def test_query_returns_no_rows(self, on_empty_tables, name):
        assert on_empty_tables[name].result() == []


@pytest.mark.parametrize("name", ["sort_by_label", "append_footer"])
def test_report_lines_are_sorted_in_utf16_order_with_footer_last(spark, awkward, name):
    rows = QUERIES[name](spark, awkward.folder).collect()
    if name == "append_footer":
        assert "is the highest rated movie" in rows.pop().value
    keys = [row.key for row in rows]
    assert keys == sorted(keys, key=lambda key: key.encode("utf-16-be")) != sorted(keys)
