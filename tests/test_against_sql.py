"""Check that every query with a reference SQL statement returns the same rows as that statement does in DuckDB.

Each query runs on typical data, on edge-case data with cluster-like query plans, and on empty tables.
"""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from claimtally.crosscheck import get_query_sql
from claimtally.registry import queries
from tests.helpers import CLUSTER_LIKE_SETTINGS, assert_same_rows, run_duckdb, settings

QUERIES_WITH_SQL = {
    name: query for name, query in queries().items() if get_query_sql(query)
}
SETTINGS_BY_DATASET = {"medium": {}, "awkward": CLUSTER_LIKE_SETTINGS, "empty": {}}


@pytest.fixture(scope="module")
def answers(spark, request):
    """Futures of the Spark and DuckDB results per selected case. Cases are small, so they run concurrently in separate sessions."""

    def run_case(query, data_dir, spark_conf):
        session = spark.newSession()
        with settings(session, spark_conf):
            return query(session, data_dir).toArrow(), run_duckdb(
                data_dir, get_query_sql(query)
            )

    pool = ThreadPoolExecutor(4)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_agrees_with_sql
    ]
    yield {
        (name, data): pool.submit(
            run_case,
            QUERIES_WITH_SQL[name],
            request.getfixturevalue(data),
            SETTINGS_BY_DATASET[data],
        )
        for name, data in ((case["name"], case["data"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", SETTINGS_BY_DATASET)
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_agrees_with_sql(answers, name, data):
    assert_same_rows(*answers[name, data].result())


def test_every_sql_file_has_a_registered_query():
    packages = {Path(inspect.getfile(query)).parent for query in queries().values()}
    assert {
        path.stem for package in packages for path in package.glob("sql/*.sql")
    } == set(QUERIES_WITH_SQL)
