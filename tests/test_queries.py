"""Test every named query against its SQL definition on generated, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reeltally.queries import named_queries
from reeltally.sql import defined_queries, load_query_sql
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = named_queries()
SESSION_FIXTURE_BY_DATA_DIR = {
    "tiny_dir": "spark",
    "edge_dir": "spark_at_scale",
    "empty_dir": "spark",
}


def check(name, spark, data_dir):
    result = QUERIES[name](spark, data_dir)
    assert result.sparkSession is spark
    plan = get_physical_plan(result)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    if name in defined_queries():
        assert_matches_sql(result, load_query_sql(name), data_dir)
    else:
        result.collect()


@pytest.fixture(scope="module")
def checks(request):
    """Run the selected checks concurrently, since each mostly waits on small Spark jobs."""
    selected = [item for item in request.session.items if item.function is test_query]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, data): pool.submit(
                check,
                name,
                request.getfixturevalue(SESSION_FIXTURE_BY_DATA_DIR[data]),
                request.getfixturevalue(data),
            )
            for name, data in [item.callspec.params.values() for item in selected]
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, data",
    [(name, data) for data in SESSION_FIXTURE_BY_DATA_DIR for name in QUERIES],
)
def test_query(checks, name, data):
    checks[name, data].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
