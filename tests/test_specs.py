"""Test that every query with a SQL spec returns the same result as that spec run in DuckDB."""

from itertools import product
from pathlib import Path

import pytest

from doorstep.catalog import QUERIES
from doorstep.specs import spec_files, sql_spec
from tests.comparing import assert_same_table, run_sql
from tests.sessions import side_by_side

QUERIES_WITH_SPECS = [name for name in QUERIES if name in spec_files()]
DATA_FIXTURES = ("medium_data", "awkward_data", "empty_data")


@pytest.fixture(scope="module")
def results(request, spark):
    """Start the selected cases concurrently, ahead of their tests, and yield their futures."""
    data_dirs = {name: request.getfixturevalue(name) for name in DATA_FIXTURES}
    tests = [
        item for item in request.session.items if "specified_case" in item.fixturenames
    ]

    def run_query(session, case):
        query_name, fixture_name = case
        return QUERIES[query_name](session, data_dirs[fixture_name]).toArrow()

    cases = [test.callspec.params["specified_case"] for test in tests]
    with side_by_side(spark, run_query, cases) as futures:
        yield futures


@pytest.mark.parametrize(
    "specified_case", list(product(QUERIES_WITH_SPECS, DATA_FIXTURES)), ids="-".join
)
def test_query_matches_sql_spec(request, results, specified_case):
    query_name, fixture_name = specified_case
    expected = run_sql(sql_spec(query_name), request.getfixturevalue(fixture_name))
    assert_same_table(results[specified_case].result(), expected)


def test_docs_list_every_query_with_its_docstring_summary():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    entries = [
        f"| `{name}` | {query.__doc__.splitlines()[0]} |"
        for name, query in QUERIES.items()
    ]
    assert [entry for entry in entries if entry not in docs] == []
