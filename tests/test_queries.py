"""Test each named query against its reference SQL on sample, edge-case and empty datasets."""

import pytest

from boardpulse.plans import all_queries, get_reference_sql
from tests.comparing import assert_matches_sql, physical_plan

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


def assert_scalable(*plans: str) -> None:
    for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython"):
        assert forbidden_operator not in "".join(plans)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("dataset", ["small_data", "awkward_data", "empty_data"])
def test_query_matches_reference_sql(spark, request, stored_plans, dataset, name):
    data_dir = request.getfixturevalue(dataset)
    result_df = QUERIES[name](spark, data_dir)
    assert_scalable(physical_plan(result_df), *stored_plans)
    assert_matches_sql(result_df, get_reference_sql(QUERIES[name]), data_dir)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, empty_data, stored_plans, name):
    result_df = QUERIES[name](spark, empty_data)
    assert_scalable(physical_plan(result_df), *stored_plans)
    assert result_df.collect() == []


def test_all_queries_have_docstrings():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
