"""Tests comparing every query that has a single correct result with its DuckDB SQL equivalent."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from rentlens.plans.catalog import discover_queries
from tests.support import assert_same_records, records


def _generate_test_cases():
    for name, query in discover_queries().items():
        module_name = f"{query.__module__}_sql"
        if importlib.util.find_spec(module_name) and (
            sql := getattr(importlib.import_module(module_name), name.upper(), None)
        ):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(lambda query_fn: records(query_fn(spark, tables)), query)
            for query in selected_queries
        }


@pytest.mark.parametrize(("query", "sql"), list(_generate_test_cases()))
def test_query_matches_reference_sql(results, duck, query, sql):
    assert_same_records(
        results[query].result(), duck.sql(sql).to_arrow_table().to_pylist()
    )
