"""Check that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import importlib

import pytest

from tests.comparing import assert_matches_sql

QUERY_MODULES = [
    "loads",
    "maintenance",
    "audit",
    "deliveries",
    "sales",
    "planning",
    "what_if",
    "streams",
]


def iter_queries_with_sql():
    for module_name in QUERY_MODULES:
        query_module = importlib.import_module(f"karvan.queries.{module_name}")
        sql_module = importlib.import_module(f"karvan.queries.{module_name}_sql")
        for name, query in vars(query_module).items():
            if getattr(query, "__module__", None) == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("query", "sql"), list(iter_queries_with_sql()))
def test_query_matches_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)
