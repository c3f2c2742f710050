"""Test queries that have a SQL equivalent against DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from karvan.llm import queries, queries_sql
from tests.comparing import assert_rows, to_sorted_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (
            queries.documents_without_boilerplate,
            queries_sql.DOCUMENTS_WITHOUT_BOILERPLATE,
        ),
        (queries.page_url_verdicts, queries_sql.PAGE_URL_VERDICTS),
    ],
    ids=["lines", "urls"],
)
def test_query_matches_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(sql).arrow())
    actual = query(spark, data_dir)
    assert actual.columns == expected.column_names
    assert_rows(actual, to_sorted_rows(expected))
