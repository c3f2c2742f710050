"""Reusable DataFrame transformations for reports."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by a group-by replaces a chain of outer joins with a single shuffle. Partial
    aggregation runs before the shuffle, so hot keys do not cause skew.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_expressions(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the columns of ``rows``."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def with_grand_total(rows: DataFrame, grain: str, *aggregates: Column) -> DataFrame:
    """Label ``rows`` with their ``grain`` and append a grand total row with grain 'all', even for empty input."""
    grand_total = rows.agg(*aggregates).select(F.lit("all").alias("grain"), "*")
    return union_by_name(rows.select(F.lit(grain).alias("grain"), "*"), grand_total)


def get_top_rows(
    rows: DataFrame, order_by: list[Column], limit: int, per: str | None = None
) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, overall or within each ``per`` group, with a ``rank_no``.

    Spark keeps only ``limit`` rows per task and group before the shuffle, which avoids shuffling entire groups.
    """
    if per is None:
        top_rows = rows.orderBy(*order_by).limit(limit)
        return top_rows.select(
            F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*"
        )
    rank = (
        F.row_number().over(Window.partitionBy(per).orderBy(*order_by)).alias("rank_no")
    )
    other_columns = [name for name in rows.columns if name != per]
    return rows.select(per, rank, *other_columns).filter(F.col("rank_no") <= limit)
