"""Tests for balanced partitioning of skewed sources and sorted exports."""

import io
import math
import re
from contextlib import redirect_stdout
from unittest.mock import MagicMock

import duckdb
import pytest
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.queries import loads
from karvan.runtime import write_parquet
from karvan.sources.exports import range_partition, write_csv
from karvan.sources.inputs import JdbcTable, JdbcTables, ParquetFolder
from karvan.sources.splits import build_split_predicates, count_rows_per_split
from tests.comparing import read_csv

KEYS = ["product_id", "fact_date"]


def test_predicates_cover_each_row_once_and_split_hot_key(spark, tmp_path):
    def make_sales(count: int):
        product_expr = "case when id % 3 = 0 then 7 when id % 10 > 0 then id * id - 999 end as product_id"
        return spark.range(count).selectExpr(
            "id",
            product_expr,
            "date'2025-01-01' + int(nullif(id % 101, 0)) as fact_date",
        )

    predicates = build_split_predicates(
        write_parquet(make_sales(30_000), f"{tmp_path}/known"), KEYS, 12
    )
    write_parquet(make_sales(50_000), f"{tmp_path}/later")
    initial_splits, later_splits = (
        [
            duckdb.sql(
                f"FROM '{tmp_path}/{name}/*.parquet' WHERE {predicate}"
            ).fetchall()
            for predicate in predicates
        ]
        for name in ("known", "later")
    )
    assert sorted(row[0] for split in later_splits for row in split) == list(
        range(50_000)
    )
    assert (
        len(initial_splits) == 12 and max(map(len, initial_splits)) < 1.3 * 30_000 / 12
    )
    assert sum(any(row[1] == 7 for row in split) for split in initial_splits) >= 4


def test_empty_or_constant_table_has_one_split_and_string_keys_are_rejected(frame):
    schema = "product_id bigint, fact_date date, lot string"
    for rows in ([], [(None, None, "a")] * 9):
        assert len(build_split_predicates(frame(schema, rows), KEYS, 4)) == 1
    with pytest.raises(ConfigurationError):
        build_split_predicates(frame(schema), ["lot"], 4)


def test_jdbc_read_uses_one_partition_per_predicate():
    mock_spark = MagicMock()
    # Dummy URL; no connection is opened.
    JdbcTables(
        mock_spark,
        "jdbc:example://host",
        {"sales": JdbcTable("dbo.sales", predicates=["a", "b"])},
    )["sales"]
    options = {"predicates": ["a", "b"], "properties": {"fetchsize": "10000"}}
    mock_spark.read.jdbc.assert_called_once_with(
        "jdbc:example://host", "dbo.sales", **options
    )


def test_sample_data_splits_are_balanced(spark, data_dir):
    sizes = [
        row.row_count for row in loads.plan_source_splits(spark, data_dir).collect()
    ]
    assert sum(sizes) == ParquetFolder(spark, data_dir)["sales_fact"].count()
    assert len(sizes) == 32 and max(sizes) < 1.3 * sum(sizes) / 32


@pytest.mark.parametrize(
    ("distributors", "parts"), [(1, 5), (3, 7), (4, 4), (40, 6), (2, 1)]
)
def test_range_partitioned_rows_are_computed_once_and_written_in_order(
    spark, tmp_path, distributors, parts
):
    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    rows_computed = spark.sparkContext.accumulator(0)
    keys_df = spark.range(2400).select(
        (F.col("id") % distributors - 2).alias("outer"), F.xxhash64("id").alias("inner")
    )
    partitioned_df = range_partition(
        keys_df.mapInArrow(count_rows, keys_df.schema), keys_df.limit(1200), parts
    )
    write_csv(
        partitioned_df,
        f"{tmp_path}/out",
        keys_df.columns,
        keys_df.columns,
        is_dealt=True,
    )
    assert [
        tuple(map(int, row.values())) for row in read_csv(tmp_path / "out")
    ] == sorted(keys_df.collect())
    assert rows_computed.value == 2400
    assert math.ceil(parts / 2) <= len(list(tmp_path.glob("out/part-*"))) <= parts


def test_low_cardinality_keys_are_split_evenly(spark):
    df = spark.range(400_000).selectExpr("id % 400 as product_id")
    sizes = [
        row.row_count
        for row in count_rows_per_split(
            df, build_split_predicates(df, ["product_id"], 8)
        ).collect()
    ]
    assert (len(sizes), sum(sizes)) == (8, 400_000)
    assert max(sizes) < 1.3 * 400_000 / 8


def test_codegen_for_many_predicates_stays_below_jit_limit(spark):
    df = spark.range(3200).selectExpr(
        "id % 50 as product_id", "id % 7 as day_no", "nullif(id, 5) as line_no"
    )
    predicates = [*build_split_predicates(df, df.columns, 32), "line_no < 10", "1 = 0"]
    counts_df = count_rows_per_split(df, predicates)
    counts = [row.row_count for row in sorted(counts_df.collect())]
    assert counts == [100] * 32 + [9, 0]
    with redirect_stdout(io.StringIO()) as plan:
        counts_df.explain("codegen")
    # The JVM interprets methods larger than 8,000 bytes instead of JIT-compiling them.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan.getvalue()))) < 8000
