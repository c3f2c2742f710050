"""Test skew-aware joins, row numbering for hot keys, and connected components."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from karvan.llm import frames
from karvan.llm.components import connected_components
from tests.comparing import assert_rows
from tests.llm import plain


@pytest.mark.parametrize("key_type", ["long", "string"])
def test_skew_aware_join_has_left_join_semantics(frame, key_type):
    keys = [1] * 200 + [2, 3, None, None]
    df = frame("k long, n long", [(key, n) for n, key in enumerate(keys)]).withColumn(
        "k", F.col("k").cast(key_type)
    )
    lookup_df = frame(
        "k long, uses long, v string",
        [(1, 200, "hot"), (2, 1, "cold"), (9, 0, "unused")],
    )
    joined_df = frames.skew_aware_left_join(
        df, lookup_df.withColumn("k", F.col("k").cast(key_type)), "k", "uses", "n"
    )
    assert_rows(
        joined_df.select("n", "v"),
        [(n, {1: "hot", 2: "cold"}.get(key)) for n, key in enumerate(keys)],
    )


def test_skew_aware_join_balances_hot_key_across_partitions(shuffling_spark):
    df = shuffling_spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    lookup_df = df.filter("k IS NOT NULL").groupBy("k").count()
    joined_df = frames.skew_aware_left_join(df, lookup_df, "k", "count", "id").select(
        "count", F.spark_partition_id().alias("task")
    )
    row_counts = [
        row.rows
        for row in joined_df.groupBy("task")
        .agg(F.count("*").alias("rows"), F.max("count"))
        .collect()
    ]
    assert len(row_counts) == 16
    assert max(row_counts) < 1.2 * 30_000 / 16


def test_hot_key_row_numbering_is_ordered_and_balanced(shuffling_spark, monkeypatch):
    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    materialized_dfs = []
    original_materialize = frames.materialize
    monkeypatch.setattr(frames, "materialize", materialize_spy)
    df = shuffling_spark.range(9000).selectExpr(
        "id % 2 AS k", "greatest(id, 6000) AS v"
    )
    values = {key: sorted(max(n, 6000) for n in range(key, 9000, 2)) for key in (0, 1)}
    expected = [
        (key, value, row_number)
        for key in values
        for row_number, value in enumerate(values[key])
    ]
    assert_rows(frames.add_hot_key_row_numbers(df, "k", "v"), expected)
    assert (
        materialized_dfs[-1].groupBy("_run").count().agg(F.max("count")).first()[0]
        < 2 * 9000 / 16
    )


@pytest.mark.parametrize(
    ("excess", "join"), [(0, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_only_within_size_threshold(shuffling_spark, capsys, excess, join):
    ids_df = frames.broadcast_if_small(
        shuffling_spark.range(7, 12), frames.MAX_BROADCAST_ENTRIES + excess
    )
    shuffling_spark.range(9).join(ids_df, "id").explain()
    assert join in capsys.readouterr().out


def test_work_tables_are_deleted_on_context_exit(spark):
    with frames.work_tables(spark) as write_table:
        files = [
            Path(uri.removeprefix("file:"))
            for uri in write_table(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


@pytest.mark.parametrize("task_edges", [40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(frame, task_edges):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(300)] + [
        (2000, leaf) for leaf in range(1000, 1200)
    ]
    edges += [tuple(rng.sample(range(-300, -1), 2)) for _ in range(150)] * 2
    expected = plain.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        frame("one long, other long", [*edges, (None, 5), (7000, 7000)]), task_edges
    )
    assert_rows(components_df, expected.items())


def test_connected_components_on_empty_graph(frame):
    assert connected_components(frame("one long, other long")).count() == 0
