"""Tests for the physical plan properties that determine performance at scale."""

import re
from collections import Counter

import pytest

from karvan.operators.deliveries import RECEIVED_STATUS, resolve_delivery_keys
from karvan.operators.joins import salted_join
from karvan.plans.added_rules import PairRule, with_added_rules
from karvan.plans.annealing import allocate_annealed
from karvan.plans.exact import allocate_exact
from karvan.plans.proportional import allocate_proportional
from karvan.plans.rules import planning_model
from karvan.plans.scoring import check_plan, score_products
from karvan.plans.settings import PRESETS
from karvan.queries import audit, deliveries, loads, planning, sales, workbooks


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df, mode="simple"):
        df.explain(mode)
        plan = capsys.readouterr().out
        assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
        return plan

    return get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


# Spark loses partitioning information when rows pass through Python, so annealing needs an extra downstream shuffle.
@pytest.mark.parametrize(
    ("allocate", "shuffles_afterwards"),
    [(allocate_exact, 0), (allocate_proportional, 0), (allocate_annealed, 1)],
)
def test_allocation_adds_no_shuffles_to_grid(
    spark, tiny_dir, explain, allocate, shuffles_afterwards
):
    grid_df = planning.load_grid(spark, tiny_dir)
    allocation_df = allocate(planning_model(grid_df, PRESETS))
    assert (
        count_shuffles(explain(grid_df)) == count_shuffles(explain(allocation_df)) == 6
    )
    for result_df in (score_products(allocation_df), check_plan(allocation_df)):
        physical_plan = explain(result_df)
        assert count_shuffles(physical_plan) == 6 + shuffles_afterwards
        assert physical_plan.count("FileScan") == 8


def test_added_rule_segments_preserve_product_partitioning(spark, tiny_dir, explain):
    model_df = with_added_rules(
        planning_model(planning.load_grid(spark, tiny_dir)),
        [PairRule("shelf", "cap", 100)],
    )
    assert (
        count_shuffles(explain(model_df))
        == count_shuffles(explain(allocate_exact(model_df)))
        == 1
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, explain):
    plan = explain(planning.load_grid(spark, tiny_dir), "formatted")
    assert plan.count("EqualTo(fact_date,2025-06-05)") == 2
    assert "GreaterThanOrEqual(fact_date,2024-12-01)" in plan
    assert "EqualTo(target_year,1404)" in plan
    assert "product_batch_no" not in plan and "description" not in plan
    source_query_plan = explain(loads.read_source_query(spark, tiny_dir), "formatted")
    assert "GreaterThanOrEqual(fact_date,2025-05-29)" in source_query_plan


@pytest.mark.parametrize(
    "query",
    [
        sales.sales_snapshot_backfill,
        sales.days_of_supply,
        deliveries.delivery_snapshot_by_month,
    ],
)
def test_facts_are_partially_aggregated_before_single_shuffle(
    spark, tiny_dir, explain, query
):
    plan = explain(query(spark, tiny_dir))
    assert count_shuffles(plan) == 1
    assert re.search(r"\bExchange [^\n]*\n[^\n]*HashAggregate[^\n]*partial_sum", plan)


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir, explain):
    assert re.search(
        r"WindowGroupLimit[^\n]*Partial",
        explain(audit.latest_staged_rows(spark, tiny_dir)),
    )
    assert "TakeOrderedAndProject" in explain(audit.latest_source_rows(spark, tiny_dir))


def test_sheets_are_parsed_once_and_only_when_cells_are_needed(
    spark, tiny_dir, explain
):
    for query in (
        workbooks.read_workbook_tables,
        workbooks.rejected_sheet_cells,
        workbooks.workbook_header_check,
    ):
        assert explain(query(spark, tiny_dir)).count("from_xml(") == 1
    assert "from_xml(" not in explain(workbooks.match_workbook_tables(spark, tiny_dir))


def assert_no_skew(df, expected_count):
    """Assert that a join of 30,000 input rows returns ``expected_count`` rows with no oversized partition."""
    partition_sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == expected_count
    assert max(partition_sizes.values()) < 1.7 * 30_000 / 16


def test_resolve_delivery_keys_avoids_hot_product_skew_without_broadcast(
    shuffling_spark,
):
    staged_df = shuffling_spark.range(30_000).selectExpr(
        "string(if(id % 3 = 0, 0, id % 1000)) as product_name",
        "string(id % 40) as distributor_name",
        "140403 as delivery_month",
        "id % 97 + 1 as delivered_quantity",
        f"'{RECEIVED_STATUS}' as receipt_status",
    )
    dim_df = shuffling_spark.range(1000).selectExpr(
        "id as product_id", "id as distributor_id", "string(id) as title"
    )
    assert_no_skew(resolve_delivery_keys(staged_df, dim_df, dim_df), 30_000)


@pytest.mark.parametrize(
    ("how", "count"), [("left_anti", 19_999), ("left_semi", 10_001), ("left", 30_000)]
)
def test_salted_join_avoids_skew_on_hot_batch_ids(shuffling_spark, how, count):
    skewed_df = shuffling_spark.range(30_000).selectExpr(
        "if(id % 3 = 2, id, id % 3) as batch_id", "id"
    )
    assert_no_skew(
        salted_join(
            skewed_df, shuffling_spark.range(1, 3).toDF("batch_id"), "batch_id", how
        ),
        count,
    )
