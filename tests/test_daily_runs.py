"""Tests for consecutive daily runs on one warehouse and for planning from its published snapshots."""

from datetime import date

import pytest

from karvan.errors import ConfigurationError, StaleSnapshotError
from karvan.jobs import comparisons
from karvan.jobs.feeds import FEEDS
from karvan.jobs.planning import plan_day, read_published_snapshots
from karvan.queries import loads, planning, what_if
from karvan.sources.warehouse import Warehouse
from tests.comparing import assert_rows, read_json, to_sorted_rows

YESTERDAY = date(2025, 6, 4)
TODAY = date(2025, 6, 5)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    return tmp_path_factory.mktemp("days")


@pytest.fixture(scope="module")
def two_days(spark, tiny_dir, root):
    return planning.plan_consecutive_days(
        spark, tiny_dir, TODAY, 2, str(root / "warehouse"), str(root / "plans")
    )


@pytest.fixture(scope="module")
def store(root, two_days) -> str:
    return str(root / "warehouse")


@pytest.fixture(scope="module")
def todays_totals(two_days):
    return tuple(
        two_days.filter(two_days.snapshot_date == TODAY)
        .groupBy()
        .sum("objective", "total_quantity")
        .first()
    )


def test_second_day_plan_matches_fresh_warehouse(
    spark, tiny_dir, root, store, two_days
):
    common_columns = [
        "product_id",
        "status",
        "total_quantity",
        "objective",
        "factory_supply",
    ]
    fresh_plan_df = planning.refresh_and_plan(spark, tiny_dir, TODAY).select(
        common_columns
    )
    assert_rows(
        two_days.filter(two_days.snapshot_date == TODAY).select(common_columns),
        to_sorted_rows(fresh_plan_df),
    )
    assert fresh_plan_df.filter("total_quantity > 0").count() > 0
    assert sorted(path.parts[-3] for path in root.glob("plans/*/*/plan")) == [
        str(YESTERDAY),
        str(TODAY),
    ]
    batches_df = Warehouse(spark, store).ledger.states().select("batch_id", "status")
    assert_rows(batches_df, [(batch_id, "SUCCESS") for batch_id in range(1, 11)])


def test_rejects_wrong_date_or_missing_snapshots(spark, tiny_dir, store, warehouse):
    with pytest.raises(StaleSnapshotError, match=str(TODAY)):
        what_if.compare_methods(spark, tiny_dir, YESTERDAY, warehouse_dir=store)
    with pytest.raises(StaleSnapshotError, match="no day"):
        read_published_snapshots(warehouse, TODAY)


def test_default_preset_matches_daily_plan(spark, tiny_dir, store, todays_totals):
    comparison_df = what_if.compare_presets(
        spark, tiny_dir, presets=["default"], warehouse_dir=store
    )
    assert_rows(
        comparison_df.select("objective", "total_quantity"),
        [todays_totals],
        tolerance=1e-4,
    )


def test_preset_and_method_comparison_only_reads_snapshots(
    spark, store, todays_totals, tmp_path
):
    tables = [Warehouse(spark, store).table(feed.snapshot_table) for feed in FEEDS]
    versions = [table.version() for table in tables]
    comparison_df = what_if.compare_published_plans(
        spark, "nowhere", TODAY, store, str(tmp_path)
    )
    rows = {row.preset: row for row in comparison_df.collect()}
    assert (
        rows["default"].exact_objective,
        rows["default"].exact_quantity,
    ) == pytest.approx(todays_totals)
    for row in rows.values():
        assert (
            row.exact_objective
            <= row.annealed_objective
            <= (row.exact_objective + row.start_objective) / 2
        )
        assert row.exact_objective < row.proportional_objective
    plans = {
        (plan["preset"], plan["method"]): plan
        for plan in read_json(tmp_path / "comparison_json")
    }
    assert (
        len(plans),
        plans["high_coverage", "annealed"]["settings"]["coverage_ratio"],
    ) == (16, 2)
    assert versions == [table.version() for table in tables]


@pytest.mark.parametrize(
    "choice",
    [
        {"presets": ["x"]},
        {"methods": ["x"]},
        {"schedule": "x"},
        {"overrides": {"sales_window": 4}},
    ],
)
def test_comparison_rejects_invalid_options(warehouse, choice):
    with pytest.raises(ConfigurationError):
        comparisons.compare_published(warehouse, TODAY, "nowhere", **choice)


def test_publishes_deliveries_from_warehouse_staging(spark, tiny_dir, tmp_path):
    loaded_rows = to_sorted_rows(
        loads.refresh_delivery_snapshot(spark, tiny_dir, warehouse_dir=str(tmp_path))
    )
    assert_rows(
        loads.publish_staged_deliveries(spark, tiny_dir, warehouse_dir=str(tmp_path)),
        loaded_rows,
    )


def test_feeds_without_rows_for_date_are_treated_as_empty(
    frame, calendar, warehouse, tmp_path
):
    inputs = {
        name: frame(name)
        for name in ("inventory_fact", "sales_fact", "delivery_archives")
    }
    inputs |= {
        "target_fact": frame("target_fact", [(1, 1404, 3, 10)]),
        "dim_date": calendar,
    }
    plan_df = plan_day(inputs, warehouse, TODAY, str(tmp_path / "plan"))
    assert_rows(
        plan_df.select("product_id", "factory_supply", "target_gap", "quantity"),
        [(1, 0, 15, 0)],
    )
