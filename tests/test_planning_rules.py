"""Tests for planning settings, the planning grid, thresholds, constraint checks and plan comparison."""

import pytest

from karvan.errors import ConfigurationError
from karvan.plans import grid, scoring
from karvan.plans.rules import planning_model
from karvan.plans.settings import PRESETS, Settings, parse_scenarios, resolve_settings
from karvan.runtime import materialize
from karvan.schemas import PAIR_KEYS
from tests.comparing import assert_rows, to_sorted_rows
from tests.planning_cases import Pair, Product, build_grid

TWO_DISTRIBUTORS = Product(
    100, 200, [Pair(10, 50, 5, 40), Pair(20, 30, 10, served=False)]
)
SHIPMENTS_SCHEMA = "product_id bigint, distributor_id bigint, quantity double"


def test_overrides_take_precedence_over_preset():
    settings = resolve_settings("high_coverage", {"coverage_ratio": 1.25})
    assert (
        settings.coverage_ratio,
        settings.target_coverage_ratio,
        settings.sales_window,
    ) == (1.25, 2, 6)


@pytest.mark.parametrize(
    "overrides",
    [
        {"sales_window": 4},
        {"delivery_lower_bound": 1.3},
        {"weight_shipment": -0.1},
        {"coverage_ratio": "high"},
        {"coverage_ratio": float("inf")},
        {"rules_off": ["gravity"]},
        {"rules_off": "shipment"},
        {"colour": 1},
    ],
)
def test_rejects_invalid_settings(overrides):
    with pytest.raises(ConfigurationError):
        resolve_settings("default", overrides)


@pytest.mark.parametrize(
    "text",
    [
        '{"a": {}, "b": {"overrides": {"weight_demand": 2e0, "weight_target_units": 1}}, "c": {"preset": "x"}}',
        "a:\nb:\n  preset: focus_demand\nc:\n  preset: x\n",
    ],
)
def test_parse_scenarios_returns_valid_scenarios_and_rejection_reasons(text):
    scenarios = parse_scenarios(text)
    assert scenarios.valid == {"a": Settings(), "b": PRESETS["focus_demand"]}
    assert "Unknown preset" in scenarios.rejected["c"]


def test_thresholds(frame):
    no_demand_product = Product(
        0, 500, [Pair(average=20, sold=600, usual_delivery=100)]
    )
    model_df = grid.get_pair_rows(
        planning_model(build_grid(frame, [TWO_DISTRIBUTORS, no_demand_product]))
    )
    columns = [
        "eligible",
        "demand",
        "remaining_target",
        "demand_gap",
        "target_gap",
        "delivery_low",
        "delivery_high",
    ]
    assert_rows(
        model_df.select(*PAIR_KEYS, *columns),
        [
            (0, 0, True, 45, 185, 57.5, 247.5, 36, 48),
            (0, 1, False, 20, 185, 10, 247.5, 0, 0),
            (1, 0, True, 0, 0, 0, 0, 0, 120),
        ],
    )


def test_fill_grid_gives_same_result_above_and_below_distributor_threshold(
    frame, monkeypatch
):
    sparse_df = materialize(
        build_grid(
            frame,
            [Product(1, 2, [Pair(3)] * 9), Product(4, 5, [Pair(6)]), Product(7, 8)],
        )
    )
    dense_df = grid.get_pair_rows(grid.fill_grid(sparse_df))
    assert_rows(
        dense_df.groupBy(
            "product_id", "observed", "inventory", "factory_supply"
        ).count(),
        [
            (0, True, 3, 1, 9),
            (1, True, 6, 4, 1),
            (1, False, 0, 4, 8),
            (2, False, 0, 7, 9),
        ],
    )
    monkeypatch.setattr(grid, "MAX_LISTED_DISTRIBUTORS", 4)
    assert_rows(grid.get_pair_rows(grid.fill_grid(sparse_df)), to_sorted_rows(dense_df))


@pytest.mark.parametrize("max_listed", [grid.MAX_LISTED_DISTRIBUTORS, 1])
def test_with_pair_values_includes_unobserved_pairs_and_drops_unplanned_pairs(
    frame, monkeypatch, max_listed
):
    monkeypatch.setattr(grid, "MAX_LISTED_DISTRIBUTORS", max_listed)
    sparse_df = materialize(build_grid(frame, [TWO_DISTRIBUTORS, Product(7, 8)]))
    values_df = frame(
        SHIPMENTS_SCHEMA, [(0, 0, 1.0), (1, 1, 2.0), (1, 99, 3.0), (99, 0, 4.0)]
    )
    assert_rows(
        grid.get_pair_rows(grid.with_pair_values(sparse_df, values_df)).select(
            *PAIR_KEYS, "observed", "factory_supply", "quantity"
        ),
        [(0, 0, True, 100, 1), (0, 1, True, 100, 0), (1, 1, False, 7, 2)],
    )


def run_plan_check(frame, settings):
    shipments_df = frame(SHIPMENTS_SCHEMA, [(0, 0, -2.0), (0, 1, 110.0)])
    grid_df = grid.with_pair_values(
        materialize(build_grid(frame, [TWO_DISTRIBUTORS])), shipments_df
    )
    return scoring.check_plan(
        scoring.as_plan(planning_model(grid_df, settings), "quantity")
    )


def test_only_hard_constraints_can_be_violated(frame):
    unmet_df = run_plan_check(frame, Settings()).filter("shortfall > 0")
    assert_rows(
        unmet_df.select(
            "rule_name", "distributor_id", "lhs", "rhs", "shortfall", "violated"
        ),
        [
            ("factory_supply", None, 108, 100, 8, True),
            ("non_negative", 0, -2, 0, 2, True),
            ("delivery_history", 1, 110, 0, 110, True),
            ("target_units", None, 138, 277.5, 139.5, False),
            ("demand_coverage", 0, 8, 67.5, 59.5, False),
            ("delivery_low", 0, -2, 36, 38, False),
            ("delivery_high", 1, 110, 0, 110, False),
        ],
    )


def test_disabled_rules_produce_no_constraints(frame):
    summary_df = scoring.rule_summary(
        run_plan_check(
            frame, Settings(rules_off=("delivery_history", "delivery_smoothing"))
        )
    )
    assert_rows(
        summary_df.select("rule_name", "constraints", "unmet", "violated"),
        [
            ("factory_supply", 1, 1, 1),
            ("non_negative", 2, 1, 1),
            ("demand_coverage", 2, 1, 0),
            ("target_units", 1, 1, 0),
        ],
    )


def test_plan_distance_treats_missing_pairs_as_zero(frame):
    plans = frame(SHIPMENTS_SCHEMA, [(1, 1, 5.0), (1, 2, 1.0)]), frame(
        SHIPMENTS_SCHEMA, [(1, 2, 4.0), (2, 1, 2.0)]
    )
    assert_rows(
        scoring.plan_distance(scoring.join_plans(*plans)),
        [("product", 1, 6, 4, 8), ("product", 2, 0, 2, 2), ("all", None, 6, 6, 10)],
    )
