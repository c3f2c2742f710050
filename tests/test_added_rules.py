"""Compare plans that use user-defined rules with brute force and with the baseline plan."""

import itertools
import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.jobs.comparisons import compare_added_rules
from karvan.plans.added_rules import PairRule, parse_rules, with_added_rules
from karvan.plans.annealing import allocate_annealed
from karvan.plans.curves import pair_cost_curve
from karvan.plans.exact import allocate_exact
from karvan.plans.rules import planning_model
from karvan.plans.scoring import check_plan, score_products
from karvan.plans.settings import PRESETS, Settings
from karvan.runtime import materialize
from tests.comparing import assert_rows, to_sorted_rows
from tests.planning_cases import (
    Pair,
    Product,
    build_grid,
    random_products,
    collect_shipments,
)

# With integer ratios and limits, every cost breakpoint is an integer, so an integer search finds the true optimum.
INTEGER_SETTINGS = Settings(
    coverage_ratio=2,
    target_coverage_ratio=1,
    delivery_lower_bound=1,
    delivery_upper_bound=2,
)
RULES = [
    PairRule("shelf", "cap", "nullif((product_id + distributor_id) % 5, 4)"),
    PairRule("truck", "cap", "if(distributor_id = 1, 2, null)"),
    PairRule(
        "freight", "unit_cost", weight="0.1d * ((3 * product_id + distributor_id) % 11)"
    ),
    PairRule("safety", "lower_limit", "3 - inventory", "0.3d * distributor_id + 0.7d"),
    PairRule("crowding", "upper_limit", "product_id % 4 - 1", 0.2),
]


def brute_force(
    product_id: int, product: Product, settings: Settings
) -> tuple[float, int]:
    def compute_cost(plan) -> float:
        added_costs = (
            0.1 * ((3 * product_id + n) % 11) * x
            + (0.3 * n + 0.7) * max(0, 3 - pair.inventory - x)
            + 0.2 * max(0, x - limit)
            for n, (pair, x) in enumerate(zip(product.pairs, plan))
        )
        return round(product.cost(plan, settings) + sum(added_costs), 9)

    limit = product_id % 4 - 1
    caps = [11 if (product_id + n) % 5 == 4 else (product_id + n) % 5 for n in range(3)]
    plans = itertools.product(
        range(caps[0] + 1), range(min(caps[1], 2) + 1), range(caps[2] + 1)
    )
    return min(
        (compute_cost(plan), sum(plan))
        for plan in plans
        if product.allows(plan, settings)
    )


def test_plans_with_added_rules_match_brute_force(frame):
    scenarios = {
        "plain": INTEGER_SETTINGS,
        "demand first": replace(INTEGER_SETTINGS, weight_demand=5),
        "ties that binary fractions blur": replace(
            INTEGER_SETTINGS, weight_shipment=0.1, weight_target_units=0.3
        ),
        "no hard rules": replace(
            INTEGER_SETTINGS,
            weight_target_units=9,
            rules_off=("factory_supply", "delivery_history"),
        ),
    }
    products = random_products(150, pairs=3)
    plan = materialize(
        allocate_exact(
            with_added_rules(
                planning_model(build_grid(frame, products), scenarios), RULES
            )
        )
    )
    expected = [
        (name, product_id, *brute_force(product_id, product, settings))
        for name, settings in scenarios.items()
        for product_id, product in enumerate(products)
    ]
    assert_rows(
        score_products(plan).select(
            "scenario", "product_id", "objective", "total_quantity"
        ),
        expected,
    )
    assert check_plan(plan.filter("status = 'Optimal'")).filter("violated").count() == 0


def test_zero_cost_rule_leaves_shipments_unchanged(frame):
    scenarios = PRESETS | {
        "endless": Settings(weight_target_units=9, rules_off=("factory_supply",))
    }
    model = planning_model(
        build_grid(frame, random_products(80, pairs=5, unit=100)), scenarios
    )
    columns = ["scenario", "product_id", "distributor_id", "status", "quantity"]
    plan_with_rule = allocate_exact(
        with_added_rules(
            model, [PairRule("free", "unit_cost", weight=F.col("inventory") * 0)]
        )
    )
    assert_rows(
        plan_with_rule.select(columns),
        to_sorted_rows(allocate_exact(model).select(columns)),
    )


def test_parsed_rules_are_applied_and_reported_in_plan_checks(frame):
    rules = parse_rules("""
        shelf: {kind: cap, limit: 30 - inventory}
        safety: {kind: lower_limit, limit: 20 * distributor_id, weight: 4}
    """)
    products = [
        Product(
            45, 0, [Pair(10, 60, 0, 50), Pair(0, 0, 0, 0), Pair(0, 0, 0, served=False)]
        ),
        Product(5, 10),
    ]
    plan = materialize(
        allocate_exact(
            with_added_rules(planning_model(build_grid(frame, products)), rules)
        )
    )
    assert list(collect_shipments(plan).values()) == [[20, 20, 0]]
    # Cost: 40 shipped + 60 unmet demand + 25 below the smoothing band + 20 above it + 4 * 40 safety stock shortfall.
    assert_rows(
        score_products(plan).select("product_id", "objective"), [(0, 305), (1, 30)]
    )
    rule_checks = check_plan(plan).filter(
        "rule_name = 'shelf' and distributor_id = 0 or rule_name = 'safety' and shortfall > 0"
    )
    assert_rows(
        rule_checks.select("rule_name", "lhs", "sense", "rhs"),
        [("shelf", 20, "<=", 20), ("safety", 0, ">=", 40)],
    )


def test_added_rules_apply_to_ablation_cost_curve_and_annealing(frame):
    rules = [
        PairRule("shelf", "cap", 4),
        PairRule("safety", "lower_limit", 10, weight=5),
    ]
    grid = materialize(build_grid(frame, [Product(100, 0, [Pair()])]))
    # Each unit costs 1 to ship plus 1 for exceeding the smoothing band, and saves 5 while below the safety stock.
    expected = [(None, 2 * 4 + 5 * 6, 4), ("shelf", 2 * 10, 10), ("safety", 0, 0)]
    assert_rows(
        compare_added_rules(grid, rules).select(
            "rule_off", "objective", "total_quantity"
        ),
        expected,
    )

    model = with_added_rules(planning_model(grid), rules)
    assert_rows(
        pair_cost_curve(allocate_exact(model), 2).select("quantity", "cost"),
        [(0, 50), (100, 200)],
    )
    assert list(collect_shipments(allocate_annealed(model)).values()) == [[4]]


@pytest.mark.parametrize(
    "text",
    [
        "a: {kind: cap, limit: -1}",
        "a: {kind: lower_limit, weight: -0.1}",
        "a: {kind: upper_limit, limit: .nan}",
        "a: {kind: unit_cost, limit: 3}",
        "a: {kind: floor}",
        "a: {kind: cap, most: 3}",
        "shipment: {kind: cap}",
        "[a, b]",
    ],
)
def test_rejects_invalid_rules(text):
    with pytest.raises(ConfigurationError):
        parse_rules(text)


def test_rejects_rules_invalid_for_any_pair(frame):
    model = materialize(
        planning_model(build_grid(frame, [Product(5, 5, [Pair(1), Pair(9)])]))
    )
    invalid = [
        ("cap", "5 - inventory"),
        ("upper_limit", 1, "-inventory"),
        ("lower_limit", math.inf),
        ("cap", "typo"),
    ]
    for rules in [
        *([PairRule("own", *definition)] for definition in invalid),
        RULES[:1] * 2,
    ]:
        with pytest.raises(ConfigurationError):
            with_added_rules(model, rules)


def test_partition_count_scales_with_pair_rule_count(frame, monkeypatch):
    model = planning_model(build_grid(frame, random_products(40, 3)), INTEGER_SETTINGS)
    baseline = with_added_rules(model, RULES)
    monkeypatch.setattr("karvan.plans.added_rules.PAIR_RULES_PER_TASK", 10 * len(RULES))
    repartitioned = with_added_rules(model, RULES)
    assert (
        repartitioned.rdd.getNumPartitions()
        == math.ceil(model.count() / 10)
        > baseline.rdd.getNumPartitions()
    )
    assert collect_shipments(allocate_exact(repartitioned)) == collect_shipments(
        allocate_exact(baseline)
    )
