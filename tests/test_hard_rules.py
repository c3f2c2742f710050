"""Tests for commitments, total caps and other added rules under every method, checked against a Python reference."""

import itertools
import math
from dataclasses import replace

import numpy as np
import pytest

from karvan.plans import annealing
from karvan.plans.added_rules import PairRule, with_added_rules
from karvan.plans.annealing import allocate_annealed
from karvan.plans.exact import allocate_exact
from karvan.plans.methods import METHODS
from karvan.plans.proportional import allocate_proportional
from karvan.plans.rules import planning_model
from karvan.plans.scoring import as_plan, check_plan, score_products
from karvan.plans.settings import SOFT_RULES, Settings
from karvan.queries import what_if
from karvan.runtime import materialize
from tests.comparing import assert_rows, to_sorted_rows
from tests.planning_cases import (
    Pair,
    Product,
    build_grid,
    random_products,
    collect_shipments,
)

# Integer ratios and limits put every cost breakpoint on an integer, so an integer search finds the true optimum.
INTEGER_SETTINGS = Settings(
    coverage_ratio=2,
    target_coverage_ratio=1,
    delivery_lower_bound=1,
    delivery_upper_bound=2,
)
SCENARIOS = {
    "plain": INTEGER_SETTINGS,
    "no hard rules": replace(
        INTEGER_SETTINGS,
        weight_target_units=9,
        rules_off=("factory_supply", "delivery_history"),
    ),
}
RULES = [
    PairRule("shelf", "cap", "nullif((product_id + distributor_id) % 5, 4)"),
    PairRule(
        "contract",
        "commitment",
        "if((product_id + distributor_id) % 4 = 0, product_id % 3, null)",
    ),
    PairRule(
        "truck",
        "total_cap",
        "if(product_id % 7 < 4, product_id % 7 + 4 - distributor_id, null)",
    ),
    PairRule(
        "safety", "lower_limit", "3 - inventory", "if(distributor_id < 2, 2.5d, null)"
    ),
]
PRODUCTS = random_products(120, pairs=3)


def expected_hard_limits(product_id: int) -> tuple[list, list, float]:
    """Return the per-pair floors, per-pair caps and total cap that ``RULES`` impose on a product."""
    floors = [product_id % 3 if (product_id + i) % 4 == 0 else 0 for i in range(3)]
    caps = [
        math.inf if (product_id + i) % 5 == 4 else (product_id + i) % 5
        for i in range(3)
    ]
    return floors, caps, product_id % 7 + 2 if product_id % 7 < 4 else math.inf


def brute_force(product_id: int, settings: Settings) -> tuple[str, float, int]:
    def compute_cost(plan) -> float:
        safety_penalty = sum(
            2.5 * max(0, 3 - pair.inventory - qty)
            for pair, qty in zip(product.pairs[:2], plan)
        )
        return round(product.cost(plan, settings) + safety_penalty, 9)

    product, (floors, caps, total_cap) = PRODUCTS[product_id], expected_hard_limits(
        product_id
    )
    plans = itertools.product(
        *(range(floor, min(cap, 11) + 1) for floor, cap in zip(floors, caps))
    )
    candidates = [
        (compute_cost(plan), sum(plan))
        for plan in plans
        if sum(plan) <= total_cap and product.allows(plan, settings)
    ]
    if (
        not candidates
        or product.supply < 0
        and "factory_supply" not in settings.rules_off
    ):
        return "Infeasible", compute_cost([0, 0, 0]), 0
    return "Optimal", *min(candidates)


def allocate_with_redistribution(
    supply: float, shares: list[float], capacities: list[float]
) -> list[float]:
    """Allocate supply pro rata, redistributing any excess until no allocation exceeds its capacity."""
    allocations, pending = [0.0] * len(shares), {
        i for i, share in enumerate(shares) if share > 0
    }
    while pending:
        scale = (supply - sum(allocations)) / sum(shares[i] for i in pending)
        finalized = {i for i in pending if scale * shares[i] > capacities[i]} or pending
        for i in finalized:
            allocations[i] = min(scale * shares[i], capacities[i])
        pending = pending - finalized
    return allocations


@pytest.fixture(scope="module")
def standard(frame):
    return materialize(planning_model(build_grid(frame, PRODUCTS), SCENARIOS))


@pytest.fixture(scope="module")
def model(standard):
    return with_added_rules(standard, RULES)


@pytest.fixture(scope="module")
def optima() -> list[tuple]:
    cases = itertools.product(sorted(SCENARIOS), range(len(PRODUCTS)))
    return [
        (scenario, product_id, *brute_force(product_id, SCENARIOS[scenario]))
        for scenario, product_id in cases
    ]


def outcomes(plan_df):
    return score_products(plan_df).select(
        "scenario", "product_id", "status", "objective", "total_quantity"
    )


def test_exact_plan_matches_brute_force(model, optima):
    assert_rows(outcomes(allocate_exact(model)), optima)
    assert (
        20
        < sum(status == "Infeasible" for _, _, status, *_ in optima)
        < len(optima) / 2
    )


@pytest.mark.parametrize("method", METHODS)
def test_every_method_satisfies_hard_rules_or_ships_nothing(model, optima, method):
    plan_df = materialize(METHODS[method](model))
    solved_status = "Optimal" if method == "exact" else "Feasible"
    expected = [
        (scenario, product_id, status.replace("Optimal", solved_status))
        for scenario, product_id, status, *_ in optima
    ]
    assert_rows(outcomes(plan_df).select("scenario", "product_id", "status"), expected)
    assert (
        check_plan(plan_df.filter("status != 'Infeasible'"), tolerance=1e-12)
        .filter("violated")
        .count()
        == 0
    )
    assert plan_df.filter("status = 'Infeasible' and quantity != 0").count() == 0


def test_proportional_plan_redistributes_excess_over_caps(standard, model, optima):
    shares, actual = (
        collect_shipments(allocate_proportional(df)) for df in (standard, model)
    )
    for product_id in (
        product_id
        for scenario, product_id, status, *_ in optima
        if (scenario, status) == ("plain", "Optimal")
    ):
        floors, caps, total_cap = expected_hard_limits(product_id)
        capacities = [cap - floor for floor, cap in zip(floors, caps)]
        allocations = allocate_with_redistribution(
            min(PRODUCTS[product_id].supply, total_cap) - sum(floors),
            shares["plain", product_id],
            capacities,
        )
        assert actual["plain", product_id] == pytest.approx(
            [floor + qty for floor, qty in zip(floors, allocations)]
        )


def test_annealing_is_near_optimal_and_independent_of_partitioning(model, optima):
    plan_df = materialize(allocate_annealed(model))
    final_costs, initial_costs = (
        [row[3] for row in to_sorted_rows(outcomes(df))]
        for df in (plan_df, as_plan(plan_df, "start_quantity"))
    )
    optimal_costs = [optimum[3] for optimum in optima]
    assert all(
        optimal - 1e-6 <= final <= initial + 1e-6
        for optimal, final, initial in zip(
            optimal_costs, final_costs, initial_costs, strict=True
        )
    )
    assert sum(final_costs) - sum(optimal_costs) < 0.02 * (
        sum(initial_costs) - sum(optimal_costs)
    )
    subset_filter = "product_id % 10 = 3"
    assert collect_shipments(
        allocate_annealed(model.filter(subset_filter))
    ) == collect_shipments(plan_df.filter(subset_filter))


@pytest.mark.parametrize("method", METHODS)
def test_commitments_exactly_at_total_cap_are_met_and_reported(frame, method):
    rules = [
        PairRule("contract", "commitment", "0.1d * (1 + distributor_id)"),
        PairRule("truck", "total_cap", 0.3),
    ]
    products = [
        Product(9, 0, [Pair(), Pair()]),
        Product(9, 0, [Pair(served=False)]),
        Product(9, 0),
    ]
    plan_df = METHODS[method](
        with_added_rules(planning_model(build_grid(frame, products)), rules)
    )
    expected = [
        ("contract", 0, 0, 0.1, ">=", 0.1, False),
        ("contract", 0, 1, 0.2, ">=", 0.2, False),
        ("truck", 0, None, 0.3, "<=", 0.3, False),
        ("contract", 1, 0, 0.0, ">=", 0.1, True),
        ("truck", 1, None, 0.0, "<=", 0.3, False),
    ]
    assert_rows(
        check_plan(plan_df)
        .filter("rule_name in ('contract', 'truck')")
        .drop("scenario", "shortfall"),
        expected,
    )


def test_exact_method_has_lowest_objective_on_sample_data(spark, data_dir):
    rows = what_if.compare_methods_under_rules(spark, data_dir).collect()
    exact_by_product = {row.product_id: row for row in rows if row.method == "exact"}
    assert len(rows) == len(METHODS) * len(exact_by_product) > 0
    for row in rows:
        assert (
            row.status == "Infeasible"
            if row.violated
            else exact_by_product[row.product_id].status == "Optimal"
        )
        assert row.objective >= exact_by_product[row.product_id].objective - 1e-5


def test_grouped_annealing_matches_ungrouped(monkeypatch):
    rng = np.random.default_rng(0)
    sizes = np.array([3, 1, 4, 2, 5])
    column_names = (
        "start_quantity",
        "demand_gap",
        "delivery_low",
        "delivery_high",
        "target_gap",
        *SOFT_RULES.values(),
    )
    columns = {name: rng.random(15) * 9 for name in column_names} | {
        "eligible": np.arange(15) % 4 < 3
    }
    columns |= {"supply_limit": np.full(15, 60.0), "room": np.full(15, 20.0)}
    columns |= {"bends": rng.random((15, 2)) * 9, "slopes": rng.normal(size=(15, 2))}
    anneal_args = (
        columns,
        sizes,
        rng.integers(1 << 60, size=5),
        annealing.SCHEDULES["fast"],
        0,
    )
    monkeypatch.setattr(annealing, "_CHAINS_PER_SEARCH", 2)
    ungrouped = annealing._anneal(*anneal_args).tolist()
    assert (
        annealing._anneal_in_groups(*anneal_args).tolist()
        == ungrouped
        != columns["start_quantity"].tolist()
    )
