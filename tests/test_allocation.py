"""Test exact, proportional and annealed allocation against brute force and worked examples."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError, KeyViolation
from karvan.plans.annealing import SCHEDULES, AnnealingSchedule, allocate_annealed
from karvan.plans.exact import allocate_exact
from karvan.plans.exceptions import build_model_with_exceptions, check_overrides
from karvan.plans.proportional import allocate_proportional
from karvan.plans.rules import planning_model
from karvan.plans.scoring import score_products
from karvan.plans.settings import RULES, Settings
from karvan.runtime import materialize
from tests.comparing import assert_rows
from tests.planning_cases import (
    Pair,
    Product,
    build_grid,
    random_products,
    collect_shipments,
)

# With integer ratios, every cost breakpoint is an integer, so an integer search finds the true optimum.
INTEGER_SETTINGS = Settings(
    coverage_ratio=2,
    target_coverage_ratio=1,
    delivery_lower_bound=1,
    delivery_upper_bound=2,
)
ALL_RULES_PRODUCT = Product(
    100, 200, [Pair(10, 50, 5, 40), Pair(20, 30, 10, 20), Pair(0, 10, 0, served=False)]
)


def settings_with_weights(demand, target, smoothing, shipment):
    weights = {
        "demand": demand,
        "target_units": target,
        "smoothing": smoothing,
        "shipment": shipment,
    }
    return replace(
        INTEGER_SETTINGS,
        **{f"weight_{name}": weight for name, weight in weights.items()},
    )


def test_exact_plans_match_brute_force(frame):
    scenarios = {
        f"without {rule}": replace(INTEGER_SETTINGS, rules_off=(rule,))
        for rule in RULES
    } | {
        "plain": INTEGER_SETTINGS,
        "demand first": settings_with_weights(5, 1, 1, 1),
        "demand a little ahead": settings_with_weights(3, 2, 2, 1),
        "smoothing first": settings_with_weights(1, 2, 4, 2),
        "target at any cost": settings_with_weights(1, 9, 1, 1),
        "ties that binary fractions blur": settings_with_weights(0.1, 0.3, 0.2, 0.3),
        "nothing matters": settings_with_weights(0, 0, 0, 0),
        "negative band": replace(
            settings_with_weights(2, 2, 2, 1),
            delivery_lower_bound=-3,
            delivery_upper_bound=-1,
        ),
        "no hard rules": replace(
            settings_with_weights(1, 9, 1, 1),
            rules_off=("factory_supply", "delivery_history"),
        ),
    }
    products = random_products(60, pairs=3)
    plan = materialize(
        allocate_exact(planning_model(build_grid(frame, products), scenarios))
    )

    expected = []
    for (name, product_id), shipments in collect_shipments(plan).items():
        optimum = products[product_id].brute_force(scenarios[name], most=11)
        assert products[product_id].allows(shipments, scenarios[name])
        assert (
            products[product_id].cost(shipments, scenarios[name]),
            sum(shipments),
        ) == pytest.approx(optimum), (name, product_id)
        expected.append((name, product_id, *optimum))
    assert len(expected) == len(scenarios) * len(products)
    assert_rows(
        score_products(plan).select(
            "scenario", "product_id", "objective", "total_quantity"
        ),
        expected,
    )


def test_exact_plan_avoids_excess_shipments_and_isolates_infeasible_products(frame):
    products = [
        ALL_RULES_PRODUCT,
        replace(ALL_RULES_PRODUCT, supply=1000),
        replace(ALL_RULES_PRODUCT, supply=-1),
        Product(5, 10),
    ]
    plan = allocate_exact(planning_model(build_grid(frame, products)))
    assert list(collect_shipments(plan).values()) == [
        [57.5, 24, 0],
        [57.5, 24, 0],
        [0, 0, 0],
    ]
    assert_rows(
        score_products(plan).select("product_id", "status", "objective"),
        [
            (0, "Optimal", 438),
            (1, "Optimal", 438),
            (2, "Infeasible", ALL_RULES_PRODUCT.cost([0] * 3)),
            (3, "Optimal", 30),
        ],
    )


def test_scarce_supply_is_allocated_pro_rata_among_tied_pairs(frame):
    product = Product(
        30, 0, [Pair(0, 100, 0, 100), Pair(0, 100, 0, 100), Pair(0, 100, 0, 50)]
    )
    plan = allocate_exact(planning_model(build_grid(frame, [product])))
    assert collect_shipments(plan)["default", 0] == pytest.approx([12, 12, 6])


def test_disabling_history_rule_allows_new_distributors(frame):
    settings = Settings(weight_target_units=9, rules_off=("delivery_history",))
    grid = build_grid(frame, [Product(0, 0, [Pair(), Pair()]), Product(100, 20)])
    assert collect_shipments(allocate_exact(planning_model(grid, settings)))[
        "default", 1
    ] == [15, 15]


def test_proportional_plans(frame):
    cases = [
        (Product(100, 200, [Pair(10, 50, 5), Pair(20, 30, 10)]), [73.5820, 26.4180]),
        (
            Product(500, 1000, [Pair(50, 200, 40), Pair(30, 150, 30)]),
            [284.0847, 215.9153],
        ),
        (
            Product(90, 0, [Pair(5, 20), Pair(5, 10), Pair(0, 99, served=False)]),
            [60, 30, 0],
        ),
        (Product(90, 0, [Pair(5), Pair(0)]), [45, 45]),
        (Product(100, 200, [Pair(21, 7), Pair(279, 93)]), [7, 93]),
        (Product(-5, 10, [Pair(0, 10)]), [0]),
        (Product(5, 10, [Pair(0, 10, served=False)]), [0]),
    ]
    plan = allocate_proportional(
        planning_model(build_grid(frame, [product for product, _ in cases]))
    )
    assert list(collect_shipments(plan).values()) == [
        pytest.approx(expected, abs=1e-4) for _, expected in cases
    ]


def test_annealing_moves_units_between_any_two_pairs_of_a_large_product(frame):
    unserved = Pair(served=False)
    products = [
        Product(
            1000,
            2000,
            [
                Pair(usual_delivery=1),
                *[unserved] * (num_pairs - 2),
                Pair(2000, usual_delivery=1000),
            ],
        )
        for num_pairs in (1023, 1024, 5000)
    ]
    plan = materialize(allocate_annealed(planning_model(build_grid(frame, products))))
    annealed = collect_shipments(plan)
    initial = collect_shipments(plan, "start_quantity")
    for product_id, product in enumerate(products):
        assert product.allows(annealed["default", product_id])
        assert (
            product.cost(annealed["default", product_id])
            <= (1000 + product.cost(initial["default", product_id])) / 2
        )


def test_annealing_satisfies_hard_constraints_and_closes_most_of_optimality_gap(frame):
    products = [
        *random_products(40, pairs=9, unit=100),
        replace(ALL_RULES_PRODUCT, supply=10**6),
        Product(9, 9, [Pair()]),
    ]
    model = planning_model(materialize(build_grid(frame, products)))
    plan = materialize(allocate_annealed(model))
    gaps = []
    plans = (
        collect_shipments(allocate_exact(model)),
        collect_shipments(plan),
        collect_shipments(plan, "start_quantity"),
    )
    for product_id, product in enumerate(products):
        optimal_cost, annealed_cost, initial_cost = (
            product.cost(shipments["default", product_id]) for shipments in plans
        )
        assert product.allows(plans[1]["default", product_id])
        assert optimal_cost - 1e-6 <= annealed_cost <= initial_cost + 1e-6
        gaps.append((annealed_cost - optimal_cost, initial_cost - optimal_cost))
    final_gap, initial_gap = map(sum, zip(*gaps))
    assert final_gap < initial_gap / 2


def test_annealing_is_deterministic_per_seed_and_product(frame):
    model = planning_model(
        materialize(build_grid(frame, random_products(12, pairs=5, unit=100)))
    )

    def run_annealing(df, seed):
        return collect_shipments(allocate_annealed(df, SCHEDULES["fast"], seed))

    plan = run_annealing(model, seed=1)
    reordered_subset = model.filter("product_id > 6").orderBy(F.desc("distributor_id"))
    assert run_annealing(reordered_subset, seed=1) == {
        key: shipments for key, shipments in plan.items() if key[1] > 6
    }
    assert run_annealing(model, seed=2) != plan


def test_schedules_stop_at_min_temperature_or_max_steps():
    assert [schedule.steps for schedule in SCHEDULES.values()] == [848, 2297, 10_000]
    with pytest.raises(ConfigurationError):
        AnnealingSchedule(cooling_rate=1)


def test_planning_exceptions_apply_only_to_matching_products(frame):
    products = random_products(30, pairs=3, seed=11)
    overrides_by_product = {
        product_id: {
            "weight_target_units": 9.0,
            "coverage_ratio": 1.0,
            "rules_off": [RULES[product_id % 6]],
        }
        for product_id in range(18)
    }
    # The last distributor has input rows only for the first product and is whitelisted for some of the others.
    grid = materialize(
        build_grid(
            frame, [products[0], *(replace(p, pairs=p.pairs[:2]) for p in products[1:])]
        )
    )
    whitelisted_ids = range(1, 30, 4)
    for product_id, product in enumerate(products[1:], 1):
        product.pairs[2] = Pair(served=product_id in whitelisted_ids)
    overrides = frame(
        "product_id bigint, weight_target_units double, coverage_ratio double, rules_off array<string>",
        [
            {"product_id": product_id} | overrides_by_product.get(product_id, {})
            for product_id in [*range(20), 999]
        ],
    )
    whitelist = frame(
        "product_id bigint, distributor_id bigint",
        [*((product_id, 2) for product_id in whitelisted_ids), (1, 2), (999, 2)],
    )

    plan = allocate_exact(
        build_model_with_exceptions(grid, INTEGER_SETTINGS, overrides, whitelist)
    )
    assert_rows(
        score_products(plan).select("product_id", "objective", "total_quantity"),
        [
            (
                product_id,
                *p.brute_force(
                    replace(
                        INTEGER_SETTINGS, **overrides_by_product.get(product_id, {})
                    ),
                    most=11,
                ),
            )
            for product_id, p in enumerate(products)
        ],
    )


@pytest.mark.parametrize(
    ("schema", "rows", "error"),
    [
        ("weight_demand double", [(0, -1.0)], ConfigurationError),
        ("delivery_lower_bound double", [(0, 1.3)], ConfigurationError),
        ("coverage_ratio double", [(0, float("nan"))], ConfigurationError),
        ("rules_off array<string>", [(0, ["gravity"])], ConfigurationError),
        ("colour string", [(0, "red")], ConfigurationError),
        ("weight_demand double", [(0, 1.0), (0, 2.0)], KeyViolation),
    ],
)
def test_rejects_invalid_overrides(frame, schema, rows, error):
    with pytest.raises(error):
        build_model_with_exceptions(
            build_grid(frame, [ALL_RULES_PRODUCT]),
            overrides=frame(f"product_id bigint, {schema}", rows),
        )


def test_overrides_are_normalized_or_flagged_as_invalid(frame):
    cases = [
        ({"rules_off": [" shipment\t", None, "", "shipment"]}, ["shipment"], None),
        ({"rules_off": ["Shipment"]}, ["Shipment"], "unknown_rule"),
        ({"sales_window": 4}, None, "sales_window"),
        ({"delivery_lower_bound": 1.3}, None, "crossed_bounds"),
        ({"weight_demand": -1.0, "rules_off": []}, [], "negative_weight"),
        ({"coverage_ratio": float("nan")}, None, "not_finite"),
        ({}, None, None),
    ]
    overrides = frame(
        "planning_exceptions",
        [case[0] | {"product_id": product_id} for product_id, case in enumerate(cases)],
    )
    result = check_overrides(overrides).select("product_id", "rules_off", "fault")
    assert_rows(
        result, [(product_id, *case[1:]) for product_id, case in enumerate(cases)]
    )
