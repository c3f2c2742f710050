"""Tests for whole-carton allocation, checked against a brute-force search."""

import itertools
from dataclasses import replace

import pytest

from karvan.cli import main
from karvan.plans.added_rules import PairRule, with_added_rules
from karvan.plans.cartons import allocate_cartons, infer_carton_sizes
from karvan.plans.rules import planning_model
from karvan.plans.scoring import check_plan, score_products
from karvan.plans.settings import Settings
from karvan.runtime import materialize
from tests.comparing import assert_rows
from tests.planning_cases import (
    Pair,
    Product,
    build_grid,
    random_products,
    collect_shipments,
)

PRODUCTS = random_products(90, pairs=2, unit=3)
HIGH_PENALTY_SETTINGS = Settings(
    weight_demand=2.3, weight_target_units=2.9, weight_shipment=0.7
)
SCENARIOS = {
    "default": Settings(),
    "eager": HIGH_PENALTY_SETTINGS,
    "endless": replace(HIGH_PENALTY_SETTINGS, rules_off=("factory_supply",)),
}
RULES = [
    PairRule(
        "contract",
        "commitment",
        "if(eligible and product_id % 3 = 0, 1.5 + distributor_id, null)",
    ),
    PairRule("shelf", "cap", "if(distributor_id = 1, 2.5 + product_id % 11, null)"),
    PairRule("safety", "lower_limit", "7.3 - inventory", 1.7),
]


def brute_force(
    product_id: int, settings: Settings, has_added_rules: bool
) -> tuple[str, float, int]:
    def compute_cost(plan) -> float:
        safety_penalty = sum(
            1.7 * max(0, 7.3 - pair.inventory - qty)
            for pair, qty in zip(product.pairs, plan)
        )
        return round(product.cost(plan, settings) + has_added_rules * safety_penalty, 9)

    def satisfies_rules(plan) -> bool:
        commitments = [
            (1.5 + i) * (pair.served and product_id % 3 == 0)
            for i, pair in enumerate(product.pairs)
        ]
        return (
            plan[0] >= commitments[0]
            and commitments[1] <= plan[1] <= 2.5 + product_id % 11
        )

    product = PRODUCTS[product_id]
    plans = (
        plan
        for plan in itertools.product(range(0, 45, product_id % 5 or 1), repeat=2)
        if product.allows(plan, settings)
    )
    candidates = [
        (compute_cost(plan), sum(plan))
        for plan in plans
        if not has_added_rules or satisfies_rules(plan)
    ]
    if not candidates or product.supply < 0 and not settings.rules_off:
        return "Infeasible", compute_cost([0, 0]), 0
    return "Optimal", *min(candidates)


@pytest.mark.parametrize("rules", [[], RULES], ids=["standard", "added"])
def test_carton_plan_matches_brute_force(frame, rules):
    model_df = with_added_rules(
        materialize(planning_model(build_grid(frame, PRODUCTS), SCENARIOS)), rules
    )
    plan_df = materialize(allocate_cartons(model_df, "product_id % 5"))
    cases = itertools.product(SCENARIOS, range(len(PRODUCTS)))
    expected = [
        (
            scenario,
            product_id,
            *brute_force(product_id, SCENARIOS[scenario], bool(rules)),
        )
        for scenario, product_id in cases
    ]
    scores_df = score_products(plan_df).select(
        "scenario", "product_id", "status", "objective", "total_quantity"
    )
    assert_rows(scores_df, expected)
    assert (
        check_plan(plan_df.filter("status != 'Infeasible'")).filter("violated").count()
        == 0
    )
    assert (
        plan_df.filter("quantity != cartons * greatest(product_id % 5, 1)").count() == 0
    )


def test_ties_are_split_pro_rata_within_one_carton_at_large_quantities(frame):
    pairs = [Pair(average=n * 10**9, usual_delivery=n * 10**9) for n in (10, 20, 30)]
    products = [Product(6 * 10**9 + 1, 0, pairs), Product(5, 5)]
    model_df = materialize(planning_model(build_grid(frame, products)))
    (quantities,) = collect_shipments(allocate_cartons(model_df)).values()
    assert sorted(qty - n * 10**9 for n, qty in enumerate(quantities, 1)) == [0, 0, 1]
    assert allocate_cartons(model_df.filter("false")).count() == 0


def test_infers_carton_size_from_most_frequent_rounding_difference(frame):
    rows = [
        ("a ", 24, 12),
        ("a", 36, 24),
        ("a", 7, 6),
        *[("a", 12, 12)] * 3,
        ("b", 9, 0),
        ("b", 8, 0),
        ("c", None, 1),
    ]
    schema = "product_name string, delivered_quantity_round_up bigint, delivered_quantity_round_down bigint"
    deliveries_df = frame(schema, [*rows, ("", 5, 0), ("c", 2**62, -(2**62))])
    products_df = frame(
        "product_id bigint, title string", enumerate(["a", "b ", "c", "", None, "a"])
    )
    assert_rows(
        infer_carton_sizes(deliveries_df, products_df), [(0, 12), (1, 8), (5, 12)]
    )


def test_cli_plans_in_whole_cartons(spark, tiny_dir, tmp_path):
    assert (
        main(
            [
                "plan",
                "--data",
                tiny_dir,
                "--date",
                "2025-06-05",
                "--output",
                str(tmp_path),
                "--cartons",
            ]
        )
        == 0
    )
    shipments = (
        spark.read.parquet(f"{tmp_path}/plan")
        .filter("quantity > 0 and carton_size > 1")
        .collect()
    )
    assert shipments and all(row.quantity % row.carton_size == 0 for row in shipments)
