"""Score, validate and compare plans. A plan is a model with a ``quantity`` and a ``status`` on each row."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.functions.numbers import stable_sum
from karvan.operators.reshape import union_by_name, with_expressions, with_grand_total
from karvan.plans.added_rules import (
    ADDED_RULES,
    COMMITMENT,
    HARD_KINDS,
    LOWER_LIMIT,
    TOTAL_CAP,
    UNIT_COST,
    added_cost_sql,
)
from karvan.plans.rules import PRODUCT_WINDOW
from karvan.plans.settings import RULES
from karvan.runtime import create_report_df
from karvan.schemas import PAIR_KEYS

MEASURES = [
    "objective",
    "total_quantity",
    "target_slack",
    "demand_slack",
    "low_slack",
    "high_slack",
]
TOLERANCE = 1e-6

_PAIR_SLACKS = {
    "demand_slack": "greatest(demand_gap - {x}, 0)",
    "low_slack": "greatest(delivery_low - {x}, 0)",
    "high_slack": "greatest({x} - delivery_high, 0)",
}
_TARGET_SLACK = "greatest(max(target_gap) - sum({x}), 0)"

# Each constraint is a tuple of (name, condition, lhs, sense, rhs, is_hard).
_PAIR_CONSTRAINTS = (
    ("non_negative", "true", "quantity", ">=", "0", True),
    ("delivery_history", "not eligible", "quantity", "<=", "0", True),
    (
        "demand_coverage",
        "{demand_coverage}",
        "quantity + inventory",
        ">=",
        "coverage_ratio * demand",
        False,
    ),
    ("delivery_low", "{delivery_smoothing}", "quantity", ">=", "delivery_low", False),
    ("delivery_high", "{delivery_smoothing}", "quantity", "<=", "delivery_high", False),
)
_PRODUCT_CONSTRAINTS = (
    ("factory_supply", "{factory_supply}", "total", "<=", "factory_supply", True),
    (
        "target_units",
        "{target_units}",
        "total + total_inventory",
        ">=",
        "target_gap + total_inventory",
        False,
    ),
)
_ADDED_CONSTRAINT = f"""struct(
    if(rule.kind = '{TOTAL_CAP}', place = 1, rule.kind != '{UNIT_COST}') as applies,
    rule.name as rule_name,
    if(rule.kind = '{TOTAL_CAP}', null, distributor_id) as distributor_id,
    if(rule.kind = '{TOTAL_CAP}', total, quantity) as lhs,
    if(rule.kind in ('{LOWER_LIMIT}', '{COMMITMENT}'), '>=', '<=') as sense,
    rule.limit as rhs,
    rule.kind in {HARD_KINDS} as hard)"""


def as_plan(model: DataFrame, quantity_column: str) -> DataFrame:
    """Build a plan from an existing shipment column. It may violate hard rules; validate it with ``check_plan``."""
    return with_expressions(
        model, quantity=f"double({quantity_column})", status="'Unchecked'"
    )


def pair_cost_sql(quantity_sql: str = "quantity") -> str:
    """Return SQL for a pair's cost at the given shipment quantity."""
    demand_slack, low_slack, high_slack = (
        slack.format(x=quantity_sql) for slack in _PAIR_SLACKS.values()
    )
    return f"weight_shipment * {quantity_sql} + weight_demand * {demand_slack} + weight_smoothing * ({low_slack} + {high_slack})"


def objective_agg(quantity_column: str) -> Column:
    """Return an aggregate expression for a product's cost, given the shipments in ``quantity_column``."""
    target_slack = _TARGET_SLACK.format(x=quantity_column)
    return F.expr(
        f"sum({pair_cost_sql(quantity_column)}) + max(weight_target_units) * {target_slack}"
    )


def score_products(plan: DataFrame, *more: Column) -> DataFrame:
    """Compute total quantity, unweighted slacks, ``objective`` and any ``more`` aggregates per scenario and product."""
    objective = objective_agg("quantity")
    if ADDED_RULES in plan.columns:
        objective += F.sum(F.expr(added_cost_sql("quantity")))
    return plan.groupBy("scenario", "product_id", "status", "factory_supply").agg(
        objective.alias("objective"),
        F.sum("quantity").alias("total_quantity"),
        F.expr(_TARGET_SLACK.format(x="quantity")).alias("target_slack"),
        *(
            F.expr(f"sum({slack.format(x='quantity')}) as {name}")
            for name, slack in _PAIR_SLACKS.items()
        ),
        F.count_if("eligible").alias("eligible_distributors"),
        *more,
    )


def overall_status(default_status: str = "Optimal") -> Column:
    """Aggregate the products' statuses: one infeasible product makes the whole plan infeasible."""
    worst_status = F.expr(
        "if(bool_or(status = 'Infeasible'), 'Infeasible', min(status))"
    )
    return F.coalesce(worst_status, F.lit(default_status)).alias("status")


def score_scenarios(
    scores: DataFrame,
    scenarios: Iterable[str],
    default_status: str = "Optimal",
    measures: Iterable[str] = MEASURES,
) -> DataFrame:
    """Sum the ``measures`` of ``score_products`` per scenario.

    Each of ``scenarios`` gets a row; one with no planned products gets zeros and ``default_status``.
    """
    expected_scenarios = create_report_df(
        scores.sparkSession,
        [{"scenario": name} for name in scenarios],
        "scenario string",
    )
    return (
        union_by_name(scores, expected_scenarios)
        .groupBy("scenario")
        .agg(overall_status(default_status), *map(stable_sum, measures))
    )


def check_plan(plan: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Return one row per applicable constraint, with its ``lhs``, ``rhs`` and ``shortfall``.

    Only a hard constraint can be ``violated``; the plan is feasible if none is. Product-level constraints have a
    null distributor. Filter on a pair or product to see which constraints determine its shipment.
    """
    enabled_conditions = {
        rule: f"not array_contains(rules_off, '{rule}')" for rule in RULES
    }

    def build_constraint_sql(scope: str, distributor: str, constraint: tuple) -> str:
        name, condition, lhs, sense, rhs, is_hard = constraint
        return (
            f"struct({scope} and {condition.format(**enabled_conditions)} as applies, '{name}' as rule_name,"
            f" bigint({distributor}) as distributor_id, double({lhs}) as lhs, '{sense}' as sense,"
            f" double({rhs}) as rhs, {is_hard} as hard)"
        )

    constraints = [
        *(
            build_constraint_sql(
                "distributor_id is not null", "distributor_id", constraint
            )
            for constraint in _PAIR_CONSTRAINTS
        ),
        *(
            build_constraint_sql("place = 1", "null", constraint)
            for constraint in _PRODUCT_CONSTRAINTS
        ),
    ]
    totals = with_expressions(
        plan,
        total=f"sum(quantity) over {PRODUCT_WINDOW}",
        place="row_number() over (partition by product_id, scenario order by distributor_id)",
    )
    constraints_sql = f"array({', '.join(constraints)})"
    if ADDED_RULES in plan.columns:
        constraints_sql += f" || transform({ADDED_RULES}, rule -> {_ADDED_CONSTRAINT})"
    exploded = totals.selectExpr("scenario", "product_id", f"inline({constraints_sql})")
    shortfall_sql = "greatest(if(sense = '<=', lhs - rhs, rhs - lhs), 0)"
    return exploded.filter("applies").selectExpr(
        "scenario",
        "rule_name",
        *PAIR_KEYS,
        "lhs",
        "sense",
        "rhs",
        f"{shortfall_sql} as shortfall",
        f"hard and {shortfall_sql} > {float(tolerance)!r}d as violated",
    )


def rule_summary(
    constraints: DataFrame, tolerance: float = TOLERANCE, idle_pairs: int = 0
) -> DataFrame:
    """Summarize ``check_plan`` output per rule, counting total, binding, unmet and violated constraints.

    ``idle_pairs`` is the number of pairs omitted from a default plan. Their inputs and shipments are zero, so all
    their constraints count as binding.
    """
    binding_record = {
        "scenario": "default",
        "lhs": 0.0,
        "rhs": 0.0,
        "shortfall": 0.0,
        "pairs": idle_pairs,
    }
    idle_records = [
        binding_record | {"rule_name": name}
        for name, *_ in _PAIR_CONSTRAINTS
        if idle_pairs
    ]
    schema = "scenario string, rule_name string, lhs double, rhs double, shortfall double, pairs bigint"
    all_constraints = union_by_name(
        constraints.withColumn("pairs", F.lit(1)),
        create_report_df(constraints.sparkSession, idle_records, schema),
    )
    is_binding = F.abs(F.col("lhs") - F.col("rhs")) <= tolerance
    return all_constraints.groupBy("scenario", "rule_name").agg(
        F.sum("pairs").alias("constraints"),
        F.sum(F.when(is_binding, F.col("pairs")).otherwise(0)).alias("binding"),
        F.count_if(F.col("shortfall") > tolerance).alias("unmet"),
        F.count_if("violated").alias("violated"),
        stable_sum("shortfall"),
    )


def join_plans(plan_a: DataFrame, plan_b: DataFrame) -> DataFrame:
    """Return each pair's ``quantity_a`` and ``quantity_b`` from two plans, using 0 where the pair is missing."""
    combined = union_by_name(
        plan_a.selectExpr(*PAIR_KEYS, "quantity as quantity_a", "0d as quantity_b"),
        plan_b.selectExpr(*PAIR_KEYS, "0d as quantity_a", "quantity as quantity_b"),
    )
    return combined.groupBy(*PAIR_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("quantity_a", "quantity_b"))
    )


def plan_distance(joined_plans: DataFrame) -> DataFrame:
    """Sum the quantities from ``join_plans`` and their absolute differences, per product and overall."""
    differences = with_expressions(
        joined_plans, distance="abs(quantity_a - quantity_b)"
    )
    aggregates = [stable_sum(name) for name in ("quantity_a", "quantity_b", "distance")]
    return with_grand_total(
        differences.groupBy("product_id").agg(*aggregates), "product", *aggregates
    )
