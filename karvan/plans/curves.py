"""Coverage and cost as functions of shipment quantity, used in the charts that explain a plan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.operators.reshape import with_expressions
from karvan.plans.added_rules import ADDED_RULES, added_cost_sql
from karvan.plans.grid import repartition_by_product
from karvan.plans.scoring import pair_cost_sql
from karvan.schemas import PAIR_KEYS

NUM_POINTS = 500
# Penalty per unit above the supply, so that charts show this hard limit as a steep cost increase.
OVERSUPPLY_PENALTY = 1000

_MIN_AXIS_LENGTH = 100


def pair_cost_curve(plan: DataFrame, num_points: int = NUM_POINTS) -> DataFrame:
    """Compute each eligible pair's coverage and cost at ``num_points`` evenly spaced shipment quantities."""
    reference_qtys = "coverage_ratio * demand, delivery_high, quantity"
    pairs = with_expressions(
        plan.filter("eligible"),
        axis=f"greatest(factory_supply, 1.5 * greatest({reference_qtys}))",
    )
    cost_sql = (
        f"{pair_cost_sql()} + {added_cost_sql('quantity')}"
        if ADDED_RULES in plan.columns
        else pair_cost_sql()
    )
    return _explode_quantities(pairs, num_points).selectExpr(
        "scenario",
        *PAIR_KEYS,
        "point_no",
        "quantity",
        "quantity + inventory as coverage",
        f"{cost_sql} as cost",
    )


def product_cost_curve(plan: DataFrame, num_points: int = NUM_POINTS) -> DataFrame:
    """Compute each product's coverage and combined shipment, supply and target cost at ``num_points`` total quantities."""
    product_cols = [
        "factory_supply",
        "total_inventory",
        "weight_shipment",
        "weight_target_units",
    ]
    products = plan.groupBy("scenario", "product_id", *product_cols).agg(
        F.expr("max(target_coverage_ratio * remaining_target) as target_coverage"),
        F.expr("max(coverage_ratio) * sum(demand) as demand_coverage"),
        F.expr("sum(quantity) as planned"),
    )
    products = with_expressions(
        products, axis="greatest(factory_supply, 1.2 * target_coverage, 1.5 * planned)"
    )
    cost_sql = (
        f"weight_shipment * quantity + {OVERSUPPLY_PENALTY} * greatest(quantity - factory_supply, 0)"
        " + weight_target_units * greatest(target_coverage - (quantity + total_inventory), 0)"
    )
    return _explode_quantities(products, num_points).selectExpr(
        "scenario",
        "product_id",
        "point_no",
        "quantity",
        "quantity + total_inventory as coverage",
        "target_coverage",
        "demand_coverage",
        f"{cost_sql} as cost",
    )


def _explode_quantities(df: DataFrame, num_points: int) -> DataFrame:
    """Repartition by product, then explode each row into evenly spaced quantities from 0 to its ``axis``."""
    if num_points < 2:
        raise ConfigurationError("A curve needs at least two points")
    exploded = with_expressions(
        repartition_by_product(df), point_no=f"explode(sequence(0, {num_points - 1}))"
    )
    return with_expressions(
        exploded,
        quantity=f"greatest(axis, {_MIN_AXIS_LENGTH}) * point_no / {num_points - 1}",
    )
