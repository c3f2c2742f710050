"""Plan reports for planners: labeled detail rows for every pair, and aggregated totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.functions.numbers import stable_sum, round_to_two_decimals
from karvan.operators.names import with_distributor_labels, with_product_labels
from karvan.operators.reshape import union_by_name, with_expressions
from karvan.plans.grid import fill_grid, get_pair_rows
from karvan.plans.rules import PRODUCT_WINDOW
from karvan.plans.scoring import overall_status, score_products
from karvan.schemas import PAIR_KEYS

SHIPMENT_COLUMNS = ["distributor", "product", "quantity"]
INPUT_COLUMNS = [
    "distributor_inventory",
    "sales_ma_3",
    "sales_ma_6",
    "sales_mtd",
    "coverage_demand",
    "delivery_ma_6",
    "has_delivery_last_6m",
    "target_units",
    "factory_supply",
]


def with_product_quantity(plan: DataFrame) -> DataFrame:
    """Add the product's total shipment to each of its rows."""
    return with_expressions(
        plan, product_quantity=f"sum(quantity) over {PRODUCT_WINDOW}"
    )


def plan_detail(
    plan: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Return every pair of a stored plan with its labels and inputs, rounded to two decimals.

    ``plan`` must include the column added by ``with_product_quantity``.
    """
    value_columns = ["quantity", "product_quantity", *INPUT_COLUMNS]
    renamed = plan.withColumnsRenamed(
        {"inventory": "distributor_inventory", "demand": "coverage_demand"}
    )
    rounded = renamed.select(
        "scenario",
        *PAIR_KEYS,
        *(
            name if name == "has_delivery_last_6m" else round_to_two_decimals(name)
            for name in value_columns
        ),
    )
    # Join product names while the plan is still sparse.
    product_columns = [
        "scenario",
        "product",
        "product_en",
        "product_quantity",
        "target_units",
        "factory_supply",
    ]
    all_pairs = get_pair_rows(
        fill_grid(with_product_labels(rounded, products), product_columns)
    )
    labeled = with_distributor_labels(all_pairs, distributors)
    return labeled.select(
        "scenario", *PAIR_KEYS, "distributor", "product", "product_en", *value_columns
    )


def plan_totals(
    plan: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Aggregate a stored single-scenario plan per product, per distributor and overall.

    Rows are grouped by ID, so entities with the same name are not merged.
    """
    scores = score_products(plan)
    distributor_totals = (
        get_pair_rows(plan).groupBy("distributor_id").agg(stable_sum("quantity"))
    )
    result_columns = ["total_quantity", "objective", "status"]
    grand_total = scores.agg(
        stable_sum("total_quantity"), stable_sum("objective"), overall_status()
    )
    totals = union_by_name(
        with_product_labels(scores, products).selectExpr(
            "'product' as grain",
            "product_id as entity_id",
            "product_en as label",
            *result_columns,
        ),
        with_distributor_labels(distributor_totals, distributors).selectExpr(
            "'distributor' as grain",
            "distributor_id as entity_id",
            "distributor as label",
            "quantity as total_quantity",
        ),
        grand_total.selectExpr("'all' as grain", *result_columns),
    )
    counts = plan.agg(
        F.count_distinct("product_id").alias("num_products"),
        F.count_distinct("distributor_id").alias("num_distributors"),
    )
    return totals.withColumns(
        {name: F.lit(n).cast("bigint") for name, n in counts.first().asDict().items()}
    )
