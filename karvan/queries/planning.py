"""Queries that build and explain the daily shipment plan.

When ``warehouse_dir`` is given, queries use the snapshots published there for the day instead of the fact tables.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.functions.numbers import rounded
from karvan.jobs import planning
from karvan.operators import extracts
from karvan.operators.calendar import get_month_for_date
from karvan.operators.reshape import union_by_name
from karvan.plans import annealing, curves, exact, grid, proportional
from karvan.plans.methods import get_method
from karvan.plans.picking import lot_expiries
from karvan.plans.rules import planning_model
from karvan.plans.scoring import check_plan, score_products
from karvan.plans.settings import Settings, resolve_settings
from karvan.queries import SNAPSHOT_DATE
from karvan.runtime import materialize, new_scratch_path
from karvan.schemas import PAIR_KEYS
from karvan.sources.files import Location
from karvan.sources.inputs import ParquetFolder
from karvan.sources.warehouse import Warehouse

_OUTCOME = ("total_quantity", "target_slack", "objective")


def load_snapshots(
    spark: SparkSession, data_dir: str, day: date, warehouse_dir: str | None
) -> grid.Snapshots:
    """Load a day's snapshots from the warehouse if given, otherwise from the fact tables and staged deliveries."""
    inputs = ParquetFolder(spark, data_dir)
    if warehouse_dir is None:
        return grid.Snapshots.from_inputs(inputs, day)
    return planning.read_published_snapshots(
        Warehouse(spark, warehouse_dir),
        day,
        get_month_for_date(inputs["dim_date"], day),
    )


def load_grid(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the sparse planning grid for one day."""
    return grid.build_planning_grid(load_snapshots(spark, data_dir, day, warehouse_dir))


def plan_shipments(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    preset: str = "default",
    overrides: Mapping | None = None,
    method: str = "exact",
    include_inputs: bool = True,
    output: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the shipment plan for every pair, with names and inputs, and export it to ``shipments_csv``."""
    settings = resolve_settings(preset, overrides)
    allocate = get_method(method)
    output = output or new_scratch_path(spark, "plan")
    plan = planning.store_plan(
        allocate(_load_model(spark, data_dir, day, warehouse_dir, settings)), output
    )
    return planning.export_plan_csv(
        plan, ParquetFolder(spark, data_dir), output, include_inputs
    ).drop("scenario")


def plan_summary(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    preset: str = "default",
    method: str = "exact",
    output: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return plan totals by product, by distributor and overall, and export the totals and all shipments as JSON."""
    settings = resolve_settings(preset)
    allocate = get_method(method)
    output = output or new_scratch_path(spark, "plan")
    plan = planning.store_plan(
        allocate(_load_model(spark, data_dir, day, warehouse_dir, settings)), output
    )
    totals = planning.export_plan_json(
        plan, ParquetFolder(spark, data_dir), output, method
    )
    return totals.withColumns(
        {name: rounded(name) for name in ("total_quantity", "objective")}
    )


def refresh_and_plan(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run the daily pipeline: load all five feeds, then plan from the published snapshots.

    A feed with nothing to publish is treated as empty. Any other failure aborts the job before planning.
    """
    output = output or new_scratch_path(spark, "plan")
    plan = planning.plan_day(
        ParquetFolder(spark, data_dir), Warehouse(spark, warehouse_dir), day, output
    )
    position_cols = ["factory_supply", "eligible_distributors"]
    return score_products(plan).select(
        "product_id", "status", *map(rounded, _OUTCOME), *position_cols
    )


def plan_consecutive_days(
    spark: SparkSession,
    data_dir: str,
    last_day: date = SNAPSHOT_DATE,
    days: int = 3,
    warehouse_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load and plan consecutive days in one warehouse, and return each day's position and outcome per product.

    Each day is a separate run that shares only persisted state and produces the same plan as in a new warehouse.
    Every run's plan is retained in its own directory under its date.
    """
    warehouse_dir = warehouse_dir or new_scratch_path(spark, "warehouse")
    plans_dir = Location(spark, output or new_scratch_path(spark, "plans"))
    position_cols = ["total_inventory", "total_sales_mtd"]

    def run_day(day: date) -> DataFrame:
        run_dir = (plans_dir / str(day)).new_folder("run").uri
        plan = planning.plan_day(
            ParquetFolder(spark, data_dir),
            Warehouse(spark, warehouse_dir),
            day,
            run_dir,
        )
        return score_products(
            plan, *(F.max(name).alias(name) for name in position_cols)
        ).select(
            F.lit(day).alias("snapshot_date"),
            *("product_id", "factory_supply", *position_cols, "status"),
            *map(rounded, ("total_quantity", "objective")),
        )

    return union_by_name(
        *(run_day(last_day - timedelta(offset)) for offset in reversed(range(days)))
    )


def pick_shipment_lots(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    output: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the quantity picked from each lot at each factory for the least-cost plan.

    Lots are picked in first-expiry, first-out (FEFO) order, and nothing is picked from expired lots.
    Writes the plan to ``plan``, its orders to ``transfer_orders``, and unfilled quantities to ``uncovered_json``.
    """
    inputs = ParquetFolder(spark, data_dir)
    output = output or new_scratch_path(spark, "plan")
    if warehouse_dir is None:
        stock = extracts.factory_stock(inputs["inventory_fact"])
        deliveries = inputs["stg_deliveries"]
    else:
        stock, deliveries = planning.read_staged_lots(
            Warehouse(spark, warehouse_dir), day
        )
    plan = planning.plan_with_rules(
        load_grid(spark, data_dir, day, warehouse_dir), output
    )
    picks = planning.create_transfer_orders(
        plan, stock, lot_expiries(deliveries, inputs["dim_product"]), day, output
    )
    return picks.withColumn("picked_qty", rounded("picked_qty"))


def planning_grid(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the dense planning grid, with a row for every combination of planned product and distributor."""
    pairs = grid.get_pair_rows(
        grid.fill_grid(materialize(load_grid(spark, data_dir, day, warehouse_dir)))
    )
    return planning_model(pairs).select(
        *PAIR_KEYS,
        "observed",
        "inventory",
        "sales_ma_3",
        "sales_ma_6",
        "sales_mtd",
        "demand",
        "delivery_ma_6",
        "has_delivery_last_6m",
        "factory_supply",
        "target_units",
    )


def product_position(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each product's supply, distributor stock, month-to-date sales and remaining target."""
    return grid.product_position(load_grid(spark, data_dir, day, warehouse_dir))


def rule_thresholds(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the supply, history, coverage and smoothing thresholds for each observed pair."""
    threshold_cols = ("demand_gap", "target_gap", "delivery_low", "delivery_high")
    pairs = grid.get_pair_rows(_load_model(spark, data_dir, day, warehouse_dir))
    return pairs.select(
        *PAIR_KEYS, "eligible", "factory_supply", *map(rounded, threshold_cols)
    )


def allocate_exact(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    preset: str = "default",
    overrides: Mapping | None = None,
    output: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the least-cost plan to ``plan`` and return each product's outcome."""
    plan = exact.allocate_exact(
        _load_model(
            spark, data_dir, day, warehouse_dir, resolve_settings(preset, overrides)
        )
    )
    stored_plan = planning.store_plan(plan, output or new_scratch_path(spark, "plan"))
    return score_products(stored_plan).select(
        "product_id", "status", *map(rounded, _OUTCOME)
    )


def allocate_proportional(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Allocate each product's entire supply to eligible distributors in proportion to their target shortfall."""
    plan = proportional.allocate_proportional(
        _load_model(spark, data_dir, day, warehouse_dir)
    )
    return grid.get_pair_rows(plan).select(*PAIR_KEYS, "quantity")


def allocate_annealed(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    seed: int = 0,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return the quantities of a scaled-down proportional plan before and after seeded simulated annealing."""
    plan = annealing.allocate_annealed(
        _load_model(spark, data_dir, day, warehouse_dir), seed=seed
    )
    return grid.get_pair_rows(plan).select(*PAIR_KEYS, "start_quantity", "quantity")


def explain_shipments(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Explain the least-cost plan by evaluating the constraints for every product and observed pair."""
    constraints = check_plan(
        exact.allocate_exact(_load_model(spark, data_dir, day, warehouse_dir))
    ).drop("scenario")
    return constraints.withColumns(
        {name: rounded(name) for name in ("lhs", "rhs", "shortfall")}
    )


def pair_cost_curve(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    points: int = curves.NUM_POINTS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each eligible pair's coverage and cost for quantities from 0 to beyond its proportional allocation."""
    plan = proportional.allocate_proportional(
        _load_model(spark, data_dir, day, warehouse_dir)
    )
    curve = curves.pair_cost_curve(plan, points)
    return curve.select(
        *PAIR_KEYS,
        "point_no",
        *(rounded(name, 8) for name in ("quantity", "coverage", "cost")),
    )


def product_cost_curve(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    points: int = curves.NUM_POINTS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return each product's coverage and cost for total quantities from 0 to beyond its least-cost allocation."""
    curve = curves.product_cost_curve(
        exact.allocate_exact(_load_model(spark, data_dir, day, warehouse_dir)), points
    )
    metric_cols = ("quantity", "coverage", "target_coverage", "demand_coverage", "cost")
    return curve.select(
        "product_id", "point_no", *(rounded(name, 8) for name in metric_cols)
    )


def _load_model(
    spark: SparkSession,
    data_dir: str,
    day: date,
    warehouse_dir: str | None,
    settings: Settings = Settings(),
) -> DataFrame:
    return planning_model(load_grid(spark, data_dir, day, warehouse_dir), settings)
