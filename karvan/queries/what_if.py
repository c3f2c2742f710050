"""What-if queries that compare plans across settings, rules, methods and demand, and against the requested plan.

If ``warehouse_dir`` is set, queries read the snapshots published there for the day, the same inputs as the daily plan.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.functions.numbers import rounded, rounded_half_up
from karvan.jobs import comparisons
from karvan.jobs.feeds import DELIVERIES
from karvan.jobs.loads import refresh_day
from karvan.jobs.planning import (
    plan_with_rules,
    allocate_capacity,
    store_plan,
    with_carton_sizes,
    with_factories,
)
from karvan.operators import extracts
from karvan.operators.deliveries import requested_shipments
from karvan.operators.forecasts import trend_forecast
from karvan.operators.sales import selling_centers
from karvan.plans import grid, scoring
from karvan.plans.added_rules import (
    CAP,
    COMMITMENT,
    LOWER_LIMIT,
    TOTAL_CAP,
    UNIT_COST,
    PairRule,
)
from karvan.plans.cartons import allocate_cartons
from karvan.plans.exact import allocate_exact
from karvan.plans.exceptions import check_overrides
from karvan.plans.methods import METHODS, get_method
from karvan.plans.proportional import allocate_proportional
from karvan.plans.rules import planning_model
from karvan.plans.settings import (
    PRESETS,
    RULES,
    Settings,
    parse_scenarios,
    resolve_settings,
)
from karvan.plans.shared_caps import SharedCap, apply_shared_caps
from karvan.queries import SNAPSHOT_DATE
from karvan.queries.planning import load_grid, load_snapshots
from karvan.runtime import run_concurrently, materialize, new_scratch_path
from karvan.schemas import PAIR_KEYS
from karvan.sources.exports import write_json
from karvan.sources.files import Location
from karvan.sources.inputs import ParquetFolder
from karvan.sources.warehouse import Warehouse

# Cap stock at two months of sales, charge a unit handling cost per center, and keep half a month of safety stock.
LOGISTICS_RULES = (
    PairRule("stock_cap", CAP, "greatest(0, 2 * sales_ma_6 - inventory)"),
    PairRule("handling", UNIT_COST, weight="0.05 * centers"),
    PairRule("safety_stock", LOWER_LIMIT, "0.5 * sales_ma_3 - inventory", weight=3),
)
# Commit three days of sales to eligible distributors that are out of stock, and reserve 10% of the factory supply.
SERVICE_RULES = (
    PairRule(
        "stock_out",
        COMMITMENT,
        "if(eligible and inventory <= 0, greatest(0.1 * sales_ma_6, 0), null)",
    ),
    PairRule("factory_reserve", TOTAL_CAP, "greatest(0.9 * factory_supply, 0)"),
)
# Cap each factory at the sum of its pairs' average deliveries, and the fleet at 60% of the sum over all pairs.
TRANSPORT_CAPS = (
    SharedCap("dispatch", "sum(greatest(delivery_ma_6, 0))", per="factory_id"),
    SharedCap("fleet", "0.6 * sum(greatest(delivery_ma_6, 0))"),
)


def compare_presets(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    presets: Sequence[str] = tuple(PRESETS),
    output: str | None = None,
    method: str = "exact",
    overrides: Mapping | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare cost, volume and shortfalls across policy presets, and write the comparison and each plan."""
    scenarios = {preset: resolve_settings(preset, overrides) for preset in presets}
    allocate = get_method(method)
    inputs = ParquetFolder(spark, data_dir)
    output = output or new_scratch_path(spark, "presets")
    sparse_grid = load_grid(spark, data_dir, day, warehouse_dir)
    comparison = comparisons.export_scenarios(
        sparse_grid, scenarios, inputs, output, allocate
    )
    return comparison.withColumnRenamed("scenario", "preset")


def compare_published_plans(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
    output: str | None = None,
    **choices,
) -> DataFrame:
    """Compare cost and volume for each preset and method, using the day's published snapshots.

    If no warehouse is given, the feeds are first loaded into a new one. ``choices`` are passed to
    ``comparisons.compare_published``.
    """
    if warehouse_dir is None:
        warehouse_dir = new_scratch_path(spark, "warehouse")
        refresh_day(
            ParquetFolder(spark, data_dir), Warehouse(spark, warehouse_dir), day
        )
    output = output or new_scratch_path(spark, "comparison")
    return comparisons.compare_published(
        Warehouse(spark, warehouse_dir), day, output, **choices
    )


def plan_with_exceptions(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    output: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return per-product results with and without the planners' overrides and distributor whitelist.

    A product whose override has a ``fault`` falls back to the general policy. Invalid overrides are written to
    ``rejected_exceptions_json``.
    """
    inputs = ParquetFolder(spark, data_dir)
    output = output or new_scratch_path(spark, "plan")
    checked_overrides = materialize(check_overrides(inputs["planning_exceptions"]))
    rejected = checked_overrides.filter("fault is not null")
    valid = checked_overrides.filter("fault is null").drop("fault")
    write_json(rejected, f"{output}/rejected_exceptions_json")
    sparse_grid = materialize(load_grid(spark, data_dir, day, warehouse_dir))
    results = comparisons.plan_with_overrides(
        sparse_grid, output, valid, inputs["distributor_whitelist"].dropna()
    )
    return results.join(rejected.select("product_id", "fault"), "product_id", "left")


def plan_with_added_rules(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    rules: Sequence[PairRule] = LOGISTICS_RULES,
    output: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return per-product results with additional ``rules``, alongside a baseline using only the six standard rules.

    Rules can also reference ``centers``, each pair's center count from the invoice lines. The plans are written to
    ``plan`` and ``standard/plan``.
    """
    output = output or new_scratch_path(spark, "plan")
    sparse_grid = grid.repartition_by_product(
        materialize(_load_grid_with_centers(spark, data_dir, day, warehouse_dir))
    )
    jobs = [
        partial(plan_with_rules, sparse_grid, output, rules),
        partial(plan_with_rules, sparse_grid, f"{output}/standard"),
    ]
    scores, standard_scores = map(scoring.score_products, run_concurrently(spark, jobs))
    baseline = standard_scores.selectExpr(
        "product_id", "total_quantity standard_quantity", "objective standard_objective"
    )
    metric_cols = ["total_quantity", "target_slack", "objective", *baseline.columns[1:]]
    return scores.join(baseline, "product_id").select(
        "product_id", "status", *map(rounded_half_up, metric_cols)
    )


def compare_added_rules(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    rules: Sequence[PairRule] = LOGISTICS_RULES,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Measure each added rule's effect on cost and volume by leaving out one rule at a time."""
    return comparisons.compare_added_rules(
        _load_grid_with_centers(spark, data_dir, day, warehouse_dir), rules
    )


def compare_methods_under_rules(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    rules: Sequence[PairRule] = LOGISTICS_RULES + SERVICE_RULES,
    output: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare per-product cost and volume by method under added ``rules``, including commitments and a reserve."""
    sparse_grid = _load_grid_with_centers(spark, data_dir, day, warehouse_dir)
    return comparisons.compare_methods_under_rules(
        sparse_grid, rules, output or new_scratch_path(spark, "methods")
    )


def _load_grid_with_centers(
    spark: SparkSession, data_dir: str, day: date, warehouse_dir: str | None
) -> DataFrame:
    centers = selling_centers(ParquetFolder(spark, data_dir)["sales_fact"], day)
    return (
        load_grid(spark, data_dir, day, warehouse_dir)
        .join(centers, PAIR_KEYS, "left")
        .fillna({"centers": 0})
    )


def plan_with_shared_caps(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    caps: Sequence[SharedCap] = TRANSPORT_CAPS,
    output: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return per-product results for the minimum-cost plan under the shared capacity limits in ``caps``.

    Caps can apply per ``factory_id``, the factory with the most stock of a product. The plan is written to ``plan``.
    """
    output = output or new_scratch_path(spark, "plan")
    model = allocate_capacity(
        _build_model_with_factories(spark, data_dir, day, warehouse_dir), caps, output
    )
    scores = scoring.score_products(
        store_plan(allocate_exact(model), output),
        F.max("factory_id").alias("factory_id"),
    )
    metric_cols = map(rounded_half_up, ("total_quantity", "target_slack", "objective"))
    return scores.select("product_id", "factory_id", "status", *metric_cols)


def shared_cap_usage(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    caps: Sequence[SharedCap] = TRANSPORT_CAPS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Report each pool's capacity, requested and shipped units, and the highest marginal gain among rejected units."""
    usage = apply_shared_caps(
        _build_model_with_factories(spark, data_dir, day, warehouse_dir), caps
    ).usage
    return usage.select(
        "cap", "pool", *(rounded_half_up(name, 4) for name in usage.columns[3:])
    )


def _build_model_with_factories(
    spark: SparkSession, data_dir: str, day: date, warehouse_dir: str | None
) -> DataFrame:
    inputs = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
    return planning_model(
        with_factories(
            load_grid(spark, data_dir, day, warehouse_dir), inputs, day, warehouse
        )
    )


def plan_whole_cartons(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    output: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return per-product results for the minimum-cost whole-carton plan, alongside the continuous plan.

    Products with no ``carton_size`` in the delivery sheets ship in single units. The plan is written to ``plan``.
    """
    inputs = ParquetFolder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir) if warehouse_dir else None
    model = planning_model(
        with_carton_sizes(
            load_grid(spark, data_dir, day, warehouse_dir), inputs, warehouse
        )
    )
    continuous_plan = (
        allocate_exact(model).withColumnRenamed("quantity", "standard").drop("status")
    )
    plan = store_plan(
        allocate_cartons(continuous_plan, "carton_size"),
        output or new_scratch_path(spark, "plan"),
    )
    agg_exprs = (
        "max(carton_size) as carton_size",
        "sum(cartons) as cartons",
        "sum(standard) as standard_quantity",
    )
    standard_objective = scoring.objective_agg("standard").alias("standard_objective")
    scores = scoring.score_products(plan, *map(F.expr, agg_exprs), standard_objective)
    metric_cols = map(
        rounded,
        ("total_quantity", "objective", "standard_quantity", "standard_objective"),
    )
    return scores.select("product_id", "status", "carton_size", "cartons", *metric_cols)


def plan_scenario_file(
    spark: SparkSession,
    data_dir: str,
    scenario_file: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Plan all valid scenarios in a JSON or YAML file in one job. Invalid ones are returned with a ``reason``."""
    scenarios = parse_scenarios(Location(spark, scenario_file).read_text())
    return comparisons.plan_scenarios(
        load_grid(spark, data_dir, day, warehouse_dir), scenarios
    )


def compare_rule_subsets(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Measure the cost of each rule by planning with one rule disabled at a time."""
    scenarios = {"none": Settings()} | {
        rule: Settings(rules_off=(rule,)) for rule in RULES
    }
    comparison = comparisons.compare_scenarios(
        load_grid(spark, data_dir, day, warehouse_dir), scenarios
    )
    return comparison.selectExpr(
        "scenario as rule_off", "status", "objective", "total_quantity"
    )


def compare_methods(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    output: str | None = None,
    methods: Sequence[str] = tuple(METHODS),
    preset: str = "default",
    overrides: Mapping | None = None,
    schedule: str = "default",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare cost, volume and shortfalls of the exact, proportional and annealed plans.

    Run times are written to ``methods_json``.
    """
    settings = resolve_settings(preset, overrides)
    allocators = {name: get_method(name, schedule) for name in methods}
    sparse_grid = load_grid(spark, data_dir, day, warehouse_dir)
    output = output or new_scratch_path(spark, "methods")
    return comparisons.compare_methods(sparse_grid, output, settings, allocators).drop(
        "seconds", "error"
    )


def compare_annealing_presets(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    seed: int = 0,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compare each annealing schedule's cost with the initial plan and the optimum."""
    comparison = comparisons.compare_schedules(
        load_grid(spark, data_dir, day, warehouse_dir), seed=seed
    )
    return comparison.withColumnRenamed("scenario", "preset").drop("status")


def plan_with_forecast(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    output: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return per-product results using trend forecasts instead of the moving average, plus the baseline volume."""
    inputs = ParquetFolder(spark, data_dir)
    snapshots = load_snapshots(spark, data_dir, day, warehouse_dir)
    trends = trend_forecast(
        extracts.extract_valid_sales(inputs["sales_fact"]),
        inputs["dim_date"],
        snapshots.month,
    )
    sparse_grid = materialize(grid.build_planning_grid(snapshots))
    return comparisons.plan_with_forecast(
        sparse_grid, trends, output or new_scratch_path(spark, "plan")
    )


def score_requested_plan(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Score the planners' requested allocation for the month under the planning rules, alongside the optimal cost."""
    optimal_plan = allocate_exact(
        _build_model_with_requests(spark, data_dir, day, warehouse_dir)
    )
    plan = scoring.as_plan(
        optimal_plan.withColumnRenamed("quantity", "least_quantity"), "requested"
    )
    scores = scoring.score_products(
        plan, scoring.objective_agg("least_quantity").alias("least_objective")
    )
    slack_cols = ("demand_slack", "low_slack", "high_slack", "target_slack")
    return scores.select(
        "product_id",
        *map(rounded, ("total_quantity", *slack_cols, "objective", "least_objective")),
    )


def check_requested_plan(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Check the planners' requested allocation against every constraint, reporting shortfalls and violations."""
    sparse_grid, requests = _load_grid_and_requests(spark, data_dir, day, warehouse_dir)
    dense_model = planning_model(
        grid.fill_grid(sparse_grid).join(requests, PAIR_KEYS, "left")
    )
    constraints = scoring.check_plan(
        scoring.as_plan(dense_model, "zeroifnull(requested)")
    ).drop("scenario")
    return constraints.withColumns(
        {name: rounded(name) for name in ("lhs", "rhs", "shortfall")}
    )


def requested_plan_by_rule(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count the binding, unmet and violated constraints per rule for the planners' requested allocation."""
    sparse_grid = materialize(
        grid.with_pair_values(
            *_load_grid_and_requests(spark, data_dir, day, warehouse_dir)
        )
    )
    constraints = scoring.check_plan(
        scoring.as_plan(planning_model(sparse_grid), "requested")
    )
    return scoring.rule_summary(
        constraints, idle_pairs=grid.count_unobserved_pairs(sparse_grid)
    ).drop("scenario")


def plan_distance(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute the L1 distance between the requested (a) and proportional (b) plans, per product and overall."""
    plans = allocate_proportional(
        _build_model_with_requests(spark, data_dir, day, warehouse_dir)
    )
    distances = scoring.plan_distance(
        plans.selectExpr(
            *PAIR_KEYS, "requested as quantity_a", "quantity as quantity_b"
        )
    )
    return distances.withColumns(
        {name: rounded(name, 8) for name in ("quantity_a", "quantity_b", "distance")}
    )


def preset_plan_distance(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    a: str = "default",
    b: str = "high_coverage",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Compute the L1 distance in units between the plans for two presets, per product and overall."""
    model = planning_model(
        load_grid(spark, data_dir, day, warehouse_dir),
        {"a": resolve_settings(a), "b": resolve_settings(b)},
    )
    plans = materialize(
        allocate_exact(model).select("scenario", *PAIR_KEYS, "quantity")
    )
    return scoring.plan_distance(
        scoring.join_plans(
            plans.filter("scenario = 'a'"), plans.filter("scenario = 'b'")
        )
    )


def _load_grid_and_requests(
    spark: SparkSession, data_dir: str, day: date, warehouse_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    inputs = ParquetFolder(spark, data_dir)
    snapshots = load_snapshots(spark, data_dir, day, warehouse_dir)
    dimensions = inputs["dim_product"], inputs["dim_distributor"]
    table_name = DELIVERIES.staging_table
    staged = (
        Warehouse(spark, warehouse_dir).table(table_name).read()
        if warehouse_dir
        else inputs[table_name]
    )
    requests = requested_shipments(staged, *dimensions, snapshots.month)
    return materialize(grid.build_planning_grid(snapshots)), requests.withColumnRenamed(
        "quantity", "requested"
    )


def _build_model_with_requests(
    spark: SparkSession, data_dir: str, day: date, warehouse_dir: str | None
) -> DataFrame:
    return planning_model(
        grid.with_pair_values(
            *_load_grid_and_requests(spark, data_dir, day, warehouse_dir)
        )
    )
