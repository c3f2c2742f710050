"""Jobs that compare plans for one grid across scenarios, allocation methods and rules."""

import logging
import time
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.functions.numbers import rounded
from karvan.jobs.planning import export_plan_csv, read_published_snapshots, store_plan
from karvan.operators.reshape import union_by_name
from karvan.plans.added_rules import PairRule, with_added_rules
from karvan.plans.annealing import SCHEDULES, AnnealingSchedule, allocate_annealed
from karvan.plans.exact import allocate_exact
from karvan.plans.exceptions import build_model_with_exceptions
from karvan.plans.grid import build_planning_grid, with_pair_values
from karvan.plans.methods import METHODS, Method, get_method, get_schedule
from karvan.plans.proportional import allocate_proportional
from karvan.plans.rules import planning_model
from karvan.plans.scoring import (
    MEASURES,
    check_plan,
    objective_agg,
    score_products,
    score_scenarios,
)
from karvan.plans.settings import (
    NUMERIC_SETTINGS,
    PRESETS,
    Scenarios,
    Settings,
    resolve_settings,
)
from karvan.runtime import run_concurrently, materialize, create_report_df
from karvan.schemas import PAIR_KEYS
from karvan.sources.exports import sanitize_filename, write_summary
from karvan.sources.inputs import Inputs
from karvan.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = "status string, " + ", ".join(
    f"{measure} double" for measure in MEASURES
)
_SETTINGS_SCHEMA = f"settings struct<{', '.join(f'{name} double' for name in NUMERIC_SETTINGS)}>, rules_off array<string>"


def compare_scenarios(
    grid: DataFrame, scenarios: Mapping[str, Settings], method: Method = allocate_exact
) -> DataFrame:
    """Plan all scenarios in one job and return the status, cost, quantity and slack totals for each."""
    return score_scenarios(
        score_products(method(planning_model(grid, scenarios))), scenarios
    )


def export_scenarios(
    grid: DataFrame,
    scenarios: Mapping[str, Settings],
    inputs: Inputs,
    output: str,
    method: Method = allocate_exact,
) -> DataFrame:
    """Compare scenarios as in ``compare_scenarios``, and write ``comparison_json`` and one CSV folder per scenario."""
    folders = {name: sanitize_filename(name) for name in scenarios}
    if len(set(folders.values())) < len(folders):
        raise ConfigurationError(
            f"Two of the scenarios {list(scenarios)} would share a folder"
        )
    spark = grid.sparkSession
    plans = store_plan(
        method(
            planning_model(grid, {folders[name]: scenarios[name] for name in folders})
        ),
        output,
    )

    def write_comparison() -> DataFrame:
        totals = score_scenarios(score_products(plans), folders.values())
        totals_by_folder = {row.scenario: row.asDict() for row in totals.collect()}
        rows = [
            totals_by_folder[folders[name]]
            | {
                "scenario": name,
                "settings": settings.numbers(),
                "rules_off": settings.rules_off,
            }
            for name, settings in scenarios.items()
        ]
        schema = f"scenario string, {_OUTCOME_SCHEMA}, {_SETTINGS_SCHEMA}"
        return write_summary(spark, rows, schema, f"{output}/comparison_json").drop(
            "settings", "rules_off"
        )

    write_plans = partial(export_plan_csv, plans, inputs, output, folder_per="scenario")
    return run_concurrently(spark, [write_comparison, write_plans])[0]


def plan_scenarios(grid: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Run ``compare_scenarios`` on valid scenarios and report invalid ones as 'Rejected' with a ``reason``."""
    for name, reason in scenarios.rejected.items():
        log.warning("Scenario %s is rejected: %s", name, reason)
    rejected_rows = [
        {"scenario": name, "status": "Rejected", "reason": reason}
        for name, reason in scenarios.rejected.items()
    ]
    rejected_df = create_report_df(
        grid.sparkSession,
        rejected_rows,
        f"scenario string, {_OUTCOME_SCHEMA}, reason string",
    )
    return (
        union_by_name(rejected_df, compare_scenarios(grid, scenarios.valid))
        if scenarios.valid
        else rejected_df
    )


def plan_with_overrides(
    grid: DataFrame,
    output: str,
    overrides: DataFrame | None = None,
    whitelist: DataFrame | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the optimal plan for a stored grid with overrides and a whitelist, and return their impact per product."""
    plan = store_plan(
        allocate_exact(
            build_model_with_exceptions(grid, settings, overrides, whitelist)
        ),
        output,
    )
    impact_exprs = {
        "overridden": "bool_or(overridden)",
        "rules_off": "max(array_join(array_sort(rules_off), ','))",
        "whitelisted_distributors": "count_if(whitelisted)",
        "whitelisted_quantity": "sum(if(whitelisted, quantity, 0))",
    }
    scores = score_products(
        plan, *(F.expr(expr).alias(name) for name, expr in impact_exprs.items())
    )
    baseline = score_products(
        allocate_exact(planning_model(grid, settings))
    ).selectExpr(
        "product_id",
        "total_quantity as standard_quantity",
        "objective as standard_objective",
    )
    results = scores.select(
        "product_id", "status", *impact_exprs, "total_quantity", "objective"
    )
    comparison = results.join(baseline, "product_id")
    return comparison.withColumns(
        {name: rounded(name) for name, dtype in comparison.dtypes if dtype == "double"}
    )


def compare_methods(
    grid: DataFrame,
    output: str,
    settings: Settings = Settings(),
    methods: Mapping[str, Method] = METHODS,
) -> DataFrame:
    """Run each method on the same input and write the results and elapsed ``seconds`` to ``methods_json``.

    Methods run sequentially so that their timings are comparable. A failed method gets the status 'Error'.
    """
    model = planning_model(materialize(grid), settings)

    def benchmark_method(name: str, method: Method) -> dict:
        start_time = time.perf_counter()
        try:
            status = "Optimal" if method is allocate_exact else "Feasible"
            result = (
                score_scenarios(score_products(method(model)), ["default"], status)
                .collect()[0]
                .asDict()
            )
        except Exception as error:
            log.error("The method %s failed: %s", name, error)
            result = {"status": "Error", "error": str(error)}
        return result | {"method": name, "seconds": time.perf_counter() - start_time}

    results = {name: benchmark_method(name, method) for name, method in methods.items()}
    exact_result = next(
        (results[name] for name in methods if methods[name] is allocate_exact), None
    )
    lower_bound = {
        "least_objective": (
            exact_result or benchmark_method("exact", allocate_exact)
        ).get("objective")
    }
    schema = f"method string, {_OUTCOME_SCHEMA}, least_objective double, seconds double, error string"
    rows = [result | lower_bound for result in results.values()]
    return write_summary(grid.sparkSession, rows, schema, f"{output}/methods_json")


def compare_published(
    warehouse: Warehouse,
    day: date,
    output: str,
    presets: Sequence[str] = tuple(PRESETS),
    overrides: Mapping | None = None,
    methods: Sequence[str] = tuple(METHODS),
    schedule: str = "default",
    seed: int = 0,
) -> DataFrame:
    """Compare every preset and method using only a day's published snapshots, without modifying the warehouse.

    Returns one row per preset with each method's objective and quantity, plus ``start_objective``, the cost of the
    initial annealing solution. Each plan's settings and slack totals are written to ``comparison_json``.
    """
    scenarios = {preset: resolve_settings(preset, overrides) for preset in presets}
    allocators = {name: get_method(name, schedule, seed) for name in methods}
    scale = get_schedule(schedule).initial_scale
    allocators["start"] = lambda df: allocate_proportional(df).withColumn(
        "quantity", scale * F.col("quantity")
    )
    model = planning_model(
        materialize(build_planning_grid(read_published_snapshots(warehouse, day))),
        scenarios,
    )

    def score_method(name: str) -> list[dict]:
        status = "Optimal" if name == "exact" else "Feasible"
        totals = score_scenarios(
            score_products(allocators[name](model)), scenarios, status
        )
        return [
            row.asDict() | {"preset": row.scenario, "method": name}
            for row in totals.collect()
        ]

    spark = warehouse.spark
    summaries = {preset: {"preset": preset} for preset in scenarios}
    plans = [
        plan
        for scores in run_concurrently(
            spark, [partial(score_method, name) for name in allocators]
        )
        for plan in scores
    ]
    for plan in plans:
        settings, name = scenarios[plan["preset"]], plan["method"]
        plan |= {"settings": settings.numbers(), "rules_off": settings.rules_off}
        metrics = {
            f"{name}_objective": plan["objective"],
            f"{name}_quantity": plan["total_quantity"],
        }
        summaries[plan["preset"]] |= metrics | {
            "status": plan["status"].replace("Feasible", "Optimal")
        }
    write_summary(
        spark,
        plans,
        f"preset string, method string, {_OUTCOME_SCHEMA}, {_SETTINGS_SCHEMA}",
        f"{output}/comparison_json",
    )

    method_order = [
        name
        for name in ("exact", "proportional", "start", "annealed")
        if name in allocators
    ]
    columns = ", ".join(
        f"{name}_objective double, {name}_quantity double" for name in method_order
    )
    return create_report_df(
        spark, summaries.values(), f"preset string, status string, {columns}"
    ).drop("start_quantity")


def compare_schedules(
    grid: DataFrame,
    schedules: Mapping[str, AnnealingSchedule] = SCHEDULES,
    seed: int = 0,
) -> DataFrame:
    """Return the final cost for each annealing schedule, along with its initial cost and the optimal cost."""
    optimal_plan = allocate_exact(planning_model(grid))
    model = materialize(
        optimal_plan.withColumnRenamed("quantity", "least_quantity").drop("status")
    )
    plans = [
        allocate_annealed(
            model.withColumn("scenario", F.lit(name)), schedules[name], seed
        )
        for name in schedules
    ]
    bounds = [
        objective_agg(f"{name}_quantity").alias(f"{name}_objective")
        for name in ("start", "least")
    ]
    measures = ("start_objective", "least_objective", "objective", "total_quantity")
    return score_scenarios(
        score_products(union_by_name(*plans), *bounds), schedules, "Feasible", measures
    )


def plan_with_forecast(grid: DataFrame, forecasts: DataFrame, output: str) -> DataFrame:
    """Write the optimal plan for a stored grid, using each pair's ``forecast`` instead of its moving average.

    Returns each product's result along with its quantity in the baseline plan.
    """
    forecast_grid = with_pair_values(
        grid,
        forecasts.selectExpr(*PAIR_KEYS, "cast(forecast as decimal(18,4)) as forecast"),
    )
    baseline = allocate_exact(planning_model(forecast_grid)).selectExpr(
        *forecast_grid.columns, "quantity as standard_quantity"
    )
    plan = store_plan(
        allocate_exact(planning_model(baseline, expected_sales="forecast")), output
    )
    scores = score_products(plan, F.sum("standard_quantity").alias("standard_quantity"))
    return scores.select(
        "product_id",
        "status",
        *map(rounded, ("total_quantity", "objective", "standard_quantity")),
    )


def compare_added_rules(
    grid: DataFrame, rules: Sequence[PairRule], settings: Settings = Settings()
) -> DataFrame:
    """Compare optimal plans with all custom ``rules`` enabled and with each disabled in turn (``rule_off``), in one job."""
    scenarios = dict.fromkeys(["", *(rule.name for rule in rules)], settings)
    model = planning_model(grid, scenarios).withColumn(
        "rules_off", F.array_append("rules_off", F.col("scenario"))
    )
    scores = score_products(allocate_exact(with_added_rules(model, rules)))
    measures = ["objective", "total_quantity", "target_slack"]
    totals = score_scenarios(scores, scenarios, measures=measures)
    return totals.selectExpr("nullif(scenario, '') as rule_off", "status", *measures)


def compare_methods_under_rules(
    grid: DataFrame,
    rules: Sequence[PairRule],
    output: str,
    settings: Settings = Settings(),
    methods: Mapping[str, Method] = METHODS,
) -> DataFrame:
    """Run each method with custom ``rules`` and write each plan to a folder named after its method.

    Returns one row per method and product, where ``violated`` counts the hard constraint violations in the stored
    plan. Only infeasible products should have violations.
    """
    model = with_added_rules(planning_model(grid, settings), rules)

    def run_method(name: str) -> DataFrame:
        plan = store_plan(methods[name](model), f"{output}/{sanitize_filename(name)}")
        violations = (
            check_plan(plan)
            .groupBy("product_id")
            .agg(F.count_if("violated").alias("violated"))
        )
        scores = (
            score_products(plan)
            .join(violations, "product_id", "left")
            .fillna({"violated": 0})
        )
        metrics = map(rounded, ("total_quantity", "objective"))
        return scores.select(
            F.lit(name).alias("method"), "product_id", "status", *metrics, "violated"
        )

    return union_by_name(
        *run_concurrently(
            grid.sparkSession, [partial(run_method, name) for name in methods]
        )
    )
