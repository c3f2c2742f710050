"""The six planning rules, expressed as columns.

For a shipment ``x`` to one pair, and its product's ``total``:

==================  ====  ======================================================================
factory_supply      hard  ``total <= factory_supply``
delivery_history    hard  ``x = 0`` unless the pair is ``eligible`` through a recent delivery
demand_coverage     soft  each unit of ``demand_gap - x`` costs ``weight_demand``
target_units        soft  each unit of ``target_gap - total`` costs ``weight_target_units``
delivery_smoothing  soft  each unit outside ``delivery_low`` to ``delivery_high`` costs ``weight_smoothing``
shipment            soft  each unit of ``x`` costs ``weight_shipment``
==================  ====  ======================================================================

Settings are also columns, so a single job can plan multiple scenarios and apply per-product settings.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.operators.reshape import with_expressions
from karvan.plans.grid import (
    repartition_by_product,
    get_planned_distributors,
    build_unobserved_pairs,
)
from karvan.plans.settings import SOFT_RULES, Settings
from karvan.runtime import materialize

# Window over all rows of a product and scenario. The fixed order keeps floating-point sums deterministic.
PRODUCT_WINDOW = (
    "(partition by product_id, scenario order by distributor_id"
    " rows between unbounded preceding and unbounded following)"
)
MOVING_AVERAGE = "if(sales_window = 3, sales_ma_3, sales_ma_6)"


def with_scenarios(grid: DataFrame, scenarios: Mapping[str, Settings]) -> DataFrame:
    """Replicate each row once per scenario, adding the scenario's name and settings as columns."""
    if not scenarios:
        raise ConfigurationError("There is no scenario to plan")
    scenario_columns = [
        [
            F.lit(name).alias("scenario"),
            F.expr(
                f"cast(array({', '.join(map(repr, settings.rules_off))}) as array<string>) as rules_off"
            ),
            *(
                F.expr(f"{float(value)!r}d as {setting}")
                for setting, value in settings.numbers().items()
            ),
        ]
        for name, settings in scenarios.items()
    ]
    if len(scenario_columns) == 1:
        return grid.select("*", *scenario_columns[0])
    return grid.select("*", F.inline(F.array(*map(F.struct, scenario_columns))))


def with_thresholds(grid: DataFrame, expected_sales: str = MOVING_AVERAGE) -> DataFrame:
    """Add each rule's thresholds to a grid that has settings columns. Disabled soft rules get weight 0.

    ``expected_sales`` is a SQL expression for a pair's expected sales this month; demand is the part not yet sold.
    """
    demand_sql = f"cast(greatest({expected_sales} - sales_mtd, 0) as decimal(18,4))"
    history_disabled_sql = "array_contains(rules_off, 'delivery_history')"
    return with_expressions(
        with_expressions(grid, demand=demand_sql),
        supply_limit="if(array_contains(rules_off, 'factory_supply'), double('inf'), factory_supply)",
        eligible=f"distributor_id is not null and (has_delivery_last_6m or {history_disabled_sql})",
        demand_gap="coverage_ratio * demand - inventory",
        target_gap="target_coverage_ratio * remaining_target - total_inventory",
        delivery_low="if(demand > 0 or remaining_target > 0, delivery_lower_bound * delivery_ma_6, 0)",
        delivery_high="delivery_upper_bound * delivery_ma_6",
        **{
            weight: f"if(array_contains(rules_off, '{rule}'), 0, {weight})"
            for rule, weight in SOFT_RULES.items()
        },
    )


def planning_model(
    grid: DataFrame,
    scenarios: Settings | Mapping[str, Settings] = Settings(),
    expected_sales: str = MOVING_AVERAGE,
) -> DataFrame:
    """Add settings and thresholds to the grid, producing the input for every allocation method."""
    if isinstance(scenarios, Settings):
        scenarios = {"default": scenarios}
    history_disabled_scenarios = {
        name: settings
        for name, settings in scenarios.items()
        if "delivery_history" in settings.rules_off
    }
    if history_disabled_scenarios:
        # With the history rule disabled, distributors that never had the product are also eligible.
        grid = materialize(grid)
        unobserved_pairs = with_scenarios(
            build_unobserved_pairs(grid, get_planned_distributors(grid)),
            history_disabled_scenarios,
        )
        scenario_grid = repartition_by_product(
            with_scenarios(grid, scenarios).unionByName(unobserved_pairs)
        )
    else:
        scenario_grid = with_scenarios(grid, scenarios)
    return with_thresholds(scenario_grid, expected_sales)


def plan_status_sql(feasible_status: str) -> str:
    """Return SQL for a plan's ``status``. A product with negative supply is infeasible and ships nothing."""
    return f"if(supply_limit < 0, 'Infeasible', '{feasible_status}') as status"
