"""DuckDB SQL equivalents of ``queries.planning``.

The least-cost plan is computed differently here: by sorting each pair's cost segments on the dense grid, using
decimal arithmetic. Ties between equal-cost units may be broken differently, so only totals and costs are returned.
"""

from karvan.queries.loads_sql import (
    DAY,
    FACTORY_EXTRACT,
    FACTORY_STOCK,
    PUBLISH_STAGED_DELIVERIES,
    REFRESH_DISTRIBUTOR_INVENTORY,
    REFRESH_SALES_SNAPSHOT,
    REFRESH_TARGET_SNAPSHOT,
)

_DEFAULTS = {
    "coverage": 1.5,
    "target_coverage": 1.5,
    "months": 3,
    "band_low": 0.9,
    "band_high": 1.2,
    "w_demand": 1,
    "w_target": 2,
    "w_smooth": 1,
    "w_ship": 1,
    "limit_supply": True,
    "need_history": True,
}

# Defines the grid (one row per pair) and positions (one row per product) CTEs.
_GRID_CTES = f"""
known AS MATERIALIZED (
    SELECT product_id, distributor_id, true AS observed, on_hand_qty, sales_ma_3, sales_ma_6, sales_mtd,
           delivered_qty_ma_6, has_delivery_last_6m
    FROM ({REFRESH_DISTRIBUTOR_INVENTORY})
    FULL JOIN ({REFRESH_SALES_SNAPSHOT}) USING (product_id, distributor_id)
    FULL JOIN ({PUBLISH_STAGED_DELIVERIES}) USING (product_id, distributor_id)),
positions AS MATERIALIZED (
    SELECT product_id, coalesce(f.on_hand_qty, 0) AS factory_supply,
           coalesce(target_quantity, 0) AS target_units, coalesce(held, 0)::BIGINT AS total_inventory,
           coalesce(sold, 0)::BIGINT AS total_sales_mtd,
           greatest(target_units - total_sales_mtd, 0) AS remaining_target,
           coalesce(served, 0) AS eligible_distributors
    FROM (SELECT product_id, sum(on_hand_qty) AS held, sum(sales_mtd) AS sold,
                 count(*) FILTER (has_delivery_last_6m) AS served FROM known GROUP BY 1)
    FULL JOIN ({FACTORY_STOCK}) f USING (product_id)
    FULL JOIN ({REFRESH_TARGET_SNAPSHOT}) USING (product_id)),
grid AS MATERIALIZED (
    SELECT p.*, coalesce(observed, false) AS observed, coalesce(on_hand_qty, 0) AS inventory,
           coalesce(sales_ma_3, 0) AS sales_ma_3, coalesce(sales_ma_6, 0) AS sales_ma_6,
           coalesce(sales_mtd, 0) AS sales_mtd, coalesce(delivered_qty_ma_6, 0) AS delivery_ma_6,
           coalesce(has_delivery_last_6m, false) AS has_delivery_last_6m
    FROM (SELECT *, unnest((SELECT list(DISTINCT distributor_id) FROM known)) AS distributor_id
          FROM positions) p
    LEFT JOIN known USING (product_id, distributor_id))
"""


def build_scores_sql(plan: str) -> str:
    """Build SQL for each product's costs under ``plan``, a relation of ``model`` rows with shipment quantity ``x``."""
    return f"""
    SELECT scenario, product_id, if(limit_supply AND factory_supply < 0, 'Infeasible', 'Optimal') AS status,
           coalesce(shipped, 0) AS total_quantity, coalesce(unmet, 0) AS demand_slack,
           coalesce(below, 0) AS low_slack, coalesce(above, 0) AS high_slack,
           greatest(target_gap - total_quantity, 0) AS target_slack,
           w_ship * total_quantity + w_demand * demand_slack + w_smooth * (low_slack + high_slack)
               + w_target * target_slack AS objective
    FROM goals LEFT JOIN (
        SELECT scenario, product_id, sum(x) AS shipped, sum(greatest(demand_gap - x, 0)) AS unmet,
               sum(greatest(delivery_low - x, 0)) AS below, sum(greatest(x - delivery_high, 0)) AS above
        FROM {plan} GROUP BY ALL) USING (scenario, product_id)
    """


def build_planning_ctes(
    scenarios: dict[str, dict] | None = None, expected_sales: str | None = None
) -> str:
    """Build a WITH clause defining grid, positions, goals, model, least (least-cost plan scores) and proportional."""
    settings = [
        {"scenario": name} | _DEFAULTS | overrides
        for name, overrides in (scenarios or {"default": {}}).items()
    ]
    return f"""
    WITH {_GRID_CTES},
    goals AS MATERIALIZED (
        SELECT *, target_coverage * remaining_target - total_inventory AS target_gap
        FROM (SELECT *, unnest({settings}, recursive := true) FROM positions)),
    model AS MATERIALIZED (
        SELECT *, has_delivery_last_6m OR NOT need_history AS eligible,
               if(limit_supply, greatest(factory_supply, 0), 1000000000000) AS supply,
               coverage * demand - inventory AS demand_gap,
               if(demand > 0 OR remaining_target > 0, band_low * delivery_ma_6, 0) AS delivery_low,
               band_high * delivery_ma_6 AS delivery_high
        FROM (SELECT *, greatest({expected_sales or "if(months = 3, sales_ma_3, sales_ma_6)"} - sales_mtd, 0)
                        AS demand
              FROM grid NATURAL JOIN goals)),
    segments AS (
        SELECT *, lead(lo) OVER (PARTITION BY scenario, product_id, distributor_id ORDER BY lo) - lo AS units,
               w_ship - if(lo < demand_gap, w_demand, 0) - if(lo < delivery_low, w_smooth, 0)
                   + if(lo >= delivery_high, w_smooth, 0) AS price
        FROM (SELECT DISTINCT * EXCLUDE (bend), least(greatest(bend, 0), supply) AS lo
              FROM (SELECT *, unnest([0, demand_gap, delivery_low, delivery_high, supply]) AS bend
                    FROM model WHERE eligible))),
    filled AS (
        SELECT *, CASE WHEN price < 0 THEN supply WHEN price < w_target THEN least(supply, target_gap)
                       ELSE 0 END
                  - sum(units) OVER (PARTITION BY scenario, product_id ORDER BY price, distributor_id, lo)
                  + units AS room
        FROM segments WHERE units IS NOT NULL),
    cheapest AS (
        SELECT model.*, coalesce(x, 0) AS x FROM model NATURAL LEFT JOIN (
            SELECT scenario, product_id, distributor_id, sum(greatest(least(units, room), 0)) AS x
            FROM filled GROUP BY ALL)),
    least AS ({build_scores_sql("cheapest")}),
    parts AS (
        SELECT *, if(sum(demand) OVER product > 0, demand / sum(demand) OVER product, 1 / count(*) OVER product)
                  AS part,
               greatest(target_coverage * remaining_target * part - inventory, 0) AS need
        FROM model WHERE eligible AND factory_supply > 0 WINDOW product AS (PARTITION BY scenario, product_id)),
    proportional AS (
        SELECT model.*, coalesce(x, 0) AS x FROM model NATURAL LEFT JOIN (
            SELECT scenario, product_id, distributor_id,
                   factory_supply * if(sum(need) OVER product > 1e-9, need / sum(need) OVER product, part) AS x
            FROM parts WINDOW product AS (PARTITION BY scenario, product_id)))
    """


def round_columns_sql(scale: int, *columns: str) -> str:
    """Build a select list that rounds each column to ``scale`` decimal places and casts it to DOUBLE."""
    return ", ".join(f"round({name}, {scale})::DOUBLE AS {name}" for name in columns)


def build_scenario_totals_sql(scenarios: dict[str, dict]) -> str:
    """Build SQL for each scenario's least-cost totals. Scenarios are given as overrides of the default settings."""
    return f"""
    {build_planning_ctes(scenarios)}
    SELECT scenario, coalesce(min(status), 'Optimal') AS status,
           coalesce(sum(objective), 0)::DOUBLE AS objective,
           coalesce(sum(total_quantity), 0)::DOUBLE AS total_quantity,
           coalesce(sum(target_slack), 0)::DOUBLE AS target_slack
    FROM (SELECT unnest({list(scenarios)}) AS scenario) LEFT JOIN least USING (scenario) GROUP BY 1
    """


PLANNING_GRID = f"""
WITH {_GRID_CTES}
SELECT product_id, distributor_id, observed, inventory, sales_ma_3, sales_ma_6, sales_mtd,
       greatest(sales_ma_3 - sales_mtd, 0)::DECIMAL(18,4) AS demand, delivery_ma_6, has_delivery_last_6m,
       factory_supply, target_units
FROM grid
"""

PRODUCT_POSITION = f"WITH {_GRID_CTES} SELECT * FROM positions"

RULE_THRESHOLDS = f"""
{build_planning_ctes()}
SELECT product_id, distributor_id, eligible, factory_supply,
       {round_columns_sql(6, "demand_gap", "target_gap", "delivery_low", "delivery_high")}
FROM model WHERE observed
"""

ALLOCATE_EXACT = f"""
{build_planning_ctes()}
SELECT product_id, status, {round_columns_sql(6, "total_quantity", "target_slack", "objective")} FROM least
"""

ALLOCATE_PROPORTIONAL = f"""
{build_planning_ctes()} SELECT product_id, distributor_id, x AS quantity FROM proportional WHERE observed
"""

PAIR_COST_CURVE = f"""
{build_planning_ctes()},
curve AS (
    SELECT *, greatest(factory_supply, 2.25 * demand, 1.5 * delivery_high, 1.5 * x, 100) * point_no / 499
              AS quantity,
           quantity + inventory AS covered,
           quantity + greatest(demand_gap - quantity, 0) + greatest(delivery_low - quantity, 0)
               + greatest(quantity - delivery_high, 0) AS cost
    FROM (SELECT *, unnest(range(500))::INT AS point_no FROM proportional WHERE eligible))
SELECT product_id, distributor_id, point_no, round(quantity, 8) AS quantity, round(covered, 8) AS coverage,
       round(cost, 8) AS cost
FROM curve
"""

PRODUCT_COST_CURVE = f"""
{build_planning_ctes()},
products AS (
    SELECT *, 1.5 * remaining_target AS target_coverage, 1.5 * coalesce(demand, 0) AS demand_coverage,
           unnest(range(500))::INT AS point_no
    FROM positions JOIN least USING (product_id)
    LEFT JOIN (SELECT product_id, sum(demand) AS demand FROM model GROUP BY 1) USING (product_id)),
curve AS (
    SELECT *, greatest(factory_supply, 1.2 * target_coverage, 1.5 * total_quantity, 100) * point_no / 499
              AS quantity,
           quantity + total_inventory AS coverage,
           quantity + 1000 * greatest(quantity - factory_supply, 0)
               + 2 * greatest(target_coverage - coverage, 0) AS cost
    FROM products)
SELECT product_id, point_no,
       {round_columns_sql(8, "quantity", "coverage", "target_coverage", "demand_coverage", "cost")}
FROM curve
"""

PICK_SHIPMENT_LOTS = f"""
{build_planning_ctes()},
expiries AS (
    SELECT product_id, batch_number AS product_batch_no, min(expiry_date) AS expiry_date
    FROM stg_deliveries JOIN dim_product ON rtrim(product_name, ' ') = nullif(rtrim(title, ' '), '')
    WHERE batch_number <> '' GROUP BY ALL),
lots AS (
    SELECT *, if(expiry_date < {DAY}, 0, stock_qty) AS usable
    FROM (SELECT product_id, factory_id, product_batch_no, sum(qty)::BIGINT AS stock_qty
          FROM ({FACTORY_EXTRACT}) WHERE fact_date = {DAY} GROUP BY ALL HAVING stock_qty > 0)
    LEFT JOIN expiries USING (product_id, product_batch_no)),
picks AS (
    SELECT *, least(usable, greatest(0, total_quantity + usable - sum(usable) OVER (
        PARTITION BY product_id ORDER BY expiry_date, factory_id, product_batch_no))) AS picked_qty
    FROM lots JOIN least USING (product_id))
SELECT product_id, factory_id, product_batch_no, expiry_date, stock_qty, {round_columns_sql(6, "picked_qty")} FROM picks
"""
