"""DuckDB SQL equivalents of the queries in ``queries.what_if``."""

from karvan.queries.deliveries_sql import NAMED_DELIVERIES
from karvan.queries.loads_sql import DAY, FACTORY_EXTRACT, VALID_SALES
from karvan.queries.planning_sql import (
    ALLOCATE_EXACT,
    build_planning_ctes,
    build_scenario_totals_sql,
    build_scores_sql,
    round_columns_sql,
)
from karvan.queries.sales_sql import SALES_TRENDS

PRESET_TOTALS = build_scenario_totals_sql(
    {
        "default": {},
        "focus_demand": {"w_demand": 2, "w_target": 1},
        "focus_targets": {},
        "high_coverage": {
            "coverage": 2,
            "target_coverage": 2,
            "months": 6,
            "w_target": 1,
        },
    }
)

_RULE_ABLATION_SCENARIOS = {
    "none": {},
    "factory_supply": {"limit_supply": False},
    "delivery_history": {"need_history": False},
    "demand_coverage": {"w_demand": 0},
    "target_units": {"w_target": 0},
    "delivery_smoothing": {"w_smooth": 0},
    "shipment": {"w_ship": 0},
}
COMPARE_RULE_SUBSETS = f"""
SELECT scenario AS rule_off, status, objective, total_quantity FROM ({build_scenario_totals_sql(_RULE_ABLATION_SCENARIOS)})
"""

_FORECAST = f"""coalesce((SELECT forecast::DECIMAL(18,4) FROM ({SALES_TRENDS}) t
    WHERE t.product_id = grid.product_id AND t.distributor_id = grid.distributor_id), 0)"""
PLAN_WITH_FORECAST = f"""
SELECT * FROM (
    {build_planning_ctes(expected_sales=_FORECAST)}
    SELECT product_id, status, {round_columns_sql(6, "total_quantity", "objective")} FROM least)
JOIN (SELECT product_id, total_quantity AS standard_quantity FROM ({ALLOCATE_EXACT})) USING (product_id)
"""

_REQUESTED_PLAN_CTES = f"""
{build_planning_ctes()},
requested AS (
    SELECT model.*, coalesce(x, 0) AS x FROM model NATURAL LEFT JOIN (
        SELECT product_id, distributor_id, sum(delivered_quantity)::BIGINT AS x
        FROM ({NAMED_DELIVERIES}) WHERE delivery_month = 140403 GROUP BY ALL))
"""

SCORE_REQUESTED_PLAN = f"""
{_REQUESTED_PLAN_CTES}
SELECT product_id, {round_columns_sql(6, "total_quantity", "demand_slack", "low_slack", "high_slack", "target_slack")},
       {round_columns_sql(6, "objective", "least_objective")}
FROM ({build_scores_sql("requested")})
JOIN (SELECT product_id, objective AS least_objective FROM least) USING (product_id)
"""

CHECK_REQUESTED_PLAN = f"""
{_REQUESTED_PLAN_CTES},
totals AS (FROM positions JOIN ({build_scores_sql("requested")}) USING (product_id)),
sides (rule_name, product_id, distributor_id, lhs, sense, rhs) AS (
    SELECT 'non_negative', product_id, distributor_id, x, '>=', 0 FROM requested
    UNION ALL SELECT 'demand_coverage', product_id, distributor_id, x + inventory, '>=', 1.5 * demand
              FROM requested
    UNION ALL SELECT 'delivery_low', product_id, distributor_id, x, '>=', delivery_low FROM requested
    UNION ALL SELECT 'delivery_high', product_id, distributor_id, x, '<=', delivery_high FROM requested
    UNION ALL SELECT 'delivery_history', product_id, distributor_id, x, '<=', 0
              FROM requested WHERE NOT eligible
    UNION ALL SELECT 'factory_supply', product_id, NULL, total_quantity::BIGINT, '<=', factory_supply
              FROM totals
    UNION ALL SELECT 'target_units', product_id, NULL, total_quantity::BIGINT + total_inventory, '>=',
                     1.5 * remaining_target FROM totals)
SELECT rule_name, product_id, distributor_id, {round_columns_sql(6, "lhs")}, sense, {round_columns_sql(6, "rhs", "shortfall")},
       rule_name IN ('factory_supply', 'non_negative', 'delivery_history') AND shortfall > 1e-6 AS violated
FROM (SELECT *, greatest(if(sense = '<=', lhs - rhs, rhs - lhs), 0) AS shortfall FROM sides)
"""

REQUESTED_PLAN_BY_RULE = f"""
SELECT rule_name, count(*) AS constraints, count(*) FILTER (lhs = rhs) AS binding,
       count(*) FILTER (shortfall > 0) AS unmet, count(*) FILTER (violated) AS violated,
       fsum(shortfall) AS shortfall
FROM ({CHECK_REQUESTED_PLAN}) GROUP BY 1
"""

PLAN_DISTANCE = f"""
{_REQUESTED_PLAN_CTES},
distances AS (
    SELECT if(grouping(product_id) = 1, 'all', 'product') AS grain, product_id,
           coalesce(sum(a.x), 0) AS quantity_a, coalesce(fsum(b.x), 0) AS quantity_b,
           coalesce(fsum(abs(a.x - b.x)), 0) AS distance
    FROM positions LEFT JOIN requested a USING (product_id)
    LEFT JOIN proportional b USING (product_id, distributor_id)
    GROUP BY ROLLUP (product_id))
SELECT grain, product_id, {round_columns_sql(8, "quantity_a", "quantity_b", "distance")} FROM distances
"""

PROPORTIONAL_SCORES = f"{build_planning_ctes()} {build_scores_sql('proportional')}"

PLAN_WITH_ADDED_RULES = f"""
{build_planning_ctes()},
ruled AS MATERIALIZED (
    SELECT *, least(supply, greatest(0, 2 * sales_ma_6 - inventory)) AS most, 0.05 * coalesce(centers, 0) AS handling,
           0.5 * sales_ma_3 - inventory AS safety
    FROM model LEFT JOIN (
        SELECT product_id, distributor_id, count(DISTINCT center_id) AS centers
        FROM ({VALID_SALES}) WHERE fact_date BETWEEN DATE '2024-12-01' AND {DAY} GROUP BY ALL)
    USING (product_id, distributor_id)),
steps AS (
    SELECT *, lead(lo) OVER (PARTITION BY product_id, distributor_id ORDER BY lo) - lo AS units,
           1 + handling - (lo < demand_gap)::INT - (lo < delivery_low)::INT + (lo >= delivery_high)::INT
               - 3 * (lo < safety)::INT AS price
    FROM (SELECT DISTINCT * EXCLUDE (bend), least(greatest(bend, 0), most) AS lo
          FROM (SELECT *, unnest([0, demand_gap, delivery_low, delivery_high, safety, most]) AS bend
                FROM ruled WHERE eligible))),
taken AS (
    SELECT *, CASE WHEN price < 0 THEN supply WHEN price < w_target THEN least(supply, target_gap) ELSE 0 END
              - sum(units) OVER (PARTITION BY product_id ORDER BY price, distributor_id, lo) + units AS room
    FROM steps WHERE units IS NOT NULL),
best AS (
    SELECT ruled.*, coalesce(x, 0) AS x FROM ruled LEFT JOIN (
        SELECT product_id, distributor_id, sum(greatest(least(units, room), 0)) AS x FROM taken GROUP BY ALL)
    USING (product_id, distributor_id)),
outcomes AS (
    SELECT s.* REPLACE (s.objective + coalesce(added, 0) AS objective),
           least.total_quantity AS standard_quantity, least.objective AS standard_objective
    FROM ({build_scores_sql("best")}) s JOIN least USING (product_id) LEFT JOIN (
        SELECT product_id, sum(handling * x + 3 * greatest(safety - x, 0)) AS added FROM best GROUP BY 1)
    USING (product_id))
SELECT product_id, status,
       {round_columns_sql(6, "total_quantity", "target_slack", "objective", "standard_quantity", "standard_objective")}
FROM outcomes
"""

# Defines the claims CTE: units worth shipping, their gain, and the wanted, dispatched and carried quantities.
_SHARED_CAP_CTES = f"""
{build_planning_ctes()},
products AS MATERIALIZED (
    SELECT product_id, factory_id,
           if(factory_id IS NULL, NULL, sum(coalesce(usual, 0)) OVER (PARTITION BY factory_id)) AS dispatch,
           0.6 * sum(coalesce(usual, 0)) OVER () AS fleet
    FROM positions
    LEFT JOIN (SELECT product_id, sum(greatest(delivery_ma_6, 0)) AS usual FROM grid GROUP BY 1) USING (product_id)
    LEFT JOIN (SELECT product_id, factory_id FROM ({FACTORY_EXTRACT}) WHERE fact_date = {DAY} GROUP BY 1, 2
               QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sum(qty) DESC, factory_id) = 1)
    USING (product_id)),
gains AS (
    SELECT product_id, unnest([w_target - price, -price]) AS gain, unnest([on_target, x - on_target]) AS wanted
    FROM (SELECT *, greatest(least(units, room), 0) AS x,
                 least(x, greatest(0, target_gap + units - sum(units) OVER (
                     PARTITION BY product_id ORDER BY price, distributor_id, lo))) AS on_target
          FROM filled)),
at_the_gate AS (
    SELECT *, wanted * if(dispatch IS NULL, 1, least(1, greatest(0,
                  1 + (dispatch - sum(wanted) OVER (PARTITION BY factory_id ORDER BY gain DESC))
                      / sum(wanted) OVER (PARTITION BY factory_id, gain)))) AS dispatched
    FROM gains JOIN products USING (product_id) WHERE wanted > 0),
claims AS MATERIALIZED (
    SELECT *, if(dispatched = 0, 0, dispatched * least(1, greatest(0,
                  1 + (fleet - fsum(dispatched) OVER (ORDER BY gain DESC))
                      / fsum(dispatched) OVER (PARTITION BY gain)))) AS carried
    FROM at_the_gate)
"""

PLAN_WITH_SHARED_CAPS = f"""
{_SHARED_CAP_CTES},
outcomes AS (
    SELECT product_id, factory_id, status, coalesce(carried, 0)::DECIMAL(38,7) AS total_quantity,
           greatest(target_gap - coalesce(carried, 0), 0)::DECIMAL(38,7) AS target_slack,
           (objective + coalesce(forgone, 0))::DECIMAL(38,7) AS objective
    FROM products JOIN least USING (product_id) JOIN goals USING (product_id) LEFT JOIN (
        SELECT product_id, fsum(carried) AS carried, fsum(gain * (wanted - carried)) AS forgone FROM claims GROUP BY 1)
    USING (product_id))
SELECT product_id, factory_id, status, {round_columns_sql(6, "total_quantity", "target_slack", "objective")} FROM outcomes
"""

SHARED_CAP_USAGE = f"""
{_SHARED_CAP_CTES},
entries (cap, pool, capacity, gain, wanted, admitted, shipped) AS (
    SELECT 'dispatch', factory_id::VARCHAR, dispatch, gain, wanted, dispatched, carried FROM claims
    UNION ALL SELECT 'fleet', 'all', fleet, gain, dispatched, carried, carried FROM claims
    UNION ALL SELECT 'dispatch', factory_id::VARCHAR, dispatch, 0, 0, 0, 0 FROM products
    UNION ALL SELECT 'fleet', 'all', fleet, 0, 0, 0, 0 FROM products),
pools AS (
    SELECT cap, pool, capacity::DECIMAL(38,5) AS capacity, fsum(wanted)::DECIMAL(38,5) AS wanted,
           fsum(shipped)::DECIMAL(38,5) AS shipped, max(if(admitted < wanted - 1e-9, gain, 0)) AS cutoff_gain
    FROM entries WHERE capacity IS NOT NULL GROUP BY ALL)
SELECT cap, pool, {round_columns_sql(4, "capacity", "wanted", "shipped", "cutoff_gain")} FROM pools
"""

_PAIR_COST_TEMPLATE = """({x} + greatest(demand_gap - {x}, 0) + greatest(delivery_low - {x}, 0)
    + greatest({x} - delivery_high, 0))"""
# Expands each pair into one row per candidate carton.
PLAN_WHOLE_CARTONS = f"""
{build_planning_ctes()},
sizes AS (
    SELECT product_id, delivered_quantity_round_up - delivered_quantity_round_down AS carton_size
    FROM stg_deliveries JOIN dim_product ON rtrim(product_name, ' ') = nullif(rtrim(title, ' '), '')
    WHERE carton_size > 0 GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, carton_size) = 1),
offers AS (
    SELECT product_id, distributor_id, demand_gap, delivery_low, delivery_high, target_gap, supply,
           coalesce(carton_size, 1) AS size,
           unnest(range(0, least(supply, ceil(greatest(demand_gap, delivery_low, target_gap))::BIGINT), size)) AS lo
    FROM model LEFT JOIN sizes USING (product_id) WHERE eligible),
queue AS (
    SELECT *, size * row_number() OVER (PARTITION BY product_id ORDER BY price, lo) AS total
    FROM (SELECT *, {_PAIR_COST_TEMPLATE.format(x="(lo + size)")} - {_PAIR_COST_TEMPLATE.format(x="lo")} AS price FROM offers)),
boxed AS (
    SELECT model.*, coalesce(x, 0) AS x FROM model LEFT JOIN (
        SELECT product_id, distributor_id, sum(size)::BIGINT AS x FROM queue
        WHERE total <= supply AND price < 2 * least(size, greatest(target_gap - total + size, 0)) GROUP BY ALL)
    USING (product_id, distributor_id)),
outcomes AS (
    SELECT s.*, carton_size, least.total_quantity AS standard_quantity, least.objective AS standard_objective
    FROM ({build_scores_sql("boxed")}) s JOIN least USING (product_id) LEFT JOIN sizes USING (product_id))
SELECT product_id, status, carton_size, total_quantity::BIGINT // coalesce(carton_size, 1) AS cartons,
       {round_columns_sql(6, "total_quantity", "objective", "standard_quantity", "standard_objective")}
FROM outcomes
"""
