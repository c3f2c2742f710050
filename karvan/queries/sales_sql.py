"""DuckDB SQL equivalents of ``queries.sales``."""

from karvan.queries.deliveries_sql import mean
from karvan.queries.loads_sql import (
    DAY,
    FACTORY_STOCK,
    REFRESH_DISTRIBUTOR_INVENTORY,
    VALID_SALES,
    sales_snapshots_sql,
)

MONTHLY_SALES = f"""
SELECT product_id, distributor_id, d.jalali_yyyymm, f.calendar_date AS month_start,
       sum(qty)::BIGINT AS sales_qty
FROM ({VALID_SALES}) JOIN dim_date d ON d.calendar_date = fact_date
JOIN dim_date f ON f.jalali_yyyymm = d.jalali_yyyymm AND f.jalali_day = 1
GROUP BY ALL
"""

SALES_MOVING_AVERAGES = f"""
SELECT product_id, distributor_id, jalali_yyyymm, sales_qty,
       {mean("sum(sales_qty) OVER three", "count(*) OVER three")} AS sales_ma_3,
       {mean("sum(sales_qty) OVER six", "count(*) OVER six")} AS sales_ma_6
FROM ({MONTHLY_SALES})
WINDOW pair AS (PARTITION BY product_id, distributor_id ORDER BY jalali_yyyymm),
       three AS (pair ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       six AS (pair ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
"""

SALES_SNAPSHOT_BACKFILL = sales_snapshots_sql(
    f"generate_series(DATE '2025-05-22', {DAY}, INTERVAL 1 DAY)"
)

SALES_TRENDS = f"""
WITH recent AS (FROM ({MONTHLY_SALES}) WHERE jalali_yyyymm BETWEEN 140309 AND 140402),
points AS (
    SELECT product_id, distributor_id, x, coalesce(sales_qty, 0) AS y
    FROM (SELECT *, unnest([140309, 140310, 140311, 140312, 140401, 140402]) AS jalali_yyyymm,
                 unnest(range(1, 7)) AS x
          FROM (SELECT DISTINCT product_id, distributor_id FROM recent))
    LEFT JOIN recent USING (product_id, distributor_id, jalali_yyyymm))
SELECT product_id, distributor_id, regr_slope(y, x) AS slope,
       greatest(regr_intercept(y, x) + 7 * slope, 0) AS forecast
FROM points GROUP BY 1, 2
"""

DEMAND_TREND_FORECAST = f"""
SELECT product_id, distributor_id, round(slope, 6) + 0.0 AS slope, round(forecast, 6) AS forecast
FROM ({SALES_TRENDS})
"""

HELD_OUT_SALES = f"""
SELECT product_id, distributor_id, sum(if(jalali_yyyymm = 140402, sales_qty, 0))::BIGINT AS actual,
       sum(if(jalali_yyyymm IN (140311, 140312, 140401), sales_qty, 0)) / 3 AS baseline
FROM ({MONTHLY_SALES}) GROUP BY 1, 2 HAVING bool_or(jalali_yyyymm BETWEEN 140301 AND 140401)
"""

DAYS_OF_SUPPLY = f"""
WITH held AS (SELECT product_id, sum(on_hand_qty) AS held FROM ({REFRESH_DISTRIBUTOR_INVENTORY}) GROUP BY 1),
sold AS (SELECT product_id, sum(qty) AS sold FROM ({VALID_SALES})
         WHERE fact_date BETWEEN DATE '2025-05-09' AND {DAY} GROUP BY 1)
SELECT product_id, coalesce(on_hand_qty, 0) AS factory_stock, coalesce(held, 0)::BIGINT AS distributor_stock,
       coalesce(sold, 0)::BIGINT AS sales_28d,
       if(sales_28d > 0, factory_stock / (sales_28d / 28), NULL) AS factory_days,
       if(sales_28d > 0, distributor_stock / (sales_28d / 28), NULL) AS distributor_days
FROM ({FACTORY_STOCK}) FULL JOIN held USING (product_id) FULL JOIN sold USING (product_id)
"""

LATEST_FACTORY_STOCK = """
SELECT snapshot_date, product_id, sum(on_hand_qty)::BIGINT AS on_hand_qty FROM snp_factory_inventory
WHERE snapshot_date = (SELECT max(snapshot_date) FROM snp_factory_inventory) GROUP BY 1, 2
"""
