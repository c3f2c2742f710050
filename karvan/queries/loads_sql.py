"""DuckDB SQL equivalents of the queries in ``queries.loads``."""

from karvan.queries.audit_sql import RECONCILE_BATCHES
from karvan.queries.deliveries_sql import RESOLVE_DELIVERY_KEYS, mean

DAY = "DATE '2025-06-05'"
HIGH_WATER_MARK = "(SELECT max(as_of_datetime) FROM stg_factory_inventory)"

_FACTORY_ROWS = "SELECT * FROM inventory_fact WHERE factory_id IS NOT NULL AND product_id IS NOT NULL"
_KEYS_NOT_NULL = (
    "distributor_id IS NOT NULL AND center_id IS NOT NULL AND product_id IS NOT NULL"
)
_REGULAR_STOCK_FILTER = "qty <> 0 AND rtrim(status, ' ') IN ('موجودي', 'در راه')"

FACTORY_EXTRACT = f"{_FACTORY_ROWS} AND qty <> 0"
DISTRIBUTOR_EXTRACT = (
    f"SELECT * FROM inventory_fact WHERE {_KEYS_NOT_NULL} AND {_REGULAR_STOCK_FILTER}"
)
VALID_SALES = f"SELECT * FROM sales_fact WHERE {_KEYS_NOT_NULL} AND qty <> 0"


def sales_snapshots_sql(dates_sql: str) -> str:
    """Return SQL for the sales snapshot on each date in ``dates_sql``, a SQL list of dates in Jalali month 140403."""

    def moving_average_sql(months: int) -> str:
        recency_filter = f"FILTER (jalali_yyyymm < 140403 AND recency <= {months})"
        return f"{mean(f'sum(sold) {recency_filter}', f'count(*) {recency_filter}')} AS sales_ma_{months}"

    return f"""
    WITH months AS (
        SELECT snapshot_date, product_id, distributor_id, jalali_yyyymm, sum(qty) AS sold
        FROM (SELECT *, unnest({dates_sql})::DATE AS snapshot_date FROM ({VALID_SALES}))
        JOIN dim_date ON calendar_date = fact_date
        WHERE fact_date BETWEEN date_trunc('month', snapshot_date) - INTERVAL 6 MONTH AND snapshot_date
        GROUP BY ALL),
    ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY snapshot_date, product_id, distributor_id, jalali_yyyymm < 140403
            ORDER BY jalali_yyyymm DESC) AS recency
        FROM months)
    SELECT snapshot_date, product_id, distributor_id,
           sum(if(jalali_yyyymm = 140403, sold, 0))::BIGINT AS sales_mtd, {moving_average_sql(3)}, {moving_average_sql(6)}
    FROM ranked GROUP BY 1, 2, 3
    """


STAGE_INVENTORY_INCREMENTAL = f"""
SELECT factory_id, product_id, product_batch_no, fact_date AS as_of_datetime, qty AS on_hand_qty,
       if(mark IS NULL, 'FULL', 'INCREMENTAL') AS load_type, mark + 1 AS since_date
FROM (SELECT *, {HIGH_WATER_MARK} AS mark FROM ({FACTORY_EXTRACT})) WHERE mark IS NULL OR fact_date > mark
"""

STAGE_DISTRIBUTOR_INVENTORY_RAW = f"""
SELECT distributor_id, center_id, product_id, product_batch_no, fact_date AS as_of_datetime,
       qty AS on_hand_qty, coalesce({_REGULAR_STOCK_FILTER}, false) AS in_regular_extract
FROM inventory_fact WHERE {_KEYS_NOT_NULL}
"""

STAGE_DAILY_SALES = f"""
SELECT product_id, distributor_id, fact_date AS as_of_datetime, sum(qty)::BIGINT AS sales_qty
FROM ({VALID_SALES}) WHERE fact_date BETWEEN DATE '2024-12-01' AND {DAY} GROUP BY ALL
"""

STAGE_YEARLY_TARGETS = f"""
SELECT product_id, target_year, target_month, sum(target_quantity)::BIGINT AS target_quantity,
       {DAY} AS as_of_datetime
FROM target_fact
WHERE target_year = 1404 AND product_id IS NOT NULL AND target_month IS NOT NULL
  AND target_quantity IS NOT NULL
GROUP BY 1, 2, 3
"""

REFRESH_FACTORY_INVENTORY = f"""
SELECT as_of_datetime AS snapshot_date, product_id, sum(on_hand_qty)::BIGINT AS on_hand_qty
FROM ({STAGE_INVENTORY_INCREMENTAL}) WHERE as_of_datetime = {DAY} GROUP BY ALL
"""

FACTORY_STOCK = f"""
SELECT product_id, sum(qty)::BIGINT AS on_hand_qty FROM ({FACTORY_EXTRACT}) WHERE fact_date = {DAY} GROUP BY 1
"""

REFRESH_FACTORY_INVENTORY_DIRECT = f"""
SELECT fact_date AS snapshot_date, product_id, sum(qty)::BIGINT AS on_hand_qty
FROM ({_FACTORY_ROWS}) WHERE fact_date = {DAY} GROUP BY ALL
"""

REFRESH_DISTRIBUTOR_INVENTORY = f"""
SELECT fact_date AS snapshot_date, product_id, distributor_id, sum(qty)::BIGINT AS on_hand_qty
FROM ({DISTRIBUTOR_EXTRACT}) WHERE fact_date = {DAY} GROUP BY ALL
"""

REFRESH_SALES_SNAPSHOT = f"""
SELECT DATE '2025-05-22' AS snapshot_month, product_id, distributor_id, 1404 AS jalali_year,
       3 AS jalali_month, sales_mtd, sales_ma_3, sales_ma_6
FROM ({sales_snapshots_sql(f"[{DAY}]")})
"""

REFRESH_TARGET_SNAPSHOT = f"""
SELECT as_of_datetime AS snapshot_date, product_id, target_year, target_month, target_quantity
FROM ({STAGE_YEARLY_TARGETS}) WHERE target_month = 3
"""

PUBLISH_STAGED_DELIVERIES = f"""
SELECT {DAY} AS snapshot_date, product_id, distributor_id,
       coalesce({mean("sum(q)", "count(q)")}, 0) AS delivered_qty_ma_6, count(q) > 0 AS has_delivery_last_6m
FROM (SELECT *, if(delivery_month BETWEEN 140310 AND 140403, delivered_quantity, NULL) AS q
      FROM ({RESOLVE_DELIVERY_KEYS}))
GROUP BY product_id, distributor_id
"""

_LOAD_WINDOW_AGGREGATES = "count(*) AS row_count, min(as_of_datetime) AS first_date, max(as_of_datetime) AS last_date"
LOAD_WINDOW_PREVIEW = f"""
WITH candidates AS (SELECT fact_date AS as_of_datetime FROM ({FACTORY_EXTRACT}))
SELECT 'full' AS load_mode, NULL::DATE AS since_date, {_LOAD_WINDOW_AGGREGATES} FROM candidates
UNION ALL SELECT 'single_date', {DAY}, {_LOAD_WINDOW_AGGREGATES} FROM candidates WHERE as_of_datetime = {DAY}
UNION ALL SELECT 'incremental', {HIGH_WATER_MARK} + 1, {_LOAD_WINDOW_AGGREGATES} FROM ({STAGE_INVENTORY_INCREMENTAL})
"""

READ_SOURCE_QUERY = """
SELECT factory_id, product_id, product_batch_no, fact_date AS as_of_datetime, qty AS on_hand_qty
FROM inventory_fact WHERE fact_date >= DATE '2025-05-29'
"""

PUBLISH_STAGED_BATCH = f"""
WITH newest AS (FROM stg_factory_inventory QUALIFY batch_id = max(batch_id) OVER ())
SELECT as_of_datetime AS snapshot_date, product_id, sum(on_hand_qty)::BIGINT AS on_hand_qty, batch_id
FROM newest
WHERE as_of_datetime = (SELECT max(as_of_datetime) FROM newest) AND product_id IS NOT NULL
  AND batch_id NOT IN (SELECT batch_id FROM ({RECONCILE_BATCHES}))
GROUP BY ALL
"""

_SLICE_AGGREGATES = "count(*) AS n, sum(qty) AS qty, list_sort(list([product_id::TEXT, product_batch_no, qty::TEXT])) AS content"

RESTAGE_CHANGED_STOCK = f"""
WITH source AS (SELECT fact_date AS day, factory_id, {_SLICE_AGGREGATES} FROM ({FACTORY_EXTRACT}) GROUP BY 1, 2),
staged AS (
    SELECT as_of_datetime AS day, factory_id, {_SLICE_AGGREGATES}
    FROM (SELECT *, on_hand_qty AS qty FROM stg_factory_inventory
          QUALIFY batch_id = max(batch_id) OVER (PARTITION BY as_of_datetime, factory_id))
    GROUP BY 1, 2)
SELECT coalesce(s.day, t.day) AS as_of_datetime, coalesce(s.factory_id, t.factory_id) AS factory_id,
       CASE WHEN t.n IS NULL THEN 'new' WHEN s.n IS NULL THEN 'orphaned'
            WHEN s.content IS DISTINCT FROM t.content THEN 'changed' ELSE 'unchanged' END AS action,
       coalesce(t.n, 0) AS rows_before, coalesce(t.qty, 0)::BIGINT AS qty_before,
       coalesce(s.n, t.n) AS rows_after, coalesce(s.qty, t.qty, 0)::BIGINT AS qty_after
FROM source s FULL JOIN staged t
  ON s.day IS NOT DISTINCT FROM t.day AND s.factory_id IS NOT DISTINCT FROM t.factory_id
"""
