"""DuckDB SQL equivalents of the queries in ``queries.maintenance``."""

from karvan.queries.audit_sql import (
    BATCH_LEDGER,
    READ_EXTRACT_MANIFESTS,
    RECONCILE_BATCHES,
)
from karvan.queries.loads_sql import FACTORY_EXTRACT

COPY_DIMENSIONS = """
WITH sizes AS (
    SELECT 'dim_date' AS table_name, count(*) AS n FROM dim_date
    UNION ALL SELECT 'dim_product', count(*) FROM dim_product
    UNION ALL SELECT 'dim_distributor', count(*) FROM dim_distributor)
SELECT table_name, unnest([1, 2, 3, 4, 5, 6]) AS run_no,
       unnest(['created', 'copied', 'skipped', if(n > 0, 'refused', 'copied'), 'copied', 'copied']) AS outcome,
       n AS source_rows, unnest([0, n, n, n, n, n]) AS target_rows
FROM sizes
"""

PURGE_FAILED_BATCHES = f"""
WITH stored AS (
    SELECT 'stg_factory_inventory' AS table_name, batch_id FROM stg_factory_inventory
    UNION ALL SELECT 'snp_factory_inventory', batch_id FROM snp_factory_inventory)
SELECT table_name, batch_id, coalesce(status = 'FAILED', false) AS purged, count(*) AS rows_before,
       count(*) FILTER (status IS DISTINCT FROM 'FAILED') AS rows_after
FROM stored LEFT JOIN ({BATCH_LEDGER}) USING (batch_id) GROUP BY 1, 2, 3
"""

PURGE_SUPERSEDED_BATCHES = f"""
WITH marked AS (
    SELECT batch_id, status,
           max(batch_id) FILTER (status = 'SUCCESS') OVER (PARTITION BY as_of_datetime, factory_id) AS settled
    FROM stg_factory_inventory LEFT JOIN ({BATCH_LEDGER}) USING (batch_id))
SELECT batch_id, status, count(*) AS staged_rows, count(*) FILTER (batch_id < settled) AS superseded_rows,
       coalesce(status = 'SUCCESS', false) AND superseded_rows = staged_rows AS purged
FROM marked GROUP BY 1, 2
"""

RECONCILE_BEFORE_STAGING = f"""
WITH faults AS (
    SELECT batch_id, string_agg(reason, ',' ORDER BY reason) AS listed FROM ({RECONCILE_BATCHES})
    WHERE staged_rows > 0 OR reason NOT IN ('nothing_staged', 'snapshot_conflict') GROUP BY 1),
landed AS (
    SELECT batch_id, coalesce(listed, '') AS reasons, listed IS NOT NULL AS purged,
           NOT reusable OR reasons LIKE '%query_hash%' AS extract_again,
           (SELECT count(*) FROM stg_factory_inventory t WHERE t.batch_id = m.batch_id) AS staged_before,
           (SELECT count(*) FROM snp_factory_inventory t WHERE t.batch_id = m.batch_id) AS snapshot_before
    FROM ({READ_EXTRACT_MANIFESTS}) m LEFT JOIN faults USING (batch_id) WHERE batch_type = 'FACTORY_INVENTORY')
SELECT *, if(purged, 0, staged_before) AS staged_after, if(purged, 0, snapshot_before) AS snapshot_after FROM landed
"""

MIGRATE_SNAPSHOT_GRAIN = """
SELECT snapshot_date, product_id, sum(on_hand_qty)::BIGINT AS on_hand_qty, max(batch_id) AS batch_id,
       min(created_at) AS created_at
FROM snp_factory_inventory GROUP BY 1, 2
"""

UPSERT_FACTORY_SNAPSHOT = f"""
WITH fresh AS (
    SELECT fact_date AS snapshot_date, factory_id, product_id, sum(qty)::BIGINT AS qty,
           (SELECT coalesce(max(batch_id), 0) + 1 FROM snp_factory_inventory) AS new_batch
    FROM ({FACTORY_EXTRACT}) WHERE fact_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT snapshot_date, factory_id, product_id, coalesce(qty, s.on_hand_qty) AS on_hand_qty,
       coalesce(new_batch, s.batch_id) AS batch_id,
       coalesce(s.created_at, TIMESTAMPTZ '2025-06-05 06:00:00+00') AS created_at,
       CASE WHEN qty IS NULL THEN 'KEEP' WHEN s.batch_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS action
FROM snp_factory_inventory s FULL JOIN fresh USING (snapshot_date, factory_id, product_id)
"""

CLOSE_INTERRUPTED_BATCHES = f"""
SELECT batch_id, batch_type, started_at, if(closed_now, 'FAILED', status) AS status,
       if(closed_now, 'Process interrupted by user', message) AS message, closed_now
FROM (SELECT *, status = 'RUNNING' AND started_at < TIMESTAMPTZ '2025-05-29 00:00:00+00' AS closed_now
      FROM ({BATCH_LEDGER}))
"""

CORRECT_STOCK_HISTORY = f"""
WITH source AS (
    SELECT fact_date AS snapshot_date, factory_id, product_id, sum(qty)::BIGINT AS source_qty
    FROM ({FACTORY_EXTRACT}) WHERE fact_date IN (SELECT snapshot_date FROM snp_factory_inventory) GROUP BY 1, 2, 3),
published AS (FROM snp_factory_inventory SEMI JOIN source USING (snapshot_date, factory_id))
SELECT snapshot_date, factory_id, product_id,
       CASE WHEN batch_id IS NULL THEN 'INSERT' WHEN source_qty IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS action,
       on_hand_qty AS published_qty, source_qty
FROM published FULL JOIN source USING (snapshot_date, factory_id, product_id)
WHERE source_qty IS NULL OR on_hand_qty IS DISTINCT FROM source_qty
"""
