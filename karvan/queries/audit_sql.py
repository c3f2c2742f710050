"""DuckDB SQL equivalents of the queries in ``queries.audit``."""

_STARTS = "SELECT * FROM batch_events WHERE event_kind = 'START' AND trim(batch_type, ' ') <> ''"
_FINISHES = (
    "SELECT * FROM batch_events WHERE event_kind = 'FINISH' AND trim(status, ' ') <> ''"
)

BATCH_LEDGER = f"""
SELECT batch_id, s.batch_type, s.triggered_by, s.query_hash, s.event_at AS started_at,
       f.event_at AS finished_at, coalesce(f.status, 'RUNNING') AS status, f.message
FROM ({_STARTS} QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY event_at, event_id) = 1) s
LEFT JOIN ({_FINISHES}
           QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY event_at DESC, event_id DESC) = 1) f
USING (batch_id)
"""

REJECTED_LEDGER_EVENTS = f"""
SELECT DISTINCT event_id, batch_id, event_kind, event_at,
       CASE WHEN event_kind = 'START' THEN 'blank_batch_type' WHEN event_kind <> 'FINISH' THEN 'unknown_kind'
            WHEN trim(status, ' ') <> '' THEN 'never_started' ELSE 'blank_status' END AS reason
FROM (FROM batch_events EXCEPT {_STARTS} EXCEPT {_FINISHES} AND batch_id IN (SELECT batch_id FROM ({_STARTS})))
"""

READ_EXTRACT_MANIFESTS = """
WITH parsed AS (SELECT *, try_cast(if(json_valid(manifest_json), manifest_json, NULL) AS JSON) AS j
                FROM extract_manifests)
SELECT batch_id, batch_type, coalesce(json_type(j) = 'OBJECT', false) AS readable,
       try_cast(j ->> 'batch_id' AS BIGINT) AS manifest_batch_id, j ->> 'batch_type' AS manifest_batch_type,
       j ->> 'status' AS status, j ->> 'extract_query_hash' AS extract_query_hash,
       try_cast(j ->> 'row_count' AS BIGINT) AS row_count,
       try_cast(j ->> 'source_row_count' AS BIGINT) AS source_row_count,
       j ->> 'last_verified_step' AS last_verified_step,
       try_cast(j ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
       if(json_type(j, 'column_names') = 'ARRAY', json_array_length(j, 'column_names'), NULL)::INT
           AS column_count,
       coalesce(status = 'EXTRACT_COMPLETE' AND extract_query_hash <> ''
                AND last_verified_step IN ('source_cache', 'staging'), false) AS reusable
FROM parsed
"""

_MANIFESTS = (
    f"SELECT * FROM ({READ_EXTRACT_MANIFESTS}) WHERE batch_type = 'FACTORY_INVENTORY'"
)
_STAGED_ROWS = "(SELECT count(*) FROM stg_factory_inventory t WHERE t.batch_id = b.batch_id) AS staged_rows"

RECONCILE_BATCHES = f"""
WITH manifests AS ({_MANIFESTS}),
batches AS (
    SELECT batch_id, {_STAGED_ROWS},
           (SELECT count(*) FROM snp_factory_inventory t WHERE t.batch_id = b.batch_id) AS snapshot_rows
    FROM (SELECT batch_id FROM stg_factory_inventory UNION SELECT batch_id FROM snp_factory_inventory
          UNION SELECT batch_id FROM manifests) b),
checked AS (
    SELECT batch_id, unnest([
        if(l.started_at IS NULL, 'not_in_ledger', NULL),
        if(l.batch_type <> 'FACTORY_INVENTORY', 'ledger_type', NULL),
        if(manifest_batch_id <> batch_id, 'manifest_id', NULL),
        if(manifest_batch_type <> 'FACTORY_INVENTORY', 'manifest_type', NULL),
        if(extract_query_hash <> query_hash AND '' NOT IN (extract_query_hash, query_hash), 'query_hash', NULL),
        if(staged_rows > 0 AND staged_rows <> row_count, 'row_count', NULL),
        if(staged_rows = 0, 'nothing_staged', NULL),
        if(snapshot_rows > 0 AND (staged_rows = 0 OR staged_rows <> row_count), 'snapshot_conflict', NULL)
    ]) AS reason, staged_rows, snapshot_rows
    FROM batches LEFT JOIN manifests USING (batch_id) LEFT JOIN ({BATCH_LEDGER}) l USING (batch_id))
SELECT * FROM checked WHERE reason IS NOT NULL
"""

VERIFY_LOAD_COUNTS = f"""
SELECT *, CASE WHEN source_rows IS NULL OR landed_rows IS NULL THEN 'unverified'
               WHEN source_rows <> landed_rows THEN 'source_mismatch'
               WHEN staged_rows <> landed_rows THEN 'staging_mismatch' ELSE 'ok' END AS verdict
FROM (SELECT batch_id, source_row_count AS source_rows, row_count AS landed_rows, {_STAGED_ROWS}
      FROM ({_MANIFESTS}) b WHERE status = 'EXTRACT_COMPLETE')
"""

COMPARE_BATCHES = """
WITH ranked AS (SELECT *, dense_rank() OVER (ORDER BY batch_id DESC) AS age FROM stg_factory_inventory),
lots AS (
    SELECT age, factory_id, product_id, product_batch_no, max(on_hand_qty) AS qty FROM ranked
    WHERE factory_id IS NOT NULL AND product_id IS NOT NULL AND product_batch_no IS NOT NULL
      AND (SELECT max(age) FROM ranked) >= 2
    GROUP BY ALL)
SELECT factory_id, product_id, product_batch_no, coalesce(a.qty, 0) AS qty_a, coalesce(b.qty, 0) AS qty_b,
       qty_b - qty_a AS delta, b.age IS NULL AS only_in_a, a.age IS NULL AS only_in_b
FROM (FROM lots WHERE age = 2) a
FULL JOIN (FROM lots WHERE age = 1) b USING (factory_id, product_id, product_batch_no)
"""

BATCH_DIFF_SUMMARY = f"""
SELECT count(*) AS total_count, count(*) FILTER (delta <> 0) AS changed_count,
       count(*) FILTER (delta = 0) AS unchanged_count, count(*) FILTER (only_in_a) AS only_in_a_count,
       count(*) FILTER (only_in_b) AS only_in_b_count, min(delta) AS min_delta, max(delta) AS max_delta,
       max(abs(delta)) AS max_abs_delta, avg(abs(delta)) FILTER (delta <> 0) AS mean_abs_delta,
       coalesce(sum(delta) FILTER (delta > 0), 0)::BIGINT AS total_rise,
       coalesce(-sum(delta) FILTER (delta < 0), 0)::BIGINT AS total_fall
FROM ({COMPARE_BATCHES})
"""

TOP_BATCH_DIFFERENCES = f"""
SELECT row_number() OVER (ORDER BY abs(delta) DESC, factory_id, product_id, product_batch_no)::INT AS rank_no,
       factory_id, product_id, product_batch_no, qty_a, qty_b, delta, abs(delta) AS abs_delta
FROM ({COMPARE_BATCHES}) WHERE delta <> 0 QUALIFY rank_no <= 100
"""

BATCH_COUNTS = """
SELECT batch_id, count(*) AS total_rows, count(DISTINCT factory_id) AS distinct_factories,
       count(DISTINCT product_id) AS distinct_products, count(DISTINCT product_batch_no) AS distinct_lots,
       count(DISTINCT (factory_id, product_id, product_batch_no)) AS distinct_combinations
FROM stg_factory_inventory GROUP BY 1
"""

SNAPSHOT_KEY_VIOLATIONS = """
SELECT batch_id, as_of_datetime, factory_id, product_id, product_batch_no,
       if(as_of_datetime IS NULL OR factory_id IS NULL OR product_id IS NULL OR product_batch_no IS NULL,
          'null_key', 'repeated_key') AS problem,
       count(*) AS row_count
FROM stg_factory_inventory GROUP BY 1, 2, 3, 4, 5 HAVING problem = 'null_key' OR row_count > 1
"""

MISSED_INVENTORY_ROWS = """
SELECT fact_date, factory_id, product_id, product_batch_no, count(*) AS source_rows,
       sum(qty)::BIGINT AS missed_qty
FROM inventory_fact f
WHERE factory_id IS NOT NULL AND product_id IS NOT NULL AND qty <> 0
  AND fact_date <= (SELECT max(as_of_datetime) FROM stg_factory_inventory)
  AND NOT EXISTS (
      FROM stg_factory_inventory s
      WHERE s.as_of_datetime = f.fact_date AND s.factory_id = f.factory_id AND s.product_id = f.product_id
        AND s.product_batch_no IS NOT DISTINCT FROM f.product_batch_no)
GROUP BY ALL
"""

_DATES = """count(fact_date) AS row_count, count(DISTINCT fact_date) AS distinct_dates,
    min(fact_date) AS first_date, max(fact_date) AS last_date FROM inventory_fact"""
PROFILE_SOURCE = f"""
SELECT 'FULL LOAD' AS load_type, NULL::DATE AS since_date, {_DATES}
UNION ALL
SELECT 'INCREMENTAL LOAD (from 2025-05-29)', DATE '2025-05-29', {_DATES} WHERE fact_date >= DATE '2025-05-29'
"""

SOURCE_DAILY_COUNTS = """
SELECT fact_date, count(*) AS row_count, fact_date >= DATE '2025-05-29' AS in_look_back
FROM inventory_fact WHERE fact_date IS NOT NULL GROUP BY 1
"""

_DISTINCT = """count(*) AS row_count, count(DISTINCT product_id) AS products,
    count(DISTINCT product_id || '/' || product_batch_no) AS lots,
    count(DISTINCT product_id || '/' || distributor_id) AS pairs
    FROM inventory_fact WHERE fact_date IS NOT NULL"""
EXACT_SOURCE_CARDINALITY = f"""
SELECT 'day' AS grain, fact_date, {_DISTINCT} GROUP BY fact_date UNION ALL SELECT 'all', NULL, {_DISTINCT}
"""

LATEST_SOURCE_ROWS = """
SELECT row_number() OVER (ORDER BY fact_date DESC, factory_id, product_id, product_batch_no, qty)::INT
           AS rank_no,
       factory_id, product_id, product_batch_no, fact_date AS as_of_datetime, qty AS on_hand_qty
FROM inventory_fact WHERE fact_date IS NOT NULL QUALIFY rank_no <= 100
"""

LATEST_STAGED_ROWS = """
SELECT batch_id, row_number() OVER newest::INT AS rank_no, ingested_at, factory_id, product_id,
       product_batch_no, as_of_datetime, on_hand_qty
FROM stg_factory_inventory
WINDOW newest AS (PARTITION BY batch_id ORDER BY ingested_at DESC, factory_id, product_id, product_batch_no,
                                                 as_of_datetime, on_hand_qty)
QUALIFY rank_no <= 100
"""

PROFILE_STAGING = """
SELECT if(grouping(batch_id) = 1, 'all', 'batch') AS grain, batch_id, count(*) AS row_count,
       count(DISTINCT batch_id) AS batch_count, min(ingested_at) AS first_ingested,
       max(ingested_at) AS last_ingested, min(as_of_datetime) AS first_date, max(as_of_datetime) AS last_date,
       count(*) FILTER (factory_id IS NULL OR product_id IS NULL) AS null_key_rows,
       count(*) FILTER (on_hand_qty < 0) AS negative_rows,
       coalesce(batch_id = max(batch_id) OVER (), false) AS is_newest
FROM stg_factory_inventory GROUP BY ROLLUP (batch_id)
"""

PROFILE_SNAPSHOT = """
SELECT snapshot_date, count(*) AS row_count, count(DISTINCT product_id) AS product_count,
       sum(on_hand_qty)::BIGINT AS total_on_hand_qty
FROM snp_factory_inventory GROUP BY 1
"""

EXPLAIN_STOCK_CHANGES = """
WITH sides AS (
    SELECT fact_date AS as_of_datetime, factory_id, product_id, product_batch_no, qty, true AS fresh
    FROM inventory_fact WHERE factory_id IS NOT NULL AND product_id IS NOT NULL AND qty <> 0
    UNION ALL
    SELECT as_of_datetime, factory_id, product_id, product_batch_no, on_hand_qty, false FROM stg_factory_inventory
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY as_of_datetime, factory_id)),
shared AS (SELECT * FROM sides QUALIFY count(DISTINCT fresh) OVER (PARTITION BY as_of_datetime, factory_id) = 2)
SELECT as_of_datetime, factory_id, product_id, product_batch_no,
       CASE WHEN bool_and(fresh) THEN 'late' WHEN bool_or(fresh) THEN 'corrected' ELSE 'withdrawn' END AS change,
       count(*) FILTER (fresh) AS source_rows, coalesce(sum(qty) FILTER (fresh), 0)::BIGINT AS source_qty,
       count(*) FILTER (NOT fresh) AS staged_rows, coalesce(sum(qty) FILTER (NOT fresh), 0)::BIGINT AS staged_qty
FROM shared GROUP BY 1, 2, 3, 4
HAVING list_sort(list(qty) FILTER (fresh)) IS DISTINCT FROM list_sort(list(qty) FILTER (NOT fresh))
"""

DIFF_STAGED_STOCK = """
WITH sides AS (
    SELECT factory_id, product_id, product_batch_no, fact_date AS as_of_datetime, qty AS on_hand_qty, true AS fresh
    FROM inventory_fact WHERE factory_id IS NOT NULL AND product_id IS NOT NULL AND qty <> 0
    UNION ALL
    SELECT factory_id, product_id, product_batch_no, as_of_datetime, on_hand_qty, false FROM stg_factory_inventory
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY as_of_datetime, factory_id))
SELECT * EXCLUDE (fresh), count(*) FILTER (fresh) AS expected_rows, count(*) FILTER (NOT fresh) AS found_rows
FROM sides GROUP BY ALL HAVING expected_rows <> found_rows
"""
