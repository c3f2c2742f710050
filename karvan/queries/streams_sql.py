"""DuckDB SQL equivalents of ``queries.streams``."""

from karvan.queries.audit_sql import BATCH_LEDGER
from karvan.queries.loads_sql import (
    DAY,
    DISTRIBUTOR_EXTRACT,
    FACTORY_EXTRACT,
    REFRESH_SALES_SNAPSHOT,
)

STREAM_SALES_SNAPSHOT = f"""
SELECT product_id, distributor_id, sales_mtd, sales_ma_3, sales_ma_6 FROM ({REFRESH_SALES_SNAPSHOT})
"""

STREAM_ROLLING_SALES = STREAM_SALES_SNAPSHOT

STREAM_DISTRIBUTOR_STOCK = f"""
SELECT product_id, distributor_id, fact_date AS as_of_datetime, sum(qty)::BIGINT AS on_hand_qty
FROM ({DISTRIBUTOR_EXTRACT}) WHERE fact_date <= {DAY} GROUP BY 1, 2, 3
QUALIFY fact_date = max(fact_date) OVER (PARTITION BY product_id, distributor_id)
"""

STREAM_BATCH_LEDGER = BATCH_LEDGER

STREAM_FACTORY_STAGING = f"""
SELECT fact_date AS as_of_datetime, factory_id, count(*) AS staged_rows, sum(qty)::BIGINT AS staged_qty
FROM ({FACTORY_EXTRACT}) GROUP BY ALL
"""
