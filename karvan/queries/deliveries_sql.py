"""DuckDB SQL equivalents of the queries in ``queries.deliveries``."""


def trim_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def mean(total: str, count: str) -> str:
    """Return SQL for a mean of integers, rounded half away from zero to four decimals using integer arithmetic."""
    scaled_mean = f"sign({total}) * ((abs({total})::HUGEINT * 20000 + {count}) // nullif(2 * {count}, 0))"
    return f"(({scaled_mean})::DECIMAL(30,0) * 0.0001)::DECIMAL(18,4)"


NAMED_DELIVERIES = """
SELECT p.product_id, d.distributor_id, s.*
FROM stg_deliveries s
JOIN dim_product p ON rtrim(p.title, ' ') = nullif(rtrim(s.product_name, ' '), '')
JOIN dim_distributor d ON rtrim(d.title, ' ') = nullif(rtrim(s.distributor_name, ' '), '')
"""

RESOLVE_DELIVERY_KEYS = f"""
SELECT product_id, distributor_id, delivery_month, delivered_quantity FROM ({NAMED_DELIVERIES})
WHERE delivery_month IS NOT NULL AND delivered_quantity <> 0 AND rtrim(receipt_status, ' ') = 'رسید شده'
"""

DELIVERY_SNAPSHOT_BY_MONTH = f"""
WITH repeated AS (
    SELECT *, unnest([140310, 140311, 140312, 140401, 140402, 140403]) AS snapshot_yyyymm,
              unnest([140305, 140306, 140307, 140308, 140309, 140310]) AS window_start
    FROM ({RESOLVE_DELIVERY_KEYS})),
recent AS (
    SELECT *, if(delivery_month BETWEEN window_start AND snapshot_yyyymm, delivered_quantity, NULL) AS q
    FROM repeated JOIN dim_date ON jalali_yyyymm = snapshot_yyyymm AND jalali_day = 1)
SELECT snapshot_yyyymm, calendar_date AS snapshot_date, product_id, distributor_id,
       coalesce({mean("sum(q)", "count(q)")}, 0) AS delivered_qty_ma_6, count(q) > 0 AS has_delivery_last_6m
FROM recent GROUP BY 1, 2, 3, 4
"""

# Generate 700 years of Jalali months, anchored on the known first day of 1403, and range-join each date to its month.
JALALI_DATE_PARTS = """
WITH months AS (
    SELECT (n // 12)::INT AS y, (n % 12 + 1)::INT AS m,
           CASE WHEN m <= 6 THEN 31 WHEN m <= 11 OR y % 33 IN (1, 5, 9, 13, 17, 22, 26, 30) THEN 30
                ELSE 29 END AS days
    FROM range(1000 * 12, 1700 * 12) t(n)),
elapsed AS (SELECT *, sum(days) OVER (ORDER BY y, m) - days AS passed FROM months),
dated AS (
    SELECT *, DATE '2024-03-20' + (passed - (SELECT passed FROM elapsed WHERE y = 1403 AND m = 1))::INT AS first
    FROM elapsed),
dates AS (SELECT expiry_date, count(*) AS row_count FROM stg_deliveries GROUP BY 1)
SELECT expiry_date, y AS jalali_year, m AS jalali_month, (expiry_date - first + 1)::INT AS jalali_day,
       y * 100 + m AS jalali_yyyymm, first AS month_start, row_count
FROM dates JOIN dated ON expiry_date >= first AND expiry_date < first + days
"""

SHIFT_DELIVERY_MONTHS = """
WITH typed AS (
    SELECT delivery_month, if(delivery_month >= 1000000, delivery_month // 100, delivery_month) AS m,
           count(*) AS row_count
    FROM stg_deliveries WHERE delivery_month IS NOT NULL GROUP BY 1)
SELECT delivery_month, if(m BETWEEN 100000 AND 999999 AND m % 100 BETWEEN 1 AND 12, m, NULL) AS yyyymm,
       yyyymm - if(yyyymm % 100 > 5, 5, 93) AS window_start,
       yyyymm + if(yyyymm % 100 < 8, 5, 93) AS eligible_through, row_count
FROM typed
"""
