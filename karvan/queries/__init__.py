"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` holds the input tables as ``NAME.parquet`` and is never modified. Tables are written to
``warehouse_dir`` and reports to ``output``; each defaults to a new directory in the cluster's scratch space.
Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, and the tests compare their results.
"""

from datetime import date

# Default run date for queries, which never read the system clock.
SNAPSHOT_DATE = date(2025, 6, 5)
