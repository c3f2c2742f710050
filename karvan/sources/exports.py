"""File exports for users and downstream systems. An export never overwrites an existing path."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.runtime import create_report_df

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def sanitize_filename(name: str) -> str:
    """Replace runs of characters other than word characters and hyphens with an underscore."""
    return re.sub(r"[^\w-]+", "_", name).strip("_") or "unnamed"


def range_partition(rows: DataFrame, keys: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition ``rows`` into roughly ``num_partitions`` partitions by the two numeric columns of ``keys``.

    Spark's global sort would compute the rows twice, once for sampling. Here the boundaries come from ``keys``, a small
    stored table with roughly the same values. If the first column has low cardinality, the second subdivides its ranges.
    """
    if num_partitions <= 1:
        return rows.repartition(1)
    (outer_col, inner_col), outer_values_df = (
        keys.columns,
        keys.select(keys.columns[0]).dropna().distinct(),
    )
    outer_bounds = sorted(row[0] for row in outer_values_df.take(num_partitions + 1))
    inner_bounds = []
    if len(outer_bounds) > num_partitions:
        outer_bounds = _approx_quantiles(outer_values_df, num_partitions)
    elif (num_inner_ranges := num_partitions // max(len(outer_bounds), 1)) > 1:
        inner_bounds = _approx_quantiles(
            keys.select(inner_col).distinct(), num_inner_ranges
        )
    num_inner_ranges = max(len(inner_bounds), 1)
    partition_id = _range_index(
        outer_col, outer_bounds
    ) * num_inner_ranges + _range_index(inner_col, inner_bounds)
    return rows.repartitionById(
        max(len(outer_bounds), 1) * num_inner_ranges, partition_id
    )


def _approx_quantiles(df: DataFrame, num_quantiles: int) -> list[int]:
    probabilities = [i / num_quantiles for i in range(num_quantiles)]
    return sorted(
        set(df.agg(F.percentile_approx(df.columns[0], probabilities)).first()[0] or [])
    )


def _range_index(column: str, lower_bounds: list[int], offset: int = 0) -> Column:
    """Build a binary search for a value's range index. Nulls and values below all bounds map to the first range."""
    if (mid := len(lower_bounds) // 2) == 0:
        return F.lit(offset)
    upper_branch = F.when(
        F.col(column) >= lower_bounds[mid],
        _range_index(column, lower_bounds[mid:], offset + mid),
    )
    return upper_branch.otherwise(_range_index(column, lower_bounds[:mid], offset))


def write_csv(
    rows: DataFrame,
    path: str,
    columns: list[str],
    order_by: list[str],
    folder_per: str | None = None,
    is_dealt: bool = False,
) -> None:
    """Write CSV files that open correctly in spreadsheet applications, including Persian text.

    Part files are written in parallel, each as UTF-8 with a byte-order mark and a header. Read in file name order,
    they are sorted by ``order_by``. ``folder_per`` partitions the output into one folder per value of that column.
    Set ``is_dealt`` if the rows come from ``range_partition``, so they are only sorted within partitions.
    """
    partition_cols = [folder_per] if folder_per else []
    bom_col = rows[columns[0]].alias(BYTE_ORDER_MARK + columns[0])
    sort_fn = rows.sortWithinPartitions if is_dealt else rows.orderBy
    sorted_df = sort_fn(*partition_cols, *order_by).select(
        bom_col, *columns[1:], *partition_cols
    )
    sorted_df.write.partitionBy(*partition_cols).csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines, including null fields in every record."""
    rows.write.json(path, ignoreNullFields=False)


def write_summary(
    spark: SparkSession, records: list[dict], schema: str, path: str
) -> DataFrame:
    """Write a small job summary (e.g. one record per scenario) to a single JSON file and return it as a DataFrame."""
    summary_df = create_report_df(spark, records, schema)
    write_json(summary_df.coalesce(1), path)
    return summary_df
