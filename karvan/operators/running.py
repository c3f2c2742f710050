"""Running totals for skewed keys that may have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from karvan.runtime import materialize, task_count


def running_totals(
    df: DataFrame, key: str, order_by: Sequence[Column], value_column: str
) -> DataFrame:
    """Add ``before``, the exclusive running sum of ``value_column`` per ``key``. Both columns must be non-null.

    The materialized input ``df`` is range-partitioned into one partition per task, whose id is added as ``run``.
    A large key spans several partitions. Each is summed independently and offset by the preceding partitions' totals.
    """
    range_partitioned = df.repartitionByRange(
        task_count(df.sparkSession), F.col(key), *order_by
    )
    partitioned = materialize(
        range_partitioned.withColumn("run", F.spark_partition_id())
    )
    totals = partitioned.groupBy(key, "run").agg(F.sum(value_column).alias("total"))
    offset = F.sum("total").over(Window.partitionBy(key).orderBy("run")) - F.col(
        "total"
    )
    with_offsets = partitioned.join(
        totals.select(key, "run", offset.alias("before")), [key, "run"]
    )
    preceding_rows = (
        Window.partitionBy(key, "run")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return with_offsets.withColumn(
        "before",
        F.col("before") + F.zeroifnull(F.sum(value_column).over(preceding_rows)),
    )
