"""Compare two staged batches of factory inventory at the lot level."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.operators.reshape import get_top_rows
from karvan.schemas import LOT_KEYS


def get_latest_batch_ids(staged: DataFrame, limit: int) -> list[int]:
    """Return up to ``limit`` of the highest batch ids, in ascending order."""
    latest_batches = (
        staged.select("batch_id").distinct().orderBy(F.desc("batch_id")).take(limit)
    )
    return sorted(row.batch_id for row in latest_batches)


def count_by_batch(staged: DataFrame) -> DataFrame:
    """Count rows and distinct factories, products and lots per batch. Key combinations treat null as a value."""
    return staged.groupBy("batch_id").agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("factory_id").alias("distinct_factories"),
        F.count_distinct("product_id").alias("distinct_products"),
        F.count_distinct("product_batch_no").alias("distinct_lots"),
        F.count_distinct(F.struct(*LOT_KEYS)).alias("distinct_combinations"),
    )


def diff_batches(staged: DataFrame, batch_a: int, batch_b: int) -> DataFrame:
    """Return each lot's maximum quantity in each batch, and the delta from ``batch_a`` to ``batch_b``.

    Both sides are computed by conditional aggregation over a single scan, which avoids a join.
    """
    if batch_a is None or batch_b is None:
        raise ConfigurationError("A comparison needs two batch ids")
    in_a = F.col("batch_id") == batch_a
    in_b = F.col("batch_id") == batch_b
    quantity = F.col("on_hand_qty")
    return (
        staged.filter(in_a | in_b)
        .dropna(subset=LOT_KEYS)
        .groupBy(*LOT_KEYS)
        .agg(
            F.zeroifnull(F.max(F.when(in_a, quantity))).alias("qty_a"),
            F.zeroifnull(F.max(F.when(in_b, quantity))).alias("qty_b"),
            (~F.bool_or(in_b)).alias("only_in_a"),
            (~F.bool_or(in_a)).alias("only_in_b"),
        )
        .selectExpr(
            *LOT_KEYS,
            "qty_a",
            "qty_b",
            "qty_b - qty_a as delta",
            "only_in_a",
            "only_in_b"
        )
    )


def summarize_diff(diff: DataFrame) -> DataFrame:
    """Return a single-row summary of how many lots changed and by how much."""
    return diff.selectExpr(
        "count(*) as total_count",
        "count_if(delta != 0) as changed_count",
        "count_if(delta = 0) as unchanged_count",
        "count_if(only_in_a) as only_in_a_count",
        "count_if(only_in_b) as only_in_b_count",
        "min(delta) as min_delta",
        "max(delta) as max_delta",
        "max(abs(delta)) as max_abs_delta",
        "try_divide(sum(abs(delta)), count_if(delta != 0)) as mean_abs_delta",
        "zeroifnull(sum(greatest(delta, 0))) as total_rise",
        "zeroifnull(sum(greatest(-delta, 0))) as total_fall",
    )


def get_largest_differences(diff: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` changed lots, ranked by absolute delta."""
    changed = diff.filter("delta != 0").selectExpr(
        *LOT_KEYS, "qty_a", "qty_b", "delta", "abs(delta) as abs_delta"
    )
    return get_top_rows(changed, [F.desc("abs_delta"), *map(F.asc, LOT_KEYS)], limit)
