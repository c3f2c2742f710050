"""Salted join for skewed data, where a few hot keys, such as the top-selling product, dominate the larger side."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.runtime import task_count

MAX_HOT_KEYS = 4096
MIN_SALT_ROWS = 16
SALTS_PER_TASK = 16


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join on ``key``, salting hot keys to spread them across tasks.

    The ``MAX_HOT_KEYS`` most frequent keys in ``rows`` are counted and broadcast. Each gets salts in proportion to
    its row count. Only rows of ``other`` that match a hot key are replicated, once per salt.
    """
    key_counts = rows.groupBy(F.col(key).alias("hot_key")).count()
    rows_per_salt = key_counts.agg(F.sum("count")).scalar() / (
        SALTS_PER_TASK * task_count(rows.sparkSession)
    )
    top_keys = (
        key_counts.filter(F.col("count") > MIN_SALT_ROWS)
        .orderBy(F.desc("count"), "hot_key")
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = top_keys.select(
        "hot_key",
        F.ceil(F.col("count") / F.greatest(rows_per_salt, F.lit(MIN_SALT_ROWS))).alias(
            "salts"
        ),
    )

    def with_salt_counts(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("hot_key")), "left"
        )

    num_salts = F.coalesce("salts", F.lit(1))
    salted = with_salt_counts(rows).select(
        *rows.columns, F.pmod(F.xxhash64(*rows.columns), num_salts).alias("salt")
    )
    replicated = with_salt_counts(other).select(
        *other.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    )
    right_cols = (
        []
        if how in ("left_semi", "left_anti")
        else [name for name in other.columns if name != key]
    )
    return salted.join(replicated, [key, "salt"], how).select(
        *rows.columns, *right_cols
    )
