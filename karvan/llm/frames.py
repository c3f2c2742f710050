"""Skew-aware joins and row numbering, temporary work tables, and helpers for passing input columns through."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from karvan.runtime import materialize, new_scratch_path, task_count, write_parquet
from karvan.sources.files import OwnLocation

MAX_BROADCAST_ENTRIES = 500_000
MAX_HOT_KEYS = 4096
MIN_HOT_ROWS = 64
# A group of up to this many rows is never worth splitting.
SMALL_GROUP_ROWS = 1024

type Store = Callable[[DataFrame], DataFrame]


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that writes DataFrames to a new directory in shared scratch space, which is deleted on exit."""
    work_dir = OwnLocation(spark, new_scratch_path(spark, "work"))
    try:
        yield lambda rows: write_parquet(rows, work_dir.new_folder("rows").uri)
    finally:
        work_dir.remove()


def pack_row() -> Column:
    """Pack all columns into a struct named ``row`` to avoid name collisions."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, extra_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``row`` struct and add ``extra_columns``, replacing any existing columns with the same names."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    columns |= {
        name.lower(): value.alias(name) for name, value in extra_columns.items()
    }
    return rows.select(*columns.values())


def by_name(names: Iterable[str]) -> dict[str, Column]:
    """Map column names to column references, in the format that ``unpack_row`` expects."""
    return {name: F.col(name) for name in names}


def skew_aware_left_join(
    rows: DataFrame, table: DataFrame, key: str, uses: str, salt_by: str | Column
) -> DataFrame:
    """Left join ``rows`` to a materialized lookup ``table`` that is unique on ``key``, mitigating key skew.

    The table's ``uses`` column holds the number of rows that reference each key. The ``MAX_HOT_KEYS`` most frequent
    entries are broadcast. Rows with a hot or null key go through the shuffle join on a hash of ``salt_by``
    instead, so no shuffled key accounts for more than ``1 / MAX_HOT_KEYS`` of the counted rows.
    """
    entry = F.struct(*(name for name in table.columns if name != key))
    hot_entries = (
        table.filter(F.col(uses) >= MIN_HOT_ROWS)
        .orderBy(F.desc(uses), key)
        .limit(MAX_HOT_KEYS)
    )
    key_type = table.schema[key].dataType
    salted_key = F.xxhash64(salt_by)
    if key_type != LongType():
        salted_key = salted_key.cast("string").cast(key_type)
    is_cold = F.col("_hot").isNull() & F.col(key).isNotNull()
    return (
        rows.join(
            F.broadcast(hot_entries.select(key, entry.alias("_hot"))), key, "left"
        )
        .withColumn("_probe", F.when(is_cold, F.col(key)).otherwise(salted_key))
        .join(
            table.select(F.col(key).alias("_probe"), entry.alias("_cold")),
            "_probe",
            "left",
        )
        .withColumn("_entry", F.when(is_cold, F.col("_cold")).otherwise(F.col("_hot")))
        .select(*rows.columns, "_entry.*")
    )


def get_rows_per_task(spark: SparkSession, total_rows: int) -> float:
    """Return the target row count per task. A group with more rows is considered hot."""
    return max(SMALL_GROUP_ROWS, total_rows / task_count(spark))


def find_hot_keys(
    rows: DataFrame, key: str, count_alias: str | None = None
) -> DataFrame:
    """Return the ``key`` values with more than ``SMALL_GROUP_ROWS`` rows, limited to the top ``MAX_HOT_KEYS``."""
    key_counts = rows.groupBy(key).count().filter(F.col("count") > SMALL_GROUP_ROWS)
    hot_keys = key_counts.orderBy(F.desc("count"), key).limit(MAX_HOT_KEYS)
    return hot_keys.toDF(key, count_alias) if count_alias else hot_keys.select(key)


def add_hot_key_row_numbers(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Add a consecutive, zero-based row ``number`` per ``key``, for a few keys that are too large for a window.

    Rows are range-partitioned into one sorted run per task, by ``order_by`` and then by content hash. Even identical
    rows are spread across partitions. Only one offset per partition and key is broadcast. Keys must not be null.
    """
    content_hash = F.xxhash64(F.struct("*").cast("string")).alias("_content")
    with_row_ids = materialize(
        rows.select("*", content_hash, F.monotonically_increasing_id().alias("_place"))
    )
    sort_columns = [key, *order_by, "_content", "_place"]
    runs = with_row_ids.repartitionByRange(
        task_count(rows.sparkSession), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    runs = materialize(
        runs.withColumns(
            {"_run": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
        )
    )

    run_stats = runs.groupBy(key, "_run").agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(key).orderBy("_run")
    ) - F.col("_rows")
    offsets = run_stats.select(
        key, "_run", (preceding_rows - F.col("_first")).alias("_offset")
    )
    row_number = (F.col("_place") + F.col("_offset")).alias("number")
    return runs.join(F.broadcast(offsets), [key, "_run"]).select(
        *rows.columns, row_number
    )


def add_row_numbers(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Add a consecutive, zero-based ``number`` per ``key``, sorted by ``order_by``, and the key's count as ``rows``.

    Hot keys are numbered across all tasks, and the rest with a window function. The input must be materialized, and
    keys must not be null.
    """
    key_window = Window.partitionBy(key)
    hot_keys = materialize(find_hot_keys(rows, key, "rows"))
    window_columns = {
        "number": F.row_number().over(key_window.orderBy(*order_by)).cast("long") - 1,
        "rows": F.count("*").over(key_window),
    }
    if hot_keys.isEmpty():
        return rows.withColumns(window_columns)
    hot_rows = add_hot_key_row_numbers(
        rows.join(F.broadcast(hot_keys), key), key, *order_by
    )
    return (
        rows.join(F.broadcast(hot_keys), key, "left_anti")
        .withColumns(window_columns)
        .unionByName(hot_rows)
    )


def salt_hot_hashes(rows: DataFrame) -> DataFrame:
    """Salt hot ``lot`` hashes, such as those of heavily duplicated rows, so that each affected row gets its own."""
    hot_keys = F.broadcast(materialize(find_hot_keys(rows, "lot")))
    salted = add_hot_key_row_numbers(
        rows.join(hot_keys, "lot", "left_semi"), "lot"
    ).withColumn("lot", F.xxhash64("lot", "number"))
    return rows.join(hot_keys, "lot", "left_anti").unionByName(salted.drop("number"))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow table (e.g. ids) of up to ``MAX_BROADCAST_ENTRIES`` rows to avoid shuffling the wide side.

    ``row_count`` is the table's precomputed size. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ENTRIES else df


def sort_merge_join(
    wide: DataFrame, results: DataFrame, on: str | Column, how: str = "inner"
) -> DataFrame:
    """Sort-merge join text rows to results that scale with them. Both sides can spill, so this works at any size."""
    return wide.join(results.hint("merge"), on, how)
