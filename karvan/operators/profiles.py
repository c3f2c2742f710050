"""Profile the inventory source, staging and snapshot tables for pre-load and post-load checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.operators.extracts import LoadWindow
from karvan.operators.reshape import union_by_name, get_top_rows, with_grand_total
from karvan.schemas import LOT_KEYS, PAIR_KEYS

# 2^14 registers give a standard error below 1 percent in at most 16 KB per sketch.
_SKETCH_BITS = 14


def daily_counts(df: DataFrame, date_column: str) -> DataFrame:
    """Return the ``row_count`` per date. Null dates form their own group."""
    return df.groupBy(date_column).agg(F.count("*").alias("row_count"))


def profile_windows(
    df: DataFrame, date_column: str, windows: Mapping[str, LoadWindow]
) -> DataFrame:
    """Compute the row count, distinct date count and date range of each named load window in a single scan."""

    def build_profile(name: str, window: LoadWindow) -> Column:
        in_window = window.covers(date_column)
        window_date = F.when(in_window, F.col(date_column))
        return F.struct(
            F.lit(name).alias("window"),
            F.lit(window.since).cast("date").alias("since_date"),
            F.zeroifnull(F.sum(F.when(in_window, F.col("row_count")))).alias(
                "row_count"
            ),
            F.count(window_date).alias("distinct_dates"),
            F.min(window_date).alias("first_date"),
            F.max(window_date).alias("last_date"),
        )

    profiles = F.array(
        *(build_profile(name, window) for name, window in windows.items())
    )
    return (
        daily_counts(df, date_column)
        .agg(profiles.alias("profiles"))
        .select(F.inline("profiles"))
    )


def estimate_cardinality(inventory: DataFrame) -> DataFrame:
    """Estimate distinct products, lots and pairs, per day and overall. Only HyperLogLog sketches are shuffled."""
    entities = {
        "products": ["product_id"],
        "lots": ["product_id", "product_batch_no"],
        "pairs": PAIR_KEYS,
    }

    def build_sketch(columns: list[str]) -> Column:
        all_non_null = F.expr(
            " and ".join(f"{column} is not null" for column in columns)
        )
        return F.hll_sketch_agg(
            F.when(all_non_null, F.xxhash64(*columns)), _SKETCH_BITS
        )

    daily = (
        inventory.filter("fact_date is not null")
        .groupBy("fact_date")
        .agg(
            F.count("*").alias("row_count"),
            *(build_sketch(keys).alias(name) for name, keys in entities.items()),
        )
    )
    union_aggs = [F.hll_union_agg(name, True).alias(name) for name in entities]
    sketches = with_grand_total(
        daily, "day", F.zeroifnull(F.sum("row_count")).alias("row_count"), *union_aggs
    )
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in entities}
    )


def profile_staging(
    staged: DataFrame, keys: tuple[str, ...] = ("factory_id", "product_id")
) -> DataFrame:
    """Profile staged row counts, ingestion times, dates, null keys and negative stock, per batch and overall."""
    has_null_key = " or ".join(f"{key} is null" for key in keys)
    # Measure name -> (per-batch aggregate, template for the rollup across batches).
    measures = {
        "row_count": ("count(*)", "zeroifnull(sum({}))"),
        "batch_count": ("1L", "count({})"),
        "first_ingested": ("min(ingested_at)", "min({})"),
        "last_ingested": ("max(ingested_at)", "max({})"),
        "first_date": ("min(as_of_datetime)", "min({})"),
        "last_date": ("max(as_of_datetime)", "max({})"),
        "null_key_rows": (f"count_if({has_null_key})", "zeroifnull(sum({}))"),
        "negative_rows": ("count_if(on_hand_qty < 0)", "zeroifnull(sum({}))"),
    }
    batch_aggs = [
        F.expr(batch_sql).alias(name) for name, (batch_sql, _) in measures.items()
    ]
    rollup_aggs = [
        F.expr(rollup_sql.format(name)).alias(name)
        for name, (_, rollup_sql) in measures.items()
    ]
    profile = with_grand_total(
        staged.groupBy("batch_id").agg(*batch_aggs), "batch", *rollup_aggs
    )
    latest_batch_id = staged.agg(F.max("batch_id")).scalar()
    return profile.withColumn(
        "is_newest", (F.col("batch_id") == latest_batch_id).eqNullSafe(True)
    )


def profile_snapshot(snapshot: DataFrame) -> DataFrame:
    """Return the row count, distinct product count and total stock per snapshot date."""
    return snapshot.groupBy("snapshot_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("product_id").alias("product_count"),
        F.sum("on_hand_qty").alias("total_on_hand_qty"),
    )


def get_latest_rows(
    df: DataFrame, time_column: str, limit: int = 100, per: str | None = None
) -> DataFrame:
    """Return the latest ``limit`` rows. All other columns break ties, so the result is deterministic."""
    tie_breakers = [
        F.asc_nulls_last(name) for name in df.columns if name not in (time_column, per)
    ]
    return get_top_rows(df, [F.desc(time_column), *tie_breakers], limit, per)


def find_missed_rows(extract: DataFrame, staged: DataFrame) -> DataFrame:
    """Return factory extract lots missing from staging, dated on or before the incremental high-water mark."""
    keys = ["as_of_datetime", *LOT_KEYS]
    expected = extract.filter(
        F.col("as_of_datetime") <= staged.agg(F.max("as_of_datetime")).scalar()
    )
    return (
        union_by_name(
            expected.selectExpr(*keys, "on_hand_qty", "false as seen"),
            staged.selectExpr(*keys, "true as seen"),
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("source_rows"),
            F.sum("on_hand_qty").alias("missed_qty"),
            F.bool_or("seen").alias("seen"),
        )
        .filter("not seen")
        .drop("seen")
    )


def compare_staged_to_published(staged: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the staged row count, staged quantity and published row count per stock date."""
    combined = union_by_name(
        staged.selectExpr("as_of_datetime", "on_hand_qty", "false as published"),
        snapshot.selectExpr("snapshot_date as as_of_datetime", "true as published"),
    )
    return combined.groupBy("as_of_datetime").agg(
        F.count_if(~F.col("published")).alias("staged_rows"),
        F.sum("on_hand_qty").alias("staged_qty"),
        F.count_if("published").alias("published_rows"),
    )


def stock_by_day_and_factory(staged: DataFrame) -> DataFrame:
    """Return the staged row count and quantity per day and factory."""
    return staged.groupBy("as_of_datetime", "factory_id").agg(
        F.count("*").alias("staged_rows"), F.sum("on_hand_qty").alias("staged_qty")
    )


def deliveries_by_file(staged: DataFrame) -> DataFrame:
    """Return the staged row count, delivered quantity and latest delivery date per archive and source file."""
    return staged.groupBy("archive_id", "source_file").agg(
        F.count("*").alias("staged_rows"),
        F.zeroifnull(F.sum("delivered_quantity")).alias("delivered_quantity"),
        F.max("delivery_date").alias("last_delivery_date"),
    )
