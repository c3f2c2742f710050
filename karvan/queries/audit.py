"""Audit queries for sources, staging, snapshots and load metadata."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.jobs.feeds import FACTORY_INVENTORY
from karvan.operators import batch_diff, extracts, ledger, profiles, reconcile
from karvan.operators.changes import get_current_rows, diff_changed_slices
from karvan.operators.extracts import LoadMode, LoadWindow
from karvan.operators.integrity import find_key_violations
from karvan.operators.manifests import parse_manifests
from karvan.operators.row_diff import differing_rows
from karvan.queries import SNAPSHOT_DATE
from karvan.runtime import run_concurrently, new_scratch_path, write_parquet
from karvan.schemas import LOT_KEYS
from karvan.sources.exports import write_json
from karvan.sources.inputs import ParquetFolder

LOOK_BACK_DAYS = 7


def batch_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current state of every load and write rejected events to ``rejected_events_json``."""
    output = output or new_scratch_path(spark, "ledger")
    write_json(
        rejected_ledger_events(spark, data_dir), f"{output}/rejected_events_json"
    )
    return ledger.get_batch_states(ParquetFolder(spark, data_dir)["batch_events"])


def rejected_ledger_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and finish events that the ledger ignores, each with its rejection reason."""
    return ledger.find_rejected_events(ParquetFolder(spark, data_dir)["batch_events"])


def read_extract_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landing manifests and flag whether each extract can be reused on restart."""
    return parse_manifests(ParquetFolder(spark, data_dir)["extract_manifests"])


def reconcile_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reconciliation failures that make a factory stock batch unfit to publish."""
    inputs = ParquetFolder(spark, data_dir)
    return reconcile.reconcile_batches(
        FACTORY_INVENTORY.batch_type,
        ledger.get_batch_states(inputs["batch_events"]),
        parse_manifests(inputs["extract_manifests"]),
        inputs["stg_factory_inventory"],
        inputs["snp_factory_inventory"],
    )


def verify_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether source, landing and staging row counts match for each landed factory stock batch."""
    manifests = read_extract_manifests(spark, data_dir)
    return reconcile.verify_load_counts(
        FACTORY_INVENTORY.batch_type, manifests, _read_staged(spark, data_dir)
    )


def compare_batches(
    spark: SparkSession,
    data_dir: str,
    batch_a: int | None = None,
    batch_b: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare two staged batches by lot, defaulting to the latest two.

    Writes the ``lots`` diff, both batches' counts, the largest differences and a summary under ``output``.
    """
    output = output or new_scratch_path(spark, "comparison")
    batch_rows, diff = _diff_batches(_read_staged(spark, data_dir), batch_a, batch_b)
    lot_diff = write_parquet(diff, f"{output}/lots")
    reports = {
        "counts_json": batch_diff.count_by_batch(batch_rows),
        "largest_json": batch_diff.get_largest_differences(lot_diff),
        "summary_json": batch_diff.summarize_diff(lot_diff),
    }
    run_concurrently(
        spark,
        [partial(write_json, df, f"{output}/{name}") for name, df in reports.items()],
    )
    return lot_diff


def batch_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize factory stock changes between the two latest staged batches."""
    return batch_diff.summarize_diff(_diff_batches(_read_staged(spark, data_dir))[1])


def top_batch_differences(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the lots with the largest stock differences between the two latest staged batches."""
    return batch_diff.get_largest_differences(
        _diff_batches(_read_staged(spark, data_dir))[1], count
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct factories, products, lots and their combinations per staged batch."""
    return batch_diff.count_by_batch(_read_staged(spark, data_dir))


def snapshot_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys that would prevent publishing a staged batch at lot grain."""
    return find_key_violations(
        _read_staged(spark, data_dir), ["batch_id", "as_of_datetime", *LOT_KEYS]
    )


def missed_inventory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving factory stock rows that incremental loads will miss; backfill them with single-date loads."""
    extract = extracts.factory_stock(_read_source(spark, data_dir))
    missed = profiles.find_missed_rows(extract, _read_staged(spark, data_dir))
    return missed.withColumnRenamed("as_of_datetime", "fact_date")


def profile_source(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Profile the stock source's size and date range, for a full load and for the lookback window."""
    start_date = day - timedelta(look_back_days)
    windows = {
        "FULL LOAD": LoadWindow(),
        f"INCREMENTAL LOAD (from {start_date})": LoadWindow(
            LoadMode.INCREMENTAL, start_date
        ),
    }
    profile = profiles.profile_windows(
        _read_dated_source(spark, data_dir), "fact_date", windows
    )
    return profile.withColumnRenamed("window", "load_type")


def source_daily_counts(
    spark: SparkSession,
    data_dir: str,
    day: date = SNAPSHOT_DATE,
    look_back_days: int = LOOK_BACK_DAYS,
) -> DataFrame:
    """Count stock source rows per day to detect missing or low-volume days."""
    daily_counts = profiles.daily_counts(
        _read_dated_source(spark, data_dir), "fact_date"
    )
    return daily_counts.withColumn(
        "in_look_back", F.col("fact_date") >= day - timedelta(look_back_days)
    )


def approx_source_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products, lots and pairs per day and overall, as a cheap completeness check."""
    return profiles.estimate_cardinality(_read_source(spark, data_dir))


def latest_source_rows(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the latest stock source rows, using the staging column names."""
    source = _read_dated_source(spark, data_dir).selectExpr(
        *LOT_KEYS, "fact_date as as_of_datetime", "qty as on_hand_qty"
    )
    return profiles.get_latest_rows(source, "as_of_datetime", count)


def latest_staged_rows(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the latest rows of each staged batch, for review before a purge."""
    return profiles.get_latest_rows(
        _read_staged(spark, data_dir), "ingested_at", count, per="batch_id"
    )


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile factory staging per batch and overall: size, load times, dates, null keys and negative stock."""
    return profiles.profile_staging(_read_staged(spark, data_dir))


def profile_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, product count and total stock of each published factory stock snapshot."""
    return profiles.profile_snapshot(
        ParquetFolder(spark, data_dir)["snp_factory_inventory"]
    )


def _read_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir)["inventory_fact"]


def _read_dated_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_source(spark, data_dir).filter("fact_date is not null")


def _read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir)["stg_factory_inventory"]


def _diff_batches(
    staged: DataFrame, batch_a: int | None = None, batch_b: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows of two batches (the latest two by default) and their diff."""
    batch_ids = [batch_a, batch_b]
    if batch_a is None and batch_b is None:
        batch_ids = batch_diff.get_latest_batch_ids(staged, 2)
    if len(batch_ids) < 2:
        staged, batch_ids = staged.limit(0), [0, 0]
    diff = batch_diff.diff_batches(staged, *batch_ids)
    return staged.filter(F.col("batch_id").isin(batch_ids)), diff


def explain_stock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late-arriving, deleted or corrected lots that would cause a factory's daily slice to be restaged."""
    inputs = ParquetFolder(spark, data_dir)
    source_and_staged = (
        extracts.factory_stock(inputs["inventory_fact"]),
        inputs["stg_factory_inventory"],
    )
    return diff_changed_slices(
        *source_and_staged,
        FACTORY_INVENTORY.slice_keys,
        ["product_id", "product_batch_no"],
        "on_hand_qty",
    )


def diff_staged_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return factory stock rows whose occurrence counts differ between the source and current staging data."""
    inputs = ParquetFolder(spark, data_dir)
    staged = get_current_rows(
        inputs["stg_factory_inventory"], FACTORY_INVENTORY.slice_keys
    )
    return differing_rows(extracts.factory_stock(inputs["inventory_fact"]), staged)
