"""Change detection between a staging table and its source, per slice (for example, one factory and date).

Staging retains every batch, so a slice may be staged many times. Its *current* rows come from the latest batch that
contains it. Both sides are aggregated to one fingerprint per slice before the first shuffle, so detecting a change
needs no row-level join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from karvan.operators.fingerprints import fingerprint_agg
from karvan.operators.joins import salted_join
from karvan.operators.ledger import SUCCESS
from karvan.operators.reshape import union_by_name
from karvan.runtime import materialize

NEW = "new"
CHANGED = "changed"
UNCHANGED = "unchanged"
ORPHANED = "orphaned"
MAX_BROADCAST_SLICES = 200_000

_FIGURES = (("rows", "rows"), ("qty", "quantity"))


def fingerprint_current_slices(
    staged: DataFrame, keys: Sequence[str], columns: Sequence[str], quantity: str | None
) -> DataFrame:
    """Return each slice with a ``staged`` fingerprint of the given ``columns`` over its current rows."""
    batches = staged.groupBy(*keys, "batch_id").agg(
        fingerprint_agg(staged, columns, quantity).alias("staged")
    )
    return batches.groupBy(*keys).agg(F.max_by("staged", "batch_id").alias("staged"))


def compare_slices(
    source: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    quantity: str | None = None,
) -> DataFrame:
    """Return every slice from either side with its ``source`` and ``staged`` fingerprints and its ``action``.

    A slice is new if it exists only in the source, and orphaned if only in staging. Key matching is null-safe.
    """
    source_fingerprints = source.groupBy(*keys).agg(
        fingerprint_agg(source, source.columns, quantity).alias("source")
    )
    fingerprints = union_by_name(
        source_fingerprints,
        fingerprint_current_slices(staged, keys, source.columns, quantity),
    )
    action = f"""case
        when staged is null then '{NEW}'
        when source is null then '{ORPHANED}'
        when source.rows = staged.rows and source.checksum = staged.checksum then '{UNCHANGED}'
        else '{CHANGED}'
    end as action"""
    slices = fingerprints.groupBy(*keys).agg(
        *(F.max(side).alias(side) for side in ("source", "staged"))
    )
    return slices.selectExpr("*", action)


def get_stale_slices(comparison: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the new and changed slices to stage. Orphans are left alone, as the source may have expired old dates."""
    return comparison.filter(F.col("action").isin(NEW, CHANGED)).select(*keys)


def filter_to_slices(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``slices`` on all columns of ``slices``, preserving duplicate rows.

    A range filter on the first column, such as a date, is pushed down to the scan. A small set of slices is broadcast.
    A larger one uses a salted join to handle skew, since one slice may hold much of the table.
    """
    slices, leading_column, join_key = (
        materialize(slices),
        F.col(slices.columns[0]),
        F.struct(*slices.columns),
    )
    stats = slices.agg(
        F.count("*"),
        F.min(leading_column),
        F.max(leading_column),
        F.count_if(leading_column.isNull()) > 0,
    )
    slice_count, min_value, max_value, has_null = stats.first()
    in_range = rows.filter(
        leading_column.between(min_value, max_value)
        | leading_column.isNull() & has_null
    )
    keyed_rows = in_range.withColumn("slice", join_key)
    slice_keys = slices.select(join_key.alias("slice"))
    if slice_count <= MAX_BROADCAST_SLICES:
        return keyed_rows.join(F.broadcast(slice_keys), "slice", "left_semi").drop(
            "slice"
        )
    return salted_join(keyed_rows, slice_keys, "slice", "left_semi").drop("slice")


def get_current_rows(staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows from the latest batch of each staged slice."""
    return filter_to_slices(
        staged, staged.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    )


def superseded_rows(
    staged: DataFrame, keys: Sequence[str], batch_states: DataFrame
) -> DataFrame:
    """Return each staged batch's ledger ``status`` with its ``staged_rows`` and ``superseded_rows`` counts.

    A row is superseded once a later successful batch contains its slice. A batch in any other state may still be
    purged, which would make the earlier rows current again. Only counts per slice and batch are shuffled.
    """
    slice_counts = materialize(
        staged.groupBy(*keys, "batch_id").agg(F.count("*").alias("rows"))
    )
    latest_success_id = F.max(
        F.when(F.col("status") == SUCCESS, F.col("batch_id"))
    ).over(Window.partitionBy(*keys))
    with_status = salted_join(
        slice_counts, batch_states.select("batch_id", "status"), "batch_id", "left"
    ).withColumn("settled", latest_success_id)
    count_exprs = (
        "sum(rows) as staged_rows",
        "sum(if(batch_id < settled, rows, 0)) as superseded_rows",
    )
    return with_status.groupBy("batch_id", "status").agg(*map(F.expr, count_exprs))


def diff_changed_slices(
    source: DataFrame,
    staged: DataFrame,
    keys: Sequence[str],
    detail_keys: Sequence[str],
    quantity: str,
) -> DataFrame:
    """Diff the changed slices at the grain of ``keys`` plus ``detail_keys``. Rows of other slices are not shuffled.

    ``change`` is 'late' for keys only in the source, 'withdrawn' for keys only in staging, and 'corrected' otherwise.
    """
    changed = materialize(
        compare_slices(source, staged, keys)
        .filter(F.col("action") == CHANGED)
        .select(*keys)
    )
    current = get_current_rows(filter_to_slices(staged, changed), keys)
    comparison = compare_slices(
        filter_to_slices(source, changed), current, [*keys, *detail_keys], quantity
    )
    change = f"case action when '{NEW}' then 'late' when '{ORPHANED}' then 'withdrawn' else 'corrected' end as change"
    metrics = [
        f"zeroifnull({side}.{field}) as {side}_{name}"
        for side in ("source", "staged")
        for name, field in _FIGURES
    ]
    return comparison.filter(F.col("action") != UNCHANGED).selectExpr(
        *keys, *detail_keys, change, *metrics
    )


def summarize_slice_changes(
    comparison: DataFrame, staged: DataFrame, keys: Sequence[str], quantity: str
) -> DataFrame:
    """Return each slice's ``action`` with its row count and quantity before and after staging.

    Before values come from ``comparison``, the output of ``compare_slices``; after values from current ``staged`` rows.
    """
    after = fingerprint_current_slices(
        staged, keys, [quantity], quantity
    ).withColumnRenamed("staged", "after")
    metrics = [
        F.zeroifnull(F.max(f"{snapshot}.{field}")).alias(f"{name}_{snapshot}")
        for snapshot in ("before", "after")
        for name, field in _FIGURES
    ]
    combined = union_by_name(comparison.withColumnRenamed("staged", "before"), after)
    return combined.groupBy(*keys).agg(F.max("action").alias("action"), *metrics)
