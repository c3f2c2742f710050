"""Compute the minimal change set that reconciles the published dates of a keyed history table with its source."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.operators.changes import compare_slices, filter_to_slices, get_stale_slices
from karvan.operators.integrity import require_key
from karvan.operators.merge import DELETE, INSERT, UPDATE
from karvan.runtime import run_concurrently, materialize


def find_corrections(
    source: DataFrame,
    history: DataFrame,
    slice_keys: Sequence[str],
    detail_keys: Sequence[str],
) -> DataFrame:
    """Return each key whose values differ, with its ``action`` and the source's non-key columns as ``old`` and ``new``.

    The composite key is ``slice_keys``, whose first column is the date, plus ``detail_keys``. Dates missing from the
    history are skipped, as are slices no longer in the source. Slices are compared by fingerprint, and only rows from
    mismatched slices are joined. A null or duplicate key in those rows raises an error.
    """
    keys = [*slice_keys, *detail_keys]
    source = materialize(filter_to_slices(source, history.select(keys[0]).distinct()))
    # Use a constant batch id so that a history slice includes all its rows, whichever batches published them.
    published = history.select(*source.columns, F.lit(0).alias("batch_id"))
    stale_slices = materialize(
        get_stale_slices(compare_slices(source, published, slice_keys), slice_keys)
    )

    values = F.struct(*(name for name in source.columns if name not in keys))
    old = filter_to_slices(published, stale_slices).select(*keys, values.alias("old"))
    new = filter_to_slices(source, stale_slices).select(*keys, values.alias("new"))
    run_concurrently(
        source.sparkSession, [partial(require_key, side, keys) for side in (old, new)]
    )
    action = f"case when old is null then '{INSERT}' when new is null then '{DELETE}' else '{UPDATE}' end as action"
    return (
        old.join(new, keys, "full")
        .filter("old is distinct from new")
        .selectExpr(*keys, action, "old", "new")
    )
