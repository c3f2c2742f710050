"""Reconcile a published history table with late corrections to its source."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.jobs.publishing import last_batch_id, merge_into
from karvan.operators.corrections import find_corrections
from karvan.runtime import materialize
from karvan.sources.tables import Table


def correct_history(
    history: Table,
    source: DataFrame,
    slice_keys: Sequence[str],
    detail_keys: Sequence[str],
    now: datetime,
    dry_run: bool = False,
) -> DataFrame:
    """Atomically apply the changes from ``find_corrections`` and return them. A ``dry_run`` only returns them.

    Updated and inserted rows get the next batch id, and inserted rows get ``now`` as their ``created_at``. All other
    rows keep their audit column values, and once the table is partitioned by date, unaffected partitions are not
    rewritten. Nothing is written when there are no corrections, so the job is idempotent.
    """
    keys = [*slice_keys, *detail_keys]
    corrections = materialize(
        find_corrections(source, history.read(), slice_keys, detail_keys)
    )
    if dry_run or corrections.isEmpty():
        return corrections
    batch_id = last_batch_id(history) + 1
    audit_columns = F.lit(batch_id).alias("batch_id"), F.lit(now).alias("created_at")
    upserts = corrections.filter("new is not null").select(
        *keys, "new.*", *audit_columns
    )
    merge_into(
        history,
        upserts,
        keys,
        partition_by=keys[0],
        withdrawn=corrections.filter("new is null"),
    )
    history.annotate(last_batch_id=batch_id)
    return corrections
