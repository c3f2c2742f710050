"""Reconcile the ledger, manifests, staging and snapshot across all batches at once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.operators.manifests import COMPLETE_STATUS
from karvan.operators.reshape import union_by_name

_ROW_COUNT_MISMATCH = "staged_rows > 0 and staged_rows != manifest.row_count"
_NOTHING_STAGED = "for_publish and staged_rows = 0"

# A comparison with null evaluates to null, so it is not reported as a failure.
_REASONS = {
    "not_in_ledger": "ledger is null",
    "ledger_type": "ledger.batch_type != expected_type",
    "manifest_id": "manifest.manifest_batch_id != batch_id",
    "manifest_type": "manifest.manifest_batch_type != expected_type",
    "query_hash": "nullif(manifest.extract_query_hash, '') != nullif(ledger.query_hash, '')",
    "row_count": _ROW_COUNT_MISMATCH,
    "nothing_staged": _NOTHING_STAGED,
    "snapshot_conflict": f"snapshot_rows > 0 and ({_ROW_COUNT_MISMATCH} or {_NOTHING_STAGED})",
}


def reconcile_batches(
    batch_type: str,
    batch_states: DataFrame,
    manifests: DataFrame,
    staged: DataFrame,
    snapshot: DataFrame,
    for_publish: bool = True,
) -> DataFrame:
    """Return one row per batch and failure ``reason`` for a feed. Consistent batches produce no rows.

    Every batch with staged rows, snapshot rows or a manifest is checked. A batch with no staged rows fails
    only when ``for_publish`` is true, since that state is expected before a load.
    """
    manifest_sql = "struct(manifest_batch_id, manifest_batch_type, extract_query_hash, row_count) as manifest"
    row_counts = (
        union_by_name(
            staged.selectExpr("batch_id", "1 as staged"),
            snapshot.selectExpr("batch_id", "1 as published"),
        )
        .groupBy("batch_id")
        .agg(
            F.expr("count(staged) as staged_rows"),
            F.expr("count(published) as snapshot_rows"),
        )
    )
    combined = union_by_name(
        row_counts,
        manifests.filter(F.col("batch_type") == batch_type).selectExpr(
            "batch_id", manifest_sql
        ),
        batch_states.selectExpr("batch_id", "struct(batch_type, query_hash) as ledger"),
    )
    batches = combined.groupBy("batch_id").agg(
        *(
            F.expr(f"zeroifnull(sum({name})) as {name}")
            for name in ("staged_rows", "snapshot_rows")
        ),
        *(F.expr(f"max({name}) as {name}") for name in ("manifest", "ledger")),
        F.lit(batch_type).alias("expected_type"),
        F.lit(for_publish).alias("for_publish"),
    )
    reasons_sql = ", ".join(
        f"if({condition}, '{reason}', null)" for reason, condition in _REASONS.items()
    )
    return (
        batches.filter("staged_rows > 0 or snapshot_rows > 0 or manifest is not null")
        .selectExpr(
            "batch_id",
            f"explode(array({reasons_sql})) as reason",
            "staged_rows",
            "snapshot_rows",
        )
        .filter("reason is not null")
    )


def check_landings(
    batch_type: str,
    batch_states: DataFrame,
    manifests: DataFrame,
    staged: DataFrame,
    snapshot: DataFrame,
) -> DataFrame:
    """Validate a feed's landed batches before staging, returning ``reasons`` and ``extract_again`` for each."""
    failures = reconcile_batches(
        batch_type, batch_states, manifests, staged, snapshot, for_publish=False
    )
    landed = manifests.filter(F.col("batch_type") == batch_type).select(
        "batch_id", "reusable"
    )
    by_batch = landed.join(failures, "batch_id", "left").groupBy("batch_id")
    return by_batch.agg(
        F.expr("array_join(array_sort(collect_set(reason)), ',') as reasons"),
        F.expr("bool_or(not reusable or reason <=> 'query_hash') as extract_again"),
    )


def verify_load_counts(
    batch_type: str, manifests: DataFrame, staged: DataFrame
) -> DataFrame:
    """Compare source, landing and staging row counts for each fully landed batch of a feed."""
    landed = manifests.filter(
        (F.col("batch_type") == batch_type) & (F.col("status") == COMPLETE_STATUS)
    )
    counts = landed.join(
        staged.groupBy("batch_id").count(), "batch_id", "left"
    ).selectExpr(
        "batch_id",
        "source_row_count as source_rows",
        "row_count as landed_rows",
        "zeroifnull(count) as staged_rows",
    )
    verdict_sql = """case
        when source_rows is null or landed_rows is null then 'unverified'
        when source_rows != landed_rows then 'source_mismatch'
        when staged_rows != landed_rows then 'staging_mismatch'
        else 'ok'
    end as verdict"""
    return counts.selectExpr("*", verdict_sql)
