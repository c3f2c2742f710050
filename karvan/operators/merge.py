"""Upsert rows into a keyed table and re-aggregate snapshots to a different grain."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
KEEP = "KEEP"
# Optional source column. When true, the row with that key is deleted from the target.
TOMBSTONE_COLUMN = "_withdrawn"


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    preserve_cols: Collection[str] = (),
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the result with each row's ``action``.

    Matched rows take the source values, including nulls, except in ``preserve_cols``. Both sides must
    be unique on ``keys``, so the join has no hot key.
    """
    value_cols = [name for name in target.columns if name not in keys]
    existing = target.select(*keys, F.struct(*value_cols).alias("old"))
    tombstone_cols = [TOMBSTONE_COLUMN] if TOMBSTONE_COLUMN in source.columns else []
    incoming = source.select(*keys, F.struct(*value_cols).alias("new"), *tombstone_cols)

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return f"`{name}`"
        use_existing = "old is not null" if name in preserve_cols else "new is null"
        return f"if({use_existing}, old.`{name}`, new.`{name}`) as `{name}`"

    action = f"case when old is null then '{INSERT}' when new is null then '{KEEP}' else '{UPDATE}' end"
    joined = existing.join(incoming, list(keys), "full").filter(
        f"{TOMBSTONE_COLUMN} is not true" if tombstone_cols else "true"
    )
    return joined.selectExpr(
        *map(build_merge_expr, target.columns), f"{action} as action"
    )


def regrain_snapshot(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate a stock snapshot by ``keys``, summing quantities. Missing key columns default to 0."""
    key_defaults = {
        key: F.lit(0).cast("bigint") for key in keys if key not in snapshot.columns
    }
    return (
        snapshot.withColumns(key_defaults)
        .groupBy(*keys)
        .agg(
            F.sum("on_hand_qty").alias("on_hand_qty"),
            F.max("batch_id").alias("batch_id"),
            F.min("created_at").alias("created_at"),
        )
    )
