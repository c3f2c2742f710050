"""Derive batch states from a log of start and finish events that may be late, duplicated or out of order."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.operators.reshape import with_expressions

START, FINISH = "START", "FINISH"
RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
INTERRUPTED_MESSAGE = "Process interrupted by user"

_NUM_SALTS = 4096
_VALID_START = f"(event_kind = '{START}' and trim(batch_type) != '')"
_VALID_FINISH = f"(event_kind = '{FINISH}' and trim(status) != '')"


def get_batch_states(events: DataFrame) -> DataFrame:
    """Return one row per started batch, built from its first valid start and last valid finish event.

    Both are found by partial aggregation, with two events of state per batch, so this also supports streaming.
    """
    first_start = f"min(if({_VALID_START}, struct(event_at, event_id, batch_type, triggered_by, query_hash), null))"
    last_finish = (
        f"max(if({_VALID_FINISH}, struct(event_at, event_id, status, message), null))"
    )
    return (
        events.groupBy("batch_id")
        .agg(F.expr(first_start).alias("opening"), F.expr(last_finish).alias("closing"))
        .filter("opening is not null")
        .selectExpr(
            "batch_id",
            "opening.batch_type",
            "opening.triggered_by",
            "opening.query_hash",
            "opening.event_at as started_at",
            "closing.event_at as finished_at",
            f"coalesce(closing.status, '{RUNNING}') as status",
            "closing.message",
        )
    )


def find_rejected_events(events: DataFrame) -> DataFrame:
    """Return the deduplicated events that ``get_batch_states`` rejects, each with a ``reason``.

    The join to unstarted batches is salted because a runaway job can flood the log with events for one batch.
    """
    salted = with_expressions(events, salt=f"pmod(xxhash64(event_id), {_NUM_SALTS})")
    start_counts = salted.groupBy("batch_id", "salt").agg(
        F.expr(f"count_if{_VALID_START} as starts")
    )
    unstarted = with_expressions(
        start_counts, starts="sum(starts) over (partition by batch_id)"
    ).filter("starts = 0")
    reason = f"""case
        when event_kind = '{START}' then 'blank_batch_type'
        when event_kind is distinct from '{FINISH}' then 'unknown_kind'
        when not complete then 'blank_status'
        when starts = 0 then 'never_started'
    end as reason"""
    output_cols = ["event_id", "batch_id", "event_kind", "event_at"]
    candidates = salted.filter(f"{_VALID_START} is not true")
    deduped = candidates.selectExpr(
        *output_cols, "salt", f"{_VALID_FINISH} is true as complete"
    ).distinct()
    return (
        deduped.join(unstarted, ["batch_id", "salt"], "left")
        .selectExpr(*output_cols, reason)
        .filter("reason is not null")
    )


def find_unfinished_batches(states: DataFrame, started_before: datetime) -> DataFrame:
    """Return batches that started before ``started_before`` and are still marked as running."""
    return states.filter(
        (F.col("status") == RUNNING) & (F.col("started_at") < started_before)
    )
