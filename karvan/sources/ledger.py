"""Persistent batch ledger: an append-only log of batch start and finish events."""

import json
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.errors import LedgerError, format_error
from karvan.operators.ledger import (
    FAILED,
    FINISH,
    INTERRUPTED_MESSAGE,
    START,
    SUCCESS,
    get_batch_states,
)
from karvan.runtime import create_report_df
from karvan.schemas import TABLE_SCHEMAS
from karvan.sources.files import Location, NumberedFileLog
from karvan.sources.tables import Table

RECENT_BATCHES = 100


class Ledger:
    """Store individual events as small JSON files in a folder per batch, and imported and bulk events in ``history``.

    Every ``RECENT_BATCHES`` batches, events older than the latest ``RECENT_BATCHES`` batches are compacted into
    ``history``. This bounds the number of small files opened to read all states, regardless of the ledger's age.
    """

    def __init__(self, folder: Location):
        self._calls = folder / "calls"
        self._reserved = folder / "reserved"
        self._starts = NumberedFileLog(
            self._calls, "{:019d}/start.json".format, "[0-9]*"
        )
        self.history = Table(folder / "history")

    def events(self, batch_id: int | None = None) -> DataFrame:
        """Return all events, optionally filtered to one batch."""
        last_compacted_id = self._folded_through()
        recent_df = self._read_calls(
            range(last_compacted_id + 1, self._last_id() + 1)
            if batch_id is None
            else [batch_id]
        )
        events_df = (
            recent_df.filter(F.col("batch_id") > last_compacted_id)
            if last_compacted_id
            else recent_df
        )
        if self.history.exists():
            events_df = events_df.unionByName(
                self.history.read(), allowMissingColumns=True
            )
        return (
            events_df
            if batch_id is None
            else events_df.filter(F.col("batch_id") == batch_id)
        )

    def states(self, batch_id: int | None = None) -> DataFrame:
        """Return the current state of each batch, optionally filtered to one batch."""
        return get_batch_states(self.events(batch_id))

    def reserve_through(self, batch_id: int) -> None:
        """Reserve IDs up to and including ``batch_id`` so that new batches don't collide with imported data."""
        if batch_id > self._last_id():
            (self._reserved / f"{batch_id:019d}").write_text("")

    def start(
        self,
        batch_type: str,
        triggered_by: str | None = None,
        query_hash: str | None = None,
        **parameters,
    ) -> int:
        """Start a batch and return its monotonically increasing ID. Use ``opening`` to retrieve these arguments."""
        if not (batch_type or "").strip():
            raise LedgerError("A batch needs a type")
        details = {
            "batch_type": batch_type,
            "triggered_by": triggered_by,
            "query_hash": query_hash,
        }
        while True:
            batch_id = self._last_id() + 1
            try:
                self._starts.create(
                    batch_id, _serialize_event(batch_id, START, details | parameters)
                )
            except FileExistsError:
                if self._last_id() < batch_id:
                    raise
            else:
                if batch_id % RECENT_BATCHES == 0:
                    self._fold()
                return batch_id

    def finish(
        self, batch_id: int, status: str, message: str | None = None, **metrics
    ) -> None:
        """Record a batch's outcome. A later call (e.g. after a restart) supersedes it."""
        if not (status or "").strip():
            raise LedgerError("A finish needs a status")
        if not self.knows(batch_id):
            raise LedgerError(f"Batch {batch_id} was never started")
        event_file = self._folder_of(batch_id) / f"finish-{uuid.uuid4().hex}.json"
        event_file.create_text(
            _serialize_event(
                batch_id, FINISH, {"status": status, "message": message} | metrics
            )
        )
        # Readers skip the folders of compacted batches, so write late events to history as well.
        while batch_id <= self._foldable_through():
            with suppress(FileExistsError):
                self.history.put(f"late-{batch_id}", self._read_calls([batch_id]))
                break

    def success(self, batch_id: int) -> dict | None:
        """Return the batch's latest finish event, with its metrics, if it succeeded. Imported events are ignored."""
        folder = self._folder_of(batch_id)
        finish_events = [
            json.loads((folder / name).read_text())
            for name in folder.names("finish-*.json")
        ]
        latest_event = max(
            finish_events,
            key=lambda event: (event["event_at"], event["event_id"]),
            default={},
        )
        return latest_event if latest_event.get("status") == SUCCESS else None

    def has_succeeded(self, batch_id: int) -> bool:
        """Return whether the batch's current status is SUCCESS. Imported batches are also supported."""
        if self._starts[batch_id].exists():
            return self.success(batch_id) is not None
        return not self.states(batch_id).filter(F.col("status") == SUCCESS).isEmpty()

    @contextmanager
    def recording_failure(self, batch_id: int) -> Iterator[None]:
        """Mark the batch FAILED if the block raises or is interrupted, then re-raise the error.

        A successful batch keeps its status, because the failed step has modified no table and failed batches get purged.
        """
        try:
            yield
        except BaseException as error:
            if self.knows(batch_id) and not self.has_succeeded(batch_id):
                self.finish(
                    batch_id,
                    FAILED,
                    (
                        format_error(error)
                        if isinstance(error, Exception)
                        else INTERRUPTED_MESSAGE
                    ),
                )
            raise

    def finish_all(self, batches_df: DataFrame, status: str, message: str) -> DataFrame:
        """Record a finish event for each ``batch_id`` in ``batches_df`` and return the stored events."""
        label = uuid.uuid4().hex
        events_df = batches_df.select(
            F.xxhash64("batch_id", F.lit(label)).alias("event_id"),
            "batch_id",
            F.lit(FINISH).alias("event_kind"),
            F.lit(datetime.now(UTC)).alias("event_at"),
            F.lit(status).alias("status"),
            F.lit(message).alias("message"),
        )
        self.history.put(label, events_df)
        return self.history.read([label])

    def knows(self, batch_id: int) -> bool:
        """Return whether the batch has been started."""
        return self.opening(batch_id) is not None

    def opening(self, batch_id: int) -> dict | None:
        """Return a batch's start parameters (at least ``batch_type``), or None if it was never started."""
        if self._starts[batch_id].exists():
            return json.loads(self._starts[batch_id].read_text())
        state = self.states(batch_id).first()
        return state and state.asDict()

    def began_empty(self) -> bool:
        """Return whether this ledger allocated ID 1 itself, before any IDs were reserved for imported data."""
        return self._starts[1].exists()

    def _folder_of(self, batch_id: int) -> Location:
        return self._calls / f"{batch_id:019d}"

    def _read_calls(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the event files for at least the given batches.

        IDs that span a reserved range are too numerous to look up individually, so the whole folder is scanned instead.
        """
        spark = self._calls.spark
        schema = TABLE_SCHEMAS["batch_events"]
        use_id_lookup = (
            len(batch_ids) == 1
            or self._folded_through()
            and len(batch_ids) <= 4 * RECENT_BATCHES
        )
        folders = map(self._folder_of, batch_ids) if use_id_lookup else [self._calls]
        paths = [folder.uri for folder in folders if folder.exists()]
        return (
            spark.read.json(paths, schema, recursiveFileLookup=True)
            if paths
            else create_report_df(spark, [], schema)
        )

    def _fold(self) -> None:
        """Compact the events of older batches into ``history``. On a write conflict, defer to the next compaction."""
        first_id = self._folded_through() + 1
        last_id = self._foldable_through()
        if first_id <= last_id:
            events_df = self._read_calls(range(first_id, last_id + 1)).filter(
                F.col("batch_id").between(first_id, last_id)
            )
            with suppress(FileExistsError):
                self.history.put(
                    f"calls-{last_id}", events_df.repartition(1), folded_through=last_id
                )

    def _folded_through(self) -> int:
        return self.history.version().notes.get("folded_through", 0)

    def _foldable_through(self) -> int:
        return (self._last_id() // RECENT_BATCHES - 1) * RECENT_BATCHES

    def _last_id(self) -> int:
        return self._starts.last(at_least=int(self._reserved.last_name("[0-9]*") or 0))


def _serialize_event(batch_id: int, kind: str, details: dict) -> str:
    event = {"event_id": time.time_ns(), "batch_id": batch_id, "event_kind": kind}
    return json.dumps(event | {"event_at": datetime.now(UTC).isoformat()} | details)
