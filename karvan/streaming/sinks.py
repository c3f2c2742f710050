"""Exactly-once sinks for streaming micro-batches.

After a failure, Spark replays the last micro-batch. Each table commits its latest micro-batch ID (``increment``)
atomically with the data, so a replay is detected and skipped. These IDs are only meaningful within a single
checkpoint, so each table also records which checkpoint it belongs to.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from karvan.errors import ConfigurationError
from karvan.runtime import cluster_sized_shuffles
from karvan.sources.files import Location
from karvan.sources.tables import Table
from karvan.sources.warehouse import Warehouse

MAX_PARTS = 16


def is_increment_committed(table: Table, increment: int) -> bool:
    """Return whether a micro-batch is already committed. Only the latest is replayed, unless a checkpoint was lost."""
    last_committed = table.version().notes.get("increment", -1)
    if increment < last_committed:
        raise ConfigurationError(
            f"{table.name} is ahead of its stream's checkpoint; restore that or start both anew"
        )
    return increment == last_committed


def bind_to_checkpoint(table: Table, warehouse: Warehouse, stream_name: str) -> None:
    """Bind a table to the stream's checkpoint, raising if it holds micro-batches from a different checkpoint."""
    checkpoint = Location(table.spark, warehouse.checkpoint_path(stream_name))
    metadata = table.version().notes
    if not (marker := checkpoint / "stream-id").exists():
        marker.create_text(uuid.uuid4().hex)
    if "increment" not in metadata:
        table.annotate(stream_id=marker.read_text())
    elif (
        metadata.get("stream_id") != marker.read_text()
        or not (checkpoint / "offsets").exists()
    ):
        raise ConfigurationError(
            f"{table.name} was filled under another checkpoint; restore that or start both anew"
        )


def start_stream(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``.

    ``every`` is the trigger interval, such as '5 minutes'. Without it, the query processes available data and stops.
    """
    writer = rows.writeStream.outputMode("update").foreachBatch(write_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with cluster_sized_shuffles(rows.sparkSession):
        return writer.option(
            "checkpointLocation", warehouse.checkpoint_path(name)
        ).start()


class UpsertTable:
    """A keyed merge-on-read table whose upsert cost scales with the changed rows rather than the table size.

    Each micro-batch is appended as a new part, and ``combine`` merges the parts into one row per key on read.
    Once there are ``MAX_PARTS`` parts, the next upsert compacts them. Reads include only the rows that match
    the SQL predicate ``read_filter``.
    """

    def __init__(
        self,
        table: Table,
        combine: Callable[[DataFrame], DataFrame],
        read_filter: str = "true",
    ):
        self._table = table
        self._combine = combine
        self._shown = read_filter

    @classmethod
    def latest_per_key(cls, table: Table, keys: Sequence[str]) -> "UpsertTable":
        """Return an upsert table that keeps the latest record for each key."""

        def get_latest_records(df: DataFrame) -> DataFrame:
            value_struct = F.struct(*(name for name in df.columns if name not in keys))
            latest_df = df.groupBy(*keys).agg(
                F.max_by(value_struct, "increment").alias("row")
            )
            return latest_df.select(
                *(name if name in keys else f"row.{name}" for name in df.columns)
            )

        return cls(table, get_latest_records)

    def read(self) -> DataFrame:
        return self._combine(self._table.read().filter(self._shown)).drop("increment")

    def prepare(
        self, updates_df: DataFrame, warehouse: Warehouse, stream_name: str, **metadata
    ) -> None:
        """Bind the table to a stream, creating it if needed so it can be read before the first micro-batch."""
        if not self._table.exists():
            self._table.create(_with_increment_id(updates_df, 0).schema)
        bind_to_checkpoint(self._table, warehouse, stream_name)
        self._table.annotate(**metadata)

    def upsert(self, updates_df: DataFrame, increment: int) -> None:
        if is_increment_committed(self._table, increment):
            # Write to the noop sink: a stateful query commits its state only after its output is consumed.
            updates_df.write.format("noop").mode("append").save()
        elif len(self._table.version().parts) < MAX_PARTS:
            self._table.put(
                f"increment-{increment}",
                _with_increment_id(updates_df, increment),
                increment=increment,
            )
        else:
            compacted_df = self._combine(
                self._table.read().unionByName(
                    _with_increment_id(updates_df, increment)
                )
            )
            self._table.replace(
                _with_increment_id(compacted_df, increment), increment=increment
            )


def _with_increment_id(rows: DataFrame, increment: int) -> DataFrame:
    return rows.withColumn("increment", F.lit(increment).cast("bigint"))
