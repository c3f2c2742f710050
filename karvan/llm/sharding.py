"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

A record's key always hashes to the same slot. When the corpus or the shard count changes, only the small map is
updated, and only records in reassigned slots move to another shard.
"""

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from karvan.errors import ConfigurationError
from karvan.llm.frames import (
    add_hot_key_row_numbers,
    unpack_row,
    get_rows_per_task,
    pack_row,
)
from karvan.sources.files import Location

SLOTS = 8192
MAX_SLOTS = 1 << 18
RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class ShardMap:
    """One version of the slot-to-shard map. ``shard_of[slot]`` is a shard index in ``range(shards)``."""

    version: int
    shards: int
    shard_of: list[int]


class ShardMapStore:
    """Stores each shard map version as a small, immutable JSON file."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)

    def load(self, version: int | None = None) -> ShardMap | None:
        """Load the given version. By default, return the latest, or ``None`` if the store is empty."""
        file_name = (
            self._folder.last_name("map-*.json")
            if version is None
            else self._name(version)
        )
        return (
            ShardMap(**json.loads((self._folder / file_name).read_text()))
            if file_name
            else None
        )

    def save(self, shard_map: ShardMap) -> None:
        """Write a new version. Raises ``FileExistsError`` if another writer created it first."""
        (self._folder / self._name(shard_map.version)).create_text(
            json.dumps(asdict(shard_map))
        )

    @staticmethod
    def _name(version: int) -> str:
        return f"map-{version:08d}.json"


def record_bytes(text_col: Column | str) -> Column:
    """Return a record's size: the UTF-8 byte length of its text (zero if null) plus a fixed overhead."""
    return (
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")
        + RECORD_OVERHEAD_BYTES
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    store: ShardMapStore,
    key_col: str = "doc_id",
    size: Column | None = None,
    num_slots: int = SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add ``virtual_slot``, ``shard``, ``position`` (contiguous from 0 within a shard) and ``map_version`` columns.

    Bytes are summed per slot using ``size``, which defaults to ``record_bytes("text")``. The store's latest map is
    reused if it still has ``num_shards`` shards balanced within ``tolerance``; otherwise it is rebalanced and saved as
    the next version. ``num_slots`` applies to the first version only. ``df`` is read twice and must be deterministic.

    Every input row, including duplicates, is returned once with a unique position. Rows with equal keys share a slot,
    and hot slots are numbered across all tasks. Rows with a null key are distributed by a hash of their other columns.
    A null size counts as zero, and a very large record or a hot slot may get its own shard. Empty input produces a
    uniform map and no rows. Existing columns with the added names are overwritten. Within a slot, rows are ordered by
    key, size and content hash, so positions don't depend on input order.
    """
    current_map = store.load()
    num_slots = len(current_map.shard_of) if current_map else num_slots
    if not 0 < num_shards <= num_slots <= MAX_SLOTS:
        raise ConfigurationError(
            f"Shards and slots must satisfy 0 < {num_shards} <= {num_slots} <= {MAX_SLOTS}"
        )

    size = record_bytes("text") if size is None else size
    slotted_df = df.select(
        pack_row(), F.col(key_col).alias("key"), size.cast("long").alias("bytes")
    )
    content_hash = F.xxhash64(F.col("row").cast("string"))
    slot_hash = F.when(F.col("key").isNull(), content_hash).otherwise(F.xxhash64("key"))
    slotted_df = slotted_df.withColumn(
        "virtual_slot", F.pmod(slot_hash, F.lit(num_slots)).cast("int")
    )

    slot_row_counts = [0] * num_slots
    slot_bytes = [0] * num_slots
    for slot, row_count, total_bytes in (
        slotted_df.groupBy("virtual_slot").agg(F.count("*"), F.sum("bytes")).collect()
    ):
        slot_row_counts[slot], slot_bytes[slot] = row_count, total_bytes or 0
    shard_map = rebalance(current_map, slot_bytes, num_shards, tolerance)
    if shard_map is not current_map:
        store.save(shard_map)

    # A shard is the concatenation of its slots, so rows are numbered per slot and no task sorts a whole shard.
    shard_row_counts = [0] * num_shards
    slot_offsets = []
    for shard, row_count in zip(shard_map.shard_of, slot_row_counts):
        slot_offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += row_count
    index_in_slot = (
        F.row_number().over(
            Window.partitionBy("virtual_slot").orderBy("key", "bytes", content_hash)
        )
        - 1
    )
    rows_per_task = get_rows_per_task(df.sparkSession, sum(slot_row_counts))
    hot_slots = [
        slot
        for slot, row_count in enumerate(slot_row_counts)
        if row_count > rows_per_task
    ]
    is_hot = F.col("virtual_slot").isin(hot_slots)
    ranked_df = slotted_df.filter(~is_hot).withColumn("number", index_in_slot)
    if hot_slots:
        ranked_df = ranked_df.unionByName(
            add_hot_key_row_numbers(
                slotted_df.filter(is_hot), "virtual_slot", "key", "bytes"
            )
        )
    new_columns = {
        "virtual_slot": F.col("virtual_slot"),
        "shard": _lookup_by_slot(shard_map.shard_of).cast("int"),
        "position": _lookup_by_slot(slot_offsets) + F.col("number"),
        "map_version": F.lit(shard_map.version),
    }
    return unpack_row(ranked_df, new_columns)


def _lookup_by_slot(values: Sequence[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<long>")[F.col("virtual_slot")]


def rebalance(
    current: ShardMap | None,
    slot_bytes: Sequence[int],
    num_shards: int,
    tolerance: float = 0.01,
) -> ShardMap:
    """Return the next version of the shard map, or ``current`` itself if no slot needs to move.

    Unassigned slots (initially all of them) go to the least-loaded shard, largest first. Slots then move from heavier
    shards to the least-loaded one until loads differ by at most ``tolerance`` times the mean, or no move helps.
    """
    shard_slots = [[] for _ in range(num_shards)]
    unassigned = []
    for slot in range(len(slot_bytes)):
        shard = current.shard_of[slot] if current else num_shards
        (shard_slots[shard] if shard < num_shards else unassigned).append(slot)
    loads = [sum(slot_bytes[slot] for slot in slots) for slots in shard_slots]

    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in sorted(
        (slot for slot in unassigned if slot_bytes[slot]),
        key=lambda slot: -slot_bytes[slot],
    ):
        shard = load_heap[0][1]
        shard_slots[shard].append(slot)
        loads[shard] += slot_bytes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))
    for i, slot in enumerate(slot for slot in unassigned if not slot_bytes[slot]):
        shard_slots[i % num_shards].append(slot)

    allowed_gap = tolerance * sum(loads) / num_shards
    while move := _find_best_move(shard_slots, loads, slot_bytes, allowed_gap):
        slot, source, target = move
        shard_slots[source].remove(slot)
        shard_slots[target].append(slot)
        loads[source] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]

    shard_of = [
        shard
        for _, shard in sorted(
            (slot, i) for i, slots in enumerate(shard_slots) for slot in slots
        )
    ]
    if current and (current.shards, current.shard_of) == (num_shards, shard_of):
        return current
    return ShardMap(current.version + 1 if current else 1, num_shards, shard_of)


def _find_best_move(
    shard_slots: list[list[int]],
    loads: list[int],
    slot_bytes: Sequence[int],
    allowed_gap: float,
) -> tuple[int, int, int] | None:
    """Find a (slot, source, target) move to the least-loaded shard from the heaviest one that can narrow their gap."""
    target = loads.index(min(loads))
    for source in sorted(range(len(loads)), key=lambda shard: -loads[shard]):
        if (gap := loads[source] - loads[target]) <= allowed_gap:
            break
        if candidates := [
            slot for slot in shard_slots[source] if 0 < slot_bytes[slot] < gap
        ]:
            return (
                min(candidates, key=lambda slot: abs(2 * slot_bytes[slot] - gap)),
                source,
                target,
            )
    return None


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output as a new Parquet dataset partitioned by shard, with files in position order."""
    sorted_df = sharded_df.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
