"""Exact near-duplicate detection for embeddings, using cosine similarity.

Distinct vectors are quantised to 8 bits and hash-partitioned into blocks. Each pair of blocks forms a tile of integer
dot products, and only the compact codes are shuffled to the tiles. A full-precision vector is fetched only for tiles
where its error bound allows a match, and only those candidate pairs are verified. A tile emits one count and one edge
per matched vector rather than every pair. Compute is quadratic in the number of distinct vectors, but memory per task
is bounded.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.llm.components import connected_components, merge_labels
from karvan.llm.frames import Store, skew_aware_left_join, work_tables
from karvan.llm.quantised import (
    Quantised,
    compute_cosines,
    iter_candidate_pairs,
    quantise,
    rescale,
)
from karvan.runtime import materialize, task_count

MIN_BLOCK_VECTORS = 2048
MAX_BLOCK_BYTES = 8 << 20

_TILE_KEYS = ("width", "low", "high")
_TILE_SCHEMA = "width int, low long, high long, block long, vec_id long"
_EDGE_SCHEMA = "one long, other long, links long"


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, block_vectors: int | None = None
) -> DataFrame:
    """Return each ``vec_id`` with its match count ``n_links``, its ``component_id`` and a ``kept`` flag.

    Two ``embedding`` vectors match if their double-precision cosine similarity is at least ``threshold``; identical
    vectors always match. ``component_id`` is the minimum id in the connected component, and only that id is ``kept``.
    ``block_vectors`` defaults to a block size that fully uses the cluster and fits in a task's memory.

    Null, empty and zero vectors are invalid and never match, as are vectors with null or non-finite values. Vectors of
    different lengths don't match either. Rows are deduplicated by id, keeping the greatest valid vector. Rows with a
    null id never match and collapse into one row with a null component and ``kept`` set to false. Very long vectors
    are compared in full, using smaller blocks. Other columns are ignored. Empty input produces no rows.
    """
    if not -1 <= threshold <= 1:
        raise ConfigurationError("A cosine lies between -1 and 1")
    with work_tables(embeddings.sparkSession) as store:
        return materialize(
            _compute_vector_components(embeddings, threshold, block_vectors, store)
        )


def _compute_vector_components(
    embeddings: DataFrame, threshold: float, block_vectors: int | None, store: Store
) -> DataFrame:
    valid_vector = F.when(
        F.col("vec_id").isNotNull() & _is_valid_vector(F.col("embedding")),
        F.col("embedding"),
    )
    vectors = embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(valid_vector).alias("vector")
    )
    vectors = store(
        vectors.withColumn("digest", F.arrow_udf(_hash_vectors, "binary")("vector"))
    )
    distinct = store(
        vectors.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.count("*").alias("copies"),
            F.any_value("vector").alias("vector"),
        )
    )

    candidates = _find_candidates(
        distinct, threshold, block_vectors or _choose_block_size(distinct), store
    )
    tiles = _group_by_tile(candidates.join(distinct.drop("digest"), "vec_id"))
    edges = store(
        tiles.applyInArrow(
            lambda tile: _verify_tile_candidates(tile, threshold), _EDGE_SCHEMA
        )
    )

    link_counts = edges.groupBy(F.col("one").alias("vec_id")).agg(
        F.sum("links").alias("links")
    )
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    results = distinct.join(link_counts, "vec_id", "left").join(
        components, "vec_id", "left"
    )
    results = results.select(
        "digest",
        "copies",
        "links",
        F.coalesce("component_id", "vec_id").alias("first_id"),
    )
    component_id = F.coalesce("first_id", "vec_id")
    return skew_aware_left_join(
        vectors.drop("vector"), store(results), "digest", "copies", "vec_id"
    ).select(
        "vec_id",
        (
            F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    # NaN sorts above infinity, so the min and max are enough to check that a vector is finite and non-zero.
    max_abs = F.greatest(F.abs(F.array_max(vector)), F.abs(F.array_min(vector)))
    return (
        (F.size(F.array_compact(vector)) == F.size(vector))
        & (max_abs > 0)
        & (max_abs < math.inf)
    )


def _hash_vectors(vectors: pa.Array) -> pa.Array:
    rows = vectors.to_numpy(zero_copy_only=False)
    # Adding zero normalizes -0.0 to 0.0, so both hash the same.
    return pa.array(
        [None if row is None else xxhash.xxh3_128_digest(row + 0.0) for row in rows],
        pa.binary(),
    )


def _choose_block_size(distinct: DataFrame) -> int:
    count, max_width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    size_for_parallelism = count / math.sqrt(8 * task_count(distinct.sparkSession))
    return max(
        1,
        int(
            min(
                max(MIN_BLOCK_VECTORS, size_for_parallelism),
                MAX_BLOCK_BYTES / ((max_width or 0) + 32),
            )
        ),
    )


def _group_by_tile(rows: DataFrame):
    return rows.repartition(task_count(rows.sparkSession), *_TILE_KEYS).groupBy(
        *_TILE_KEYS
    )


def _find_candidates(
    distinct: DataFrame, threshold: float, block_vectors: int, store: Store
) -> DataFrame:
    """Return, for each tile, the ids of the vectors that may have a match in it."""
    num_blocks = max(1, math.ceil(distinct.count() / block_vectors))
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).alias("block")
    with_block = distinct.select(
        F.size("vector").alias("width"), block_id, "vec_id", "vector"
    )
    schema = (
        "width int, block long, ids binary, codes binary, scales binary, errors binary"
    )
    packed = store(
        with_block.groupBy("width", "block").applyInArrow(_pack_block, schema)
    )
    block_pairs = packed.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    tiles = block_pairs.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return _group_by_tile(tiles).applyInArrow(
        lambda tile: _find_tile_candidates(tile, threshold), _TILE_SCHEMA
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows), -1)


def _pack_block(rows: pa.Table) -> pa.Table:
    arrays = {"ids": rows["vec_id"].to_numpy(), **quantise(_to_matrix(rows))._asdict()}
    blobs = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"width": rows["width"][:1], "block": rows["block"][:1], **blobs})


def _unpack_blocks(rows: Iterable[dict]) -> Iterator[Quantised]:
    for row in rows:
        codes = np.frombuffer(row["codes"], np.int8).reshape(-1, row["width"])
        yield Quantised(
            codes, np.frombuffer(row["scales"]), np.frombuffer(row["errors"])
        )


def _find_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    rows = tile.to_pylist()
    blocks = list(_unpack_blocks(rows))
    masks = [np.zeros(len(block.codes), bool) for block in blocks]
    if len(rows) == len({rows[0]["low"], rows[0]["high"]}):
        for left, right in iter_candidate_pairs(blocks[0], blocks[-1], threshold):
            masks[0][left] = masks[-1][right] = True
    ids = np.concatenate(
        [np.frombuffer(row["ids"], np.int64)[mask] for row, mask in zip(rows, masks)]
    )
    row_indices = np.repeat(np.arange(len(rows)), [mask.sum() for mask in masks])
    return (
        tile.select([*_TILE_KEYS, "block"])
        .take(row_indices)
        .append_column("vec_id", pa.array(ids))
    )


def _verify_tile_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify candidates in full precision, returning each matched vector's tile-local component id and match count."""
    tile = tile.sort_by("vec_id")
    ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("vec_id", "copies", "block")
    )
    vectors = rescale(_to_matrix(tile))
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    indices_by_block = [
        np.flatnonzero(block_ids == block_id) for block_id in np.unique(block_ids)
    ]
    blocks = [quantise(vectors[indices]) for indices in indices_by_block]

    labels = np.arange(len(ids))
    link_counts = np.zeros(len(ids), np.int64)
    for left, right in iter_candidate_pairs(blocks[0], blocks[-1], threshold):
        left = indices_by_block[0][left]
        right = indices_by_block[-1][right]
        is_match = compute_cosines(vectors, squared_norms, left, right) >= threshold
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        labels = merge_labels(labels, left, right)
    return pa.table({"one": ids, "other": ids[labels], "links": link_counts}).filter(
        link_counts > 0
    )
