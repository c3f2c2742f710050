"""Connected components of a graph of ids, computed by iterative graph contraction."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.llm.frames import Store, skew_aware_left_join, work_tables
from karvan.runtime import materialize

MAX_TASK_EDGES = 250_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Label each ``node`` of the edges (``one``, ``other``) with ``component_id``, the minimum id in its component.

    Each iteration merges nodes with their neighbours, shrinking the graph by a constant fraction on average, even for
    a chain. Once at most ``max_task_edges`` edges remain, a single task processes the rest. Self-loops and edges with
    a null endpoint are ignored, and duplicate edges don't affect the result.
    """
    with work_tables(edges.sparkSession) as store:
        edges = store(
            edges.select("one", "other").filter(F.col("one") != F.col("other"))
        )
        contractions = []
        while edges.count() > max_task_edges:
            mapping, groups = _merge_neighbours(edges, len(contractions), store)
            contractions.append((mapping, groups))
            edges = store(_contract_edges(edges, mapping))

        labels = edges.coalesce(1).mapInArrow(
            _compute_local_components, "node long, component_id long"
        )
        for mapping, groups in reversed(contractions):
            group_labels = groups.join(
                store(labels).withColumnRenamed("node", "merged"), "merged", "left"
            ).select(
                "merged",
                "members",
                F.coalesce("component_id", "merged").alias("component_id"),
            )
            labels = skew_aware_left_join(
                mapping, store(group_labels), "merged", "members", "node"
            ).select("node", "component_id")
        return materialize(labels)


def _merge_neighbours(
    edges: DataFrame, iteration: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Group nodes by the lowest-ranked node in their neighbourhood, and label each group with its minimum id."""

    def rank(column: str) -> Column:
        # Rank by id first, to collapse stars centred on their minimum id in one step. Then rank by hash to split chains.
        return F.xxhash64(column, F.lit(iteration)) if iteration else F.col(column)

    neighbours = edges.toDF("node", "neighbour").unionByName(
        edges.toDF("neighbour", "node")
    )
    min_neighbours = neighbours.groupBy("node").agg(
        F.min_by("neighbour", rank("neighbour")).alias("first"),
        F.count("*").alias("degree"),
    )
    hub = F.when(rank("first") < rank("node"), F.col("first")).otherwise(F.col("node"))
    node_hubs = store(min_neighbours.select("node", "degree", hub.alias("hub")))
    groups = store(
        node_hubs.groupBy("hub").agg(
            F.min("node").alias("merged"), F.count("*").alias("members")
        )
    )
    mapping = skew_aware_left_join(node_hubs, groups, "hub", "members", "node").select(
        "node", "degree", "merged"
    )
    return store(mapping), groups


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for _ in range(2):
        remapped = skew_aware_left_join(
            edges.toDF("node", "other"),
            mapping,
            "node",
            "degree",
            F.struct("node", "other"),
        )
        edges = remapped.select("other", "merged").distinct()
    normalized = edges.select(
        F.least("other", "merged").alias("one"),
        F.greatest("other", "merged").alias("other"),
    )
    return normalized.filter(F.col("one") != F.col("other")).distinct()


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        nodes, indices = np.unique(
            np.stack([edges["one"].to_numpy(), edges["other"].to_numpy()]),
            return_inverse=True,
        )
        labels = merge_labels(np.arange(len(nodes)), *indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component_id": nodes[labels]})


def merge_labels(labels: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges with in-memory union-find, where ``labels`` maps each index to the minimum index in its component."""
    labels = labels.copy()
    while (is_unmerged := labels[src] != labels[dst]).any():
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
