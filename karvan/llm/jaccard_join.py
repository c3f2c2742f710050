"""Exact Jaccard self-join of document shingle sets, using a forest of count-vector R-trees.

A single tree for the whole corpus would have to compare all sets of similar size, because bounding boxes prune poorly
in high dimensions. The sets are therefore first partitioned into many small trees by ``Similarity.meeting_keys``, such
that every similar pair shares a tree. Each R-tree computes upper bounds on the overlaps, and the remaining candidate
pairs are verified against their full sets. A tree with more than ``BLOCK_SETS`` sets, or more than one task's share of
the total, is split into blocks. Each task processes one tile (a pair of blocks) at a time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from karvan.llm.components import connected_components
from karvan.llm.count_tree import (
    CountTree,
    build_count_vectors,
    is_similar,
    filter_shared_elements,
)
from karvan.llm.frames import (
    MAX_HOT_KEYS,
    Store,
    broadcast_if_small,
    find_hot_keys,
    sort_merge_join,
    skew_aware_left_join,
    unpack_row,
    pack_row,
    work_tables,
)
from karvan.llm.shingles import LEVEL_MASK, Similarity
from karvan.llm.texts import map_texts
from karvan.runtime import run_concurrently, materialize, task_count

BLOCK_SETS, MIN_BLOCK_SETS = 512, 64
BLOCK_SHINGLES = 2_000_000
# In a split tree, one in this many sets is also assigned to a second block.
SETS_PER_BRIDGE = 16
# With more blocks than this outside a tree's largest group, counting its shingles is cheaper than joining its tiles.
CROWDED_BLOCKS = 3
# Sample one in HOT_KEY_SAMPLING documents to detect hot keys, i.e. keys with more than HOT_KEY_LOAD of a task's rows.
# This only affects load balancing, not the results.
HOT_KEY_SAMPLING = 32
HOT_KEY_LOAD = 1 / 8

_LINK_COLUMNS = "one long, other long, overlap long, similarity double"
_LINK = pa.schema(
    {
        "one": pa.int64(),
        "other": pa.int64(),
        "overlap": pa.int64(),
        "similarity": pa.float64(),
    }
)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Pairs already known to be connected are skipped, so the cost of a large near-duplicate group is roughly linear
    in its size. Returns one row per input row. Null or blank texts have no shingles and match nothing, and long
    texts are not truncated. Rows with a null id match nothing and get a null component. Rows that share an id are
    treated as one document with the matches of all its texts. The similarity threshold is inclusive.
    Only ``doc_id`` and ``text`` are read, and empty input produces empty output.
    """
    with work_tables(docs.sparkSession) as store:
        forest = _Forest(docs, similarity, block_sets, store)
        edges = forest.links(_build_overlapping_blocks(forest.in_even_blocks())).select(
            "one", "other"
        )
        if forest.has_split_trees:
            known_components = connected_components(edges)
            unresolved = _find_unresolved_members(
                forest.members.filter(forest.is_split),
                known_components,
                similarity.percent,
                store,
            )
            extra_edges = forest.links(_build_unresolved_tiles(unresolved))
            edges = known_components.toDF("one", "other").unionByName(
                extra_edges.select("one", "other")
            )

        components = connected_components(
            edges.unionByName(forest.copies.select("one", "other"))
        )
        sizes = forest.profiles.select("doc_id", "n_shingles")
        has_id = F.col("doc_id").isNotNull()
        labelled = sizes.filter(has_id).join(
            components.toDF("doc_id", "component_id"), "doc_id", "left"
        )
        labelled = labelled.unionByName(sizes.filter(~has_id), allowMissingColumns=True)
        return materialize(
            labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity(), block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return every similar pair as ``one`` < ``other``, with the ``overlap`` and ``similarity`` of their sets.

    Documents with identical sets are paired only with the smallest id among them, which represents them in pairs
    with other sets. Edge cases are handled as in ``find_near_duplicate_groups``.
    """
    with work_tables(docs.sparkSession) as store:
        forest = _Forest(docs, similarity, block_sets, store)
        tiles = forest.members.withColumn("block", _assign_block(F.col("sets")))
        tiles = tiles.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), _count_blocks(F.col("sets")) - 1))
        )
        return materialize(
            forest.links(tiles, every_pair=True).unionByName(forest.copies).distinct()
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, plus all rows with a null id.

    Among rows that share an id, the one whose text sorts last is kept. All columns pass through unchanged.
    """
    groups = find_near_duplicate_groups(docs, similarity)
    has_id = F.col("doc_id").isNotNull()
    canonical_ids = (
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    rows = docs.filter(has_id).select(pack_row(), "doc_id")
    if (
        not groups.filter(has_id)
        .groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        # Spark applies this limit in each task before the shuffle, so duplicate ids don't cause skew.
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
        )
        rows = rows.withColumn("number", row_number).filter(F.col("number") == 1)
    return unpack_row(
        sort_merge_join(rows, canonical_ids, "doc_id", "left_semi"), {}
    ).union(docs.filter(~has_id))


class _Forest:
    """Materialized join stages: per-row ``profiles``, exact-duplicate edges (``copies``) and tree ``members``."""

    def __init__(
        self, docs: DataFrame, similarity: Similarity, block_sets: int, store: Store
    ):
        self._percent = similarity.percent
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        profile_schema = "n_shingles long, digest binary, keys array<long>"
        self.profiles = store(
            map_texts(
                texts,
                "text",
                partial(_profile_texts, similarity),
                profile_schema,
                ["doc_id"],
            )
        )
        valid_profiles = self.profiles.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        if has_hot_ids := not find_hot_keys(valid_profiles, "doc_id").isEmpty():
            valid_profiles = store(valid_profiles.distinct())
        exact_groups, tree_assignments = run_concurrently(
            docs.sparkSession,
            [
                partial(step, valid_profiles, store)
                for step in (_group_identical_sets, _assign_trees)
            ],
        )
        self.copies = exact_groups.filter(F.col("doc_id") != F.col("one")).selectExpr(
            "one", "doc_id AS other", "n_shingles AS overlap", "1D AS similarity"
        )

        canonical_docs = (
            exact_groups.filter(F.col("doc_id") == F.col("one"))
            .groupBy("doc_id")
            .agg(F.max("n_shingles").alias("size"))
        )
        memberships = store(tree_assignments.join(canonical_docs, "doc_id"))
        self._task_sets = max(
            MIN_BLOCK_SETS, memberships.count() // task_count(docs.sparkSession)
        )
        block_capacity = F.greatest(
            F.lit(1),
            F.least(F.lit(block_sets), F.floor(BLOCK_SHINGLES / F.avg("size"))),
        )
        trees = memberships.groupBy("tree").agg(
            F.count("*").alias("sets"), block_capacity.alias("block_sets")
        )
        trees = store(trees.filter(F.col("sets") > 1))
        self.is_split = F.col("sets") > F.least("block_sets", F.lit(self._task_sets))
        membership_count, self.has_split_trees = trees.agg(
            F.zeroifnull(F.sum("sets")), F.bool_or(self.is_split)
        ).first()

        # Store each set once, with all its tree memberships, so that it reaches its tiles in a single shuffle.
        matched = skew_aware_left_join(
            memberships, trees, "tree", "sets", "doc_id"
        ).filter(F.col("sets").isNotNull())
        memberships_by_doc = matched.groupBy("doc_id").agg(
            F.collect_list(F.struct(*trees.columns)).alias("seats")
        )
        member_texts = texts.join(
            broadcast_if_small(memberships_by_doc, membership_count), "doc_id"
        )
        sets = map_texts(
            member_texts,
            "text",
            partial(_compute_shingle_sets, similarity),
            "shingles binary",
            ["doc_id", "seats"],
        )
        self.members = store(sets.distinct() if has_hot_ids else sets).select(
            "doc_id", "shingles", F.inline("seats")
        )

    def in_even_blocks(self) -> DataFrame:
        """Return the members with block size capped at one task's share. This is free unless blocks are paired."""
        return self.members.withColumn(
            "block_sets", F.least("block_sets", F.lit(self._task_sets))
        )

    def links(self, tiles: DataFrame, every_pair: bool = False) -> DataFrame:
        """Join each ``block`` with its ``partner``. Return all edges if ``every_pair``, else enough for connectivity."""
        known_component = F.col(
            "component_id" if "component_id" in tiles.columns else "doc_id"
        ).alias("known")
        low = F.least("block", "partner").alias("low")
        high = F.greatest("block", "partner").alias("high")
        non_empty = tiles.select(
            "tree", low, high, "block", "doc_id", known_component, "shingles"
        ).filter(F.length("shingles") > 0)
        partitioned = non_empty.repartition(
            task_count(tiles.sparkSession), "tree", "low", "high"
        )
        join_tile = partial(_join_tile, percent=self._percent, every_pair=every_pair)
        return partitioned.groupBy("tree", "low", "high").applyInArrow(
            lambda tile: join_tile(tile), _LINK_COLUMNS
        )


def _profile_texts(similarity: Similarity, texts: pa.Array) -> dict:
    sets = similarity.sets(texts)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "keys": [similarity.meeting_keys(shingles).view(np.int64) for shingles in sets],
    }


def _compute_shingle_sets(similarity: Similarity, texts: pa.Array) -> dict:
    return {"shingles": [shingles.tobytes() for shingles in similarity.sets(texts)]}


def _group_identical_sets(profiles: DataFrame, store: Store) -> DataFrame:
    """Map each document to ``one``, the smallest id with an identical shingle set."""
    digest_counts = profiles.groupBy("digest").agg(
        F.min("doc_id").alias("one"), F.count("*").alias("copies")
    )
    exact_groups = skew_aware_left_join(
        profiles.drop("keys"),
        store(digest_counts.filter(F.col("copies") > 1)),
        "digest",
        "copies",
        "doc_id",
    )
    return store(
        exact_groups.select(
            "doc_id", "n_shingles", F.coalesce("one", "doc_id").alias("one")
        )
    )


def _assign_trees(profiles: DataFrame, store: Store) -> DataFrame:
    """Assign each ``doc_id`` that may have a match to one or more trees. A ``tree`` is identified by a document id."""
    key = F.explode("keys").alias("key")
    min_doc_id = F.min("doc_id")
    key_count = F.count("*")
    sample = profiles.filter(F.xxhash64("doc_id") % HOT_KEY_SAMPLING == 0)
    rows_per_task = sample.agg(F.sum(F.size("keys"))).scalar() / task_count(
        profiles.sparkSession
    )
    frequent_keys = (
        sample.select(key)
        .groupBy("key")
        .count()
        .filter(F.col("count") > HOT_KEY_LOAD * rows_per_task)
    )
    hot_keys = frequent_keys.orderBy(F.desc("count"), "key").limit(MAX_HOT_KEYS)
    doc_keys = profiles.select("doc_id", key)
    hot_keys = F.broadcast(store(hot_keys.select("key")))

    # Count hot keys by partial aggregation to avoid shuffling their rows. All other keys need one shuffle.
    hot_rows = doc_keys.join(hot_keys, "key")
    key_window = Window.partitionBy("key")
    hot_rows = hot_rows.join(
        F.broadcast(
            hot_rows.groupBy("key").agg(
                min_doc_id.alias("tree"), key_count.alias("uses")
            )
        ),
        "key",
    )
    cold_rows = doc_keys.join(hot_keys, "key", "left_anti")
    cold_rows = cold_rows.withColumns(
        {"tree": min_doc_id.over(key_window), "uses": key_count.over(key_window)}
    )
    shared_keys = (
        hot_rows.unionByName(cold_rows)
        .filter(F.col("uses") > 1)
        .withColumn("level", F.col("key").bitwiseAND(LEVEL_MASK))
    )

    # Prefix filter: similar sets share k keys, so each can drop its k - 1 most frequent ones. This avoids comparing
    # texts that only share a passage. Keys with the same minimum doc_id form one tree, so a pair shares few trees.
    rank = F.row_number().over(
        Window.partitionBy("doc_id", "level").orderBy(F.desc("uses"), "key")
    )
    prefix_keys = (
        shared_keys.repartition("doc_id")
        .withColumn("rank", rank)
        .filter(4 * F.col("rank") >= F.pow(2, "level"))
    )
    return store(prefix_keys.select("tree", "doc_id").distinct())


def _count_blocks(sets: Column) -> Column:
    return F.ceil(sets / F.col("block_sets"))


def _assign_block(sets: Column) -> Column:
    return F.pmod(F.xxhash64("tree", "doc_id"), _count_blocks(sets))


def _build_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating a few sets to a second block to connect duplicates across blocks."""
    member_hash = F.xxhash64("doc_id", "tree")
    primary_block = _assign_block(F.col("sets"))
    secondary_block = F.when(
        member_hash % SETS_PER_BRIDGE == 0,
        F.pmod(F.xxhash64(member_hash), _count_blocks(F.col("sets"))),
    ).otherwise(primary_block)
    with_blocks = members.withColumn(
        "block", F.explode(F.array_distinct(F.array(primary_block, secondary_block)))
    )
    return with_blocks.withColumn("partner", F.col("block"))


def _find_unresolved_members(
    members: DataFrame, known_components: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Return sets that may still connect two known components, with their tree's ``largest`` group and size (``uses``).

    Sets in the same group (``party``) don't need to be compared. A set's group is its known component, unless
    ``_prune_by_overlap_bound`` assigns a broader one.
    """
    labelled = members.join(
        known_components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labelled = labelled.withColumns(
        dict.fromkeys(["component_id", "party"], F.coalesce("component_id", "doc_id"))
    )
    trees = store(_find_unresolved_trees(labelled))
    if not trees.filter("is_crowded").isEmpty():
        rows = store(_filter_to_trees(labelled, trees))
        rows_to_prune, other_rows = (
            rows.filter(F.col("is_crowded") == flag).select(labelled.columns)
            for flag in (True, False)
        )
        labelled = _prune_by_overlap_bound(rows_to_prune, percent, store).unionByName(
            other_rows
        )
        trees = store(_find_unresolved_trees(labelled))
    return _filter_to_trees(labelled, trees)


def _find_unresolved_trees(labelled: DataFrame) -> DataFrame:
    group_counts = (
        labelled.groupBy("tree", "block_sets", "party")
        .count()
        .groupBy("tree", "block_sets")
    )
    trees = group_counts.agg(
        F.max(F.struct("count", "party")).alias("largest"), F.sum("count").alias("uses")
    )
    remaining_count = F.col("uses") - F.col("largest.count")
    needs_pruning = remaining_count > CROWDED_BLOCKS * F.col("block_sets")
    return trees.filter(remaining_count > 0).select(
        "tree", "largest", "uses", needs_pruning.alias("is_crowded")
    )


def _filter_to_trees(members: DataFrame, trees: DataFrame) -> DataFrame:
    return skew_aware_left_join(members, trees, "tree", "uses", "doc_id").filter(
        F.col("uses").isNotNull()
    )


def _prune_by_overlap_bound(
    members: DataFrame, percent: int, store: Store
) -> DataFrame:
    """Prune cross-component pairs using shingle counts, without any pairwise comparison.

    Only shingles shared by several components can contribute to such a pair's overlap. A set with too many unshared
    shingles can't have a new match and is dropped. A set with over half that many can only match a set with fewer,
    so all such sets form one group, with a null ``party``. This resolves pages built from the same template, and
    large duplicate groups that resemble each other, at a cost roughly linear in their row count.
    """
    with_set_ids = members.withColumn("set_id", F.xxhash64("doc_id", "shingles"))
    shingle = F.explode(F.arrow_udf(_unpack_sets, "array<long>")("shingles"))
    elements = store(
        with_set_ids.select("set_id", "component_id", "shingles").distinct()
    ).withColumn("shingle", shingle)
    is_shared = F.min("component_id") < F.max("component_id")
    shingle_stats = elements.groupBy("shingle").agg(
        F.count("*").alias("uses"), is_shared.alias("is_common")
    )
    shared_shingles = store(shingle_stats.filter("is_common").select("shingle", "uses"))
    joined = skew_aware_left_join(
        elements.select("set_id", "shingle"),
        shared_shingles,
        "shingle",
        "uses",
        "set_id",
    )

    shared_count = F.count("uses")
    set_size = F.count("*")
    match_flags = joined.groupBy("set_id").agg(
        is_similar(shared_count, set_size, shared_count, percent).alias("may_link"),
        is_similar(shared_count, set_size, set_size, percent).alias(
            "may_link_its_like"
        ),
    )
    candidates = with_set_ids.join(match_flags.filter("may_link"), "set_id")
    group_id = F.when(F.col("may_link_its_like"), F.col("party"))
    return store(candidates.withColumn("party", group_id).select(members.columns))


def _unpack_sets(sets: pa.Array) -> pa.Array:
    return pa.array(
        [np.frombuffer(shingles, np.int64) for shingles in sets.to_pylist()],
        pa.list_(pa.int64()),
    )


def _build_unresolved_tiles(rows: DataFrame) -> DataFrame:
    """Re-block split trees, putting each tree's largest group in separate blocks that aren't paired with each other."""
    largest_count = F.col("largest.count")
    remaining_count = F.col("uses") - F.col("largest.count")
    in_largest_group = F.col("party").eqNullSafe(F.col("largest.party"))
    block = F.when(
        in_largest_group, _count_blocks(remaining_count) + _assign_block(largest_count)
    ).otherwise(_assign_block(remaining_count))
    partner_count = _count_blocks(remaining_count) + F.when(
        in_largest_group, 0
    ).otherwise(_count_blocks(largest_count))
    return rows.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), partner_count - 1))
    )


def _join_tile(tile: pa.Table, percent: int, every_pair: bool) -> pa.Table:
    """Index one block of a tile, probe it with the other, and verify the candidate pairs."""
    ids = tile["doc_id"].to_numpy()
    blocks = tile["block"].to_numpy()
    low = tile["low"][0]
    high = tile["high"][0]
    build_rows = np.flatnonzero(blocks == low.as_py())
    probe_rows = np.flatnonzero(blocks == high.as_py())
    if not len(build_rows) or not len(probe_rows):
        return _LINK.empty_table()
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    sizes = pc.binary_length(tile["shingles"]).to_numpy().astype(np.int64) // 8
    tree = CountTree(
        build_count_vectors(
            *filter_shared_elements(np.concatenate(sets).view(np.int64), sizes)
        ),
        sizes,
        build_rows,
    )

    components = tile["known"].to_numpy().copy()
    edges = []
    for left_rows, right_rows in tree.survivors(probe_rows, percent):
        should_verify = (components[left_rows] != components[right_rows]) & (
            (left_rows < right_rows) | (low != high)
        )
        for left, right in zip(
            left_rows[should_verify].tolist(), right_rows[should_verify].tolist()
        ):
            if components[left] == components[right]:
                continue
            overlap = len(np.intersect1d(sets[left], sets[right], assume_unique=True))
            if is_similar(overlap, sizes[left], sizes[right], percent):
                edges.append(
                    (
                        *sorted(ids[[left, right]]),
                        overlap,
                        overlap / (sizes[left] + sizes[right] - overlap),
                    )
                )
                if not every_pair:
                    components[components == components[right]] = components[left]
    return (
        pa.table(list(map(list, zip(*edges))), schema=_LINK)
        if edges
        else _LINK.empty_table()
    )
