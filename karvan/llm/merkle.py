"""Merkle manifest of a dataset: a root hash that changes if any row changes, and an inclusion proof for every row.

Each row is a leaf. The leaves of a group (e.g. a source) are sorted by key, and every ``fan_out`` consecutive nodes
are hashed into a parent until one *subroot* remains. The subroots are combined into the root in the same way. Digests
are SHA-256 and are concatenated as hex strings.

Siblings are never collected with an aggregation. A node's ``position`` gives its index in its sibling group, and its
level's ``width`` gives the size of that group. Fixed-offset lag and lead expressions, masked by these two values, look
up each node's siblings, and the first child computes the parent hash. A window partition holds only a few sibling
groups, regardless of the size of the tree.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError, TableNotFoundError
from karvan.llm.frames import (
    MAX_BROADCAST_ENTRIES,
    skew_aware_left_join,
    add_row_numbers,
)
from karvan.operators.joins import salted_join
from karvan.operators.reshape import union_by_name
from karvan.runtime import materialize, write_parquet
from karvan.sources.files import Location

RUNS_PER_WINDOW = 8

_BLOCK = "PARTITION BY tree, block ORDER BY position, width NULLS FIRST"
_NO_STEPS = "CAST(array() AS array<struct<before: string, after: string>>)"
_NODE_COLUMNS = (
    "tree string, position long, width long, node string, before string, after string"
)


@dataclass(frozen=True)
class ManifestLayout:
    """The columns and tree structure of a manifest. Roots are comparable only if their layouts match."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "source"
    key: str = "doc_id"
    fan_out: int = 16

    def __post_init__(self):
        if self.fan_out < 2 or not self.fields:
            raise ConfigurationError(
                "A manifest needs a field to cover, and a fan-out of at least 2"
            )

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as ``<byte length>:<text>``, or as ``-`` if null."""
        texts = [F.col(name).cast("string") for name in self.fields]
        encoded = [
            F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
            for text in texts
        ]
        return _hash(*encoded)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof, so that a row can be verified without the rest of the dataset."""
    leaf_col = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(
        proof, leaf_col, lambda node, step: _hash(step["before"], node, step["after"])
    )


def compute_proof_digest(proof: Column | str) -> Column:
    """Hash all sibling digests in a proof, bottom-up and left to right."""
    return _hash(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        )
    )


class Manifest:
    """A stored manifest: a Parquet table per level, and ``manifest.json`` with the ``root``, which is written last."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)
        if not (file := self._folder / "manifest.json").exists():
            raise TableNotFoundError(f"There is no finished manifest in {path}")
        metadata = json.loads(file.read_text())
        self.root: str | None = metadata["root"]
        self.layout = ManifestLayout(**metadata["layout"])
        self._groups, self._top = (
            _Forest(self._folder / name, self.layout.fan_out, metadata["heights"][name])
            for name in ("groups", "top")
        )

    @classmethod
    def build(
        cls, rows: DataFrame, path: str, layout: ManifestLayout = ManifestLayout()
    ) -> "Manifest":
        """Hash all rows in one scan and write their trees to a new folder. Only digests are shuffled.

        Every row becomes a leaf, including duplicates, and long texts are hashed in full. Null and empty fields hash
        differently. Groups are sorted by their UTF-8 bytes, null groups and null keys sort first, and ties on the key
        are broken by leaf hash. Columns outside the layout aren't read. An empty table has a null root and no proofs.
        """
        return cls._from_leaves(_build_leaves(rows, layout), path, layout)

    def revise(
        self, path: str, rows: DataFrame, withdrawn: DataFrame | None = None
    ) -> "Manifest":
        """Write the manifest of the next release to a new folder, without reading unchanged rows.

        ``rows`` are upserted, replacing all leaves with matching keys, and the keys in ``withdrawn`` are deleted. Key
        matching is null-safe. The result is the same as running ``build`` on the full updated table.
        """
        upserts = materialize(_build_leaves(rows, self.layout))
        deletes = (
            []
            if withdrawn is None
            else [withdrawn.select(F.col(self.layout.key).alias("key"))]
        )
        null_safe_key = F.struct("key").alias("boxed")
        keys = materialize(
            union_by_name(upserts, *deletes).select(null_safe_key).distinct()
        )
        unchanged = salted_join(
            self._groups.leaves().select("*", null_safe_key), keys, "boxed", "left_anti"
        )
        return self._from_leaves(
            unchanged.select(upserts.columns).union(upserts), path, self.layout
        )

    def changes_since(self, earlier: "Manifest") -> DataFrame:
        """Return the keys whose rows differ between two releases, with ``change``: 'added', 'removed' or 'changed'.

        ``gained`` and ``lost`` count a key's added and removed leaves, including duplicates. No source data is read.
        Leaves of groups with matching subroots aren't shuffled, unless there are too many changed groups to broadcast.
        """
        if self.layout != earlier.layout:
            raise ConfigurationError(
                "Only manifests of the same layout can be compared"
            )
        subroots = (
            union_by_name(self._top.leaves(), earlier._top.leaves())
            .groupBy("key", "node")
            .count()
        )
        trees = materialize(
            subroots.filter("count = 1")
            .select(F.xxhash64("key").alias("tree_hash"))
            .distinct()
        )
        sides = {1: self, -1: earlier}
        leaves = union_by_name(
            *(
                side._groups.leaves().withColumn("sign", F.lit(sign))
                for sign, side in sides.items()
            )
        )
        if trees.count() <= MAX_BROADCAST_ENTRIES:
            leaves = leaves.join(
                F.broadcast(trees),
                F.xxhash64("tree") == F.col("tree_hash"),
                "left_semi",
            )
        deltas = (
            leaves.groupBy("tree", "key", "node")
            .agg(F.sum("sign").alias("more"))
            .filter("more != 0")
        )
        counts = F.expr("sum(greatest(more, 0)) AS gained"), F.expr(
            "sum(greatest(-more, 0)) AS lost"
        )
        change = F.expr(
            "CASE WHEN lost = 0 THEN 'added' WHEN gained = 0 THEN 'removed' ELSE 'changed' END AS change"
        )
        return (
            deltas.groupBy("key")
            .agg(*counts)
            .select(F.col("key").alias(self.layout.key), change, "gained", "lost")
        )

    @classmethod
    def _from_leaves(
        cls, leaves: DataFrame, path: str, layout: ManifestLayout
    ) -> "Manifest":
        spark = leaves.sparkSession
        folder = Location(leaves.sparkSession, path)
        groups = _Forest.grow(leaves, folder / "groups", layout.fan_out)
        subroots = groups.roots().select(
            F.lit("").alias("tree"), F.col("tree").alias("key"), "node", "height"
        )
        top = _Forest.grow(subroots, folder / "top", layout.fan_out)
        root = top.roots().first()
        heights = {"groups": groups.height, "top": top.height}
        metadata = {
            "root": root and root.node,
            "layout": asdict(layout),
            "heights": heights,
        }
        (folder / "manifest.json").create_text(json.dumps(metadata, indent=2))
        return cls(spark, path)

    def subroots(self) -> DataFrame:
        """Return each group's ``subroot``. Comparing these across manifests shows which groups differ."""
        group = F.when(F.col("key") != "", F.substr("key", F.lit(2))).alias(
            self.layout.group
        )
        return self._top.leaves().select(group, F.col("node").alias("subroot"))

    def proofs(self) -> DataFrame:
        """Return each key with its ``leaf``, ``subroot``, ``root`` and ``proof``.

        For each level, a proof lists the siblings ``before`` and ``after`` the node on the path to the root.
        """
        return self._proven(self._groups.leaves())

    def proofs_for(self, wanted: DataFrame) -> DataFrame:
        """Return the ``proofs`` for the keys in ``wanted``, e.g. the keys of one shard.

        At the leaf level, only the sibling groups of these keys are windowed. Key matching is null-safe. Each matching
        leaf is returned once, even if its key is requested repeatedly, and unknown keys produce no rows.
        """
        keys = materialize(
            wanted.select(
                F.struct(F.col(self.layout.key).alias("key")).alias("boxed")
            ).distinct()
        )
        parent_key = F.struct(
            "tree", _int_divide(F.col("position"), self.layout.fan_out).alias("number")
        )
        leaves = self._groups.leaves().withColumns(
            {"boxed": F.struct("key"), "run": parent_key}
        )
        requested = salted_join(leaves, keys, "boxed", "left_semi").groupBy("run")
        requested = materialize(
            requested.agg(F.collect_list("position").alias("asked"))
        )
        siblings = leaves.join(requested, "run").withColumn(
            "asked", F.array_contains("asked", F.col("position"))
        )
        return self._proven(siblings, "asked").filter("asked").drop("asked")

    def verify(self, rows: DataFrame) -> DataFrame:
        """Return the ``proofs`` with ``folded_root``, recomputed from ``rows``, and a ``verified`` flag.

        A leaf is intact if any row still hashes to it. Otherwise, the root is recomputed from a row with the same key
        that isn't in the manifest, choosing the smallest leaf hash if there are several. If there is none, the row is
        missing and ``folded_root`` is null.
        """
        mismatches = self._tally(rows)
        unlisted = (
            mismatches.filter("listed = 0")
            .groupBy("key")
            .agg(F.min("node").alias("stranger"))
        )
        changed = mismatches.filter("present = 0").join(unlisted, "key", "left")
        changed = changed.groupBy("node").agg(
            F.sum("listed").alias("listed"), F.min("stranger").alias("stranger")
        )
        leaves = skew_aware_left_join(
            self._groups.leaves(), materialize(changed), "node", "listed", "position"
        )
        current_leaf = F.when(F.isnull("listed"), F.col("node")).otherwise(
            F.col("stranger")
        )
        proofs = self._proven(
            leaves.withColumn("present", current_leaf).drop("listed", "stranger"),
            "present",
        )
        recomputed = proofs.withColumn(
            "folded_root", compute_root_from_proof("present", "proof")
        ).drop("present")
        return recomputed.withColumn(
            "verified", F.col("folded_root").eqNullSafe(F.col("root"))
        )

    def differences(self, rows: DataFrame) -> DataFrame:
        """Return each key and ``leaf`` whose counts in the manifest (``listed``) and in ``rows`` (``present``) differ.

        Unlike ``verify``, this also detects added and duplicated rows.
        """
        return self._tally(rows).toDF(self.layout.key, "leaf", "listed", "present")

    def _tally(self, rows: DataFrame) -> DataFrame:
        actual = rows.select(
            F.col(self.layout.key).alias("key"), self.layout.leaf().alias("node")
        )
        grouped = union_by_name(
            self._groups.leaves().select("key", "node", "position"), actual
        ).groupBy("key", "node")
        counts = grouped.agg(
            F.count("position").alias("listed"),
            F.count_if(F.isnull("position")).alias("present"),
        )
        return materialize(counts.filter("listed != present"))

    def _proven(self, leaves: DataFrame, *extra_cols: str) -> DataFrame:
        root = self._top.roots().select(
            "tree", "height", F.expr(_NO_STEPS).alias("proof"), "node"
        )
        subroots = self._top.prove(self._top.leaves(), root)
        proofs = self._groups.prove(
            leaves,
            materialize(subroots.selectExpr("key AS tree", "height", "proof", "node")),
        )
        columns = [
            F.col("key").alias(self.layout.key),
            F.col("node").alias("leaf"),
            F.col("top").alias("subroot"),
        ]
        return proofs.select(
            *columns,
            F.lit(self.root).cast("string").alias("root"),
            "proof",
            *extra_cols,
        )


@dataclass(frozen=True)
class _Forest:
    """A set of Merkle trees, stored by level. The tallest has ``height`` levels above its leaves.

    Internal nodes are stored with their sibling digests. There are too many leaves for that, so their siblings are
    computed during proof generation.
    """

    folder: Location
    fan_out: int
    height: int

    @classmethod
    def grow(cls, leaves: DataFrame, folder: Location, fan_out: int) -> "_Forest":
        """Build and write each ``tree`` from its leaves, sorted by ``key`` and ``node``."""
        numbered = add_row_numbers(materialize(leaves), "tree", "key", "node")
        level = numbered.withColumnsRenamed({"number": "position", "rows": "width"})
        level = write_parquet(level, (folder / "level-0").uri)
        max_width = level.agg(F.max("width")).first()[0] or 0
        height = 0
        level = _assign_blocks(level, fan_out).selectExpr(
            "*", *_build_sibling_exprs(fan_out)
        )
        while max_width > fan_out**height:
            height += 1
            first_children = level.filter(f"width > 1 AND position % {fan_out} = 0")
            parents = first_children.select(
                "tree",
                _int_divide(F.col("position"), fan_out).alias("position"),
                _int_divide(F.col("width") + fan_out - 1, fan_out).alias("width"),
                _hash("node", "after").alias("node"),
            )
            parents = _assign_blocks(parents, fan_out).selectExpr(
                *parents.columns, *_build_sibling_exprs(fan_out)
            )
            level = write_parquet(parents, (folder / f"level-{height}").uri)
        return cls(folder, fan_out, height)

    def leaves(self) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / "level-0").uri)

    def roots(self) -> DataFrame:
        """Return the root ``node`` and ``height`` of each ``tree``."""
        levels = (
            self._level(height).withColumn("height", F.lit(height))
            for height in range(self.height + 1)
        )
        return (
            union_by_name(*levels).filter("width = 1").select("tree", "node", "height")
        )

    def prove(self, leaves: DataFrame, roots: DataFrame) -> DataFrame:
        """Add each leaf's tree root (``top``) and its ``proof``, extended with that tree's proof from ``roots``.

        Proofs are propagated top-down. A parent row sorts just before its children and is masked out of their sibling
        lookups. The shared part of a proof is therefore shuffled once per sibling group rather than once per leaf.
        """
        parents = []
        parent_expr = (
            f"last(above, true) OVER ({_BLOCK} ROWS UNBOUNDED PRECEDING) AS parent"
        )
        proof_expr = f"if(width > 1, array(struct(before, after)), {_NO_STEPS}) || parent.proof AS proof"
        for height in reversed(range(self.height + 1)):
            level_roots = roots.filter(F.col("height") == height)
            parents.append(
                level_roots.selectExpr(
                    "tree", "0L AS position", "struct(node AS top, proof) AS above"
                )
            )
            nodes, siblings = (
                (self._level(height), [])
                if height
                else (leaves, _build_sibling_exprs(self.fan_out))
            )
            rows = _assign_blocks(
                union_by_name(nodes, *parents), self.fan_out
            ).selectExpr("*", parent_expr, *siblings)
            proofs = rows.filter("node IS NOT NULL").selectExpr(
                "*", "parent.top", proof_expr
            )
            first_child_expr = f"position * {self.fan_out} AS position"
            parents = [
                proofs.selectExpr(
                    "tree", first_child_expr, "struct(top, proof) AS above"
                )
            ]
        return proofs

    def _level(self, height: int) -> DataFrame:
        return self.folder.spark.read.schema(_NODE_COLUMNS).parquet(
            (self.folder / f"level-{height}").uri
        )


def _build_leaves(rows: DataFrame, layout: ManifestLayout) -> DataFrame:
    tree = F.coalesce(
        F.concat(F.lit(":"), F.col(layout.group).cast("string")), F.lit("")
    ).alias("tree")
    return rows.select(
        tree, F.col(layout.key).alias("key"), layout.leaf().alias("node")
    )


def _assign_blocks(nodes: DataFrame, fan_out: int) -> DataFrame:
    return nodes.withColumn(
        "block", _int_divide(F.col("position"), fan_out * RUNS_PER_WINDOW)
    )


def _build_sibling_exprs(fan_out: int) -> list[str]:
    """Build SQL expressions that concatenate the sibling digests ``before`` and ``after`` a node, left to right."""
    slot = f"position % {fan_out}"
    offsets = range(1, fan_out)
    group_size = f"least({fan_out}, width - position + {slot})"
    lags = (
        f"if({offset} <= {slot}, lag(node, {offset}) OVER ({_BLOCK}), '')"
        for offset in reversed(offsets)
    )
    leads = (
        f"if({slot} + {offset} < {group_size}, lead(node, {offset}) OVER ({_BLOCK}), '')"
        for offset in offsets
    )
    return [
        f"concat({', '.join(lags)}) AS before",
        f"concat({', '.join(leads)}) AS after",
    ]


def _int_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _hash(*parts: Column | str) -> Column:
    return F.sha2(F.concat(*parts), 256)
