"""K-means on embeddings, using exact integer arithmetic so results are reproducible on any Spark cluster.

Vectors are quantized to integers and stored once as ``bit_planes``, at about a fifth of their original size. In each
iteration, every task computes distances to the centroids and emits one partial sum per centroid and component.
Vectors are never shuffled, so skewed cluster sizes add no cost.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.llm.bit_planes import BitPlanes, floor_to_integers
from karvan.llm.frames import work_tables
from karvan.runtime import materialize, create_report_df
from karvan.sources.files import Location

# A task holds one block's distances to all centroids in memory, so blocks shrink as the centroid count grows.
BLOCK_VECTORS, BLOCK_DISTANCES = 2048, 1 << 18

# Partial sums are split into digits of this many bits, so Spark can aggregate arbitrary-precision integers.
_DIGIT_BITS = 32
_BLOCK_COLUMNS = "vec_ids array<long>, depth int, planes binary"
_ASSIGNMENT_COLUMNS = "vec_id long, cluster int, distance long"


@dataclass(frozen=True)
class Centroids:
    """A k-means model with one integer row per centroid. A component ``x`` is quantized to ``floor(scale * x)``."""

    points: np.ndarray
    scale: float

    @property
    def dimensions(self) -> int:
        return self.points.shape[1]

    def digests(self) -> list[str]:
        """Return the SHA-256 of each centroid's comma-separated components, for comparing runs."""
        return [
            hashlib.sha256(",".join(map(str, point)).encode()).hexdigest()
            for point in self.points.tolist()
        ]

    def assign(self, embeddings: DataFrame) -> DataFrame:
        """Assign a ``cluster`` and ``distance`` to each vector, including unseen ones, as in ``cluster_vectors``."""
        return _assign_clusters(
            _pack_bit_planes(
                _filter_valid_vectors(embeddings, self.dimensions, self.scale), self
            ),
            self,
        )

    def refine(
        self, embeddings: DataFrame, rounds: int
    ) -> tuple["Centroids", DataFrame]:
        """Run up to ``rounds`` more iterations and return centroids and assignments, as in ``cluster_vectors``.

        On the same vectors, this is equivalent to one longer run. If the corpus has grown, cluster ids are preserved.
        """
        centroids = self
        with work_tables(embeddings.sparkSession) as store:
            blocks = store(
                _pack_bit_planes(
                    _filter_valid_vectors(embeddings, self.dimensions, self.scale), self
                )
            )
            for _ in range(rounds if len(self.points) else 0):
                previous, centroids = centroids, _update_centroids(blocks, centroids)
                if np.array_equal(previous.points, centroids.points):
                    break
            return centroids, materialize(_assign_clusters(blocks, centroids))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids to a new JSON file that ``load`` restores exactly."""
        model = {
            "scale": self.scale,
            "dimensions": self.dimensions,
            "points": self.points.tolist(),
        }
        Location(spark, path).create_text(json.dumps(model))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Centroids":
        model = json.loads(Location(spark, path).read_text())
        return cls(
            np.array(model["points"], object).reshape(-1, model["dimensions"]),
            model["scale"],
        )


def cluster_vectors(
    embeddings: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    scale: float = 64,
    seed: int = 0,
) -> tuple[Centroids, DataFrame]:
    """Run k-means and return the centroids and each ``vec_id`` with its ``cluster`` and squared ``distance``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order. Each of up
    to ``rounds`` iterations assigns every vector to its nearest centroid, breaking ties by lowest cluster id, and
    updates each centroid to the floored mean of its vectors. An empty cluster's centroid is unchanged. If there are
    fewer vectors than ``clusters``, fewer centroids are returned.

    A row is dropped if its ``embedding`` is null, has any length other than ``dimensions``, or contains a component
    that is null or non-finite after scaling. Components of any magnitude are exact, but a distance that overflows
    int64 is null. Duplicate rows are each counted and returned. Rows with a null id are also clustered, but are chosen
    last as initial centroids. Other columns are ignored. Empty input produces no centroids and no rows.
    """
    if clusters < 1 or dimensions < 1 or rounds < 0 or not 0 < scale < float("inf"):
        raise ConfigurationError(
            "Clusters, dimensions and scale must be positive, and rounds must not be negative"
        )
    valid_vectors = _filter_valid_vectors(embeddings, dimensions, scale)
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    seeds = (
        valid_vectors.orderBy(sort_key.asc_nulls_last(), "embedding")
        .limit(clusters)
        .toArrow()["embedding"]
    )
    centroids = Centroids(
        _quantize_embeddings(seeds.combine_chunks(), dimensions, scale).astype(object),
        scale,
    )
    return centroids.refine(embeddings, rounds)


def summarize_clusters(centroids: Centroids, assignments: DataFrame) -> DataFrame:
    """Report ``vectors``, ``cluster_inertia`` and ``centroid_sha256`` per ``cluster``, plus the total ``inertia``.

    Inertia is the sum of squared distances, or null if it overflows int64.
    """
    has_all_distances = F.count("distance") == F.count("*")
    stats = (
        assignments.groupBy("cluster")
        .agg(F.count("*"), F.when(has_all_distances, F.try_sum("distance")))
        .collect()
    )
    by_cluster = {
        cluster: {"vectors": count, "cluster_inertia": inertia}
        for cluster, count, inertia in stats
    }
    inertias = [inertia for *_, inertia in stats]
    defaults = {
        "vectors": 0,
        "cluster_inertia": 0,
        "inertia": None if None in inertias else _to_long_or_none(sum(inertias)),
    }
    rows = [
        {"cluster": cluster, "centroid_sha256": digest}
        | defaults
        | by_cluster.get(cluster, {})
        for cluster, digest in enumerate(centroids.digests())
    ]
    schema = "cluster int, vectors long, cluster_inertia long, inertia long, centroid_sha256 string"
    return create_report_df(assignments.sparkSession, rows, schema)


def _filter_valid_vectors(
    embeddings: DataFrame, dimensions: int, scale: float
) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding"
    )
    is_finite = F.forall(
        "embedding",
        lambda component: F.abs(component.cast("double") * scale) < float("inf"),
    )
    return vectors.filter((F.size("embedding") == dimensions) & is_finite)


def _quantize_embeddings(
    embeddings: pa.Array, dimensions: int, scale: float
) -> np.ndarray:
    return floor_to_integers(
        embeddings.flatten().cast(pa.float64()).to_numpy().reshape(-1, dimensions)
        * scale
    )


def _pack_bit_planes(valid_vectors: DataFrame, centroids: Centroids) -> DataFrame:
    """Pack vectors into blocks of bit planes, each with the minimum bit depth that fits its components."""
    dimensions = centroids.dimensions
    scale = centroids.scale
    block_size = min(
        BLOCK_VECTORS, BLOCK_DISTANCES // max(len(centroids.points), 1) + 1
    )

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_size):
                vec_ids, embeddings = batch[start : start + block_size].columns
                words = BitPlanes.pack(
                    _quantize_embeddings(embeddings, dimensions, scale)
                ).words
                ids = pa.ListArray.from_arrays([0, len(vec_ids)], vec_ids)
                yield pa.record_batch(
                    {
                        "vec_ids": ids,
                        "depth": np.int32([len(words)]),
                        "planes": [words.tobytes()],
                    }
                )

    return valid_vectors.mapInArrow(pack_partition, _BLOCK_COLUMNS)


def _iter_block_distances(
    batches: Iterable[pa.RecordBatch], points: np.ndarray
) -> Iterator[tuple[pa.Array, BitPlanes, np.ndarray]]:
    """Yield each block's vector ids, bit planes and squared distances to all centroids."""
    centroid_planes = BitPlanes.pack(points)
    for batch in batches:
        for ids, depth, packed in zip(*batch.columns):
            planes = BitPlanes(
                np.frombuffer(packed.as_py(), "<u8").reshape(
                    depth.as_py(), len(ids), -1
                )
            )
            yield ids.values, planes, planes.squared_distances(centroid_planes)


def _update_centroids(blocks: DataFrame, centroids: Centroids) -> Centroids:
    """Run one k-means iteration. ``cell`` is a flat index into the matrix of per-cluster component sums and counts."""
    points = centroids.points
    dimensions = centroids.dimensions
    shape = len(points), dimensions + 1

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for _, planes, distances in _iter_block_distances(batches, points):
            nearest = distances.argmin(axis=1)
            for cluster, count in zip(*np.unique(nearest, return_counts=True)):
                sums[cluster, :-1] += planes.total(nearest == cluster)[:dimensions]
                sums[cluster, -1] += int(count)
        signs = np.sign(sums.ravel())
        magnitudes = np.abs(sums.ravel())
        for shift in range(0, magnitudes.max(initial=0).bit_length(), _DIGIT_BITS):
            digits = (signs * ((magnitudes >> shift) % (1 << _DIGIT_BITS))).astype(
                np.int64
            )
            cells = np.flatnonzero(digits)
            yield pa.record_batch(
                {
                    "cell": cells,
                    "shift": np.full(len(cells), shift),
                    "digit": digits[cells],
                }
            )

    totals = np.zeros(shape, object)
    partial_sums = blocks.mapInArrow(
        compute_partial_sums, "cell long, shift long, digit long"
    )
    for cell, shift, digit in (
        partial_sums.groupBy("cell", "shift").sum("digit").collect()
    ):
        totals.flat[cell] += digit << shift
    counts = totals[:, -1:]
    return Centroids(
        np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), points),
        centroids.scale,
    )


def _assign_clusters(blocks: DataFrame, centroids: Centroids) -> DataFrame:
    points = centroids.points

    def assign_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, distances in _iter_block_distances(batches, points):
            min_dist = distances.min(axis=1)
            min_dist = pa.array(
                (
                    list(map(_to_long_or_none, min_dist))
                    if min_dist.dtype == object
                    else min_dist
                ),
                pa.int64(),
            )
            yield pa.record_batch(
                {
                    "vec_id": ids,
                    "cluster": np.int32(distances.argmin(axis=1)),
                    "distance": min_dist,
                }
            )

    if not len(points):
        return create_report_df(blocks.sparkSession, [], _ASSIGNMENT_COLUMNS)
    return blocks.mapInArrow(assign_partition, _ASSIGNMENT_COLUMNS)


def _to_long_or_none(value: int) -> int | None:
    return value if value < 2**63 else None
