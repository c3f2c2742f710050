"""Spark runtime helpers for session setup, shared scratch storage and parallelism."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from karvan.errors import ConfigurationError

MAX_CONCURRENT_JOBS = 8

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_scratch_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session in UTC. ``master`` defaults to the value passed to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Enlarge the codegen cache: a daily run generates several hundred classes and reuses many of them.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    builder = SparkSession.builder.appName("karvan").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not root:
            if not sc.master.startswith("local"):
                raise ConfigurationError(
                    "Set spark.checkpoint.dir to a folder that the whole cluster shares"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="karvan-"))
            root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame that reads them back. ``path`` must not already exist."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and persist the result to shared scratch storage.

    The result survives executor loss and gives Spark accurate size statistics for broadcast decisions.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, "rows"))


def task_count(spark: SparkSession) -> int:
    """Return the partition count for stages that are expensive relative to their input size.

    Adaptive query execution sizes partitions by bytes, so it would coalesce these stages into too few tasks.
    """
    configured = spark.conf.get(_SHUFFLE_PARTITIONS, None) or ""
    return max(
        spark.sparkContext.defaultParallelism,
        int(configured) if configured.isdigit() else 1,
    )


@contextmanager
def cluster_sized_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the shuffle partition count to ``task_count``, unless it is already configured.

    A streaming query keeps its initial partition count, and each state partition adds overhead to every micro-batch.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS, None):
        yield
        return
    spark.conf.set(_SHUFFLE_PARTITIONS, task_count(spark))
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_PARTITIONS)


def create_report_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small set of job result records. Fields not in ``schema`` are ignored."""
    struct = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
