"""Bucketed Parquet folders, which can be joined on their bucket keys without a shuffle.

Spark only reads bucketing metadata from its catalog. The tables registered here exist only until a write completes
or a read is planned. They are external tables, so dropping them does not delete any files.
"""

import re
import uuid
import zlib
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from karvan.sources.tables import Table


class BucketSpec(NamedTuple):
    """A layout that hash-partitions rows by ``keys`` into ``count`` buckets."""

    keys: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if the partitioning already matches."""
        return df.repartition(self.count, *self.keys)

    def write(self, df: DataFrame, path: str, *folder_per: str, **options: str) -> None:
        """Write to a new folder. Each task writes one file per bucket it holds, so repartition with ``deal`` first."""
        writer = (
            df.write.partitionBy(*folder_per)
            .bucketBy(self.count, *self.keys)
            .sortBy(*self.keys)
        )
        with _temp_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, format="parquet", path=path, **options)

    def read(self, spark: SparkSession, schema: StructType, path: str) -> DataFrame:
        """Read data written with this spec from ``path``, which may be a glob matching several folders."""
        keys_sql = ", ".join(f"`{key}`" for key in self.keys)
        layout = f"USING parquet CLUSTERED BY ({keys_sql}) INTO {self.count} BUCKETS LOCATION {_quote_sql_string(path)}"
        with _temp_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) {layout}"
            )
            return spark.table(table_name)


class BucketedTableView(Table):
    """A table view that buckets new parts on write and preserves their bucketing on read.

    The bucket spec is encoded in the folder name, so parts from other writers are never mistaken for bucketed ones.
    """

    def __init__(self, table: Table, bucket_spec: BucketSpec):
        super().__init__(table._folder)
        self._bucketing = bucket_spec
        self._prefix = f"rows-{bucket_spec.count}x{zlib.crc32(repr(list(bucket_spec.keys)).encode()):08x}"

    def read_buckets(self, labels: Collection[str]) -> DataFrame | None:
        """Read the given parts for a shuffle-free join. Return None unless all of them use this bucket spec."""
        version = self.version()
        paths = [version.parts[label] for label in labels]
        if not paths or not all(
            path.startswith(self._prefix) and re.fullmatch(r"[\w%=/.-]+", path)
            for path in paths
        ):
            return None
        pattern = f"{self._folder.uri}/{{{','.join(paths)}}}"
        return self._bucketing.read(
            self.spark, StructType.fromJson(version.schema), pattern
        )

    def _save(self, df: DataFrame, path: str, *folder_per: str) -> None:
        self._bucketing.write(df, path, *folder_per)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"karvan_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
