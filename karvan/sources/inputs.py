"""Look up input tables by name from a Parquet folder, a catalog or a database, and read deliveries from files.

Jobs accept any mapping of table names to DataFrames, so sources can be combined with ``collections.ChainMap``.
"""

from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from karvan.errors import ConfigurationError, TableNotFoundError, SchemaError
from karvan.schemas import TABLE_SCHEMAS
from karvan.sources.archives import read_archive_folder, read_loose_workbooks
from karvan.sources.files import Location

# If present in the inputs, this table of extracted workbooks is used instead of the archives.
LOOSE_WORKBOOKS = "delivery_workbooks"

type Inputs = Mapping[str, DataFrame]


class _LazyTables(Mapping[str, DataFrame]):
    """Base mapping of tables that are listed by ``__iter__`` and loaded lazily."""

    def __len__(self) -> int:
        return sum(1 for _ in self)


class ParquetFolder(_LazyTables):
    """Tables stored as ``NAME.parquet``. Those in ``TABLE_SCHEMAS`` are read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder).absolute()

    def path(self, name: str) -> str:
        return f"{self._folder.uri}/{name}.parquet"

    def __iter__(self) -> Iterator[str]:
        return (
            name.removesuffix(".parquet") for name in self._folder.names("*.parquet")
        )

    def __getitem__(self, name: str) -> DataFrame:
        if not (self._folder / f"{name}.parquet").exists():
            raise TableNotFoundError(f"No table {name} in {self._folder.uri}")
        reader = self._folder.spark.read
        return (
            reader.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else reader
        ).parquet(self.path(name))


class CatalogTables(_LazyTables):
    """The tables of one database in the session's catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self._spark, self._database = spark, database

    def __iter__(self) -> Iterator[str]:
        tables = self._spark.catalog.listTables(self._database)
        return (table.name for table in tables if not table.isTemporary)

    def __getitem__(self, name: str) -> DataFrame:
        qualified_name = f"{self._database}.{name}"
        if not self._spark.catalog.tableExists(qualified_name):
            raise TableNotFoundError(f"No table {qualified_name}")
        return self._spark.table(qualified_name)


@dataclass(frozen=True)
class JdbcTable:
    """A database table or parenthesized subquery, with settings for a partitioned JDBC read.

    The bounds only set the partition stride: rows outside them, or with a null ``split_column``, are still read. For
    skewed keys, pass ``predicates`` from ``splits.build_split_predicates`` instead; each defines one partition.
    """

    relation: str
    split_column: str | None = None
    bounds: tuple[int, int] | tuple[date, date] | None = None
    splits: int = 32
    fetch_size: int = 10_000
    predicates: Sequence[str] = ()

    def options(self) -> dict[str, str]:
        """Build the options for Spark's JDBC reader."""
        if (self.split_column is None) != (self.bounds is None):
            raise ConfigurationError("A split read needs both split_column and bounds")
        if self.predicates and self.bounds:
            raise ConfigurationError(
                "A read is split either by bounds or by predicates"
            )
        options = {"dbtable": self.relation, "fetchsize": self.fetch_size}
        if self.bounds:
            options |= {
                "partitionColumn": self.split_column,
                "lowerBound": self.bounds[0],
                "upperBound": self.bounds[1],
                "numPartitions": self.splits,
            }
        return {name: str(value) for name, value in options.items()}


class JdbcTables(_LazyTables):
    """Tables in a relational database, read with predicate pushdown and column pruning."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        tables: Mapping[str, JdbcTable],
        **connection_options: str,
    ):
        self._spark = spark
        self._tables = tables
        self._connection = {"url": url, **connection_options}

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        table = self._tables[name]
        options = self._connection | table.options()
        if table.predicates:
            url = options.pop("url")
            relation = options.pop("dbtable")
            return self._spark.read.jdbc(
                url, relation, predicates=list(table.predicates), properties=options
            )
        return self._spark.read.format("jdbc").options(**options).load()


class _FileTable(_LazyTables):
    """A single table of the files found recursively under a folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        reader: Callable[[SparkSession, str], DataFrame],
    ):
        self._spark = spark
        self._folder = folder
        self._readers = {name: reader}

    def __iter__(self) -> Iterator[str]:
        return iter(self._readers)

    def __getitem__(self, name: str) -> DataFrame:
        return self._readers[name](self._spark, self._folder)


class Source(NamedTuple):
    """A data source: its type (a key of ``TABLE_KINDS`` or ``DELIVERY_KINDS``) and its folder or database."""

    kind: str
    place: str


TABLE_KINDS = {"parquet_folder": ParquetFolder, "catalog": CatalogTables}
DELIVERY_KINDS = {
    "zip_folder": (LOOSE_WORKBOOKS, read_archive_folder),
    "workbook_folder": (LOOSE_WORKBOOKS, read_loose_workbooks),
}


def open_inputs(
    spark: SparkSession, table_source: Source, delivery_source: Source | None = None
) -> Inputs:
    """Open the fact and dimension tables in ``table_source``, plus the files in ``delivery_source`` if given."""
    for source, kinds in (
        (table_source, TABLE_KINDS),
        (delivery_source, DELIVERY_KINDS),
    ):
        if source and source.kind not in kinds:
            raise ConfigurationError(
                f"Unknown kind of source {source.kind!r}; choose from {list(kinds)}"
            )
    inputs = TABLE_KINDS[table_source.kind](spark, table_source.place)
    if delivery_source is None:
        return inputs
    return ChainMap(
        _FileTable(spark, delivery_source.place, *DELIVERY_KINDS[delivery_source.kind]),
        inputs,
    )


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select and cast columns in schema order. Missing columns raise ``SchemaError`` instead of being null-filled."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    source_cols = {name.lower() for name in df.columns}
    if missing_cols := [
        name for name in target_schema.names if name.lower() not in source_cols
    ]:
        raise SchemaError(f"The source lacks the columns {missing_cols}")
    return df.select(
        *(
            df[f"`{f.name}`"].cast(f.dataType).alias(f.name)
            for f in target_schema.toNullable()
        )
    )


def read_source(
    inputs: Inputs,
    table_name: str,
    schema: str,
    query: str | None = None,
    parameters: Mapping | None = None,
) -> DataFrame:
    """Read a table, or the result of a query over it, and conform it to ``schema``.

    The query references the table as ``{source}`` and parameters as ``:name``. Parameters are bound, never
    interpolated into the SQL.
    """
    df = inputs[table_name]
    if query:
        df = df.sparkSession.sql(query, args=dict(parameters or {}), source=df)
    return conform_to_schema(df, schema)
