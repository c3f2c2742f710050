"""Shared fixtures: a local Spark session, sample tables and a DataFrame factory."""

import os
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from karvan.runtime import build_session
from karvan.schemas import TABLE_SCHEMAS
from karvan.sources.inputs import ParquetFolder
from karvan.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.log.level": "ERROR",
    }
    # Allow two attempts per task so that failed tasks are retried, as on a cluster.
    return build_session("local[4,2]", spark_conf)


@pytest.fixture
def shuffling_spark(spark) -> SparkSession:
    """Return a session with 16 shuffle partitions and no broadcast joins or AQE, to expose data skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def calendar(spark, tiny_dir) -> DataFrame:
    return ParquetFolder(spark, tiny_dir)["dim_date"]


@pytest.fixture(scope="session")
def frame(spark) -> Callable[[str, Iterable], DataFrame]:
    """Return a DataFrame factory that takes a DDL schema or input table name, and rows as tuples or partial dicts."""

    def create_df(schema: str, rows: Iterable = ()) -> DataFrame:
        struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
        records = [
            row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
            for row in rows
        ]
        return spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
        )

    return create_df


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
