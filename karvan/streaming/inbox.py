"""Streaming file sources for input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from karvan.runtime import new_scratch_path
from karvan.schemas import TABLE_SCHEMAS
from karvan.sources.files import Location
from karvan.sources.inputs import Inputs


def read_inbox(
    spark: SparkSession,
    path: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory using the input table's declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def replay_as_stream(inputs: Inputs, table_name: str, num_batches: int) -> DataFrame:
    """Replay all rows of a stored table, unchanged, as a stream of about ``num_batches`` micro-batches.

    A file source cannot split a file across micro-batches, so the table is first copied to a scratch inbox.
    """
    df = inputs[table_name]
    spark = df.sparkSession
    inbox = Location(spark, new_scratch_path(spark, "inbox"))
    df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / (2 * num_batches))
    ).parquet(inbox.uri)
    return read_inbox(
        spark, inbox.uri, table_name, math.ceil(inbox.count("part-*") / num_batches)
    )
