"""Pack document chunks into fixed-length training sequences with little padding.

The packing plan uses only a histogram of chunk lengths, so its cost is independent of corpus size. Spark then ranks
the chunks within each length bucket, and a chunk's rank determines its pattern and sequence.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from karvan.errors import ConfigurationError
from karvan.llm.cutting_stock import Pattern, plan_patterns
from karvan.llm.frames import (
    by_name,
    sort_merge_join,
    salt_hot_hashes,
    unpack_row,
    get_rows_per_task,
    pack_row,
)
from karvan.runtime import materialize, create_report_df

LENGTH_CLASSES = 256
SALTS = 512

_PLACE_COLUMNS = (
    "place_class int, first_rank long, end_rank long, first_sequence long, place int"
)


def pack_pieces(
    pieces: DataFrame, capacity: int, length_classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Add each chunk's ``sequence_id`` and its ``offset`` in that sequence. Both start at 0 and leave no gaps.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``, as returned by ``tokens.tokenize_and_chunk``. Chunks are
    never split further, so a document that fits in a sequence stays intact. Lengths are rounded up into one of
    ``length_classes`` buckets for planning only.

    Every row is assigned once, including duplicates and rows with null ids, and ties are broken by id. A length that
    is null or outside 1 to ``capacity`` raises an error. Empty input returns no rows. Other columns pass through, but
    existing columns with the output names are overwritten.
    """
    if capacity < 1 or length_classes < 1:
        raise ConfigurationError(
            "A sequence needs room for a token, and a plan needs a length class"
        )
    spark = pieces.sparkSession
    bucket_width = -(-capacity // length_classes)
    classes = capacity // bucket_width
    # Materialize with a row id so that only narrow rows go through the two sorts below.
    materialized = materialize(
        pieces.select(pack_row(), F.monotonically_increasing_id().alias("piece"))
    )
    length_class = F.least(F.ceil(F.col("length") / bucket_width), F.lit(classes))
    narrow = materialized.select(
        "piece", "row.doc_id", "row.start", "row.length"
    ).withColumns(
        {
            "length_class": F.when(F.col("length").between(1, capacity), length_class)
            .otherwise(0)
            .cast("int"),
            "lot": F.xxhash64(
                "doc_id", "start", F.when(F.isnull("doc_id"), F.col("piece"))
            ),
        }
    )

    salted, histogram = _salted(narrow, classes)
    if n_invalid := histogram[0].sum():
        raise ConfigurationError(
            f"{n_invalid} pieces have no length from 1 to {capacity}"
        )
    if histogram.max() > get_rows_per_task(spark, histogram.sum()):
        salted, histogram = _salted(salt_hot_hashes(narrow), classes)

    # Lengths may be heavily skewed, so rank within each salt and offset by the row count of the preceding salts.
    salt_offsets = enumerate((np.cumsum(histogram, axis=1) - histogram).tolist())
    offset_rows = [
        {"length_class": bucket, "earlier": offsets} for bucket, offsets in salt_offsets
    ]
    salt_window = Window.partitionBy("length_class", "salt").orderBy(
        "doc_id", "start", "length", "piece"
    )
    ranked = (
        salted.withColumn("rank", F.row_number().over(salt_window) - 1)
        .join(
            F.broadcast(
                create_report_df(
                    spark, offset_rows, "length_class int, earlier array<long>"
                )
            ),
            "length_class",
        )
        .withColumn("rank", F.col("earlier")[F.col("salt").cast("int")] + F.col("rank"))
    )

    slots = create_report_df(
        spark,
        _build_rank_ranges(plan_patterns(histogram.sum(axis=1), classes)),
        _PLACE_COLUMNS,
    )
    join_condition = F.expr(
        "length_class = place_class AND first_rank <= rank AND rank < end_rank"
    )
    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    assignments = (
        ranked.join(F.broadcast(slots), join_condition)
        .withColumn(
            "sequence_id", F.col("first_sequence") + F.col("rank") - F.col("first_rank")
        )
        .select(
            "piece",
            "sequence_id",
            F.coalesce(F.sum("length").over(offset_window), F.lit(0)).alias("offset"),
        )
    )
    return unpack_row(
        sort_merge_join(materialized, assignments, "piece"),
        by_name(["sequence_id", "offset"]),
    )


def _salted(pieces: DataFrame, classes: int) -> tuple[DataFrame, np.ndarray]:
    """Return the chunks with a ``salt`` derived from the ``lot`` hash, and their counts by length bucket and salt."""
    salted = pieces.withColumn("salt", F.pmod("lot", F.lit(SALTS)))
    counts = salted.groupBy("length_class", "salt").count().toArrow()
    histogram = np.zeros((classes + 1, SALTS), np.int64)
    histogram[counts["length_class"].to_numpy(), counts["salt"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    return salted, histogram


def _build_rank_ranges(plan: list[tuple[Pattern, int]]) -> list[dict]:
    """Return the rank range assigned to each slot of each pattern, with one rank per sequence using that pattern."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan:
        for slot, length_class in enumerate(pattern):
            rank_range = {
                "first_rank": next_rank[length_class],
                "end_rank": next_rank[length_class] + n_sequences,
            }
            slots.append(
                {
                    "place_class": length_class,
                    "first_sequence": first_sequence,
                    "place": slot,
                }
                | rank_range
            )
            next_rank[length_class] += n_sequences
        first_sequence += n_sequences
    return slots


def assemble_sequences(
    packed: DataFrame, capacity: int, pad_id: int = 0, id_bytes: int = 4
) -> DataFrame:
    """Return one row per sequence with its ``ids``, padded to ``capacity``, and per-chunk ``doc_ids`` and ``lengths``.

    A chunk without an id is listed as null, a duplicate chunk is listed once per occurrence, and a long document is
    listed in every sequence that contains one of its chunks. No other columns are read. Empty input returns no rows.
    """
    chunk = F.struct("offset", "doc_id", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(chunk)).alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, token_ids: F.concat(acc, token_ids)
    )
    return sequences.select(
        "sequence_id",
        F.rpad(
            ids, capacity * id_bytes, F.lit(pad_id.to_bytes(id_bytes, "little"))
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )
