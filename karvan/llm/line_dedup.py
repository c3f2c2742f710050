"""Boilerplate removal: drop lines that are repeated across many different sites."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.llm.frames import (
    sort_merge_join,
    skew_aware_left_join,
    unpack_row,
    pack_row,
    work_tables,
)
from karvan.runtime import materialize

MIN_SITES = 5
SKETCH_BITS = 10
STANDARD_ERRORS = 6

_WHITESPACE = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from ``text``, and add ``n_removed_lines``.

    Lines are split on line feeds, trimmed, and compared by 64-bit hash. Blank lines are kept, as are lines that
    only repeat within one site. With ``keep_first``, each line is kept in the smallest ``doc_id`` that contains it,
    which preserves one copy of an article mirrored by many sites.

    Returns one row per input row, including duplicates and rows with null ids. Null text stays null, text with every
    line removed becomes empty, and long texts are not truncated. All null sites count as one site. Empty input
    produces empty output. Other columns pass through, except that an existing ``n_removed_lines`` is replaced.
    """
    matches = find_boilerplate_lines(docs, min_sites, site, sketch_bits)
    if keep_first:
        matches = matches.filter(~F.col("doc_id").eqNullSafe(F.col("first_doc_id")))
    removals = matches.groupBy(
        F.col("doc_id").alias("cut_id"), F.col("text_hash").alias("cut_hash")
    ).agg(F.collect_set("line_number").alias("removed"))

    # Include the text hash in the join key to distinguish rows with duplicate or null ids.
    rows = docs.select(pack_row(), F.xxhash64("text").alias("text_hash"))
    join_condition = F.col("row.doc_id").eqNullSafe(F.col("cut_id")) & (
        F.col("text_hash") == F.col("cut_hash")
    )
    has_removals = F.col("removed").isNotNull()
    joined = sort_merge_join(rows, removals, join_condition, "left")
    joined = joined.withColumn("lines", F.when(has_removals, F.split("row.text", "\n")))
    remaining_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(remaining_indices, lambda index: F.col("lines")[index]), "\n"
    )
    extra_columns = {
        "text": F.when(has_removals, cleaned_text).otherwise(F.col("row.text")),
        "n_removed_lines": F.when(has_removals, F.size("removed"))
        .otherwise(0)
        .cast("long"),
    }
    return unpack_row(joined, extra_columns)


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site: Column | str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return every occurrence of a line found on at least ``min_sites`` sites, with its ``sites`` and ``is_exact``.

    Each task aggregates a line's sites into a HyperLogLog sketch of at most ``2 ** sketch_bits`` registers. The
    sketches are then merged, so even the most frequent line shuffles only one small row per task. Exact distinct counts
    are computed only for inconclusive estimates, those within ``STANDARD_ERRORS`` standard errors of the threshold.
    """
    if min_sites < 2:
        raise ConfigurationError(
            "A line needs at least two sites to be spread across sites"
        )
    margin = max(1.0, min_sites * STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits))
    occurrences = F.count("*").alias("occurrences")
    occurrence_key = F.struct("doc_id", "text_hash", "line_number")
    with work_tables(docs.sparkSession) as store:
        lines = store(_extract_line_occurrences(docs, site))
        approx_sites = F.hll_sketch_estimate(
            F.hll_sketch_agg("site_hash", sketch_bits)
        ).alias("sites")
        line_stats = lines.groupBy("line_hash").agg(
            occurrences, approx_sites, F.min("doc_id").alias("first_doc_id")
        )
        candidates = store(
            line_stats.filter(
                (F.col("occurrences") >= min_sites)
                & (F.col("sites") >= min_sites - margin)
            )
        )
        matches = store(
            skew_aware_left_join(
                lines, candidates, "line_hash", "occurrences", occurrence_key
            ).filter(F.col("sites").isNotNull())
        )

        matches = matches.withColumn("is_exact", F.col("sites") <= min_sites + margin)
        borderline = matches.filter("is_exact").drop("occurrences", "sites")
        exact_counts = store(
            borderline.groupBy("line_hash").agg(
                occurrences, F.count_distinct("site_hash").alias("sites")
            )
        )
        confirmed = skew_aware_left_join(
            borderline, exact_counts, "line_hash", "occurrences", occurrence_key
        ).filter(F.col("sites") >= min_sites)
        return materialize(matches.filter("NOT is_exact").unionByName(confirmed))


def _extract_line_occurrences(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return one narrow row per non-blank line, with its position, line hash and site hash."""
    hashed = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("text_hash"),
        F.xxhash64(site).alias("site_hash"),
    )
    lines = hashed.select(
        "doc_id",
        "text_hash",
        "site_hash",
        F.posexplode(F.split("text", "\n")).alias("line_number", "line"),
    ).withColumn("line", F.btrim("line", F.lit(_WHITESPACE)))
    return (
        lines.filter(F.col("line") != "")
        .withColumn("line_hash", F.xxhash64("line"))
        .drop("line")
    )
