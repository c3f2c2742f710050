"""Diff two large, mostly identical tables without a join key or a full shuffle.

Rows are assigned to hash buckets. Adding one side's hashes and subtracting the other's gives 0 for every matching
bucket. Mismatched buckets are subdivided and summed again, and only rows in the final ones are compared.
Each pass scans both sides and shuffles at most ``CELLS`` bucket checksums per task.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.operators.fingerprints import row_hash

CELLS = 4096
# Shuffling this many rows is cheaper than another pass.
FEW_ROWS = 1_000_000


def differing_rows(origin: DataFrame, replica: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ in ``origin`` (``expected_rows``) and ``replica`` (``found_rows``).

    The comparison is null-safe and uses only the columns of ``origin``. A modified row appears twice, with its old
    and its new values. All differences are returned, without a limit.
    """
    row = F.struct(*(f"`{name}`" for name in origin.columns)).alias("row")
    columns = row, row_hash(origin, origin.columns).alias("hash")
    signed_rows = origin.select(*columns, F.lit(1).alias("sign")).union(
        replica.select(*columns, F.lit(-1))
    )
    counts = F.expr("count_if(sign > 0) as expected_rows"), F.expr(
        "count_if(sign < 0) as found_rows"
    )
    row_counts = _find_diff_candidates(signed_rows).groupBy("row").agg(*counts)
    return row_counts.filter("expected_rows != found_rows").select(
        "row.*", "expected_rows", "found_rows"
    )


def _find_diff_candidates(signed_rows: DataFrame) -> DataFrame:
    """Return rows in mismatched hash buckets, refining while many remain and each pass at least halves them."""
    candidates = signed_rows
    modulus = CELLS
    previous_row_count = math.inf
    while modulus < 2**63:
        bucket_sql = f"pmod(hash, {modulus})"
        differs = F.expr(
            "sum(sign) != 0 or sum(sign * cast(hash as decimal(19,0))) != 0"
        ).alias("differs")
        bucket_stats = candidates.groupBy(F.expr(bucket_sql).alias("cell")).agg(
            F.count("*").alias("rows"), differs
        )
        bucket_sizes = dict(
            bucket_stats.filter("differs").select("cell", "rows").collect()
        )
        candidates = signed_rows.filter(
            f"{bucket_sql} in ({', '.join(map(str, bucket_sizes))})"
            if bucket_sizes
            else "false"
        )
        row_count = sum(bucket_sizes.values())
        if (
            row_count <= FEW_ROWS
            or 2 * row_count > previous_row_count
            or 2 * len(bucket_sizes) > CELLS
        ):
            break
        modulus = modulus * (CELLS // len(bucket_sizes))
        previous_row_count = row_count
    return candidates
