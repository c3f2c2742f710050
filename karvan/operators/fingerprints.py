"""Checksum-based reconciliation of two tables, including duplicate rows, without a join or sort.

Each row is hashed to 64 bits and the hashes are summed. The sum is independent of order and partitioning and, unlike
XOR, detects duplicates. Each task emits one row of partial sums, so the check costs one scan and has no hot key.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from karvan.errors import ContentMismatch, CountMismatch

OK = "ok"
COUNT_MISMATCH = "count_mismatch"
CONTENT_MISMATCH = "content_mismatch"


class Fingerprint(NamedTuple):
    """Row count and content checksum of a dataset. The total ``quantity`` is informational only."""

    rows: int = 0
    quantity: int = 0
    checksum: int = 0


class CopyCheck(NamedTuple):
    """Expected and actual fingerprints of a copied dataset."""

    expected: Fingerprint
    found: Fingerprint

    @property
    def verdict(self) -> str:
        if self.expected.rows != self.found.rows:
            return COUNT_MISMATCH
        return OK if self.expected.checksum == self.found.checksum else CONTENT_MISMATCH

    def require(self, source_name: str, target_name: str) -> Fingerprint:
        """Return the actual fingerprint, or raise on a mismatch. The names are used in the error message."""
        expected, actual = self
        if self.verdict == COUNT_MISMATCH:
            raise CountMismatch(
                f"Row counts differ: {source_name} {expected.rows}, {target_name} {actual.rows}"
            )
        if self.verdict == CONTENT_MISMATCH:
            quantities = f"{source_name} {expected.quantity} units, {target_name} {actual.quantity}"
            raise ContentMismatch(
                f"Both sides have {actual.rows} rows, but not the same ones: {quantities}"
            )
        return actual


def row_hash(df: DataFrame, columns: Sequence[str]) -> Column:
    """Hash ``columns`` for each row. Strings compare exactly, and null matches only null in the same column."""
    hash_inputs = []
    for name in columns:
        value = F.col(f"`{name}`")
        # Spark's hash skips nulls, including nested ones, so add a null flag and serialize complex types to JSON.
        is_atomic = isinstance(df.schema[name].dataType, AtomicType)
        hash_inputs += [
            value.isNull(),
            value if is_atomic else F.to_json(F.struct(value)),
        ]
    return F.xxhash64(*hash_inputs)


def fingerprint_agg(
    df: DataFrame, columns: Sequence[str], quantity_col: str | None = None
) -> Column:
    """Build an aggregate expression over ``columns`` that returns a struct with the ``Fingerprint`` fields."""
    return F.struct(
        F.count("*").alias("rows"),
        F.zeroifnull(F.try_sum(quantity_col or F.lit(0)).try_cast("bigint")).alias(
            "quantity"
        ),
        F.zeroifnull(F.sum(row_hash(df, columns).cast("decimal(28,0)"))).alias(
            "checksum"
        ),
    )


def fingerprint(df: DataFrame, quantity_col: str | None = None) -> Fingerprint:
    """Compute the fingerprint of ``df``. Triggers a full scan."""
    return Fingerprint(
        *map(int, df.agg(fingerprint_agg(df, df.columns, quantity_col)).first()[0])
    )


def compare_copy(
    source: DataFrame, target: DataFrame, quantity_col: str | None = None
) -> CopyCheck:
    """Recompute both fingerprints in one job. Only source columns are compared, so the target may add audit columns."""
    agg_expr = fingerprint_agg(source, source.columns, quantity_col)
    fingerprints = source.agg(F.lit("expected"), agg_expr).union(
        target.agg(F.lit("found"), agg_expr)
    )
    return CopyCheck(
        **{
            side: Fingerprint(*map(int, values))
            for side, values in fingerprints.collect()
        }
    )
