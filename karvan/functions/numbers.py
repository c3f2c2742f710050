"""Averages, sums and rounding that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decimal_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` for integers, rounded half away from zero to four decimals; null if ``count`` is 0.

    Uses integer arithmetic scaled by 10,000, which is exact and several times faster than decimal division.
    """
    count = F.nullifzero(count).cast("bigint")
    rounding_offset = F.when(total < 0, -count).otherwise(count)
    scaled_fraction = F.call_function(
        "div", total % count * 20_000 + rounding_offset, count * 2
    )
    scaled_mean = F.call_function("div", total, count) * 10_000 + scaled_fraction
    return (scaled_mean.cast("decimal(18,0)") * F.expr("0.0001")).cast("decimal(18,4)")


def stable_sum(name: str) -> Column:
    """Sum a double column using decimal arithmetic so the result doesn't depend on row order."""
    return F.expr(f"double(coalesce(sum(cast(`{name}` as decimal(38,10))), 0))").alias(
        name
    )


def rounded(name: str, places: int = 6) -> Column:
    """Round a double column to ``places`` decimals, avoiding the per-row object allocation of Spark's built-in."""
    return F.expr(f"rint(`{name}` * 1e{places}) / 1e{places} + 0d").alias(name)


def rounded_half_up(name: str, places: int = 6) -> Column:
    """Round half away from zero, ignoring floating-point noise. Use instead of ``rounded`` when ties are common."""
    return F.expr(
        f"double(round(cast(`{name}` as decimal(38,{places + 1})), {places}))"
    ).alias(name)


def round_to_two_decimals(name: str) -> Column:
    """Cast a column to ``decimal(18,2)``, rounding half away from zero.

    Floating-point noise is removed first; otherwise 2.675, stored as 2.67499..., would round down.
    """
    return F.expr(f"cast(cast(`{name}` as decimal(38,7)) as decimal(18,2))").alias(name)
