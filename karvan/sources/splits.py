"""Predicates that partition a table into roughly equal splits, even with skewed keys.

Equal-width ranges of a product id send all of a best seller's rows to one task and leave most others nearly empty.
These boundaries are quantiles over a composite sort key, so a hot key in the first column is split by the second
column, and so on.
"""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType

from karvan.errors import ConfigurationError

SAMPLE_ROWS_PER_SPLIT = 256

_ALWAYS, _NEVER = "1 = 1", "1 = 0"

type Cut = tuple[int | date | None, ...]


def build_split_predicates(
    df: DataFrame, columns: Sequence[str], num_splits: int
) -> list[str]:
    """Build up to ``num_splits`` plain SQL predicates. Every possible row matches exactly one, even with null keys.

    ``df`` only affects how balanced the splits are, so an older snapshot of a database table is sufficient. Boundaries
    come from a sample of ``SAMPLE_ROWS_PER_SPLIT`` rows per split. The columns must be integers or dates, because
    string collation differs between databases.
    """
    if num_splits < 1 or not columns:
        raise ConfigurationError("A split read needs a column and at least one split")
    for name in columns:
        if not (
            name.isidentifier()
            and isinstance(df.schema[name].dataType, IntegralType | DateType)
        ):
            raise ConfigurationError(
                f"{name!r} isn't the plain name of an integer or date column"
            )
    # Sample by position. Hashing content would select duplicates together, so a few distinct rows could fill the sample.
    sample_key = F.xxhash64(F.monotonically_increasing_id()).alias("draw")
    sample_df = (
        df.select(*columns, sample_key)
        .orderBy("draw")
        .limit(num_splits * SAMPLE_ROWS_PER_SPLIT)
    )
    sample = sample_df.select(*columns).orderBy(*columns).collect()
    quantiles = dict.fromkeys(
        sample[len(sample) * split_no // num_splits]
        for split_no in range(num_splits)
        if sample
    )
    bounds = [
        _NEVER,
        *(_sorts_before_sql(columns, boundary) for boundary in list(quantiles)[1:]),
        _ALWAYS,
    ]
    return [f"NOT ({lower}) AND ({upper})" for lower, upper in pairwise(bounds)]


def count_rows_per_split(df: DataFrame, predicates: Sequence[str]) -> DataFrame:
    """Return the ``split_no``, ``predicate`` and ``row_count`` of each split, computed in a single scan."""
    # One aggregate per predicate would put them all in a single generated method, too large for the JVM to compile.
    matches = F.array_compact(
        F.array(
            *(F.when(F.expr(sql), split_no) for split_no, sql in enumerate(predicates))
        )
    )
    count_exprs = (
        F.count_if(F.col("met") == split_no) for split_no in range(len(predicates))
    )
    counts_df = df.select(F.explode(matches).alias("met")).agg(
        F.array(*count_exprs).alias("counts")
    )
    sizes_df = counts_df.selectExpr("posexplode(counts) as (split_no, row_count)")
    return sizes_df.select(
        "split_no",
        F.lit(list(predicates))[F.col("split_no")].alias("predicate"),
        "row_count",
    )


def _sorts_before_sql(columns: Sequence[str], boundary: Cut) -> str:
    """Build a predicate for rows sorting before ``boundary``, nulls first. It is never null, so it is safe to negate."""
    if not columns:
        return _NEVER
    name = columns[0]
    tiebreaker = _sorts_before_sql(columns[1:], boundary[1:])
    if boundary[0] is None:
        return f"{name} IS NULL AND ({tiebreaker})"
    value = f"'{boundary[0]}'" if isinstance(boundary[0], date) else boundary[0]
    return f"{name} IS NULL OR {name} < {value}" + (
        f" OR {name} = {value} AND ({tiebreaker})" if columns[1:] else ""
    )
