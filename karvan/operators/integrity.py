"""Primary key and row-count checks. Parquet enforces neither, so every write that relies on them is audited."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from karvan.errors import CountMismatch, KeyViolation


def _count_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    has_null = " or ".join(f"`{key}` is null" for key in keys)
    problem = f"case when {has_null} then 'null_key' when count(*) > 1 then 'repeated_key' end as problem"
    return rows.groupBy(*keys).agg(F.expr(problem), F.expr("count(*) as row_count"))


def find_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return key values that contain a null or are duplicated, with their ``problem`` and ``row_count``."""
    return _count_by_key(rows, keys).filter("problem is not null")


def require_key(rows: DataFrame, keys: Sequence[str]) -> int:
    """Raise unless ``keys`` form a unique, non-null key. Return the row count, computed in the same pass."""
    counts = _count_by_key(rows, keys).selectExpr(
        "zeroifnull(sum(row_count))", "count(problem)"
    )
    row_count, violation_count = counts.first()
    if violation_count:
        raise KeyViolation(
            f"{violation_count} values of the key {list(keys)} are null or repeated"
        )
    return row_count


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Callable[[], int]]:
    """Attach a row-count observation. Return the DataFrame and a count getter to call after the write completes."""
    observation = Observation()
    return (
        rows.observe(observation, F.expr("count(*) as row_count")),
        lambda: observation.get["row_count"],
    )


def require_equal_counts(**counts: int) -> None:
    """Raise unless all the named steps have the same row count."""
    if len(set(counts.values())) > 1:
        raise CountMismatch(
            "Row counts differ: "
            + ", ".join(f"{step} {n}" for step, n in counts.items())
        )
