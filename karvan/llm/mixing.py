"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, choose those closest in relative entropy to the
documents' priors. They have the form ``min(max_copies, prior * exp(a[source] + b[stratum]))``, where the exponential
tilts ``a`` and ``b`` minimise a convex dual objective. This preserves the corpus share of each stratum (e.g. language)
as far as the source targets allow.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError, ConvergenceError
from karvan.llm.frames import (
    broadcast_if_small,
    by_name,
    sort_merge_join,
    salt_hot_hashes,
    unpack_row,
    pack_row,
)
from karvan.llm.texts import word_count
from karvan.runtime import materialize

MAX_SOURCES = 1_000_000
# The Newton step solves a dense system over the strata, and stratum totals are stored per source. If either limit
# is exceeded, rare strata are merged and balanced as one.
SEPARATE_STRATA, SEPARATE_CELLS = 1_000, 250_000
ROUNDING_GROUP_DOCS = 256
MAX_EVALUATIONS = 200
TOLERANCE = 1e-6
# A stratum may deviate from its share by this fraction per unit of tilt, which keeps the problem feasible.
STRATUM_SLACK = 0.05

_MAX_TILT_STEP = 3.0
_PRIOR_RANGE = (1e-6, 1e6)
_VERDICT_COLUMNS = "identity binary, size long, source_size long, target double, rate double, copies long"

type Source = str | None
type Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]


@dataclass(frozen=True)
class _RepeatingWeights:
    weights: tuple[float, ...]

    def __call__(self, sources: list[Source]) -> dict[Source, float]:
        return dict(zip(sources, cycle(self.weights)))


def repeating_weights(*weights: float) -> Weights:
    """Assign the weights cyclically to the sources, sorted by code point with null last."""
    return _RepeatingWeights(weights)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    stratum: str | None = None,
    prior: Column | None = None,
    seed: int = 0,
    max_sources: int = MAX_SOURCES,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, its sampling ``rate`` and ``copies``.

    A budget of ``volume`` times the corpus size is split across sources by weight; see ``compute_source_targets``.
    ``size`` defaults to the word count of ``text``. ``stratum`` names a column whose distribution should be preserved;
    at high cardinality, its rare values are balanced as one stratum. ``prior`` is a relative weight within a source,
    such as a quality score. Weights are configuration, so the driver holds a few numbers per source; ``max_sources``
    bounds its memory use. ``docs`` is read twice and must be deterministic. No text is transferred to Python.

    Every input row is returned once, including duplicates and rows with null ids. A row's random draw is a hash of all
    its columns, so copy counts are independent of partitioning even for rows with equal id and size. Null is a valid
    source and stratum, sources without a weight are excluded from the mix, and a null prior defaults to 1. Documents
    without words get no copies. The rate of a document that is large relative to its source's target is rounded to the
    nearest integer. Empty input returns no rows. Existing columns with the output names are overwritten.
    """
    if volume < 0 or max_copies < 1:
        raise ConfigurationError(
            "A mix needs a volume of at least 0 and allows at least one copy"
        )
    prior = (
        F.lit(1.0)
        if prior is None
        else F.coalesce(F.nanvl(prior.cast("double"), F.lit(1.0)), F.lit(1.0))
    )
    rows = docs.select(
        pack_row(),
        F.col("source").cast("string").alias("source"),
        (F.col(stratum) if stratum else F.lit(None)).cast("string").alias("stratum"),
        F.greatest(
            word_count("text") if size is None else size.cast("long"), F.lit(0)
        ).alias("size"),
        F.least(
            F.greatest(prior, F.lit(_PRIOR_RANGE[0])), F.lit(_PRIOR_RANGE[1])
        ).alias("prior"),
    )
    rows, narrow = _assign_row_ids(rows, seed)
    narrow = _merge_small_strata(narrow, max_sources)
    counts = narrow.groupBy("source", "stratum", "prior").agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")
    )
    problem = _DualProblem(materialize(counts), weights, volume, max_copies)

    rates = problem.with_rates(
        narrow, problem.solve(), **problem.source_facts()
    ).select(
        *("identity", "size", "source_size", "target", "rate", "source"),
        F.pmod("lot", "groups").alias("group"),
        (F.shiftrightunsigned(F.xxhash64("lot"), 11) / 2**53).alias("draw"),
    )
    copy_counts = rates.groupBy("source", "group").applyInArrow(
        _round_group, _VERDICT_COLUMNS
    )
    joined = sort_merge_join(
        rows.select("row", "identity"), copy_counts, "identity", "left"
    )
    copies = F.coalesce(
        "copies",
        F.raise_error("The documents changed between the two reads of their mix"),
    )
    return unpack_row(joined, by_name(copy_counts.columns[1:]) | {"copies": copies})


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and add a 1-based ``copy`` index, overwriting any column of that name."""
    return mixed.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("copies")))
    )


def _assign_row_ids(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a unique ``identity``, and a materialized projection with the rounding hash ``lot``.

    Rows are identified by a content hash. The full table is materialized only if it has duplicates, to number them.
    """
    digest = F.unhex(F.md5(F.col("row").cast("string")))
    rows = rows.withColumn("identity", digest).withColumn(
        "lot", F.xxhash64("identity", F.lit(seed))
    )
    narrow = materialize(rows.drop("row"))
    if narrow.groupBy("identity").count().filter(F.col("count") > 1).isEmpty():
        return rows, narrow
    rows = materialize(
        rows.withColumn("identity", F.unhex(F.hex(F.monotonically_increasing_id())))
    )
    return rows, salt_hot_hashes(rows.drop("row"))


def _merge_small_strata(rows: DataFrame, max_sources: int) -> DataFrame:
    """Merge the strata with the fewest words into the null stratum if there are too many to balance separately."""
    cells = rows.groupBy("source", "stratum").agg(F.sum("size").alias("words"))
    n_sources, n_strata = cells.agg(
        *(F.count_distinct(F.struct(name)) for name in ("source", "stratum"))
    ).first()
    if n_sources > max_sources:
        raise ConfigurationError(
            f"There are {n_sources} sources to weigh; raise max_sources if memory allows it"
        )
    if n_strata <= (
        max_strata := max(1, min(SEPARATE_STRATA, SEPARATE_CELLS // max(n_sources, 1)))
    ):
        return rows
    stratum_sizes = (
        cells.filter("stratum IS NOT NULL")
        .groupBy("stratum")
        .agg(F.sum("words").alias("words"))
    )
    largest = [
        row.stratum
        for row in stratum_sizes.orderBy(F.desc("words"), "stratum").take(
            max_strata - 1
        )
    ]
    return rows.withColumn(
        "stratum", F.when(F.col("stratum").isin(largest), F.col("stratum"))
    )


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], volume: float, max_copies: int
) -> list[float]:
    """Allocate ``volume`` times the total size across sources by weight.

    Each source is capped at ``max_copies`` times its size, and any excess is redistributed to the others.
    """
    if any(not 0 <= weight < float("inf") for weight in weights):
        raise ConfigurationError("Weights must be finite and not negative")
    shares = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(volume) * sum(sizes)
    remaining_weight = sum(shares.values())
    targets = [0.0] * len(sizes)
    for source in sorted(shares, key=lambda source: sizes[source] / shares[source]):
        target = min(
            remaining_words * shares[source] / remaining_weight,
            max_copies * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - shares[source]
    return targets


class _DualProblem:
    """The entropy balancing dual. Spark sums its terms per (source, stratum) cell from word counts by prior."""

    def __init__(
        self, counts: DataFrame, weights: Weights, volume: float, max_copies: int
    ):
        self._masses = counts
        self._max_copies = max_copies
        totals = {
            "words": F.col("words"),
            "docs": F.col("docs"),
            "favoured": F.col("words") * F.col("prior"),
        }
        cells = counts.groupBy("source", "stratum").agg(
            *(F.sum(value).alias(name) for name, value in totals.items())
        )
        self._cells = cells.toArrow().sort_by(
            [("source", "ascending"), ("stratum", "ascending")]
        )
        sources, self._source_of = _factorize(self._cells["source"])
        strata, self._stratum_of = _factorize(self._cells["stratum"])
        self._shape = len(sources), len(strata)
        word_counts = self._grid(self._cells["words"].to_numpy())
        self._sizes = word_counts.sum(axis=1)
        weight_by_source = weights(sources) if callable(weights) else weights
        shares = [weight_by_source.get(source, 0) for source in sources]
        self._targets = np.array(
            compute_source_targets(self._sizes.tolist(), shares, volume, max_copies)
        )
        self._stratum_targets = (
            word_counts.sum(axis=0) * self._targets.sum() / max(self._sizes.sum(), 1)
        )
        # A source at either bound is not a free variable, and its tilt is infinite.
        self._is_free = (self._targets > 0) & (self._targets < max_copies * self._sizes)

    def source_facts(self) -> dict[str, np.ndarray]:
        """Return the size, target and number of rounding groups of each cell's source."""
        n_groups = -(
            -self._grid(self._cells["docs"].to_numpy()).sum(axis=1)
            // ROUNDING_GROUP_DOCS
        )
        stats = {
            "source_size": self._sizes,
            "target": self._targets,
            "groups": n_groups,
        }
        return {name: values[self._source_of] for name, values in stats.items()}

    def with_rates(
        self, rows: DataFrame, tilts: np.ndarray, **extra_cols: np.ndarray
    ) -> DataFrame:
        """Add the sampling ``rate`` for the given tilt matrix, plus any extra per-cell columns."""
        factors = np.exp(np.minimum(tilts[self._source_of, self._stratum_of], 100))
        table = pa.table(
            {
                "of_source": self._cells["source"],
                "of_stratum": self._cells["stratum"],
                "factor": factors,
            }
        )
        for name, values in extra_cols.items():
            table = table.append_column(name, pa.array(values))
        cells = broadcast_if_small(rows.sparkSession.createDataFrame(table), len(table))
        joined = rows.join(
            cells, F.expr("source <=> of_source AND stratum <=> of_stratum")
        )
        return joined.withColumn(
            "rate", F.least(F.col("prior") * F.col("factor"), F.lit(self._max_copies))
        )

    def solve(self) -> np.ndarray:
        """Find the optimal source-by-stratum tilt matrix using Newton's method with a backtracking line search."""
        prior_mass = self._grid(self._cells["favoured"].to_numpy()).sum(axis=1)
        point = np.append(
            np.log(self._targets[self._is_free] / prior_mass[self._is_free]),
            np.zeros(self._shape[1]),
        )
        if not self._is_free.any():
            return self._tilts(point)
        best_objective = np.inf
        step = np.zeros(len(point))
        for _ in range(MAX_EVALUATIONS):
            objective, max_error, next_step = self._evaluate(point + step)
            if objective > best_objective + 1e-12 * self._targets.sum():
                step /= 2
                continue
            point = point + step
            best_objective = objective
            step = next_step
            if max_error <= TOLERANCE:
                # Round so that the result doesn't depend on Spark's floating-point summation order.
                return self._tilts(point).round(9)
        raise ConvergenceError(
            f"After {MAX_EVALUATIONS} passes, the mix still misses a target by {max_error:.2%}"
        )

    def _evaluate(self, point: np.ndarray) -> tuple[float, float, np.ndarray]:
        """Compute the dual objective, maximum relative error and Newton step in one pass over the word counts."""
        rates = self.with_rates(
            self._masses, self._tilts(point), cell=np.arange(len(self._cells))
        )
        sampled = F.col("words") * F.col("rate")
        cap_ratio = F.col("prior") * F.col("factor") / self._max_copies
        terms = {
            "taken": sampled,
            "slope": F.when(cap_ratio < 1, sampled).otherwise(0),
            "potential": sampled * (1 + F.log(F.greatest(cap_ratio, F.lit(1)))),
        }
        sums = (
            rates.groupBy("cell")
            .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
            .toArrow()
        )
        sampled, slope, potential = (
            self._grid(sums.sort_by("cell")[name].to_numpy()) for name in terms
        )

        free = self._is_free
        targets = self._targets[self._is_free]
        source_tilt, stratum_tilt = np.split(point, [free.sum()])
        stratum_scale = np.maximum(self._stratum_targets, 1)
        ridge = STRATUM_SLACK * stratum_scale
        remaining = self._stratum_targets - sampled[~free].sum(axis=0)
        value = (
            potential[free].sum()
            - source_tilt @ targets
            - stratum_tilt @ remaining
            + ridge @ stratum_tilt**2 / 2
        )
        source_grad = sampled[free].sum(axis=1) - targets
        stratum_grad = sampled[free].sum(axis=0) - remaining + ridge * stratum_tilt
        max_error = np.abs(
            np.append(source_grad / targets, stratum_grad / stratum_scale)
        ).max()

        # The source block of the Hessian is diagonal, so only its Schur complement over the strata needs solving.
        curvature = slope[free] + 1e-9 * sampled[free]
        diagonal = curvature.sum(axis=1)
        coupling = curvature.T / diagonal
        schur_complement = np.diag(curvature.sum(axis=0) + ridge) - coupling @ curvature
        stratum_step = np.linalg.solve(
            schur_complement, coupling @ source_grad - stratum_grad
        )
        source_step = -(source_grad + curvature @ stratum_step) / diagonal
        step_norm = np.abs(source_step[:, None] + stratum_step)[curvature > 0].max()
        return (
            value,
            max_error,
            np.append(source_step, stratum_step) / max(1, step_norm / _MAX_TILT_STEP),
        )

    def _tilts(self, point: np.ndarray) -> np.ndarray:
        source_tilt = np.where(self._targets > 0, np.inf, -np.inf)
        source_tilt[self._is_free], stratum_tilt = np.split(
            point, [self._is_free.sum()]
        )
        return source_tilt[:, None] + stratum_tilt

    def _grid(self, cell_values: np.ndarray) -> np.ndarray:
        grid = np.zeros(self._shape, cell_values.dtype)
        grid[self._source_of, self._stratum_of] = cell_values
        return grid


def _factorize(column: pa.ChunkedArray) -> tuple[list[Source], np.ndarray]:
    values = column.to_pylist()
    distinct = sorted(set(values), key=lambda value: (value is None, value))
    codes = {value: code for code, value in enumerate(distinct)}
    return distinct, np.array([codes[value] for value in values], np.int64)


def _round_group(group: pa.Table) -> pa.Table:
    copies = round_rates(*(group[name].to_numpy() for name in ("size", "rate", "draw")))
    return group.drop_columns(["source", "group", "draw"]).append_column(
        "copies", pa.array(copies)
    )


def round_rates(sizes: np.ndarray, rates: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Stochastically round the rates using uniform draws, keeping the total word count close to its expected value.

    Documents are processed longest first. Each rounding error adjusts the probabilities of the remaining documents,
    so the final error comes from a short document.
    """
    copies = np.floor(rates + 1e-8).astype(np.int64) * (sizes > 0)
    fractions = np.maximum(rates - copies, 0)
    order = np.lexsort((rates, draws, -sizes))
    order = order[(sizes[order] > 0) & (fractions[order] > 1e-8)]
    available = int(sizes[order].sum())
    budget = expected = float(sizes[order] @ fractions[order])
    for doc_idx, size, fraction in zip(
        order.tolist(), sizes[order].tolist(), fractions[order].tolist()
    ):
        if budget <= expected:
            probability = fraction * budget / max(expected, 1e-9)
        else:
            probability = 1 - (1 - fraction) * (available - budget) / max(
                available - expected, 1e-9
            )
        available = available - size
        expected = expected - size * fraction
        overshoot = max(0, size - budget)
        shortfall = max(0, budget - available)
        if (
            overshoot < shortfall
            or overshoot == shortfall
            and draws[doc_idx] < probability
        ):
            copies[doc_idx] += 1
            budget -= size
    return copies
