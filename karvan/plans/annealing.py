"""Simulated annealing, initialized from a scaled-down proportional plan.

Products are independent, so each has its own Markov chain, in which units can move between any two eligible pairs.
Spark distributes the chains across the cluster, and each task runs a batch of chains with vectorized steps.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.operators.reshape import with_expressions
from karvan.plans.added_rules import (
    ADDED_RULES,
    LOWER_LIMIT,
    SOFT_ADDED_RULES,
    with_bounds,
)
from karvan.plans.grid import repartition_by_product
from karvan.plans.proportional import allocate_proportional
from karvan.plans.settings import SOFT_RULES

_SEARCH_INPUTS = (
    "eligible",
    "start_quantity",
    "supply_limit",
    "demand_gap",
    "target_gap",
    "delivery_low",
    "delivery_high",
    *SOFT_RULES.values(),
)
# With added rules, search inputs are relative to the lower bounds. Each soft rule becomes a breakpoint and a slope.
_ABOVE_FLOORS = {
    **{
        name: f"{name} - floor"
        for name in ("start_quantity", "demand_gap", "delivery_low", "delivery_high")
    },
    "eligible": "ceiling > floor",
    "supply_limit": "spare",
    "target_gap": "target_gap - committed",
    "room": "ceiling - floor",
    "bends": f"transform({SOFT_ADDED_RULES}, rule -> rule.limit - floor)",
    "slopes": f"transform({SOFT_ADDED_RULES}, rule -> if(rule.kind = '{LOWER_LIMIT}', -rule.weight, rule.weight))",
}
# Moves generated per batch: large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
_MOVES_PER_DRAW = 8192
# Chains per batch. Each step accesses their pairs randomly, so the pair data must also fit in the CPU cache.
_CHAINS_PER_SEARCH = 2048


@dataclass(frozen=True)
class AnnealingSchedule:
    """Cooling schedule and move generation parameters.

    Attributes:
        initial_temp, min_temp, cooling_rate, max_iter: the temperature is multiplied by ``cooling_rate`` each step,
            until it falls below ``min_temp`` or ``max_iter`` is reached.
        step_scale: the maximum step size, as a fraction of the product's supply.
        transfer_fraction: the fraction of moves that transfer units between two pairs; the rest adjust one pair.
        decrease_bias: the probability that a single-pair adjustment is forced to be a decrease.
        initial_scale: the fraction of the proportional plan used as the initial solution.
    """

    initial_temp: float = 1000.0
    min_temp: float = 0.01
    cooling_rate: float = 0.995
    max_iter: int = 5000
    step_scale: float = 0.2
    transfer_fraction: float = 0.5
    decrease_bias: float = 0.6
    initial_scale: float = 0.15

    def __post_init__(self):
        if not (
            self.initial_temp > 0 and self.min_temp > 0 and 0 < self.cooling_rate < 1
        ):
            raise ConfigurationError(
                "Temperatures must be positive, and cooling_rate between 0 and 1"
            )
        for name in (
            "step_scale",
            "transfer_fraction",
            "decrease_bias",
            "initial_scale",
        ):
            if not 0 <= getattr(self, name) <= 1:
                raise ConfigurationError(f"{name} must lie between 0 and 1")

    @property
    def steps(self) -> int:
        cooling_steps = (
            math.floor(math.log(self.min_temp / self.initial_temp, self.cooling_rate))
            + 1
        )
        return max(min(int(self.max_iter), cooling_steps), 0)


# The annealing presets.
SCHEDULES = {
    "fast": AnnealingSchedule(
        initial_temp=500.0,
        min_temp=0.1,
        cooling_rate=0.99,
        max_iter=2000,
        step_scale=0.15,
    ),
    "default": AnnealingSchedule(),
    "thorough": AnnealingSchedule(
        initial_temp=2000.0, min_temp=0.001, cooling_rate=0.999, max_iter=10_000
    ),
}


def allocate_annealed(
    model: DataFrame, schedule: AnnealingSchedule = SCHEDULES["default"], seed: int = 0
) -> DataFrame:
    """Add ``start_quantity``, and the ``quantity`` and ``status`` of the best plan found by simulated annealing.

    A product's plan depends only on its own rows and the seed, not on row order, partitioning or retries. Hard
    added rules are enforced at every step, and soft ones contribute to the cost.
    """

    @F.arrow_udf("array<double>")
    def search(chains: pa.Array, chain_keys: pa.Array) -> pa.Array:
        sizes = chains.value_lengths().to_numpy()
        pairs = chains.flatten()
        columns = {
            field.name: _as_numpy(pairs.field(field.name)) for field in pairs.type
        }
        best_quantities = _anneal_in_groups(
            columns, sizes, chain_keys.to_numpy(), schedule, seed
        )
        return pa.ListArray.from_arrays(
            np.concatenate([[0], sizes.cumsum()]), best_quantities
        )

    df = allocate_proportional(repartition_by_product(model))
    scale = f"{schedule.initial_scale!r}d"
    input_exprs, start_sql, quantity_sql = (
        {name: name for name in _SEARCH_INPUTS},
        f"{scale} * quantity",
        "found",
    )
    if ADDED_RULES in model.columns:
        df, input_exprs = with_bounds(df), input_exprs | _ABOVE_FLOORS
        start_sql = f"floor + {scale} * (quantity - floor)"
        quantity_sql = "least(floor + found, ceiling)"
    inputs_sql = f"struct({', '.join(f'{expr} as {name}' for name, expr in input_exprs.items())})"
    df = with_expressions(
        with_expressions(df, start_quantity=start_sql).drop("quantity"),
        inputs=inputs_sql,
    )
    sorted_pairs_sql = (
        "sort_array(collect_list(struct(distributor_id as position, *))) as pairs"
    )
    chains = df.groupBy("product_id", "scenario").agg(F.expr(sorted_pairs_sql))
    annealed = chains.withColumn(
        "found", search(F.col("pairs.inputs"), F.xxhash64("product_id"))
    )
    pairs = annealed.selectExpr("inline(arrays_zip(pairs, found))").select(
        "pairs.*", "found"
    )
    return pairs.selectExpr(
        *model.columns, "status", "start_quantity", f"{quantity_sql} as quantity"
    )


def _as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. A list array becomes a zero-padded matrix with one row per list."""
    if not pa.types.is_list(values.type):
        return values.to_numpy(zero_copy_only=False)
    lengths = values.value_lengths().to_numpy()
    matrix = np.zeros((len(values), lengths.max(initial=0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
    return matrix


class _Move(NamedTuple):
    """One proposed move per chain. ``pairs`` has two rows of indices: the transfer source and the pair to adjust."""

    pairs: np.ndarray
    is_transfer: np.ndarray
    length: np.ndarray
    tolerated_rise: np.ndarray


class _Chains:
    """Current and best solutions for a batch of chains, with their pairs stored contiguously in flat arrays."""

    def __init__(self, pairs: dict[str, np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        self.starts = sizes.cumsum() - sizes
        self._pairs = pairs
        self._weights = {
            rule: pairs[weight_col][self.starts]
            for rule, weight_col in SOFT_RULES.items()
        }
        self._limit, self._target_gap = (
            pairs[name][self.starts] for name in ("supply_limit", "target_gap")
        )
        desired_qty = self._sum(
            np.maximum(pairs["demand_gap"], pairs["delivery_low"]).clip(min=0)
        )
        self.scale = np.where(
            np.isfinite(self._limit),
            self._limit,
            np.maximum(desired_qty, self._target_gap),
        )

        self._current = pairs["start_quantity"].copy()
        self._best = pairs["start_quantity"].copy()
        self._total = self._sum(self._current)
        self._above_best = np.zeros(len(sizes))

    def attempt(self, move: _Move) -> None:
        """Clip each move to satisfy the hard rules, and accept it if the cost increase is within its threshold."""
        before = self._current.take(move.pairs)
        available = np.where(
            move.is_transfer, before[0], np.maximum(self._limit - self._total, 0)
        )
        qty_delta = np.maximum(np.minimum(move.length, available), -before[1])
        transferred = qty_delta * move.is_transfer
        after = before + (-transferred, qty_delta)
        total = self._total + (qty_delta - transferred)
        cost_delta = self._rise(move.pairs, before, after, total)

        accepted = np.flatnonzero(cost_delta <= move.tolerated_rise)
        self._current[move.pairs[0].take(accepted)] = after[0].take(accepted)
        self._current[move.pairs[1].take(accepted)] = after[1].take(accepted)
        self._total[accepted] = total.take(accepted)
        self._above_best[accepted] += cost_delta.take(accepted)
        if (improved := self._above_best < -1e-9).any():
            np.copyto(self._best, self._current, where=improved.repeat(self.sizes))
            self._above_best[improved] = 0

    def best_plan(self) -> np.ndarray:
        """Return the best quantities found, scaled down if accumulated rounding error pushed them above the supply."""
        return self._best / np.maximum(self._sum(self._best) / self._limit, 1).repeat(
            self.sizes
        )

    def _rise(
        self,
        where: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
        total: np.ndarray,
    ) -> np.ndarray:
        gap, low, high = (
            self._pairs[name].take(where)
            for name in ("demand_gap", "delivery_low", "delivery_high")
        )
        demand_delta = np.minimum(before, gap) - np.minimum(after, gap)
        band_delta = (
            np.minimum(before, low)
            - np.minimum(after, low)
            + np.maximum(after, high)
            - np.maximum(before, high)
        )
        target_delta = np.minimum(self._total, self._target_gap) - np.minimum(
            total, self._target_gap
        )
        return (
            self._weights["demand_coverage"] * (demand_delta[0] + demand_delta[1])
            + self._weights["delivery_smoothing"] * (band_delta[0] + band_delta[1])
            + self._weights["target_units"] * target_delta
            + self._weights["shipment"] * (total - self._total)
        )

    def _sum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(np.arange(len(self.sizes)).repeat(self.sizes), values)


class _ConstrainedChains(_Chains):
    """Chains with per-pair capacity limits and additional piecewise linear penalties."""

    def __init__(self, pairs: dict[str, np.ndarray], sizes: np.ndarray):
        super().__init__(pairs, sizes)
        desired_qty = self._sum(
            (pairs["bends"] * (pairs["slopes"] < 0)).max(axis=1, initial=0)
        )
        self.scale = np.maximum(self.scale, desired_qty).clip(
            max=np.minimum(self._limit, self._sum(pairs["room"]))
        )
        # Use one flat array per rule, because NumPy is slow along very short axes.
        self._rules = list(zip(pairs["bends"].T.copy(), pairs["slopes"].T.copy()))

    def attempt(self, move: _Move) -> None:
        remaining_capacity = self._pairs["room"].take(
            move.pairs[1]
        ) - self._current.take(move.pairs[1])
        super().attempt(
            move._replace(length=np.minimum(move.length, remaining_capacity))
        )

    def _rise(
        self,
        where: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
        total: np.ndarray,
    ) -> np.ndarray:
        # Accumulate one rule at a time, so that zero padding for other chains' rules can't affect the rounding.
        penalty_delta = np.zeros(where.shape)
        for breakpoints, slopes in self._rules:
            limit = breakpoints.take(where)
            slope = slopes.take(where)
            penalty_delta += np.maximum(slope * (after - limit), 0) - np.maximum(
                slope * (before - limit), 0
            )
        return (
            super()._rise(where, before, after, total)
            + penalty_delta[0]
            + penalty_delta[1]
        )


def _generate_moves(
    chains: _Chains, keys: np.ndarray, schedule: AnnealingSchedule, seed: int
) -> Iterator[_Move]:
    """Yield the proposed moves for each step. Chains share one random stream, which each scrambles with its key."""
    stream = np.random.default_rng(seed).integers(
        1 << 32, size=(6, schedule.steps, 1), dtype=np.uint32
    )
    temperatures = (
        schedule.initial_temp
        * schedule.cooling_rate ** np.arange(schedule.steps)[:, None]
    )
    multipliers = keys.astype(np.uint32) | 1
    steps_per_batch = math.ceil(_MOVES_PER_DRAW / len(keys))
    for first_step in range(0, schedule.steps, steps_per_batch):
        steps = slice(first_step, first_step + steps_per_batch)
        u_type, u_dest, u_offset, u_size, u_direction, u_accept = (
            draws[steps] * multipliers * 2.0**-32 for draws in stream
        )
        dest_idx = (u_dest * chains.sizes).astype(int)
        source_idx = dest_idx + 1 + (u_offset * (chains.sizes - 1)).astype(int)
        source_idx -= chains.sizes * (source_idx >= chains.sizes)
        is_transfer = (u_type < schedule.transfer_fraction) & (chains.sizes > 1)
        is_increase = is_transfer | (u_direction >= (1 + schedule.decrease_bias) / 2)
        # Bias towards small steps, because supply is often much larger than any single pair's demand.
        step_size = (
            schedule.step_scale
            * chains.scale
            * u_size
            * u_size
            * u_size
            * (2.0 * is_increase - 1)
        )
        pair_indices = chains.starts + np.stack([source_idx, dest_idx], axis=1)
        yield from map(
            _Move,
            pair_indices,
            is_transfer,
            step_size,
            -temperatures[steps] * np.log(1 - u_accept),
        )


def _anneal_in_groups(
    columns: dict[str, np.ndarray],
    sizes: np.ndarray,
    keys: np.ndarray,
    schedule: AnnealingSchedule,
    seed: int,
) -> np.ndarray:
    """Run ``_anneal`` in batches of ``_CHAINS_PER_SEARCH`` chains."""
    offsets = np.concatenate([[0], sizes.cumsum()])
    result = np.empty(sizes.sum())
    for start in range(0, len(sizes), _CHAINS_PER_SEARCH):
        end = min(start + _CHAINS_PER_SEARCH, len(sizes))
        chain_slice, pair_slice = slice(start, end), slice(offsets[start], offsets[end])
        batch_columns = {name: values[pair_slice] for name, values in columns.items()}
        result[pair_slice] = _anneal(
            batch_columns, sizes[chain_slice], keys[chain_slice], schedule, seed
        )
    return result


def _anneal(
    columns: dict[str, np.ndarray],
    sizes: np.ndarray,
    keys: np.ndarray,
    schedule: AnnealingSchedule,
    seed: int,
) -> np.ndarray:
    """Return the best quantity for each pair in a batch of chains. Pairs that can't be supplied are left unchanged."""
    result = columns["start_quantity"].copy()
    can_supply = columns["eligible"] & (columns["supply_limit"] > 0)
    if can_supply.any():
        active_indices, active_sizes = np.unique(
            np.arange(len(sizes)).repeat(sizes)[can_supply], return_counts=True
        )
        chains_cls = _ConstrainedChains if "room" in columns else _Chains
        chains = chains_cls(
            {name: values[can_supply] for name, values in columns.items()}, active_sizes
        )
        for move in _generate_moves(chains, keys[active_indices], schedule, seed):
            chains.attempt(move)
        result[can_supply] = chains.best_plan()
    return result
