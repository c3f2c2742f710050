"""Cutting-stock solver for a histogram of lengths, using column generation (Gilmore and Gomory, 1961)."""

import numpy as np

from karvan.errors import ConvergenceError

RELATIVE_GAP = 1e-4
ABSOLUTE_GAP = 0.5
MAX_PRICINGS = 20_000

_EPSILON = 1e-9

type Pattern = tuple[int, ...]


def plan_patterns(demand: np.ndarray, capacity: int) -> list[tuple[Pattern, int]]:
    """Return (pattern, repeat count) pairs that meet ``demand[size]`` exactly, with each pattern's sizes descending.

    The solution of the LP relaxation is rounded down. The residual demand, less than one use of each pattern, is
    packed with first-fit decreasing.
    """
    sizes = np.flatnonzero(demand)[::-1]
    if not len(sizes):
        return []
    remaining = demand[sizes].astype(np.int64)
    plan = []

    def add_pattern(counts: np.ndarray, max_repeats: float) -> None:
        repeats = int(
            min(max_repeats, (remaining[counts > 0] // counts[counts > 0]).min())
        )
        if repeats > 0:
            remaining[:] -= repeats * counts
            plan.append((tuple(np.repeat(sizes, counts).tolist()), repeats))

    for counts, uses in zip(*solve_relaxation(sizes, remaining, capacity)):
        add_pattern(counts, uses + 1e-3)
    while remaining.any():
        add_pattern(_first_fit(sizes, remaining, capacity), np.inf)
    return plan


def solve_relaxation(
    sizes: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    absolute_gap: float = ABSOLUTE_GAP,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns (rows of counts per size) and their fractional usage.

    ``sizes`` must be in descending order. Total usage is minimized by solving a knapsack pricing problem on the simplex
    dual prices until it is within ``RELATIVE_GAP`` or ``absolute_gap`` of a lower bound. Every intermediate basis
    meets the demand.
    """
    basis = _SimplexBasis(sizes, demand, capacity)
    lower_bound = sizes @ demand / capacity
    for _ in range(MAX_PRICINGS):
        candidates = find_best_patterns(sizes, basis.prices, capacity)
        total = basis.uses.sum()
        lower_bound = max(lower_bound, total / basis.worth(candidates).max())
        if total - lower_bound <= max(absolute_gap, RELATIVE_GAP * total):
            return basis.patterns, basis.uses
        basis.improve(candidates)
    raise ConvergenceError(
        f"After {MAX_PRICINGS} pricings, {total:.1f} sequences remain where {lower_bound:.1f} may do"
    )


def find_best_patterns(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size, solving an unbounded knapsack by dynamic programming."""
    values = np.zeros(capacity + 1)
    counts = np.zeros((capacity + 1, len(sizes)))
    for limit in range(sizes.min(), capacity + 1):
        gains = np.where(
            sizes <= limit, prices + values[np.maximum(limit - sizes, 0)], 0
        )
        if gains[best := gains.argmax()] > 0:
            values[limit], counts[limit] = gains[best], counts[limit - sizes[best]]
            counts[limit, best] += 1
    return counts[capacity - sizes] + np.eye(len(sizes))


class _SimplexBasis:
    """Revised simplex state: one basic pattern per size, each pattern's usage, and each size's dual price."""

    def __init__(self, sizes: np.ndarray, demand: np.ndarray, capacity: int):
        """Build the initial basis with first fit. Each pattern takes the row of the first size that it exhausts."""
        n = len(sizes)
        self.patterns = np.eye(n, dtype=np.int64)
        self._inverse = np.eye(n)
        self.prices = np.ones(n)
        # Randomly perturb the demand to avoid ties in the ratio test, which could make the simplex cycle.
        self.uses = demand + np.random.default_rng(0).uniform(1e-6, 1e-5, n)
        has_demand = np.ones(n, bool)
        while has_demand.any():
            has_demand[
                self._enter(_first_fit(sizes, has_demand * capacity, capacity))
            ] = False

    def worth(self, candidates: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", candidates, self.prices)

    def improve(self, candidates: np.ndarray) -> None:
        """Pivot candidate patterns into the basis while any has a dual value above its cost of one sequence."""
        while len(
            candidates := candidates[(values := self.worth(candidates)) > 1 + _EPSILON]
        ):
            self._enter(candidates[values[values > 1 + _EPSILON].argmax()])

    def _enter(self, pattern: np.ndarray) -> int:
        nonzero = np.flatnonzero(pattern)
        direction = (self._inverse[:, nonzero] * pattern[nonzero]).sum(axis=1)
        ratios = np.divide(
            self.uses,
            direction,
            out=np.full(len(direction), np.inf),
            where=direction > 1e-7,
        )
        leaving = ratios.argmin()
        pivot_row = self._inverse[leaving] / direction[leaving]
        changed = np.flatnonzero(np.abs(direction) > 1e-13)
        self._inverse[changed] -= direction[changed, None] * pivot_row
        self.prices = self.prices + (1 - direction.sum()) * pivot_row
        self.uses = np.maximum(self.uses - ratios[leaving] * direction, 0)
        self.patterns[leaving], self._inverse[leaving], self.uses[leaving] = (
            pattern,
            pivot_row,
            ratios[leaving],
        )
        return leaving


def _first_fit(sizes: np.ndarray, left: np.ndarray, room: int) -> np.ndarray:
    counts = np.zeros(len(sizes), np.int64)
    for i in np.flatnonzero(left):
        counts[i] = min(left[i], room // sizes[i])
        room -= counts[i] * sizes[i]
    return counts
