"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences (Lafferty et al., 2001).

Sequences are concatenated into one feature matrix, and each time step processes all sequences that are long enough.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from karvan.errors import ConvergenceError
from karvan.llm.texts import segment_offsets

BOILERPLATE, CONTENT = 0, 1
PENALTY = 0.05
MAX_ITERATIONS = 2000


@dataclass(frozen=True)
class LineCrf:
    """Line-labelling CRF. ``weights`` score content against boilerplate; ``transitions[a, b]`` scores label b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def from_vector(cls, parameters: np.ndarray) -> "LineCrf":
        return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [np.zeros(len(features)), np.einsum("ij,j->i", features, self.weights)],
            axis=1,
        )

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding. Ties resolve to content."""
        scores = self.emissions(features)
        backpointers = np.zeros((len(features), 2), np.int8)
        for rows in _iter_steps(lengths):
            path_scores = scores[rows - 1, :, None] + self.transitions
            backpointers[rows] = path_scores[:, CONTENT] >= path_scores[:, BOILERPLATE]
            scores[rows] += path_scores.max(axis=1)
        labels = (scores[:, CONTENT] >= scores[:, BOILERPLATE]).astype(np.int8)
        for rows in _iter_steps(lengths, backwards=True):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Compute the negative log likelihood of ``labels`` and its gradient using the forward-backward algorithm.

        With two labels, one value per line is enough: the log odds of content in the forward pass, and the marginal
        probability of content in the backward pass.
        """
        scores = self.emissions(features)[:, CONTENT]
        log_odds, forward_steps = scores.copy(), []
        for rows in _iter_steps(lengths):
            from_content = log_odds[rows - 1] + self.transitions[CONTENT, :, None]
            from_either = np.logaddexp(
                from_content, self.transitions[BOILERPLATE, :, None]
            )
            log_odds[rows] += from_either[CONTENT] - from_either[BOILERPLATE]
            forward_steps.append(
                (
                    rows,
                    np.exp(from_content - from_either),
                    from_either[BOILERPLATE].sum(),
                )
            )

        last_rows = np.cumsum(lengths) - 1
        marginals = np.empty(len(features))
        expected_counts = np.zeros((2, 2))
        final_log_norm = np.logaddexp(log_odds[last_rows], 0)
        marginals[last_rows], log_partition = (
            np.exp(log_odds[last_rows] - final_log_norm),
            final_log_norm.sum(),
        )
        for rows, prev_content_prob, log_scale in reversed(forward_steps):
            step_marginals = np.stack([1 - marginals[rows], marginals[rows]])
            pair_marginals = np.stack(
                [
                    step_marginals * (1 - prev_content_prob),
                    step_marginals * prev_content_prob,
                ]
            )
            marginals[rows - 1] = pair_marginals[CONTENT].sum(axis=0)
            expected_counts += pair_marginals.sum(axis=2)
            log_partition += log_scale

        transition_rows = np.delete(np.arange(len(features)), segment_offsets(lengths))
        observed_counts = np.bincount(
            2 * labels[transition_rows - 1] + labels[transition_rows], minlength=4
        )
        nll = (
            log_partition
            - scores[labels == CONTENT].sum()
            - observed_counts @ self.transitions.ravel()
        )
        return nll, np.append(
            np.einsum("i,ij->j", marginals - labels, features),
            expected_counts.ravel() - observed_counts,
        )


def _iter_steps(lengths: np.ndarray, backwards: bool = False) -> Iterator[np.ndarray]:
    """For each position after the first, yield its row indices in all sequences that are long enough."""
    order = np.argsort(lengths)
    starts = segment_offsets(lengths)[order]
    sorted_lengths = lengths[order]
    positions = range(1, lengths.max(initial=0))
    for position in reversed(positions) if backwards else positions:
        yield starts[np.searchsorted(sorted_lengths, position, "right") :] + position


def fit_crf(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> LineCrf:
    """Fit a CRF by maximum likelihood with an L2 penalty (Gaussian prior). Sequences must not be empty."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = LineCrf.from_vector(parameters).loss(features, lengths, labels)
        return (
            loss + PENALTY * parameters @ parameters / 2,
            gradient + PENALTY * parameters,
        )

    return LineCrf.from_vector(_minimise(objective, np.zeros(features.shape[1] + 4)))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using BFGS with backtracking line search."""
    value, gradient = objective(point)
    identity = inverse_hessian = np.eye(len(point))
    for _ in range(MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -gradient @ step < 1e-6 * max(value, 1):
            return point
        step /= max(1, np.abs(step).max())
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        projection = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + np.outer(
            step, step
        ) / (step @ grad_delta)
        point, (value, gradient) = point + step, trial
    raise ConvergenceError(
        f"The line labeller's loss of {value:.6g} still falls after {MAX_ITERATIONS} steps"
    )
