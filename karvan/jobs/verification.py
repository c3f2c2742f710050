"""Source-to-target verification for each copy step of a load, with retries on mismatch."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from karvan.errors import ReconciliationError, format_error
from karvan.jobs.feeds import EXTRACT, STAGE
from karvan.operators.fingerprints import Fingerprint, compare_copy
from karvan.operators.row_diff import differing_rows
from karvan.runtime import write_parquet
from karvan.sources.files import Location

MAX_ATTEMPTS = 3
ATTEMPT_COLUMNS = """step string, attempt int, expected_rows bigint, expected_qty bigint, found_rows bigint,
    found_qty bigint, verdict string"""

_SIDES = {EXTRACT: ("source", "landing"), STAGE: ("landing", "staging")}

log = logging.getLogger(__name__)


class CopyVerifier:
    """Verifies the copy steps of a load. ``attempts`` holds one ``ATTEMPT_COLUMNS`` record per check.

    A copy that fails verification is discarded. For debugging, the ``differences`` from a step's last attempt
    are first saved to a new directory under ``mismatch_dir``, and the path is included in the error message.
    """

    def __init__(self, quantity: str | None, mismatch_dir: Location):
        self._quantity = quantity
        self._evidence = mismatch_dir
        self._is_last_attempt = False
        self.attempts: list[dict] = []
        self.differences: DataFrame | None = None

    def check(
        self, step: str, read_source: Callable[[], DataFrame], target_df: DataFrame
    ) -> Fingerprint:
        """Raise if the rows that a step wrote, ``target_df``, don't match its source.

        The source is read again, because counting the read that produced the copy can't detect an incomplete read.
        """
        source_df = read_source()
        expected, actual = comparison = compare_copy(
            source_df, target_df, self._quantity
        )
        self.attempts.append(
            {
                "step": step,
                "attempt": 1
                + sum(attempt["step"] == step for attempt in self.attempts),
                "expected_rows": expected.rows,
                "expected_qty": expected.quantity,
                "found_rows": actual.rows,
                "found_qty": actual.quantity,
                "verdict": comparison.verdict,
            }
        )
        try:
            return comparison.require(*_SIDES[step])
        except ReconciliationError as error:
            if not self._is_last_attempt:
                raise
            raise type(error)(
                f"{error}. {self._save_differences(step, source_df, target_df)}"
            ) from None

    def retry[T](self, copy_fn: Callable[[], T]) -> T:
        """Call ``copy_fn`` until its check passes, up to ``MAX_ATTEMPTS`` times. It must discard its failed output."""
        self._is_last_attempt = False
        for attempt in range(1, MAX_ATTEMPTS):
            try:
                return copy_fn()
            except ReconciliationError as error:
                log.warning("Attempt %d of %d failed. %s", attempt, MAX_ATTEMPTS, error)
        self._is_last_attempt = True
        return copy_fn()

    def _save_differences(
        self, step: str, origin: DataFrame, target_df: DataFrame
    ) -> str:
        """Save the row diff and return text for the error. Failures must not mask the mismatch, which triggers cleanup."""
        diff_dir = self._evidence.new_folder(step)
        try:
            self.differences = write_parquet(
                differing_rows(origin, target_df), diff_dir.uri
            )
        except Exception as error:
            log.warning(
                "The rows that differ could not be saved. %s", format_error(error)
            )
            return "The rows that differ could not be saved"
        return f"The rows that differ are in {diff_dir.uri}"
