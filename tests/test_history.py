"""Tests for correcting already published dates in a history table."""

from datetime import UTC, date, datetime

import pytest

from karvan.errors import KeyViolation
from karvan.jobs.history import correct_history
from karvan.jobs.publishing import ChangeCounts, merge_into
from tests.comparing import assert_rows

SOURCE_SCHEMA = "day date, factory bigint, product bigint, quantity bigint"
OLD, FIRST, BETWEEN, SECOND = (date(2025, 6, day) for day in (1, 2, 3, 4))
THEN, NOW = (datetime(2025, 6, day, tzinfo=UTC) for day in (4, 5))
UNCHANGED_ROWS = [(FIRST, 1, 1, 5), (FIRST, 1, 2, None), (SECOND, 1, 1, 6)]
ROWS_MISSING_FROM_SOURCE = [(OLD, 1, 1, 1), (SECOND, 9, 1, 1)]


@pytest.fixture
def history(frame, warehouse):
    rows = [
        *UNCHANGED_ROWS,
        *ROWS_MISSING_FROM_SOURCE,
        (SECOND, 1, 2, 7),
        (SECOND, 1, 3, 8),
        (SECOND, 1, 4, None),
    ]
    table = warehouse.table("history")
    table.replace(
        frame(
            f"{SOURCE_SCHEMA}, batch_id bigint, created_at timestamp",
            [(*row, row[2], THEN) for row in rows],
        )
    )
    return table


def run_correction(history, source_df, dry_run=False):
    return correct_history(
        history, source_df, ["day", "factory"], ["product"], NOW, dry_run
    ).drop("day", "old", "new")


def test_corrects_only_changed_rows_on_published_dates(frame, history):
    # Swap two quantities, a change that comparing daily totals would miss.
    swapped_rows = [(SECOND, 1, 2, 8), (SECOND, 1, 3, 7)]
    late_rows = [(SECOND, 1, 5, 0), (SECOND, 2, 1, 3)]
    source_df, version = (
        frame(
            SOURCE_SCHEMA,
            [
                *UNCHANGED_ROWS,
                *swapped_rows,
                *late_rows,
                (BETWEEN, 1, 1, 2),
                (None, 1, 1, 2),
            ],
        ),
        history.version(),
    )
    expected_actions = [
        (1, 2, "UPDATE"),
        (1, 3, "UPDATE"),
        (1, 4, "DELETE"),
        (1, 5, "INSERT"),
        (2, 1, "INSERT"),
    ]
    assert_rows(run_correction(history, source_df, dry_run=True), expected_actions)
    assert history.version() == version

    assert_rows(run_correction(history, source_df), expected_actions)
    expected = [
        (*row, row[2], THEN) for row in UNCHANGED_ROWS + ROWS_MISSING_FROM_SOURCE
    ]
    expected += [(*row, 5, THEN) for row in swapped_rows] + [
        (*row, 5, NOW) for row in late_rows
    ]
    assert_rows(history.read(), expected)

    version = history.version()
    assert_rows(run_correction(history, source_df), [])
    assert history.version() == version

    assert_rows(
        run_correction(history, source_df.filter("product != 3")), [(1, 3, "DELETE")]
    )
    assert_rows(history.read(), [row for row in expected if row[2] != 3])
    assert {
        partition
        for partition, path in history.version().parts.items()
        if version.parts[partition] != path
    } == {f"day={SECOND}"}


@pytest.mark.parametrize(
    "fault",
    [
        [(SECOND, 1, None, 1)],
        [(SECOND, 1, 2, 1), (SECOND, 1, 2, 2)],
        [(SECOND, 1, 1, 9)],
    ],
)
def test_null_or_duplicate_key_leaves_history_unchanged(frame, history, fault):
    version = history.version()
    with pytest.raises(KeyViolation):
        run_correction(history, frame(SOURCE_SCHEMA, UNCHANGED_ROWS + fault))
    assert history.version() == version


def test_merge_upsert_takes_precedence_over_delete(frame, warehouse):
    table = warehouse.table("names")
    schema = "id bigint, name string"
    table.replace(frame(schema, [(1, "a"), (2, "b"), (3, "c")]))
    delete_keys_df = frame("id int", [(1,), (1,), (2,), (7,), (None,)])
    assert merge_into(
        table, frame(schema, [(2, "B")]), ["id"], withdrawn=delete_keys_df
    )[0] == ChangeCounts(0, 1)
    assert_rows(table.read(), [(2, "B"), (3, "c")])
