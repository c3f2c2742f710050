"""Tests for ledger state, manifest parsing, reconciliation and batch diffs."""

import json
from datetime import UTC, datetime

import pytest

from karvan.errors import ConfigurationError, CountMismatch, KeyViolation
from karvan.operators import batch_diff, integrity, ledger
from karvan.operators.manifests import parse_manifests
from karvan.operators.reconcile import reconcile_batches, verify_load_counts
from karvan.queries import audit
from tests.comparing import assert_rows, read_json

FEED = "FACTORY_INVENTORY"


def at(hour):
    return datetime(2025, 6, 1, hour, tzinfo=UTC)


def start(event_id, batch_id, hour, batch_type=FEED, query_hash=None):
    return (
        event_id,
        batch_id,
        "START",
        at(hour),
        batch_type,
        None,
        query_hash,
        None,
        None,
    )


def finish(event_id, batch_id, hour, status, message=None):
    return (event_id, batch_id, "FINISH", at(hour), None, None, None, status, message)


EVENTS = [
    finish(5, 1, 9, "SUCCESS"),
    finish(4, 1, 9, "FAILED", "superseded at the same instant"),
    start(2, 1, 8, "TARGET"),
    start(1, 1, 7),
    start(1, 1, 7),
    start(6, 2, 7),
    finish(7, 2, 8, "  "),
    start(8, 3, 7, " "),
    finish(9, 3, 8, "SUCCESS"),
    finish(9, 3, 8, "SUCCESS"),
    (10, 2, "PAUSE", at(9), None, None, None, "SUCCESS", None),
]


def test_batch_state_uses_first_start_and_last_finish(frame):
    assert_rows(
        ledger.get_batch_states(frame("batch_events", EVENTS)).drop(
            "triggered_by", "query_hash"
        ),
        [
            (1, FEED, at(7), at(9), "SUCCESS", None),
            (2, FEED, at(7), None, "RUNNING", None),
        ],
    )


def test_rejected_events_are_deduplicated_and_include_reason(frame):
    assert_rows(
        ledger.find_rejected_events(frame("batch_events", EVENTS)).select(
            "event_id", "reason"
        ),
        [
            (7, "blank_status"),
            (8, "blank_batch_type"),
            (9, "never_started"),
            (10, "unknown_kind"),
        ],
    )


def manifests(frame, json_by_batch):
    return parse_manifests(
        frame(
            "extract_manifests",
            [(batch_id, FEED, text) for batch_id, text in json_by_batch.items()],
        )
    )


def test_manifest_must_be_a_single_valid_json_object(frame):
    # Synthetic manifests, deliberately malformed.
    malformed = [
        '{"status": "x", "row_count": 1',
        '{"status": "x"} {}',
        '{"status": "x"}]',
        '{"status": "x"},{}',
    ]
    other_invalid = [
        "",
        " ",
        "null",
        "7",
        '"text"',
        '[{"status": "x"}]',
        "{'status': 'x'}",
        '{"status": "x",}',
    ]
    valid = ["{}", ' {"status": "old", "status": "x", "other": {"status": 1}}\n']
    parsed_df = manifests(frame, dict(enumerate([*valid, *malformed, *other_invalid])))
    unreadable = [
        (batch_id, False, None, False)
        for batch_id in range(2, 2 + len(malformed) + len(other_invalid))
    ]
    assert_rows(
        parsed_df.select("batch_id", "readable", "status", "reusable"),
        [(0, True, None, False), (1, True, "x", False), *unreadable],
    )


def test_mistyped_manifest_field_does_not_affect_other_fields(frame):
    valid = {
        "status": "EXTRACT_COMPLETE",
        "extract_query_hash": "abc",
        "last_verified_step": "staging",
        "row_count": 2**40,
        "created_at": "2025-06-01T10:30:00+03:30",
        "column_names": ["a", "b"],
    }
    mistyped = valid | {
        "row_count": 1.5,
        "created_at": "yesterday",
        "column_names": "a",
    }
    missing_hash = valid | {
        "extract_query_hash": "",
        "row_count": 10**30,
        "created_at": "2025-02-30T00:00:00Z",
    }
    parsed_df = manifests(
        frame, dict(enumerate(map(json.dumps, [valid, mistyped, missing_hash])))
    )
    assert_rows(
        parsed_df.select(
            "batch_id", "row_count", "created_at", "column_count", "reusable"
        ),
        [
            (0, 2**40, at(7), 2, True),
            (1, None, None, None, True),
            (2, None, None, 2, False),
        ],
    )


def test_reconciliation_detects_all_discrepancy_types(frame):
    def make_manifest(batch_id, **overrides):
        return json.dumps(
            {
                "batch_id": batch_id,
                "batch_type": FEED,
                "extract_query_hash": "h",
                "row_count": 2,
            }
            | overrides
        )

    def make_batch_df(row_counts):
        return frame(
            "batch_id bigint",
            [
                (batch_id,)
                for batch_id, count in row_counts.items()
                for _ in range(count)
            ],
        )

    start_events = [
        start(batch_id, batch_id, 7, "TARGET" if batch_id == 3 else FEED, "h")
        for batch_id in (1, 3, 4, 5, 6, 7, 8, 9)
    ]
    json_by_batch = {
        1: make_manifest(1),
        4: make_manifest(40, batch_type="TARGET"),
        5: make_manifest(5, extract_query_hash="other"),
        6: make_manifest(6),
        7: make_manifest(7),
        8: make_manifest(8, extract_query_hash="", row_count=None),
    }
    metadata_dfs = ledger.get_batch_states(
        frame("batch_events", start_events)
    ), manifests(frame, json_by_batch)
    table_dfs = make_batch_df(
        {1: 2, 2: 2, 3: 2, 4: 2, 5: 2, 6: 1, 8: 5}
    ), make_batch_df({1: 1, 6: 1, 7: 1})
    common_issues = [
        (2, "not_in_ledger"),
        (3, "ledger_type"),
        (4, "manifest_id"),
        (4, "manifest_type"),
    ]
    common_issues += [(5, "query_hash"), (6, "row_count"), (6, "snapshot_conflict")]

    pre_load_df = reconcile_batches(FEED, *metadata_dfs, *table_dfs, for_publish=False)
    assert_rows(pre_load_df.select("batch_id", "reason"), common_issues)
    pre_publish_df = reconcile_batches(FEED, *metadata_dfs, *table_dfs).select(
        "batch_id", "reason"
    )
    assert_rows(
        pre_publish_df,
        [*common_issues, (7, "nothing_staged"), (7, "snapshot_conflict")],
    )


def test_load_count_verdicts(frame):
    row_counts = {1: (1, 1), 2: (2, 1), 3: (1, 1), 4: (None, 1)}
    json_by_batch = {
        batch_id: json.dumps(
            {
                "status": "EXTRACT_COMPLETE",
                "source_row_count": source_count,
                "row_count": landed_count,
            }
        )
        for batch_id, (source_count, landed_count) in row_counts.items()
    }
    verdicts_df = verify_load_counts(
        FEED, manifests(frame, json_by_batch), frame("batch_id bigint", [(1,), (2,)])
    )
    expected = [
        (1, "ok"),
        (2, "source_mismatch"),
        (3, "staging_mismatch"),
        (4, "unverified"),
    ]
    assert_rows(verdicts_df.select("batch_id", "verdict"), expected)


def test_rejects_count_mismatches_and_null_or_duplicate_keys(frame):
    integrity.require_equal_counts(source=10, landing=10)
    with pytest.raises(CountMismatch, match="source 10, landing 9"):
        integrity.require_equal_counts(source=10, landing=9)
    assert (
        integrity.require_key(frame("a int, b string", [(1, ""), (1, " ")]), ["a", "b"])
        == 2
    )
    for rows in ([(1, None)], [(1, "x"), (1, "x")]):
        with pytest.raises(KeyViolation):
            integrity.require_key(frame("a int, b string", rows), ["a", "b"])


def test_diff_batches_compares_by_lot(frame):
    lots = [
        (1, "a", 10),
        (1, "b", 20),
        (2, "a", 10),
        (2, "b", 20),
        (2, "b", 5),
        (3, "A", None),
        (3, None, 9),
    ]
    staged_df = frame(
        "stg_factory_inventory",
        [(batch_id, at(1), 1, 1, lot, None, qty) for batch_id, lot, qty in lots],
    )
    assert_rows(batch_diff.diff_batches(staged_df, 1, 2).select("delta"), [(0,), (0,)])
    diff_df = batch_diff.diff_batches(staged_df, 2, 3)
    assert_rows(
        diff_df.drop("factory_id", "product_id"),
        [
            ("a", 10, 0, -10, True, False),
            ("b", 20, 0, -20, True, False),
            ("A", 0, 0, 0, False, True),
        ],
    )
    assert_rows(
        batch_diff.summarize_diff(diff_df), [(3, 2, 1, 2, 1, -20, 0, 20, 15.0, 0, 30)]
    )
    assert_rows(
        batch_diff.get_largest_differences(diff_df, 1).select(
            "rank_no", "product_batch_no"
        ),
        [(1, "b")],
    )
    with pytest.raises(ConfigurationError):
        batch_diff.diff_batches(staged_df, 1, None)


def test_comparison_report_is_written(spark, data_dir, tmp_path):
    lots_df = audit.compare_batches(spark, data_dir, output=str(tmp_path))
    assert read_json(tmp_path / "summary_json")[0]["total_count"] == lots_df.count()
    assert [row["rank_no"] for row in read_json(tmp_path / "largest_json")] == list(
        range(1, 101)
    )
    assert len(read_json(tmp_path / "counts_json")) == 2
