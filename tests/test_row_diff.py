"""Tests for row-level table diffs and the mismatched rows saved by a failed load. All faults are injected."""

import random
import re
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from karvan.errors import ContentMismatch
from karvan.jobs import verification
from karvan.jobs.feeds import FACTORY_INVENTORY
from karvan.jobs.loads import Load
from karvan.operators import row_diff
from karvan.operators.row_diff import differing_rows
from tests.comparing import assert_rows

DAY = date(2025, 6, 5)
SCHEMA = "hash bigint, sign string, `a row` string"


@pytest.fixture
def many_passes(monkeypatch):
    monkeypatch.setattr(row_diff, "CELLS", 32)
    monkeypatch.setattr(row_diff, "FEW_ROWS", 10)


@pytest.fixture
def faulty_load(frame, warehouse):
    def build_load(faulty_step: str) -> Load:
        stock_df = frame(
            "inventory_fact",
            [(1, None, None, 10, lot, DAY, 5, None) for lot in ("a", None, None)],
        )
        feed = replace(
            FACTORY_INVENTORY,
            layout=lambda step, df: df.fillna("") if step == faulty_step else df,
        )
        return Load(feed, {"inventory_fact": stock_df}, warehouse, DAY)

    return build_load


@pytest.mark.parametrize("faults", [0, 3, 900])
def test_diff_matches_python_multiset_comparison(frame, many_passes, faults):
    rng = random.Random(faults)
    strings = [None, "", "a", "A"]
    rows = [
        (rng.choice([None, *range(99)]), rng.choice(strings), rng.choice(strings))
        for _ in range(2000 + faults)
    ]
    source, target = rows[:2000], rows[faults:]
    expected = Counter(source)
    actual = Counter(target)
    diff_rows = [
        (*row, expected[row], actual[row])
        for row in set(rows)
        if expected[row] != actual[row]
    ]
    assert_rows(
        differing_rows(
            frame(SCHEMA, source), frame(SCHEMA, target).selectExpr("1 as stamp", "*")
        ),
        diff_rows,
    )


def test_diff_handles_empty_inputs(frame):
    empty_df = frame(SCHEMA)
    nulls_df = frame(SCHEMA, [(None, None, None)] * 2)
    assert_rows(differing_rows(empty_df, empty_df), [])
    assert_rows(differing_rows(empty_df, nulls_df), [(None, None, None, 0, 2)])


def test_diff_shuffles_only_candidate_rows_despite_skew(shuffling_spark, many_passes):
    source_df = shuffling_spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as lot"
    )
    diff_df = differing_rows(
        source_df.select("lot"), source_df.filter("id not in (3, 4)")
    )
    assert sorted(diff_df.collect()) == [(0, 30_000, 29_999), (4, 1, 0)]
    plan_node = diff_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Exchange":
        plan_node = plan_node.children().head()
    # Of the 120,000 non-hot-key rows across both sides, about 7,500 remain after one pass and about 470 after two.
    assert 0 < plan_node.metrics().apply("shuffleRecordsWritten").value() < 700


@pytest.mark.parametrize("step", ["extract", "stage"])
def test_failed_load_records_mismatched_rows_path_in_ledger(
    spark, faulty_load, warehouse, step
):
    load = faulty_load(step)
    with pytest.raises(ContentMismatch):
        load.run()
    diff_path = re.search(
        r"differ are in (\S+)$", warehouse.ledger.states().first().message
    )[1]
    expected = [(1, 10, None, DAY, 5, 2, 0), (1, 10, "", DAY, 5, 0, 2)]
    assert_rows(spark.read.parquet(diff_path), expected)
    assert_rows(load.verifier.differences, expected)
    assert (
        len(warehouse.mismatches(load.batch_id).names(f"{step}-*")),
        load.count_staged(),
    ) == (1, 0)


def test_failure_to_save_diff_does_not_mask_mismatch_error(
    faulty_load, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        verification,
        "differing_rows",
        lambda source_df, _: source_df.select("no_such_column"),
    )
    with pytest.raises(ContentMismatch, match="could not be saved"):
        faulty_load("extract").run()
    assert list(tmp_path.rglob("rows-*")) == []
