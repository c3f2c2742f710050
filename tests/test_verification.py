"""Checks of a load's copies, their retries, and repeated steps. Every fault here is made up for the test."""

from dataclasses import replace
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from karvan.errors import (
    BatchRefused,
    ContentMismatch,
    CountMismatch,
    DamagedSource,
    EmptyBatch,
    LandingError,
)
from karvan.jobs import feeds
from karvan.jobs.loads import (
    Load,
    Outcome,
    handle_missing_feeds,
    refresh_feeds,
    stage_feeds,
)
from karvan.jobs.publishing import publish_snapshot, purge_batches, stage_batch
from karvan.operators.fingerprints import compare_copy
from karvan.sources.inputs import ParquetFolder
from tests.comparing import assert_rows

DAY = date(2025, 6, 5)
FEED = feeds.FACTORY_INVENTORY


@pytest.fixture
def inputs(frame, calendar):
    stock = [
        (1, None, None, 10, "a", DAY, 5, None),
        (1, None, None, 11, None, DAY, 7, None),
    ]
    targets = frame("target_fact", [(10, 1404, 3, 70)])
    return {
        "inventory_fact": frame("inventory_fact", stock),
        "target_fact": targets,
        "dim_date": calendar,
    }


def get_verification_attempts(load: Load) -> list[tuple]:
    return [tuple(attempt.values()) for attempt in load.verifier.attempts]


def test_a_copy_must_hold_the_same_rows_equally_often(frame):
    schema = "a string, b string, nested array<int>"
    one = ("x", None, [None, 1])
    other = ("y", "z", [])
    origin = frame(schema, [one, one, other])
    copies = [
        ([other, one, one], "ok"),
        ([one, other], "count_mismatch"),
        ([other, other, other], "content_mismatch"),
        ([one, (None, "x", [None, 1]), other], "content_mismatch"),
        ([one, ("x", "", [None, 1]), other], "content_mismatch"),
        ([one, ("x", None, [1, None]), other], "content_mismatch"),
        ([one, one, ("yz", "", [])], "content_mismatch"),
    ]
    assert [
        compare_copy(origin, frame(schema, rows)).verdict for rows, _ in copies
    ] == [case[1] for case in copies]
    assert compare_copy(frame(schema), frame(schema)) == ((0, 0, 0), (0, 0, 0))


def test_a_short_read_of_the_source_is_caught_and_made_again(
    inputs, warehouse, tmp_path
):
    def extract(*arguments):
        reads.append(FEED.extract(*arguments))
        return reads[-1].filter("product_id = 10") if len(reads) == 1 else reads[-1]

    reads = []
    load = Load(replace(FEED, extract=extract), inputs, warehouse, DAY)
    load.land()
    assert get_verification_attempts(load) == [
        ("extract", 1, 2, 12, 1, 5, "count_mismatch"),
        ("extract", 2, 2, 12, 2, 12, "ok"),
    ]
    assert len(list(tmp_path.rglob("rows-*"))) == 1
    assert (load.stage_from_landing(), len(reads)) == (2, 4)


def test_values_that_keep_changing_fail_their_batch_and_no_other(inputs, warehouse):
    def swapped(step, rows):
        return (
            rows.withColumn("on_hand_qty", 12 - rows.on_hand_qty)
            if step == "stage"
            else rows
        )

    checks = stage_feeds(
        inputs, warehouse, DAY, [replace(FEED, layout=swapped), feeds.TARGETS]
    )
    stock = [
        ("extract", 1, "ok"),
        *(("stage", attempt, "content_mismatch") for attempt in (1, 2, 3)),
    ]
    expected = [
        (FEED.batch_type, step, attempt, 2, 12, 2, 12, verdict, 0)
        for step, attempt, verdict in stock
    ]
    assert_rows(
        checks,
        expected
        + [("TARGET", step, 1, 1, 70, 1, 70, "ok", 1) for step in ("extract", "stage")],
    )
    failed, succeeded = sorted(warehouse.ledger.states().collect())
    assert (failed.status, succeeded.status) == ("FAILED", "SUCCESS")
    assert failed.message.startswith(ContentMismatch.__name__)
    assert (
        Load(FEED, {}, warehouse, DAY, batch_id=failed.batch_id).stage_from_landing()
        == 2
    )


def test_an_extract_that_never_matches_leaves_no_landing(inputs, warehouse, tmp_path):
    load = Load(
        replace(FEED, layout=lambda _, rows: rows.union(rows)), inputs, warehouse, DAY
    )
    with pytest.raises(CountMismatch, match="source 2, landing 4"):
        load.run()
    assert (len(get_verification_attempts(load)), list(tmp_path.rglob("rows-*"))) == (
        3,
        [],
    )


def test_a_landing_that_was_altered_since_is_refused_and_landed_anew(
    inputs, warehouse, tmp_path
):
    load = Load(FEED, inputs, warehouse, DAY)
    load.land()
    for file in tmp_path.rglob("part-*.parquet"):
        table = pq.read_table(file)
        pq.write_table(table.set_column(0, "factory_id", table["product_id"]), file)
        file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(LandingError, match="has changed"):
        load.stage_from_landing()
    assert not load.staging.exists()
    assert not load.land()


def test_rows_that_were_altered_in_staging_are_never_published(inputs, warehouse):
    load = Load(FEED, inputs, warehouse, DAY)
    load.stage()
    stage_batch(
        load.staging, load.staged().fillna(""), load.batch_id, FEED.source_table
    )
    with pytest.raises(BatchRefused, match="content"):
        Load(FEED, inputs, warehouse, DAY, batch_id=load.batch_id).publish()
    assert (load.count_staged(), load.snapshot.exists()) == (0, False)
    assert (
        Load(FEED, inputs, warehouse, DAY, batch_id=load.batch_id)
        .run()
        .changes.total_count
        == 2
    )


@pytest.mark.parametrize(
    "feed", [FEED, feeds.TARGETS], ids=lambda feed: feed.batch_type
)
def test_repeating_any_finished_step_changes_nothing(inputs, warehouse, feed):
    def again():
        return Load(feed, {}, warehouse, DAY, batch_id=first.batch_id)

    first = Load(feed, inputs, warehouse, DAY)
    rows = first.stage()
    staged = first.staging.version()
    assert (again().land(), again().stage_from_landing(), first.staging.version()) == (
        True,
        rows,
        staged,
    )

    outcome = first.run()
    Load(feed, inputs, warehouse, DAY, "full").run()
    versions = first.staging.version(), first.snapshot.version()
    assert (
        again().land(),
        again().stage_from_landing(),
        again().stage_from_source(),
    ) == (True, rows, rows)
    assert again().run() == first.run() == outcome
    with pytest.raises(BatchRefused, match="finished"):
        again().land(force=True)

    states = warehouse.ledger.states()
    assert_rows(states.select("status"), [("SUCCESS",)] * 2)
    purge_batches([first.staging, first.snapshot], states.filter("status = 'FAILED'"))
    assert (first.staging.version(), first.snapshot.version()) == versions


def test_a_broken_download_never_replaces_good_deliveries(
    spark, frame, tiny_dir, warehouse
):
    archives = ParquetFolder(spark, tiny_dir)["delivery_archives"]
    cut_short = {
        "delivery_archives": archives.withColumn(
            "zip_bytes", archives.zip_bytes.substr(1, 99)
        )
    }
    broken = refresh_feeds(cut_short, warehouse, DAY, [feeds.DELIVERIES])
    empty = [Outcome(feeds.DELIVERIES.batch_type, 2, "FAILED", error=EmptyBatch())]
    snapshot = warehouse.table(feeds.DELIVERIES.snapshot_table)
    next_day = DAY + timedelta(1)
    assert isinstance(broken[0].error, DamagedSource)
    assert (handle_missing_feeds(warehouse, DAY, broken), snapshot.read().count()) == (
        [],
        0,
    )

    publish_snapshot(
        snapshot, frame("product_id bigint", [(1,)]), ["product_id"], 1, DAY
    )
    good = snapshot.version()
    assert handle_missing_feeds(warehouse, DAY, broken + empty) == []
    assert handle_missing_feeds(warehouse, next_day, broken) == [broken[0].error]
    assert snapshot.version() == good
    assert (
        handle_missing_feeds(warehouse, next_day, empty),
        snapshot.read().count(),
    ) == ([], 0)


def test_a_warehouse_with_loads_of_its_own_adopts_no_records(
    spark, tiny_dir, warehouse
):
    warehouse.ledger.start("TARGET")
    warehouse.adopt(ParquetFolder(spark, tiny_dir), "batch_events", FEED.staging_table)
    assert (
        warehouse.ledger.states().count(),
        warehouse.table(FEED.staging_table).exists(),
    ) == (1, False)
