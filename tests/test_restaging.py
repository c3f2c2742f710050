"""Tests for loads that stage only changed data, and for ledgers with a long batch history."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from karvan.jobs.feeds import DISTRIBUTOR_INVENTORY, FACTORY_INVENTORY
from karvan.jobs.loads import Load, clear_superseded_batches
from karvan.operators import changes, extracts
from karvan.operators.profiles import find_missed_rows
from karvan.queries import loads
from karvan.sources import ledger
from karvan.sources.inputs import ParquetFolder
from karvan.sources.warehouse import Warehouse
from tests.comparing import assert_rows, to_sorted_rows

DAY = date(2025, 6, 5)
EARLIER = DAY - timedelta(3)


def test_stages_only_changed_slices_and_publishes_all_factories(frame, warehouse):
    def build_load(*stock):
        rows = [
            (factory, None, None, 10, lot, day, quantity, None)
            for day, factory, lot, quantity in stock
        ]
        return Load(
            FACTORY_INVENTORY,
            {"inventory_fact": frame("inventory_fact", rows)},
            warehouse,
            DAY,
            "changes",
        )

    unchanged = [(DAY, 1, None, 5), (DAY, 1, "a", 1), (EARLIER, 2, "a", 1)]
    assert (
        build_load(
            *unchanged, (DAY, 2, "a", 20), (None, 1, "a", 3), (EARLIER, 3, "a", 9)
        )
        .run()
        .staged_rows
        == 6
    )

    updated_stock = [
        *unchanged[::-1],
        (DAY, 2, "a", 20),
        (DAY, 2, "a", 20),
        (None, 1, "A", 3),
        (EARLIER, 1, "late", 4),
    ]
    second_load = build_load(*updated_stock)
    assert second_load.run().staged_rows == 4
    actions = [
        (DAY, 1, "unchanged"),
        (EARLIER, 2, "unchanged"),
        (DAY, 2, "changed"),
        (None, 1, "changed"),
    ]
    assert_rows(
        second_load.slices.drop("source", "staged"),
        [*actions, (EARLIER, 3, "orphaned"), (EARLIER, 1, "new")],
    )
    assert_rows(second_load.published(), [(DAY, 10, 46, 2)])

    versions_before = second_load.staging.version(), second_load.snapshot.version()
    assert build_load(*updated_stock).run().staged_rows == 0
    assert (
        second_load.staging.version(),
        second_load.snapshot.version(),
    ) == versions_before
    assert_rows(warehouse.ledger.states().select("status"), [("SUCCESS",)] * 3)

    # A correction that was staged but never published is applied to the snapshot by the next load.
    assert build_load(*updated_stock, (DAY, 4, "a", 100)).stage() == 1
    final_load = build_load(*updated_stock, (DAY, 4, "a", 100))
    assert final_load.run().staged_rows == 0
    assert_rows(final_load.published(), [(DAY, 10, 146, 5)])


@pytest.mark.parametrize(
    "feed", [FACTORY_INVENTORY, DISTRIBUTOR_INVENTORY], ids=lambda feed: feed.batch_type
)
def test_batch_is_purged_once_fully_superseded_by_successful_batches(
    frame, warehouse, feed
):
    def build_load(dated_qty, undated_qty, batch_id=None):
        stock = (1, DAY, dated_qty), (2, None, undated_qty)
        rows = [
            (site_id, site_id, 1, 10, "a", day, qty, extracts.STOCK_STATUSES[0])
            for site_id, day, qty in stock
        ]
        return Load(
            feed,
            {"inventory_fact": frame("inventory_fact", rows)},
            warehouse,
            DAY,
            "changes",
            batch_id,
        )

    build_load(1, 1).run()
    build_load(2, 1).run()
    (running_load := build_load(2, 3)).stage()
    expected = [
        (1, "SUCCESS", 2, 1, False),
        (2, "SUCCESS", 1, 0, False),
        (3, "RUNNING", 1, 0, False),
    ]
    assert_rows(clear_superseded_batches(feed, warehouse), expected)

    running_load.publish()
    staging = running_load.staging
    snapshot_version = running_load.snapshot.version()
    current_rows = to_sorted_rows(
        changes.get_current_rows(staging.read(), feed.slice_keys)
    )
    for dry_run, remaining_count in ((True, 4), (False, 2)):
        assert_rows(
            clear_superseded_batches(feed, warehouse, dry_run).filter("purged"),
            [(1, "SUCCESS", 2, 2, True)],
        )
        assert staging.read().count() == remaining_count

    # A scheduler retry of the purged batch and the next load are both no-ops.
    build_load(1, 1, batch_id=1).run()
    assert build_load(2, 3).run().staged_rows == 0
    assert_rows(staging.read(), current_rows)
    assert running_load.snapshot.version() == snapshot_version


def test_restaging_backfills_missed_rows_and_is_idempotent(spark, data_dir, tmp_path):
    inputs = ParquetFolder(spark, data_dir)
    staging = Warehouse(spark, str(tmp_path)).table("stg_factory_inventory")
    source_df = extracts.factory_stock(inputs["inventory_fact"])
    original_df = inputs["stg_factory_inventory"]
    loads.restage_changed_stock(spark, data_dir, warehouse_dir=str(tmp_path))
    assert (
        find_missed_rows(source_df, original_df).count()
        > find_missed_rows(source_df, staging.read()).count()
        == 0
    )
    assert (
        original_df.exceptAll(staging.read().select(original_df.columns)).count() == 0
    )

    version = staging.version()
    rerun_df = loads.restage_changed_stock(spark, data_dir, warehouse_dir=str(tmp_path))
    assert {row.action for row in rerun_df.collect()} <= {"unchanged", "orphaned"}
    assert staging.version() == version


@pytest.mark.parametrize("most_broadcast", [0, 100])
def test_skewed_slice_is_spread_across_partitions(
    shuffling_spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(changes, "MAX_BROADCAST_SLICES", most_broadcast)
    key_exprs = [
        "if(id % 3 = 0, null, id % 40) as day",
        "if(id % 3 = 0, 0, id % 2) as factory",
    ]
    skewed_df = shuffling_spark.range(30_000, numPartitions=16).selectExpr(
        "id", *key_exprs
    )
    filtered_df = changes.filter_to_slices(
        skewed_df, skewed_df.filter("id < 20").drop("id").distinct()
    )
    partition_sizes = [
        row[1] for row in filtered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == sum(
        n % 3 == 0 or n % 40 < 20 and n % 40 % 3 > 0 for n in range(30_000)
    )
    assert max(partition_sizes) < 3_000


def test_ledger_reads_json_files_only_for_recent_batches(warehouse, monkeypatch):
    monkeypatch.setattr(ledger, "RECENT_BATCHES", 3)
    for _ in range(13):
        warehouse.ledger.finish(warehouse.ledger.start("TARGET"), "SUCCESS")
    warehouse.ledger.finish(2, "FAILED")

    events_df = warehouse.ledger.events()
    assert {
        int(path.split("/")[-2])
        for path in events_df.inputFiles()
        if path.endswith(".json")
    } == {10, 11, 12, 13}
    expected = [
        (batch_id, "FAILED" if batch_id == 2 else "SUCCESS")
        for batch_id in range(1, 14)
    ]
    assert_rows(warehouse.ledger.states().select("batch_id", "status"), expected)
    assert [
        warehouse.ledger.states(batch_id).first().status for batch_id in (2, 13)
    ] == ["FAILED", "SUCCESS"]
