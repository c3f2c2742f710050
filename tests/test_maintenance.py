"""Tests for merging, purging, migrating and copying warehouse tables."""

from datetime import UTC, datetime

import pytest

from karvan.errors import KeyViolation
from karvan.jobs import publishing
from karvan.jobs.dimensions import CopyResult, copy_tables, list_tables
from karvan.jobs.feeds import FACTORY_INVENTORY
from karvan.jobs.loads import Load
from karvan.jobs.publishing import (
    ChangeCounts,
    merge_into,
    migrate_grain,
    purge_batches,
    stage_batch,
)
from karvan.queries import SNAPSHOT_DATE, maintenance
from karvan.sources.buckets import BucketSpec
from karvan.sources.inputs import ParquetFolder
from karvan.sources.warehouse import Warehouse
from tests.comparing import assert_rows

KEYED_SCHEMA = "id int, name string, created_at int"


def test_merge_upserts_and_keeps_unmatched_target_rows(frame, warehouse):
    table = warehouse.table("things")
    table.replace(frame(KEYED_SCHEMA, [(1, "kept", 1), (2, "old", 1), (3, None, None)]))
    source_df = frame(KEYED_SCHEMA, [(2, None, 2), (3, "set", 2), (4, "new", 2)])
    expected = [(1, "kept", 1), (2, None, 1), (3, "set", None), (4, "new", 2)]

    changes, actions_df = merge_into(table, source_df, ["id"])
    assert (changes, changes.total_count) == (
        ChangeCounts(inserted_count=1, updated_count=2),
        3,
    )
    assert_rows(
        actions_df.select("id", "action"),
        [(1, "KEEP"), (2, "UPDATE"), (3, "UPDATE"), (4, "INSERT")],
    )
    assert_rows(table.read(), expected)
    merge_into(table, source_df, ["id"])
    assert_rows(table.read(), expected)


def test_merge_and_purge_rewrite_only_affected_partitions(frame, warehouse):
    def merge(*rows):
        return merge_into(table, frame(schema, rows), ["day", "id"], partition_by="day")

    table = warehouse.table("history")
    schema = "day int, id int, batch_id bigint"
    table.replace(frame(schema, [(1, 1, 1), (2, 1, 1), (3, 1, 1), (None, 1, 1)]))
    merge((3, 2, 2))
    partitions_before = table.version().parts

    changes, actions_df = merge((2, 1, 3), (4, 1, 3))
    assert changes == ChangeCounts(inserted_count=1, updated_count=1)
    assert_rows(
        actions_df.groupBy("action").count(),
        [("KEEP", 4), ("UPDATE", 1), ("INSERT", 1)],
    )
    assert dict(table.version().parts.items() - partitions_before.items()).keys() == {
        "day=2",
        "day=4",
    }
    with pytest.raises(KeyViolation):
        merge((None, 2, 4))

    purge_batches([table], frame("batch_id bigint", [(2,), (3,)]))
    assert dict(table.version().parts.items() - partitions_before.items()).keys() == {
        "day=3"
    }
    assert_rows(table.read(), [(1, 1, 1), (3, 1, 1), (None, 1, 1)])
    version = table.version()
    folders = table.unused_folders()
    purge_batches([table], frame("batch_id bigint", [(2,), (9,)]))
    assert (table.version(), table.unused_folders()) == (version, folders)


def test_merge_shuffles_only_source_and_is_atomic(spark, warehouse, monkeypatch):
    def merge(ids: range, batch_id: str) -> ChangeCounts:
        df = spark.range(ids.start, ids.stop).selectExpr(
            "id % 2 as day", "id", f"bigint({batch_id}) as batch_id"
        )
        return merge_into(table, df, ["day", "id"], partition_by="day")[0]

    def capture_plan_and_write(bucket_spec, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_write(
            bucket_spec,
            df.filter(
                "batch_id < 9 or id < 300 or isnull(raise_error('made-up crash'))"
            ),
            *args,
        )

    table = warehouse.table("history")
    plans = []
    original_write = BucketSpec.write
    monkeypatch.setattr(publishing, "ROWS_PER_BUCKET", 60)
    monkeypatch.setattr(BucketSpec, "write", capture_plan_and_write)
    table.replace(spark.range(100).selectExpr("id % 2 as day", "id", "1L as batch_id"))
    assert [merge(range(50, 450), "2"), merge(range(400, 500), "3")] == [
        ChangeCounts(350, 50),
        ChangeCounts(50, 50),
    ]
    assert (plans[1].count("Exchange"), plans[1].count("Bucketed: true")) == (1, 1)
    assert len(table.read().inputFiles()) == 2 * 4

    with pytest.raises(Exception, match="made-up crash"):
        merge(range(400), "9")
    assert_rows(table.read().groupBy("batch_id").count(), [(1, 50), (2, 350), (3, 100)])
    assert merge(range(2000), "4") == ChangeCounts(1500, 500)


def test_purge_failed_batches_uses_warehouse_ledger(
    spark, tiny_dir, warehouse, tmp_path
):
    for status in ("SUCCESS", "FAILED"):
        load = Load(
            FACTORY_INVENTORY,
            ParquetFolder(spark, tiny_dir),
            warehouse,
            SNAPSHOT_DATE,
            "full",
        )
        row_count = load.stage_from_source()
        warehouse.ledger.finish(load.batch_id, status)
    report_df = maintenance.purge_failed_batches(
        spark, tiny_dir, warehouse_dir=str(tmp_path / "warehouse")
    )
    assert_rows(
        report_df.drop("table_name"),
        [(1, False, row_count, row_count), (2, True, row_count, 0)],
    )


def test_reconcile_before_staging_is_idempotent(spark, data_dir, tmp_path):
    first, second = (
        maintenance.reconcile_before_staging(spark, data_dir, str(tmp_path)).collect()
        for _ in range(2)
    )
    assert any(row.staged_before > row.staged_after for row in first)
    assert all(
        (row.staged_before, row.snapshot_before)
        == (row.staged_after, row.snapshot_after)
        for row in second
    )


@pytest.mark.parametrize("keys", [[None], [1, 1], [5, 5]])
def test_merge_rejects_null_or_duplicate_keys(frame, warehouse, keys):
    table = warehouse.table("things")
    table.replace(frame(KEYED_SCHEMA, [(1, "old", 1)]))
    with pytest.raises(KeyViolation):
        merge_into(
            table, frame(KEYED_SCHEMA, [(key, "new", 2) for key in keys]), ["id"]
        )
    assert_rows(table.read(), [(1, "old", 1)])


def test_purge_deletes_batches_unless_dry_run(spark, frame, warehouse):
    staging = warehouse.table("staging")
    snapshot = warehouse.table("snapshot")
    for batch_id in (1, 2):
        stage_batch(staging, spark.range(batch_id), batch_id, "numbers")
    snapshot.replace(frame("batch_id bigint", [(1,), (2,), (2,)]))
    purge_ids_df = frame("batch_id bigint", [(2,), (2,), (9,)])
    expected = [
        (name, *row)
        for name in ("staging", "snapshot")
        for row in [(1, False, 1, 1), (2, True, 2, 0)]
    ]

    assert_rows(
        purge_batches([staging, snapshot], purge_ids_df, dry_run=True), expected
    )
    assert staging.read().count() == snapshot.read().count() == 3
    assert_rows(purge_batches([staging, snapshot], purge_ids_df), expected)
    assert_rows(
        purge_batches([staging, snapshot], purge_ids_df),
        [row for row in expected if not row[2]],
    )


def test_migrates_snapshot_to_coarser_and_finer_grain(frame, warehouse):
    earlier_ts, later_ts = (datetime(2025, 1, day, tzinfo=UTC) for day in (1, 2))
    table = warehouse.table("stock")
    schema = "product_id bigint, factory_id bigint, on_hand_qty bigint, batch_id bigint, created_at timestamp"
    table.replace(
        frame(
            schema,
            [
                (1, 1, 5, 7, earlier_ts),
                (1, 2, -2, 8, later_ts),
                (2, 1, None, 7, later_ts),
            ],
        )
    )

    assert migrate_grain(table, ["product_id"])
    version = table.version()
    assert not migrate_grain(table, ["product_id"])
    assert table.version() == version
    assert migrate_grain(table, ["product_id", "distributor_id"])
    assert_rows(table.read(), [(1, 0, 3, 8, earlier_ts), (2, 0, None, 7, later_ts)])


def test_close_interrupted_batches_is_idempotent(spark, data_dir, tmp_path):
    def close_batches():
        return maintenance.close_interrupted_batches(
            spark, data_dir, warehouse_dir=str(tmp_path)
        ).filter("closed_now")

    closed_count = close_batches().count()
    assert closed_count > 0
    assert close_batches().count() == 0
    original_events_df = spark.read.parquet(f"{data_dir}/batch_events.parquet")
    assert (
        Warehouse(spark, str(tmp_path))
        .ledger.events()
        .exceptAll(original_events_df)
        .count()
        == closed_count
    )


def test_copy_policies(frame, warehouse):
    def copy(df, content, if_exists):
        return copy_tables({"dim_a": df}, warehouse, ["dim_a"], content, if_exists)[
            0
        ].outcome

    original_df = frame("id int, name string", [(1, " a"), (2, None)])
    target = warehouse.table("dim_a")
    wider_df = frame("id int, name string, extra int", [(2, "b", 0), (3, "c", 0)])

    assert copy(original_df, "data", "refuse") == "failed"
    assert copy(original_df, "both", "refuse") == "copied"
    assert [copy(wider_df, "both", "skip"), copy(wider_df, "data", "refuse")] == [
        "skipped",
        "refused",
    ]
    assert_rows(target.read(), [(1, " a"), (2, None)])
    assert copy(wider_df, "data", "merge") == "merged"
    assert_rows(target.read(), [(1, " a"), (2, "b"), (3, "c")])
    assert copy(wider_df, "data", "truncate") == "copied"
    assert_rows(target.read(), [(2, "b"), (3, "c")])
    assert copy(wider_df, "both", "drop") == "copied"
    assert_rows(target.read(), [(2, "b", 0), (3, "c", 0)])


def test_copy_continues_after_table_failure(spark, warehouse):
    inputs = {"dim_a": spark.range(2), "fact": spark.range(3)}
    assert list_tables(inputs, "dim_*") == {"dim_a": 2}
    results = copy_tables(inputs, warehouse, ["dim_gone", "dim_a"])
    assert results == [
        CopyResult("dim_gone", "failed"),
        CopyResult("dim_a", "copied", 2, 2),
    ]
