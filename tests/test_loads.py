"""End-to-end batch load tests: reruns, restarts, rejected batches and failures."""

import json
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark import TaskContext

from karvan.errors import (
    BatchRefused,
    ConfigurationError,
    CountMismatch,
    KeyViolation,
    LandingError,
    LedgerError,
)
from karvan.jobs import feeds
from karvan.jobs.loads import Load, refresh_feeds
from karvan.jobs.publishing import stage_batch
from karvan.operators.extracts import LoadMode
from karvan.queries import loads, loads_sql
from karvan.sources.inputs import ParquetFolder
from karvan.sources.warehouse import Warehouse
from tests.comparing import assert_rows, run_sql

DAY = date(2025, 6, 5)
TOMORROW = DAY + timedelta(1)
FEED = feeds.FACTORY_INVENTORY


@pytest.fixture
def inputs(frame, calendar):
    stock_rows = [
        (1, None, None, product_id, "a", DAY, 5, None) for product_id in (10, 10, 11)
    ]
    return {
        "inventory_fact": frame("inventory_fact", stock_rows),
        "target_fact": frame("target_fact", [(10, 1404, 3, 70)]),
        "dim_date": calendar,
    }


def published(warehouse):
    return (
        warehouse.table(FEED.snapshot_table)
        .read()
        .select("product_id", "on_hand_qty", "batch_id")
    )


def outcome(warehouse, batch_id):
    return tuple(warehouse.ledger.states(batch_id).select("status", "message").first())


def test_incremental_load_appends_only_newer_dates(frame, inputs, warehouse):
    first_result = Load(FEED, inputs, warehouse, DAY).run()
    assert (first_result.staged_rows, first_result.changes.total_count) == (3, 2)
    assert outcome(warehouse, 1) == ("SUCCESS", "OK")

    with pytest.raises(BatchRefused, match="nothing_staged"):
        Load(FEED, inputs, warehouse, DAY).run()
    assert outcome(warehouse, 2)[0] == "FAILED"
    assert_rows(published(warehouse), [(10, 10, 1), (11, 5, 1)])

    next_day_df = frame("inventory_fact", [(1, None, None, 10, "a", TOMORROW, 4, None)])
    Load(
        FEED,
        {"inventory_fact": inputs["inventory_fact"].union(next_day_df)},
        warehouse,
        TOMORROW,
    ).run()
    assert_rows(published(warehouse), [(10, 4, 3)])
    assert_rows(
        warehouse.table(FEED.staging_table).read().groupBy("batch_id").count(),
        [(1, 3), (3, 1)],
    )


def test_published_for_is_none_when_batch_starts_after_load_date(
    frame, inputs, warehouse
):
    load = Load(FEED, inputs, warehouse, DAY)
    load.run()
    assert load.snapshot.version().notes["published_for"] == str(DAY)
    next_day_df = frame("inventory_fact", [(1, None, None, 10, "a", TOMORROW, 4, None)])
    Load(FEED, {"inventory_fact": next_day_df}, warehouse, DAY).run()
    assert load.snapshot.version().notes["published_for"] is None


def test_batch_rerun_is_idempotent(inputs, warehouse):
    batch_id = Load(FEED, inputs, warehouse, DAY).run().batch_id
    Load(FEED, inputs, warehouse, DAY, batch_id=batch_id).run()
    assert warehouse.table(FEED.staging_table).read().count() == 3
    assert_rows(published(warehouse), [(10, 10, 1), (11, 5, 1)])


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up loss of a task")

    columns = [
        "1L as factory_id",
        "id % 2 as product_id",
        "'a' as product_batch_no",
        f"date'{DAY}' as fact_date",
    ]
    stock_df = spark.range(30_000, numPartitions=2).selectExpr(*columns, "1L as qty")
    inputs = {
        "inventory_fact": stock_df.mapInArrow(fail_on_first_attempt, stock_df.schema)
    }
    assert Load(FEED, inputs, warehouse, DAY).run().staged_rows == 30_000
    assert_rows(published(warehouse), [(0, 15_000, 1), (1, 15_000, 1)])


def test_interrupted_load_resumes_from_landing_after_restart(spark, inputs, tmp_path):
    def restart_load():
        return Load(FEED, {}, Warehouse(spark, str(tmp_path)), DAY, batch_id=1)

    warehouse = Warehouse(spark, str(tmp_path))
    load = Load(FEED, inputs, warehouse, DAY)
    with pytest.raises(LandingError):
        restart_load().stage_from_landing()
    assert outcome(warehouse, 1)[0] == "FAILED"

    load.land()
    stage_batch(
        load.staging,
        warehouse.landing.read(FEED.batch_type, 1).limit(1),
        1,
        FEED.source_table,
    )
    assert restart_load().inconsistencies() == ["row_count"]
    assert restart_load().stage_from_landing() == 3
    restart_load().publish()
    assert_rows(published(warehouse), [(10, 10, 1), (11, 5, 1)])
    assert outcome(warehouse, 1) == ("SUCCESS", "OK")


def test_rejects_unknown_or_other_feed_batch_id_before_writing(inputs, warehouse):
    stock_load, targets_load = (
        Load(feed, inputs, warehouse, DAY) for feed in (FEED, feeds.TARGETS)
    )
    stock_load.run()
    targets_load.run()
    versions_before = targets_load.staging.version(), targets_load.snapshot.version()
    for batch_id in (stock_load.batch_id, 99):
        with pytest.raises(LedgerError):
            Load(feeds.TARGETS, inputs, warehouse, DAY, batch_id=batch_id).run()
    assert (
        targets_load.staging.version(),
        targets_load.snapshot.version(),
    ) == versions_before
    assert outcome(warehouse, stock_load.batch_id) == ("SUCCESS", "OK")


@pytest.mark.parametrize(
    ("feed", "mode", "days"),
    [
        (FEED, LoadMode.SINGLE_DATE, (-1, 1)),
        (FEED, LoadMode.FULL, (1,)),
        (feeds.TARGETS, None, (-1, 1)),
    ],
)
def test_rejects_date_not_covered_by_batch_before_writing(
    inputs, warehouse, feed, mode, days
):
    load = Load(feed, inputs, warehouse, DAY, mode)
    load.run()
    versions_before = load.staging.version(), load.snapshot.version()
    for day_offset in days:
        with pytest.raises(BatchRefused, match=str(DAY)):
            Load(
                feed, inputs, warehouse, DAY + timedelta(day_offset), batch_id=1
            ).publish()
    assert (load.staging.version(), load.snapshot.version()) == versions_before
    assert outcome(warehouse, 1) == ("SUCCESS", "OK")


def test_landing_with_mismatched_parameters_is_cleared_and_rejected(inputs, warehouse):
    load = Load(FEED, inputs, warehouse, DAY)
    load.stage_from_source()
    warehouse.landing.land(
        load.staged(), replace(load.request, query="another"), load.batch_id
    )
    with pytest.raises(LandingError, match="extract it again"):
        load.stage_from_landing()
    assert load.staged().count() == 0
    assert (
        Load(FEED, inputs, warehouse, DAY, batch_id=load.batch_id).run().staged_rows
        == 3
    )


def test_reports_changes_and_computes_next_window_without_scanning_staging(
    inputs, warehouse, tmp_path
):
    Load(FEED, inputs, warehouse, DAY).run()
    published_report, staged_report = (
        json.loads(file.read_text()) for file in sorted(tmp_path.rglob("reports/0*"))
    )
    assert [
        staged_report[name] for name in ("rows_inserted", "load_type", "since_date")
    ] == [3, "FULL", None]
    assert [
        published_report[f"{name}_count"] for name in ("inserted", "updated", "total")
    ] == [2, 0, 2]

    for file in tmp_path.rglob("part-*.parquet"):
        file.write_text("deliberately corrupted for this test")
    assert Load(FEED, inputs, warehouse, TOMORROW).window.since == TOMORROW
    modes = [
        Load(FEED, inputs, warehouse, day, LoadMode.DAILY).window.mode
        for day in (DAY, TOMORROW)
    ]
    assert modes == [LoadMode.SINGLE_DATE, LoadMode.INCREMENTAL]


def test_inconsistent_batch_is_purged_and_snapshot_is_unchanged(inputs, warehouse):
    Load(FEED, inputs, warehouse, DAY).run()
    load = Load(FEED, inputs, warehouse, DAY, LoadMode.SINGLE_DATE)
    load.land()
    stage_batch(
        load.staging,
        warehouse.landing.read(FEED.batch_type, 2).limit(1),
        2,
        FEED.source_table,
    )
    with pytest.raises(BatchRefused, match="row_count"):
        load.publish()
    assert_rows(load.staging.read().select("batch_id").distinct(), [(1,)])
    assert_rows(published(warehouse), [(10, 10, 1), (11, 5, 1)])


def test_batch_with_row_count_mismatch_is_not_committed(spark, warehouse):
    staging = warehouse.table("staging")
    with pytest.raises(CountMismatch):
        stage_batch(staging, spark.range(4), 1, "numbers", expected_rows=5)
    assert not staging.exists()


def test_rejects_snapshot_with_duplicate_keys(inputs, warehouse):
    unaggregated_feed = replace(
        FEED,
        snapshot=lambda staged_df, *_: staged_df.selectExpr(
            "as_of_datetime as snapshot_date", "product_id"
        ),
    )
    with pytest.raises(KeyViolation):
        Load(unaggregated_feed, inputs, warehouse, DAY).run()
    assert not warehouse.table(FEED.snapshot_table).exists()
    assert outcome(warehouse, 1)[1].startswith("KeyViolation")


@pytest.mark.parametrize("mode", [LoadMode.INCREMENTAL, LoadMode.SINGLE_DATE])
def test_sales_feed_requires_full_load(warehouse, mode):
    with pytest.raises(ConfigurationError):
        Load(feeds.SALES, {}, warehouse, DAY, mode)


def test_full_reload_overwrites_staging(inputs, warehouse):
    for _ in range(2):
        Load(feeds.TARGETS, inputs, warehouse, DAY).stage_from_source()
    assert_rows(
        warehouse.table("stg_target").read().select("target_quantity", "batch_id"),
        [(70, 2)],
    )


def test_refresh_continues_after_feed_failure(inputs, warehouse):
    results = refresh_feeds(inputs, warehouse, DAY)
    assert [result.status for result in results] == [
        "SUCCESS",
        "FAILED",
        "FAILED",
        "SUCCESS",
        "FAILED",
    ]
    assert [result.batch_id for result in results] == [1, 2, 3, 4, 5]
    ledger_df = warehouse.ledger.states().select("batch_id", "batch_type", "status")
    assert_rows(
        ledger_df,
        [(result.batch_id, result.batch_type, result.status) for result in results],
    )


def test_writes_to_adopted_table_leave_source_unchanged(spark, tiny_dir, warehouse):
    source_tables = ParquetFolder(spark, tiny_dir)
    source_df = source_tables[FEED.staging_table]
    batch_sizes = dict(source_df.groupBy("batch_id").count().collect())
    staging = warehouse.adopt(source_tables, FEED.staging_table).table(
        FEED.staging_table
    )
    assert warehouse.ledger.start(FEED.batch_type) == max(batch_sizes) + 1

    stage_batch(staging, source_df.limit(1), max(batch_sizes), FEED.source_table)
    assert dict(staging.read().groupBy("batch_id").count().collect()) == batch_sizes | {
        max(batch_sizes): 1
    }
    assert source_tables[FEED.staging_table].count() == sum(batch_sizes.values())


def test_land_extracts(spark, data_dir):
    sql_by_feed = {
        "FACTORY_INVENTORY": loads_sql.FACTORY_EXTRACT,
        "DISTRIBUTOR_INVENTORY": loads_sql.DISTRIBUTOR_EXTRACT,
        "SALES_SNAPSHOT": loads_sql.STAGE_DAILY_SALES,
        "TARGET": loads_sql.STAGE_YEARLY_TARGETS,
    }
    row_counts = {
        feed: run_sql(sql, data_dir).num_rows for feed, sql in sql_by_feed.items()
    }
    landings_df = loads.land_extracts(spark, data_dir)
    assert_rows(
        landings_df.drop("extract_query_hash"),
        [
            (
                feed,
                request,
                request == "again",
                "EXTRACT_COMPLETE",
                "source_cache",
                row_count,
                row_count,
            )
            for feed, row_count in row_counts.items()
            for request in ("first", "again", "forced")
        ],
    )
    assert_rows(
        landings_df.groupBy("extract_query_hash").count().select("count"), [(3,)] * 4
    )
