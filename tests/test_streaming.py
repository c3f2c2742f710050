"""Tests that streaming results match batch results despite out-of-order data, restarts and micro-batch replays."""

from collections import defaultdict
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from karvan.errors import ConfigurationError
from karvan.operators import extracts
from karvan.operators.calendar import get_month_for_date
from karvan.operators.extracts import STOCK_STATUSES
from karvan.operators.sales import sales_snapshot
from karvan.queries import streams
from karvan.schemas import DELIVERY_COLUMNS
from karvan.sources.inputs import ParquetFolder
from karvan.streaming import current, sinks, staging
from karvan.streaming.inbox import read_inbox
from tests.comparing import assert_rows, to_sorted_rows
from tests.plain_workbooks import read_archives

DAY = date(2025, 6, 5)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that runs a stream once per micro-batch, crashing after each write and then restarting."""

    def run_stream(table_name, micro_batches, start_query):
        inbox = tmp_path / "inbox"
        inbox.mkdir()
        crashed_ids = set()

        def start_with_crashes(stream_df, warehouse, name, write_batch, every):
            def write_then_crash(batch_df, micro_batch_id):
                write_batch(batch_df, micro_batch_id)
                if micro_batch_id not in crashed_ids:
                    crashed_ids.add(micro_batch_id)
                    raise RuntimeError("made-up crash")

            return sinks.start_stream(
                stream_df, warehouse, name, write_then_crash, every
            )

        for module in (current, staging):
            monkeypatch.setattr(module, "start_stream", start_with_crashes)
        for index, micro_batch in enumerate(micro_batches):
            pq.write_table(micro_batch, inbox / f"{index}.parquet")
            with pytest.raises(Exception, match="made-up crash"):
                start_query(
                    read_inbox(spark, str(inbox), table_name)
                ).awaitTermination()
            start_query(read_inbox(spark, str(inbox), table_name)).awaitTermination()

    return run_stream


def split_newest_first(data_dir, table_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return [table.slice(len(table) * 3 // 4), table.slice(0, len(table) * 3 // 4)]


def test_upserts_handle_compaction_and_replays(frame, warehouse, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_PARTS", 2)
    table = sinks.UpsertTable.latest_per_key(warehouse.table("things"), ["id"])
    changes = [
        [(1, "a"), (2, "a"), (3, "a")],
        [(2, "b")],
        [(3, None)],
        [(2, "d"), (4, "d")],
    ]
    for micro_batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            frame("id int, name string", changes[micro_batch_id]), micro_batch_id
        )
    with pytest.raises(ConfigurationError, match="checkpoint"):
        table.upsert(frame("id int, name string", changes[1]), 1)
    assert_rows(table.read(), [(1, "a"), (2, "d"), (3, None), (4, "d")])


def test_late_sales_update_averages(spark, tiny_dir, calendar, warehouse, deliver):
    micro_batches = split_newest_first(tiny_dir, "sales_fact")
    deliver(
        "sales_fact",
        micro_batches,
        lambda df: current.stream_sales(df, calendar, warehouse, DAY),
    )
    sales_df = extracts.extract_valid_sales(
        ParquetFolder(spark, tiny_dir)["sales_fact"]
    )
    expected_df = sales_snapshot(
        sales_df, calendar, DAY, get_month_for_date(calendar, DAY)
    )
    assert_rows(
        current.get_sales_table(warehouse, DAY).read(), to_sorted_rows(expected_df)
    )


def test_rolling_sales_serve_later_dates_without_reprocessing(
    spark, tiny_dir, calendar, warehouse, deliver, monkeypatch
):
    def start_query(stream_df):
        return current.stream_rolling_sales(
            stream_df, calendar, warehouse, next(run_dates)
        )

    # The date advances on every start, including restarts after a crash, and crosses Jalali and Gregorian month ends.
    run_dates = iter(
        [date(2025, 5, 20), date(2025, 5, 23), date(2025, 6, 1), date(2025, 6, 2)]
    )
    monkeypatch.setattr(sinks, "MAX_PARTS", 1)
    deliver("sales_fact", split_newest_first(tiny_dir, "sales_fact"), start_query)
    assert warehouse.table("cur_sales_by_period").version().notes["increment"] == 1

    sales_df = extracts.extract_valid_sales(
        ParquetFolder(spark, tiny_dir)["sales_fact"]
    )
    for day in (date(2025, 6, 2), DAY, date(2025, 7, 1)):
        expected = to_sorted_rows(
            sales_snapshot(sales_df, calendar, day, get_month_for_date(calendar, day))
        )
        assert expected
        assert_rows(
            current.read_rolling_sales_snapshot(warehouse, calendar, day), expected
        )
    with pytest.raises(ConfigurationError, match="past"):
        current.read_rolling_sales_snapshot(warehouse, calendar, date(2025, 6, 1))


def test_late_stock_is_summed_for_latest_date_and_ignored_for_older_dates(
    frame, warehouse, deliver, monkeypatch
):
    def make_stock_batch(*records):
        rows = [
            (None, 7, 1, key, "a", day and date(2025, 6, day), qty, STOCK_STATUSES[0])
            for key, day, qty in records
        ]
        return frame("inventory_fact", rows).toArrow()

    monkeypatch.setattr(sinks, "MAX_PARTS", 2)
    micro_batches = [
        make_stock_batch((1, 3, 10), (2, 3, 10), (3, 3, 10)),
        make_stock_batch((1, 3, 10), (2, 2, 99), (3, 4, -1), (4, None, 5)),
        make_stock_batch((1, 3, 1), (3, 6, 99)),
        make_stock_batch((3, 4, -1)),
    ]
    deliver(
        "inventory_fact",
        micro_batches,
        lambda df: current.stream_distributor_stock(df, warehouse, DAY),
    )
    assert_rows(
        current.get_distributor_stock_table(warehouse).read(),
        [
            (1, 7, date(2025, 6, 3), 21),
            (2, 7, date(2025, 6, 3), 10),
            (3, 7, date(2025, 6, 4), -2),
        ],
    )
    assert len(warehouse.table("cur_distributor_stock").version().parts) == 2


def test_future_stock_is_deferred_until_restart_with_later_date(
    spark, frame, warehouse, tmp_path, monkeypatch
):
    def stream_stock_through(cutoff_day, *new_records):
        if new_records:
            rows = [
                (None, 7, 1, 1, "a", date(2025, 6, day), qty, STOCK_STATUSES[0])
                for day, qty in new_records
            ]
            frame("inventory_fact", rows).write.mode("append").parquet(inbox)
        stream_df = read_inbox(spark, inbox, "inventory_fact")
        current.stream_distributor_stock(
            stream_df, warehouse, cutoff_day and date(2025, 6, cutoff_day)
        ).awaitTermination()
        return [
            row.on_hand_qty
            for row in current.get_distributor_stock_table(warehouse).read().collect()
        ]

    monkeypatch.setattr(sinks, "MAX_PARTS", 1)
    inbox = str(tmp_path / "inbox")
    assert stream_stock_through(5, (5, 10), (6, 99), (8, 7)) == [10]
    assert stream_stock_through(5, (6, 1)) == [10]
    assert stream_stock_through(6) == [100]
    with pytest.raises(ConfigurationError, match="past"):
        stream_stock_through(5)
    assert stream_stock_through(None) == [7]


@pytest.mark.parametrize(
    "start", [staging.stream_factory_staging, current.stream_distributor_stock]
)
def test_new_checkpoint_is_rejected_after_first_micro_batch(
    spark, tiny_dir, warehouse, tmp_path, monkeypatch, start
):
    inbox = str(tmp_path / "inbox")
    ParquetFolder(spark, tiny_dir)["inventory_fact"].write.parquet(inbox)
    start(read_inbox(spark, inbox, "inventory_fact"), warehouse).awaitTermination()
    monkeypatch.setattr(
        warehouse, "checkpoint_path", lambda stream: str(tmp_path / "new checkpoint")
    )
    for _ in range(2):
        with pytest.raises(ConfigurationError, match="another checkpoint"):
            start(read_inbox(spark, inbox, "inventory_fact"), warehouse)


def test_ledger_stream_handles_out_of_order_events(frame, warehouse, deliver):
    def start_event(day, batch_id, batch_type):
        return (
            day,
            batch_id,
            "START",
            datetime(2025, 6, day, tzinfo=UTC),
            batch_type,
            None,
            None,
            None,
            None,
        )

    def finish_event(day, batch_id, status):
        return (
            day,
            batch_id,
            "FINISH",
            datetime(2025, 6, day, tzinfo=UTC),
            None,
            None,
            None,
            status,
            None,
        )

    micro_batches = [
        [
            finish_event(9, 1, "SUCCESS"),
            start_event(5, 2, "later start"),
            finish_event(7, 3, "FAILED"),
        ],
        [
            start_event(1, 1, "only start"),
            finish_event(8, 1, "FAILED"),
            start_event(4, 2, "earlier start"),
            start_event(5, 2, "later start"),
        ],
    ]
    tables = [frame("batch_events", events).toArrow() for events in micro_batches]
    deliver("batch_events", tables, lambda df: current.stream_ledger(df, warehouse))
    states_df = (
        current.get_ledger_table(warehouse)
        .read()
        .select("batch_id", "batch_type", "status")
    )
    assert_rows(
        states_df, [(1, "only start", "SUCCESS"), (2, "earlier start", "RUNNING")]
    )


def test_factory_stock_is_staged_exactly_once(spark, tiny_dir, warehouse, deliver):
    micro_batches = split_newest_first(tiny_dir, "inventory_fact")
    deliver(
        "inventory_fact",
        micro_batches,
        lambda df: staging.stream_factory_staging(df, warehouse),
    )
    expected_df = extracts.factory_stock(
        ParquetFolder(spark, tiny_dir)["inventory_fact"]
    )
    assert_rows(
        warehouse.table("stg_factory_inventory").read().select(expected_df.columns),
        to_sorted_rows(expected_df),
    )
    assert_rows(
        warehouse.ledger.states().select("batch_id", "status"),
        [(1, "SUCCESS"), (2, "SUCCESS")],
    )


def test_archives_are_staged_once_and_skipped_files_are_reported(
    frame, tiny_dir, warehouse, deliver
):
    # Simulate a corrupt archive.
    corrupt_batch = frame("delivery_archives", [(-1, "broken.zip", b"PK")]).toArrow()
    micro_batches = [
        corrupt_batch,
        pq.read_table(f"{tiny_dir}/delivery_archives.parquet"),
    ]
    deliver(
        "delivery_archives",
        micro_batches,
        lambda df: staging.stream_delivery_staging(df, warehouse),
    )
    expected = read_archives(tiny_dir)
    staged_df = warehouse.table("stg_deliveries").read().select(DELIVERY_COLUMNS)
    assert_rows(staged_df, [row[3:] for row in expected["staged"]])
    expected_skipped = [row[:3] for row in expected["outcomes"] if row[2] != "loaded"]
    skipped_df = staging.get_skipped_files_table(warehouse).read()
    assert_rows(skipped_df, [(-1, None, "unreadable_archive"), *expected_skipped])


def test_stream_delivery_archives(spark, data_dir):
    rows_by_file = defaultdict(list)
    for archive_id, _, source_file, *values in read_archives(data_dir)["staged"]:
        rows_by_file[archive_id, source_file].append((values[5] or 0, values[9]))
    assert_rows(
        streams.stream_delivery_archives(spark, data_dir),
        [
            (
                *file_key,
                len(rows),
                sum(row[0] for row in rows),
                max((row[1] for row in rows if row[1]), default=None),
            )
            for file_key, rows in rows_by_file.items()
        ],
    )
