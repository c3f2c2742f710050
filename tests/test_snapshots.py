"""Tests for the extracts and the five snapshots, using datasets small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from karvan.operators import deliveries, extracts, inventory, sales
from karvan.operators.calendar import JalaliMonth, get_month_for_date
from karvan.operators.extracts import STOCK_STATUSES, LoadWindow
from karvan.operators.targets import target_snapshot
from karvan.schemas import PAIR_KEYS
from tests.comparing import assert_rows, to_sorted_rows

DAY = date(2024, 4, 10)
YESTERDAY = DAY - timedelta(1)
MONTH = JalaliMonth(1403, 1, date(2024, 3, 20))
ON_HAND, IN_TRANSIT = STOCK_STATUSES


@pytest.fixture(scope="module")
def lines(frame):
    history = {
        1: {
            "2023-11-01": 10,
            "2023-12-01": 20,
            "2024-01-15": 30,
            "2024-03-19": 50,
            "2024-03-20": 5,
        },
        2: {"2024-01-15": 40},
        3: {"2024-04-01": 7},
        4: {"2024-01-15": 9, "2024-01-16": -9, "2024-02-25": 3},
        5: {"2023-09-30": 100, "2023-10-01": 1, "2024-04-11": 100},
        6: {"2023-09-05": 8},
    }
    rows = [
        (1, 1, product, date.fromisoformat(day), qty)
        for product in history
        for day, qty in history[product].items()
    ]
    null_key_rows = [
        (None, 1, 7, DAY, 1),
        (1, None, 7, DAY, 1),
        (1, 1, None, DAY, 1),
        (1, 1, 7, None, 1),
    ]
    return extracts.extract_valid_sales(
        frame(
            "sales_fact",
            [*rows, *null_key_rows, (1, 1, 7, DAY, 0), (1, 1, 7, DAY, None)],
        )
    )


def test_sales_snapshot_skips_empty_months_but_counts_net_zero_months(lines, calendar):
    assert_rows(
        sales.sales_snapshot(lines, calendar, DAY, MONTH).select(
            "product_id", *sales.MEASURES
        ),
        [
            (1, 5, Decimal("33.3333"), Decimal("27.5")),
            (2, 0, 40, 40),
            (3, 7, None, None),
            (4, 0, Decimal("1.5"), Decimal("1.5")),
            (5, 0, 1, 1),
        ],
    )


def test_sales_snapshot_accepts_longer_window(lines, calendar):
    snapshot_df = sales.sales_snapshot(
        lines, calendar, DAY, MONTH, since=date(2023, 4, 1)
    )
    assert_rows(
        snapshot_df.filter("product_id >= 5").select("product_id", "sales_ma_3"),
        [(5, 101), (6, 8)],
    )


def test_backfill_matches_daily_snapshots(lines, calendar):
    backfill_df = sales.sales_snapshot_by_day(lines, calendar, DAY, MONTH)
    for day in (MONTH.start, date(2024, 3, 31), date(2024, 4, 1), DAY):
        expected_df = sales.sales_snapshot(lines, calendar, day, MONTH).select(
            *PAIR_KEYS, *sales.MEASURES
        )
        assert_rows(
            backfill_df.filter(F.col("snapshot_date") == day).drop("snapshot_date"),
            to_sorted_rows(expected_df),
        )


def test_sales_window_starts_six_gregorian_months_back():
    assert extracts.sales_window_start(date(2025, 6, 5)) == date(2024, 12, 1)
    assert extracts.sales_window_start(date(2025, 7, 31)) == date(2025, 1, 1)


def test_delivery_snapshot_averages_per_delivery(frame):
    def make_delivery(
        product, month, quantity, status=deliveries.RECEIVED_STATUS, distributor="north"
    ):
        names = {"product_name": product, "distributor_name": distributor}
        return names | {
            "delivery_month": month,
            "delivered_quantity": quantity,
            "receipt_status": status,
        }

    staged_rows = [
        make_delivery("aspirin", 140207, 100),
        make_delivery("aspirin", 140208, 10),
        make_delivery("aspirin  ", 140301, 25, f"{deliveries.RECEIVED_STATUS} "),
        make_delivery("aspirin", 140301, 0),
        make_delivery("aspirin", 140212, 99, "waiting"),
        make_delivery("aspirin", None, 99),
        make_delivery(" aspirin", 140301, 99),
        make_delivery("shared", 140207, 100),
        make_delivery("unknown", 140301, 5),
        make_delivery("", 140301, 5),
        make_delivery("aspirin", 140301, 5, distributor=None),
    ]
    products_df = frame(
        "dim_product",
        [
            (1, "aspirin ", None),
            (2, "shared", None),
            (3, "shared", None),
            (4, " ", None),
        ],
    )
    distributors_df = frame("dim_distributor", [(9, "north"), (8, None)])
    snapshot_df = deliveries.delivery_snapshot(
        frame("stg_deliveries", staged_rows), products_df, distributors_df, DAY, MONTH
    )
    assert_rows(
        snapshot_df,
        [
            (DAY, 1, 9, Decimal("17.5"), True),
            (DAY, 2, 9, 0, False),
            (DAY, 3, 9, 0, False),
        ],
    )


@pytest.fixture(scope="module")
def stock(frame):
    return frame(
        "inventory_fact",
        [
            (1, None, None, 10, "a", DAY, 5, None),
            (1, None, None, 10, "a", DAY, 5, None),
            (2, None, None, 10, None, DAY, -12, "damaged"),
            (1, None, None, 10, "a", YESTERDAY, 99, None),
            (1, None, None, 11, "a", DAY, 0, None),
            (1, None, None, 12, "a", DAY, None, None),
            (1, None, None, 13, "a", None, 1, None),
            (None, 7, 1, 10, "a", DAY, 1, ON_HAND),
            (None, 7, 2, 10, "a", DAY, 2, f"{IN_TRANSIT}  "),
            (None, 7, 2, 10, "a", DAY, 4, f" {ON_HAND}"),
            (
                None,
                7,
                2,
                10,
                "a",
                DAY,
                8,
                ON_HAND.replace("\N{ARABIC LETTER YEH}", "\N{ARABIC LETTER FARSI YEH}"),
            ),
            (None, 7, None, 10, "a", DAY, 16, ON_HAND),
            (None, 7, 1, 10, "a", YESTERDAY, 32, ON_HAND),
        ],
    )


def test_factory_snapshot_sums_single_day(stock):
    assert_rows(
        inventory.factory_snapshot(extracts.factory_stock(stock), DAY), [(DAY, 10, -2)]
    )
    assert_rows(
        inventory.factory_snapshot(extracts.factory_stock(stock), DAY, as_of=YESTERDAY),
        [(DAY, 10, 99)],
    )
    raw_df = inventory.factory_snapshot(extracts.factory_stock(stock, raw=True), DAY)
    assert_rows(raw_df, [(DAY, 10, -2), (DAY, 11, 0), (DAY, 12, None)])


def test_distributor_snapshot_matches_statuses_exactly(stock):
    assert_rows(
        inventory.distributor_snapshot(extracts.distributor_stock(stock), DAY),
        [(DAY, 10, 7, 3)],
    )
    assert_rows(
        inventory.latest_pair_stock(extracts.distributor_stock(stock)),
        [(10, 7, DAY, 3)],
    )


@pytest.mark.parametrize(
    ("window", "rows"),
    [
        (LoadWindow(), 5),
        (LoadWindow.after(None), 5),
        (LoadWindow.after(YESTERDAY), 3),
        (LoadWindow.on(YESTERDAY), 1),
    ],
)
def test_load_windows(stock, window, rows):
    assert extracts.factory_stock(stock, window).count() == rows


def test_published_stock_is_not_carried_forward(frame):
    history_df = frame(
        "snapshot_date date, product_id bigint, on_hand_qty bigint",
        [(YESTERDAY, 1, 5), (DAY, 2, 3), (DAY, 2, 4)],
    )
    assert_rows(inventory.get_published_stock(history_df), [(DAY, 2, 7)])
    assert_rows(
        inventory.get_published_stock(history_df, YESTERDAY), [(YESTERDAY, 1, 5)]
    )


def test_targets_handle_jalali_year_starting_on_20_march(frame, calendar):
    day = date(2024, 3, 20)
    rows = [
        (1, 1403, 1, 10),
        (1, 1403, 1, -3),
        (1, 1403, 13, 5),
        (1, 1402, 1, 99),
        (2, 1403, 1, None),
    ]
    staged_df = extracts.extract_yearly_targets(frame("target_fact", rows), day)
    assert_rows(staged_df, [(1, 1403, 1, 7, day), (1, 1403, 13, 5, day)])
    assert_rows(
        target_snapshot(staged_df, day, get_month_for_date(calendar, day)),
        [(day, 1, 1403, 1, 7)],
    )
