"""Test queries on a small synthetic dataset against manually calculated results.

Product 1 has one distributor (ID 7), with 9 units in stock and month-to-date sales of 6 against a monthly average of 20.
Remaining demand is therefore 14, and a coverage ratio of 1.5 requires 12 more units. The average delivery is 15, giving
a delivery band of 13.5 to 18. The sales target is 46, of which 40 remain, so a coverage ratio of 1.5 requires 51 more
units. Factory inventory is 100 units.
"""

from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from karvan.operators.deliveries import RECEIVED_STATUS
from karvan.operators.extracts import STOCK_STATUSES
from karvan.queries import audit, deliveries, planning, sales, what_if
from tests.comparing import assert_rows

MAY_1 = date(2025, 5, 1)
MAY_29 = date(2025, 5, 29)
JUNE_1, JUNE_2, TODAY = (date(2025, 6, day) for day in (1, 2, 5))
EARLY, LATER, LAST = (datetime(2025, 6, 2, hour, tzinfo=UTC) for hour in (1, 2, 3))
SALES = [(1, 25, 40), (3, 20, 10), (3, 21, 20), (5, 21, 35), (5, 21, -5), (5, 22, 6)]
DELIVERED = [
    (140309, 99, RECEIVED_STATUS),
    (140402, 10, RECEIVED_STATUS),
    (140403, 20, RECEIVED_STATUS),
    (140403, 45, "waiting"),
]
TABLES = {
    "sales_fact": [
        *(
            (7, 1, 1, date(2025, month, day), quantity)
            for month, day, quantity in SALES
        ),
        (7, None, 1, TODAY, 99),
        (7, 1, 1, date(1900, 1, 1), 5),
    ],
    "inventory_fact": [
        (1, None, None, 1, "a", TODAY, 100, None),
        (None, 7, 1, 1, "a", TODAY, 9, STOCK_STATUSES[0]),
        (1, None, None, 1, "a", JUNE_1, 50, None),
        *[(1, None, None, 1, "late", JUNE_1, 4, None)] * 2,
        (1, None, None, 1, "empty", MAY_1, 0, None),
        (1, None, None, 1, "undated", None, 1, None),
    ],
    "target_fact": [(1, 1404, 3, 50), (1, 1404, 3, -4), (1, 1404, 4, 77)],
    "dim_product": [(1, "zinc", "Zinc")],
    "dim_distributor": [(7, "north")],
    "stg_deliveries": [
        {"product_name": "zinc ", "distributor_name": "north"}
        | {
            "delivery_month": month,
            "delivered_quantity": quantity,
            "receipt_status": status,
        }
        for month, quantity, status in DELIVERED
    ],
    "stg_factory_inventory": [
        (1, EARLY, 1, 1, "a", JUNE_1, 50),
        (2, LATER, 1, 1, "a", JUNE_2, -3),
        (2, LAST, None, 2, None, JUNE_2, 8),
    ],
    "snp_factory_inventory": [
        (MAY_29, *row, 1, EARLY) for row in [(1, 1, 10), (2, 1, None), (2, 2, -4)]
    ],
}
CASES = {
    sales.monthly_sales: [
        (1, 7, 140311, date(2025, 1, 20), 40),
        (1, 7, 140312, date(2025, 2, 19), 10),
        (1, 7, 140401, date(2025, 3, 21), 20),
        (1, 7, 140402, date(2025, 4, 21), 30),
        (1, 7, 140403, date(2025, 5, 22), 6),
    ],
    sales.sales_moving_averages: [
        (1, 7, 140311, 40, None, None),
        (1, 7, 140312, 10, 40, 40),
        (1, 7, 140401, 20, 25, 25),
        (1, 7, 140402, 30, Decimal("23.3333"), Decimal("23.3333")),
        (1, 7, 140403, 6, 20, 25),
    ],
    sales.days_of_supply: [(1, 100, 9, 36, 100 * 28 / 36, 7)],
    deliveries.delivery_snapshot_by_month: [
        (140402, date(2025, 4, 21), 1, 7, Decimal("54.5"), True),
        (140403, date(2025, 5, 22), 1, 7, 15, True),
    ],
    audit.batch_counts: [(1, 1, 1, 1, 1, 1), (2, 2, 1, 2, 1, 2)],
    audit.profile_source: [
        ("FULL LOAD", None, 6, 3, MAY_1, TODAY),
        ("INCREMENTAL LOAD (from 2025-05-29)", MAY_29, 5, 2, JUNE_1, TODAY),
    ],
    audit.profile_staging: [
        ("batch", 1, 1, 1, EARLY, EARLY, JUNE_1, JUNE_1, 0, 0, False),
        ("batch", 2, 2, 1, LATER, LAST, JUNE_2, JUNE_2, 1, 1, True),
        ("all", None, 3, 2, EARLY, LAST, JUNE_1, JUNE_2, 1, 1, False),
    ],
    audit.profile_snapshot: [(MAY_29, 3, 2, 6)],
    audit.source_daily_counts: [(MAY_1, 1, False), (JUNE_1, 3, True), (TODAY, 2, True)],
    audit.latest_source_rows: [
        (1, 1, 1, "a", TODAY, 100),
        (2, None, 1, "a", TODAY, 9),
        (3, 1, 1, "a", JUNE_1, 50),
    ],
    audit.latest_staged_rows: [
        (1, 1, EARLY, 1, 1, "a", JUNE_1, 50),
        (2, 1, LAST, None, 2, None, JUNE_2, 8),
    ],
    audit.missed_inventory_rows: [(JUNE_1, 1, 1, "late", 2, 8)],
    audit.snapshot_key_violations: [(2, JUNE_2, None, 2, None, "null_key", 1)],
    # A linear trend fitted to 0, 0, 40, 10, 20, 30 forecasts 34.6667; covering the remaining demand requires 34.00005 more units.
    what_if.plan_with_forecast: [
        (1, "Optimal", 34.00005, 34.00005 + 16.00005 + 2 * 16.99995, 18)
    ],
    what_if.score_requested_plan: [(1, 65, 0, 0, 47, 0, 65 + 47, 18 + 2 * 33)],
    planning.pair_cost_curve: [
        (1, 7, 0, 0, 9, 12 + 13.5),
        (1, 7, 1, 75, 84, 75 + 57),
        (1, 7, 2, 150, 159, 150 + 132),
    ],
    planning.product_cost_curve: [
        (1, 0, 0, 9, 60, 21, 102),
        (1, 1, 50, 59, 60, 21, 52),
        (1, 2, 100, 109, 60, 21, 100),
    ],
}
ARGUMENTS = {
    deliveries.delivery_snapshot_by_month: {"months": 2},
    audit.latest_source_rows: {"count": 3},
    audit.latest_staged_rows: {"count": 1},
    planning.pair_cost_curve: {"points": 3},
    planning.product_cost_curve: {"points": 3},
}


@pytest.fixture(scope="module")
def example_dir(frame, calendar, tmp_path_factory):
    dataset_dir = tmp_path_factory.mktemp("example")
    for table_name, df in {
        "dim_date": calendar,
        **{name: frame(name, rows) for name, rows in TABLES.items()},
    }.items():
        pq.write_table(df.toArrow(), dataset_dir / f"{table_name}.parquet")
    return str(dataset_dir)


@pytest.mark.parametrize("query", CASES)
def test_query_matches_manually_calculated_result(spark, example_dir, query):
    assert_rows(query(spark, example_dir, **ARGUMENTS.get(query, {})), CASES[query])
