"""Tests for transfer orders, using hand-written cases and the sample dataset."""

from collections import Counter
from datetime import date, timedelta

import pytest

from karvan.jobs.planning import create_transfer_orders
from karvan.plans.picking import lot_expiries
from karvan.queries import planning
from tests.comparing import assert_rows, read_json

DAY = date(2025, 6, 5)
STOCK_SCHEMA = "product_id bigint, factory_id bigint, product_batch_no string, on_hand_qty bigint, as_of_datetime date"
PLAN_SCHEMA = "product_id bigint, distributor_id bigint, quantity double"
EXPIRIES_SCHEMA = "product_id bigint, product_batch_no string, expiry_date date"


def test_picks_earliest_expiry_first_and_skips_expired_lots(spark, frame, tmp_path):
    offsets = [
        ("A ", "soon", 9),
        ("A", "soon", 0),
        ("A", "late", 5),
        ("A", "gone", -1),
        ("A", "", 1),
        ("B", "x", -1),
    ]
    sheets_df = frame(
        "product_name string, batch_number string, expiry_date date",
        [
            (name, lot, DAY + timedelta(days_to_expiry))
            for name, lot, days_to_expiry in offsets
        ],
    )
    expiries_df = lot_expiries(
        sheets_df, frame("dim_product", [(1, "A", None), (2, "B", None)])
    )
    lots = [
        (1, 1, "gone", 50),
        (1, 2, "soon", 3),
        (1, 2, "soon", 3),
        (1, 2, "late", 4),
        (1, 1, "late", 2),
    ]
    lots += [
        (1, 1, None, 9),
        (1, 1, "", 9),
        (1, 1, "owed", -4),
        (2, 1, "x", 6),
        (2, 1, "y", 6),
        (3, 1, "idle", 1),
    ]
    stock_df = frame(
        STOCK_SCHEMA,
        [(*lot, DAY) for lot in lots] + [(1, 1, "soon", 99, DAY - timedelta(1))],
    )
    plan_df = frame(
        PLAN_SCHEMA,
        [
            (1, 7, 7.0),
            (1, 8, 6.5),
            (1, 9, 0.0),
            (1, None, 0.0),
            (2, 7, 8.0),
            (2, 8, 4.0),
            (4, 7, 1.0),
        ],
    )

    picks_df = create_transfer_orders(
        plan_df, stock_df, expiries_df, DAY, str(tmp_path)
    ).drop("expiry_date", "stock_qty")
    product_1_rows = [
        (1, "gone", 0),
        (2, "soon", 6),
        (1, "late", 2),
        (2, "late", 4),
        (1, "", 1.5),
        (1, None, 0),
    ]
    assert_rows(
        picks_df,
        [
            *((1, *pick) for pick in product_1_rows),
            (2, 1, "x", 0),
            (2, 1, "y", 6),
            (3, 1, "idle", 0),
        ],
    )
    orders_df = spark.read.parquet(f"{tmp_path}/transfer_orders").drop(
        "product_id", "expiry_date"
    )
    product_1_rows = [
        (2, 7, "soon", 6),
        (1, 7, "late", 1),
        (1, 8, "late", 1),
        (2, 8, "late", 4),
        (1, 8, "", 1.5),
    ]
    assert_rows(orders_df, [*product_1_rows, (1, 7, "y", 4), (1, 8, "y", 2)])
    uncovered = sorted(
        tuple(row.values()) for row in read_json(tmp_path / "uncovered_json")
    )
    assert uncovered == [(2, 7, 8, 4), (2, 8, 4, 2), (4, 7, 1, 1)]


def test_skewed_product_keeps_pick_order_across_partitions(spark, frame, tmp_path):
    stock_df = frame(
        STOCK_SCHEMA,
        [(max(1, lot_no - 2990), 1, f"{lot_no:04}", 2, DAY) for lot_no in range(3000)],
    )
    plan_df = frame(PLAN_SCHEMA, [(1, distributor, 1333.5) for distributor in range(3)])
    picks_df = create_transfer_orders(
        plan_df, stock_df, frame(EXPIRIES_SCHEMA), DAY, str(tmp_path)
    ).filter("picked_qty > 0")
    assert_rows(
        picks_df.select("product_batch_no", "picked_qty"),
        [*((f"{n:04}", 2) for n in range(2000)), ("2000", 0.5)],
    )
    assert spark.read.parquet(f"{tmp_path}/transfer_orders").count() == 2003


def test_sample_orders_reconcile_with_picks_and_plan(spark, data_dir, tmp_path):
    picks = (
        planning.pick_shipment_lots(spark, data_dir, output=str(tmp_path))
        .filter("picked_qty > 0")
        .collect()
    )
    qty_by_position = Counter()
    qty_by_pair = Counter()
    for order in spark.read.parquet(f"{tmp_path}/transfer_orders").collect():
        assert order.quantity > 0 and (order.expiry_date or DAY) >= DAY
        qty_by_position[
            order.product_id, order.factory_id, order.product_batch_no
        ] += order.quantity
        qty_by_pair[order.product_id, order.distributor_id] += order.quantity
    assert dict(qty_by_position) == pytest.approx(
        {pick[:3]: pick.picked_qty for pick in picks}, abs=1e-6
    )

    for row in read_json(tmp_path / "uncovered_json"):
        qty_by_pair[row["product_id"], row["distributor_id"]] += row["uncovered_qty"]
    planned = spark.read.parquet(f"{tmp_path}/plan").filter("quantity > 1e-8").collect()
    assert dict(qty_by_pair) == pytest.approx(
        {(p.product_id, p.distributor_id): p.quantity for p in planned}, abs=1e-6
    )
