"""Jobs that write and export plans. All datasets are written under an output directory and must not already exist."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.errors import StaleSnapshotError
from karvan.functions.numbers import round_to_two_decimals
from karvan.jobs import feeds
from karvan.jobs.loads import refresh_day
from karvan.operators.calendar import JalaliMonth
from karvan.operators.changes import get_current_rows
from karvan.operators.extracts import factory_stock
from karvan.operators.inventory import get_primary_factories
from karvan.plans import picking, reports
from karvan.plans.added_rules import PairRule, with_added_rules
from karvan.plans.cartons import infer_carton_sizes
from karvan.plans.exact import allocate_exact
from karvan.plans.grid import Snapshots, build_planning_grid
from karvan.plans.rules import planning_model
from karvan.plans.settings import Settings
from karvan.plans.shared_caps import SharedCap, apply_shared_caps
from karvan.runtime import (
    run_concurrently,
    materialize,
    create_report_df,
    task_count,
    write_parquet,
)
from karvan.schemas import TABLE_SCHEMAS
from karvan.sources.exports import range_partition, write_csv, write_json
from karvan.sources.inputs import Inputs
from karvan.sources.warehouse import Warehouse

MIN_ROWS_PER_CSV = 20_000


def read_published_snapshots(
    warehouse: Warehouse, day: date, month: JalaliMonth | None = None
) -> Snapshots:
    """Read the warehouse's snapshots for a day. Raises if one is missing or was published for another day.

    Planning from such a snapshot would treat the day as having no stock or demand, and ship nothing.
    """

    def read_snapshot(feed: feeds.Feed) -> DataFrame:
        table = warehouse.table(feed.snapshot_table)
        published_for = table.version().notes.get("published_for")
        if published_for == str(day):
            return table.read()
        # An adopted history table has no published_for metadata, so fall back to filtering on snapshot_date.
        if (
            published_for is None
            and table.exists()
            and "snapshot_date" in feed.snapshot_keys
        ):
            if not (
                snapshot_df := table.read().filter(F.col("snapshot_date") == day)
            ).isEmpty():
                return snapshot_df
        raise StaleSnapshotError(
            f"{table.name} is published for {published_for or 'no day'}; refresh it for {day} first"
        )

    return Snapshots(
        month,
        factory_stock=read_snapshot(feeds.FACTORY_INVENTORY),
        distributor_stock=read_snapshot(feeds.DISTRIBUTOR_INVENTORY),
        sales=read_snapshot(feeds.SALES),
        targets=read_snapshot(feeds.TARGETS),
        deliveries=read_snapshot(feeds.DELIVERIES),
    )


def read_staged_lots(warehouse: Warehouse, day: date) -> tuple[DataFrame, DataFrame]:
    """Read lot-level data from staging: the day's current factory stock, and the deliveries with their expiry dates."""
    stock_df = (
        warehouse.table(feeds.FACTORY_INVENTORY.staging_table)
        .read()
        .filter(F.col("as_of_datetime") == day)
    )
    staging = warehouse.table(feeds.DELIVERIES.staging_table)
    deliveries_df = (
        staging.read()
        if staging.exists()
        else create_report_df(warehouse.spark, [], TABLE_SCHEMAS["stg_deliveries"])
    )
    return get_current_rows(stock_df, feeds.FACTORY_INVENTORY.slice_keys), deliveries_df


def with_factories(
    grid: DataFrame, inputs: Inputs, day: date, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add the ``factory_id`` with the most stock of each product, from the fact table or ``warehouse`` staging."""
    stock_df = (
        read_staged_lots(warehouse, day)[0]
        if warehouse
        else factory_stock(inputs["inventory_fact"])
    )
    return grid.join(get_primary_factories(stock_df, day), "product_id", "left")


def with_carton_sizes(
    grid: DataFrame, inputs: Inputs, warehouse: Warehouse | None = None
) -> DataFrame:
    """Add each product's ``carton_size``, inferred from the deliveries in ``inputs`` or ``warehouse`` staging."""
    table_name = feeds.DELIVERIES.staging_table
    deliveries_df = (
        warehouse.table(table_name).read() if warehouse else inputs[table_name]
    )
    return grid.join(
        infer_carton_sizes(deliveries_df, inputs["dim_product"]), "product_id", "left"
    )


def plan_day(inputs: Inputs, warehouse: Warehouse, day: date, output: str) -> DataFrame:
    """Run the daily pipeline: publish the day's five snapshots, then write and return the minimum-cost plan."""
    refresh_day(inputs, warehouse, day)
    return store_plan(
        allocate_exact(
            planning_model(
                build_planning_grid(read_published_snapshots(warehouse, day))
            )
        ),
        output,
    )


def plan_with_rules(
    grid: DataFrame,
    output: str,
    rules: Sequence[PairRule] = (),
    settings: Settings = Settings(),
) -> DataFrame:
    """Write and return the minimum-cost plan under the standard rules and any custom ``rules``."""
    return store_plan(
        allocate_exact(with_added_rules(planning_model(grid, settings), rules)), output
    )


def allocate_capacity(
    model: DataFrame, caps: Sequence[SharedCap], output: str
) -> DataFrame:
    """Allocate the shared ``caps`` across the model's products, and write capacity usage to ``capacity_json``."""
    allocation = apply_shared_caps(model, caps)
    write_json(allocation.usage, f"{output}/capacity_json")
    return allocation.model


def create_transfer_orders(
    plan: DataFrame, stock: DataFrame, expiries: DataFrame, day: date, output: str
) -> DataFrame:
    """Pick a stored plan's shipments from the day's factory ``stock``, and return the picks per stock position.

    Writes the orders to ``transfer_orders``, and the pairs that usable stock can't fully cover to ``uncovered_json``.
    """
    positions_df = materialize(picking.stock_positions(stock, expiries, day))
    claims_df = materialize(picking.shipment_claims(plan, positions_df))
    picks_df = materialize(picking.pick_lots(positions_df, claims_df))
    uncovered_df = claims_df.filter("uncovered_qty > 0").drop("start", "end")
    write_tasks = [
        partial(
            write_parquet,
            picking.transfer_orders(picks_df),
            f"{output}/transfer_orders",
        ),
        partial(write_json, uncovered_df, f"{output}/uncovered_json"),
    ]
    run_concurrently(plan.sparkSession, write_tasks)
    return picks_df.drop("orders")


def store_plan(plan: DataFrame, output: str) -> DataFrame:
    """Write a plan, including its inputs and settings, to the ``plan`` directory and return the written data."""
    return write_parquet(reports.with_product_quantity(plan), f"{output}/plan")


def export_plan_csv(
    plan: DataFrame,
    inputs: Inputs,
    output: str,
    include_inputs: bool = True,
    folder_per: str | None = None,
) -> DataFrame:
    """Write every distributor-product pair of a stored plan to ``shipments_csv``, and return the detail rows.

    The id columns come last and disambiguate duplicate names. For multiple scenarios, set ``folder_per='scenario'``.
    """
    detail_df = reports.plan_detail(
        plan, inputs["dim_product"], inputs["dim_distributor"]
    )
    columns = reports.SHIPMENT_COLUMNS + (
        reports.INPUT_COLUMNS if include_inputs else []
    )
    id_cols = ["distributor_id", "product_id"]
    estimated_rows = math.prod(
        plan.agg(*map(F.approx_count_distinct, ("scenario", *id_cols))).first()
    )
    partitioned_df = range_partition(
        detail_df,
        plan.select(id_cols),
        min(estimated_rows // MIN_ROWS_PER_CSV, task_count(plan.sparkSession)),
    )
    write_csv(
        partitioned_df,
        f"{output}/shipments_csv",
        columns + id_cols,
        id_cols,
        folder_per,
        is_dealt=True,
    )
    return detail_df


def export_plan_json(
    plan: DataFrame, inputs: Inputs, output: str, method: str
) -> DataFrame:
    """Write a stored plan to ``summary_json``, ``totals_json`` and ``shipments_json``, and return its totals.

    Totals and shipments scale with the number of products, so they are JSON Lines rather than a single document.
    """
    dimensions = inputs["dim_product"], inputs["dim_distributor"]

    def write_totals() -> DataFrame:
        totals_df = materialize(reports.plan_totals(plan, *dimensions))
        rounded_df = totals_df.withColumns(
            {
                name: round_to_two_decimals(name)
                for name in ("total_quantity", "objective")
            }
        )
        summary_df = rounded_df.filter("grain = 'all'").drop(
            "grain", "entity_id", "label"
        )
        write_json(
            summary_df.withColumn("method", F.lit(method)), f"{output}/summary_json"
        )
        write_json(
            rounded_df.filter("grain != 'all'").drop(
                "num_products", "num_distributors"
            ),
            f"{output}/totals_json",
        )
        return totals_df

    def write_shipments() -> None:
        columns = [
            "distributor_id",
            "product_id",
            "distributor",
            "product",
            "product_en",
            "quantity",
        ]
        write_json(
            reports.plan_detail(plan, *dimensions).select(*columns),
            f"{output}/shipments_json",
        )

    return run_concurrently(plan.sparkSession, [write_totals, write_shipments])[0]
