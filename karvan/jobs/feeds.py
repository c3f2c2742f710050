"""Definitions of the five feeds: their extracts, staging tables and snapshot transformations."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from karvan.operators import delivery_sheets, extracts
from karvan.operators.calendar import get_month_for_date
from karvan.operators.deliveries import delivery_snapshot
from karvan.operators.extracts import LoadWindow
from karvan.operators.inventory import distributor_snapshot, factory_snapshot
from karvan.operators.sales import sales_snapshot
from karvan.operators.targets import target_snapshot
from karvan.runtime import run_concurrently, materialize
from karvan.schemas import PAIR_KEYS
from karvan.sources.archives import extract_archive_members
from karvan.sources.inputs import LOOSE_WORKBOOKS, Inputs

# The two load steps that copy rows: extracting from the source to the landing zone, and loading into staging.
EXTRACT, STAGE = "extract", "stage"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """Load configuration for one source. Adding a source only requires a new ``Feed``.

    Attributes:
        measure: the snapshot's main quantity column, summed in reports.
        query: describes what ``extract`` selects. It is part of the landing fingerprint, so change them together.
        extract: returns the rows to stage, given the inputs, the load window and the snapshot date.
        snapshot: returns the rows to publish, given the staged batch, the inputs and the snapshot date.
        keeps_history: whether staging retains earlier batches. If not, every load is a full load.
        lands: whether the extract is written to the landing zone with a manifest before it is staged.
        quantity: the extract's main quantity column, reported by the integrity checks on each copy.
        slice_keys: the columns, date first, that define the staging slices to reconcile with the source and replace.
        layout: sets the physical layout of the rows before a step writes them, e.g. by sorting or coalescing
            partitions. The integrity checks bypass it, so a layout that drops or modifies a row fails the step.
    """

    batch_type: str
    source_table: str
    staging_table: str
    snapshot_table: str
    snapshot_schema: str
    snapshot_keys: tuple[str, ...]
    measure: str
    query: str
    extract: Callable[[Inputs, LoadWindow, date], DataFrame]
    snapshot: Callable[[DataFrame, Inputs, date], DataFrame]
    keeps_history: bool = False
    lands: bool = True
    quantity: str | None = None
    slice_keys: tuple[str, ...] = ("as_of_datetime",)
    layout: Callable[[str, DataFrame], DataFrame] = lambda _step, df: df


def _build_sales_snapshot(staged: DataFrame, inputs: Inputs, day: date) -> DataFrame:
    calendar = inputs["dim_date"]
    return sales_snapshot(staged, calendar, day, get_month_for_date(calendar, day))


def _read_workbooks(inputs: Inputs, _window: LoadWindow, _day: date) -> DataFrame:
    workbooks = inputs.get(LOOSE_WORKBOOKS)
    files = delivery_sheets.find_delivery_files(
        extract_archive_members(inputs["delivery_archives"])
        if workbooks is None
        else workbooks
    )
    parsed_df = materialize(delivery_sheets.read_deliveries(files))

    def log_skipped_files() -> None:
        skipped_df = (
            delivery_sheets.build_load_report(parsed_df)
            .filter("outcome != 'loaded'")
            .groupBy("outcome")
            .count()
        )
        if counts := dict(skipped_df.collect()):
            log.warning("Skipped delivery files: %s", counts)

    run_concurrently(
        parsed_df.sparkSession,
        [log_skipped_files, lambda: delivery_sheets.validate_delivery_load(parsed_df)],
    )
    return delivery_sheets.deliveries(parsed_df)


def _build_delivery_snapshot(staged: DataFrame, inputs: Inputs, day: date) -> DataFrame:
    month = get_month_for_date(inputs["dim_date"], day)
    return delivery_snapshot(
        staged, inputs["dim_product"], inputs["dim_distributor"], day, month
    )


FACTORY_INVENTORY = Feed(
    batch_type="FACTORY_INVENTORY",
    source_table="inventory_fact",
    staging_table="stg_factory_inventory",
    snapshot_table="snp_factory_inventory",
    snapshot_schema="snapshot_date date, product_id bigint, on_hand_qty bigint",
    snapshot_keys=("snapshot_date", "product_id"),
    measure="on_hand_qty",
    query="non-zero factory stock",
    extract=lambda inputs, window, _: extracts.factory_stock(
        inputs["inventory_fact"], window
    ),
    snapshot=lambda staged, _, day: factory_snapshot(staged, day),
    keeps_history=True,
    quantity="on_hand_qty",
    slice_keys=("as_of_datetime", "factory_id"),
)
DISTRIBUTOR_INVENTORY = Feed(
    batch_type="DISTRIBUTOR_INVENTORY",
    source_table="inventory_fact",
    staging_table="stg_distributor_inventory",
    snapshot_table="snp_distributor_inventory",
    snapshot_schema="snapshot_date date, product_id bigint, distributor_id bigint, on_hand_qty bigint",
    snapshot_keys=("snapshot_date", *PAIR_KEYS),
    measure="on_hand_qty",
    query="non-zero distributor stock, on hand or in transit",
    extract=lambda inputs, window, _: extracts.distributor_stock(
        inputs["inventory_fact"], window
    ),
    snapshot=lambda staged, _, day: distributor_snapshot(staged, day),
    keeps_history=True,
    quantity="on_hand_qty",
    slice_keys=("as_of_datetime", "distributor_id"),
)
SALES = Feed(
    batch_type="SALES_SNAPSHOT",
    source_table="sales_fact",
    staging_table="stg_sales",
    snapshot_table="snp_sales",
    snapshot_schema="""snapshot_month date, product_id bigint, distributor_id bigint, jalali_year int,
        jalali_month int, sales_mtd bigint, sales_ma_3 decimal(18,4), sales_ma_6 decimal(18,4)""",
    snapshot_keys=("snapshot_month", *PAIR_KEYS),
    measure="sales_mtd",
    query="daily sales of the rolling window",
    extract=lambda inputs, _, day: extracts.extract_daily_sales(
        inputs["sales_fact"], day
    ),
    snapshot=_build_sales_snapshot,
    quantity="sales_qty",
)
TARGETS = Feed(
    batch_type="TARGET",
    source_table="target_fact",
    staging_table="stg_target",
    snapshot_table="snp_target",
    snapshot_schema="""snapshot_date date, product_id bigint, target_year int, target_month int,
        target_quantity bigint""",
    snapshot_keys=("snapshot_date", "product_id"),
    measure="target_quantity",
    query="monthly targets of the Jalali year",
    extract=lambda inputs, _, day: extracts.extract_yearly_targets(
        inputs["target_fact"], day
    ),
    snapshot=lambda staged, inputs, day: target_snapshot(
        staged, day, get_month_for_date(inputs["dim_date"], day)
    ),
    quantity="target_quantity",
)
DELIVERIES = Feed(
    batch_type="DISTRIBUTOR_DELIVERIES",
    source_table="delivery_archives",
    staging_table="stg_deliveries",
    snapshot_table="snp_deliveries",
    snapshot_schema="""snapshot_date date, product_id bigint, distributor_id bigint,
        delivered_qty_ma_6 decimal(18,4), has_delivery_last_6m boolean""",
    snapshot_keys=("snapshot_date", *PAIR_KEYS),
    measure="delivered_qty_ma_6",
    query="delivery tables of all workbooks",
    extract=_read_workbooks,
    snapshot=_build_delivery_snapshot,
    lands=False,
)
FEEDS = (FACTORY_INVENTORY, DISTRIBUTOR_INVENTORY, SALES, TARGETS, DELIVERIES)

# Raw inventory feeds load directly into staging, without filtering on quantity or status.
RAW_FACTORY_INVENTORY = replace(
    FACTORY_INVENTORY,
    query="all factory stock",
    extract=lambda inputs, window, _: extracts.factory_stock(
        inputs["inventory_fact"], window, raw=True
    ),
    lands=False,
)
RAW_DISTRIBUTOR_INVENTORY = replace(
    DISTRIBUTOR_INVENTORY,
    query="all distributor stock",
    extract=lambda inputs, window, _: extracts.distributor_stock(
        inputs["inventory_fact"], window, raw=True
    ),
    lands=False,
)
