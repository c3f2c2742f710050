"""Tables maintained by streaming upserts: the sales snapshot, distributor stock and batch load status."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from karvan.errors import ConfigurationError
from karvan.operators import extracts
from karvan.operators.calendar import get_month_for_date
from karvan.operators.inventory import latest_pair_stock
from karvan.operators.ledger import get_batch_states
from karvan.operators.sales import sales_by_period, sales_snapshot
from karvan.schemas import PAIR_KEYS
from karvan.sources.warehouse import Warehouse
from karvan.streaming.sinks import UpsertTable, start_stream

_ROLLING_SALES_TABLE = "cur_sales_by_period"
_STOCK_TABLE = "cur_distributor_stock"


def get_sales_table(warehouse: Warehouse, snapshot_date: date) -> UpsertTable:
    """Return the sink table of ``stream_sales`` for a snapshot date."""
    return UpsertTable.latest_per_key(
        warehouse.table(f"cur_sales_{snapshot_date:%Y%m%d}"), PAIR_KEYS
    )


def stream_sales(
    sales: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    snapshot_date: date,
    every: str | None = None,
) -> StreamingQuery:
    """Update the sales snapshot for one date as invoice lines arrive, with no limit on late data.

    The streaming state holds a few monthly totals per pair, and each micro-batch writes only the pairs it updates.
    """
    month = get_month_for_date(calendar, snapshot_date)
    updates_df = sales_snapshot(
        extracts.extract_valid_sales(sales), calendar, snapshot_date, month
    )
    table = get_sales_table(warehouse, snapshot_date)
    stream_name = f"sales_{snapshot_date:%Y%m%d}"
    table.prepare(updates_df, warehouse, stream_name)
    return start_stream(updates_df, warehouse, stream_name, table.upsert, every)


def read_rolling_sales_snapshot(
    warehouse: Warehouse, calendar: DataFrame, snapshot_date: date
) -> DataFrame:
    """Build the sales snapshot from the ``stream_rolling_sales`` aggregates, for their cutoff date or later."""
    _validate_cutoff_date(warehouse, _ROLLING_SALES_TABLE, snapshot_date)
    period_totals_df = warehouse.table(_ROLLING_SALES_TABLE).read()
    return sales_snapshot(
        period_totals_df,
        calendar,
        snapshot_date,
        get_month_for_date(calendar, snapshot_date),
    )


def stream_rolling_sales(
    sales: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    through: date,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the sales snapshot aggregates for ``through`` and all later dates under a single checkpoint.

    Use this for daily runs: unlike ``stream_sales``, it does not reprocess invoice lines for each new date.
    Restarting with a later cutoff lets the table roll up more days and drop old months, so an earlier one is rejected.
    """
    _validate_cutoff_date(warehouse, _ROLLING_SALES_TABLE, through)
    valid_df = extracts.extract_valid_sales(sales)
    rollup = partial(sales_by_period, calendar=calendar, through=through)
    table = UpsertTable(warehouse.table(_ROLLING_SALES_TABLE), rollup)
    table.prepare(valid_df, warehouse, "rolling_sales", through=str(through))

    def write_batch(batch_df: DataFrame, increment: int) -> None:
        table.upsert(rollup(batch_df), increment)

    return start_stream(valid_df, warehouse, "rolling_sales", write_batch, every)


def get_distributor_stock_table(warehouse: Warehouse) -> UpsertTable:
    """Return the sink table of ``stream_distributor_stock`` as of the cutoff date of its latest run."""
    return _get_stock_table_as_of(
        warehouse, _get_last_cutoff_date(warehouse, _STOCK_TABLE) or date.max
    )


def stream_distributor_stock(
    inventory: DataFrame,
    warehouse: Warehouse,
    through: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest stock for each pair, up to the optional cutoff date ``through``.

    Each micro-batch is reduced to its latest date per pair and merged into the table, which is the only state.
    Rows dated after ``through`` are stored but filtered out on read, so restarting with a later cutoff exposes them.
    Older dates are not retained, so an earlier cutoff is rejected.
    """
    through = through or date.max
    _validate_cutoff_date(warehouse, _STOCK_TABLE, through)
    stock_df = extracts.distributor_stock(inventory).select(
        *PAIR_KEYS, "as_of_datetime", "on_hand_qty"
    )
    dated_df = stock_df.filter("as_of_datetime is not null")
    table = _get_stock_table_as_of(warehouse, through)
    table.prepare(dated_df, warehouse, "distributor_stock", through=str(through))

    def write_batch(batch_df: DataFrame, increment: int) -> None:
        table.upsert(latest_pair_stock(batch_df, through), increment)

    return start_stream(dated_df, warehouse, "distributor_stock", write_batch, every)


def _get_stock_table_as_of(warehouse: Warehouse, cutoff_date: date) -> UpsertTable:
    combine = partial(latest_pair_stock, through=cutoff_date)
    return UpsertTable(
        warehouse.table(_STOCK_TABLE), combine, f"as_of_datetime <= date'{cutoff_date}'"
    )


def _get_last_cutoff_date(warehouse: Warehouse, table: str) -> date | None:
    stored_cutoff = warehouse.table(table).version().notes.get("through")
    return stored_cutoff and date.fromisoformat(stored_cutoff)


def _validate_cutoff_date(warehouse: Warehouse, table: str, cutoff_date: date) -> None:
    if cutoff_date < (_get_last_cutoff_date(warehouse, table) or date.min):
        raise ConfigurationError(
            f"{table} has moved past {cutoff_date}; only a new warehouse can go back"
        )


def get_ledger_table(warehouse: Warehouse) -> UpsertTable:
    """Return the sink table of ``stream_ledger``."""
    return UpsertTable.latest_per_key(warehouse.table("cur_ledger"), ["batch_id"])


def stream_ledger(
    events_df: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each batch's status. A finish event that arrives before its start is buffered in streaming state."""
    updates_df = get_batch_states(events_df)
    table = get_ledger_table(warehouse)
    table.prepare(updates_df, warehouse, "ledger")
    return start_stream(updates_df, warehouse, "ledger", table.upsert, every)
