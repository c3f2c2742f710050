"""Load supply feeds, audit them and plan shipments."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError, KarvanError
from karvan.jobs import comparisons, dimensions, planning
from karvan.jobs.feeds import FEEDS
from karvan.jobs.loads import (
    Load,
    clear_superseded_batches,
    handle_missing_feeds,
    refresh_feeds,
)
from karvan.jobs.publishing import purge_batches
from karvan.operators.extracts import LoadMode
from karvan.operators.ledger import FAILED, INTERRUPTED_MESSAGE
from karvan.operators.manifests import parse_manifests
from karvan.operators.names import resolve_products
from karvan.plans.added_rules import parse_rules, with_added_rules
from karvan.plans.annealing import SCHEDULES, allocate_annealed
from karvan.plans.cartons import allocate_cartons
from karvan.plans.grid import Snapshots, build_planning_grid
from karvan.plans.methods import METHODS
from karvan.plans.picking import lot_expiries
from karvan.plans.rules import planning_model
from karvan.plans.scoring import check_plan
from karvan.plans.settings import PRESETS, resolve_settings
from karvan.plans.shared_caps import parse_caps
from karvan.queries import (
    audit,
    deliveries,
    loads,
    maintenance,
    sales,
    streams,
    what_if,
    workbooks,
)
from karvan.queries import planning as planning_queries
from karvan.runtime import build_session, create_report_df
from karvan.sources.files import Location
from karvan.sources.inputs import (
    DELIVERY_KINDS,
    TABLE_KINDS,
    Inputs,
    ParquetFolder,
    Source,
    open_inputs,
)
from karvan.sources.warehouse import Warehouse
from karvan.streaming import current, staging
from karvan.streaming.inbox import read_inbox

_FEEDS_BY_BATCH_TYPE = {feed.batch_type.lower(): feed for feed in FEEDS}
_STREAM_TABLES = {
    "sales": "sales_fact",
    "rolling_sales": "sales_fact",
    "distributor_stock": "inventory_fact",
    "ledger": "batch_events",
    "factory_staging": "inventory_fact",
    "delivery_staging": "delivery_archives",
}
_MAX_DISPLAY_ROWS = 50


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """The functions of ``karvan.queries`` by name."""
    return {
        name: function
        for module in (
            loads,
            maintenance,
            audit,
            workbooks,
            deliveries,
            sales,
            planning_queries,
            what_if,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if function.__annotations__["return"] is DataFrame
    }


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 0 on success, and 1 if the job, or a part of it, failed."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("karvan").setLevel(logging.INFO)
    try:
        return int(
            bool(
                options.command(
                    SparkSession.getActiveSession() or build_session(), options
                )
            )
        )
    except (KarvanError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1


def _inputs(spark: SparkSession, options: argparse.Namespace) -> Inputs:
    files = [
        Source(kind, place)
        for kind in DELIVERY_KINDS
        if (place := vars(options).get(kind))
    ]
    return open_inputs(spark, Source(options.data_kind, options.data), *files)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run all five feeds for one date."""
    inputs = _inputs(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    outcomes = refresh_feeds(
        inputs,
        warehouse,
        options.date,
        triggered_by="command line",
        mode=LoadMode.DAILY,
    )
    for outcome in outcomes:
        summary = (
            outcome.error
            or f"{outcome.staged_rows} staged, {outcome.changes.total_count} published"
        )
        print(
            f"{outcome.batch_type} batch {outcome.batch_id}: {outcome.status} ({summary})"
        )
    if options.allow_empty:
        return bool(handle_missing_feeds(warehouse, options.date, outcomes))
    return any(outcome.error for outcome in outcomes)


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one feed, whole or one step of it."""
    if options.step in ("stage-from-landing", "publish") and options.batch_id is None:
        raise ConfigurationError(f"The step {options.step} needs --batch-id")
    inputs = _inputs(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    feed = _FEEDS_BY_BATCH_TYPE[options.feed]
    load = Load(
        feed,
        inputs,
        warehouse,
        options.date,
        options.mode,
        options.batch_id,
        "command line",
    )
    steps = {
        "all": load.run,
        "land": partial(load.land, options.force),
        "stage-from-landing": load.stage_from_landing,
        "stage-from-source": load.stage_from_source,
        "publish": load.publish,
    }
    steps[options.step]()
    print(f"{feed.batch_type} batch {load.batch_id}: {options.step} done")


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the Parquet files that arrive in a folder, continuing where the last run stopped."""
    warehouse = Warehouse(spark, options.warehouse)
    day = options.date
    every = options.every
    rows = read_inbox(spark, options.inbox, _STREAM_TABLES[options.name])
    match options.name:
        case "sales" | "rolling_sales" if not (day and options.data):
            raise ConfigurationError(
                "The sales stream needs --date, and --data for the calendar"
            )
        case "sales":
            query = current.stream_sales(
                rows, _inputs(spark, options)["dim_date"], warehouse, day, every
            )
        case "rolling_sales":
            query = current.stream_rolling_sales(
                rows, _inputs(spark, options)["dim_date"], warehouse, day, every
            )
        case "distributor_stock":
            query = current.stream_distributor_stock(rows, warehouse, day, every)
        case "ledger":
            query = current.stream_ledger(rows, warehouse, every)
        case "factory_staging":
            query = staging.stream_factory_staging(rows, warehouse, every)
        case _:
            query = staging.stream_delivery_staging(rows, warehouse, every)
    query.awaitTermination()


def _plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Plan shipments and export them as Parquet, CSV and JSON."""
    settings = resolve_settings(options.preset, dict(options.set))
    method = METHODS[options.method]
    if method is allocate_annealed:
        try:
            schedule = replace(SCHEDULES[options.schedule], **dict(options.tune))
        except TypeError as error:
            raise ConfigurationError(f"Invalid --tune: {error}") from error
        method = partial(allocate_annealed, schedule=schedule, seed=options.seed)
    rules = (
        parse_rules(Location(spark, options.rules).read_text()) if options.rules else []
    )
    caps = parse_caps(Location(spark, options.caps).read_text()) if options.caps else []
    inputs = _inputs(spark, options)
    day = options.date
    warehouse = Warehouse(spark, options.warehouse) if options.warehouse else None
    snapshots = (
        planning.read_published_snapshots(warehouse, day)
        if warehouse
        else Snapshots.from_inputs(inputs, day)
    )
    grid = build_planning_grid(snapshots)
    if caps:
        grid = planning.with_factories(grid, inputs, day, warehouse)
    if options.cartons:
        if caps or options.method != "exact":
            raise ConfigurationError(
                "Whole cartons are planned by the exact method only, and without shared caps"
            )
        grid = planning.with_carton_sizes(grid, inputs, warehouse)
        method = partial(allocate_cartons, carton_size="carton_size")
    model = with_added_rules(planning_model(grid, settings), rules)
    if caps:
        model = planning.allocate_capacity(model, caps, options.output)
    plan = planning.store_plan(method(model), options.output)
    planning.export_plan_csv(plan, inputs, options.output, options.with_inputs)
    totals = planning.export_plan_json(plan, inputs, options.output, options.method)
    _show(totals.filter("grain = 'all'").drop("grain", "entity_id", "label"))


def _pick(spark: SparkSession, options: argparse.Namespace) -> None:
    """Turn a stored plan into transfer orders from the staged factory lots, first to expire first."""
    stock, sheets = planning.read_staged_lots(
        Warehouse(spark, options.warehouse), options.date
    )
    expiries = lot_expiries(sheets, _inputs(spark, options)["dim_product"])
    plan = spark.read.parquet(f"{options.output}/plan")
    picks = planning.create_transfer_orders(
        plan, stock, expiries, options.date, options.output
    )
    _show(
        picks.selectExpr(
            "count_if(picked_qty > 0) as picked_lots", "sum(picked_qty) as picked_qty"
        )
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare policy presets and methods on a day's published snapshots."""
    choices = (
        options.presets,
        dict(options.set),
        options.methods,
        options.schedule,
        options.seed,
    )
    _show(
        comparisons.compare_published(
            Warehouse(spark, options.warehouse), options.date, options.output, *choices
        )
    )


def _explain(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the constraints on one product, or one pair, of a stored plan."""
    typed = create_report_df(
        spark, [{"identifier": options.product}], "identifier string"
    )
    product_id = (
        resolve_products(typed, _inputs(spark, options)["dim_product"])
        .first()
        .product_id
    )
    if product_id is None:
        raise ConfigurationError(
            f"No product has the id or English name {options.product!r}"
        )
    plan = spark.read.parquet(f"{options.output}/plan").filter(
        F.col("product_id") == product_id
    )
    wanted = F.col("distributor_id").isNull() | F.col("distributor_id").eqNullSafe(
        options.distributor
    )
    _show(
        check_plan(plan)
        .filter(wanted)
        .orderBy("scenario", "distributor_id", "rule_name")
    )


def _ledger(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the newest batches and their landings, after marking some as failed if asked."""
    warehouse = Warehouse(spark, options.warehouse)
    for batch_id in options.fail:
        warehouse.ledger.finish(batch_id, FAILED, INTERRUPTED_MESSAGE)
    landings = parse_manifests(warehouse.landing.manifests()).selectExpr(
        "batch_id",
        "batch_type",
        "row_count as landed_rows",
        "reusable as landing_reusable",
    )
    batches = (
        warehouse.ledger.states()
        .drop("query_hash")
        .join(landings, ["batch_id", "batch_type"], "left")
    )
    _show(batches.orderBy(F.desc("batch_id")))


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Preview taking batches out of a feed's staging table and snapshot, or do so."""
    warehouse = Warehouse(spark, options.warehouse)
    feed = _FEEDS_BY_BATCH_TYPE[options.feed]
    tables = [warehouse.table(feed.staging_table)]
    if (snapshot := warehouse.table(feed.snapshot_table)).exists():
        tables.append(snapshot)
    batches = create_report_df(
        spark,
        [{"batch_id": batch_id} for batch_id in options.batch_ids],
        "batch_id bigint",
    )
    _show(purge_batches(tables, batches, dry_run=not options.apply).filter("purged"))


def _prune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Preview taking the batches that later loads have wholly replaced out of a stock feed's staging, or do so."""
    warehouse = Warehouse(spark, options.warehouse)
    feed = _FEEDS_BY_BATCH_TYPE[options.feed]
    _show(
        clear_superseded_batches(feed, warehouse, dry_run=not options.apply)
        .filter("purged")
        .orderBy("batch_id")
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> None:
    """Take over staging tables, snapshots, the ledger or manifests that earlier loads left elsewhere."""
    if (warehouse := Warehouse(spark, options.warehouse)).ledger.began_empty():
        raise ConfigurationError(
            "This warehouse began with loads of its own, whose ids would clash with adopted ones"
        )
    warehouse.adopt(ParquetFolder(spark, options.data), *options.tables)


def _copy(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Copy dimension tables into the warehouse, or only list them."""
    inputs = _inputs(spark, options)
    tables = dimensions.list_tables(inputs, *options.patterns)
    if options.list:
        for name, rows in tables.items():
            print(f"{name}: {rows} rows")
        return False
    warehouse = Warehouse(spark, options.warehouse)
    copies = dimensions.copy_tables(
        inputs, warehouse, tables, options.content, options.if_exists
    )
    for copy in copies:
        print(
            f"{copy.table_name}: {copy.outcome} ({copy.target_rows} of {copy.source_rows} rows)"
        )
    return any(copy.outcome == "failed" for copy in copies)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query, and show or save its result."""
    query = get_named_queries()[options.name]
    arguments = dict(options.set)
    try:
        inspect.signature(query).bind(spark, options.data, **arguments)
    except TypeError as error:
        raise ConfigurationError(f"{options.name}: {error}") from error
    result = query(spark, options.data, **arguments)
    if options.save:
        result.write.parquet(options.save)
    else:
        _show(result)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _assignment(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    return name, yaml.safe_load(value)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="karvan", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "data": {
            "help": "the folder of input tables, or their database in the catalog"
        },
        "warehouse": {"help": "the folder of staging tables, snapshots and the ledger"},
        "output": {"help": "the plan's folder"},
        "date": {
            "help": "the snapshot date, as YYYY-MM-DD",
            "type": date.fromisoformat,
        },
    }
    assignments = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def command(
        function: Callable, *required: str, optional: Sequence[str] = ()
    ) -> Callable:
        about = function.__doc__
        subparser = commands.add_parser(
            function.__name__.lstrip("_"), help=about, description=about
        )
        subparser.set_defaults(command=function)
        for name in (*required, *optional):
            subparser.add_argument(
                f"--{name}", required=name in required, **shared[name]
            )
        if "data" in (*required, *optional) and function not in (_adopt, _query):
            subparser.add_argument(
                "--data-kind", choices=TABLE_KINDS, default="parquet_folder"
            )
        if function in (_refresh, _load):
            deliveries = subparser.add_mutually_exclusive_group()
            deliveries.add_argument(
                "--zip-folder",
                help="read deliveries from the ZIP files under this folder",
            )
            deliveries.add_argument(
                "--workbook-folder",
                help="read deliveries from the workbooks under this folder",
            )
        return subparser.add_argument

    add = command(_refresh, "data", "warehouse", "date")
    add(
        "--allow-empty",
        action="store_true",
        help="publish an empty snapshot for a feed that has nothing to load",
    )

    add = command(_load, "data", "warehouse", "date")
    add("feed", choices=_FEEDS_BY_BATCH_TYPE)
    add(
        "--step",
        choices=["all", "land", "stage-from-landing", "stage-from-source", "publish"],
        default="all",
    )
    add(
        "--mode",
        type=LoadMode,
        choices=list(LoadMode),
        help="for the stock feeds; incremental by default",
    )
    add(
        "--batch-id",
        type=int,
        help="pick this batch up again instead of opening a new one",
    )
    add(
        "--force",
        action="store_true",
        help="land anew even if a verified landing exists",
    )

    add = command(_stream, "warehouse", optional=("data", "date"))
    add("name", choices=_STREAM_TABLES)
    add("--inbox", required=True, help="the folder in which the files arrive")
    add(
        "--every",
        help="keep running and look this often, such as '5 minutes'; by default, stop when caught up",
    )

    add = command(_plan, "data", "date", "output")
    add(
        "--warehouse",
        help="plan from its published snapshots instead of straight from the facts",
    )
    add("--preset", choices=PRESETS, default="default")
    add(
        "--set",
        help="override a setting, such as coverage_ratio=2 or rules_off=[shipment]",
        **assignments,
    )
    add(
        "--rules",
        metavar="FILE",
        help="a YAML or JSON file of further hard and soft limits and unit costs",
    )
    add(
        "--caps",
        metavar="FILE",
        help="a YAML or JSON file of limits that several products share",
    )
    add(
        "--cartons",
        action="store_true",
        help="ship whole cartons, of the sizes that the delivery sheets tell",
    )
    add("--method", choices=METHODS, default="exact")
    add("--schedule", choices=SCHEDULES, default="default", help="the annealing preset")
    add(
        "--tune",
        help="override a part of the annealing schedule, such as max_iter=500",
        **assignments,
    )
    add("--seed", type=int, default=0)
    add("--with-inputs", action="store_true", help="add each pair's inputs to the CSV")

    command(_pick, "data", "warehouse", "date", "output")

    add = command(_compare, "warehouse", "date", "output")
    add("--presets", choices=PRESETS, nargs="+", default=list(PRESETS))
    add("--set", help="override a setting in every preset", **assignments)
    add("--methods", choices=METHODS, nargs="+", default=list(METHODS))
    add("--schedule", choices=SCHEDULES, default="default", help="the annealing preset")
    add("--seed", type=int, default=0)

    add = command(_explain, "data", "output")
    add("product", help="an id or an English name")
    add(
        "--distributor",
        type=int,
        help="also show the constraints of this distributor's shipment",
    )

    add = command(_ledger, "warehouse")
    add("--fail", type=int, nargs="+", default=[], metavar="BATCH_ID")

    add = command(_purge, "warehouse")
    add("feed", choices=_FEEDS_BY_BATCH_TYPE)
    add("batch_ids", type=int, nargs="+")
    add("--apply", action="store_true", help="purge instead of previewing")

    add = command(_prune, "warehouse")
    add(
        "feed",
        choices=[
            name for name, feed in _FEEDS_BY_BATCH_TYPE.items() if feed.keeps_history
        ],
    )
    add("--apply", action="store_true", help="purge instead of previewing")

    add = command(_adopt, "data", "warehouse")
    add(
        "tables",
        nargs="+",
        help="such as stg_factory_inventory, batch_events or extract_manifests",
    )

    add = command(_copy, "data", "warehouse")
    add("patterns", nargs="+", help="table names or glob patterns")
    add(
        "--content",
        choices=[content.value for content in dimensions.Content],
        default="both",
    )
    add(
        "--if-exists",
        choices=[policy.value for policy in dimensions.IfExists],
        default="skip",
    )
    add(
        "--list", action="store_true", help="only list the tables with their row counts"
    )

    add = command(_query, "data")
    add("name", choices=get_named_queries(), metavar="NAME", help="one of: %(choices)s")
    add("--set", help="an argument of the query, such as day=2025-06-01", **assignments)
    add(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet instead of showing its first rows",
    )
    return parser
