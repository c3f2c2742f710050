"""The planner's input: the five snapshots combined into one table.

The *grid* is sparse. It has a row for each pair present in any snapshot, and a row with a null distributor
for each product with factory stock or a target, so that products without pairs are costed too. These placeholder
rows are zero-filled and never eligible. Product-level metrics are denormalized onto every row.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.operators import extracts
from karvan.operators.calendar import JalaliMonth, get_month_for_date
from karvan.operators.deliveries import delivery_snapshot
from karvan.operators.inventory import distributor_snapshot, factory_snapshot
from karvan.operators.reshape import union_by_name, with_expressions
from karvan.operators.sales import sales_snapshot
from karvan.operators.targets import target_snapshot
from karvan.runtime import task_count
from karvan.schemas import PAIR_KEYS
from karvan.sources.inputs import Inputs

PRODUCT_FIGURES = [
    "factory_supply",
    "target_units",
    "total_inventory",
    "total_sales_mtd",
    "remaining_target",
]
MAX_LISTED_DISTRIBUTORS = 4096

_SUMMED = {
    "inventory": "bigint",
    "sales_ma_3": "decimal(18,4)",
    "sales_ma_6": "decimal(18,4)",
    "sales_mtd": "bigint",
    "delivery_ma_6": "decimal(18,4)",
    "factory_supply": "bigint",
    "target_units": "bigint",
}


@dataclass(frozen=True)
class Snapshots:
    """The five snapshots for one date, and its Jalali month if the calendar was read."""

    month: JalaliMonth | None
    factory_stock: DataFrame
    distributor_stock: DataFrame
    sales: DataFrame
    targets: DataFrame
    deliveries: DataFrame

    @classmethod
    def from_inputs(cls, inputs: Inputs, day: date) -> "Snapshots":
        """Derive the snapshots from the fact tables and ``stg_deliveries`` without materializing them."""
        calendar = inputs["dim_date"]
        inventory = inputs["inventory_fact"]
        month = get_month_for_date(calendar, day)
        dimensions = inputs["dim_product"], inputs["dim_distributor"]
        return cls(
            month,
            factory_snapshot(extracts.factory_stock(inventory), day),
            distributor_snapshot(extracts.distributor_stock(inventory), day),
            sales_snapshot(
                extracts.extract_valid_sales(inputs["sales_fact"]), calendar, day, month
            ),
            target_snapshot(
                extracts.extract_yearly_targets(inputs["target_fact"], day), day, month
            ),
            delivery_snapshot(inputs["stg_deliveries"], *dimensions, day, month),
        )


def repartition_by_product(rows: DataFrame, min_partitions: int = 1) -> DataFrame:
    """Repartition by product across all tasks. Spark skips the shuffle if the partitioning already matches."""
    return rows.repartition(
        max(task_count(rows.sparkSession), min_partitions), "product_id"
    )


def build_planning_grid(snapshots: Snapshots) -> DataFrame:
    """Build the grid in one shuffle. Values missing from a snapshot default to 0 or false."""
    metrics = union_by_name(
        snapshots.distributor_stock.selectExpr(*PAIR_KEYS, "on_hand_qty as inventory"),
        snapshots.sales.select(*PAIR_KEYS, "sales_ma_3", "sales_ma_6", "sales_mtd"),
        snapshots.deliveries.selectExpr(
            *PAIR_KEYS, "delivered_qty_ma_6 as delivery_ma_6", "has_delivery_last_6m"
        ),
        snapshots.factory_stock.selectExpr(
            "product_id", "on_hand_qty as factory_supply"
        ),
        snapshots.targets.selectExpr("product_id", "target_quantity as target_units"),
    )
    aggregated = (
        repartition_by_product(metrics)
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("distributor_id is not null as observed"),
            F.expr("bool_or(has_delivery_last_6m) is true as has_delivery_last_6m"),
            *(
                F.expr(f"cast(zeroifnull(sum({name})) as {dtype}) as {name}")
                for name, dtype in _SUMMED.items()
            ),
        )
    )
    totals = with_expressions(
        aggregated,
        factory_supply="sum(factory_supply) over (partition by product_id)",
        target_units="sum(target_units) over (partition by product_id)",
        total_inventory="sum(inventory) over (partition by product_id)",
        total_sales_mtd="sum(sales_mtd) over (partition by product_id)",
    )
    return with_expressions(
        totals, remaining_target="greatest(target_units - total_sales_mtd, 0)"
    )


def get_pair_rows(grid: DataFrame) -> DataFrame:
    """Return the product-distributor rows, excluding product-only placeholders."""
    return grid.filter("distributor_id is not null")


def get_planned_distributors(grid: DataFrame) -> DataFrame:
    """Return the distinct distributors present in any snapshot."""
    return get_pair_rows(grid).select("distributor_id").distinct()


def count_unobserved_pairs(grid: DataFrame) -> int:
    """Count the rows that ``fill_grid`` would add."""
    total_pairs = F.count_distinct("product_id") * F.count_distinct("distributor_id")
    return grid.agg(total_pairs - F.count("distributor_id")).first()[0]


def product_position(grid: DataFrame) -> DataFrame:
    """Return each planned product's metrics and its number of eligible distributors."""
    products = grid.groupBy("product_id", *PRODUCT_FIGURES)
    return products.agg(
        F.count_if("has_delivery_last_6m").alias("eligible_distributors")
    )


def build_unobserved_pairs(
    grid: DataFrame,
    distributors: DataFrame,
    product_cols: Sequence[str] = PRODUCT_FIGURES,
) -> DataFrame:
    """Build a row for each missing combination of a product in ``grid`` and one of ``distributors``.

    The new rows take the product's values in ``product_cols``, and zeros in all other non-key columns.
    """
    products = grid.groupBy("product_id", *product_cols)
    if all_ids_sql := _distributor_array_sql(distributors):
        missing_ids = products.agg(
            F.expr(
                f"array_except({all_ids_sql}, collect_set(distributor_id)) as absent"
            )
        )
        missing_pairs = missing_ids.withColumn("distributor_id", F.explode("absent"))
    else:
        # Too many distributors for an array literal: hash them into small buckets and shuffle-join with each product.
        num_buckets = math.ceil(
            distributors.count() / math.isqrt(MAX_LISTED_DISTRIBUTORS)
        )
        bucketed = with_expressions(
            distributors, bucket=f"int(pmod(xxhash64(distributor_id), {num_buckets}))"
        )
        replicated = with_expressions(
            products.count(), bucket=f"explode(sequence(0, {num_buckets - 1}))"
        )
        missing_pairs = replicated.join(bucketed, "bucket").join(
            grid, PAIR_KEYS, "left_anti"
        )
    zero_exprs = (
        f"{zero} as {name}"
        for name, zero in _zero_fill_expressions(grid, product_cols).items()
    )
    return missing_pairs.selectExpr(*PAIR_KEYS, *product_cols, *zero_exprs)


def fill_grid(
    grid: DataFrame, product_cols: Sequence[str] = PRODUCT_FIGURES
) -> DataFrame:
    """Densify the grid to cover every planned product and distributor, for reports that list all pairs.

    ``grid`` is read several times, so materialize it first. The new rows are generated after the last shuffle.
    """
    return grid.unionByName(
        build_unobserved_pairs(grid, get_planned_distributors(grid), product_cols)
    )


def with_pair_values(grid: DataFrame, values: DataFrame) -> DataFrame:
    """Join ``values``, which has one row per pair, to a materialized grid, filling missing values with 0.

    Unobserved pairs in ``values`` are added as new rows. Unplanned products and distributors are ignored.
    """
    distributors = get_planned_distributors(grid)
    if all_ids_sql := _distributor_array_sql(distributors):
        values = values.filter(f"array_contains({all_ids_sql}, distributor_id)")
    else:
        values = values.join(distributors, "distributor_id", "left_semi")
    joined = grid.join(values, PAIR_KEYS, "full")
    product_exprs = {
        name: f"max({name}) over (partition by product_id)" for name in PRODUCT_FIGURES
    }
    pair_exprs = {
        name: f"coalesce({name}, {zero})"
        for name, zero in _zero_fill_expressions(joined, PRODUCT_FIGURES).items()
    }
    return with_expressions(
        repartition_by_product(joined), **product_exprs, **pair_exprs
    ).filter("factory_supply is not null")


def _distributor_array_sql(distributors: DataFrame) -> str | None:
    """Return a SQL array literal of distributor ids, or None if there are too many to send to every task."""
    ids = sorted(
        row.distributor_id for row in distributors.take(MAX_LISTED_DISTRIBUTORS + 1)
    )
    return (
        f"cast(array({', '.join(map(str, ids))}) as array<bigint>)"
        if len(ids) <= MAX_LISTED_DISTRIBUTORS
        else None
    )


def _zero_fill_expressions(
    rows: DataFrame, product_cols: Sequence[str]
) -> dict[str, str]:
    """Map each pair-level column to a SQL expression for its default value, 0 or false."""
    return {
        name: f"cast(0 as {dtype})"
        for name, dtype in rows.dtypes
        if name not in (*PAIR_KEYS, *product_cols)
    }
