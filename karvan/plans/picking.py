"""Convert a plan into lot-level transfer orders from factories to distributors, first expired, first out (FEFO).

A *position* is the stock of one lot at one factory, and a *claim* is one distributor's share of a product. Running
totals map each product's positions (in picking order) and claims to consecutive intervals. Each overlap between a
position and a claim becomes an order. A product therefore has fewer orders than positions and claims combined, and
no cross join of lots and distributors is needed.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.operators.deliveries import resolve_dimension_id
from karvan.operators.joins import salted_join
from karvan.operators.reshape import with_expressions
from karvan.operators.running import running_totals
from karvan.schemas import LOT_KEYS, PAIR_KEYS

# Interval bounds are decimals, so that a position's orders sum exactly to its picked quantity.
_QUANTITY_TYPE = "decimal(30,8)"


def lot_expiries(deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Return the earliest ``expiry_date`` for each lot across its staged deliveries."""
    valid_deliveries = deliveries.filter(
        "batch_number != '' and expiry_date is not null"
    )
    min_expiry = F.min("expiry_date").alias("expiry_date")
    lots = valid_deliveries.groupBy(
        "product_name", F.col("batch_number").alias("product_batch_no")
    ).agg(min_expiry)
    return (
        resolve_dimension_id(lots, "product", products, salted_join)
        .groupBy("product_id", "product_batch_no")
        .agg(min_expiry)
    )


def stock_positions(stock: DataFrame, expiries: DataFrame, day: date) -> DataFrame:
    """Return the positions with a positive ``stock_qty`` on ``day``. ``usable_qty`` is 0 if the lot expired earlier."""
    totals = (
        stock.filter(F.col("as_of_datetime") == day)
        .groupBy(*LOT_KEYS)
        .agg(F.sum("on_hand_qty").alias("stock_qty"))
    )
    positions = totals.filter("stock_qty > 0").join(
        expiries, ["product_id", "product_batch_no"], "left"
    )
    return positions.withColumn(
        "usable_qty",
        F.when(F.col("expiry_date") < day, 0).otherwise(F.col("stock_qty")),
    )


def shipment_claims(plan: DataFrame, positions: DataFrame) -> DataFrame:
    """Return ``planned_qty`` and the claim interval (``start``, ``end``) for each pair a single-scenario plan supplies.

    If usable stock is insufficient, a product's pairs are reduced pro rata, with the shortfall in ``uncovered_qty``.
    """
    usable = positions.groupBy("product_id").agg(
        F.sum("usable_qty").alias("usable_qty")
    )
    pairs = (
        plan.filter("quantity > 0")
        .selectExpr(*PAIR_KEYS, "quantity as planned_qty")
        .join(usable, "product_id", "left")
    )
    window = "partition by product_id order by distributor_id"
    totals = with_expressions(
        pairs,
        through=f"sum(planned_qty) over ({window})",
        total=f"sum(planned_qty) over ({window} rows between unbounded preceding and unbounded following)",
    )
    capped = with_expressions(totals, shipped="least(total, zeroifnull(usable_qty))")
    intervals = with_expressions(
        capped, end=f"cast(through / total * shipped as {_QUANTITY_TYPE})"
    )
    shortfall_sql = f"double(cast(planned_qty * (1 - shipped / total) as {_QUANTITY_TYPE})) as uncovered_qty"
    return intervals.selectExpr(
        *PAIR_KEYS,
        "planned_qty",
        shortfall_sql,
        f"lag(end, 1, 0) over ({window}) as start",
        "end",
    )


def pick_lots(positions: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute ``picked_qty`` and its breakdown into ``orders`` for each row of the materialized ``positions``.

    Positions are depleted sequentially, ordered by expiry date, factory and lot, nulls last.
    """
    pick_order = [
        F.asc_nulls_last(name)
        for name in ("expiry_date", "factory_id", "product_batch_no")
    ]
    cumulative_stock = running_totals(positions, "product_id", pick_order, "usable_qty")
    # A product has at most one claim per distributor. Replicate all of its claims to each ``run`` of its positions.
    claims_by_product = claims.groupBy("product_id").agg(
        F.expr("collect_list(struct(* except (product_id))) as claims")
    )
    claims_by_run = (
        cumulative_stock.select("product_id", "run")
        .distinct()
        .join(claims_by_product, "product_id")
    )

    overlap_sql = (
        "least(claim.end, before + usable_qty) - greatest(claim.start, before)"
    )
    order_struct_sql = f"struct(claim.distributor_id, least(double({overlap_sql}), claim.planned_qty) as quantity)"
    return cumulative_stock.join(
        claims_by_run, ["product_id", "run"], "left"
    ).selectExpr(
        *("product_id", "factory_id", "product_batch_no", "expiry_date", "stock_qty"),
        "double(least(greatest(array_max(claims.end) - before, 0), usable_qty)) as picked_qty",
        f"transform(filter(claims, claim -> {overlap_sql} > 0), claim -> {order_struct_sql}) as orders",
    )


def transfer_orders(picks: DataFrame) -> DataFrame:
    """Explode ``orders`` into one row per position and receiving distributor."""
    orders = picks.selectExpr("*", "inline(orders)")
    return orders.select(
        "factory_id",
        "distributor_id",
        "product_id",
        "product_batch_no",
        "expiry_date",
        "quantity",
    )
