"""Aggregate staged deliveries, which have manually entered names, into metrics per product and distributor.

Each id has one title, so grouping by the two names already gives one row per pair. Rows are therefore
aggregated before the dimension joins. Row-level output uses a salted join to handle skew from top-selling products.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from karvan.functions.jalali import shift_yyyymm, valid_yyyymm
from karvan.functions.numbers import decimal_mean
from karvan.functions.text import exact_name
from karvan.operators.calendar import JalaliMonth
from karvan.operators.joins import MAX_HOT_KEYS, salted_join
from karvan.schemas import PAIR_KEYS

# The receipt status of a received delivery (spelt with the Persian yeh).
RECEIVED_STATUS = "رسید شده"
LOOK_BACK_MONTHS = 6
MEASURES = ["delivered_qty_ma_6", "has_delivery_last_6m"]


def filter_received(staged: DataFrame, status: str = RECEIVED_STATUS) -> DataFrame:
    """Return received deliveries with a non-null month and a non-zero quantity."""
    valid_df = staged.filter("delivery_month is not null and delivered_quantity != 0")
    return valid_df.filter(F.rtrim("receipt_status") == status)


def resolve_dimension_id(
    df: DataFrame, entity: str, dimension: DataFrame, join_fn: Callable | None = None
) -> DataFrame:
    """Replace the product or distributor name with its id, returning one row per id with a matching title."""
    name_col = f"{entity}_name"
    id_lookup = dimension.select(f"{entity}_id", exact_name("title").alias(name_col))
    trimmed = df.withColumn(name_col, F.rtrim(name_col))
    return (
        join_fn(trimmed, id_lookup, name_col)
        if join_fn
        else trimmed.join(id_lookup, name_col)
    ).drop(name_col)


def resolve_dimension_ids(
    df: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Replace product and distributor names with ids, dropping unmatched rows."""
    return resolve_dimension_id(
        resolve_dimension_id(df, "distributor", distributors), "product", products
    )


def resolve_delivery_keys(
    staged: DataFrame, products: DataFrame, distributors: DataFrame
) -> DataFrame:
    """Return individual received deliveries with their product and distributor ids."""
    value_cols = ["delivery_month", "delivered_quantity"]
    received = filter_received(staged).select(
        "product_name", "distributor_name", *value_cols
    )
    # There are few distributors with many deliveries each, so broadcast the dimension after checking its size.
    can_broadcast = distributors.limit(MAX_HOT_KEYS + 1).count() <= MAX_HOT_KEYS
    join_args = (
        (F.broadcast(distributors), None)
        if can_broadcast
        else (distributors, salted_join)
    )
    resolved = resolve_dimension_id(
        resolve_dimension_id(received, "distributor", *join_args),
        "product",
        products,
        salted_join,
    )
    return resolved.select(*PAIR_KEYS, *value_cols)


def delivery_snapshot(
    staged: DataFrame,
    products: DataFrame,
    distributors: DataFrame,
    snapshot_date: date,
    month: JalaliMonth,
) -> DataFrame:
    """Compute each pair's mean delivery quantity and has-delivery flag for the six months through ``month``."""
    by_name = _group_by_trimmed_names(filter_received(staged)).agg(
        *_recent_measures(month)
    )
    pairs = resolve_dimension_ids(by_name, products, distributors)
    return pairs.select(
        F.lit(snapshot_date).alias("snapshot_date"), *PAIR_KEYS, *MEASURES
    )


def delivery_snapshot_by_month(
    staged: DataFrame,
    products: DataFrame,
    distributors: DataFrame,
    months: Sequence[JalaliMonth],
) -> DataFrame:
    """Build a snapshot for each of ``months``, dated on its first day, in a single scan of staging."""
    snapshots = [
        F.struct(
            F.lit(month.yyyymm).alias("snapshot_yyyymm"),
            F.lit(month.start).alias("snapshot_date"),
            *_recent_measures(month),
        )
        for month in months
    ]
    by_name = _group_by_trimmed_names(filter_received(staged)).agg(
        F.array(*snapshots).alias("months")
    )
    exploded = resolve_dimension_ids(by_name, products, distributors).select(
        *PAIR_KEYS, F.inline_outer("months")
    )
    return exploded.select("snapshot_yyyymm", "snapshot_date", *PAIR_KEYS, *MEASURES)


def requested_shipments(
    staged: DataFrame, products: DataFrame, distributors: DataFrame, month: JalaliMonth
) -> DataFrame:
    """Return the planners' allocation: the total ``quantity`` per pair in ``month``, regardless of receipt status."""
    grouped = _group_by_trimmed_names(
        staged.filter(F.col("delivery_month") == month.yyyymm)
    )
    totals = grouped.agg(
        F.zeroifnull(F.sum("delivered_quantity")).cast("double").alias("quantity")
    )
    return resolve_dimension_ids(totals, products, distributors).select(
        *PAIR_KEYS, "quantity"
    )


def delivery_size_quantiles(
    staged: DataFrame,
    products: DataFrame,
    distributors: DataFrame,
    month: JalaliMonth,
    accuracy: int = 2000,
) -> DataFrame:
    """Approximate the p10, p50 and p90 of recent delivery sizes per product using mergeable sketches."""
    percentiles = F.percentile_approx(
        "delivered_quantity", [0.1, 0.5, 0.9], accuracy
    ).alias("sizes")
    recent = resolve_dimension_id(
        filter_received(staged).filter(_is_recent(month)), "distributor", distributors
    )
    by_name = _group_by_trimmed_names(recent, ["product_name"]).agg(
        F.count("*").alias("deliveries"), percentiles
    )
    return resolve_dimension_id(by_name, "product", products).selectExpr(
        "product_id",
        "deliveries",
        "sizes[0] as p10",
        "sizes[1] as p50",
        "sizes[2] as p90",
    )


def delivery_month_limits(staged: DataFrame) -> DataFrame:
    """Return each entered month with its look-back window start and the last month it keeps a pair eligible."""
    by_month = staged.filter("delivery_month is not null").groupBy("delivery_month")
    months = by_month.agg(F.count("*").alias("row_count"))
    return months.withColumn("yyyymm", valid_yyyymm(F.col("delivery_month"))).select(
        "delivery_month",
        "yyyymm",
        shift_yyyymm(F.col("yyyymm"), 1 - LOOK_BACK_MONTHS).alias("window_start"),
        shift_yyyymm(F.col("yyyymm"), LOOK_BACK_MONTHS - 1).alias("eligible_through"),
        "row_count",
    )


def _group_by_trimmed_names(
    df: DataFrame, name_cols: Sequence[str] = ("product_name", "distributor_name")
) -> GroupedData:
    return df.groupBy(*(F.rtrim(name).alias(name) for name in name_cols))


def _is_recent(month: JalaliMonth) -> Column:
    return F.expr(
        f"delivery_month between {month.shifted(1 - LOOK_BACK_MONTHS)} and {month.yyyymm}"
    )


def _recent_measures(month: JalaliMonth) -> list[Column]:
    quantity = F.when(_is_recent(month), F.col("delivered_quantity"))
    count = F.count(quantity)
    mean = F.zeroifnull(decimal_mean(F.sum(quantity), count))
    return [mean.alias("delivered_qty_ma_6"), (count > 0).alias("has_delivery_last_6m")]
