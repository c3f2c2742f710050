"""Stock snapshots. Stock rows are levels, not movements, so they must not be summed across dates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from karvan.operators.reshape import union_by_name
from karvan.schemas import PAIR_KEYS


def _total_stock(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("on_hand_qty").alias("on_hand_qty"))


def _snapshot(
    staged: DataFrame, keys: list[str], snapshot_date: date, as_of: date | None
) -> DataFrame:
    daily_stock = staged.filter(
        F.col("as_of_datetime") == (as_of or snapshot_date)
    ).dropna(subset=keys)
    return _total_stock(daily_stock, *keys).select(
        F.lit(snapshot_date).alias("snapshot_date"), "*"
    )


def factory_snapshot(
    staged: DataFrame, snapshot_date: date, as_of: date | None = None
) -> DataFrame:
    """Sum stock per product across factories and lots on ``as_of``, which defaults to the snapshot date."""
    return _snapshot(staged, ["product_id"], snapshot_date, as_of)


def distributor_snapshot(
    staged: DataFrame, snapshot_date: date, as_of: date | None = None
) -> DataFrame:
    """Sum stock per pair across centers and lots on ``as_of``, which defaults to the snapshot date."""
    return _snapshot(staged, PAIR_KEYS, snapshot_date, as_of)


def daily_factory_stock(staged: DataFrame) -> DataFrame:
    """Sum stock by day, factory and product, the grain of the per-factory snapshot history."""
    dated = staged.filter("as_of_datetime is not null").withColumnRenamed(
        "as_of_datetime", "snapshot_date"
    )
    return _total_stock(dated, "snapshot_date", "factory_id", "product_id")


def get_primary_factories(staged: DataFrame, day: date) -> DataFrame:
    """Return the factory with the most stock of each product on ``day``, breaking ties by lowest ``factory_id``."""
    totals = _total_stock(
        staged.filter(F.col("as_of_datetime") == day), "product_id", "factory_id"
    )
    return totals.groupBy("product_id").agg(
        F.expr("min_by(factory_id, struct(-on_hand_qty, factory_id)) as factory_id")
    )


def get_published_stock(
    snapshot: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Return stock per product from one published snapshot, the latest by default, without forward-filling."""
    day = snapshot_date or snapshot.agg(F.max("snapshot_date")).scalar()
    return _total_stock(
        snapshot.filter(F.col("snapshot_date") == day), "snapshot_date", "product_id"
    )


def latest_pair_stock(stock: DataFrame, through: date = date.max) -> DataFrame:
    """Return each pair's stock on its latest date up to ``through``, and on every later date with data.

    Partial results are mergeable: applying this to their union gives the result for their combined input.
    """
    daily_stock = _total_stock(stock, *PAIR_KEYS, "as_of_datetime")
    date_bucket = F.greatest("as_of_datetime", F.lit(through))
    recency = F.row_number().over(
        Window.partitionBy(*PAIR_KEYS, date_bucket).orderBy(F.desc("as_of_datetime"))
    )
    return (
        daily_stock.withColumn("recency", recency).filter("recency = 1").drop("recency")
    )


def days_of_supply(
    factory_stock: DataFrame,
    distributor_stock: DataFrame,
    sales: DataFrame,
    day: date,
    window_days: int = 28,
) -> DataFrame:
    """Compute days of supply per product on ``day`` from average daily sales over the trailing ``window_days``."""
    on_day = F.col("as_of_datetime") == day
    in_window = F.col("as_of_datetime").between(day - timedelta(window_days - 1), day)
    measures = ["factory_stock", "distributor_stock", "recent_sales"]
    totals = (
        union_by_name(
            factory_stock.filter(on_day).selectExpr(
                "product_id", "on_hand_qty as factory_stock"
            ),
            distributor_stock.filter(on_day).selectExpr(
                "product_id", "on_hand_qty as distributor_stock"
            ),
            sales.filter(in_window).selectExpr(
                "product_id", "sales_qty as recent_sales"
            ),
        )
        .groupBy("product_id")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in measures))
    )
    daily_rate = F.when(F.col("recent_sales") > 0, F.col("recent_sales") / window_days)
    return totals.withColumns(
        {
            f"{location}_days": F.col(f"{location}_stock") / daily_rate
            for location in ("factory", "distributor")
        }
    )
