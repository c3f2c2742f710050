"""Minimum-cost allocation in whole cartons. Rounding a continuous plan is suboptimal and could violate a hard rule.

A pair's cost is still convex in the number of cartons. Each limit adds a breakpoint on both sides of the carton that
contains it, so a pair has only a few *segments* of constant marginal cost, regardless of its carton count. As in
``segments``, these are exploded into rows and filled in cost order, using running sums within the product's partition.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.operators.reshape import with_expressions
from karvan.plans.added_rules import (
    LOWER_LIMIT,
    bounded_status_sql,
    with_bounds,
    with_rule_list,
)
from karvan.plans.rules import PRODUCT_WINDOW
from karvan.plans.segments import SOFT_TERMS

# Sum each carton's marginal cost as a decimal, so that floating-point error doesn't break ties.
_PRICE_TYPE = "decimal(34,8)"
# Tolerance within which a hard limit is treated as a whole number of cartons.
_EPSILON = "1e-11d"


def infer_carton_sizes(deliveries: DataFrame, products: DataFrame) -> DataFrame:
    """Infer each product's ``carton_size`` from the delivery sheets, where possible.

    Factories record every quantity rounded up and down to whole cartons. The carton size is the most frequent
    difference between the two, with ties resolved to the smallest.
    """
    size_sql = "try_subtract(delivered_quantity_round_up, delivered_quantity_round_down) as size"
    observed_sizes = deliveries.selectExpr(
        "rtrim(product_name) as name", size_sql
    ).filter("name != '' and size > 0")
    mode_size = F.expr("min_by(size, struct(-count, size)) as carton_size")
    sizes = (
        observed_sizes.groupBy("name", "size").count().groupBy("name").agg(mode_size)
    )
    return (
        products.selectExpr("product_id", "rtrim(title) as name")
        .join(sizes, "name")
        .drop("name")
    )


def allocate_cartons(model: DataFrame, carton_size: str = "1") -> DataFrame:
    """Add the ``cartons``, ``quantity`` and ``status`` of the minimum-cost plan, with or without added rules.

    ``carton_size`` is a SQL expression for units per carton. Each product uses the maximum over its pairs, or 1 if
    none is positive. Among minimum-cost plans, the result ships the least, and equal-cost segments are filled pro rata
    to within a carton. A product whose rounded-up commitments exceed its limits is 'Infeasible'.
    """
    # Break ties by hash, so that remainder cartons aren't biased by distributor id order.
    order_sql = "order by price, xxhash64(product_id, distributor_id), distributor_id, start rows unbounded preceding"
    running_total_sql = (
        f"sum(length) over (partition by product_id, scenario {order_sql})"
    )
    segments = with_expressions(
        _build_carton_segments(model, carton_size), through=running_total_sql
    )
    by_price = "(partition by product_id, scenario, price)"
    ranked = with_expressions(
        segments,
        cheaper=f"min(through - length) over {by_price}",
        room=f"sum(length) over {by_price}",
    )

    # Round down the cumulative shares instead of each segment's share, to preserve the total carton count.
    tier_qty_sql = "cast(least(greatest(worthwhile_total - owed - cheaper, 0), room) as decimal(18,0))"
    shares = [
        f"{tier_qty_sql} * ({end} - cheaper) div greatest(room, 1)"
        for end in ("through", "through - length")
    ]
    by_pair = "(partition by product_id, scenario, distributor_id)"
    pairs = with_expressions(
        ranked, cartons=f"fewest + sum({' - '.join(shares)}) over {by_pair}"
    ).filter("pair is not null")
    return pairs.selectExpr(
        "pair.*", "cartons", "cartons * size as quantity", bounded_status_sql("Optimal")
    )


def _with_carton_bounds(model: DataFrame, carton_size: str) -> DataFrame:
    """Add a ``pair`` struct and carton bounds per pair (``fewest``, ``most``) and product (``owed``, ``allowed``)."""
    pairs = with_expressions(
        with_bounds(with_rule_list(model)),
        pair=f"struct({', '.join(f'`{name}`' for name in model.columns)})",
        terms=SOFT_TERMS,
        size=f"coalesce(max(if(({carton_size}) > 0, double({carton_size}), null)) over {PRODUCT_WINDOW}, 1)",
    )
    # Cartons beyond all of a pair's limits and the product's target cannot reduce the cost.
    max_useful_sql = "ceil(greatest(array_max(terms.limit), target_gap, floor) / size)"
    pairs = with_expressions(
        pairs,
        fewest=f"ceil(floor / size - {_EPSILON})",
        most=f"floor(least(ceiling / size + {_EPSILON}, {max_useful_sql}))",
        allowed=f"floor((committed + spare) / size + {_EPSILON})",
    )
    committed = f"sum(fewest) over {PRODUCT_WINDOW}"
    bounds_valid = f"bool_and(fewest <= most) over {PRODUCT_WINDOW}"
    pairs = with_expressions(
        pairs,
        owed=committed,
        is_feasible=f"is_feasible and {bounds_valid} and {committed} <= allowed",
    )
    return with_expressions(
        pairs, **{name: f"if(is_feasible, {name}, 0)" for name in ("fewest", "most")}
    )


def _build_carton_segments(model: DataFrame, carton_size: str) -> DataFrame:
    """Explode each pair into one segment per breakpoint. The last has zero length and holds the ``pair`` struct."""
    boundaries_sql = "flatten(transform(terms.limit, bend -> array(floor(bend / size), ceil(bend / size))))"
    breakpoints_sql = f"transform(array_append({boundaries_sql}, most), bend -> least(greatest(bend, fewest), most))"
    pairs = with_expressions(
        _with_carton_bounds(model, carton_size),
        bends=f"array_sort(array_distinct({breakpoints_sql}))",
    )

    units_below_sql = "least(greatest(term.limit - start * size, 0), size)"
    term_cost_sql = (
        f"term.weight * (if(term.kind = '{LOWER_LIMIT}', 0, size) - {units_below_sql})"
    )
    accumulate_sql = (
        f"cast(price + cast({term_cost_sql} as {_PRICE_TYPE}) as {_PRICE_TYPE})"
    )
    segments = with_expressions(
        pairs.selectExpr("*", "posexplode(bends) as (place, start)"),
        price=f"aggregate(terms, cast(0 as {_PRICE_TYPE}), (price, term) -> {accumulate_sql})",
        on_target="floor(target_gap / size)",
    )
    optimal_total_sql = f"""least(allowed, case
        when price < 0 then allowed
        when price < cast(weight_target_units * (target_gap - on_target * size) as {_PRICE_TYPE}) then on_target + 1
        when price < cast(weight_target_units * size as {_PRICE_TYPE}) then on_target
        else 0
    end) as worthwhile_total"""
    return segments.selectExpr(
        *(
            "product_id",
            "scenario",
            "distributor_id",
            "is_feasible",
            "size",
            "fewest",
            "owed",
            "start",
            "price",
        ),
        optimal_total_sql,
        "zeroifnull(get(bends, place + 1) - start) as length",
        "if(place = size(bends) - 1, pair, null) as pair",
    )
