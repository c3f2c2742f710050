"""Minimum-cost allocation with any number of rules per pair.

A pair's cost is convex and piecewise linear, with a breakpoint at each limit. A *segment* spans two consecutive
breakpoints and has a constant marginal cost, its ``price``. Segments are exploded into rows and sorted by price within
each product, and a running sum gives the supply consumed before each one. They are never shuffled out of their
product's partition. Committed units ship regardless of cost, so a pair's segments start above them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.operators.reshape import with_expressions
from karvan.plans.added_rules import (
    LOWER_LIMIT,
    SOFT_ADDED_RULES,
    UNIT_COST,
    UPPER_LIMIT,
    bounded_status_sql,
    with_bounds,
)

# Sum prices as decimals so that 0.1 + 0.2 ties with 0.3.
_PRICE_TYPE = "decimal(34,12)"
# A pair's standard soft rules in the added-rule format: (kind, limit, weight).
_STANDARD_TERMS = (
    (UNIT_COST, "0d", "weight_shipment"),
    (LOWER_LIMIT, "demand_gap", "weight_demand"),
    (LOWER_LIMIT, "delivery_low", "weight_smoothing"),
    (UPPER_LIMIT, "delivery_high", "weight_smoothing"),
)
_TERM_TEMPLATE = "named_struct('name', '', 'kind', '{}', 'limit', {}, 'weight', {})"
# SQL for all of a pair's soft rules, standard and added.
SOFT_TERMS = f"concat(array({', '.join(_TERM_TEMPLATE.format(*rule) for rule in _STANDARD_TERMS)}), {SOFT_ADDED_RULES})"
# Price ties favor units that meet demand, then those low in the smoothing band, as in plans without added rules.
_RANK_ORDER = "price, past_demand, band_side, is_endless"
_UNBOUNDED_FRAME = "order by distributor_id, start rows between unbounded preceding and unbounded following"


def allocate_by_segments(model: DataFrame) -> DataFrame:
    """Add the ``quantity`` and ``status`` of the minimum-cost plan to a model from ``with_added_rules``.

    Ties between plans favor the lowest total quantity. Segments of equal rank are filled in proportion to capacity.
    """
    pair_window = (
        f"(partition by product_id, scenario, distributor_id {_UNBOUNDED_FRAME})"
    )
    allocated = with_expressions(
        _fill_segments(model),
        quantity=f"least(floor + sum(taken) over {pair_window}, ceiling)",
    )
    return allocated.filter("pair is not null").selectExpr(
        "pair.*", "quantity", bounded_status_sql("Optimal")
    )


def shipment_gains(model: DataFrame) -> DataFrame:
    """Break down each product's optimal total into ``units`` by ``gain``, the cost saved per unit.

    If the total is reduced, the minimum-cost plan drops the lowest-gain units first. Committed units have infinite
    gain, and every product has a row for them.
    """
    on_target_sql = "if(rank_takes > 0, least(greatest(target_left - cheaper, 0), rank_takes) / rank_takes, 0)"
    gains_sql = """inline(array(
        struct(double(target_saving - price) as gain, taken * on_target as units),
        struct(double(-price) as gain, taken * (1 - on_target) as units),
        struct(double('inf') as gain, committed as units)))"""
    gains = with_expressions(_fill_segments(model), on_target=on_target_sql).selectExpr(
        "product_id", "scenario", gains_sql
    )
    units_sql = "if(gain = double('inf'), max(units), double(sum(cast(units as decimal(38,12))))) as units"
    return (
        gains.filter("units > 0 or gain = double('inf')")
        .groupBy("product_id", "scenario", "gain")
        .agg(F.expr(units_sql))
    )


def _fill_segments(model: DataFrame) -> DataFrame:
    """Allocate supply to segments in rank order.

    ``taken`` is the segment's allocation, ``rank_takes`` its rank's total, and ``cheaper`` the units in earlier ranks.
    """
    # A pair's last segment may be unbounded. Its nominal capacity of 1 only serves to weight the pairs equally.
    segments = with_expressions(
        _build_segments(model), room="if(is_endless, 1, length)"
    )
    preceding_frame = f"order by {_RANK_ORDER}, distributor_id, start rows between unbounded preceding and 1 preceding"
    preceding_units_sql = f"zeroifnull(sum(length) over (partition by product_id, scenario {preceding_frame}))"
    cumulative = with_expressions(segments, before=preceding_units_sql)

    rank_window = (
        f"(partition by product_id, scenario, {_RANK_ORDER} {_UNBOUNDED_FRAME})"
    )
    ranked = with_expressions(
        cumulative,
        cheaper=f"min(before) over {rank_window}",
        rank_room=f"sum(room) over {rank_window}",
    )
    remaining_sql = "greatest(worthwhile_total - cheaper, 0)"
    rank_allocation_sql = (
        f"if(is_endless, {remaining_sql}, least({remaining_sql}, rank_room))"
    )
    return with_expressions(
        ranked,
        rank_takes=rank_allocation_sql,
        taken=f"if(room > 0, {rank_allocation_sql} / rank_room * room, 0)",
    )


def _build_segments(model: DataFrame) -> DataFrame:
    """Return the segment starting at each breakpoint. The last has zero length and holds the model row in ``pair``."""
    pairs = with_expressions(
        with_bounds(model),
        pair=f"struct({', '.join(f'`{name}`' for name in model.columns)})",
        terms=SOFT_TERMS,
    )
    breakpoints_sql = "transform(array_append(terms.limit, ceiling), bend -> least(greatest(bend, floor), ceiling))"
    segment_starts = with_expressions(
        pairs, bends=f"array_sort(array_distinct({breakpoints_sql}))"
    ).selectExpr("*", "posexplode(bends) as (place, start)")

    sign_sql = f"if(term.kind = '{LOWER_LIMIT}', -tinyint(start < term.limit), tinyint(start >= term.limit))"
    price_sql = f"cast(price + cast({sign_sql} * term.weight as {_PRICE_TYPE}) as {_PRICE_TYPE})"
    priced = with_expressions(
        segment_starts,
        price=f"aggregate(terms, cast(0 as {_PRICE_TYPE}), (price, term) -> {price_sql})",
    )
    allocation_limit_sql = f"""case
        when price < 0 then spare
        when price < cast(weight_target_units as {_PRICE_TYPE}) then least(spare, target_gap - committed)
        else 0
    end as worthwhile_total"""
    return priced.selectExpr(
        *(
            "product_id",
            "scenario",
            "distributor_id",
            "is_feasible",
            "floor",
            "ceiling",
            "start",
            "price",
        ),
        allocation_limit_sql,
        "committed",
        "target_gap - committed as target_left",
        f"cast(weight_target_units as {_PRICE_TYPE}) as target_saving",
        "zeroifnull(get(bends, place + 1) - start) as length",
        "get(bends, place + 1) <=> double('inf') as is_endless",
        "start >= demand_gap as past_demand",
        "int(start >= delivery_low) + int(start >= delivery_high) as band_side",
        "if(place = size(bends) - 1, pair, null) as pair",
    )
