"""Closed-form minimum-cost allocation.

A pair's cost is convex and piecewise linear in its shipment, and the target and supply rules depend only on
the product's total. It is therefore optimal to ship the cheapest units first (Federgruen and Groenevelt,
Operations Research 34(6), 1986).

An additional unit either meets demand or doesn't, and lies below, within or above the smoothing band. This gives
only six marginal costs, called *tiers*. Summing each tier's capacity over a product's pairs gives six
totals to fill in cost order, with no solver and no sorting of units. Added rules can give each pair
different marginal costs, so models with added rules are delegated to ``segments``.
"""

from pyspark.sql import DataFrame

from karvan.operators.reshape import with_expressions
from karvan.plans.added_rules import ADDED_RULES
from karvan.plans.rules import PRODUCT_WINDOW, plan_status_sql
from karvan.plans.segments import allocate_by_segments

# Each tier's per-pair capacity and marginal cost excluding shipment, in order of increasing shipment quantity.
# The last tier is unbounded, so its capacity of 1 only serves to weight the pairs equally.
_TIERS = (
    ("least(wanted, band_low)", "- weight_demand - weight_smoothing"),
    ("least(wanted, band_high) - least(wanted, band_low)", "- weight_demand"),
    ("wanted - least(wanted, band_high)", "- weight_demand + weight_smoothing"),
    ("band_low - least(wanted, band_low)", "- weight_smoothing"),
    ("greatest(wanted, band_high) - greatest(wanted, band_low)", ""),
    ("1d", "+ weight_smoothing"),
)
_TIER_INDICES = range(len(_TIERS))
_UNBOUNDED_TIER = _TIER_INDICES[-1]


def allocate_exact(model: DataFrame) -> DataFrame:
    """Add the ``quantity`` and ``status`` of the minimum-cost plan.

    Among minimum-cost plans, the result ships the least. A partially filled tier is split among its pairs in
    proportion to their capacity, so the allocation is independent of distributor ids.
    """
    if ADDED_RULES in model.columns:
        return allocate_by_segments(model)
    breakpoints = with_expressions(
        model,
        wanted="greatest(demand_gap, 0)",
        band_low="greatest(least(delivery_low, delivery_high), 0)",
        band_high="greatest(delivery_low, delivery_high, 0)",
        price_scale="1e12 / greatest(weight_shipment, weight_demand, weight_smoothing, weight_target_units, 1e-200)",
    )
    tiers = breakpoints.selectExpr(
        "*",
        f"{_quantized_cost_sql('weight_target_units')} as target_saving",
        *(
            f"if(eligible, {capacity}, 0) as room_{tier}"
            for tier, (capacity, _) in enumerate(_TIERS)
        ),
        *(
            f"{_quantized_cost_sql(f'weight_shipment {cost}')} as cost_{tier}"
            for tier, (_, cost) in enumerate(_TIERS)
        ),
    )
    totals = tiers.selectExpr(
        "*",
        *(
            f"sum(room_{tier}) over {PRODUCT_WINDOW} as total_{tier}"
            for tier in _TIER_INDICES
        ),
    )
    allocated = totals.selectExpr(
        "*", *(f"{_tier_quantity_sql(tier)} as taken_{tier}" for tier in _TIER_INDICES)
    )
    quantity_sql = " + ".join(
        f"if(room_{tier} > 0, taken_{tier} / total_{tier} * room_{tier}, 0)"
        for tier in _TIER_INDICES
    )
    return allocated.selectExpr(
        *model.columns, f"{quantity_sql} as quantity", plan_status_sql("Optimal")
    )


def _quantized_cost_sql(cost_sql: str) -> str:
    """Return SQL that rounds a cost to units of 1e-12 times the largest weight, so that 0.3 - 0.1 - 0.2 equals 0."""
    return f"rint(({cost_sql}) * price_scale)"


def _tier_quantity_sql(tier: int) -> str:
    """Return SQL for a product's quantity in one tier: the optimal total at that cost, minus all cheaper tiers."""
    optimal_total_sql = f"""case
        when cost_{tier} < 0 then supply_limit
        when cost_{tier} < target_saving then least(supply_limit, target_gap)
        else 0
    end"""
    cheaper_capacity_sql = " + ".join(
        f"if(cost_{other} {'<=' if other < tier else '<'} cost_{tier}, total_{other}, 0)"
        for other in _TIER_INDICES
        if other not in (tier, _UNBOUNDED_TIER)
    )
    remaining_sql = f"greatest({optimal_total_sql} - ({cheaper_capacity_sql}), 0)"
    return (
        remaining_sql
        if tier == _UNBOUNDED_TIER
        else f"least({remaining_sql}, total_{tier})"
    )
