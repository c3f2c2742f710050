"""Proportional allocation: a heuristic that distributes all supply, even when it exceeds demand."""

from pyspark.sql import DataFrame

from karvan.operators.reshape import with_expressions
from karvan.plans.added_rules import ADDED_RULES, bounded_status_sql, with_bounds
from karvan.plans.rules import PRODUCT_WINDOW, plan_status_sql


def allocate_proportional(model: DataFrame) -> DataFrame:
    """Add ``quantity`` and ``status`` by splitting supply among eligible pairs in proportion to net requirements.

    A pair's net requirement is its weighted share of the target coverage, minus its inventory. Weights are proportional
    to demand, or equal if there is none. If no pair has a net requirement, the supply is split by those weights.

    Hard added rules are enforced. Commitments are allocated first and the rest is split. Any excess over a cap is
    redistributed to other pairs with a positive share, or stays at the factory if all are full. Soft rules are ignored.
    """
    weighted = with_expressions(
        model, part=f"coalesce({_share_sql('double(demand)')}, {_share_sql('1d')}, 0)"
    )
    requirement_sql = (
        "greatest(target_coverage_ratio * remaining_target * part - inventory, 0)"
    )
    # Zero out requirements that are only floating-point noise, which could otherwise be allocated the entire supply.
    requirements = with_expressions(
        weighted,
        need=f"if({requirement_sql} > abs(inventory) * 1e-13, {requirement_sql}, 0)",
    )
    shares = with_expressions(
        requirements, share=f"coalesce({_share_sql('need')}, part)"
    )
    if ADDED_RULES in model.columns:
        allocated = _water_fill(with_bounds(shares))
        return allocated.selectExpr(
            *model.columns, "quantity", bounded_status_sql("Feasible")
        )
    return shares.selectExpr(
        *model.columns,
        "greatest(factory_supply, 0) * share as quantity",
        plan_status_sql("Feasible"),
    )


def _water_fill(shares: DataFrame) -> DataFrame:
    """Allocate each pair its floor plus its share times a common fill level, capped at its ceiling.

    As the level rises, pairs saturate in order of capacity / share. Each row computes the level that would exhaust the
    supply if only the preceding pairs were saturated. No candidate exceeds the true level, and the maximum equals it.
    """
    capacities = with_expressions(shares, room="if(share > 0, ceiling - floor, 0)")
    window = "partition by product_id, scenario order by try_divide(room, share) {0}, distributor_id {0}"
    saturated_sql = f"zeroifnull(sum(room) over ({window.format('asc')} rows between unbounded preceding and 1 preceding))"
    remaining_shares_sql = (
        f"sum(share) over ({window.format('desc')} rows unbounded preceding)"
    )
    supply_sql = "greatest(least(factory_supply - committed, spare), 0)"
    levels = with_expressions(
        capacities,
        level=f"try_divide({supply_sql} - {saturated_sql}, {remaining_shares_sql})",
    )
    level_sql = f"zeroifnull(max(level) over {PRODUCT_WINDOW})"
    return with_expressions(
        levels, quantity=f"least(floor + share * {level_sql}, ceiling)"
    )


def _share_sql(amount_sql: str) -> str:
    """Return SQL for a pair's share of an amount across its product's eligible pairs; null if the total is zero."""
    eligible_amount_sql = f"if(eligible, {amount_sql}, 0)"
    return f"try_divide({eligible_amount_sql}, sum({eligible_amount_sql}) over {PRODUCT_WINDOW})"
