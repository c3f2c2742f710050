"""Hard capacity constraints shared by several products, such as factory dispatch or fleet capacity.

Products that share a limit form a *pool*. Each product's optimal units and their gains (cost saved per unit) are first
computed independently. A pool then accepts the highest-gain units, using a running sum over the totals per gain.
A product's accepted quantity becomes its ``total_cap``, so allocation itself still runs per product.

This greedy selection is optimal as long as pools are nested (Federgruen and Groenevelt, Operations Research
34(6), 1986). Limits that cut across products, such as a distributor's total receiving capacity, are not supported.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.functions.numbers import stable_sum
from karvan.operators.joins import salted_join
from karvan.operators.reshape import union_by_name, with_expressions
from karvan.operators.running import running_totals
from karvan.plans.added_rules import (
    ADDED_RULES,
    MAX_RULE_VALUE,
    TOTAL_CAP,
    with_rule_list,
)
from karvan.plans.grid import repartition_by_product
from karvan.plans.scoring import TOLERANCE
from karvan.plans.segments import shipment_gains
from karvan.plans.settings import RULES
from karvan.runtime import materialize

MAX_BROADCAST_POOLS = 100_000

_PRODUCT_KEYS = ["product_id", "scenario"]
# Running sums use fixed-point arithmetic so that cutoffs don't depend on row order.
_SCALE_FACTOR = 1e9


@dataclass(frozen=True)
class SharedCap:
    """A cap of ``limit`` units shared by products with the same ``per`` value (all products by default).

    ``per`` is a SQL expression over product-level columns. ``limit`` is a number, or a SQL aggregate over the pool's
    pairs, such as ``sum(delivery_ma_6)``. A product is exempt from the cap if either is null.
    """

    name: str
    limit: float | str
    per: str = "'all'"

    def __post_init__(self):
        if (
            not isinstance(self.name, str)
            or not self.name.strip()
            or self.name in RULES
        ):
            raise ConfigurationError(
                f"A shared cap needs a name of its own, not {self.name!r}"
            )
        if not isinstance(self.limit, str) and not (
            isinstance(self.limit, int | float) and self.limit >= 0
        ):
            raise ConfigurationError(
                f"The cap {self.name} can't have the limit {self.limit!r}"
            )


class RationingResult(NamedTuple):
    """A capped ``model`` for any allocation method, and each pool's ``usage`` in the minimum-cost plan.

    ``usage`` contains the ``capacity``, the units ``wanted`` after earlier caps are applied, the units ``shipped``
    under all caps, and ``cutoff_gain``: the highest gain among the pool's rejected units, or 0 if there are none.
    """

    model: DataFrame
    usage: DataFrame


def parse_caps(text: str) -> list[SharedCap]:
    """Parse YAML or JSON that maps each cap's name to its ``limit`` and ``per``, narrowest first."""
    try:
        return [
            SharedCap(name, **definition)
            for name, definition in yaml.safe_load(text).items()
        ]
    except (yaml.YAMLError, AttributeError, TypeError) as error:
        raise ConfigurationError(
            f"Shared caps must map names to a limit and what it is per: {error}"
        ) from error


def apply_shared_caps(model: DataFrame, caps: Sequence[SharedCap]) -> RationingResult:
    """Allocate ``caps`` across the products of a ``planning_model``, with or without added rules, per scenario.

    Order caps narrowest first: each pool must be nested in one pool of every later cap, or lie outside them all. Units
    with equal gain are prorated. Commitments take priority; if they exceed a pool's capacity, the pool ships nothing
    and its products with commitments are 'Infeasible'. A product's ``total_cap`` is named after the last cap that
    reduced it.
    """
    if not caps or len({cap.name for cap in caps}) < len(caps):
        raise ConfigurationError(
            "There must be a shared cap, and each must have another name"
        )
    try:
        pooled_model = materialize(_with_pools(with_rule_list(model), caps))
        pool_capacities = [
            _get_pool_capacities(pooled_model, cap, level)
            for level, cap in enumerate(caps)
        ]
    except AnalysisException as error:
        raise ConfigurationError(
            f"A shared cap can't be worked out: {error.getMessage()}"
        ) from error

    pooled_model = repartition_by_product(pooled_model)
    product_pools = pooled_model.groupBy(*_PRODUCT_KEYS).agg(
        F.first("pools").alias("pools"), F.expr("string(null) as held_by")
    )
    allocations = materialize(
        shipment_gains(pooled_model).join(product_pools, _PRODUCT_KEYS)
    )
    cutoffs = []
    for level, (pools, pool_count) in enumerate(pool_capacities):
        allocations = allocations.withColumn("pool", F.col("pools")[level])
        cutoffs.append(materialize(_compute_cutoffs(allocations, pools, pool_count)))
        allocations = materialize(
            _apply_cutoffs(_join_pools(allocations, cutoffs[-1], pool_count, "left"))
        )
    return RationingResult(
        _with_allowances(pooled_model.drop("pools"), allocations),
        _compute_pool_usage(union_by_name(*cutoffs), allocations),
    )


def _with_pools(model: DataFrame, caps: Sequence[SharedCap]) -> DataFrame:
    def build_pool_key(cap: SharedCap) -> Column:
        label = F.expr(
            f"max(string({cap.per})) over (partition by product_id, scenario)"
        )
        return F.struct("scenario", F.lit(cap.name).alias("cap"), label.alias("label"))

    return model.withColumn("pools", F.array(*map(build_pool_key, caps)))


def _get_pool_capacities(
    pooled_model: DataFrame, cap: SharedCap, level: int
) -> tuple[DataFrame, int]:
    """Validate a cap's pools and return those with a non-null ``capacity``, plus an upper bound on their count."""
    parent_pools_sql = f"slice(pools, {level + 2}, size(pools))"
    pool_members = pooled_model.withColumn("pool", F.col("pools")[level]).filter(
        "pool.label is not null"
    )
    pools = pool_members.groupBy("pool").agg(
        F.expr(f"double({cap.limit}) as capacity"),
        F.expr(f"bool_or(string({cap.per}) != pool.label) as splits_product"),
        F.expr(f"min({parent_pools_sql}) != max({parent_pools_sql}) as straddles"),
    )
    error_sql = f"""case
        when splits_product then 'holds only some pairs of a product'
        when straddles then 'does not lie within one pool of each later cap'
        when capacity not between 0 and {MAX_RULE_VALUE} then 'has the limit ' || capacity
    end"""
    pools = materialize(with_expressions(pools, fault=error_sql))
    pool_count, first_error = pools.selectExpr(
        "count(*)", "min(pool.label || ' ' || fault)"
    ).first()
    if first_error:
        raise ConfigurationError(f"Under the cap {cap.name}, the pool {first_error}")
    return pools.filter("capacity is not null").select("pool", "capacity"), pool_count


def _compute_cutoffs(
    allocations: DataFrame, pools: DataFrame, pool_count: int
) -> DataFrame:
    """Compute each pool's ``cutoff``: the highest ``gain`` tier that doesn't fully fit, and the ``share`` that does."""
    scaled_units = F.expr(
        f"sum(cast(units * {_SCALE_FACTOR} as decimal(38,0))) as parts"
    )
    tiers = materialize(allocations.groupBy("pool", "gain").agg(scaled_units))
    cumulative = _join_pools(
        running_totals(tiers, "pool", [F.desc("gain")], "parts"),
        pools,
        pool_count,
        "inner",
    )
    cumulative = with_expressions(
        cumulative,
        wanted=f"double(parts) / {_SCALE_FACTOR}",
        left=f"capacity - double(before) / {_SCALE_FACTOR}",
    )
    share_sql = "if(gain = double('inf'), 0, greatest(left, 0) / wanted)"
    cutoff_sql = f"max(if(wanted > 0 and wanted > left + {TOLERANCE}, struct(gain, {share_sql} as share), null)) as cutoff"
    return cumulative.groupBy("pool", "capacity").agg(
        stable_sum("wanted"), F.expr(cutoff_sql)
    )


def _apply_cutoffs(allocations: DataFrame) -> DataFrame:
    share_sql = "case when gain < cutoff.gain then 0 when gain = cutoff.gain then cutoff.share else 1 end"
    is_reduced_sql = (
        f"bool_or(units * {share_sql} < units) over (partition by product_id, scenario)"
    )
    limiting_cap_sql = f"if({is_reduced_sql} or held_by is null and capacity is not null, pool.cap, held_by) as held_by"
    return allocations.selectExpr(
        *_PRODUCT_KEYS,
        "pools",
        "gain",
        f"units * {share_sql} as units",
        limiting_cap_sql,
    )


def _with_allowances(model: DataFrame, allocations: DataFrame) -> DataFrame:
    # A product has at most a few rows per distributor to collect. Sorting them keeps the sum deterministic.
    allowance = F.expr(
        "aggregate(sort_array(collect_list(units)), 0d, (total, more) -> total + more) as allowance"
    )
    allowances = (
        allocations.filter("held_by is not null")
        .groupBy(*_PRODUCT_KEYS, "held_by")
        .agg(allowance)
    )
    cap_rule_sql = f"named_struct('name', held_by, 'kind', '{TOTAL_CAP}', 'limit', allowance, 'weight', 1d)"
    expressions = {
        ADDED_RULES: f"if(held_by is null, {ADDED_RULES}, array_append({ADDED_RULES}, {cap_rule_sql}))"
    }
    return with_expressions(
        model.join(allowances, _PRODUCT_KEYS, "left"), **expressions
    ).select(model.columns)


def _compute_pool_usage(cutoffs: DataFrame, allocations: DataFrame) -> DataFrame:
    by_pool = union_by_name(
        cutoffs, allocations.selectExpr("explode(pools) as pool", "units as shipped")
    ).groupBy("pool")
    aggregates = [F.max(name).alias(name) for name in ("capacity", "wanted")]
    usage = by_pool.agg(
        *aggregates,
        stable_sum("shipped"),
        F.zeroifnull(F.max("cutoff.gain")).alias("cutoff_gain"),
    )
    key_columns = "pool.scenario", "pool.cap", "pool.label as pool"
    return usage.filter("capacity is not null").selectExpr(
        *key_columns, *usage.columns[1:]
    )


def _join_pools(
    df: DataFrame, pools: DataFrame, pool_count: int, how: str
) -> DataFrame:
    """Join on the potentially skewed ``pool`` key, using a broadcast join for few pools and a salted join otherwise."""
    if pool_count <= MAX_BROADCAST_POOLS:
        return df.join(F.broadcast(pools), "pool", how)
    return salted_join(df, pools, "pool", how)
