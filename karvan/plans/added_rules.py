"""User-defined planning rules that supplement the six standard rules.

Given a shipment ``x`` for one product-distributor pair, and the product's ``total``:

===========  ====  =================================================
cap          hard  ``x <= limit``
commitment   hard  ``x >= limit``
total_cap    hard  ``total <= limit`` (minimum limit across pairs)
unit_cost    soft  each unit of ``x`` costs ``weight``
lower_limit  soft  each unit of ``limit - x`` costs ``weight``
upper_limit  soft  each unit of ``x - limit`` costs ``weight``
===========  ====  =================================================

Limits and weights can vary by pair, and together they can express any convex, piecewise linear cost. Rules are
stored as data in the model's ``added_rules`` column, so allocation, scoring, validation and stored plan explanations
all support any number of rules without knowing their names. A product with conflicting hard constraints is marked
'Infeasible' and ships nothing.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.operators.reshape import with_expressions
from karvan.plans.grid import repartition_by_product
from karvan.plans.rules import PRODUCT_WINDOW
from karvan.plans.settings import RULES
from karvan.runtime import materialize

ADDED_RULES = "added_rules"
CAP, COMMITMENT, TOTAL_CAP = HARD_KINDS = "cap", "commitment", "total_cap"
UNIT_COST, LOWER_LIMIT, UPPER_LIMIT = SOFT_KINDS = (
    "unit_cost",
    "lower_limit",
    "upper_limit",
)
KINDS = HARD_KINDS + SOFT_KINDS
MAX_RULE_VALUE = 1e17
# Each rule can add a segment per pair, and tasks sort their segments several times, so scale task count, not task size.
PAIR_RULES_PER_TASK = 150_000
# SQL that filters a pair's added rules to the soft constraints.
SOFT_ADDED_RULES = f"filter({ADDED_RULES}, rule -> rule.kind in {SOFT_KINDS})"

# Floating-point tolerance: commitments may exceed a limit by this factor, so 0.1 + 0.2 satisfies a limit of 0.3.
_ROUNDING_FACTOR = "(1 + 1e-14)"

type Value = float | str | Column


@dataclass(frozen=True, eq=False)
class PairRule:
    """A named planning rule whose kind is one of ``KINDS``.

    ``limit`` and ``weight`` each accept a number, or a SQL expression or Column over a pair's measures and settings,
    such as ``2 * sales_ma_6 - inventory``. The rule does not apply to pairs where either is null.
    """

    name: str
    kind: str
    limit: Value = 0
    weight: Value = 1

    def __post_init__(self):
        if (
            not isinstance(self.name, str)
            or not self.name.strip()
            or self.name in RULES
        ):
            raise ConfigurationError(
                f"An added rule needs a name of its own, not {self.name!r}"
            )
        if self.kind not in KINDS:
            raise ConfigurationError(
                f"The rule {self.name} has the unknown kind {self.kind!r}; choose from {KINDS}"
            )
        if self.kind == UNIT_COST and (
            isinstance(self.limit, Column) or self.limit != 0
        ):
            raise ConfigurationError(
                f"The unit cost {self.name} takes a weight and no limit"
            )
        for field, min_value in (
            ("limit", 0 if self.kind in HARD_KINDS else -math.inf),
            ("weight", 0),
        ):
            value = getattr(self, field)
            if not isinstance(value, str | Column) and not (
                isinstance(value, int | float) and value >= min_value
            ):
                raise ConfigurationError(
                    f"The rule {self.name} can't have the {field} {value!r}"
                )


def parse_rules(text: str) -> list[PairRule]:
    """Parse YAML or JSON that maps each rule's name to its ``kind``, ``limit`` and ``weight``."""
    try:
        return [
            PairRule(name, **definition)
            for name, definition in yaml.safe_load(text).items()
        ]
    except (yaml.YAMLError, AttributeError, TypeError) as error:
        raise ConfigurationError(
            f"Rules must map names to a kind, a limit and a weight: {error}"
        ) from error


def with_added_rules(model: DataFrame, rules: Sequence[PairRule]) -> DataFrame:
    """Add each rule's evaluated limit and weight to every pair in a ``planning_model``.

    Rules apply only to pairs already in the model; use ``grid.fill_grid`` and ``grid.with_pair_values`` to add pairs
    and measures. As with standard rules, listing a rule in ``rules_off`` disables it. Raises ``ConfigurationError``
    if any pair gets a negative hard limit, a negative weight or a non-finite value.
    """
    if not rules:
        return model
    if len({rule.name for rule in rules}) < len(rules) or ADDED_RULES in model.columns:
        raise ConfigurationError(
            "Added rules must have different names, and be given all at once"
        )
    applicable_rules = F.filter(F.array(*map(_as_struct, rules)), _rule_applies)
    try:
        with_rules = materialize(model.withColumn(ADDED_RULES, applicable_rules))
    except AnalysisException as error:
        raise ConfigurationError(
            f"An added rule can't be worked out: {error.getMessage()}"
        ) from error

    is_finite = f"greatest(weight, abs(limit)) < {MAX_RULE_VALUE}"
    is_valid = f"weight >= 0 and {is_finite} and (limit >= 0 or kind in {SOFT_KINDS})"
    rule_values = with_rules.selectExpr(
        "product_id", "distributor_id", f"inline({ADDED_RULES})"
    )
    if invalid := rule_values.filter(f"not ({is_valid})").first():
        pair = f"product {invalid.product_id} at distributor {invalid.distributor_id}"
        raise ConfigurationError(
            f"The rule {invalid.name} gives {pair} the limit {invalid.limit} and the weight {invalid.weight}"
        )
    return repartition_by_product(
        with_rules, math.ceil(with_rules.count() * len(rules) / PAIR_RULES_PER_TASK)
    )


def with_rule_list(model: DataFrame) -> DataFrame:
    """Add an empty ``added_rules`` array column if the model does not have one."""
    empty_rules = F.array().cast(
        "array<struct<name: string, kind: string, limit: double, weight: double>>"
    )
    return (
        model
        if ADDED_RULES in model.columns
        else model.withColumn(ADDED_RULES, empty_rules)
    )


def with_bounds(model: DataFrame) -> DataFrame:
    """Add the bounds implied by all hard constraints, standard and added, to a model from ``with_added_rules``.

    ``floor`` and ``ceiling`` bound each pair's shipment. ``committed`` is the sum of the product's floors, and
    ``spare`` is its remaining capacity. All four are 0 when ``is_feasible`` is false.
    """

    def build_limits_sql(kind: str, default: str) -> str:
        return f"array_append(filter({ADDED_RULES}, rule -> rule.kind = '{kind}').limit, {default})"

    pair_bounds = with_expressions(
        model,
        floor=f"array_max({build_limits_sql(COMMITMENT, '0d')})",
        ceiling=f"if(eligible, array_min({build_limits_sql(CAP, "double('inf')")}), 0)",
        total_limit=f"array_min({build_limits_sql(TOTAL_CAP, 'supply_limit')})",
    )
    committed = f"sum(floor) over {PRODUCT_WINDOW}"
    pairs_feasible = (
        f"bool_and(floor <= ceiling * {_ROUNDING_FACTOR}) over {PRODUCT_WINDOW}"
    )
    is_feasible = (
        f"{pairs_feasible} and {committed} <= total_limit * {_ROUNDING_FACTOR}"
    )
    return with_expressions(
        with_expressions(pair_bounds, committed=committed, is_feasible=is_feasible),
        floor="if(is_feasible, least(floor, ceiling), 0)",
        ceiling="if(is_feasible, ceiling, 0)",
        committed="if(is_feasible, committed, 0)",
        spare="if(is_feasible, greatest(total_limit - committed, 0), 0)",
    ).drop("total_limit")


def bounded_status_sql(feasible_status: str) -> str:
    """Return SQL for the ``status`` column of a plan built using ``with_bounds``."""
    return f"if(is_feasible, '{feasible_status}', 'Infeasible') as status"


def added_cost_sql(quantity: str) -> str:
    """Return SQL for the total cost of a pair's added soft rules at the given shipment quantity."""
    slack = f"greatest(if(rule.kind = '{LOWER_LIMIT}', rule.limit - {quantity}, {quantity} - rule.limit), 0)"
    return f"aggregate({SOFT_ADDED_RULES}, 0d, (cost, rule) -> cost + rule.weight * {slack})"


def _rule_applies(rule: Column) -> Column:
    is_enabled = ~F.array_contains("rules_off", rule["name"]).eqNullSafe(True)
    in_scope = F.col("distributor_id").isNotNull() | (rule["kind"] == TOTAL_CAP)
    return is_enabled & in_scope & (rule["limit"] + rule["weight"]).isNotNull()


def _as_struct(rule: PairRule) -> Column:
    def to_double(value: Value) -> Column:
        return (F.expr(value) if isinstance(value, str) else F.lit(value)).cast(
            "double"
        )

    metadata_columns = F.lit(rule.name).alias("name"), F.lit(rule.kind).alias("kind")
    limit = to_double(rule.limit)
    weight = to_double(rule.weight)
    if rule.kind == TOTAL_CAP:
        pair_limit = F.when(
            F.col("distributor_id").isNotNull() & weight.isNotNull(), limit
        )
        limit = F.min(pair_limit).over(Window.partitionBy("product_id", "scenario"))
        weight = to_double(1)
    return F.struct(*metadata_columns, limit.alias("limit"), weight.alias("weight"))
