"""Policy exceptions for individual products and pairs. They are supplied as tables, so they scale to any number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from karvan.errors import ConfigurationError
from karvan.operators.integrity import require_key
from karvan.operators.reshape import with_expressions
from karvan.plans.grid import (
    get_planned_distributors,
    build_unobserved_pairs,
    with_pair_values,
)
from karvan.plans.rules import with_scenarios, with_thresholds
from karvan.plans.settings import NUMERIC_SETTINGS, RULES, SOFT_RULES, Settings
from karvan.schemas import PAIR_KEYS


def build_model_with_exceptions(
    grid: DataFrame,
    settings: Settings = Settings(),
    overrides: DataFrame | None = None,
    whitelist: DataFrame | None = None,
) -> DataFrame:
    """Build the planning model from a materialized grid, applying exceptions before deriving thresholds.

    Args:
        overrides: one row per ``product_id``, with any of the columns of ``Settings``. A null falls back to the
            global setting; ``rules_off`` extends the globally disabled rules.
        whitelist: pairs that are eligible even without a recent delivery.
    """
    spark = grid.sparkSession
    overrides = spark.range(0).toDF("product_id") if overrides is None else overrides
    whitelist = grid.select(*PAIR_KEYS).limit(0) if whitelist is None else whitelist
    _validate_overrides(overrides, settings)

    flagged = with_pair_values(
        grid,
        whitelist.select(*PAIR_KEYS).distinct().withColumn("whitelisted", F.lit(True)),
    )
    if "delivery_history" in settings.rules_off or "rules_off" in overrides.columns:
        products = _with_product_overrides(grid, settings, overrides)
        exempt_rows = products.filter(
            "array_contains(rules_off, 'delivery_history')"
        ).select(grid.columns)
        new_pairs = build_unobserved_pairs(
            exempt_rows, get_planned_distributors(grid)
        ).join(whitelist, PAIR_KEYS, "left_anti")
        flagged = flagged.unionByName(new_pairs.withColumn("whitelisted", F.lit(False)))
    model = with_thresholds(_with_product_overrides(flagged, settings, overrides))
    return with_expressions(model, eligible="eligible or whitelisted")


def check_overrides(
    raw_overrides: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Normalize manually entered overrides and add each row's validation error as ``fault`` (null if valid).

    Rule names are trimmed and deduplicated, and nulls and blanks are dropped. Misspelled names are flagged, not corrected.
    """
    rule_names_sql = r"transform(rules_off, name -> nullif(regexp_replace(name, r'^\s+|\s+$', ''), ''))"
    normalized = with_expressions(
        raw_overrides, rules_off=f"array_distinct(array_compact({rule_names_sql}))"
    )
    return normalized.join(
        _find_invalid_overrides(normalized, settings), "product_id", "left"
    )


def _with_product_overrides(
    df: DataFrame, settings: Settings, overrides: DataFrame
) -> DataFrame:
    override_structs = overrides.select(
        "product_id", F.struct(*overrides.columns).alias("own")
    )
    merged = {
        name: f"coalesce(double(own.{name}), {name})"
        for name in NUMERIC_SETTINGS
        if name in overrides.columns
    }
    if "rules_off" in overrides.columns:
        merged["rules_off"] = (
            "array_union(rules_off, coalesce(own.rules_off, rules_off))"
        )
    joined = with_scenarios(df, {"default": settings}).join(
        override_structs, "product_id", "left"
    )
    return with_expressions(joined, overridden="own is not null", **merged).drop("own")


def _validate_overrides(overrides: DataFrame, settings: Settings) -> None:
    """Validate each product's merged settings against the same constraints as ``Settings``."""
    if unknown := [
        name
        for name in overrides.columns
        if name not in ("product_id", "rules_off", *NUMERIC_SETTINGS)
    ]:
        raise ConfigurationError(f"Unknown settings {unknown}")
    require_key(overrides, ["product_id"])
    if invalid := _find_invalid_overrides(overrides, settings).first():
        raise ConfigurationError(
            f"Invalid settings for one product: {invalid.asDict()}"
        )


def _find_invalid_overrides(overrides: DataFrame, settings: Settings) -> DataFrame:
    error_sql = f"""case
        when sales_window not in (3, 6) then 'sales_window'
        when exists(array({", ".join(NUMERIC_SETTINGS)}), number -> abs(number) >= double('inf')) then 'not_finite'
        when delivery_lower_bound > delivery_upper_bound then 'crossed_bounds'
        when least({", ".join(SOFT_RULES.values())}) < 0 then 'negative_weight'
        when size(array_except(rules_off, array{RULES!r})) > 0 then 'unknown_rule'
    end as fault"""
    merged = _with_product_overrides(
        overrides.select("product_id"), settings, overrides
    )
    return merged.selectExpr("product_id", error_sql).filter("fault is not null")
