"""Planning policy: settings, presets and what-if scenarios."""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace

import yaml

from karvan.errors import ConfigurationError

HARD_RULES = ("factory_supply", "delivery_history")
# Maps each soft rule to the setting that holds its penalty per unit of slack.
SOFT_RULES = {
    "demand_coverage": "weight_demand",
    "target_units": "weight_target_units",
    "delivery_smoothing": "weight_smoothing",
    "shipment": "weight_shipment",
}
RULES = (*HARD_RULES, *SOFT_RULES)


@dataclass(frozen=True)
class Settings:
    """Policy parameters for one scenario, validated on construction.

    Attributes:
        coverage_ratio: desired stock at a distributor, as a multiple of its remaining demand this month.
        target_coverage_ratio: desired stock across all distributors, as a multiple of the remaining target.
        sales_window: moving average window used for demand, either 3 or 6 months.
        delivery_lower_bound, delivery_upper_bound: expected shipment range, as multiples of the mean delivery.
        weight_demand, weight_target_units, weight_smoothing: penalty per unit of slack for each soft rule.
        weight_shipment: cost per unit shipped.
        rules_off: names of the ``RULES`` to disable.
    """

    coverage_ratio: float = 1.5
    target_coverage_ratio: float = 1.5
    sales_window: int = 3
    delivery_lower_bound: float = 0.9
    delivery_upper_bound: float = 1.2
    weight_demand: float = 1.0
    weight_target_units: float = 2.0
    weight_smoothing: float = 1.0
    weight_shipment: float = 1.0
    rules_off: tuple[str, ...] = ()

    def __post_init__(self):
        for name, value in self.numbers().items():
            if (
                isinstance(value, bool)
                or not isinstance(value, int | float)
                or not math.isfinite(value)
            ):
                raise ConfigurationError(
                    f"{name} must be a finite number, not {value!r}"
                )
        if self.sales_window not in (3, 6):
            raise ConfigurationError(
                f"sales_window must be 3 or 6, not {self.sales_window}"
            )
        if self.delivery_lower_bound > self.delivery_upper_bound:
            raise ConfigurationError(
                "delivery_lower_bound must not exceed delivery_upper_bound"
            )
        if negative_weights := [
            weight for weight in SOFT_RULES.values() if getattr(self, weight) < 0
        ]:
            raise ConfigurationError(
                f"Weights must not be negative: {', '.join(negative_weights)}"
            )
        if not isinstance(self.rules_off, tuple | list) or any(
            rule not in RULES for rule in self.rules_off
        ):
            raise ConfigurationError(
                f"rules_off must be a list out of {RULES}, not {self.rules_off!r}"
            )

    def numbers(self) -> dict[str, float]:
        return {name: getattr(self, name) for name in NUMERIC_SETTINGS}


NUMERIC_SETTINGS = tuple(
    setting.name for setting in fields(Settings) if setting.name != "rules_off"
)

# Policy presets. focus_targets matches the defaults, which already give targets double weight.
PRESETS = {
    "default": Settings(),
    "focus_demand": Settings(weight_demand=2.0, weight_target_units=1.0),
    "focus_targets": Settings(),
    "high_coverage": Settings(
        coverage_ratio=2.0,
        target_coverage_ratio=2.0,
        sales_window=6,
        weight_target_units=1.0,
    ),
}


def resolve_settings(
    preset: str = "default", overrides: Mapping | None = None
) -> Settings:
    """Return the preset's settings with ``overrides`` applied."""
    overrides = overrides or {}
    if not isinstance(preset, str) or preset not in PRESETS:
        raise ConfigurationError(
            f"Unknown preset {preset!r}; choose from {list(PRESETS)}"
        )
    if not isinstance(overrides, Mapping):
        raise ConfigurationError("overrides must map settings to values")
    if unknown_settings := [
        name for name in overrides if name not in (*NUMERIC_SETTINGS, "rules_off")
    ]:
        raise ConfigurationError(f"Unknown settings {unknown_settings}")
    return replace(PRESETS[preset], **overrides)


@dataclass
class Scenarios:
    """Parsed scenarios keyed by name: settings for valid ones and error messages for rejected ones."""

    valid: dict[str, Settings] = field(default_factory=dict)
    rejected: dict[str, str] = field(default_factory=dict)


def parse_scenarios(text: str) -> Scenarios:
    """Parse JSON or YAML that maps each scenario's name to an optional ``preset`` and ``overrides``."""
    try:
        document = json.loads(text)
    except ValueError:
        try:
            document = yaml.safe_load(text)
        except yaml.YAMLError as error:
            raise ConfigurationError(
                f"The scenarios are neither JSON nor YAML: {error}"
            ) from error
    if not isinstance(document, dict):
        raise ConfigurationError(
            "The scenarios must be a mapping from names to definitions"
        )

    scenarios = Scenarios()
    for name, definition in document.items():
        definition = definition or {}
        try:
            if not isinstance(definition, dict) or definition.keys() - {
                "preset",
                "overrides",
            }:
                raise ConfigurationError(
                    "A scenario may only have a preset and overrides"
                )
            scenarios.valid[str(name)] = resolve_settings(**definition)
        except ConfigurationError as error:
            scenarios.rejected[str(name)] = str(error)
    return scenarios
