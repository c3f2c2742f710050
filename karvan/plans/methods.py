"""Registry of allocation methods. A method is any function that adds ``quantity`` and ``status`` to a model."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from karvan.errors import ConfigurationError
from karvan.plans.annealing import SCHEDULES, AnnealingSchedule, allocate_annealed
from karvan.plans.exact import allocate_exact
from karvan.plans.proportional import allocate_proportional

type Method = Callable[[DataFrame], DataFrame]

METHODS: dict[str, Method] = {
    "exact": allocate_exact,
    "proportional": allocate_proportional,
    "annealed": allocate_annealed,
}


def get_schedule(name: str) -> AnnealingSchedule:
    if name not in SCHEDULES:
        raise ConfigurationError(
            f"Unknown annealing preset {name!r}; choose from {list(SCHEDULES)}"
        )
    return SCHEDULES[name]


def get_method(name: str, schedule: str = "default", seed: int = 0) -> Method:
    """Look up an allocation method by name. Only annealing uses the ``schedule`` preset and the ``seed``."""
    if name not in METHODS:
        raise ConfigurationError(
            f"Unknown method {name!r}; choose from {list(METHODS)}"
        )
    annealed = partial(allocate_annealed, schedule=get_schedule(schedule), seed=seed)
    return annealed if METHODS[name] is allocate_annealed else METHODS[name]
