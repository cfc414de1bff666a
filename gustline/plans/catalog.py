"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gustline.plans import (
    consuming,
    forecasts,
    live,
    monitoring,
    polling,
    quality,
    upkeep,
    weather,
)

Plan = Callable[..., DataFrame]

_MODULES = (polling, consuming, upkeep, live, monitoring, quality, weather, forecasts)

PLANS: dict[str, Plan] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def writes_tables(plan: Plan) -> bool:
    """Return whether the plan takes an `out_dir` parameter."""
    return "out_dir" in inspect.signature(plan).parameters


def get_plan_options(plan: Plan) -> dict[str, bool | int | float | str]:
    """Return the plan parameters that can be set from the CLI, with their defaults."""
    defaults = {
        name: param.default
        for name, param in inspect.signature(plan).parameters.items()
    }
    return {
        name: value
        for name, value in defaults.items()
        if isinstance(value, int | float | str)
    }
