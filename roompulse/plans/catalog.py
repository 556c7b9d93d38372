"""Look up the built-in jobs by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roompulse.plans import (
    averages,
    context,
    fleet,
    hvac,
    messages,
    models,
    sensors,
    series,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (streams, averages, messages, hvac, sensors, context, fleet, series, models)


def list_jobs() -> dict[str, Job]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_for(job: Job) -> str | None:
    """Return the job's DuckDB reference query, or None if it has no SQL equivalent."""
    return getattr(
        importlib.import_module(f"{job.__module__}_sql"), job.__name__.upper(), None
    )
