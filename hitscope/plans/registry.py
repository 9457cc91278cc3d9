"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from hitscope.plans import catalog, charts, hits, jobs, market, models, streams, talent

QUERY_MODULES = (catalog, market, hits, talent, models, charts, jobs, streams)


def get_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the given query modules (default: all), keyed by name."""
    return {
        name: member
        for module in modules or QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
