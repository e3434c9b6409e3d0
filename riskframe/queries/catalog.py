"""Registry of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from riskframe.queries import (
    cleaning,
    learning,
    matching,
    publishing,
    quality,
    ratings,
    reading,
    searching,
    streams,
)

_MODULES = (
    publishing,
    reading,
    cleaning,
    searching,
    ratings,
    quality,
    matching,
    learning,
    streams,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
