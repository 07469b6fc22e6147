"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelftalk.plans import (
    estimates,
    exports,
    feed,
    graphs,
    learning,
    sampling,
    scoring,
    summaries,
    terms,
    text,
)

QUERY_MODULES = (
    exports,
    sampling,
    text,
    scoring,
    terms,
    summaries,
    graphs,
    estimates,
    feed,
    learning,
)


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name, in definition order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
