"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barhouse.queries import (
    ingestion,
    jobs,
    learning,
    market,
    models,
    operations,
    quality,
    stocks,
    streams,
    watchlists,
)

AREAS = (
    jobs,
    ingestion,
    models,
    quality,
    stocks,
    operations,
    watchlists,
    market,
    streams,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in AREAS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
