"""Look up predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from velotally import plans

TOPICS = tuple(
    module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
)

Query = Callable[..., DataFrame]


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions defined in a topic's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"{__package__}.{topic}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries for all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
