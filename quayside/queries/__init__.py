"""Built-in queries and jobs over a data folder: ``function(spark, data_dir)`` returns a DataFrame.

Jobs also write tables to the folder given by their ``output`` argument. If it is omitted, they
write to a scratch folder that exists for the lifetime of the application.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "intake",
    "importing",
    "reporting",
    "past_runs",
    "master_data",
    "history",
    "predictions",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in topic order."""
    modules = (import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
