"""Registry of the named queries that run on a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reeltally.jobs import queries as jobs
from reeltally.models import queries as models
from reeltally.plans import queries as plans
from reeltally.plans import steps
from reeltally.streaming import queries as streams


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of `steps` and the `queries` modules; each takes (spark, data_dir)."""
    return {
        name: function
        for module in (plans, jobs, streams, models, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
