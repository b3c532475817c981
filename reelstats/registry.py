"""Registry of queries by name: the public ``(spark, data_dir)`` functions in the query modules."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from reelstats.graph import queries as graph
from reelstats.jobs import queries as jobs
from reelstats.models import queries as models
from reelstats.plans import queries as plans
from reelstats.plans import steps
from reelstats.streaming import queries as streaming

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(plans, jobs, streaming, graph, models, steps)
