"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lapforge.analytics import queries as analytics
from lapforge.ingest import queries as ingest
from lapforge.learning import queries as learning
from lapforge.models import queries as models
from lapforge.plans import queries as plans
from lapforge.quality import queries as quality
from lapforge.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules by name. Each takes a session and a data directory."""
    return {
        name: function
        for module in (ingest, models, plans, quality, analytics, streaming, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
