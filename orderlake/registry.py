"""Every ready-made query by name. Each takes a session and the folder of a `Dataset`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.audits import queries as audits
from orderlake.functions import queries as functions
from orderlake.models import queries as models
from orderlake.operators import queries as operators
from orderlake.plans import queries as plans
from orderlake.reports import queries as reports
from orderlake.sources import queries as sources
from orderlake.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        plans,
        streaming,
        sources,
        reports,
        audits,
        models,
        operators,
        functions,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
