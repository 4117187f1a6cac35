"""Registry of named queries. Each takes a session and a data directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from doorstep.events import queries as events
from doorstep.lake import queries as lake
from doorstep.ml import queries as ml
from doorstep.plans import queries as plans
from doorstep.reports import queries as reports
from doorstep.streaming import queries as streaming
from doorstep.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (lake, warehouse, plans, reports, events, streaming, ml)
    for name, function in vars(module).items()
    if getattr(function, "__module__", None) == module.__name__
    and not name.startswith("_")
}
