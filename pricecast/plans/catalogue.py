"""Registry of predefined queries by name, built from the public functions of the plan modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricecast.plans import (
    features,
    ingestion,
    models,
    profiles,
    quality,
    series,
    serving,
    streams,
    weather,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        ingestion,
        quality,
        weather,
        profiles,
        series,
        features,
        models,
        serving,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def describe_queries() -> str:
    """Return one line per query with its name and docstring summary."""
    width = max(map(len, QUERIES))
    return "\n".join(
        f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}"
        for name, query in QUERIES.items()
    )
