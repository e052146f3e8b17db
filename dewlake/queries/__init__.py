"""Predefined queries: functions of `(spark, data_dir)` that read input tables from a directory and return a DataFrame.

Queries only bind inputs and parameters to the jobs in `plans`, `reports`, `models` and `streaming`. Those that write
tables use a temporary warehouse and return the data read back from it, so queries have no persistent side effects.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dewlake.queries import (
    crawl,
    dashboard,
    layers,
    loads,
    models,
    products,
    quality,
    reviews,
    runs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            runs,
            crawl,
            loads,
            layers,
            quality,
            dashboard,
            products,
            reviews,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
