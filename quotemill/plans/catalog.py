"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quotemill.plans import feed, loads, marts, quality, reports, research, streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (loads, marts, reports, quality, feed, research, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
