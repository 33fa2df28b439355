"""Registry of all ready-to-run jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterpost.queries import (
    changes,
    deliveries,
    duplicates,
    emails,
    lists,
    outreach,
    predictions,
    prepared,
    quality,
)
from rosterpost.queries.steps import columns, joins, rows, values

_MODULES = (
    lists,
    prepared,
    deliveries,
    quality,
    emails,
    outreach,
    changes,
    duplicates,
    predictions,
    columns,
    values,
    rows,
    joins,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
