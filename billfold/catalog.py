"""Registry of named queries. Each takes a SparkSession and an input directory and returns a DataFrame."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date, datetime
from types import UnionType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from billfold.functions.dates import DateRange
from billfold.models import queries as models
from billfold.operators import queries as operators
from billfold.plans import queries as plans
from billfold.quality import queries as quality
from billfold.reports import queries as reports
from billfold.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, operators, reports, quality, models, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENT_PARSERS: dict[object, Callable[[str], object]] = {
    str: str,
    int: int,
    bool: lambda text: bool(("false", "true").index(text)),
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
    list[str]: lambda text: text.split(","),
    DateRange: lambda text: DateRange(*map(date.fromisoformat, text.split(","))),
}


def parse_query_arguments(name: str, assignments: Iterable[str]) -> dict[str, object]:
    """Parse strings such as `as_of=2024-03-01` into keyword arguments using the query's type annotations."""
    _, _, *parameters = inspect.signature(QUERIES[name]).parameters.values()
    types = {parameter.name: parameter.annotation for parameter in parameters}
    arguments = {}
    for assignment in assignments:
        key, _, raw_value = assignment.partition("=")
        if key not in types:
            raise ValueError(
                f"{name} has no argument {key}; it has: {', '.join(types) or 'none'}"
            )
        # Parse an optional argument as the first type in its union.
        arg_type = (
            get_args(types[key])[0] if isinstance(types[key], UnionType) else types[key]
        )
        arguments[key] = _ARGUMENT_PARSERS[arg_type](raw_value)
    return arguments
