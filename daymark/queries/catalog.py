"""Look up the built-in queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "daily",
    "retry",
    "history",
    "landing",
    "upkeep",
    "feed",
    "dashboard",
    "research",
    "streams",
)


def get_queries(*topics: str) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries for the given topics, or for all topics by default, keyed by name."""
    queries = {}
    for topic in topics or TOPICS:
        module = import_module(f"{__package__}.{topic}")
        for name, member in vars(module).items():
            if inspect.isfunction(member) and member.__module__ == module.__name__:
                queries[name] = member
    return {name: query for name, query in queries.items() if not name.startswith("_")}


def format_overview() -> str:
    """Format each query's name and description, grouped by topic."""
    lines = []
    for topic in TOPICS:
        lines.append(f"{topic}:")
        lines += [
            f"  {name:28}{query.__doc__}" for name, query in get_queries(topic).items()
        ]
    return "\n".join(lines)


def get_equivalent_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL, or None if it is an estimate or a fitted model."""
    return getattr(
        import_module(f"{get_queries()[name].__module__}_sql"), name.upper(), None
    )
