"""Helpers for building Spark SQL expressions in Python."""

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def text_literal(text: str) -> str:
    """Quote a string as a SQL literal, escaping ``$`` because Spark substitutes ``${name}``."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def text_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(text_literal, values))


def time_literal(timestamp: datetime) -> str:
    """Convert a timezone-aware datetime to a SQL timestamp literal."""
    if timestamp.tzinfo is None:
        raise ValueError(f"{timestamp} names no time zone")
    return f"TIMESTAMP '{timestamp.astimezone(UTC).isoformat()}'"


def struct(**fields: str) -> str:
    """Build a struct expression from the given fields, preserving their order."""
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` inside ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def once(expression: str) -> str:
    """Wrap a projected ``expression`` so that it is evaluated only once per row.

    Predicate pushdown inlines projected expressions into the filter, which would reparse a
    document for every field tested. Wrapping the expression in a generator blocks the pushdown.
    """
    return f"explode(array({expression}))"


def list_failed_checks(**checks: str) -> str:
    """Return the names of the failed checks as a sorted, comma-separated string."""
    failure_exprs = (f"IF({checks[name]}, NULL, '{name}')" for name in sorted(checks))
    return f"concat_ws(',', {', '.join(failure_exprs)})"
