"""Convert Python values and rule mappings to Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Value = str | bool | int | float | Decimal | date | None


def named(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument: `df.agg(*named(orders="count(*)"))`."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: Value) -> str:
    """Format a value as a SQL literal, quoting and escaping strings."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return str(value)


def is_in(column: str, values: Iterable[Value]) -> str:
    literals = ", ".join(map(literal, values))
    return f"{column} IN ({literals})" if literals else "false"


def first_match(rules: Mapping[Value, str], otherwise: Value = None) -> str:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    branches = " ".join(
        f"WHEN {cond} THEN {literal(label)}" for label, cond in rules.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def mapped(column: str, mapping: Mapping[Value, Value], otherwise: Value = None) -> str:
    """Map column values through a small lookup table, using CASE to avoid a join."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {literal(val)}" for key, val in mapping.items()
    )
    return f"CASE {column} {branches} ELSE {literal(otherwise)} END"
