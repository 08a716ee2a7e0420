"""Helpers for building Spark SQL expression strings."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Also escape dollar signs, because Spark applies ${...} variable substitution even inside string literals.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def named_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL"`` pairs, which may use earlier aliases."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def literal(value: str | int | Decimal | date | datetime | None) -> str:
    """Render a Python value as a SQL literal. Floats are rejected to keep monetary calculations exact."""
    match value:
        case None:
            return "NULL"
        case str():
            return f"'{value.translate(_ESCAPES)}'"
        case int():
            return str(value)
        case Decimal():
            return f"{value:f}BD"
        case datetime():
            if value.tzinfo is None:
                raise ValueError(f"{value} has no time zone")
            return f"TIMESTAMP'{value.isoformat()}'"
        case date():
            return f"DATE'{value.isoformat()}'"
    raise TypeError(f"no exact SQL literal for {value!r}")


def is_in(value: str, options: Iterable[str]) -> str:
    """Check whether ``value`` is one of the given strings."""
    in_list = ", ".join(map(literal, options))
    return f"{value} IN ({in_list})" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR. Returns false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND. Returns true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def case_when(value: str, mapping: Mapping[str | int, str]) -> str:
    """Build a CASE expression that looks up ``value`` in ``mapping``. Unmapped values give null."""
    branches = " ".join(
        f"WHEN {literal(key)} THEN {expression}" for key, expression in mapping.items()
    )
    return f"CASE {value} {branches} END"


def first_matching_label(otherwise: str | None = None, **conditions: str) -> str:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def inline_rows(*rows: Mapping[str, str]) -> str:
    """Build an ``inline`` generator that explodes each input row into the given rows, which must share a schema."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in row.items()) for row in rows
    )
    return (
        "inline(array("
        + ", ".join(f"named_struct({fields})" for fields in structs)
        + "))"
    )
