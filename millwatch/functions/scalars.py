"""SQL helpers for literals, identifiers and null handling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_DOUBLE = "CAST(NULL AS DOUBLE)"

# Round statistics before comparing them so floating-point summation order cannot affect the result.
DECIMALS = 9


def named_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to columns aliased by keyword, for use in ``select`` and ``agg``."""
    return [F.expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]


def quoted(name: str) -> str:
    """Backtick-quote a column name so it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Build an escaped string literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double(value: float) -> str:
    """Build a double literal from a finite value. Spark would parse a bare ``0.1`` as a decimal."""
    return f"{float(value)!r}D"


def map_literal(entries: Mapping[str, object], value_type: str) -> str:
    """Build a map literal from string keys and SQL expression values. ``None`` becomes null."""
    pairs = ", ".join(
        f"{text(key)}, {'NULL' if value is None else value}"
        for key, value in entries.items()
    )
    return f"CAST(map({pairs}) AS map<string, {value_type}>)"


def string_array_literal(values: Iterable[str]) -> str:
    """Build an ``array<string>`` literal."""
    return f"CAST(array({', '.join(map(text, values))}) AS array<string>)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({value}) < double('inf'), {value}, NULL)"


def round_stat(value: str) -> str:
    """Round a statistic to the precision used for comparisons."""
    return f"round({value}, {DECIMALS})"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Check whether a string expression equals one of ``choices``."""
    return f"{value} IN ({', '.join(map(text, choices))})"


def all_not_null(columns: Iterable[str]) -> str:
    """Check whether all the given columns are non-null."""
    return (
        "("
        + (" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true")
        + ")"
    )


def count_nulls(columns: Iterable[str]) -> str:
    """Count how many of the given columns are null in each row."""
    return "(" + " + ".join(f"int({quoted(name)} IS NULL)" for name in columns) + ")"
