"""Helpers for building expressions over hundreds of columns as SQL strings.

A SQL string is parsed in one call, whereas the Column API makes a JVM round trip for every expression node.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, from_json, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def string_literal_sql(value: str) -> str:
    """Return SQL for a string literal, hex-encoded to prevent escape processing and variable substitution."""
    return f"cast(X'{value.encode().hex()}' as string)"


def double_array(expressions: Iterable[str]) -> Column:
    """Build an ``array<double>`` column from SQL expressions, preserving nulls."""
    items = ", ".join(f"cast({expression} as double)" for expression in expressions)
    return expr(f"array({items})" if items else "cast(array() as array<double>)")


def nonzero_positions(array_col: str, size: int) -> Column:
    """Return the indices of nonzero elements in an array column of length `size`, in ascending order.

    Unrolling the check for each index would generate a method too large for the JVM to compile.
    """
    positions = expr(f"slice(sequence(0, {size}), 1, {size})")
    return F.filter(positions, lambda position: col(quoted(array_col))[position] != 0)


def double_array_literal_sql(values: Iterable[float]) -> str:
    """Return SQL for a non-empty constant ``array<double>``, which the optimizer folds into a single literal."""
    values_csv = ",".join(repr(float(value)) for value in values)
    return f"cast(split('{values_csv}', ',') as array<double>)"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant ``array<string>`` column."""
    return from_json(lit(json.dumps(list(values))), "array<string>")
