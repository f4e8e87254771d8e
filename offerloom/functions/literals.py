"""Literal expressions for embedding fitted values in a query plan."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a typed array literal, possibly empty, sending all values to the JVM in one call."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def double_literal(value: float | None) -> str:
    """Return the SQL for a double literal at full precision."""
    return "double(NULL)" if value is None else f"double('{value}')"


def double_array(columns: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles."""
    return F.expr(
        "array(" + ", ".join(f"double({quoted(name)})" for name in columns) + ")"
    )
