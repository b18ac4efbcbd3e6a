"""Format identifiers and numeric literals as Spark SQL."""

import json
import math
from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing for dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(number: float) -> str:
    """Return a SQL double literal with no loss of precision."""
    return f"{float(number)!r}D" if math.isfinite(number) else f"double('{number}')"


def double_array_sql(numbers: Iterable[float]) -> str:
    """Return a SQL literal for an array of doubles."""
    return f"cast(array({', '.join(map(double, numbers))}) AS array<double>)"


def nested_double_array_sql(rows: Iterable[Iterable[float]]) -> str:
    """Return SQL for a constant nested array of doubles. JSON keeps parsing fast for large arrays."""
    return f"from_json('{json.dumps([list(row) for row in rows])}', 'array<array<double>>')"
