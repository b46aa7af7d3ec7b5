"""SQL literal builders for expressions generated per column, bin or category.

These expressions are built as SQL strings because Spark parses a string in a single call, whereas
the Column API makes several JVM round trips per operator.
"""

import json
import math
from collections.abc import Iterable


def sql_double(value: float | None) -> str:
    """Format a double as a SQL literal with no loss of precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def sql_text(value: str) -> str:
    """Format a string as a SQL literal, hex-encoded to prevent SQL injection from input data."""
    return f"string(X'{value.encode().hex()}')"


def sql_isin(column: str, values: Iterable[str]) -> str:
    """Build an IN predicate for a string column. ``values`` may be empty; nulls propagate."""
    literals = ", ".join(sql_text(value) for value in values)
    return (
        f"({column} IN ({literals}))"
        if literals
        else f"if({column} IS NULL, NULL, false)"
    )


def sql_double_array(values: Iterable[float]) -> str:
    """Encode an array of finite doubles as one literal, keeping planning cheap at any length."""
    return f"from_json('{json.dumps(list(map(float, values)))}', 'array<double>')"
