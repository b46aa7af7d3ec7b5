"""Helpers for building struct and array columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def record(**fields: Column | str | float | None) -> Column:
    """Build a struct from columns and literal values."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def explode_structs(structs: Iterable[Column]) -> Column:
    """Explode structs with the same schema into one row each."""
    return F.inline(F.array(*structs))


def non_empty_strings(exprs: Iterable[str]) -> Column:
    """Build an array from SQL string expressions, dropping empty strings.

    This supports codegen, whereas ``array_compact`` is interpreted row by row.
    """
    return F.expr(f"array_remove(array({', '.join(exprs)}), '')")


def matching_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names whose SQL conditions match the row, in the order given."""
    return non_empty_strings(
        f"if({expr}, '{name}', '')" for name, expr in conditions.items()
    )
