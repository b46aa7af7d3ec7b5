"""Business validation rules for customer rows.

The rules expect typed rows: both charge columns are doubles and missing values are null. Nulls
never violate a rule.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.schema import INTEGER_RANGES, YES_NO_COLUMNS


def sql_out_of_range(column: str, value_expr: str | None = None) -> str:
    """Build an out-of-range predicate for an integer column, applied to ``value_expr`` if given."""
    min_value, max_value = INTEGER_RANGES[column]
    return f"{value_expr or column} NOT BETWEEN {min_value} AND {max_value}"


def domain_rules(columns: Collection[str]) -> dict[str, str]:
    """Map rule names to SQL violation conditions, skipping Yes/No columns not in ``columns``."""
    return {
        "tenure_range": sql_out_of_range("tenure"),
        "monthly_negative": "monthly_charges < 0",
        "total_negative": "total_charges < 0",
        "total_below_monthly": "tenure > 1 AND total_charges < monthly_charges",
        **{
            f"{name}_yes_no": f"{name} NOT IN ('Yes', 'No')"
            for name in YES_NO_COLUMNS
            if name in columns
        },
    }


def violates_any_rule(rules: Mapping[str, str]) -> Column:
    """Return whether a row violates at least one of ``rules``. The result is never null."""
    return F.expr(
        f"({' OR '.join(f'({condition})' for condition in rules.values())}) IS TRUE"
    )
