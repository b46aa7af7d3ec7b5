"""Unpivot feature columns to long format so that one aggregation covers many features."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


def unpivot_features(
    df: DataFrame, features: Iterable[str], value_type: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` into ``feature`` and ``value`` columns, retaining ``id_cols``."""
    pairs = [f"'{name}', CAST({name} AS {value_type})" for name in features]
    if not pairs:
        return df.limit(0).selectExpr(
            *id_cols, "'' AS feature", f"CAST(NULL AS {value_type}) AS value"
        )
    return df.selectExpr(
        *id_cols, f"stack({len(pairs)}, {', '.join(pairs)}) AS (feature, value)"
    )


def unpivot_non_null_features(
    df: DataFrame, features: Iterable[str], value_type: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`unpivot_features` and drop null values."""
    return unpivot_features(df, features, value_type, id_cols).filter(
        "value IS NOT NULL"
    )
