"""Pseudorandom values derived from row keys, so results are deterministic across task retries."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def sql_row_hash(columns: Iterable[str], seed: int) -> str:
    """Build SQL for a 64-bit row hash. Includes null flags because Spark's hash skips nulls."""
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in sorted(columns))
    return f"xxhash64({seed}L, {hash_args})"


def seeded_randint(bound: Column | int, seed: int, salt: str, *key_cols: str) -> Column:
    """Return a pseudorandom integer in ``[0, bound)``. Different salts give independent values."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), *key_cols), F.lit(bound))


def seeded_uniform(seed: int, salt: str, *key_cols: str) -> Column:
    """Return a pseudorandom double in ``[0, 1)``."""
    return seeded_randint(2**_DOUBLE_BITS, seed, salt, *key_cols) / 2**_DOUBLE_BITS
