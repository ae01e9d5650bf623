"""Deterministic pseudorandom numbers.

Each value is a hash of a seed, a salt and a row key. Unlike ``rand``, the result is stable across
row order, partitioning and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.columns import ColumnOrName

DEFAULT_SEED = 42


def uniform(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a uniform value strictly between 0 and 1. Different salts give independent values."""
    hash_bits = F.xxhash64(F.lit(seed), F.lit(salt), *key_cols)
    return (F.shiftrightunsigned(hash_bits, 12) + 0.5) / float(2**52)
