"""Deterministic, hash-based pseudorandom values.

``rand`` depends on partitioning and row order, so a retried task may produce different values.
Hashing the row's content gives the same value across clusters and task attempts.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, shiftrightunsigned, xxhash64


def row_hash(columns: Sequence[Column | str], seed: int) -> Column:
    """Compute a 64-bit hash of the columns. ``xxhash64`` skips nulls, so null indicators are hashed too."""
    return xxhash64(lit(seed), *columns, *[isnull(column) for column in columns])


def uniform_from_hash(hash_col: Column, salt: str) -> Column:
    """Map a hash to a uniform value in [0, 1). Different salts give independent values."""
    return shiftrightunsigned(xxhash64(hash_col, lit(salt)), 11) / float(2**53)
