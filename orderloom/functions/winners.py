"""Argmin and argmax aggregates that break ties by the smallest key."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, when


def key_of_least(key: Column, measure: Column) -> Column:
    """Aggregate: return the key with the smallest measure, ignoring rows with a null key or measure."""
    is_valid = key.isNotNull() & measure.isNotNull()
    return F.min(when(is_valid, struct(measure.alias("measure"), key.alias("key"))))[
        "key"
    ]


def key_of_most(key: Column, measure: Column) -> Column:
    """Aggregate: return the key with the largest measure, ignoring rows with a null key or measure."""
    return key_of_least(key, -measure)
