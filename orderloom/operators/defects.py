"""Inject known defects and duplicates into an orders table to test cleaning at scale."""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    sequence,
    upper,
    when,
)

from orderloom.config import DEFAULT_RULES, SEED, CleaningRules
from orderloom.functions.draws import row_hash, uniform_from_hash
from orderloom.schema import NUMERIC_COLUMNS, all_columns, require_columns

# The fraction of rows that gets each defect, and the mean number of duplicates added per row.
DEFECT_RATES = {
    "missing_price": 12 / 600,
    "currency_price": 10 / 600,
    "zero_qty": 10 / 600,
    "upper_product": 10 / 600,
    "impossible_discount": 8 / 600,
    "unknown_region": 5 / 600,
}
DUPLICATE_RATE = 10 / 600
IMPOSSIBLE_DISCOUNT = "150"


def _with_uniform_draw(orders: DataFrame, seed: int, salt: str) -> DataFrame:
    return orders.withColumn(
        "_draw", uniform_from_hash(row_hash(all_columns(orders), seed), salt)
    )


def inject_defects(
    orders: DataFrame,
    rates: Mapping[str, float] = DEFECT_RATES,
    seed: int = SEED,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Inject at most one defect per row, recorded in ``defect``. Numeric columns are cast to string."""
    defect_specs: dict[str, tuple[str, Column]] = {
        "missing_price": ("unit_price", lit(None)),
        "currency_price": (
            "unit_price",
            concat(lit(rules.currency_symbol), "unit_price"),
        ),
        "zero_qty": ("qty", lit("0")),
        "upper_product": ("product", upper("product")),
        "impossible_discount": ("discount", lit(IMPOSSIBLE_DISCOUNT)),
        "unknown_region": ("region", lit(rules.unknown_region)),
    }
    if (
        not rates
        or rates.keys() - defect_specs.keys()
        or min(rates.values()) < 0
        or sum(rates.values()) > 1
    ):
        raise ValueError(
            f"rates must share at most 1 among some of: {', '.join(defect_specs)}"
        )

    thresholds = zip(rates, accumulate(rates.values()))
    defect = coalesce(
        *[when(col("_draw") < threshold, name) for name, threshold in thresholds]
    )
    corrupted_columns: dict[str, Column] = {}
    for name in rates:
        column, value = defect_specs[name]
        fallback = corrupted_columns.get(column, col(column))
        corrupted_columns[column] = when(col("defect") == name, value).otherwise(
            fallback
        )

    string_casts = {name: col(name).cast("string") for name in NUMERIC_COLUMNS}
    with_draw = _with_uniform_draw(
        require_columns(orders).withColumns(string_casts), seed, "defect"
    )
    return (
        with_draw.withColumn("defect", defect)
        .withColumns(corrupted_columns)
        .drop("_draw")
    )


def inject_duplicates(
    orders: DataFrame, rate: float = DUPLICATE_RATE, seed: int = SEED
) -> DataFrame:
    """Return every row with ``copy_no`` 0, followed by an average of ``rate`` exact duplicates.

    Sampling with replacement gives each row a Poisson-distributed number of duplicates, so the count
    can be sampled independently per row without a shuffle.
    """
    if not 0 <= rate <= 1:
        raise ValueError(f"rate must lie between 0 and 1, got {rate}")
    poisson_pmf = (
        math.exp(-rate) * rate**num_copies / math.factorial(num_copies)
        for num_copies in range(20)
    )
    num_copies = sum(
        (col("_draw") >= threshold).cast("int") for threshold in accumulate(poisson_pmf)
    )
    copy_no = explode(sequence(lit(0), num_copies))
    return (
        _with_uniform_draw(orders, seed, "copies")
        .withColumn("copy_no", copy_no)
        .drop("_draw")
    )
