"""Numeric parsing, rounding and aggregation with results that do not depend on partitioning."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nanvl,
    regexp_extract,
    replace,
    rint,
    try_divide,
    when,
)

# A plain cast is too lenient ("12d", "0x1p3", "nan") and does not trim non-breaking spaces.
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDED_DECIMAL = rf"\A\p{{IsWhite_Space}}*+({_DECIMAL})\p{{IsWhite_Space}}*+\z"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def finite(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinite values with null.

    Modulo infinity preserves finite values and turns the rest into NaN. Unlike ``when``, it
    references ``value`` only once, so an expensive expression is not evaluated twice.
    """
    return nanvl(_to_column(value).cast("double") % math.inf, lit(None))


def parse_number(text: Column | str) -> Column:
    """Parse a finite ASCII decimal with optional sign, exponent and padding. Return null if invalid."""
    text = _to_column(text)
    only_digits_and_dots = btrim(text, lit("0123456789.")) == ""
    decimal = when(only_digits_and_dots, text).otherwise(
        regexp_extract(text, _PADDED_DECIMAL, 1)
    )
    return finite(decimal.try_cast("double"))


def parse_money(text: Column | str, symbol: str) -> Column:
    """Parse a number after removing every occurrence of the currency symbol."""
    return parse_number(replace(text, lit(symbol)))


def round_half_even(value: Column | str, places: int = 2) -> Column:
    """Scale, round half to even and scale back in double precision, matching NumPy.

    Spark's ``round`` and ``bround`` convert via decimal strings and differ on half cents.
    """
    scale = 10.0**places
    return rint(_to_column(value) * scale) / scale


def to_cents(amount: Column | str) -> Column:
    """Convert a monetary amount to whole cents, stored as a double."""
    return rint(_to_column(amount) * 100.0)


def sum_money(amount: Column | str) -> Column:
    """Aggregate: sum two-decimal amounts, returning null if there are no non-null values.

    Summing whole cents is exact and order-independent up to 2^53 cents, the exact integer range of
    a double. Beyond that the sum loses precision, whereas a long would eventually overflow.
    """
    return F.sum(to_cents(amount)) / 100.0


def sum_money_or_zero(amount: Column | str) -> Column:
    """Aggregate: like ``sum_money``, but return 0 instead of null."""
    return coalesce(sum_money(amount), lit(0.0))


def stable_sum(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Aggregate: sum doubles without order-dependent floating-point drift.

    Whole thousandths are summed exactly, which covers most quantities, prices and discounts.
    Residuals are summed separately to preserve any additional precision.
    """
    value = _to_column(value)
    thousandths = rint(value * 1000.0)
    scaled_sum = F.sum(thousandths)
    residual_sum = F.sum(value - thousandths / 1000.0)
    if over is not None:
        scaled_sum = scaled_sum.over(over)
        residual_sum = residual_sum.over(over)
    return scaled_sum / 1000.0 + residual_sum


def stable_mean(value: Column | str) -> Column:
    """Aggregate: compute the mean with ``stable_sum``, clamped so it is exact for identical values."""
    mean = try_divide(stable_sum(value), count(value))
    return least(greatest(mean, F.min(value)), F.max(value))


def ratio_if_positive(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    denominator = _to_column(denominator)
    return when(denominator > 0, try_divide(numerator, denominator))
