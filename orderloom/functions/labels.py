"""Currency formatting for chart and map labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    regexp_replace,
    replace,
    rint,
    when,
)

from orderloom.config import DEFAULT_RULES

_UNITS = {"K": 1e3, "M": 1e6}


def money_label(amount: Column, symbol: str = DEFAULT_RULES.currency_symbol) -> Column:
    """Format as whole currency units with thousands separators, e.g. "₹1,234,568"."""
    rounded = rint(amount)
    without_negative_zero = when(rounded == 0, 0.0).otherwise(rounded)
    return concat(lit(symbol), format_number(without_negative_zero, 0))


def compact_money_label(
    amount: Column, unit: str = "K", symbol: str = DEFAULT_RULES.currency_symbol
) -> Column:
    """Format as thousands ("K") or millions ("M") to one decimal, without grouping, e.g. "₹1234.5K"."""
    formatted = replace(format_number(amount / _UNITS[unit], 1), lit(","))
    return concat(lit(symbol), regexp_replace(formatted, r"^-(?=0\.0$)", ""), lit(unit))
