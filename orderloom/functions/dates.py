"""Date and time expressions for timezone-naive timestamps (``timestamp_ntz``).

``date_format`` and ``date_trunc`` convert these timestamps through the session time zone, which
shifts times that fall in a daylight-saving gap. The expressions here avoid that conversion.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    lit,
    make_date,
    make_dt_interval,
    regexp_extract,
    substring_index,
    trunc,
    when,
)

from orderloom.config import HOUR_EDGES


def hour_bins(edges: Sequence[int] = HOUR_EDGES) -> dict[str, tuple[int, int]]:
    """Map each bin label to its inclusive hour range, e.g. ``{"0–8": (0, 8), ...}``."""
    return {f"{start}–{end - 1}": (start, end - 1) for start, end in pairwise(edges)}


def hour_bin(hour: Column, edges: Sequence[int] = HOUR_EDGES) -> Column:
    """Return the label of the bin containing ``hour``, or null if it is out of range."""
    bins = hour_bins(edges)
    return coalesce(
        *[when(hour.between(*bounds), label) for label, bounds in bins.items()]
    )


def month_name(month: Column) -> Column:
    """Convert a month number to its full English name."""
    return date_format(make_date(lit(2000), month, lit(15)), "MMMM")


def month_start(moment: Column) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(moment.cast("date"), "month")


def month_text(moment: Column) -> Column:
    """Format a timestamp as year and month, e.g. "2024-03"."""
    return substring_index(moment.cast("date").cast("string"), "-", 2)


def minute_text(moment: Column) -> Column:
    """Format a timestamp truncated to the minute, e.g. "2024-03-04 21:19"."""
    return substring_index(moment.cast("string"), ":", 2)


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(moment)
    )


def timestamp_literal(moment: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_timestamp(text: Column, separator: str = " ") -> Column:
    """Read a real time written exactly like "2025-01-31 23:59:59"; else null."""
    pattern = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d\z"
    return regexp_extract(text, pattern, 0).try_cast("timestamp_ntz")
