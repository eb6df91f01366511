"""Column names and declared schemas of the order tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

ORDER_COLUMNS = (
    "order_id",
    "product",
    "category",
    "qty",
    "unit_price",
    "discount",
    "region",
    "order_date",
)
NUMERIC_COLUMNS = ("qty", "unit_price", "discount")
FEED_COLUMNS = ("feed_id", "received_at", *ORDER_COLUMNS)

RAW_ORDER_SCHEMA = (
    "order_id string, product string, category string, qty string, unit_price string, "
    "discount string, region string, order_date timestamp_ntz"
)
TYPED_ORDER_SCHEMA = (
    "order_id string, product string, category string, qty double, unit_price double, "
    "discount double, region string, order_date timestamp_ntz"
)
CLEAN_ORDER_SCHEMA = f"{TYPED_ORDER_SCHEMA}, revenue double, is_fraud boolean, order_month int, order_hour int"
FEED_SCHEMA = f"feed_id bigint, received_at timestamp_ntz, {RAW_ORDER_SCHEMA}"


class MissingColumnsError(ValueError):
    """A table lacks columns that the job needs."""

    def __init__(self, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"input lacks required columns: {', '.join(self.missing)}")


def require_columns(
    frame: DataFrame, required: Iterable[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return ``frame`` if it has every required column, spelled exactly. Starts no job."""
    missing = set(required).difference(frame.columns)
    if missing:
        raise MissingColumnsError(missing)
    return frame


def all_columns(frame: DataFrame) -> list[Column]:
    """Every column of ``frame``, also those whose names hold dots or backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in frame.columns]
