"""Parse JSON order messages, represented as ``message_id, payload`` rows."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnull,
    lit,
    map_contains_key,
    size,
    when,
    xxhash64,
)

from orderloom.config import DEFAULT_RULES, CleaningRules
from orderloom.functions.dates import parse_timestamp
from orderloom.operators.rows import parse_numbers
from orderloom.schema import ORDER_COLUMNS

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _with_record(messages: DataFrame) -> DataFrame:
    """Add ``record``: the payload's top-level values as strings, if it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the payload is wrapped
    in an array with a sentinel, and is valid only if the sentinel parses as the second and last element.
    """
    sentinel = xxhash64("payload").cast("string")
    wrapped_payload = concat(
        lit("["), "payload", lit(',{"seal":"'), sentinel, lit('"}]')
    )
    objects = col("objects")
    is_single_object = (size(objects) == 2) & (get(objects, 1)["seal"] == sentinel)
    return messages.withColumn(
        "objects",
        from_json(wrapped_payload, "array<map<string, string>>", _STRICT_JSON),
    ).withColumn("record", when(is_single_object, get(objects, 0)))


def parse_messages(
    messages: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return each message with its ``status`` and, if that is "ok", its typed order columns.

    The other statuses are "malformed", "missing_columns" and "bad_date". Numeric fields may be JSON
    numbers or strings; unparseable values become null without invalidating the record.
    """
    record = col("record")
    has_all_columns = reduce(
        operator.and_, (map_contains_key(record, name) for name in ORDER_COLUMNS)
    )
    status = (
        when(record.isNull(), "malformed")
        .when(~has_all_columns, "missing_columns")
        .when(record["order_date"].isNotNull() & isnull("moment"), "bad_date")
        .otherwise("ok")
    )

    def extract_field(name: str) -> Column:
        value = col("moment") if name == "order_date" else record[name]
        return when(col("status") == "ok", value).alias(name)

    return (
        _with_record(messages)
        .withColumn("moment", parse_timestamp(record["order_date"], "T"))
        .withColumn("status", status)
        .select("message_id", "status", *map(extract_field, ORDER_COLUMNS), "payload")
        .transform(parse_numbers, rules=rules)
    )
