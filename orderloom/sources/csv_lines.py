"""Parse CSV order files with per-file headers, represented as ``file_name, line_no, line`` rows.

Spark's CSV reader applies one schema to all files and does not report line numbers for malformed
records, so lines are split here and joined to their file's header.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    substr,
    transform,
    when,
)

from orderloom.functions.dates import parse_timestamp
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.staging import checkpoint, stage
from orderloom.schema import ORDER_COLUMNS

_FIELD_AND_COMMA = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as numbered lines. Large files are still read in parallel."""
    block_keys = ["file_name", "block_start"]
    lines = stage(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line"),
        ),
        "lines",
    )
    blocks = lines.groupBy(*block_keys).agg(
        count("*").alias("size"), F.max("serial").alias("last")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = checkpoint(
        blocks.select(*block_keys, (cumulative_lines - col("last")).alias("shift"))
    )
    line_no = (col("serial") + col("shift")).cast("int").alias("line_no")
    return lookup_join(lines, offsets, block_keys).select("file_name", line_no, "line")


def _split_fields(line: Column) -> Column:
    """Split a line into comma-separated fields, preserving their quotes."""
    quoted = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA), 1)
    return when(line.contains('"'), quoted).otherwise(split(line, ",", -1))


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def _parse_headers(lines: DataFrame) -> DataFrame:
    header = transform(_split_fields(col("line")), _unquote)
    return lines.where(col("line_no") == 1).select("file_name", header.alias("names"))


def _missing_columns(header: Column) -> Column:
    return array_except(lit(list(ORDER_COLUMNS)), header)


def check_headers(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Validate headers, returning one row per file with its missing and extra columns.

    A file is accepted if it has every required column. ``extra_aggs`` adds per-file aggregate columns.
    """
    file_stats = lines.groupBy("file_name").agg(
        count_if(col("line_no") != 1).alias("data_lines"), *extra_aggs
    )
    header = coalesce("names", array().cast("array<string>"))
    extra_columns = array_except(header, lit([*ORDER_COLUMNS, ""]))
    return file_stats.join(_parse_headers(lines), "file_name", "left").select(
        "file_name",
        (size(_missing_columns(header)) == 0).alias("accepted"),
        array_join(sort_array(_missing_columns(header)), ",").alias("missing_columns"),
        array_join(sort_array(extra_columns), ",").alias("extra_columns"),
        *file_stats.drop("file_name").columns,
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line of the accepted files into raw order columns.

    ``reason`` is null for a valid line, otherwise "unbalanced_quotes", "field_count" or "bad_date".
    """
    column_positions = checkpoint(
        _parse_headers(lines)
        .where(size(_missing_columns(col("names"))) == 0)
        .select(
            "file_name",
            size("names").alias("width"),
            *[
                (array_position("names", name) - 1).cast("int").alias(name)
                for name in ORDER_COLUMNS
            ],
        )
    )
    line = col("line")
    data_lines = lines.where((col("line_no") != 1) & (line != ""))
    quote_count = length(line) - length(replace(line, lit('"')))
    reason = (
        when(quote_count.bitwiseAND(1) == 1, "unbalanced_quotes")
        .when(size("fields") != col("width"), "field_count")
        .when(isnotnull("date_text") & isnull("order_date"), "bad_date")
    )
    return (
        lookup_join(data_lines, column_positions, ["file_name"], "inner")
        .withColumn("fields", _split_fields(line))
        .withColumns({name: get("fields", name) for name in ORDER_COLUMNS})
        .withColumns(
            {name: nullif(_unquote(col(name)), lit("")) for name in ORDER_COLUMNS}
        )
        .withColumnRenamed("order_date", "date_text")
        .withColumn("order_date", parse_timestamp(col("date_text")))
        .select("file_name", "line_no", *ORDER_COLUMNS, "line", reason.alias("reason"))
    )
