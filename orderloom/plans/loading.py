"""Ingest CSV files and JSON messages, quarantining records that cannot be parsed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    isnotnull,
    lit,
    max_by,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.operators.merging import find_new_rows
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.staging import checkpoint
from orderloom.schema import RAW_ORDER_SCHEMA, TYPED_ORDER_SCHEMA, require_columns
from orderloom.sources.commits import CommitLog
from orderloom.sources.csv_lines import check_headers, parse_lines
from orderloom.sources.json_messages import parse_messages


class CsvLoader:
    """Incrementally load CSV files into a raw order table, ingesting each line only once.

    A file version is identified by its name, last line number and a digest of its lines. If a file is
    redelivered, only appended lines are loaded. A version that modifies already loaded lines is rejected.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def load(self, lines: DataFrame) -> None:
        """Load new ``lines``, committing the orders, quarantine and file log atomically."""
        require_columns(lines, ["file_name", "line_no", "line"])
        line_no = col("line_no")
        line_hash = xxhash64(col("line_no").cast("long"), "line")
        version_aggs = [
            F.max(line_no).cast("int").alias("last_line"),
            bit_xor(line_hash).alias("digest"),
        ]
        if self._log.count():
            lines = lookup_join(
                lines, checkpoint(self._longest_versions()), ["file_name"]
            )
            prefix_digest = bit_xor(when(line_no <= col("_loaded"), line_hash))
            is_changed = ~prefix_digest.eqNullSafe(F.max("_digest"))
            incoming_files = checkpoint(
                check_headers(lines, *version_aggs, is_changed.alias("changed"))
            )
            validated_files = incoming_files.frame.withColumn(
                "accepted", col("accepted") & ~col("changed")
            )
            file_checks = validated_files.subtract(self.files())
            new_lines = lines.where((line_no == 1) | (line_no > zeroifnull("_loaded")))
            lines = lookup_join(
                new_lines,
                incoming_files.where("changed").select("file_name"),
                ["file_name"],
                "anti",
            )
        else:
            file_checks = check_headers(
                lines, *version_aggs, lit(False).alias("changed")
            )

        is_invalid = isnotnull("reason")
        partition = when(is_invalid, "quarantine").otherwise("orders")
        draft = self._log.draft("load")
        draft.write_split(
            parse_lines(lines).withColumns(
                {"part": partition, "line": when(is_invalid, col("line"))}
            )
        )
        draft.write("files", file_checks)
        self._log.publish(draft)

    def orders(self) -> DataFrame:
        """Return the loaded rows with their source file and line number. Numeric fields are still strings."""
        return self._log.read(
            "orders", f"file_name string, line_no int, {RAW_ORDER_SCHEMA}"
        )

    def quarantine(self) -> DataFrame:
        """Return the lines that could not be parsed, with the failure reason."""
        schema = "file_name string, line_no int, line string, reason string"
        return self._log.read("quarantine", schema)

    def files(self) -> DataFrame:
        """Return every file version received. Rejected versions have missing columns or ``changed`` set."""
        return self._log.read(
            "files",
            "file_name string, accepted boolean, missing_columns string, extra_columns string, "
            "data_lines bigint, last_line int, digest bigint, changed boolean",
        )

    def _longest_versions(self) -> DataFrame:
        accepted_by_file = self.files().where("accepted").groupBy("file_name")
        digest = max_by("digest", "last_line")
        return accepted_by_file.agg(
            F.max("last_line").alias("_loaded"), digest.alias("_digest")
        )


class JsonLoader:
    """Incrementally load JSON messages into an order table, skipping message IDs already loaded."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = CommitLog(spark, path)

    def load(self, messages: DataFrame) -> None:
        """Load new ``message_id, payload`` rows, committing the orders and quarantine atomically."""
        require_columns(messages, ["message_id", "payload"])
        if self._log.count():
            messages = find_new_rows(messages, self.outcomes(), ["message_id"])
        is_invalid = col("status") != "ok"
        routing_columns = {
            "part": when(is_invalid, "quarantine").otherwise("orders"),
            "payload": when(is_invalid, col("payload")),
        }
        draft = self._log.draft("load")
        draft.write_split(parse_messages(messages).withColumns(routing_columns))
        self._log.publish(draft)

    def orders(self) -> DataFrame:
        """Return the valid records as typed order rows."""
        return self._log.read("orders", f"message_id bigint, {TYPED_ORDER_SCHEMA}")

    def quarantine(self) -> DataFrame:
        """Return the invalid payloads with their status."""
        return self._log.read(
            "quarantine", "message_id bigint, status string, payload string"
        )

    def outcomes(self) -> DataFrame:
        """Return one row per message with its status and, if the status is "ok", its order columns."""
        invalid_df = self.quarantine().drop("payload")
        valid_df = self.orders().withColumn("status", lit("ok"))
        return invalid_df.unionByName(valid_df, allowMissingColumns=True)
