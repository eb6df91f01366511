"""Daily quality gate that publishes a day's orders only if all prices are non-null and positive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from orderloom.config import DEFAULT_RULES, CleaningRules
from orderloom.functions.numbers import sum_money_or_zero
from orderloom.operators.cleaning import clean_orders
from orderloom.operators.merging import find_new_rows
from orderloom.scaling.joins import lookup_join
from orderloom.scaling.parallel import run_concurrently
from orderloom.scaling.staging import checkpoint
from orderloom.schema import (
    CLEAN_ORDER_SCHEMA,
    FEED_COLUMNS,
    FEED_SCHEMA,
    ORDER_COLUMNS,
    require_columns,
)
from orderloom.sources.commits import CommitLog

BATCH_CLOSED = "batch_closed"

_BATCH_KEYS = ["batch_date"]
_MESSAGE_SCHEMA = f"batch_date date, {FEED_SCHEMA}"
_BATCH_RESULT_SCHEMA = (
    "batch_date date, messages bigint, clean_rows bigint, bad_prices bigint, "
    "failed_rule string, run_no bigint"
)


class QualityGate:
    """Validate and publish messages in batches by received date. Run only after the date has ended.

    Each batch is cleaned independently. A quarantined batch is revalidated whenever it is resubmitted.
    A published batch is immutable: later runs skip its messages and quarantine late arrivals for its
    date under the ``BATCH_CLOSED`` rule.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self._log = CommitLog(spark, path)
        self._rules = rules

    def run(self, feed: DataFrame) -> None:
        """Validate the feed's unpublished batches and commit all results atomically."""
        messages = require_columns(feed, FEED_COLUMNS).select(
            col("received_at").cast("date").alias("batch_date"), *FEED_COLUMNS
        )
        draft = self._log.draft("gate")
        if self._log.count():
            closed_batches = checkpoint(
                self._verdicts().where(isnull("failed_rule")).select(*_BATCH_KEYS)
            )
            processed_ids = self._log.read("passed", "feed_id bigint").union(
                self._late().select("feed_id")
            )
            closed_batch_messages = lookup_join(
                messages, closed_batches, _BATCH_KEYS, "semi"
            ).distinct()
            draft.write(
                "late", find_new_rows(closed_batch_messages, processed_ids, ["feed_id"])
            )
            messages = lookup_join(messages, closed_batches, _BATCH_KEYS, "anti")
        orders = clean_orders(
            messages.select(*_BATCH_KEYS, *ORDER_COLUMNS),
            by=_BATCH_KEYS,
            rules=self._rules,
        )

        run_no = lit(draft.number).cast("long")
        batch_results = checkpoint(
            _evaluate_batches(messages, orders).withColumn("run_no", run_no)
        )
        failed = batch_results.where(isnotnull("failed_rule")).select(
            *_BATCH_KEYS, "failed_rule", "run_no"
        )
        writes = [
            lambda: draft.write(
                "orders", lookup_join(orders, failed, _BATCH_KEYS, "anti")
            ),
            lambda: draft.write(
                "held", lookup_join(messages, failed, _BATCH_KEYS, "inner")
            ),
            lambda: draft.write(
                "passed",
                lookup_join(messages, failed, _BATCH_KEYS, "anti").select("feed_id"),
            ),
            lambda: draft.write("verdicts", batch_results.frame),
        ]
        run_concurrently(feed.sparkSession, writes)
        self._log.publish(draft)

    def published(self) -> DataFrame:
        """Return the clean orders from all published batches."""
        return self._log.read("orders", f"batch_date date, {CLEAN_ORDER_SCHEMA}")

    def held(self) -> DataFrame:
        """Return the currently quarantined raw messages with the rule each one failed."""
        schema = f"{_MESSAGE_SCHEMA}, failed_rule string, run_no bigint"
        join_keys = [*_BATCH_KEYS, "run_no"]
        latest_runs = checkpoint(self._verdicts().select(*join_keys))
        failed = lookup_join(
            self._log.read("held", schema), latest_runs, join_keys, "semi"
        ).drop("run_no")
        return failed.unionByName(
            self._late().withColumn("failed_rule", lit(BATCH_CLOSED))
        )

    def status(self) -> DataFrame:
        """Return one row per batch with its validation result, published row count and published revenue.

        ``messages`` includes ``late_messages``, which arrived after the batch was published.
        """
        published_totals = (
            self.published()
            .groupBy(*_BATCH_KEYS)
            .agg(
                count("*").alias("rows"), sum_money_or_zero("revenue").alias("revenue")
            )
        )
        late_counts = self._late().groupBy(*_BATCH_KEYS).agg(count("*").alias("late"))
        batches = (
            self._verdicts()
            .join(published_totals, _BATCH_KEYS, "left")
            .join(late_counts, _BATCH_KEYS, "left")
        )
        return batches.select(
            "batch_date",
            (col("messages") + zeroifnull("late")).alias("messages"),
            *("clean_rows", "bad_prices"),
            isnull("failed_rule").alias("published"),
            zeroifnull("rows").alias("published_rows"),
            zeroifnull("revenue").alias("published_revenue"),
            zeroifnull("late").alias("late_messages"),
        )

    def _late(self) -> DataFrame:
        return self._log.read("late", _MESSAGE_SCHEMA)

    def _verdicts(self) -> DataFrame:
        all_results = self._log.read("verdicts", _BATCH_RESULT_SCHEMA)
        latest = max_by(struct("*"), "run_no").alias("latest")
        return all_results.groupBy(*_BATCH_KEYS).agg(latest).select("latest.*")


def _evaluate_batches(messages: DataFrame, orders: DataFrame) -> DataFrame:
    message_counts = messages.groupBy(*_BATCH_KEYS).agg(
        count_distinct("feed_id").alias("messages")
    )
    price_checks = orders.groupBy(*_BATCH_KEYS).agg(
        count("*").alias("clean_rows"),
        count_if(isnull("unit_price")).alias("absent"),
        count_if(col("unit_price") <= 0).alias("not_positive"),
    )
    null_count = col("absent")
    non_positive_count = col("not_positive")
    failed_rule = when(null_count > 0, "price_present").when(
        non_positive_count > 0, "price_positive"
    )
    return message_counts.join(price_checks, _BATCH_KEYS, "left").select(
        *_BATCH_KEYS,
        "messages",
        zeroifnull("clean_rows").alias("clean_rows"),
        zeroifnull(null_count + non_positive_count).alias("bad_prices"),
        failed_rule.alias("failed_rule"),
    )
