"""A trained fraud model, persisted with the artifacts needed to score new orders."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.config import DEFAULT_RULES, CleaningRules
from orderloom.models.fraud_classifier import FraudModel, train, with_split
from orderloom.operators import rows
from orderloom.operators.cleaning import Cleaning
from orderloom.operators.fills import FillValues, fill_batch
from orderloom.operators.fraud import with_review_labels
from orderloom.operators.outliers import exceeds_threshold
from orderloom.plans.fill_values import load_fill_values, save_fill_values
from orderloom.schema import ORDER_COLUMNS, require_columns
from orderloom.sources import files
from orderloom.sources.commits import CommitLog


@dataclass(frozen=True)
class FraudScorer:
    """A classifier bundled with the fill values and fraud threshold from its training history."""

    model: FraudModel
    fills: FillValues
    threshold: float | None

    @classmethod
    def fit(
        cls, history: Cleaning, reviews: DataFrame, cutoff: datetime | None = None
    ) -> "FraudScorer":
        """Train on orders with a review label, optionally only those placed before ``cutoff``."""
        labelled = with_review_labels(history.orders, reviews).where(
            "label IS NOT NULL"
        )
        if cutoff is not None:
            labelled = with_split(labelled, cutoff).where(col("split") == "train")
        return cls(train(labelled), history.fills, history.thresholds.first().threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model, fill values and threshold in a single commit at ``path``."""
        commit_log = CommitLog(spark, path)
        draft = commit_log.draft("scorer")
        self.model.save(spark, draft.part("model"))
        save_fill_values(self.fills, draft.part("fill_values"))
        files.write_record(
            spark, f"{draft.folder}/threshold.json", {"threshold": self.threshold}
        )
        commit_log.publish(draft)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudScorer":
        """Load the latest committed version at ``path``; raise ``FileNotFoundError`` if there is none."""
        latest_commit = CommitLog(spark, path).latest()
        return cls(
            FraudModel.load(spark, latest_commit.part("model")),
            load_fill_values(spark, latest_commit.part("fill_values")),
            **files.read_record(spark, f"{latest_commit.folder}/threshold.json"),
        )

    def score(self, raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
        """Deduplicate and clean orders with a positive quantity, adding ``is_fraud`` and ``score``.

        Nothing is fitted on the input, so each order is scored independently.
        """
        deduplicated = require_columns(raw).select(*ORDER_COLUMNS).distinct()
        imputed = fill_batch(
            rows.standardize_valid(deduplicated, rules),
            self.fills,
            rules.fallback_discount,
        )
        enriched = rows.with_calendar_parts(rows.with_revenue(imputed))
        flagged = enriched.withColumn(
            "is_fraud", exceeds_threshold(lit(self.threshold).cast("double"))
        )
        return self.model.score(flagged).select(
            *ORDER_COLUMNS, "revenue", "is_fraud", "score"
        )
