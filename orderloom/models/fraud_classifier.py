"""Order fraud classifier trained on manual review labels.

Spark ML fits a logistic regression. Its weights are then applied as one column expression, so
scoring costs no more than any other projection and also works on streaming DataFrames.
"""

import json
from dataclasses import asdict, dataclass
from datetime import datetime
from itertools import islice

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    log,
    log10,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from orderloom.functions.dates import timestamp_literal
from orderloom.scaling.staging import checkpoint
from orderloom.sources.commits import CommitLog

# Feature hashing keeps the model size fixed and avoids the need for a vocabulary.
_BUCKETS_PER_FEATURE = 2048
# Precision of the Gaussian prior on each weight (L2 regularization); its effect shrinks with more labels.
_PRIOR_PRECISION = 8.0


def _numeric_features() -> dict[str, Column]:
    """Return numeric features scaled to roughly unit variance, never null or infinite."""
    return {
        "log_qty": log(coalesce("qty", lit(1))),
        "log_price": log10(1 + greatest("unit_price", lit(0))),
        "discount": greatest(zeroifnull("discount"), lit(-100)) / 10,
        "outlier": zeroifnull(col("is_fraud").cast("double")),
    }


def _categorical_features() -> dict[str, Column]:
    """Return categorical features as bucket indices. Hours are binned at three widths to pool nearby hours."""
    hours = {
        f"hours_by_{width}": zeroifnull(floor(col("order_hour") / width) + 1)
        for width in (1, 3, 6)
    }
    hashed = {
        name: pmod(xxhash64(name), _BUCKETS_PER_FEATURE)
        for name in ("region", "category")
    }
    return {name: bucket.cast("int") for name, bucket in (hours | hashed).items()}


@dataclass(frozen=True)
class FraudModel:
    """Logistic regression coefficients: an intercept and a weight per numeric feature and categorical bucket."""

    intercept: float
    weights: dict[str, float]
    slot_weights: dict[str, list[float]]

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``score``, the probability that a review would label the cleaned order as fraud."""
        log_odds = lit(self.intercept)
        for name, feature in _numeric_features().items():
            log_odds += self.weights[name] * feature
        for name, bucket in _categorical_features().items():
            weights = from_json(
                lit(json.dumps(self.slot_weights[name])), "array<double>"
            )
            log_odds += coalesce(get(weights, bucket), lit(0.0))
        return orders.withColumn("score", 1 / (1 + exp(-log_odds)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Publish the model as the latest version at ``path``."""
        commit_log = CommitLog(spark, path)
        draft = commit_log.draft("model")
        draft.write(
            "weights", spark.createDataFrame(pa.Table.from_pylist([asdict(self)]))
        )
        commit_log.publish(draft)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        """Load the latest model published at ``path``."""
        weights_df = spark.read.parquet(CommitLog(spark, path).latest().part("weights"))
        return cls(**weights_df.first().asDict(recursive=True))


def with_split(labelled: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``split``: labelled orders are "train" before the cutoff and "test" on or after it; others are "none"."""
    before_cutoff = col("order_date") < timestamp_literal(cutoff)
    date_split = when(before_cutoff, "train").when(~before_cutoff, "test")
    split = coalesce(when(isnotnull("label"), date_split), lit("none"))
    return labelled.withColumn("split", split)


def train(labelled: DataFrame) -> FraudModel:
    """Fit the model to cleaned orders with a boolean ``label``."""
    # Laplace smoothing: add one all-null example per class, so any training set can be fitted.
    prior = labelled.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("label")
    )
    numeric = _numeric_features()
    categorical = _categorical_features()
    train_df = checkpoint(
        labelled.unionByName(prior, allowMissingColumns=True)
        .select(
            col("label").cast("double"),
            *[feature.alias(name) for name, feature in (numeric | categorical).items()],
        )
        .hint("rebalance")
    ).frame

    one_hot_columns = [f"{name}_indicators" for name in categorical]
    encoder = OneHotEncoder(
        inputCols=list(categorical), outputCols=one_hot_columns, dropLast=False
    ).fit(train_df)
    assembler = VectorAssembler(
        inputCols=[*numeric, *one_hot_columns], outputCol="features"
    )
    regression = LogisticRegression(
        regParam=_PRIOR_PRECISION / train_df.count(), standardization=False
    )
    model = regression.fit(assembler.transform(encoder.transform(train_df)))

    coefficients = iter(model.coefficients.toArray().tolist())
    return FraudModel(
        model.intercept,
        {name: next(coefficients) for name in numeric},
        {
            name: list(islice(coefficients, size))
            for name, size in zip(categorical, encoder.categorySizes)
        },
    )
