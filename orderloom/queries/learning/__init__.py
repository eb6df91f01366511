"""Machine learning queries trained on historical orders."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.models import anomalies, demand, discounts, prices, segments
from orderloom.models import fraud_classifier as classifier
from orderloom.operators.cleaning import valid_unfilled_orders
from orderloom.operators.fraud import with_review_labels
from orderloom.plans.fraud_scoring import FraudScorer
from orderloom.queries.inputs import history, order_feed, raw_orders
from orderloom.scaling.staging import scratch_path, stage
from orderloom.sources.outputs import save_table
from orderloom.sources.tables import read_table

REVIEW_CUTOFF = datetime(2024, 7, 1)


def fraud_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = REVIEW_CUTOFF
) -> DataFrame:
    """Train on reviewed orders placed before ``cutoff``, save the model and score every order."""
    reviews = read_table(spark, data_dir, "fraud_reviews")
    labelled_orders = stage(
        with_review_labels(history(spark, data_dir).orders, reviews), "reviewed-orders"
    )
    dataset = classifier.with_split(labelled_orders, cutoff)
    model = classifier.train(dataset.where(col("split") == "train"))
    model.save(spark, scratch_path(spark, "fraud-model"))
    return model.score(dataset).select(
        "order_id", "order_date", "revenue", "label", "split", "score"
    )


def score_feed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a fraud model, then score the feed's orders using only the saved artifacts."""
    model_path = scratch_path(spark, "fraud-scorer")
    reviews = read_table(spark, data_dir, "fraud_reviews")
    FraudScorer.fit(history(spark, data_dir), reviews, REVIEW_CUTOFF).save(
        spark, model_path
    )
    scored_orders = FraudScorer.load(spark, model_path).score(
        order_feed(spark, data_dir)
    )
    return save_table(
        scored_orders, scratch_path(spark, "scored-feed"), "scored_orders"
    )


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by an anomaly score based on quantity, price, discount, hour and region."""
    cleaning = history(spark, data_dir)
    return anomalies.order_anomaly_scores(cleaning.priced, cleaning.fills)


def price_model_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices predicted from product, region and date, for the gaps and for held-out orders."""
    return prices.price_model_fill(history(spark, data_dir).kept)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 12, 4)
) -> DataFrame:
    """Forecast units per product for the four weeks starting at ``cutoff``."""
    return demand.demand_forecast(
        valid_unfilled_orders(raw_orders(spark, data_dir)), cutoff
    )


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how units per order vary with the discount for each product."""
    return discounts.discount_response(
        valid_unfilled_orders(raw_orders(spark, data_dir))
    )


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products into five segments by volume, price and discount."""
    return segments.product_segments(history(spark, data_dir).priced)
