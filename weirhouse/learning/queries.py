"""Queries that train and apply models on a directory of raw tables. Models are saved to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from weirhouse.learning.segments import segment_products
from weirhouse.learning.tweet_labels import (
    ASPECT_TASK,
    SENTIMENT_TASK,
    ClassificationTask,
    train_and_predict,
)
from weirhouse.reports.queries import product_scorecard
from weirhouse.silver.view import silver_tables
from weirhouse.sources.scratch import scratch_folder


def _predict_tweet_labels(
    spark: SparkSession, data_dir: str, task: ClassificationTask
) -> DataFrame:
    return train_and_predict(
        silver_tables(spark, data_dir)["sentiment"],
        task,
        scratch_folder(spark, "model"),
    ).table


def tweet_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's predicted sentiment and confidence, using a model trained on pre-holdout tweets."""
    return _predict_tweet_labels(spark, data_dir, SENTIMENT_TASK)


def tweet_aspect_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tweet's predicted aspect, used as a fallback when the feed has no valid aspect."""
    predictions = _predict_tweet_labels(spark, data_dir, ASPECT_TASK).drop("confidence")
    return predictions.withColumn("final_aspect", coalesce("label", "predicted"))


def product_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's standardised revenue, stock and sentiment, and assign it to one of four segments."""
    return segment_products(product_scorecard(spark, data_dir)).table
